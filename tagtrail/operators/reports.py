"""Dashboard reports over the bag table and the airport table.

There are two populations.  The delayed-or-lost rate covers every bag,
including a group for bags with a null airport code.  The other reports
cover only *located* bags: those whose airport code equals, exactly, the
code of an airport row with a non-null name.

Every aggregate report is computed from one small frame, the number of bags
per (airport_code, status).  That frame is a partial-then-final hash
aggregate over the bag table, so a hub airport holding a large share of all
bags never lands in one task, and the joins with the airport table then
run on a few thousand rows rather than on the bags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Statuses that count as delayed or lost; matched exactly, case-sensitive.
DELAYED_OR_LOST = ("Delayed", "Lost")

# Selection value meaning "every airport".
ALL_AIRPORTS = "All"

# Row order of each report, as sort expressions over its own columns (built
# on call, since a Column needs an active session).


def rate_order() -> tuple[Column, ...]:
    return (F.desc("delayed_lost_percentage"), F.asc_nulls_last("airport_code"))


def status_order() -> tuple[Column, ...]:
    return (F.desc("bag_count"), F.asc("status"))


def share_order() -> tuple[Column, ...]:
    return (F.desc("bag_count"), F.asc("airport_code"))


def airport_order() -> tuple[Column, ...]:
    return (F.asc("airport_code"),)


def choice_order() -> tuple[Column, ...]:
    return (F.asc("position"),)


LOCATED_COLUMNS = (
    "baggage_id",
    "status",
    "scanner_location",
    "airport_code",
    "flight_number",
    "date",
    "time",
    "airport_name",
    "latitude",
    "longitude",
)


def for_airport(df: DataFrame, code: str = ALL_AIRPORTS) -> DataFrame:
    """Restrict a frame with an ``airport_code`` column to one airport; 'All' keeps every row."""
    if code == ALL_AIRPORTS:
        return df
    return df.filter(F.col("airport_code") == F.lit(code))


def named_airports(airports: DataFrame) -> DataFrame:
    """Airport rows that can place a bag on the map: those with a name."""
    return airports.filter(F.col("airport_name").isNotNull()).select(
        "iata_code", "airport_name", "latitude", "longitude"
    )


def bag_status_counts(bags: DataFrame) -> DataFrame:
    """Bags per (airport_code, status), null code and null status kept as groups."""
    return bags.groupBy("airport_code", "status").agg(F.count(F.lit(1)).alias("bags"))


def moved_status_counts(counts: DataFrame, before: DataFrame, scanned: DataFrame) -> DataFrame:
    """``bag_status_counts`` after scans have changed some bags, without reading the others.

    ``before`` holds the current rows of these bags, perhaps among others, and ``scanned`` the last-arrived scan of
    each.  A bag leaves its old group and joins its new one, unless its row comes from a scan that arrived no
    earlier.  Groups without bags disappear.
    """
    old = before.select("baggage_id", F.struct("airport_code", "status", "seq", "from_topic").alias("old"))
    new = scanned.select("baggage_id", F.struct("airport_code", "status", "seq").alias("new"))
    stale = F.coalesce(F.col("old.from_topic") & (F.col("old.seq") >= F.col("new.seq")), F.lit(False))

    def group(row: str, bags: int) -> Column:
        return F.struct(F.col(f"{row}.airport_code"), F.col(f"{row}.status"), F.lit(bags).cast("long").alias("bags"))

    moves = new.join(old, "baggage_id", "left").where(~stale)
    left = F.when(F.col("old").isNotNull(), group("old", -1)).otherwise(group("new", 0))
    return (
        counts.unionByName(moves.select(F.inline(F.array(left, group("new", 1)))))
        .groupBy("airport_code", "status")
        .agg(F.sum("bags").alias("bags"))
        .where("bags <> 0")
    )


def located_status_counts(counts: DataFrame, airports: DataFrame) -> DataFrame:
    """``bag_status_counts`` restricted to located airports, with each airport's name and coordinates."""
    named = named_airports(airports)
    return counts.join(named, counts["airport_code"] == named["iata_code"], "inner").select(
        "airport_code", "status", "bags", "airport_name", "latitude", "longitude"
    )


def locate_bags(bags: DataFrame, airports: DataFrame) -> DataFrame:
    """Detail rows of located bags with their airport's name and coordinates.

    Spark broadcasts the airport table when its size allows that; otherwise
    adaptive execution splits the bags of a hub airport over several tasks.
    """
    named = named_airports(airports)
    return bags.join(named, bags["airport_code"] == named["iata_code"]).select(*LOCATED_COLUMNS)


def delayed_lost_rate_from_counts(counts: DataFrame) -> DataFrame:
    """Rate report from per-(airport, status) bag counts, worst airport first."""
    bad = F.col("status").isin(*DELAYED_OR_LOST)
    agg = counts.groupBy("airport_code").agg(
        F.sum("bags").cast("long").alias("total_baggage"),
        F.coalesce(F.sum(F.when(bad, F.col("bags"))), F.lit(0)).cast("long").alias("delayed_lost_baggage"),
    )
    return worst_airports_first(
        agg.withColumn(
            "delayed_lost_percentage",
            F.col("delayed_lost_baggage").cast("double") * F.lit(100.0) / F.col("total_baggage").cast("double"),
        )
    )


def worst_airports_first(rates: DataFrame) -> DataFrame:
    """Order by percentage descending, then code ascending with the null code last."""
    return rates.orderBy(*rate_order())


def delayed_lost_rate(bags: DataFrame) -> DataFrame:
    """Per airport code, null included: bags, delayed-or-lost bags and their percentage (0 to 100)."""
    return delayed_lost_rate_from_counts(bag_status_counts(bags))


def status_distribution_from_counts(located: DataFrame) -> DataFrame:
    return (
        located.filter(F.col("status").isNotNull())
        .groupBy("status")
        .agg(F.sum("bags").cast("long").alias("bag_count"))
        .orderBy(*status_order())
    )


def status_distribution(bags: DataFrame, airports: DataFrame) -> DataFrame:
    """Located bags per non-null status, most frequent first, then by status."""
    return status_distribution_from_counts(located_status_counts(bag_status_counts(bags), airports))


def airport_distribution_from_counts(located: DataFrame) -> DataFrame:
    per_airport = located.groupBy("airport_code").agg(F.sum("bags").cast("long").alias("bag_count"))
    # The frame has one row per located airport, so the window's single
    # partition is bounded by the airport table, not by the bags.
    total = F.sum("bag_count").over(Window.partitionBy())
    return per_airport.select(
        "airport_code",
        "bag_count",
        (F.col("bag_count").cast("double") * F.lit(100.0) / total.cast("double")).alias("share_percentage"),
    ).orderBy(*share_order())


def airport_distribution(bags: DataFrame, airports: DataFrame) -> DataFrame:
    """Located bags per airport and each airport's share of all located bags."""
    return airport_distribution_from_counts(located_status_counts(bag_status_counts(bags), airports))


def airport_summary_from_counts(located: DataFrame) -> DataFrame:
    return (
        located.groupBy("airport_code")
        .agg(
            F.any_value("latitude").alias("latitude"),
            F.any_value("longitude").alias("longitude"),
            F.any_value("airport_name").alias("airport_name"),
            F.coalesce(F.sum(F.when(F.col("status").isNotNull(), F.col("bags"))), F.lit(0))
            .cast("long")
            .alias("total_baggage"),
        )
        .orderBy(*airport_order())
    )


def airport_summary(bags: DataFrame, airports: DataFrame) -> DataFrame:
    """Per located airport: coordinates, name and the number of its located bags with a known status."""
    return airport_summary_from_counts(located_status_counts(bag_status_counts(bags), airports))


def airport_map_points_from(summary: DataFrame, rates: DataFrame) -> DataFrame:
    """Each summary row with the rate report's percentage for its code (null when absent).

    The percentage is copied, not recomputed: it counts every bag of the
    code, null statuses included, unlike the summary's total.
    """
    pct = rates.select("airport_code", "delayed_lost_percentage")
    return summary.join(pct, "airport_code", "left").select(
        "airport_code", "latitude", "longitude", "airport_name", "total_baggage", "delayed_lost_percentage"
    ).orderBy(*airport_order())


def airport_map_points(bags: DataFrame, airports: DataFrame) -> DataFrame:
    counts = bag_status_counts(bags)
    return airport_map_points_from(
        airport_summary_from_counts(located_status_counts(counts, airports)),
        delayed_lost_rate_from_counts(counts),
    )


def airport_choices_from_counts(located: DataFrame) -> DataFrame:
    codes = located.select(F.lit(1).alias("_group"), "airport_code").distinct()
    everything = located.sparkSession.createDataFrame([(0, ALL_AIRPORTS)], "_group INT, airport_code STRING")
    # One row per located airport plus 'All': bounded by the airport table,
    # so numbering them in one ordered window is cheap.
    numbered = everything.unionByName(codes).select(
        (F.row_number().over(Window.orderBy("_group", "airport_code")) - 1).cast("int").alias("position"),
        "airport_code",
    )
    return numbered.orderBy(*choice_order())


def airport_choices(bags: DataFrame, airports: DataFrame) -> DataFrame:
    """'All' at position 0, then each located airport code in ascending order."""
    return airport_choices_from_counts(located_status_counts(bag_status_counts(bags), airports))


def unlocated_airport_codes(bags: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport codes of bags that cannot be placed on the map, with the reason and the bag count.

    'null_code' for the null group, 'unknown_code' when no airport row has
    the code exactly, 'no_name' when the row has no name.
    """
    per_code = bags.groupBy("airport_code").agg(F.count(F.lit(1)).alias("bags"))
    dim = airports.select("iata_code", "airport_name")
    joined = per_code.join(dim, per_code["airport_code"] == dim["iata_code"], "left")
    reason: Column = (
        F.when(F.col("airport_code").isNull(), F.lit("null_code"))
        .when(F.col("iata_code").isNull(), F.lit("unknown_code"))
        .when(F.col("airport_name").isNull(), F.lit("no_name"))
    )
    return (
        joined.select("airport_code", reason.alias("reason"), F.col("bags").cast("long").alias("bags"))
        .filter(F.col("reason").isNotNull())
    )


def delayed_lost_rate_by(bags: DataFrame, key: str) -> DataFrame:
    """The delayed-or-lost rate grouped by any bag column (a flight, a scanner), worst first.

    Same counting as the airport report: every bag counts once in the group
    of its current row, null keys form their own group.
    """
    bad = F.col("status").isin(*DELAYED_OR_LOST)
    agg = bags.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_baggage"),
        F.count_if(bad).alias("delayed_lost_baggage"),
    )
    return agg.withColumn(
        "delayed_lost_percentage",
        F.col("delayed_lost_baggage").cast("double") * F.lit(100.0) / F.col("total_baggage").cast("double"),
    ).orderBy(F.desc("delayed_lost_percentage"), F.asc_nulls_last(key))


def airport_status_counts_from(located: DataFrame) -> DataFrame:
    """Located bags per (airport, status), null status kept, by airport then most frequent status."""
    return located.select("airport_code", "status", F.col("bags").cast("long").alias("bag_count")).orderBy(
        "airport_code", F.desc("bag_count"), F.asc_nulls_last("status")
    )


def airport_status_counts(bags: DataFrame, airports: DataFrame) -> DataFrame:
    """Located bags per airport and status: the stacked-bar view of every located airport."""
    return airport_status_counts_from(located_status_counts(bag_status_counts(bags), airports))


def affected_passengers(bags: DataFrame) -> DataFrame:
    """Passengers with a delayed or lost bag: all their bags, the delayed and the lost ones."""
    counts = bags.where(F.col("passenger_id").isNotNull()).groupBy("passenger_id").agg(
        F.count(F.lit(1)).alias("total_baggage"),
        *[F.count_if(F.col("status") == status).alias(f"{status.lower()}_baggage") for status in DELAYED_OR_LOST],
    )
    return counts.where("delayed_baggage + lost_baggage > 0")


def daily_delayed_lost_rate(scans: DataFrame) -> DataFrame:
    """Per date and airport of the scans: distinct bags, and those scanned as delayed or lost there that day."""
    bad = F.coalesce(F.col("status").isin(*DELAYED_OR_LOST), F.lit(False))
    per_bag = scans.groupBy("date", "airport_code", "baggage_id").agg(F.bool_or(bad).alias("bad"))
    return (
        per_bag.groupBy("date", "airport_code")
        .agg(F.count(F.lit(1)).alias("total_baggage"), F.count_if("bad").alias("delayed_lost_baggage"))
        .withColumn("delayed_lost_percentage", F.lit(100.0) * F.col("delayed_lost_baggage") / F.col("total_baggage"))
    )

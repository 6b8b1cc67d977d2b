"""Reports on whole journeys: where bags stayed and moved, hourly backlogs, and the risk of a later delay or loss.

A tag that scanners use for self-tests can hold a large share of all scans.  No window or group therefore takes
in all scans of one bag: scans are put in order within blocks of a bag's history, and the blocks' sums are then
carried on from block to block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.functions.clock import event_seconds
from tagtrail.operators.reports import DELAYED_OR_LOST
from tagtrail.operators.scans import event_text

# Arrival numbers per block where arrival decides the order.
BLOCK = 1_000_000

# Scans that a rate of the group above counts as, when a group's own rate is estimated.
PRIOR_SCANS = 10.0


def _missing() -> Column:
    return F.coalesce(F.col("status").isin(*DELAYED_OR_LOST), F.lit(False))


def bag_stays(scans: DataFrame) -> DataFrame:
    """Each bag's journey: one row per stay, a longest run of consecutive scans at one airport.

    The date and time of the scans decide, and arrival among equal ones, so a late scan takes its true place.
    Scans without date, time or airport are left out; repeated deliveries must have been removed.  ``missing``
    tells whether a scan of the stay reported the bag delayed or lost.
    """
    at = event_text(F.col("date"), F.col("time"))
    timed = scans.select("baggage_id", "seq", "airport_code", "status", _missing().alias("missing"), at.alias("at"))
    timed = timed.where("at is not null and airport_code is not null").withColumn("hour", F.substring("at", 1, 13))

    # Runs within each hour of a bag, numbered from 0.
    in_hour = Window.partitionBy("baggage_id", "hour").orderBy("at", "seq")
    turned = F.coalesce((F.col("airport_code") != F.lag("airport_code").over(in_hour)).cast("int"), F.lit(0))
    runs = (
        timed.withColumn("turned", turned)
        .withColumn("run", F.sum("turned").over(in_hour))
        .groupBy("baggage_id", "hour", "run", "airport_code")
        .agg(
            F.min("at").alias("first_scan"),
            F.max(F.struct("at", "seq", "status")).alias("last"),
            F.count(F.lit(1)).alias("scans"),
            F.bool_or("missing").alias("missing"),
        )
    )

    # The number of the stay that each hour begins with; it may have begun in an earlier hour.
    by_hour = Window.partitionBy("baggage_id").orderBy("hour")
    hours = runs.groupBy("baggage_id", "hour").agg(
        F.min_by("airport_code", "run").alias("first_code"),
        F.max_by("airport_code", "run").alias("last_code"),
        F.max("run").alias("turns"),
    )
    arrived = F.coalesce((F.col("first_code") != F.lag("last_code").over(by_hour)).cast("int"), F.lit(0))
    so_far = F.sum(F.col("arrived") + F.col("turns")).over(by_hour)
    begun = hours.withColumn("arrived", arrived).select("baggage_id", "hour", (so_far - F.col("turns") + 1).alias("begun"))
    return (
        runs.join(begun, ["baggage_id", "hour"])
        .groupBy("baggage_id", (F.col("begun") + F.col("run")).cast("int").alias("stop"), "airport_code")
        .agg(
            F.min("first_scan").alias("first_scan"),
            F.max("last").alias("last"),
            F.sum("scans").alias("scans"),
            F.bool_or("missing").alias("missing"),
        )
        .select(
            "baggage_id",
            "stop",
            "airport_code",
            "first_scan",
            F.col("last.at").alias("last_scan"),
            "scans",
            F.col("last.status").alias("last_status"),
            "missing",
        )
    )


def bag_movements(stays: DataFrame) -> DataFrame:
    """Per route: moves of bags from one stay to the next, their median seconds, and the share of missing bags.

    A bag counts as delayed or lost on a route if a scan in either stay of such a move says so.  Each stay is the
    end of one move and the start of the next, so moves are put together by their number, without a join.
    """
    stay = F.struct("airport_code", "first_scan", "last_scan", "missing")
    moves = (
        stays.withColumn("is_end", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy("baggage_id", (F.col("stop") - F.col("is_end")).alias("move"))
        .agg(F.max(F.when(F.col("is_end") == 0, stay)).alias("left"), F.max(F.when(F.col("is_end") == 1, stay)).alias("reached"))
        .where("left is not null and reached is not null")
    )

    def seconds(text: str) -> Column:
        return event_seconds(F.substring(text, 1, 10).cast("date"), F.substring(text, 12, 8))

    missing_bag = F.when(F.col("left.missing") | F.col("reached.missing"), F.col("baggage_id"))
    return (
        moves.select(
            F.col("left.airport_code").alias("from_airport"),
            F.col("reached.airport_code").alias("to_airport"),
            (seconds("reached.first_scan") - seconds("left.last_scan")).alias("seconds"),
            "baggage_id",
            missing_bag.alias("missing_bag"),
        )
        .groupBy("from_airport", "to_airport")
        .agg(
            F.count(F.lit(1)).alias("moves"),
            F.percentile("seconds", F.lit(0.5)).alias("median_seconds"),
            F.count_distinct("baggage_id").alias("total_baggage"),
            F.count_distinct("missing_bag").alias("delayed_lost_baggage"),
        )
        .withColumn("delayed_lost_percentage", F.col("delayed_lost_baggage") * F.lit(100.0) / F.col("total_baggage"))
    )


def hourly_bag_changes(stored: DataFrame, scans: DataFrame) -> DataFrame:
    """How each hour of arrivals changes the airports' numbers of bags: (hour, airport_code, bags, missing).

    ``hour`` counts from 1970; it is null for the stored bags that the first hour starts from.  A bag that moves takes
    one from its old airport and adds one to its new.  Every hour with a scan has a row, if only of zeros.
    """
    state = F.struct("from_topic", "seq", "airport_code", "missing")
    hour = F.floor(F.unix_seconds("broker_ts") / 3600)
    columns = ("baggage_id", "seq", "airport_code", _missing().alias("missing"))
    tagged = stored.select(*columns, F.lit(0).alias("from_topic"), F.lit(None).cast("long").alias("hour")).unionByName(
        scans.select(*columns, F.lit(1).alias("from_topic"), hour.alias("hour"))
    )
    # A bag has at most one row per hour here, however often it was scanned.
    per_hour = tagged.groupBy("baggage_id", "hour").agg(F.max(state).alias("state"))
    history = Window.partitionBy("baggage_id").orderBy(F.col("hour").asc_nulls_first())
    start = Window.unboundedPreceding
    steps = per_hour.select(
        "hour",
        F.max("state").over(history.rowsBetween(start, Window.currentRow)).alias("new"),
        F.max("state").over(history.rowsBetween(start, -1)).alias("old"),
    )

    def change(row: str, bags: int) -> Column:
        missing = F.col(f"{row}.missing").cast("long") * bags
        return F.struct("hour", F.col(f"{row}.airport_code"), F.lit(bags).cast("long").alias("bags"), missing.alias("missing"))

    left = F.when(F.col("old").isNotNull(), change("old", -1)).otherwise(change("new", 0))
    return (
        steps.select(F.inline(F.array(left, change("new", 1))))
        .groupBy("hour", "airport_code")
        .agg(F.sum("bags").alias("bags"), F.sum("missing").alias("missing"))
    )


def hourly_delayed_lost_backlog(changes: DataFrame) -> DataFrame:
    """Bags, and delayed or lost ones, per airport as they stood at the end of every hour with arrivals.

    Takes ``hourly_bag_changes``, read three times.  An airport's numbers hold until its next change.
    """
    first, last = changes.agg(F.min("hour"), F.max("hour")).first()
    history = Window.partitionBy("airport_code").orderBy(F.col("hour").asc_nulls_first())
    return (
        changes.select(
            "airport_code",
            F.coalesce("hour", F.lit(first).cast("long")).alias("since"),
            F.coalesce(F.lead("hour").over(history) - 1, F.lit(last).cast("long")).alias("until"),
            F.sum("bags").over(history).alias("total_baggage"),
            F.sum("missing").over(history).alias("delayed_lost_baggage"),
        )
        .where("since <= until and total_baggage > 0")
        .withColumn("hour", F.explode(F.sequence("since", "until")))
        .join(changes.select("hour").distinct(), "hour", "left_semi")
        .select(
            F.timestamp_seconds((F.col("hour") + 1) * 3600).alias("as_of"),
            "airport_code",
            "total_baggage",
            "delayed_lost_baggage",
            (F.col("delayed_lost_baggage") * F.lit(100.0) / F.col("total_baggage")).alias("delayed_lost_percentage"),
        )
    )


def scans_with_outcome(scans: DataFrame, cutoff: Column, block: int = BLOCK) -> DataFrame:
    """Each scan with what a risk estimate needs: (seq, baggage_id, status, missing, known, stage, ends_badly).

    ``known`` scans arrived before ``cutoff``.  ``stage`` is the number of the bag's scans so far; 8 to 15 count as one
    stage and so do more.  ``ends_badly`` tells whether a later known scan reports the bag delayed or lost.
    """
    known = scans.select("seq", "baggage_id", "status", _missing().alias("missing"), (F.col("broker_ts") < cutoff).alias("known"))
    known = known.withColumn("block", F.floor(F.col("seq") / block))
    by_block = Window.partitionBy("baggage_id").orderBy("block")
    all_blocks = by_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    blocks = (
        known.groupBy("baggage_id", "block")
        .agg(F.count(F.lit(1)).alias("scans"), F.max(F.when(F.col("missing") & F.col("known"), F.col("seq"))).alias("last_missing"))
        .select(
            "baggage_id",
            "block",
            (F.sum("scans").over(by_block) - F.col("scans")).alias("before"),
            F.max("last_missing").over(all_blocks).alias("last_missing"),
        )
    )
    in_block = Window.partitionBy("baggage_id", "block").orderBy("seq")
    so_far = F.col("before") + F.col("place")
    return (
        known.withColumn("place", F.row_number().over(in_block))
        .join(blocks, ["baggage_id", "block"])
        .select(
            "seq",
            "baggage_id",
            "status",
            "missing",
            "known",
            F.when(so_far >= 16, 16).when(so_far >= 8, 8).otherwise(so_far).cast("int").alias("stage"),
            F.coalesce(F.col("last_missing") > F.col("seq"), F.lit(False)).alias("ends_badly"),
        )
    )


def delay_risk(scans: DataFrame) -> DataFrame:
    """For each scan after the cut-off of ``scans_with_outcome``: how likely the bag is reported delayed or lost later.

    The risk is the share of known scans with the same status at the same stage of the journey that ended badly.  Small
    groups lean on their stage's share, and rare stages on that of all scans, so the risk is never 0 or 1.
    """
    usual = scans.where("not missing")

    def counts(*keys: str) -> DataFrame:
        return usual.where("known").groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_if("ends_badly").alias("bad"))

    n, bad = counts().first()
    overall = (bad + 0.5) / (n + 1)

    def rate(above: Column) -> Column:
        return (F.coalesce("bad", F.lit(0)) + above * PRIOR_SCANS) / (F.coalesce("n", F.lit(0)) + PRIOR_SCANS)

    stages = counts("stage").select("stage", rate(F.lit(overall)).alias("stage_risk"))
    groups = counts("stage", "status").withColumnsRenamed({"stage": "group_stage", "status": "group_status"})
    same = (F.col("stage") == F.col("group_stage")) & F.col("status").eqNullSafe(F.col("group_status"))
    return (
        usual.where("not known")
        .join(stages, "stage", "left")
        .join(groups, same, "left")
        .select("seq", "baggage_id", rate(F.coalesce("stage_risk", F.lit(overall))).alias("risk"))
    )

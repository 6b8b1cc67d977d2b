"""Reports that follow each bag from scan to scan: time spent at airports, and recovery of missing bags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagtrail.functions.clock import event_seconds
from tagtrail.operators.reports import DELAYED_OR_LOST
from tagtrail.operators.scans import event_text

# Arrival numbers per block: the most scans of one bag that a single task puts in order.
BLOCK = 1_000_000


def with_previous_scan(scans: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each scan once, with the bag's scan before it in arrival order as the struct ``previous``.

    ``previous`` is null for a bag's first scan.  A tag that scanners use for self-tests can hold a large
    share of all scans, so no window spans a whole bag: scans are put in order within blocks of ``seq``,
    and only the first and last scan of every block are compared across blocks.
    """
    row = F.struct(*scans.columns)
    dealt = (
        scans.withColumn("_block", F.floor(F.col("seq") / block))
        .repartition("baggage_id", "_block")
        .dropDuplicates(["baggage_id", "_block", "seq"])
    )
    in_block = Window.partitionBy("baggage_id", "_block").orderBy("seq")
    inside = dealt.select(*scans.columns, F.lag(row).over(in_block).alias("previous")).where("previous is not null")
    ends = dealt.groupBy("baggage_id", "_block").agg(
        F.min_by(row, "seq").alias("first"), F.max_by(row, "seq").alias("last")
    )
    across = Window.partitionBy("baggage_id").orderBy("_block")
    return inside.unionByName(ends.select("first", F.lag("last").over(across).alias("previous")).select("first.*", "previous"))


def bag_dwell_times(scans: DataFrame) -> DataFrame:
    """Per airport: steps between two consecutive scans of a bag there, and their mean and median seconds.

    Steps between two airports, without a date or time, or back in time (a late scan) do not count.  The
    exact median keeps one counter per distinct duration, not per step.
    """
    timed = scans.select("baggage_id", "seq", "airport_code", event_seconds(F.col("date"), F.col("time")).alias("at"))
    seconds = F.col("at") - F.col("previous.at")
    return (
        with_previous_scan(timed)
        .where(F.col("airport_code") == F.col("previous.airport_code"))
        .select("airport_code", seconds.alias("seconds"))
        .where("seconds >= 0")
        .groupBy("airport_code")
        .agg(
            F.count(F.lit(1)).alias("steps"),
            F.avg("seconds").alias("mean_seconds"),
            F.percentile("seconds", F.lit(0.5)).alias("median_seconds"),
        )
    )


def delayed_lost_recovery(scans: DataFrame) -> DataFrame:
    """Per airport: cases of a delayed or lost bag, how many ended, and the median seconds until they did.

    A case is a run of delayed or lost scans of one bag.  It belongs to the airport of its first scan and
    ends with the bag's next scan of any other status, null included.  Durations that are negative or
    lack a date or time are left out of the median.
    """
    flagged = scans.select(
        "baggage_id",
        "seq",
        "airport_code",
        event_seconds(F.col("date"), F.col("time")).alias("at"),
        F.coalesce(F.col("status").isin(*DELAYED_OR_LOST), F.lit(False)).alias("missing"),
    )
    # The scans where a case starts or ends; they alternate for each bag, a start first.
    turns = (
        with_previous_scan(flagged)
        .where(F.col("missing") != F.coalesce(F.col("previous.missing"), F.lit(False)))
        .drop("previous")
    )
    seconds = F.col("at") - F.col("previous.at")
    code = F.when(F.col("missing"), F.col("airport_code")).otherwise(F.col("previous.airport_code"))
    return (
        with_previous_scan(turns)
        .select(code.alias("airport_code"), "missing", F.when(~F.col("missing") & (seconds >= 0), seconds).alias("seconds"))
        .groupBy("airport_code")
        .agg(
            F.count_if("missing").alias("cases"),
            F.count_if(~F.col("missing")).alias("recovered"),
            F.percentile("seconds", F.lit(0.5)).alias("median_seconds"),
        )
    )


def delayed_lost_alerts(scans: DataFrame, stored: DataFrame) -> DataFrame:
    """Scans that report a bag newly delayed or lost, with the bag's status before.

    ``stored`` holds the bags' rows before these scans: the status before a bag's first scan is the stored one, and
    scans that arrived no later than a row set by the topic are repeats and raise nothing.
    """
    known = stored.select(
        "baggage_id", F.col("status").alias("stored_status"), F.when(F.col("from_topic"), F.col("seq")).alias("seen")
    )
    fresh = scans.join(known, "baggage_id", "left").where("seen is null or seq > seen").drop("seen")
    before = F.when(F.col("previous").isNull(), F.col("stored_status")).otherwise(F.col("previous.status"))
    return (
        with_previous_scan(fresh)
        .withColumn("previous_status", before)
        .where(F.col("status").isin(*DELAYED_OR_LOST) & ~F.col("status").eqNullSafe(F.col("previous_status")))
        .select(
            "seq", "baggage_id", "passenger_id", "airport_code", "scanner_location", "flight_number", "status", "previous_status"
        )
    )


def unscreened_bags(scans: DataFrame) -> DataFrame:
    """Bags loaded on a plane without a security clearance at or before their first loading.

    The date and time of the scans decide, not their arrival.  Of several first loadings at one time, the one that
    arrived first is shown.  ``cleared_at`` is the first clearance, which came too late, or null.
    """
    shown = ("passenger_id", "airport_code", "scanner_location", "flight_number")
    at = event_text(F.col("date"), F.col("time"))
    timed = scans.select("baggage_id", "status", "seq", *shown, at.alias("at")).where("at is not null")
    loading = F.when(F.col("status") == "Loaded on Plane", F.struct("at", "seq"))
    return (
        timed.groupBy("baggage_id")
        .agg(
            F.min_by(F.struct(*shown, F.col("at").alias("loaded_at")), loading).alias("loading"),
            F.min(F.when(F.col("status") == "Security Cleared", F.col("at"))).alias("cleared_at"),
        )
        .where("loading is not null and (cleared_at is null or cleared_at > loading.loaded_at)")
        .select("baggage_id", "loading.*", "cleared_at")
    )

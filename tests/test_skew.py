"""Hot keys: a bag or an airport holding a third of all rows gives the same results, spread out."""

from __future__ import annotations

from helpers import airport_table, bag_table, message, raw_messages, rows_of
from pyspark.sql import functions as F

from tagtrail.operators import reports as R
from tagtrail.operators import scans as S


def test_hot_bag_folds_to_its_last_arrival(spark):
    # A made-up topic in which one self-test tag sends a third of all messages.
    bodies = []
    for i in range(3000):
        tag = "BAG0000000000" if i % 3 == 0 else f"BAG{i:010d}"
        bodies.append(
            message(
                baggage_id=tag, passenger_id=f"PAX{i}", scanner_location="Scanner", airport_code="QHB",
                date="2026-03-02", time=f"{(i // 3600) % 24:02d}:{(i // 60) % 60:02d}:{i % 60:02d}",
                flight_number="FL1", status="In Transit",
            )
        )
    raw = raw_messages(spark, bodies).repartition(7)
    folded = S.latest_per_bag(S.valid_scans(S.decode_scans(raw)))
    hot = folded.filter(F.col("baggage_id") == "BAG0000000000").first()
    assert hot["seq"] == 2998 and hot["passenger_id"] == "PAX2997"
    assert folded.count() == 2001
    plan = folded._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan


def test_shuffled_join_equals_broadcast_join(spark):
    airports = airport_table(spark, [("QHB", "Hub", 1.0, 2.0), ("AAA", "Other", 3.0, 4.0), ("NNN", None, 0.0, 0.0)])
    rows = [
        (f"BAG{i}", None, "Desk", "QHB" if i % 3 else ("AAA" if i % 2 else "NNN"), None, None, "FL", "Lost", i)
        for i in range(600)
    ]
    located = rows_of(R.locate_bags(bag_table(spark, rows), airports))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert rows_of(R.locate_bags(bag_table(spark, rows), airports)) == located
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)

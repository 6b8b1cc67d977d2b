"""Snapshot tables publish whole snapshots only."""

from __future__ import annotations

import pytest
from helpers import airport_table, rows_of
from pyspark.sql import functions as F

from tagtrail.schemas import AIRPORTS
from tagtrail.sources.tables import SnapshotTable


def test_failed_write_leaves_previous_snapshot_current(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/airports", AIRPORTS)
    first = airport_table(spark, [("IST", "Istanbul", 41.0, 29.0)])
    assert table.write(first) == 0
    failing = first.withColumn("airport_name", F.raise_error(F.lit("write interrupted")).cast("string"))
    with pytest.raises(Exception):
        table.write(failing)
    assert table.current_version() == 0
    assert rows_of(table.read()) == [("IST", "Istanbul", 41.0, 29.0)]
    # The next successful write takes a fresh version, never the failed folder.
    assert table.write(airport_table(spark, [("SAW", None, 40.9, 29.3)])) == 2
    assert rows_of(table.read()) == [("SAW", None, 40.9, 29.3)]
    assert rows_of(table.read(0)) == [("IST", "Istanbul", 41.0, 29.0)]


def test_ensure_creates_an_empty_table_once(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/empty", AIRPORTS)
    table.ensure()
    table.ensure()
    assert table.current_version() == 0
    assert table.read().count() == 0
    assert [(f.name, f.dataType) for f in table.read().schema] == [(f.name, f.dataType) for f in AIRPORTS]


def test_upsert_reads_and_writes_the_same_table(spark, scratch):
    from helpers import bag_table

    from tagtrail.operators.scans import upsert_bags
    from tagtrail.schemas import BAGS

    table = SnapshotTable(spark, f"{scratch}/bags", BAGS)
    table.write(bag_table(spark, [("BAG1", "PAX1", "Desk", "IST", None, None, "FL1", "Delayed", 9)]))
    update = bag_table(spark, [("BAG1", None, None, None, None, None, None, None, 3)])
    table.write(upsert_bags(table.read(), update))
    # The scan replaces the whole row even though the stored seq is larger.
    assert rows_of(table.read()) == [("BAG1", None, None, None, None, None, None, None, 3)]

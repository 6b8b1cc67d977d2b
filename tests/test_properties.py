"""Laws the jobs must keep whatever the data: reloads, totals, shares and partitioning."""

from __future__ import annotations

import pytest
from helpers import rows_of
from pyspark.sql import functions as F

from tagtrail.operators import airports as A
from tagtrail.operators import reports as R
from tagtrail.operators import scans as S
from tagtrail.plans import airport_load, inputs
from tagtrail.schemas import AIRPORTS
from tagtrail.sources.tables import SnapshotTable


@pytest.fixture(scope="module")
def odd(test_data_root):
    return f"{test_data_root}/odd"


def test_second_airport_load_adds_nothing(spark, odd, scratch):
    table = SnapshotTable(spark, f"{scratch}/airports", AIRPORTS)
    table.write(inputs.airport_locations(spark, odd))
    pages = inputs.airport_pages(spark, odd)
    airport_load.load_into(table, pages)
    once = rows_of(table.read())
    airport_load.load_into(table, pages)
    assert rows_of(table.read()) == once
    stored = rows_of(inputs.airport_locations(spark, odd))
    assert set(stored) <= set(once)


def test_rate_totals_sum_to_the_bags(spark, odd):
    bags = inputs.bag_state(spark, odd)
    total = R.delayed_lost_rate(bags).agg(F.sum("total_baggage")).first()[0]
    assert total == bags.count()


def test_shares_sum_to_one_hundred(spark, odd):
    shares = R.airport_distribution(inputs.bag_state(spark, odd), inputs.airport_locations(spark, odd))
    assert shares.agg(F.sum("share_percentage")).first()[0] == pytest.approx(100.0)


def test_load_counts_add_up(spark, odd):
    counts = airport_load.airport_load_counts(spark, odd).first()
    assert counts["records"] == counts["skipped"] + counts["rejected"] + counts["valid"]
    assert counts["inserted"] <= counts["codes"] <= counts["valid"]


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_partitioning_changes_nothing(spark, odd, partitions):
    raw = inputs.scan_messages(spark, odd)
    expected = rows_of(S.latest_per_bag(S.valid_scans(S.decode_scans(raw))))
    shuffled = raw.repartition(partitions, F.rand(seed=partitions))
    assert rows_of(S.latest_per_bag(S.valid_scans(S.decode_scans(shuffled)))) == expected


def test_first_record_survives_reordered_pages(spark, odd):
    pages = inputs.airport_pages(spark, odd)
    expected = rows_of(A.first_per_airport(A.valid_airports(A.flatten_airports(A.parse_pages(pages)))))
    reordered = pages.repartition(4, F.rand(seed=7))
    got = rows_of(A.first_per_airport(A.valid_airports(A.flatten_airports(A.parse_pages(reordered)))))
    assert got == expected

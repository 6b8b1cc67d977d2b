"""The partitioned feed source fetches every page once and applies the end rule afterwards."""

from __future__ import annotations

import json

import pytest
from helpers import rows_of

from tagtrail.operators import airports as A
from tagtrail.sources.airport_http import land_airport_pages


def write_feed(folder, pages: list[dict]) -> str:
    # Made-up feed pages served from files; the URL template names one file per offset.
    for i, page in enumerate(pages):
        (folder / f"page-{i * 100}.json").write_text(json.dumps(page))
    return f"file://{folder}/page-{{offset}}.json"


def record(code: str, lat, lon, name="Airport") -> dict:
    return {"iata_code": code, "airport_name": name, "latitude": lat, "longitude": lon, "icao_code": "X" + code}


def test_pages_after_the_empty_page_are_fetched_but_ignored(spark, tmp_path):
    url = write_feed(
        tmp_path,
        [
            {"pagination": {"offset": 0}, "data": [record("AAA", "1.5", "2.5"), record("BBB", 0, "1")]},
            {"pagination": {"offset": 100}, "data": [record("CCC", 3.25, -4.5)]},
            {"pagination": {"offset": 200}, "data": []},
            {"data": [record("DDD", "5", "6")]},
        ],
    )
    landed = land_airport_pages(spark, url, str(tmp_path / "landed"), first_pages=4, pages_per_task="1")
    assert landed.count() == 4
    parsed = A.parse_pages(landed)
    assert rows_of(A.page_record_counts(parsed)) == [(0, 2), (100, 1)]
    valid = A.valid_airports(A.flatten_airports(parsed))
    assert rows_of(A.first_per_airport(valid)) == [("AAA", "Airport", 1.5, 2.5), ("CCC", "Airport", 3.25, -4.5)]


def test_a_feed_without_end_within_the_bound_fails(spark, tmp_path):
    url = write_feed(tmp_path, [{"data": [record("AAA", "1", "1")]}, {"data": [record("BBB", "2", "2")]}])
    with pytest.raises(RuntimeError, match="did not end"):
        land_airport_pages(spark, url, str(tmp_path / "landed"), max_pages=2)


@pytest.mark.parametrize("length", [1, 2, 3, 5, 9])
def test_rounds_double_until_the_feed_ends(spark, tmp_path, length):
    full = [{"data": [record(f"A{i}", "1", "1")]} for i in range(length)]
    url = write_feed(tmp_path, full + [{"data": []}] * (length + 2))
    landed = land_airport_pages(spark, url, str(tmp_path / "landed"), first_pages=1, pages_per_task="3")
    assert length < landed.count() <= 2 * length + 1
    assert landed.select("page_offset").distinct().count() == landed.count()
    assert A.page_record_counts(A.parse_pages(landed)).count() == length

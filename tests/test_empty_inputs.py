"""Every job runs on empty source tables and returns typed, empty (or zero) results."""

from __future__ import annotations

import pytest

from tagtrail.plans import airport_load, bags, dashboard, publishing, streams
from tagtrail.schemas import AIRPORT_PAGES, AIRPORTS, BAGS, RAW_SCANS, SCAN_LOG

JOBS = [
    dashboard.delayed_lost_rate, dashboard.flight_delayed_lost_rate, dashboard.located_bags,
    dashboard.status_distribution, dashboard.airport_distribution, dashboard.airport_summary,
    dashboard.airport_map_points, dashboard.airport_status_counts, dashboard.unlocated_airport_codes,
    dashboard.delayed_lost_rate_at_hub, dashboard.status_distribution_at_hub, dashboard.airport_map_points_at_hub,
    dashboard.located_bags_at_hub, dashboard.current_status_distribution, dashboard.current_airport_map_points,
    dashboard.current_located_bags, bags.decode_scan_messages, bags.quarantine_scan_messages,
    bags.rebuild_bag_state, bags.refresh_bag_state, bags.bag_state_as_of, bags.bag_state_changes,
    bags.late_arriving_scans, bags.topic_delayed_lost_rate, bags.current_delayed_lost_rate,
    airport_load.read_airport_pages, airport_load.flatten_airport_records, airport_load.valid_airport_records,
    airport_load.quarantine_airport_records, airport_load.first_airport_per_code, airport_load.new_airport_codes,
    airport_load.conflicting_airport_records, airport_load.load_airport_locations, publishing.scan_date_time,
    publishing.publish_scan_log, streams.ingest_scan_stream, streams.live_delayed_lost_rate,
    streams.bag_state_updates, streams.publish_scan_stream, streams.live_status_distribution,
    bags.stale_bags, bags.affected_passengers, bags.daily_delayed_lost_rate,
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in [
        ("scan_messages", RAW_SCANS), ("scan_log", SCAN_LOG), ("bag_state", BAGS),
        ("airport_pages", AIRPORT_PAGES), ("airport_locations", AIRPORTS),
    ]:
        spark.createDataFrame([], schema).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_job_is_empty_on_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_counts_and_choices_on_empty_tables(spark, empty_dir):
    counts = dict(bags.scan_ingest_counts(spark, empty_dir).collect())
    assert counts == {k: 0 for k in ("input", "distinct", "valid", "malformed", "missing_field", "null_key", "bad_timestamp")}
    load = airport_load.airport_load_counts(spark, empty_dir).first().asDict()
    assert load == {"pages_read": 0, "end_page_offset": None, "records": 0, "skipped": 0, "rejected": 0,
                    "valid": 0, "codes": 0, "inserted": 0}
    assert [tuple(r) for r in dashboard.airport_choices(spark, empty_dir).collect()] == [(0, "All")]

"""Every job with a SQL restatement returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest
from helpers import duckdb_rows, rows_of

from tagtrail.plans import airport_load, bags, dashboard, publishing, streams

# (job, SQL restatement) pairs; the streaming jobs are compared with the
# batch result their stream must converge to.
PAIRS = {
    "read_airport_pages": (airport_load.read_airport_pages, airport_load.AIRPORT_PAGES_READ_SQL),
    "flatten_airport_records": (airport_load.flatten_airport_records, airport_load.FLAT_AIRPORT_RECORDS_SQL),
    "valid_airport_records": (airport_load.valid_airport_records, airport_load.VALID_AIRPORT_RECORDS_SQL),
    "quarantine_airport_records": (airport_load.quarantine_airport_records, airport_load.REJECTED_AIRPORT_RECORDS_SQL),
    "first_airport_per_code": (airport_load.first_airport_per_code, airport_load.FIRST_AIRPORT_PER_CODE_SQL),
    "new_airport_codes": (airport_load.new_airport_codes, airport_load.NEW_AIRPORT_CODES_SQL),
    "load_airport_locations": (airport_load.load_airport_locations, airport_load.LOADED_AIRPORT_LOCATIONS_SQL),
    "airport_load_counts": (airport_load.airport_load_counts, airport_load.AIRPORT_LOAD_COUNTS_SQL),
    "conflicting_airport_records": (
        airport_load.conflicting_airport_records,
        airport_load.CONFLICTING_AIRPORT_RECORDS_SQL,
    ),
    "scan_date_time": (publishing.scan_date_time, publishing.SCAN_DATE_TIME_SQL),
    "delayed_lost_rate": (dashboard.delayed_lost_rate, dashboard.DELAYED_LOST_RATE_SQL),
    "located_bags": (dashboard.located_bags, dashboard.LOCATED_BAGS_SQL),
    "status_distribution": (dashboard.status_distribution, dashboard.STATUS_DISTRIBUTION_SQL),
    "airport_distribution": (dashboard.airport_distribution, dashboard.AIRPORT_DISTRIBUTION_SQL),
    "airport_summary": (dashboard.airport_summary, dashboard.AIRPORT_SUMMARY_SQL),
    "airport_map_points": (dashboard.airport_map_points, dashboard.AIRPORT_MAP_POINTS_SQL),
    "airport_choices": (dashboard.airport_choices, dashboard.AIRPORT_CHOICES_SQL),
    "unlocated_airport_codes": (dashboard.unlocated_airport_codes, dashboard.UNLOCATED_AIRPORT_CODES_SQL),
    "flight_delayed_lost_rate": (dashboard.flight_delayed_lost_rate, dashboard.FLIGHT_DELAYED_LOST_RATE_SQL),
    "airport_status_counts": (dashboard.airport_status_counts, dashboard.AIRPORT_STATUS_COUNTS_SQL),
    "delayed_lost_rate_at_hub": (dashboard.delayed_lost_rate_at_hub, dashboard.DELAYED_LOST_RATE_AT_HUB_SQL),
    "status_distribution_at_hub": (dashboard.status_distribution_at_hub, dashboard.STATUS_DISTRIBUTION_AT_HUB_SQL),
    "airport_map_points_at_hub": (dashboard.airport_map_points_at_hub, dashboard.AIRPORT_MAP_POINTS_AT_HUB_SQL),
    "located_bags_at_hub": (dashboard.located_bags_at_hub, dashboard.LOCATED_BAGS_AT_HUB_SQL),
    "decode_scan_messages": (bags.decode_scan_messages, bags.DECODED_SCAN_MESSAGES_SQL),
    "quarantine_scan_messages": (bags.quarantine_scan_messages, bags.REJECTED_SCAN_MESSAGES_SQL),
    "scan_ingest_counts": (bags.scan_ingest_counts, bags.SCAN_INGEST_COUNTS_SQL),
    "rebuild_bag_state": (bags.rebuild_bag_state, bags.REBUILT_BAG_STATE_SQL),
    "refresh_bag_state": (bags.refresh_bag_state, bags.REFRESHED_BAG_STATE_SQL),
    "bag_state_as_of": (bags.bag_state_as_of, bags.BAG_STATE_AS_OF_SQL),
    "bag_state_changes": (bags.bag_state_changes, bags.BAG_STATE_CHANGES_SQL),
    "late_arriving_scans": (bags.late_arriving_scans, bags.LATE_ARRIVING_SCANS_SQL),
    "bag_dwell_times": (bags.bag_dwell_times, bags.BAG_DWELL_TIMES_SQL),
    "delayed_lost_recovery": (bags.delayed_lost_recovery, bags.DELAYED_LOST_RECOVERY_SQL),
    "topic_delayed_lost_rate": (bags.topic_delayed_lost_rate, bags.TOPIC_DELAYED_LOST_RATE_SQL),
    "current_delayed_lost_rate": (bags.current_delayed_lost_rate, bags.CURRENT_DELAYED_LOST_RATE_SQL),
    "current_status_distribution": (dashboard.current_status_distribution, dashboard.CURRENT_STATUS_DISTRIBUTION_SQL),
    "current_airport_map_points": (dashboard.current_airport_map_points, dashboard.CURRENT_AIRPORT_MAP_POINTS_SQL),
    "current_located_bags": (dashboard.current_located_bags, dashboard.CURRENT_LOCATED_BAGS_SQL),
    "ingest_scan_stream": (streams.ingest_scan_stream, bags.REFRESHED_BAG_STATE_SQL),
    "bag_state_updates": (streams.bag_state_updates, bags.REBUILT_BAG_STATE_SQL),
    "live_delayed_lost_rate": (streams.live_delayed_lost_rate, bags.CURRENT_DELAYED_LOST_RATE_SQL),
    "live_status_distribution": (streams.live_status_distribution, dashboard.REFRESHED_STATUS_DISTRIBUTION_SQL),
}

ORDERED = {
    "delayed_lost_rate", "status_distribution", "airport_distribution", "airport_summary", "airport_map_points",
    "airport_choices", "delayed_lost_rate_at_hub", "status_distribution_at_hub", "topic_delayed_lost_rate",
    "current_delayed_lost_rate", "current_status_distribution", "current_airport_map_points",
    "live_delayed_lost_rate", "live_status_distribution", "flight_delayed_lost_rate", "airport_status_counts",
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_its_sql_restatement(spark, test_data_root, name):
    # The small copy of the tables with nulls, repeated rows and repeated keys.
    data_dir = f"{test_data_root}/odd"
    job, sql = PAIRS[name]
    ordered = name in ORDERED
    # Ordered reports must also agree row by row, ties included.
    assert rows_of(job(spark, data_dir), ordered) == duckdb_rows(data_dir, sql, ordered)

"""Hand-derived results on a small scan topic and airport feed.

The scans and pages below are made up for the test.  Line numbers of the
scans are their ``seq``; each line pins one rule, noted beside it.
"""

from __future__ import annotations

import json

import pytest
from helpers import airport_table, bag_table, pages, raw_messages, rows_of

from tagtrail.operators import airports as A
from tagtrail.operators import reports as R
from tagtrail.operators import scans as S
from tagtrail.plans.dashboard import build_dashboard

SCANS = [
    '{"baggage_id":"BAG1","passenger_id":"PAX1","scanner_location":"Desk","airport_code":"IST","date":"2024-03-01","time":"08:00:00","flight_number":"FL1","status":"Checked-in"}',
    '{"baggage_id":"BAG2","passenger_id":"PAX2","scanner_location":"Desk","airport_code":"IST","date":"2024-03-01","time":"08:00:10","flight_number":"FL2","status":"Lost"}',
    # Overwrite inside one batch, passenger included.
    '{"baggage_id":"BAG1","passenger_id":"PAX9","scanner_location":"Belt","airport_code":"LHR","date":"2024-03-01","time":"08:00:20","flight_number":"FL3","status":"Delayed"}',
    # An absent flight number becomes N/A.
    '{"baggage_id":"BAG3","passenger_id":"PAX3","scanner_location":"Desk","airport_code":"IST","date":"2024-03-01","time":"08:00:30","status":"Delayed"}',
    # An older event time still wins; an explicit null stays null.
    '{"baggage_id":"BAG2","passenger_id":"PAX2","scanner_location":"Desk","airport_code":"IST","date":"2024-03-01","time":"07:00:00","flight_number":null,"status":"Picked Up"}',
    # A null status counts in the rate and the shares, not in the status counts.
    '{"baggage_id":"BAG4","passenger_id":"PAX4","scanner_location":"Desk","airport_code":"IST","date":"2024-03-01","time":"08:00:50","flight_number":"FL4","status":null}',
    # An airport without a name.
    '{"baggage_id":"BAG5","passenger_id":"PAX5","scanner_location":"Gate","airport_code":"SAW","date":"2024-03-01","time":"08:01:00","flight_number":"FL5","status":"Lost"}',
    # An unknown airport, a lower-case status and an extra key.
    '{"baggage_id":"BAG6","passenger_id":"PAX6","scanner_location":"Ramp","airport_code":"MEX","date":"2024-03-01","time":"08:01:10","flight_number":"FL6","status":"lost","weight":21}',
    # A null airport.
    '{"baggage_id":"BAG7","passenger_id":"PAX7","scanner_location":"Ramp","airport_code":null,"date":"2024-03-01","time":"08:01:20","flight_number":"FL7","status":"Lost"}',
    '{"baggage_id":"BAG8","passenger_id":"PAX8","scanner_location":"Gate","airport_code":"CDG","date":"2024-03-01","time":"08:01:30","flight_number":"FL8","status":"Lost"}',
    # The last bag leaves CDG, so the CDG group disappears.
    '{"baggage_id":"BAG8","passenger_id":"PAX8","scanner_location":"Belt","airport_code":"LHR","date":"2024-03-01","time":"08:01:40","flight_number":"FL8","status":"On Carousel"}',
]

PAGES = [
    '{"data":[{"iata_code":"IST","airport_name":"Istanbul","latitude":"41.25","longitude":"28.75"},{"iata_code":"LHR","airport_name":"No Latitude","latitude":null,"longitude":"-0.5"},{"iata_code":"SAW","latitude":"41.0","longitude":"29.25"},{"iata_code":"MEX","airport_name":"Numeric Zero","latitude":0,"longitude":-99.0}]}',
    '{"data":[{"iata_code":"IST","airport_name":"Renamed","latitude":"1","longitude":"1"},{"iata_code":"LHR","airport_name":"Heathrow","latitude":51.5,"longitude":-0.5},{"iata_code":"EQX","airport_name":"String Zero","latitude":"0","longitude":"0"},{"iata_code":"CDG","airport_name":"Paris","latitude":"49.0","longitude":"2.5"},{"iata_code":"BUD","airport_name":"Empty String","latitude":"47.5","longitude":""}]}',
    '{"data":[]}',
    '{"data":[{"iata_code":"JFK","airport_name":"Past The End","latitude":"40.5","longitude":"-73.75"}]}',
]


@pytest.fixture(scope="module")
def golden(spark):
    airports = A.load_airports(
        airport_table(spark, []),
        A.first_per_airport(A.valid_airports(A.flatten_airports(A.parse_pages(pages(spark, PAGES))))),
    ).cache()
    bags = S.upsert_bags(bag_table(spark, []), S.valid_scans(S.decode_scans(raw_messages(spark, SCANS)))).cache()
    return bags, airports


def test_airports_first_valid_record_wins(golden):
    _, airports = golden
    assert rows_of(airports) == [
        ("CDG", "Paris", 49.0, 2.5),
        ("EQX", "String Zero", 0.0, 0.0),
        ("IST", "Istanbul", 41.25, 28.75),
        ("LHR", "Heathrow", 51.5, -0.5),
        ("SAW", None, 41.0, 29.25),
    ]


def test_bags_last_arrival_wins_whole_row(golden):
    bags, _ = golden
    got = rows_of(bags.select("baggage_id", "passenger_id", "airport_code", "flight_number", "status", "seq"))
    assert got == [
        ("BAG1", "PAX9", "LHR", "FL3", "Delayed", 3),
        ("BAG2", "PAX2", "IST", None, "Picked Up", 5),
        ("BAG3", "PAX3", "IST", "N/A", "Delayed", 4),
        ("BAG4", "PAX4", "IST", "FL4", None, 6),
        ("BAG5", "PAX5", "SAW", "FL5", "Lost", 7),
        ("BAG6", "PAX6", "MEX", "FL6", "lost", 8),
        ("BAG7", "PAX7", None, "FL7", "Lost", 9),
        ("BAG8", "PAX8", "LHR", "FL8", "On Carousel", 11),
    ]


def test_located_bags(golden):
    bags, airports = golden
    assert rows_of(R.locate_bags(bags, airports).select("baggage_id")) == [
        ("BAG1",), ("BAG2",), ("BAG3",), ("BAG4",), ("BAG8",)
    ]


def test_rate_report_in_order(golden):
    bags, _ = golden
    got = [tuple(r) for r in R.delayed_lost_rate(bags).collect()]
    assert got == [
        ("SAW", 1, 1, 100.0),
        (None, 1, 1, 100.0),
        ("LHR", 2, 1, 50.0),
        ("IST", 3, 1, 100.0 / 3),
        ("MEX", 1, 0, 0.0),
    ]


def test_dashboard_for_all_and_for_one_airport(golden):
    bags, airports = golden
    every = build_dashboard(bags, airports)
    assert [tuple(r) for r in every.status_distribution.collect()] == [
        ("Delayed", 2), ("On Carousel", 1), ("Picked Up", 1)
    ]
    assert [tuple(r) for r in every.airport_distribution.collect()] == [("IST", 3, 60.0), ("LHR", 2, 40.0)]
    assert [tuple(r) for r in every.airport_map_points.collect()] == [
        ("IST", 41.25, 28.75, "Istanbul", 2, 100.0 / 3),
        ("LHR", 51.5, -0.5, "Heathrow", 2, 50.0),
    ]
    assert [tuple(r) for r in every.airport_choices.collect()] == [(0, "All"), (1, "IST"), (2, "LHR")]

    ist = build_dashboard(bags, airports, "IST")
    assert [tuple(r) for r in ist.status_distribution.collect()] == [("Delayed", 1), ("Picked Up", 1)]
    assert [tuple(r) for r in ist.delayed_lost_rate.collect()] == [("IST", 3, 1, 100.0 / 3)]
    # The airport shares and the choice list ignore the selection.
    assert [tuple(r) for r in ist.airport_distribution.collect()] == [("IST", 3, 60.0), ("LHR", 2, 40.0)]
    assert [tuple(r) for r in ist.airport_choices.collect()] == [(0, "All"), (1, "IST"), (2, "LHR")]
    assert ist.as_rows().filter("report = 'located_bags'").count() == 3


def test_no_bags_gives_empty_typed_reports(spark, golden):
    _, airports = golden
    empty = build_dashboard(bag_table(spark, []), airports)
    assert empty.delayed_lost_rate.count() == 0
    assert empty.status_distribution.count() == 0
    assert [tuple(r) for r in empty.airport_choices.collect()] == [(0, "All")]


def test_unlocated_codes(golden):
    bags, airports = golden
    assert rows_of(R.unlocated_airport_codes(bags, airports)) == [
        ("MEX", "unknown_code", 1),
        ("SAW", "no_name", 1),
        (None, "null_code", 1),
    ]


def test_dashboard_rows_keep_each_report_order(golden):
    bags, airports = golden
    rows = build_dashboard(bags, airports).as_rows()
    assert rows.columns == ["report", "selection", "position", "row"]
    rates = [(r["position"], r["row"]) for r in rows.filter("report = 'delayed_lost_rate'").collect()]
    codes = [json.loads(row)["airport_code"] for _, row in sorted(rates)]
    assert codes == ["SAW", None, "LHR", "IST", "MEX"]
    assert rows.filter("report = 'located_bags'").filter("position IS NOT NULL").count() == 0

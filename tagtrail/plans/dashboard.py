"""Dashboard reports over the stored tables, for all airports or one selection.

The reports read one snapshot of the bag table and one of the airport
table.  The rate report covers every bag; the status counts, airport
shares, airport summary, map points and selection list cover located bags.
The selection applies to the detail rows, the rates, the status counts and
the map points, never to the airport shares or the selection list.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagtrail.operators import reports
from tagtrail.plans import airport_load, bags, inputs

# The network's hub airport: the single-airport view the dashboard opens on.
HUB_AIRPORT = "QHB"

# The values that a row of any ordered report may have.
REPORT_VALUES = {
    "item": "string",
    "bags": "bigint",
    "delayed_lost_baggage": "bigint",
    "percentage": "double",
    "airport_name": "string",
    "latitude": "double",
    "longitude": "double",
}


@dataclass(frozen=True)
class Dashboard:
    """Every report of the dashboard for one airport selection."""

    selection: str
    located_bags: DataFrame | None  # None when the reports were made from counts
    delayed_lost_rate: DataFrame
    status_distribution: DataFrame
    airport_map_points: DataFrame
    airport_distribution: DataFrame
    airport_choices: DataFrame

    def as_rows(self) -> DataFrame:
        """All reports in one frame: ``report``, ``selection``, ``position`` and each row as JSON text.

        ``position`` numbers the rows of each ordered report from 1 in its
        report order (a window over that report alone, which is bounded by
        the airport table); the detail rows have no order and no position.
        """
        parts = [
            ("located_bags", self.located_bags, None),
            ("delayed_lost_rate", self.delayed_lost_rate, reports.rate_order()),
            ("status_distribution", self.status_distribution, reports.status_order()),
            ("airport_map_points", self.airport_map_points, reports.airport_order()),
            ("airport_distribution", self.airport_distribution, reports.share_order()),
            ("airport_choices", self.airport_choices, reports.choice_order()),
        ]
        frames = []
        for name, df, order in parts:
            position = (
                F.row_number().over(Window.orderBy(*order)) if order is not None else F.lit(None)
            ).cast("int")
            frames.append(
                df.select(
                    F.lit(name).alias("report"),
                    F.lit(self.selection).alias("selection"),
                    position.alias("position"),
                    F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"),
                )
            )
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out


    def as_table(self) -> DataFrame:
        """The ordered reports in one typed table: each row's report, place in it (from 0) and values.

        ``item`` is what the row is about: a status in the status counts, otherwise an airport code.
        Values that a report does not have are null.
        """
        rate = {"bags": "total_baggage", "percentage": "delayed_lost_percentage"}
        parts = [
            ("status_distribution", self.status_distribution, reports.status_order(), {"item": "status", "bags": "bag_count"}),
            ("delayed_lost_rate", self.delayed_lost_rate, reports.rate_order(), rate),
            ("airport_map_points", self.airport_map_points, reports.airport_order(), rate),
            (
                "airport_distribution",
                self.airport_distribution,
                reports.share_order(),
                {"bags": "bag_count", "percentage": "share_percentage"},
            ),
            ("airport_choices", self.airport_choices, reports.choice_order(), {}),
        ]
        frames = []
        for name, df, order, names in parts:
            source = {"item": "airport_code"} | names
            values = []
            for column, kind in REPORT_VALUES.items():
                held = source.get(column, column)
                values.append((F.col(held) if held in df.columns else F.lit(None)).cast(kind).alias(column))
            position = (F.row_number().over(Window.orderBy(*order)) - 1).cast("int")
            frames.append(df.select(F.lit(name).alias("report"), position.alias("position"), *values))
        return reduce(DataFrame.unionByName, frames)


def build_dashboard(bag_rows: DataFrame, airport_rows: DataFrame, selection: str = reports.ALL_AIRPORTS) -> Dashboard:
    """All reports from one bag snapshot and one airport snapshot.

    The bag table is aggregated once into bags per (airport, status), and
    the rest works on that small frame; a query over several reports shares
    its shuffle.  The detail rows are the only row-level join.
    """
    located = reports.locate_bags(reports.for_airport(bag_rows, selection), airport_rows)
    return replace(dashboard_from_counts(reports.bag_status_counts(bag_rows), airport_rows, selection), located_bags=located)


def dashboard_from_counts(counts: DataFrame, airport_rows: DataFrame, selection: str = reports.ALL_AIRPORTS) -> Dashboard:
    """All reports but the detail rows, from the number of bags per (airport, status)."""
    located_counts = reports.located_status_counts(counts, airport_rows)
    selected_counts = reports.for_airport(counts, selection)
    selected_located = reports.for_airport(located_counts, selection)
    rates = reports.delayed_lost_rate_from_counts(selected_counts)
    return Dashboard(
        selection=selection,
        located_bags=None,
        delayed_lost_rate=rates,
        status_distribution=reports.status_distribution_from_counts(selected_located),
        airport_map_points=reports.airport_map_points_from(
            reports.airport_summary_from_counts(selected_located), rates
        ),
        airport_distribution=reports.airport_distribution_from_counts(located_counts),
        airport_choices=reports.airport_choices_from_counts(located_counts),
    )


def dashboard_refresh(spark: SparkSession, data_dir: str, selection: str = reports.ALL_AIRPORTS) -> DataFrame:
    """Every dashboard report for one selection, from one read of each stored table."""
    return build_dashboard(
        inputs.bag_state(spark, data_dir), inputs.airport_locations(spark, data_dir), selection
    ).as_rows()


def dashboard_refresh_at_hub(spark: SparkSession, data_dir: str, airport: str = HUB_AIRPORT) -> DataFrame:
    """The ordered dashboard reports for one selected airport; shares and choices still cover all airports."""
    return build_dashboard(
        inputs.bag_state(spark, data_dir), inputs.airport_locations(spark, data_dir), airport
    ).as_table()


# Reports over the stored tables.


def delayed_lost_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport: bags, delayed-or-lost bags and their percentage, worst first."""
    return reports.delayed_lost_rate(inputs.bag_state(spark, data_dir))


def located_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bags at a known, named airport with the airport's name and coordinates."""
    return reports.locate_bags(inputs.bag_state(spark, data_dir), inputs.airport_locations(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located bags per status, most frequent first."""
    return reports.status_distribution(inputs.bag_state(spark, data_dir), inputs.airport_locations(spark, data_dir))


def airport_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located bags per airport with each airport's share."""
    return reports.airport_distribution(inputs.bag_state(spark, data_dir), inputs.airport_locations(spark, data_dir))


def airport_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per located airport: coordinates, name and located bags with a known status."""
    return reports.airport_summary(inputs.bag_state(spark, data_dir), inputs.airport_locations(spark, data_dir))


def airport_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport summaries with the rate report's delayed-or-lost percentage."""
    return reports.airport_map_points(inputs.bag_state(spark, data_dir), inputs.airport_locations(spark, data_dir))


def airport_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selection list: 'All', then every airport with located bags."""
    return reports.airport_choices(inputs.bag_state(spark, data_dir), inputs.airport_locations(spark, data_dir))


def unlocated_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes of stored bags that cannot be placed on the map, with reason and bag count."""
    return reports.unlocated_airport_codes(inputs.bag_state(spark, data_dir), inputs.airport_locations(spark, data_dir))


def flight_delayed_lost_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight number: bags, delayed-or-lost bags and their percentage, worst first."""
    return reports.delayed_lost_rate_by(inputs.bag_state(spark, data_dir), "flight_number")


def airport_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located bags per airport and status."""
    return reports.airport_status_counts(inputs.bag_state(spark, data_dir), inputs.airport_locations(spark, data_dir))


# The same reports for one selected airport, the hub.


def _hub_bags(spark: SparkSession, data_dir: str, airport: str) -> DataFrame:
    # The bag table has one row per bag, so the selection can filter it at
    # the Parquet scan, before any aggregate.
    return reports.for_airport(inputs.bag_state(spark, data_dir), airport)


def delayed_lost_rate_at_hub(spark: SparkSession, data_dir: str, airport: str = HUB_AIRPORT) -> DataFrame:
    """The rate report's row for one selected airport (exact code match); no row when it has no bags."""
    return reports.delayed_lost_rate(_hub_bags(spark, data_dir, airport))


def status_distribution_at_hub(spark: SparkSession, data_dir: str, airport: str = HUB_AIRPORT) -> DataFrame:
    """Located bags per status at one selected airport, most frequent first."""
    return reports.status_distribution(_hub_bags(spark, data_dir, airport), inputs.airport_locations(spark, data_dir))


def airport_map_points_at_hub(spark: SparkSession, data_dir: str, airport: str = HUB_AIRPORT) -> DataFrame:
    """The map point of one selected airport; no row when it has no located bags."""
    return reports.airport_map_points(_hub_bags(spark, data_dir, airport), inputs.airport_locations(spark, data_dir))


def located_bags_at_hub(spark: SparkSession, data_dir: str, airport: str = HUB_AIRPORT) -> DataFrame:
    """Detail rows of the located bags at one selected airport."""
    return reports.locate_bags(_hub_bags(spark, data_dir, airport), inputs.airport_locations(spark, data_dir))


# Reports after the bag table has taken in the topic and the airport table the feed.


def current_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located bags per status once the bag table has the whole topic and the airport table the feed."""
    return reports.status_distribution(
        bags.refreshed_bags(spark, data_dir, bags.REPORT_COLUMNS), airport_load.loaded_airports(spark, data_dir)
    )


def current_airport_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map points once the bag table has the whole topic and the airport table the feed."""
    return reports.airport_map_points(
        bags.refreshed_bags(spark, data_dir, bags.REPORT_COLUMNS), airport_load.loaded_airports(spark, data_dir)
    )


def current_located_bags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detail rows once the bag table has the whole topic and the airport table the feed."""
    return reports.locate_bags(bags.refreshed_bags(spark, data_dir), airport_load.loaded_airports(spark, data_dir))


# Restatements in DuckDB SQL over the source tables registered as
# views under their names; the tests compare them with the jobs above.


def _located_sql(bags: str, airports: str) -> str:
    return f"""
SELECT b.baggage_id, b.status, b.scanner_location, b.airport_code, b.flight_number, b.date, b.time,
       a.airport_name, a.latitude, a.longitude
FROM {bags} b JOIN {airports} a ON b.airport_code = a.iata_code
WHERE a.airport_name IS NOT NULL"""


def _status_sql(located: str) -> str:
    return f"""
SELECT status, count(*) AS bag_count FROM ({located}) l
WHERE status IS NOT NULL GROUP BY status ORDER BY bag_count DESC, status"""


def _rate_sql(bags: str) -> str:
    return f"""
SELECT airport_code,
       count(*) AS total_baggage,
       count(*) FILTER (WHERE status IN ('Delayed', 'Lost')) AS delayed_lost_baggage,
       CAST(count(*) FILTER (WHERE status IN ('Delayed', 'Lost')) AS DOUBLE) * 100 / count(*) AS delayed_lost_percentage
FROM {bags}
GROUP BY airport_code
ORDER BY delayed_lost_percentage DESC, airport_code ASC NULLS LAST"""


def _summary_sql(located: str) -> str:
    return f"""
SELECT airport_code, any_value(latitude) AS latitude, any_value(longitude) AS longitude,
       any_value(airport_name) AS airport_name, count(status) AS total_baggage
FROM ({located}) l GROUP BY airport_code ORDER BY airport_code"""


def _map_points_sql(bags: str, airports: str) -> str:
    return f"""
SELECT s.*, r.delayed_lost_percentage
FROM ({_summary_sql(_located_sql(bags, airports))}) s
LEFT JOIN ({_rate_sql(bags)}) r ON r.airport_code = s.airport_code
ORDER BY s.airport_code"""


def _hub(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE airport_code = '{HUB_AIRPORT}')"


DELAYED_LOST_RATE_SQL = _rate_sql("bag_state")

LOCATED_BAGS_SQL = _located_sql("bag_state", "airport_locations")

STATUS_DISTRIBUTION_SQL = _status_sql(LOCATED_BAGS_SQL)

AIRPORT_DISTRIBUTION_SQL = f"""
SELECT airport_code, count(*) AS bag_count,
       CAST(count(*) AS DOUBLE) * 100 / sum(count(*)) OVER () AS share_percentage
FROM ({LOCATED_BAGS_SQL}) l GROUP BY airport_code ORDER BY bag_count DESC, airport_code"""

AIRPORT_SUMMARY_SQL = _summary_sql(LOCATED_BAGS_SQL)

AIRPORT_MAP_POINTS_SQL = _map_points_sql("bag_state", "airport_locations")

AIRPORT_CHOICES_SQL = f"""
SELECT 0 AS position, 'All' AS airport_code
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY airport_code) AS INTEGER), airport_code
FROM (SELECT DISTINCT airport_code FROM ({LOCATED_BAGS_SQL}) l) c
ORDER BY position"""

UNLOCATED_AIRPORT_CODES_SQL = """
SELECT b.airport_code,
       CASE WHEN b.airport_code IS NULL THEN 'null_code'
            WHEN a.iata_code IS NULL THEN 'unknown_code'
            ELSE 'no_name' END AS reason,
       count(*) AS bags
FROM bag_state b LEFT JOIN airport_locations a ON a.iata_code = b.airport_code
WHERE a.airport_name IS NULL
GROUP BY ALL"""

DELAYED_LOST_RATE_AT_HUB_SQL = _rate_sql(_hub("bag_state"))

STATUS_DISTRIBUTION_AT_HUB_SQL = _status_sql(_located_sql(_hub("bag_state"), "airport_locations"))

AIRPORT_MAP_POINTS_AT_HUB_SQL = _map_points_sql(_hub("bag_state"), "airport_locations")

LOCATED_BAGS_AT_HUB_SQL = _located_sql(_hub("bag_state"), "airport_locations")


def _current_sql(body: str) -> str:
    return f"WITH {bags.DECODED_MESSAGES_SQL},{airport_load.FEED_RECORDS_SQL}\n{body}"


CURRENT_STATUS_DISTRIBUTION_SQL = _current_sql(_status_sql(_located_sql("refreshed", "loaded")))

CURRENT_AIRPORT_MAP_POINTS_SQL = _current_sql(_map_points_sql("refreshed", "loaded"))

CURRENT_LOCATED_BAGS_SQL = _current_sql(_located_sql("refreshed", "loaded"))

# The status counts a live dashboard shows once the whole topic is consumed:
# refreshed bags against the stored airport table.
REFRESHED_STATUS_DISTRIBUTION_SQL = (
    f"WITH {bags.DECODED_MESSAGES_SQL}\n" + _status_sql(_located_sql("refreshed", "airport_locations"))
)

FLIGHT_DELAYED_LOST_RATE_SQL = """
SELECT flight_number,
       count(*) AS total_baggage,
       count(*) FILTER (WHERE status IN ('Delayed', 'Lost')) AS delayed_lost_baggage,
       CAST(count(*) FILTER (WHERE status IN ('Delayed', 'Lost')) AS DOUBLE) * 100 / count(*) AS delayed_lost_percentage
FROM bag_state
GROUP BY flight_number
ORDER BY delayed_lost_percentage DESC, flight_number ASC NULLS LAST"""

AIRPORT_STATUS_COUNTS_SQL = f"""
SELECT airport_code, status, count(*) AS bag_count FROM ({LOCATED_BAGS_SQL}) l
GROUP BY airport_code, status
ORDER BY airport_code, bag_count DESC, status ASC NULLS LAST"""

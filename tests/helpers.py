"""Small helpers for building inputs and comparing rows."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tagtrail.schemas import AIRPORT_PAGES, AIRPORTS, BAGS, RAW_SCANS

SOURCE_TABLES = ("scan_messages", "scan_log", "bag_state", "airport_pages", "airport_locations")
BROKER_START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def raw_messages(spark: SparkSession, bodies: list[bytes | str | None], first_seq: int = 1) -> DataFrame:
    """A raw topic with one message per body; ``seq`` counts up from ``first_seq``."""
    rows = []
    for i, body in enumerate(bodies):
        value = body.encode("utf-8") if isinstance(body, str) else body
        rows.append((first_seq + i, BROKER_START + dt.timedelta(seconds=i), bytearray(value) if value is not None else None))
    return spark.createDataFrame(rows, RAW_SCANS)


def message(**fields) -> str:
    return json.dumps(fields)


def pages(spark: SparkSession, bodies: list[str]) -> DataFrame:
    rows = [(i * 100, BROKER_START, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, AIRPORT_PAGES)


def bag_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, BAGS)


def airport_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, AIRPORTS)


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalized(rows, ordered: bool = False) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in rows]
    return out if ordered else sorted(out, key=repr)


def rows_of(df: DataFrame, ordered: bool = False) -> list[tuple]:
    return normalized(df.collect(), ordered)


def duckdb_rows(data_dir: str, sql: str, ordered: bool = False) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return normalized(con.execute(sql).fetchall(), ordered)

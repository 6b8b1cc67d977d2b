"""Plain-Python versions of the scan rules, row by row, for comparison on small inputs.

These restate the message rules directly from their definitions, with the
standard library's JSON decoder, independently of the Spark code.
"""

from __future__ import annotations

import datetime as dt
import json
import re

REQUIRED = ("baggage_id", "passenger_id", "scanner_location", "airport_code", "date", "time", "status")
FIELDS = REQUIRED + ("flight_number",)
DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
TIME_RE = re.compile(r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]")


def _strict_float(text):
    raise ValueError(text)


def decode(value: bytes | None):
    """(reason, row) for one message; row is a dict of typed fields when valid."""
    if value is None:
        return "malformed", None
    try:
        text = value.decode("utf-8")
        obj = json.loads(text, parse_constant=_strict_float)
    except (UnicodeDecodeError, ValueError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if any(k in obj and not (obj[k] is None or isinstance(obj[k], str)) for k in FIELDS):
        return "malformed", None
    if any(k not in obj for k in REQUIRED):
        return "missing_field", None
    if obj["baggage_id"] is None:
        return "null_key", None
    date = None
    if obj["date"] is not None:
        if not DATE_RE.fullmatch(obj["date"]):
            return "bad_timestamp", None
        try:
            date = dt.date.fromisoformat(obj["date"])
        except ValueError:
            return "bad_timestamp", None
    if obj["time"] is not None and not TIME_RE.fullmatch(obj["time"]):
        return "bad_timestamp", None
    row = {k: obj[k] for k in REQUIRED}
    row["date"] = date
    row["flight_number"] = obj["flight_number"] if "flight_number" in obj else "N/A"
    return None, row


def latest_per_bag(messages):
    """{baggage_id: row with seq} from (seq, value) pairs: the valid scan with the greatest seq."""
    best = {}
    for seq, value in messages:
        reason, row = decode(value)
        if reason is None and (row["baggage_id"] not in best or best[row["baggage_id"]]["seq"] < seq):
            best[row["baggage_id"]] = {**row, "seq": seq}
    return best

"""Column expressions shared by the operators.

Every helper here returns a ``Column`` built only from Spark's built-in
functions, so it runs inside whole-stage code generation on the executors.
"""

from tagtrail.functions.clock import is_calendar_date, is_clock_time, parse_calendar_date, utc_date, utc_time
from tagtrail.functions.coordinates import coordinate_kind, coordinate_text, is_decimal_text, is_truthy_coordinate
from tagtrail.functions.json import (
    exact_object,
    field_kind,
    field_text,
    json_kind,
    object_fields,
    parse_wrapped,
)

__all__ = [
    "coordinate_kind",
    "coordinate_text",
    "exact_object",
    "field_kind",
    "field_text",
    "is_calendar_date",
    "is_clock_time",
    "is_decimal_text",
    "is_truthy_coordinate",
    "json_kind",
    "object_fields",
    "parse_calendar_date",
    "parse_wrapped",
    "utc_date",
    "utc_time",
]

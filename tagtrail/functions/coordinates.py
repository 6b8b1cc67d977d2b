"""Airport coordinate tests.

A feed coordinate counts as present by the loader's truthiness rule: a
non-empty string (``"0"`` included) or a number other than zero.  Absent,
null, ``""`` and numeric zero are dropped.  A present string must then read
as a decimal number to be stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagtrail.functions.json import field_kind, field_text

# Decimal number text, optionally signed, with an optional exponent; white
# space around it is allowed, as a numeric cast in a database allows it.
DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

NUMBER_KINDS = r"\A(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL).*"


def coordinate_kind(obj: Column, key: str) -> Column:
    """'string', 'number' or 'none' (absent, null or no coordinate at all, such as a boolean) for a feed record."""
    kind = field_kind(obj, key)
    return (
        F.when(kind.isNull() | (kind == "VOID"), F.lit("none"))
        .when(kind == "STRING", F.lit("string"))
        .when(kind.rlike(NUMBER_KINDS), F.lit("number"))
        .otherwise(F.lit("none"))
    )


def coordinate_text(obj: Column, key: str) -> Column:
    """A coordinate as sent: the string unchanged or the number written in decimal."""
    return field_text(obj, key)


def is_decimal_text(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)


def is_truthy_coordinate(kind: Column, text: Column) -> Column:
    """The truthiness rule applied to a coordinate's kind and text."""
    as_number = text.try_cast("double")
    return F.coalesce(
        F.when(kind == "string", F.length(text) > 0)
        .when(kind == "number", as_number != 0),
        F.lit(False),
    )

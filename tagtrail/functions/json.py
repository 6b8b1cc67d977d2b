"""Strict JSON decoding on top of Spark's VARIANT type.

Spark's ``try_parse_json`` stops after the first JSON value and ignores any
text that follows it, while a message must hold exactly one object with
nothing but white space around it.  ``parse_wrapped`` closes that gap with a
single parse: it reads the text as the first element of an array whose second
element is a hash of the text.  Anything but white space after the object
breaks that array or moves the hash out of second place, and no text can
bring its own hash along.  A valid message never raises a parse error on this
path; only rejects do, which keeps the common case cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that JSON allows around a value (RFC 8259, section 2).
JSON_WHITESPACE = " \t\n\r"



def accept_repeated_keys(df: DataFrame) -> None:
    """Let the session of ``df`` read objects that repeat a key; the last value counts.

    Spark rejects them by default.  Jobs may run in a session that somebody else has built, so each
    decoder asks for this setting itself.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_wrapped(text: Column) -> Column:
    """Parse ``[text, hash of text]`` as VARIANT: the single parse behind ``exact_object``.

    Select it into a column of its own, then apply ``exact_object`` in a
    later projection, so the parse runs once per row.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def exact_object(wrapped: Column, text: Column) -> Column:
    """The object of ``parse_wrapped(text)`` when ``text`` is exactly one JSON object, else null."""
    body = F.btrim(text, F.lit(JSON_WHITESPACE))
    exact = (
        body.startswith("{")
        & body.endswith("}")
        & (F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(exact, F.try_variant_get(wrapped, "$[0]", "variant"))


def object_fields(obj: Column, keys: tuple[str, ...] | list[str]) -> Column:
    """A struct with one VARIANT field per key, taken from the object in one pass.

    A key the object lacks gives a SQL null field; a key holding JSON null
    gives a VARIANT null, whose kind is VOID.
    """
    struct_type = "struct<" + ",".join(f"{k}:variant" for k in keys) + ">"
    return F.try_variant_get(obj, "$", struct_type)


def json_kind(value: Column) -> Column:
    """Upper-case kind of a VARIANT value: STRING, VOID (JSON null), BIGINT, DECIMAL(..), OBJECT<..>, ..."""
    return F.schema_of_variant(value)


def field_kind(obj: Column, key: str) -> Column:
    """Kind of the value under ``key``; null when the key is absent."""
    return json_kind(F.try_variant_get(obj, f"$.{key}", "variant"))


def field_text(obj: Column, key: str) -> Column:
    """The value under ``key`` as text: strings unchanged, numbers in decimal, null for null or absent."""
    return F.try_variant_get(obj, f"$.{key}", "string")

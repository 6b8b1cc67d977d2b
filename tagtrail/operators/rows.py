"""Row selection that keeps an expensive projection evaluated once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """The ``columns`` of the rows of ``df`` where ``condition`` holds.

    Equivalent to ``df.filter(condition).select(columns)``, written as an
    ``inline`` of a zero-or-one element array.  A filter would be pushed by
    the optimizer below the projection that parses each message, with every
    use of the parsed value replaced by its definition, so each
    message would be parsed once per field test.  A generator keeps the
    projection below it intact, so every row is parsed once.
    """
    kept = F.when(condition, F.array(F.struct(*[F.col(c) for c in columns])))
    return df.select(F.inline(kept))

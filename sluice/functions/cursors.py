"""Cursors: how far a source was read, kept as text between loads.

A cursor holds the greatest values of one or more columns, compared in their order. Its
text doesn't depend on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_OPTIONS = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def _values(columns: list[str]) -> Column:
    return F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(columns)])


def greatest_cursor(columns: list[str]) -> Column:
    """Aggregate: the text of the greatest values of ``columns``; NULL without rows."""
    return F.to_json(F.max(_values(columns)), _OPTIONS)


def parsed_cursor(text: Column, df: DataFrame, columns: list[str]) -> Column:
    """A cursor's values as fields ``c0``, ``c1`` and so on, typed as the columns of ``df``."""
    fields = [StructField(f"c{i}", df.schema[c].dataType) for i, c in enumerate(columns)]
    return F.from_json(text, StructType(fields), _OPTIONS)


def after_cursor(df: DataFrame, columns: list[str], text: str | None) -> DataFrame:
    """The rows after a cursor; all rows if there is none yet.

    The first column is also compared on its own, which reaches the scan as a filter.
    """
    if text is None:
        return df
    cursor = parsed_cursor(F.lit(text), df, columns)
    first = F.col(f"`{columns[0]}`")
    return df.where((first >= cursor["c0"]) & (_values(columns) > cursor))

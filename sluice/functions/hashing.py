"""Hash inputs for any column type.

Spark's hash functions take neither maps nor VARIANT values; such columns (and
containers of them) are hashed through their JSON text, which is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _needs_json(type_string: str) -> bool:
    return "map<" in type_string or "variant" in type_string


def hashable(df: DataFrame, column: str) -> Column:
    col = F.col(f"`{column}`")
    return F.to_json(col) if _needs_json(df.schema[column].dataType.simpleString()) else col


def hashable_columns(df: DataFrame, columns: list[str] | None = None) -> list[Column]:
    return [hashable(df, c) for c in (columns if columns is not None else df.columns)]

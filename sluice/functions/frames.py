"""Small DataFrame helpers shared by the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(parts: list[DataFrame]) -> DataFrame:
    """Bag union by column name of same-shaped report parts."""
    return reduce(lambda a, b: a.unionByName(b), parts)

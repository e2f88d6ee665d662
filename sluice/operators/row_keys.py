"""Find the columns that identify a table's rows, where its catalog declares no key.

The search keeps counterexamples: sets of columns in which two different rows agree. The
next candidate is the smallest, earliest set of columns that no counterexample covers. One
grouped pass either finds more counterexamples or proves that the candidate is a key.
Any rows can disprove a candidate, so most of them fall on a small part of the table.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.hashing import hashable

#: Rows on which candidates are tried first. They only disprove; a key is proved on all rows.
PROBE_ROWS = 100_000

#: Counterexamples taken from one pass, those with the most columns first.
COUNTEREXAMPLES = 200


def _next_candidate(usable: list[int], agreeing: set[frozenset[int]]) -> tuple[int, ...] | None:
    """The smallest, earliest set of usable columns that isn't part of a counterexample."""
    for size in range(1, len(usable) + 1):
        for columns in combinations(usable, size):
            if not any(a.issuperset(columns) for a in agreeing):
                return columns
    return None


def _counterexamples(rows: DataFrame, candidate: tuple[int, ...]) -> set[frozenset[int]]:
    """Sets of columns, each with the candidate's, in which different rows agree.

    Rows are grouped by the candidate. Smallest and greatest hashes tell which other columns
    are constant within a group, so copies of a row agree in all and count as one row, and
    a frequent value is combined before the shuffle.
    """
    hashes = [F.xxhash64(F.col(c), F.col(c).isNull()) for c in rows.columns]
    same = F.array(*[F.min(h) == F.max(h) for h in hashes])
    groups = rows.groupBy(*[f"c{i}" for i in candidate]).agg(same.alias("same"))
    differing = groups.where(F.array_contains("same", False)).distinct()
    strongest = differing.orderBy(F.desc(F.size(F.filter("same", lambda x: x)))).limit(COUNTEREXAMPLES)
    return {frozenset(i for i, s in enumerate(r[0]) if s) for r in strongest.select("same").collect()}


def row_key(table: DataFrame) -> list[str] | None:
    """The key with the fewest columns, or None if the table has no key.

    A key is never NULL in any of its columns, and no two different rows agree in all of
    them. Among keys of equal size the one with the earliest columns is taken. Copies of
    a row count as one row. An empty table is identified by its first column.
    """
    rows = table.select(*[hashable(table, c).alias(f"c{i}") for i, c in enumerate(table.columns)])
    nulls = rows.agg(*[F.count_if(F.col(c).isNull()) for c in rows.columns]).first()
    usable = [i for i, n in enumerate(nulls) if n == 0]
    agreeing: set[frozenset[int]] = set()
    probe = rows.limit(PROBE_ROWS).persist()
    for part in (probe, rows):
        while (candidate := _next_candidate(usable, agreeing)) is not None:
            found = _counterexamples(part, candidate)
            if not found:
                break
            agreeing |= found
    probe.unpersist()
    return None if candidate is None else [table.columns[i] for i in candidate]

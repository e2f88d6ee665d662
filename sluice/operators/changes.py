"""Change logs: keep a target current from the row changes that its source committed.

A log holds one row per change: the operation, when it was committed, and the whole row
afterwards. It may deliver changes late, out of order and more than once.

* :func:`with_changes` gives a table's rows after a log's changes.
* :func:`load_changes` applies the changes after the target's stored cursor.
* :func:`row_versions` keeps every version of a row with the time it was valid.
* :func:`row_differences` finds the rows and columns in which two tables differ.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.cursors import after_cursor, greatest_cursor
from sluice.functions.hashing import hashable
from sluice.functions.ranking import next_within
from sluice.operators.load import Warehouse
from sluice.operators.versions import State, switch_to, write_version
from sluice.workspace import read_table

#: Record of a target's rows that tells how far its change log was applied.
CURSOR = "changes"

#: Changed keys up to which every task gets all of them.
FEW_KEYS = 2_000_000


@dataclass(frozen=True)
class ChangeLog:
    """Which columns of a log name the changed row, the commit time, the order within it, and the operation."""

    key: str
    committed_at: str = "committed_at"
    sequence: str = "change_seq"
    operation: str = "operation"
    deleted: str = "D"

    @property
    def order(self) -> list[str]:
        return [self.committed_at, self.sequence]

    def writes(self) -> Column:
        """True for a change that leaves a row: every operation but the deletion."""
        return ~F.col(self.operation).eqNullSafe(F.lit(self.deleted))


def _last(changes: DataFrame, by: list[str], order: list[str]) -> DataFrame:
    """The last change of every group, combined before the shuffle, so a row changed very often is no hot spot."""
    whole = F.max_by(F.struct(*[F.col(f"`{c}`") for c in changes.columns]), F.struct(*order))
    return changes.groupBy(*[F.col(c).alias(f"by_{i}") for i, c in enumerate(by)]).agg(whole.alias("last")).select("last.*")


def with_changes(rows: DataFrame, changes: DataFrame, log: ChangeLog) -> DataFrame:
    """The table's rows after the changes.

    Rows whose key didn't change stay, repeats included. A changed key has the one row
    of its last change, or none if that deleted it.

    With few changed keys the table's rows aren't shuffled. With many they are shuffled
    once, into ranges of the key, which also serve a later sort by the key.
    """
    last = _last(changes, [log.key], log.order)
    if changes.agg(F.approx_count_distinct(log.key)).first()[0] <= FEW_KEYS:
        keys = F.broadcast(last.select(F.col(log.key).alias("changed_key")))
        stay = rows.join(keys, F.col(log.key) == F.col("changed_key"), "left_anti")
        return stay.unionByName(last.where(log.writes()).select(rows.columns))
    key, writes = F.col(log.key), F.col("_change_writes")
    both = rows.withColumn("_change_writes", F.lit(None).cast("boolean")).unionByName(
        last.select(*rows.columns, log.writes().alias("_change_writes"))
    )
    ranges = both.repartitionByRange(key.asc_nulls_last())
    changed = ranges.withColumn("_key_changed", F.count(writes).over(Window.partitionBy(key)) > 0)
    return changed.where(F.coalesce(writes, key.isNull() | ~F.col("_key_changed"))).select(rows.columns)


def load_changes(wh: Warehouse, schema: str, table: str, changes: DataFrame, log: ChangeLog) -> int:
    """Apply the changes after the target's cursor; returns how many there were, copies included.

    The changed rows and the new cursor become visible together, as one new version of
    the target, so a load that fails or is repeated neither skips nor repeats a change.
    Without new changes nothing is written.
    """
    known = State(wh.spark, wh.table_location(schema, table)).get(CURSOR)
    fresh = after_cursor(changes, log.order, known["cursor"] if known else None)
    n, cursor = fresh.agg(F.count("*"), greatest_cursor(log.order)).first()
    if n:
        current = wh.read(schema, table)
        version = write_version(wh, schema, table, with_changes(current, fresh, log).select(current.columns), state={CURSOR: {"cursor": cursor}})
        switch_to(wh, schema, table, version)
    return n


def row_versions(snapshot: DataFrame, changes: DataFrame, log: ChangeLog) -> DataFrame:
    """Every version of the snapshot's rows with ``valid_from`` and ``valid_to``.

    A version holds from ``valid_from`` up to, not including, ``valid_to``. The snapshot's
    own rows have no ``valid_from``, current ones no ``valid_to``. Of changes to one row
    committed at the same moment the last counts, so at any moment a row has at most one
    version. Copies of rows and of changes count once.
    """
    at = log.committed_at
    counting = next_within(_last(changes, [log.key, at], [log.sequence]), log.key, at, "next_at")
    first = counting.groupBy(F.col(log.key).alias("changed_key")).agg(F.min(at).alias("first_at"))
    once = snapshot.dropDuplicates([log.key]).join(first, F.col(log.key) == F.col("changed_key"), "left")
    never = F.lit(None).cast(changes.schema[at].dataType)
    return once.select(*snapshot.columns, never.alias("valid_from"), F.col("first_at").alias("valid_to")).unionByName(
        counting.where(log.writes()).select(*snapshot.columns, F.col(at).alias("valid_from"), F.col("next_at").alias("valid_to"))
    )


def row_differences(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """The keys whose rows differ: ``key``, ``kind`` and ``changed_columns``.

    ``kind`` is ``missing`` (only in the source), ``extra`` (only in the target) or
    ``changed``; only changed rows name columns, in the source's order. NULL equals NULL
    and NaN equals NaN. Each side is shuffled once, by its key, where repeated rows also
    become one.
    """
    names = [c for c in source.columns if c != key]

    def side(df: DataFrame, name: str) -> DataFrame:
        values = F.struct(*[hashable(df, c).alias(f"v{i}") for i, c in enumerate(names)])
        return df.select(F.col(f"`{key}`").alias(f"{name}_key"), values.alias(name)).dropDuplicates([f"{name}_key"])

    both = side(source, "s").join(side(target, "t"), F.col("s_key").eqNullSafe(F.col("t_key")), "full_outer")
    differs = [F.when(~F.col(f"s.v{i}").eqNullSafe(F.col(f"t.v{i}")), F.lit(c)) for i, c in enumerate(names)]
    kind = F.when(F.col("t").isNull(), F.lit("missing")).when(F.col("s").isNull(), F.lit("extra")).otherwise(F.lit("changed"))
    columns = F.when(kind == "changed", F.array_compact(F.array(*differs))).otherwise(F.array().cast("array<string>"))
    found = both.select(F.coalesce("s_key", "t_key").alias(key), kind.alias("kind"), columns.alias("changed_columns"))
    return found.where((F.col("kind") != "changed") | (F.size("changed_columns") > 0))


QUOTE_CHANGES = ChangeLog("quote_id")


def run_row_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All versions of the quotes, from their snapshot and the log of later changes."""
    return row_versions(read_table(spark, tables_dir, "stock_quote"), read_table(spark, tables_dir, "stock_quote_change"), QUOTE_CHANGES)


def run_row_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where a copy of the quotes that missed the log's changes differs from its source."""
    quotes = read_table(spark, tables_dir, "stock_quote")
    return row_differences(with_changes(quotes, read_table(spark, tables_dir, "stock_quote_change"), QUOTE_CHANGES), quotes, "quote_id")


#: The versions of the quotes.
ROW_VERSIONS_SQL = """
WITH counting AS (
  SELECT * FROM stock_quote_change
  QUALIFY row_number() OVER (PARTITION BY quote_id, committed_at ORDER BY change_seq DESC) = 1
), timed AS (
  SELECT *, lead(committed_at) OVER (PARTITION BY quote_id ORDER BY committed_at) AS next_at FROM counting
)
SELECT DISTINCT q.*, CAST(NULL AS TIMESTAMPTZ) AS valid_from, f.first_at AS valid_to
FROM stock_quote q LEFT JOIN (SELECT quote_id, min(committed_at) AS first_at FROM counting GROUP BY 1) f USING (quote_id)
UNION ALL
SELECT quote_id, symbol, quoted_at, price, volume, bid, ask, venue, payload, received_at, committed_at, next_at
FROM timed WHERE operation <> 'D'
"""

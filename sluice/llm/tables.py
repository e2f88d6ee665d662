"""Helpers shared by the corpus operators: table access and materialized steps."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.sources.stage import file_system
from sluice.workspace import new_workspace, read_table

#: One word: a run of characters other than blank, tab, newline, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows up to which a table is worked on in one partition.
FEW_ROWS = 100_000

#: Folders written by :func:`stored` since the innermost :func:`settled` began.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)

__all__ = ["WORD", "fold_of", "matched", "read_table", "settled", "stored"]


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a step to the shared folder and read it back, which cuts its lineage."""
    spark: SparkSession = df.sparkSession
    path = new_workspace(spark, label)
    df.write.parquet(path)
    passing = _passing.get()
    if passing is not None:
        passing.append(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(label: str, step: Callable[..., DataFrame], *args) -> DataFrame:
    """Store what ``step(*args)`` returns and remove the folders that it stored on the way.

    Long jobs thus keep their results on disk and not every round of every loop. Nothing
    else that ``step`` made may be read afterwards.
    """
    made: list[str] = []
    outer = _passing.set(made)
    try:
        found = step(*args)
    finally:
        _passing.reset(outer)
    found = stored(found, label)
    for path in made:
        fs, folder = file_system(found.sparkSession, path)
        fs.delete(folder, True)
    return found


def fold_of(doc_id: Column, folds: int) -> Column:
    """A fixed fold number per document: crc32 of the id's text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % F.lit(folds)


def matched(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Documents beside what was found for them, matched by ``doc_id`` and ``text_hash``.

    Returns ``doc``, a document's columns as one value, so that none of their names can
    clash with those of an operator, ``text_hash``, and ``found`` with the other columns of
    ``found``, null where there is no match. Null ids match each other.
    """
    others = [c for c in found.columns if c not in ("doc_id", "text_hash")]
    values = found.select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), F.struct(*others).alias("found"))
    packed = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("text_hash"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return packed.join(values, same, "left").select("doc", "text_hash", "found")

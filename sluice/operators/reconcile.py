"""Checks of a target against its source after replication.

* :func:`row_fingerprint` hashes a row's values together with their NULL flags;
  a table's fingerprint is the count and the exact sums of two independent
  64-bit and 32-bit row hashes, so it depends only on the bag of rows.
* :func:`reconcile_row_counts` and :func:`reconcile_checksums` compare tables.
* :func:`latest_run_rows` reduces an accumulated target to its latest run.
* :func:`schema_drift` compares each staged run's columns with the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice import config
from sluice.functions.hashing import hashable_columns
from sluice.functions.paths import run_id_of
from sluice.functions.frames import union_all


def row_fingerprint(df: DataFrame, columns: list[str]) -> tuple[Column, Column]:
    """Two hashes of each row over ``columns``; a NULL and a value never hash alike."""
    parts = []
    for c, col in zip(columns, hashable_columns(df, columns)):
        parts += [F.col(f"`{c}`").isNull(), col]
    return F.xxhash64(*parts), F.hash(*parts)


def _fingerprint_text(rows: Column, s64: Column, s32: Column) -> Column:
    return F.concat_ws(":", rows.cast("string"), s64.cast("string"), s32.cast("string"))


def fingerprint_columns(df: DataFrame, columns: list[str]) -> dict[str, Column]:
    """Aggregates that make up a table's fingerprint: ``rows``, and the sums ``s64`` and ``s32`` of its row hashes."""
    h64, h32 = row_fingerprint(df, columns)
    wide = "decimal(38,0)"
    return {
        "rows": F.count(F.lit(1)),
        "s64": F.coalesce(F.sum(h64.cast(wide)), F.lit(0).cast(wide)),
        "s32": F.coalesce(F.sum(h32.cast(wide)), F.lit(0).cast(wide)),
    }


def table_fingerprint(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row: ``rows`` and ``fingerprint``, independent of row order."""
    parts = df.agg(*[c.alias(f"_{n}") for n, c in fingerprint_columns(df, columns).items()])
    return parts.select(F.col("_rows").alias("rows"), _fingerprint_text(F.col("_rows"), F.col("_s64"), F.col("_s32")).alias("fingerprint"))


def _tagged(src: DataFrame, tgt: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Source and target rows in one scan-and-aggregate plan, tagged by side."""
    cols = columns if columns is not None else []
    pick = [F.col(f"`{c}`") for c in cols]
    return src.select(F.lit(True).alias("_src"), *pick).unionByName(tgt.select(F.lit(False).alias("_src"), *pick))


def reconcile_row_counts(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per table: source rows, target rows and whether they match (one aggregate per table)."""
    parts = []
    for t, (src, tgt) in pairs.items():
        both = _tagged(src, tgt)
        parts.append(
            both.agg(F.count_if("_src").alias("source_rows"), F.count_if(~F.col("_src")).alias("target_rows")).select(
                F.lit(t).alias("table_name"),
                "source_rows",
                "target_rows",
                (F.col("source_rows") == F.col("target_rows")).alias("matched"),
            )
        )
    return union_all(parts)


def reconcile_checksums(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Per table: source rows and both fingerprints over the source's columns."""
    parts = []
    wide = "decimal(38,0)"
    for t, (src, tgt) in pairs.items():
        cols = src.columns
        both = _tagged(src, tgt, cols)
        h64, h32 = row_fingerprint(both, cols)
        both = both.select("_src", h64.cast(wide).alias("_h64"), h32.cast(wide).alias("_h32"))

        def side(flag: Column, name: str) -> list[Column]:
            return [
                F.count_if(flag).alias(f"{name}_rows"),
                F.coalesce(F.sum(F.when(flag, F.col("_h64"))), F.lit(0).cast(wide)).alias(f"{name}_s64"),
                F.coalesce(F.sum(F.when(flag, F.col("_h32"))), F.lit(0).cast(wide)).alias(f"{name}_s32"),
            ]

        agg = both.agg(*side(F.col("_src"), "s"), *side(~F.col("_src"), "t"))
        src_fp = _fingerprint_text(F.col("s_rows"), F.col("s_s64"), F.col("s_s32"))
        tgt_fp = _fingerprint_text(F.col("t_rows"), F.col("t_s64"), F.col("t_s32"))
        parts.append(
            agg.select(
                F.lit(t).alias("table_name"),
                F.col("s_rows").alias("rows"),
                src_fp.alias("source_fingerprint"),
                tgt_fp.alias("target_fingerprint"),
                (src_fp == tgt_fp).alias("equal"),
            )
        )
    return union_all(parts)


def reconcile_group_totals(source: DataFrame, target: DataFrame, key: str, measure: str,
                           money_type: str = "decimal(18,2)") -> DataFrame:
    """Per value of ``key``: rows and the exact sum of ``measure`` in source and target.

    Both sides are tagged and aggregated in one grouped pass (map-side combined,
    so a hot key is not one task); sums are exact decimals, so a difference of
    one cent shows. ``matched`` is true when both counts and sums agree.
    """
    both = source.select(F.lit(True).alias("_src"), F.col(f"`{key}`").alias("_k"), F.col(f"`{measure}`").cast(money_type).alias("_m")) \
        .unionByName(target.select(F.lit(False).alias("_src"), F.col(f"`{key}`").alias("_k"), F.col(f"`{measure}`").cast(money_type).alias("_m")))
    agg = both.groupBy("_k").agg(
        F.count_if("_src").alias("source_rows"),
        F.count_if(~F.col("_src")).alias("target_rows"),
        F.sum(F.when(F.col("_src"), F.col("_m"))).alias("source_total"),
        F.sum(F.when(~F.col("_src"), F.col("_m"))).alias("target_total"),
    )
    return agg.select(
        F.col("_k").alias(key),
        "source_rows",
        "target_rows",
        "source_total",
        "target_total",
        ((F.col("source_rows") == F.col("target_rows")) & F.col("source_total").eqNullSafe(F.col("target_total"))).alias("matched"),
    )


def latest_run_rows(target: DataFrame, data_columns: list[str]) -> DataFrame:
    """Rows whose staged file lies in the greatest run present, data columns only."""
    run = run_id_of(F.col(config.SOURCE_FILE_COL))
    latest = target.agg(F.max(run)).first()[0]
    return target.where(run == F.lit(latest)).select(*[F.col(f"`{c}`") for c in data_columns])


def schema_drift(spark: SparkSession, runs: list[tuple[str, StructType]], target: StructType) -> DataFrame:
    """Per run: file columns absent from the target, target columns absent from the file,
    and columns in both with another type. Names compare ignoring case."""
    tgt = {f.name.lower(): f for f in target.fields}
    rows = []
    for run_id, schema in runs:
        have = {f.name.lower(): f for f in schema.fields}
        added = [f.name for f in schema.fields if f.name.lower() not in tgt]
        missing = [f.name for f in target.fields if f.name.lower() not in have]
        retyped = [f.name for f in target.fields if f.name.lower() in have and have[f.name.lower()].dataType != f.dataType]
        rows.append((run_id, added, missing, retyped))
    return spark.createDataFrame(rows, "run_id string, added array<string>, missing array<string>, retyped array<string>")



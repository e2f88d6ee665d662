"""Split columns, bounds and range plans for parallel extraction.

A table is read in parallel ranges of an integer split column. The bounds come
from one MIN/MAX aggregate (pushed to the source when it supports aggregate
pushdown). Equal-width ranges are what JDBC range reads produce; the quantile
and halving plans show how to balance ranges when keys have gaps or hot spots.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, ShortType, StructType

from sluice import config, domain
from sluice.operators.profile import data_frames
from sluice.workspace import ensure_checkpoint_dir
from sluice.functions.frames import union_all

INTEGER_SPARK_TYPES = (ShortType, IntegerType, LongType)


def split_column_of(schema: StructType) -> str | None:
    """First integer column named ``id`` or ending ``_id``, else the first integer column."""
    ints = [f.name for f in schema.fields if isinstance(f.dataType, INTEGER_SPARK_TYPES)]
    named = [n for n in ints if n == "id" or n.endswith("_id")]
    return (named or ints or [None])[0]


def bounds(df: DataFrame, column: str | None) -> tuple[int | None, int | None]:
    """(min, max) of the column, both None when empty, all NULL, or no column."""
    if column is None:
        return None, None
    row = df.agg(F.min(column), F.max(column)).first()
    return (None, None) if row[0] is None else (int(row[0]), int(row[1]))


def column_bounds(frames: dict[str, DataFrame]) -> DataFrame:
    """Per table: split column and its min and max, as one aggregate per table."""
    parts = []
    for t, df in frames.items():
        c = split_column_of(df.schema)
        if c is None:
            agg = df.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("lo"), F.lit(None).cast("bigint").alias("hi"))
        else:
            agg = df.agg(F.min(c).cast("bigint").alias("lo"), F.max(c).cast("bigint").alias("hi"))
        parts.append(agg.select(F.lit(t).alias("table_name"), F.lit(c).cast("string").alias("split_column"), "lo", "hi"))
    return union_all(parts)


def range_number(key: str, lo: int, hi: int, n: int) -> F.Column:
    """``floor((k - lo) * n / w)`` with ``w = hi - lo + 1``; NULL keys go to range 0.

    Double arithmetic is exact while ``(k - lo) * n`` stays below 2**53; wider key
    spans fall back to decimal arithmetic.
    """
    w = hi - lo + 1
    k = F.col(key).cast("bigint")
    if (w - 1) * n < (1 << 53):
        r = F.floor((k - F.lit(lo)) * F.lit(n) / F.lit(float(w)))
    else:
        wide = "decimal(38,0)"
        num = (k.cast(wide) - F.lit(str(lo)).cast(wide)) * F.lit(n).cast(wide)
        den = F.lit(str(w)).cast(wide)
        r = (num - F.pmod(num, den)) / den  # an exact multiple, so the quotient is exact
    return F.coalesce(r.cast("int"), F.lit(0))


def split_range_skew(frames: dict[str, DataFrame], n_ranges: int = config.DEFAULT_NUM_PARTITIONS) -> DataFrame:
    """Rows per equal-width range of the split column, with the keys' span in each range."""
    parts = []
    for t, df in frames.items():
        c = split_column_of(df.schema)
        if c is None:
            continue
        lo, hi = bounds(df, c)
        if lo is None:
            rn = F.lit(0)
        else:
            rn = range_number(c, lo, hi, min(n_ranges, hi - lo + 1))
        parts.append(
            df.select(rn.alias("range_no"), F.col(c).cast("bigint").alias("_k"))
            .groupBy("range_no")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("_k").alias("min_key"), F.max("_k").alias("max_key"))
            .select(F.lit(t).alias("table_name"), "range_no", "rows", "min_key", "max_key")
        )
    return union_all(parts)


def quantile_split_plan(frames: dict[str, DataFrame], n_ranges: int = config.DEFAULT_NUM_PARTITIONS, accuracy: int = 10_000) -> DataFrame:
    """Up to ``n_ranges`` lower keys per table from approximate quantiles of the split column.

    One ``percentile_approx`` aggregate per table (mergeable summaries, rank error
    at most 1/accuracy of the keys). Where repeated keys make quantiles equal, only
    the first is kept. A range's number is that of its quantile, so numbers can have gaps.
    """
    parts = []
    probs = [i / n_ranges for i in range(1, n_ranges)]
    for t, df in frames.items():
        c = split_column_of(df.schema)
        if c is None:
            continue
        k = F.col(c).cast("bigint")
        agg = df.where(k.isNotNull()).agg(
            F.min(k).alias("_lo"), F.percentile_approx(k, probs, accuracy).alias("_q")
        ).where(F.col("_lo").isNotNull())
        keys = F.concat(F.array(F.col("_lo")), F.col("_q"))
        numbered = F.transform(keys, lambda x, i: F.struct(i.alias("range_no"), x.alias("lower_key")))
        rising = F.filter(numbered, lambda s: (s["range_no"] == 0) | (s["lower_key"] > F.get(keys, s["range_no"] - 1)))
        parts.append(agg.select(F.inline(rising)).select(F.lit(t).alias("table_name"), "range_no", "lower_key"))
    return union_all(parts)


def _halved(key: Column, lo: int, hi: int, depth: Column) -> Column:
    """The range holding ``key`` after halving ``[lo, hi]`` ``depth`` times; a single key stays as it is."""

    def halve(r: Column, _: Column) -> Column:
        a, b = r["range_lo"], r["range_hi"]
        m = a.bitwiseAND(b) + F.shiftright(a.bitwiseXOR(b), 1)  # floor((a + b) / 2) without overflow
        left = F.struct(a.alias("range_lo"), m.alias("range_hi"))
        right = F.struct((m + 1).alias("range_lo"), b.alias("range_hi"))
        return F.when(a == b, r).when(key <= m, left).otherwise(right)

    whole = F.struct(F.lit(lo).cast("bigint").alias("range_lo"), F.lit(hi).cast("bigint").alias("range_hi"))
    steps = F.when(depth > 0, F.sequence(F.lit(1), depth)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, whole, halve)


def _range_start(key: Column, lo: int, hi: int, depth: int) -> Column:
    """``range_lo`` of the range that :func:`_halved` gives, computed for many keys at a time."""

    @F.pandas_udf("long")
    def start(keys: pd.Series) -> pd.Series:
        k = keys.to_numpy()
        a, b = np.full(len(k), lo, np.int64), np.full(len(k), hi, np.int64)
        for _ in range(depth):
            m = (a & b) + ((a ^ b) >> 1)
            above = k > m
            a, b = np.where(above, m + 1, a), np.where(above, b, m)
        return pd.Series(a)

    return start(key)


def adaptive_split_plan(df: DataFrame, key: str, max_rows: int = config.CHUNK_ROWS) -> DataFrame:
    """Ranges of ``key`` found by halving ``[lo, hi]`` until each holds at most ``max_rows`` rows.

    A range ``[a, b]`` with ``a < b`` and more than ``max_rows`` rows splits at
    ``m = floor((a + b) / 2)``. Which range a key is in after so many halvings
    follows from the key alone. So one scan counts the rows of fine ranges, deep
    enough for evenly spread keys, and the counts of all wider ranges are sums of
    those. The keys are scanned again only where a fine range is still too full.
    Ranges holding no row are not reported.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = df.select(F.col(key).cast("bigint").alias("k")).where(F.col("k").isNotNull())
    first = keys.agg(F.min("k"), F.max("k"), F.count(F.lit(1))).first()
    schema = "range_lo bigint, range_hi bigint, rows bigint"
    if first[0] is None:
        return spark.createDataFrame([], schema)
    lo, hi, total = int(first[0]), int(first[1]), int(first[2])
    if total <= max_rows or lo == hi:
        return spark.createDataFrame([(lo, hi, total)], schema)
    step = (total // max_rows).bit_length() + 1
    done, full, start = [], None, 0
    while full is None or not full.isEmpty():
        end = start + step
        keys_left = keys
        if full is not None:
            inside = keys.withColumn("range_lo", _range_start(F.col("k"), lo, hi, start))
            keys_left = inside.join(full.select("range_lo"), "range_lo", "left_semi").select("k")
        fine = keys_left.groupBy(_range_start(F.col("k"), lo, hi, end).alias("at")).agg(F.count(F.lit(1)).alias("rows"))
        fine = fine.select("at", "rows", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("depth"))
        counted = (
            fine.select("depth", _halved(F.col("at"), lo, hi, F.col("depth")).alias("r"), "rows")
            .groupBy("depth", "r.range_lo", "r.range_hi")
            .agg(F.sum("rows").alias("rows"))
            .checkpoint()
        )
        too_full = (F.col("rows") > max_rows) & (F.col("range_lo") < F.col("range_hi"))
        split = counted.where(too_full & (F.col("depth") < end))
        parents = split.select((F.col("depth") + 1).alias("depth"), F.col("range_lo").alias("_lo"))
        parent = _halved(F.col("range_lo"), lo, hi, F.col("depth") - 1)
        final = counted.where(~too_full & (F.col("depth") > start)).withColumn("_lo", parent["range_lo"])
        done.append(final.join(parents, ["depth", "_lo"], "left_semi").select("range_lo", "range_hi", "rows"))
        full, start = counted.where(too_full & (F.col("depth") == end)), end
    return union_all(done)


# --- jobs over the six data tables ---------------------------------------------------------


def run_column_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return column_bounds(data_frames(spark, tables_dir))


def run_split_range_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_range_skew(data_frames(spark, tables_dir))


def run_quantile_split_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quantile_split_plan(data_frames(spark, tables_dir))


def run_adaptive_split_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = data_frames(spark, tables_dir, ["stock_quote"])
    return adaptive_split_plan(frames["stock_quote"], "quote_id")


# --- reference SQL (DuckDB) ----------------------------------------------------------------

COLUMN_BOUNDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({repr(c) if c else 'NULL'} AS VARCHAR) AS split_column, "
    + (f"CAST(min({c}) AS BIGINT) AS lo, CAST(max({c}) AS BIGINT) AS hi FROM {t}" if c else "CAST(NULL AS BIGINT) AS lo, CAST(NULL AS BIGINT) AS hi")
    for t, c in domain.SPLIT_COLUMNS.items()
)

SPLIT_RANGE_SKEW_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, range_no, CAST(count(*) AS BIGINT) AS rows, CAST(min(k) AS BIGINT) AS min_key, CAST(max(k) AS BIGINT) AS max_key
FROM (
  SELECT {c} AS k,
         CAST(coalesce(CASE WHEN {c} IS NULL THEN 0 ELSE
           floor((CAST({c} AS HUGEINT) - b.lo) * least(64, b.hi - b.lo + 1) / (b.hi - b.lo + 1)) END, 0) AS INTEGER) AS range_no
  FROM {t}, (SELECT min({c}) AS lo, max({c}) AS hi FROM {t}) b
) GROUP BY range_no"""
    for t, c in domain.SPLIT_COLUMNS.items()
    if c
)

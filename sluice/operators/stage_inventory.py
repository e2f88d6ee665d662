"""Inventory of the stage from its object listing.

A listing has one row per object: ``path``, ``modification_time``, ``length``.
Objects are placed by the layout ``<root>/<schema>/tables/<table>/<run_id>/<rest>``.
A data file is a ``.parquet`` file directly inside a run folder that is neither
hidden (``.``) nor a marker (``_``); a run is complete when it holds ``_SUCCESS``.

All reports here are grouped aggregates with map-side combine, so a run or table
holding a large share of the objects does not concentrate work in one task.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice import config
from sluice.functions.paths import is_data_file, is_success_marker, stage_path_parts
from sluice.workspace import ensure_checkpoint_dir, read_table

RUN_KEY = ["table_schema", "table_name", "run_id"]
TABLE_KEY = ["table_schema", "table_name"]


def parse_listing(listing: DataFrame, root: str = config.STAGE_ROOT) -> DataFrame:
    """Objects inside run folders, with their layout parts and data/marker flags."""
    parts = stage_path_parts(F.col("path"), root)
    return (
        listing.select("path", "modification_time", "length", *[c.alias(n) for n, c in parts.items()])
        .where(F.col("run_id").isNotNull())
        .withColumn("is_data", is_data_file(F.col("rest")))
        .withColumn("is_success", is_success_marker(F.col("rest")))
    )


def stage_runs(listing: DataFrame, root: str = config.STAGE_ROOT) -> DataFrame:
    """One row per run folder: data files, bytes, completeness and data-file time span."""
    objs = parse_listing(listing, root)
    data_mtime = F.when(F.col("is_data"), F.col("modification_time"))
    return objs.groupBy(*RUN_KEY).agg(
        F.count_if("is_data").alias("data_files"),
        F.coalesce(F.sum(F.when(F.col("is_data"), F.col("length"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.bool_or("is_success").alias("complete"),
        F.min(data_mtime).alias("first_modified"),
        F.max(data_mtime).alias("last_modified"),
    )


def incomplete_runs(listing: DataFrame, root: str = config.STAGE_ROOT) -> DataFrame:
    """Run folders with data files but no ``_SUCCESS``: loads must skip them."""
    return (
        stage_runs(listing, root)
        .where((F.col("data_files") > 0) & ~F.col("complete"))
        .select(*RUN_KEY, "data_files", "bytes")
    )


def stage_junk_files(listing: DataFrame, root: str = config.STAGE_ROOT) -> DataFrame:
    """Objects in run folders that are neither data files nor ``_SUCCESS``."""
    objs = parse_listing(listing, root).where(~F.col("is_data") & ~F.col("is_success"))
    kind = (
        F.when(F.col("rest").startswith("_temporary/"), F.lit("temporary"))
        .when(F.col("rest").endswith(".crc"), F.lit("checksum"))
        .otherwise(F.lit("other"))
    )
    return objs.select("path", *RUN_KEY, kind.alias("kind"), "length")


def latest_complete_runs(listing: DataFrame, root: str = config.STAGE_ROOT) -> DataFrame:
    """Per table: run counts and the latest complete run with its data files and bytes."""
    runs = stage_runs(listing, root)
    latest = F.max(F.when(F.col("complete"), F.struct("run_id", "data_files", "bytes")))
    return (
        runs.groupBy(*TABLE_KEY)
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_if("complete").alias("complete_runs"),
            latest.alias("latest"),
        )
        .select(
            *TABLE_KEY,
            "runs",
            "complete_runs",
            F.col("latest.run_id").alias("latest_run"),
            F.coalesce(F.col("latest.data_files"), F.lit(0)).cast("bigint").alias("data_files"),
            F.coalesce(F.col("latest.bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        )
    )


def late_staged_files(listing: DataFrame, root: str = config.STAGE_ROOT) -> DataFrame:
    """Data files that landed after the first data file of some later run of their table.

    ``overtaken_by`` is the earliest later run whose first data file is older than
    the file. Runs are numbered per table and a sparse table of range minima over
    the runs' first landing times is built; each late file then descends it in
    ``log2(runs)`` equi-joins. No step pairs a file with all runs of its table.
    The windows run over the per-run aggregate (one row per run folder), never
    over the files.
    """
    spark = listing.sparkSession
    files = parse_listing(listing, root).where("is_data").select("path", *RUN_KEY, "modification_time")
    runs = files.groupBy(*RUN_KEY).agg(F.min("modification_time").alias("first_landed"))
    by_run = Window.partitionBy(*TABLE_KEY).orderBy("run_id")
    runs = runs.withColumn("idx", F.row_number().over(by_run))
    # In reverse order the later runs come first, so their minimum is a running one.
    later = Window.partitionBy(*TABLE_KEY).orderBy(F.desc("run_id")).rowsBetween(Window.unboundedPreceding, -1)
    ensure_checkpoint_dir(spark)
    # One row per run, used four times below: materialized once.
    runs = runs.withColumn("later_min", F.min("first_landed").over(later)).checkpoint()

    n_max = runs.agg(F.max("idx")).first()[0] or 0
    levels = max(1, (int(n_max) - 1).bit_length() + 1)
    spans_of = runs.withColumn("_mn0", F.col("first_landed"))
    for k in range(1, levels):  # a span is two spans of half its length
        half = F.col(f"_mn{k - 1}")
        spans_of = spans_of.withColumn(f"_mn{k}", F.least(half, F.lead(half, 1 << (k - 1)).over(by_run)))
    spans = [F.struct(F.lit(k).alias("k"), F.col(f"_mn{k}").alias("mn")) for k in range(levels)]
    sparse = (
        spans_of.select(*TABLE_KEY, F.col("idx").alias("pos"), F.explode(F.array(*spans)).alias("s"))
        .select(*TABLE_KEY, "pos", "s.k", "s.mn")
        .checkpoint()
    )

    late = (
        files.join(runs.select(*RUN_KEY, "idx", "later_min"), RUN_KEY)
        .where(F.col("modification_time") > F.col("later_min"))
        .withColumn("pos", F.col("idx") + 1)
    )
    for k in reversed(range(levels)):
        step = sparse.where(F.col("k") == k).select(*TABLE_KEY, "pos", F.col("mn").alias("_mn"))
        late = (
            late.join(step, TABLE_KEY + ["pos"], "left")
            .withColumn(
                "pos",
                F.when(F.col("_mn") >= F.col("modification_time"), F.col("pos") + F.lit(1 << k)).otherwise(F.col("pos")),
            )
            .drop("_mn")
        )
    names = runs.select(*TABLE_KEY, F.col("idx").alias("pos"), F.col("run_id").alias("overtaken_by"))
    return late.join(names, TABLE_KEY + ["pos"]).select("path", "run_id", "modification_time", "overtaken_by")


# --- jobs over the stage listing table ------------------------------------------------------


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "staged_files")


def run_stage_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_runs(_listing(spark, tables_dir))


def run_incomplete_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incomplete_runs(_listing(spark, tables_dir))


def run_stage_junk_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stage_junk_files(_listing(spark, tables_dir))


def run_latest_complete_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_complete_runs(_listing(spark, tables_dir))


def run_late_staged_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_staged_files(_listing(spark, tables_dir))


# --- reference SQL (DuckDB) over the stage listing -----------------------------------------


def _re2_literal(s: str) -> str:
    return re.sub(r"([.\\+*?\[^\]$(){}=!<>|:\-/])", r"\\\1", s)


PARSED_LISTING_SQL = f"""
  parsed AS (
    SELECT path, modification_time, length,
           regexp_extract(path, '^{_re2_literal(config.STAGE_ROOT)}/([^/]+)/tables/([^/]+)/(run_[0-9]{{8}}_[0-9]{{6}})/(.+)$', 1) AS table_schema,
           regexp_extract(path, '^{_re2_literal(config.STAGE_ROOT)}/([^/]+)/tables/([^/]+)/(run_[0-9]{{8}}_[0-9]{{6}})/(.+)$', 2) AS table_name,
           regexp_extract(path, '^{_re2_literal(config.STAGE_ROOT)}/([^/]+)/tables/([^/]+)/(run_[0-9]{{8}}_[0-9]{{6}})/(.+)$', 3) AS run_id,
           regexp_extract(path, '^{_re2_literal(config.STAGE_ROOT)}/([^/]+)/tables/([^/]+)/(run_[0-9]{{8}}_[0-9]{{6}})/(.+)$', 4) AS rest
    FROM staged_files
  ),
  objs AS (
    SELECT *,
           (rest NOT LIKE '%/%' AND rest LIKE '%.parquet' AND rest NOT LIKE '.%' AND rest NOT LIKE '\\_%' ESCAPE '\\') AS is_data,
           (rest = '_SUCCESS') AS is_success
    FROM parsed WHERE run_id <> ''
  )"""

STAGE_RUNS_SQL = f"""
WITH {PARSED_LISTING_SQL}
SELECT table_schema, table_name, run_id,
       CAST(count(*) FILTER (WHERE is_data) AS BIGINT) AS data_files,
       CAST(coalesce(sum(length) FILTER (WHERE is_data), 0) AS BIGINT) AS bytes,
       bool_or(is_success) AS complete,
       min(modification_time) FILTER (WHERE is_data) AS first_modified,
       max(modification_time) FILTER (WHERE is_data) AS last_modified
FROM objs GROUP BY table_schema, table_name, run_id
"""

INCOMPLETE_RUNS_SQL = f"""
WITH runs AS ({STAGE_RUNS_SQL})
SELECT table_schema, table_name, run_id, data_files, bytes FROM runs
WHERE data_files > 0 AND NOT complete
"""

STAGE_JUNK_FILES_SQL = f"""
WITH {PARSED_LISTING_SQL}
SELECT path, table_schema, table_name, run_id,
       CASE WHEN rest LIKE '\\_temporary/%' ESCAPE '\\' THEN 'temporary'
            WHEN rest LIKE '%.crc' THEN 'checksum' ELSE 'other' END AS kind,
       length
FROM objs WHERE NOT is_data AND NOT is_success
"""

LATEST_COMPLETE_RUNS_SQL = f"""
WITH runs AS ({STAGE_RUNS_SQL}),
latest AS (
  SELECT table_schema, table_name, max(run_id) AS latest_run FROM runs WHERE complete GROUP BY 1, 2
)
SELECT r.table_schema, r.table_name,
       CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE r.complete) AS BIGINT) AS complete_runs,
       l.latest_run,
       CAST(coalesce(max(r.data_files) FILTER (WHERE r.run_id = l.latest_run), 0) AS BIGINT) AS data_files,
       CAST(coalesce(max(r.bytes) FILTER (WHERE r.run_id = l.latest_run), 0) AS BIGINT) AS bytes
FROM runs r LEFT JOIN latest l USING (table_schema, table_name)
GROUP BY r.table_schema, r.table_name, l.latest_run
"""

LATE_STAGED_FILES_SQL = f"""
WITH {PARSED_LISTING_SQL},
files AS (SELECT * FROM objs WHERE is_data),
runs AS (
  SELECT table_schema, table_name, run_id, min(modification_time) AS first_landed
  FROM files GROUP BY 1, 2, 3
)
SELECT f.path, f.run_id, f.modification_time, min(r.run_id) AS overtaken_by
FROM files f JOIN runs r
  ON r.table_schema = f.table_schema AND r.table_name = f.table_name
 AND r.run_id > f.run_id AND r.first_landed < f.modification_time
GROUP BY f.path, f.run_id, f.modification_time
"""

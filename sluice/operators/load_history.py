"""Reports over the warehouse's copy history and its match against the stage.

A copy history has one row per load attempt: ``table_name`` (``schema.table``,
case-insensitive in the warehouse), ``file_name`` (relative to the stage root,
possibly %XX-escaped), ``last_load_time``, ``row_count``, ``status`` and
``first_error``. A *load* is an attempt whose status put rows in the target.
Files are identified by their decoded name, so an escaped and a raw spelling of
one path are one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import config
from sluice.functions.paths import is_data_file, percent_decode, relative_to_root
from sluice.operators.stage_inventory import PARSED_LISTING_SQL, RUN_KEY, parse_listing
from sluice.workspace import read_table


def _is_load() -> F.Column:
    return F.col("status").isin(*config.LOADED_STATUSES)


def decoded_history(copy_log: DataFrame) -> DataFrame:
    """The copy history with ``file`` (decoded name) and ``target`` (lower-cased table)."""
    return copy_log.withColumn("file", percent_decode(F.col("file_name"))).withColumn(
        "target", F.lower(F.col("table_name"))
    )


def duplicate_loads(copy_log: DataFrame) -> DataFrame:
    """Files loaded two or more times, whose rows now sit in the target repeatedly."""
    loads = decoded_history(copy_log).where(_is_load())
    return (
        loads.groupBy(F.col("file").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("loads"), F.sum("row_count").cast("bigint").alias("rows_loaded"))
        .where(F.col("loads") >= 2)
    )


def failed_loads(copy_log: DataFrame) -> DataFrame:
    """Files every attempt of which failed, with attempts and the latest error."""
    hist = decoded_history(copy_log)
    latest = F.max(F.struct("last_load_time", "first_error"))
    return (
        hist.groupBy(F.col("file").alias("file_name"))
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("status") != F.lit(config.FAILED_STATUS)).alias("_other"),
            latest.alias("_latest"),
        )
        .where(F.col("_other") == 0)
        .select(
            "file_name",
            "attempts",
            F.col("_latest.first_error").alias("last_error"),
            F.col("_latest.last_load_time").alias("last_attempt"),
        )
    )


def _staged_relative(listing: DataFrame, root: str) -> DataFrame:
    return listing.select(relative_to_root(F.col("path"), root).alias("file"), "path", "modification_time", "length")


def expired_loaded_files(listing: DataFrame, copy_log: DataFrame, root: str = config.STAGE_ROOT) -> DataFrame:
    """Files the history reports loaded that are no longer in the stage."""
    loads = decoded_history(copy_log).where(_is_load())
    staged = _staged_relative(listing, root).select("file").where(F.col("file").isNotNull())
    return (
        loads.join(staged, "file", "left_anti")
        .groupBy(F.col("file").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("loads"), F.sum("row_count").cast("bigint").alias("rows_loaded"))
    )


def pending_files(listing: DataFrame, copy_log: DataFrame, root: str = config.STAGE_ROOT) -> DataFrame:
    """Data files of complete runs that no load names: the next load's work list."""
    objs = parse_listing(listing, root)
    complete = objs.where("is_success").select(*RUN_KEY).distinct()
    data = objs.where(is_data_file(F.col("rest"))).join(complete, RUN_KEY, "left_semi")
    loaded = decoded_history(copy_log).where(_is_load()).select("file")
    return (
        data.withColumn("file", relative_to_root(F.col("path"), root))
        .join(loaded, "file", "left_anti")
        .select("path", *RUN_KEY, "length")
    )


def load_history_by_table(copy_log: DataFrame) -> DataFrame:
    """Per target table: attempts, distinct files loaded, rows loaded, failures, last load."""
    hist = decoded_history(copy_log)
    return hist.groupBy(F.col("target").alias("table_name")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_distinct(F.when(_is_load(), F.col("file"))).alias("files_loaded"),
        F.coalesce(F.sum(F.when(_is_load(), F.col("row_count"))), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.count_if(F.col("status") == F.lit(config.FAILED_STATUS)).alias("failed"),
        F.max("last_load_time").alias("last_load_time"),
    )


def load_lag_percentiles(
    listing: DataFrame, copy_log: DataFrame, root: str = config.STAGE_ROOT, accuracy: int = 10_000
) -> DataFrame:
    """Per target: loads with a staged file, and approximate median and p95 stage-to-load lag.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so a
    table with most of the loads still aggregates map-side; with ``accuracy``
    10,000 the rank error is at most 0.01% of the loads.
    """
    loads = decoded_history(copy_log).where(_is_load())
    staged = _staged_relative(listing, root).where(F.col("file").isNotNull()).select("file", "modification_time")
    lag = F.unix_micros(F.col("last_load_time")) - F.unix_micros(F.col("modification_time"))
    lags = loads.join(staged, "file").select("target", (lag / F.lit(1_000_000.0)).alias("lag_s"))
    return (
        lags.groupBy(F.col("target").alias("table_name"))
        .agg(
            F.count(F.lit(1)).alias("loads"),
            F.percentile_approx("lag_s", [0.5, 0.95], accuracy).alias("_p"),
        )
        .select("table_name", "loads", F.col("_p")[0].alias("p50_lag_s"), F.col("_p")[1].alias("p95_lag_s"))
    )


def run_load_coverage(listing: DataFrame, copy_log: DataFrame, root: str = config.STAGE_ROOT) -> DataFrame:
    """Per complete run: data files, bytes, and how many of its files have a load entry.

    The loaded names are deduplicated before they meet the listing, and the
    per-run counts are a grouped aggregate, so a hot run stays spread out.
    """
    objs = parse_listing(listing, root)
    complete = objs.where("is_success").select(*RUN_KEY).distinct()
    data = objs.where(is_data_file(F.col("rest"))).join(complete, RUN_KEY, "left_semi")
    loaded = decoded_history(copy_log).where(_is_load()).groupBy("file").agg(F.max("last_load_time").alias("_at"))
    flagged = data.withColumn("file", relative_to_root(F.col("path"), root)).join(loaded, "file", "left")
    return flagged.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).alias("data_files"),
        F.count_if(F.col("_at").isNotNull()).alias("loaded_files"),
        F.sum("length").cast("bigint").alias("bytes"),
        F.max("_at").alias("last_loaded_at"),
    )


def partially_loaded_runs(listing: DataFrame, copy_log: DataFrame, root: str = config.STAGE_ROOT) -> DataFrame:
    """Complete runs some but not all of whose data files were loaded: loads that stopped part-way."""
    cov = run_load_coverage(listing, copy_log, root)
    return cov.where((F.col("loaded_files") > 0) & (F.col("loaded_files") < F.col("data_files"))).select(
        *RUN_KEY, "data_files", "loaded_files", (F.col("data_files") - F.col("loaded_files")).alias("missing_files")
    )


def prunable_runs(listing: DataFrame, copy_log: DataFrame, root: str = config.STAGE_ROOT) -> DataFrame:
    """Complete runs superseded by a later complete run of their table and fully loaded:
    the stage can drop them without losing anything a reload or a load still needs."""
    cov = run_load_coverage(listing, copy_log, root)
    objs = parse_listing(listing, root)
    latest = (
        objs.where("is_success").groupBy("table_schema", "table_name").agg(F.max("run_id").alias("_latest"))
    )
    return (
        cov.join(latest, ["table_schema", "table_name"])
        .where((F.col("run_id") < F.col("_latest")) & (F.col("loaded_files") == F.col("data_files")))
        .select(*RUN_KEY, "data_files", "bytes")
    )


def run_time_of(run_id: F.Column) -> F.Column:
    """The UTC instant a ``run_<YYYYMMDD>_<HHMMSS>`` id names."""
    return F.to_timestamp(F.concat(F.substring(run_id, 5, 15), F.lit(" +0000")), "yyyyMMdd_HHmmss Z")


def target_freshness(listing: DataFrame, copy_log: DataFrame, root: str = config.STAGE_ROOT) -> DataFrame:
    """Per staged table: its latest complete run, when it was taken, how much of it is loaded and when.

    ``status`` is ``current`` when every data file of the latest run has a load,
    ``partial`` when some have, ``pending`` when none has: how far each target
    trails its newest snapshot.
    """
    cov = run_load_coverage(listing, copy_log, root)
    latest = cov.groupBy("table_schema", "table_name").agg(
        F.max(F.struct("run_id", "data_files", "loaded_files", "last_loaded_at")).alias("r")
    )
    status = (
        F.when(F.col("r.loaded_files") == F.col("r.data_files"), F.lit("current"))
        .when(F.col("r.loaded_files") > 0, F.lit("partial"))
        .otherwise(F.lit("pending"))
    )
    return latest.select(
        "table_schema",
        "table_name",
        F.col("r.run_id").alias("latest_run"),
        run_time_of(F.col("r.run_id")).alias("latest_run_at"),
        F.col("r.data_files").alias("data_files"),
        F.col("r.loaded_files").alias("loaded_files"),
        F.col("r.last_loaded_at").alias("last_loaded_at"),
        status.alias("status"),
    )


# --- jobs over the listing and history tables ----------------------------------------------


def run_duplicate_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_loads(read_table(spark, tables_dir, "copy_log"))


def run_failed_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return failed_loads(read_table(spark, tables_dir, "copy_log"))


def run_expired_loaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expired_loaded_files(read_table(spark, tables_dir, "staged_files"), read_table(spark, tables_dir, "copy_log"))


def run_pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pending_files(read_table(spark, tables_dir, "staged_files"), read_table(spark, tables_dir, "copy_log"))


def run_load_history_by_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_history_by_table(read_table(spark, tables_dir, "copy_log"))


def run_load_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_lag_percentiles(read_table(spark, tables_dir, "staged_files"), read_table(spark, tables_dir, "copy_log"))


def run_partially_loaded_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return partially_loaded_runs(read_table(spark, tables_dir, "staged_files"), read_table(spark, tables_dir, "copy_log"))


def run_target_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return target_freshness(read_table(spark, tables_dir, "staged_files"), read_table(spark, tables_dir, "copy_log"))


def run_prunable_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prunable_runs(read_table(spark, tables_dir, "staged_files"), read_table(spark, tables_dir, "copy_log"))


# --- reference SQL (DuckDB) ----------------------------------------------------------------

_ROOT_PREFIX = config.STAGE_ROOT + "/"

DECODED_HISTORY_SQL = """
  hist AS (
    SELECT *, url_decode(file_name) AS file, lower(table_name) AS target,
           status IN ('LOADED', 'PARTIALLY_LOADED') AS is_load
    FROM copy_log
  )"""

DUPLICATE_LOADS_SQL = f"""
WITH {DECODED_HISTORY_SQL}
SELECT file AS file_name, CAST(count(*) AS BIGINT) AS loads, CAST(sum(row_count) AS BIGINT) AS rows_loaded
FROM hist WHERE is_load GROUP BY file HAVING count(*) >= 2
"""

FAILED_LOADS_SQL = f"""
WITH {DECODED_HISTORY_SQL}
SELECT file AS file_name, CAST(count(*) AS BIGINT) AS attempts,
       arg_max(first_error, (last_load_time, first_error)) AS last_error,
       max(last_load_time) AS last_attempt
FROM hist GROUP BY file
HAVING count(*) FILTER (WHERE status <> 'LOAD_FAILED') = 0
"""

EXPIRED_LOADED_FILES_SQL = f"""
WITH {DECODED_HISTORY_SQL},
staged AS (SELECT substr(path, {len(_ROOT_PREFIX) + 1}) AS file FROM staged_files WHERE starts_with(path, '{_ROOT_PREFIX}'))
SELECT file AS file_name, CAST(count(*) AS BIGINT) AS loads, CAST(sum(row_count) AS BIGINT) AS rows_loaded
FROM hist WHERE is_load AND file NOT IN (SELECT file FROM staged)
GROUP BY file
"""

PENDING_FILES_SQL = f"""
WITH {PARSED_LISTING_SQL},
{DECODED_HISTORY_SQL},
complete AS (SELECT DISTINCT table_schema, table_name, run_id FROM objs WHERE is_success)
SELECT o.path, o.table_schema, o.table_name, o.run_id, o.length
FROM objs o JOIN complete c USING (table_schema, table_name, run_id)
WHERE o.is_data
  AND substr(o.path, {len(_ROOT_PREFIX) + 1}) NOT IN (SELECT file FROM hist WHERE is_load)
"""

LOAD_HISTORY_BY_TABLE_SQL = f"""
WITH {DECODED_HISTORY_SQL}
SELECT target AS table_name,
       CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(DISTINCT file) FILTER (WHERE is_load) AS BIGINT) AS files_loaded,
       CAST(coalesce(sum(row_count) FILTER (WHERE is_load), 0) AS BIGINT) AS rows_loaded,
       CAST(count(*) FILTER (WHERE status = 'LOAD_FAILED') AS BIGINT) AS failed,
       max(last_load_time) AS last_load_time
FROM hist GROUP BY target
"""

RUN_LOAD_COVERAGE_SQL = f"""
WITH {PARSED_LISTING_SQL},
{DECODED_HISTORY_SQL},
complete AS (SELECT DISTINCT table_schema, table_name, run_id FROM objs WHERE is_success),
loaded AS (SELECT DISTINCT file FROM hist WHERE is_load),
load_times AS (SELECT file, max(last_load_time) AS at FROM hist WHERE is_load GROUP BY file),
cov AS (
  SELECT o.table_schema, o.table_name, o.run_id,
         count(*) AS data_files,
         count(*) FILTER (WHERE substr(o.path, {len(_ROOT_PREFIX) + 1}) IN (SELECT file FROM loaded)) AS loaded_files,
         sum(o.length) AS bytes,
         max(h.at) AS last_loaded_at
  FROM objs o JOIN complete c USING (table_schema, table_name, run_id)
  LEFT JOIN load_times h ON h.file = substr(o.path, {len(_ROOT_PREFIX) + 1})
  WHERE o.is_data GROUP BY 1, 2, 3
)"""

PARTIALLY_LOADED_RUNS_SQL = f"""
{RUN_LOAD_COVERAGE_SQL}
SELECT table_schema, table_name, run_id, CAST(data_files AS BIGINT) AS data_files,
       CAST(loaded_files AS BIGINT) AS loaded_files, CAST(data_files - loaded_files AS BIGINT) AS missing_files
FROM cov WHERE loaded_files > 0 AND loaded_files < data_files
"""

PRUNABLE_RUNS_SQL = f"""
{RUN_LOAD_COVERAGE_SQL},
latest AS (SELECT table_schema, table_name, max(run_id) AS latest FROM objs WHERE is_success GROUP BY 1, 2)
SELECT c.table_schema, c.table_name, c.run_id, CAST(c.data_files AS BIGINT) AS data_files, CAST(c.bytes AS BIGINT) AS bytes
FROM cov c JOIN latest l USING (table_schema, table_name)
WHERE c.run_id < l.latest AND c.loaded_files = c.data_files
"""

TARGET_FRESHNESS_SQL = f"""
{RUN_LOAD_COVERAGE_SQL},
latest AS (SELECT table_schema, table_name, max(run_id) AS run_id FROM cov GROUP BY 1, 2)
SELECT c.table_schema, c.table_name, c.run_id AS latest_run,
       strptime(substr(c.run_id, 5), '%Y%m%d_%H%M%S') AS latest_run_at,
       CAST(c.data_files AS BIGINT) AS data_files, CAST(c.loaded_files AS BIGINT) AS loaded_files,
       c.last_loaded_at,
       CASE WHEN c.loaded_files = c.data_files THEN 'current' WHEN c.loaded_files > 0 THEN 'partial' ELSE 'pending' END AS status
FROM cov c JOIN latest l USING (table_schema, table_name, run_id)
"""

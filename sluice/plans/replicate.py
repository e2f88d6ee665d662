"""End-to-end replication jobs.

* :func:`stage_tables` extracts every selected base table of a source into a new
  run folder of sorted, size-capped Parquet files.
* :func:`load_staged_tables` loads each staged table's not-yet-loaded files into a
  same-named target, creating it and its lineage columns when absent.
* :func:`replicate_staged` does both, stopping at the first failing table.
* :func:`replicate_direct` copies one schema straight into typed targets, checking
  declared constraints before replacing a target.
* :func:`replicate_rowwise` replaces each target and inserts its rows by position.
* :func:`export_dated_snapshots` exports each table as one logical date's snapshot.

Several tables are in flight at once; a table that ends makes room for the next. Only table names, schemas, bounds, file names
and counts reach the driver.
"""

from __future__ import annotations

import argparse
import math
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice import config
from sluice.workspace import new_tag
from sluice.operators.conform import (
    align_columns,
    cast_to_target_types,
    column_plan,
    declared_lengths,
    target_struct,
    violation_columns,
)
from sluice.operators.load import (
    Warehouse,
    add_lineage_columns,
    append_load,
    batch_size_for,
    copy_into,
    create_table_from_files,
)
from sluice.operators.sinks import new_run_id, write_run_snapshot
from sluice.operators.versions import drop_version, switch_to, write_version
from sluice.plans.parallel import DEFAULT_TABLES_IN_FLIGHT, for_each_table
from sluice.sources.catalog import INTEGER_TYPES, base_tables, select_table_pairs, select_tables
from sluice.sources.databases import snapshot_rows

STAGED_SCHEMA = "table_schema string, table_name string, run_id string, rows bigint, files int"


def discover(source, include=None, exclude=None) -> list[tuple[str, str]]:
    """(schema, table) of the source's base tables outside system schemas, selected and sorted."""
    found = base_tables(source.tables()).select("table_schema", "table_name")
    picked = select_table_pairs(found, include, exclude).orderBy("table_schema", "table_name").collect()
    return [(r[0], r[1]) for r in picked]


def stage_tables(source, root: str, run_id: str | None = None, include=None, exclude=None,
                 max_rows: int = config.MAX_ROWS_PER_FILE, in_flight: int = DEFAULT_TABLES_IN_FLIGHT) -> DataFrame:
    """Stage each selected base table as ``<root>/<schema>/tables/<table>/<run_id>/``.

    Each table is read from one consistent snapshot and written sorted by its
    first column; an existing run folder fails the job.
    """
    spark = source.spark
    run_id = run_id or new_run_id()

    def stage(pair):
        schema, table = pair
        staged = write_run_snapshot(snapshot_rows(source, schema, table), root, schema, table, run_id, max_rows)
        return (schema, table, run_id, staged.rows, staged.files)

    return spark.createDataFrame(for_each_table(stage, discover(source, include, exclude), in_flight), STAGED_SCHEMA)


def load_staged_table(wh: Warehouse, root: str, schema: str, table: str, evolve: bool = False) -> int:
    """Create the target when absent, add lineage columns when missing, load new files; rows appended.

    With ``evolve`` the target's columns follow those of the staged runs.
    """
    create_table_from_files(wh, root, schema, table)
    add_lineage_columns(wh, schema, table)
    return copy_into(wh, root, schema, table, evolve).rows_appended


def load_staged_tables(wh: Warehouse, root: str, tables: list[tuple[str, str]],
                       in_flight: int = DEFAULT_TABLES_IN_FLIGHT) -> list[tuple[str, str, int]]:
    """Load every listed table's not-yet-loaded staged files; (schema, table, rows appended)."""
    return for_each_table(lambda p: (p[0], p[1], load_staged_table(wh, root, p[0], p[1])), tables, in_flight)


def replicate_staged(source, root: str, wh: Warehouse, include=None, exclude=None,
                     run_id: str | None = None, in_flight: int = DEFAULT_TABLES_IN_FLIGHT) -> DataFrame:
    """Stage every selected base table as a new run, then load each into its target.

    On the first failing table no further table is started and the failure is
    raised once the tables in flight are done.
    """
    spark = source.spark
    run_id = run_id or new_run_id()

    def replicate(pair):
        schema, table = pair
        staged = write_run_snapshot(snapshot_rows(source, schema, table), root, schema, table, run_id)
        loaded = load_staged_table(wh, root, schema, table)
        return (schema, table, run_id, staged.rows, loaded, staged.files)

    rows = for_each_table(replicate, discover(source, include, exclude), in_flight)
    return spark.createDataFrame(
        rows, "table_schema string, table_name string, run_id string, rows_staged bigint, rows_loaded bigint, files_staged int"
    )


def split_column_from_catalog(plan: list[dict], data_types: dict[str, str]) -> str | None:
    """First integer-typed column named id or ending _id, else the first integer-typed column."""
    ints = [p["name"] for p in plan if data_types.get(p["name"]) in INTEGER_TYPES]
    named = [n for n in ints if n == "id" or n.endswith("_id")]
    return (named or ints or [None])[0]


@dataclass(frozen=True)
class DirectResult:
    table_name: str
    target_table: str
    status: str
    rows_written: int
    violations: int
    split_column: str | None


def _checked_version(wh: Warehouse, schema: str, table: str, aligned: DataFrame, plan: list[dict], keep: bool,
                     batch_rows: int | None = None):
    """Write a source's rows as a new version of the target, counting broken constraints in the same pass.

    Violations are counted on the source's own values, before the cast turns invalid
    JSON into NULL. Returns the version and the number of violations.
    """
    checks = violation_columns(aligned, plan)
    metrics = [(nulls + longs).alias(f"v{i}") for i, (_, nulls, longs) in enumerate(checks)]
    # The values are counted below the cast, the written rows above it.
    counted = Observation(f"checked_{new_tag()}")
    typed = cast_to_target_types(aligned.observe(counted, *metrics), plan)
    definition = (None, None) if keep else (target_struct(plan), declared_lengths(plan))
    version = write_version(wh, schema, table, typed, *definition, metrics=[], batch_rows=batch_rows)
    return version, sum(int(v) for v in counted.get.values())


def replicate_direct(source, columns: DataFrame, wh: Warehouse, schema: str,
                     target_schema: str | None = None, include=None, exclude=None, mode: str = "overwrite",
                     num_partitions: int = config.DEFAULT_NUM_PARTITIONS,
                     fetchsize: int = config.DEFAULT_FETCH_SIZE, in_flight: int = DEFAULT_TABLES_IN_FLIGHT) -> DataFrame:
    """Copy every base table of ``schema`` into typed targets, one validated write per table.

    Each table is read in up to ``num_partitions`` key ranges, cast to its
    mapped types and written once, as a new version of its target, while its NOT NULL
    and length violations are counted by an observation. A table with violations
    is rejected and its target left as it was; otherwise the target takes the new
    version over, with the mapped columns (``overwrite``) or as it is defined
    (``truncate``), or gets its rows appended (``append``).
    """
    spark = source.spark
    target_schema = target_schema or schema
    tables = [t for s, t in discover(source) if s == schema]
    tables = [r[0] for r in select_tables(spark.createDataFrame([(t,) for t in tables], "table_name string"), include, exclude).collect()]
    cols_of = columns.where(F.col("table_schema") == schema)

    def copy(table: str):
        tcols = cols_of.where(F.col("table_name") == table)
        plan = column_plan(tcols)
        if not plan:
            return None
        types = {r[0]: r[1] for r in tcols.select("column_name", "data_type").collect()}
        split = split_column_from_catalog(plan, types)
        aligned = align_columns(source.read_table(schema, table, split, num_partitions, fetchsize), [p["name"] for p in plan])
        keep = mode != "overwrite" and wh.exists(target_schema, table)
        version, violations = _checked_version(wh, target_schema, table, aligned, plan, keep)
        logical = f"{target_schema}.{table}"
        if violations:
            drop_version(wh, target_schema, version)
            return DirectResult(table, logical, "rejected", 0, violations, split)
        if keep and mode == "append":
            append_load(wh, target_schema, table, wh.read(target_schema, version.table))
            drop_version(wh, target_schema, version)
        else:
            switch_to(wh, target_schema, table, version, keep_definition=keep)
        return DirectResult(table, logical, "loaded", version.rows, 0, split)

    results = [r for r in for_each_table(copy, sorted(tables), in_flight) if r is not None]
    return spark.createDataFrame(
        [tuple(r.__dict__.values()) for r in results],
        "table_name string, target_table string, status string, rows_written bigint, violations bigint, split_column string",
    )


def replicate_rowwise(source, columns: DataFrame, wh: Warehouse, schema: str, exclude=None,
                      in_flight: int = DEFAULT_TABLES_IN_FLIGHT) -> DataFrame:
    """Replace each target, then insert its rows by position in batches sized by its column count.

    A table whose rows break a declared NOT NULL flag or length is reported
    ``failed`` and the next table is still copied.
    """
    spark = source.spark
    tables = [t for s, t in discover(source) if s == schema]
    tables = [r[0] for r in select_tables(spark.createDataFrame([(t,) for t in tables], "table_name string"), None, exclude).collect()]
    cols_of = columns.where(F.col("table_schema") == schema)

    def copy(table: str):
        plan = column_plan(cols_of.where(F.col("table_name") == table))
        if not plan:
            return None
        n_cols = len(plan)
        batch = batch_size_for(n_cols)
        aligned = align_columns(source.table_scan(schema, table), [p["name"] for p in plan])
        version, violations = _checked_version(wh, schema, table, aligned, plan, keep=False, batch_rows=batch)
        if violations:
            drop_version(wh, schema, version)
            return (table, n_cols, batch, "failed", None, None)
        switch_to(wh, schema, table, version, keep_definition=False)
        written = version.rows
        return (table, n_cols, batch, "copied", written, math.ceil(written / batch))

    out = [r for r in for_each_table(copy, sorted(tables), in_flight) if r is not None]
    return spark.createDataFrame(
        out, "table_name string, n_columns int, batch_size int, status string, rows_inserted bigint, batches bigint"
    )


def export_dated_snapshots(source, root: str, ds: str, include=None, exclude=None,
                           in_flight: int = DEFAULT_TABLES_IN_FLIGHT) -> list[tuple[str, str]]:
    """Export every selected base table in full as the ``ds`` partition of its table prefix."""
    from sluice.operators.sinks import write_dated_snapshot

    def export(pair):
        write_dated_snapshot(source.snapshot_table(*pair), root, pair[0], pair[1], ds)
        return pair

    return for_each_table(export, discover(source, include, exclude), in_flight)


def read_dated_exports(spark: SparkSession, root: str, tables: list[tuple[str, str]]) -> DataFrame:
    """Rows per (table_name, ds) read back from the export root."""
    from sluice.sources.stage import table_prefix

    parts = [
        spark.read.parquet(table_prefix(root, s, t)).groupBy("ds").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("table_name"), F.col("ds").cast("date").alias("ds"), "rows")
        for s, t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def snapshot_extract(source, root: str, schema: str, table: str, run_id: str | None = None,
                     max_rows: int = config.MAX_ROWS_PER_FILE, at_rest: bool = False,
                     split_column: str | None = None):
    """One table from a consistent snapshot, sorted by its first column, staged as a new run.

    A live source is read over one connection under REPEATABLE READ, the only
    way to see one state of the table. When the caller knows the source is at
    rest (no writers), parallel range reads on ``split_column`` see the same
    rows faster.
    """
    rows = (
        source.read_table(schema, table, split_column)
        if at_rest and split_column is not None
        else snapshot_rows(source, schema, table)
    )
    return write_run_snapshot(rows, root, schema, table, run_id or new_run_id(), max_rows)


def read_staged_run(spark: SparkSession, path: str) -> DataFrame:
    """A staged run read back with each row's file name and 1-based position in that file."""
    df = spark.read.option("pathGlobFilter", "*.parquet").parquet(path)
    return df.select(
        *[F.col(f"`{c}`") for c in df.columns],
        F.col("_metadata.file_name").alias("file_name"),
        (F.col("_metadata.row_index") + 1).alias("row_in_file"),
    )


# --- command line: one submitted job --------------------------------------------------------

SETTINGS = ("url", "user", "password", "driver", "schema", "target_schema", "include", "exclude", "mode",
            "num_partitions", "fetchsize", "target_prefix", "stage_root")


def setting(args, name: str, default=None, environ=None):
    """A job setting: the argument if given, else ``SLUICE_<NAME>`` from the environment, else the default."""
    value = getattr(args, name, None)
    if value is not None:
        return value
    return (os.environ if environ is None else environ).get(f"SLUICE_{name.upper()}", default)


def names(value: str | None) -> list[str]:
    return (value or "").split(",")


def schema_table_pairs(value: str | None) -> list[tuple[str, str]]:
    """``schema.table`` entries of a comma-separated list as pairs."""
    return [tuple(x.split(".", 1)) for x in names(value) if "." in x]


def parse_args(argv: list[str] | None = None):
    p = argparse.ArgumentParser(prog="sluice-replicate", description="Replicate a JDBC source into catalog targets.")
    p.add_argument("job", nargs="?", choices=("direct", "staged"), default="direct")
    for name in SETTINGS:
        p.add_argument("--" + name.replace("_", "-"), dest=name)
    return p, p.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    """Run ``direct`` (one schema straight into typed targets) or ``staged`` (stage, then load) as one job.

    Settings come from arguments, then ``SLUICE_<NAME>`` environment variables,
    then defaults.
    """
    from sluice.sources.databases import JdbcSource

    p, args = parse_args(argv)
    spark = SparkSession.builder.appName(f"sluice-replicate-{args.job}").getOrCreate()
    source = JdbcSource(spark, setting(args, "url"), setting(args, "user"), setting(args, "password"), setting(args, "driver"))
    if not source.url:
        p.error("url is required")
    wh = Warehouse(spark, setting(args, "target_prefix", ""))
    if args.job == "staged":
        root = setting(args, "stage_root")
        if not root:
            p.error("stage-root is required for a staged copy")
        result = replicate_staged(
            source, root, wh, schema_table_pairs(setting(args, "include")), schema_table_pairs(setting(args, "exclude"))
        )
        result.show(truncate=False)
        return 0
    schema = setting(args, "schema")
    if not schema:
        p.error("schema is required for a direct copy")
    result = replicate_direct(
        source, source.columns(), wh, schema,
        setting(args, "target_schema"), names(setting(args, "include")), names(setting(args, "exclude")),
        setting(args, "mode", "overwrite"), int(setting(args, "num_partitions", config.DEFAULT_NUM_PARTITIONS)),
        int(setting(args, "fetchsize", config.DEFAULT_FETCH_SIZE)),
    )
    result.show(truncate=False)
    return 0 if result.where(F.col("status") == "rejected").isEmpty() else 1


if __name__ == "__main__":
    raise SystemExit(main())

"""Upkeep of targets that staged files are loaded into: repair what loads damaged, merge small files.

Both write a new version of the target and switch to it, so readers always see every row
once, and a job that breaks off changes nothing. A target in order isn't written at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice import config
from sluice.functions.frames import union_all
from sluice.operators.conform import match_by_name, with_lineage
from sluice.operators.load import LINEAGE_FIELDS, Warehouse
from sluice.operators.reconcile import fingerprint_columns
from sluice.operators.versions import State, switch_to, write_version
from sluice.sources.stage import complete_runs, count_data_files, has_data_files, read_run, table_prefix
from sluice.workspace import new_workspace

FILE = config.SOURCE_FILE_COL


def _by_file(rows: DataFrame, side: str) -> DataFrame:
    """Row count and fingerprint of the rows of every staged file, whatever their order."""
    values = [c for c in rows.columns if c not in {f.name for f in LINEAGE_FIELDS}]
    found = fingerprint_columns(rows, values)
    return rows.groupBy(F.col(FILE).alias(f"{side}_file")).agg(F.struct(*[c.alias(n) for n, c in found.items()]).alias(side))


def repair_loads(wh: Warehouse, root: str, schema: str, table: str) -> DataFrame:
    """Make the target hold the rows of every staged file exactly once.

    A file is sound if the target's rows from it are the staged ones, repeats counted; equal
    row counts don't suffice. Rows of sound files, and rows that no staged file
    accounts for, stay as they are, load time included. Those of other files are replaced
    by the staged ones. Reports ``source_file``, ``staged_rows``, ``rows_before`` and
    ``rows_after`` per staged file. Only complete runs count.
    """
    spark, current = wh.spark, wh.read(schema, table)
    runs = [r for r in complete_runs(spark, table_prefix(root, schema, table)) if has_data_files(spark, r.path)]
    if not runs:
        return spark.createDataFrame([], "source_file string, staged_rows bigint, rows_before bigint, rows_after bigint")
    staged = union_all([match_by_name(with_lineage(read_run(spark, r.path), root), current.schema) for r in runs])
    both = _by_file(staged, "staged").join(_by_file(current, "held"), F.col("staged_file") == F.col("held_file"), "left")
    # Kept as a table, since the target looks different once it is repaired.
    judged = f"{new_workspace(spark, 'repair')}/files"
    both.select(
        F.col("staged_file").alias("source_file"),
        F.col("staged.rows").alias("staged_rows"),
        F.coalesce("held.rows", F.lit(0)).alias("rows_before"),
        F.col("staged").eqNullSafe(F.col("held")).alias("sound"),
    ).write.parquet(judged)
    files = spark.read.parquet(judged)
    damaged = files.where(~F.col("sound")).select("source_file")
    if not damaged.isEmpty():
        is_damaged = F.col(FILE) == F.col("source_file")
        rows = current.join(damaged, is_damaged, "left_anti").unionByName(staged.join(damaged, is_damaged, "left_semi"))
        loaded = {f"{r.run_id}.loaded": {"files": count_data_files(spark, r.path)} for r in runs}
        switch_to(wh, schema, table, write_version(wh, schema, table, rows.select(current.columns), state=_records(wh, schema, table) | loaded))
    after = wh.read(schema, table).groupBy(FILE).agg(F.count("*").alias("rows_after"))
    return files.join(after, F.col("source_file") == F.col(FILE), "left").select(
        "source_file", "staged_rows", "rows_before", F.coalesce("rows_after", F.lit(0)).alias("rows_after")
    )


def _records(wh: Warehouse, schema: str, table: str) -> dict[str, dict]:
    """The records kept with the target's rows, such as which runs it holds."""
    state = State(wh.spark, wh.table_location(schema, table))
    return {name: state.get(name) for name in state.names() if not name.startswith(".")}


def rows_per_file(wh: Warehouse, schema: str, table: str) -> DataFrame:
    """``file_name`` and ``rows`` of the target's data files that hold rows."""
    return wh.read(schema, table).groupBy(F.col("_metadata.file_name").alias("file_name")).agg(F.count("*").alias("rows"))


def compact_target(wh: Warehouse, schema: str, table: str, max_rows: int = config.MAX_ROWS_PER_FILE) -> bool:
    """Merge the target's files, if any two fit into one, so that all but one hold ``max_rows`` rows; True if it was rewritten.

    Rows keep their values, lineage included, and the records of loaded runs move along, so
    no run is loaded again.
    """
    files = rows_per_file(wh, schema, table)
    n, most, total = files.agg(F.count("*"), F.max("rows"), F.sum("rows")).first()
    smallest = [r[0] for r in files.orderBy("rows").limit(2).select("rows").collect()]
    if n == 0 or (most <= max_rows and (n == 1 or sum(smallest) > max_rows)):
        return False
    # One row per file, so a single window over all of them is small.
    starts = files.withColumn("start", F.sum("rows").over(Window.orderBy("file_name")) - F.col("rows")).select("file_name", "start")
    target = wh.read(schema, table)
    placed = target.select(F.struct("*").alias("row"), F.col("_metadata.file_name").alias("in_file"), F.col("_metadata.row_index").alias("at"))
    slot = F.floor((F.col("start") + F.col("at")) / max_rows)
    # Every slot but the last is full, so tasks with several slots write full files too.
    merged = placed.join(starts, F.col("in_file") == F.col("file_name")).repartition(-(-total // max_rows), slot).select("row.*")
    version = write_version(wh, schema, table, merged, state=_records(wh, schema, table), metrics=[], batch_rows=max_rows)
    switch_to(wh, schema, table, version)
    return True

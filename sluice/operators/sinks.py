"""Writing staged snapshots.

* :func:`write_sized_parquet` appends Parquet files of at most ``max_rows`` rows
  (so no row group is larger either), leaving other files in the folder alone.
* :func:`write_run_snapshot` writes a table as a new ``run_<id>`` folder, sorted
  by its first column, failing if the folder exists; the committer marks the run
  complete with ``_SUCCESS``.
* :func:`write_dated_snapshot` replaces one logical date's folder only, by a rename swap.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sluice import config
from sluice.workspace import new_tag
from sluice.functions.hashing import hashable_columns
from sluice.operators.reconcile import fingerprint_columns, table_fingerprint
from sluice.operators.versions import State
from sluice.sources.stage import count_data_files, move, path_exists, read_run, table_prefix


#: Record of a run's fingerprint.
FINGERPRINT = "fingerprint"


def new_run_id(now: dt.datetime | None = None) -> str:
    """``run_<YYYYMMDD>_<HHMMSS>`` in UTC; one per job run."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).strftime("run_%Y%m%d_%H%M%S")


def _sized_writer(df: DataFrame, max_rows: int):
    return (
        df.write.option("maxRecordsPerFile", max_rows)
        .option("parquet.block.row.count.limit", max_rows)
        .option("compression", config.PARQUET_COMPRESSION)
    )


def write_sized_parquet(df: DataFrame, path: str, max_rows: int = config.MAX_ROWS_PER_FILE) -> None:
    """Append Parquet files of at most ``max_rows`` rows each; existing files stay."""
    _sized_writer(df, max_rows).mode("append").parquet(path)


def order_by_first_column(df: DataFrame) -> DataFrame:
    """All rows ascending by the first column, NULLs last; ties in no particular order.

    A global sort: Spark range-partitions on sampled bounds and sorts each
    partition, and adaptive execution merges small partitions, so a small table
    stages as one file and a large one as many. Ties are broken by a hash of the
    whole row, so a first-column value holding a large share of the rows spreads
    over several range partitions instead of one task, and a retried task puts
    every row where it was before. Written out, part files in name order hold
    the rows in this order.
    """
    first = F.col(f"`{df.columns[0]}`").asc_nulls_last()
    return df.sort(first, F.xxhash64(*hashable_columns(df)))


@dataclass(frozen=True)
class StagedRun:
    schema: str
    table: str
    run_id: str
    path: str
    rows: int
    files: int
    fingerprint: str


def write_run_snapshot(
    df: DataFrame,
    root: str,
    schema: str,
    table: str,
    run_id: str,
    max_rows: int = config.MAX_ROWS_PER_FILE,
    sort: bool = True,
) -> StagedRun:
    """Stage ``df`` as ``<root>/<schema>/tables/<table>/<run_id>/``; refuse an existing run.

    Rows are counted and fingerprinted by an observation on the write itself, after the
    sort, so the source is read once. The fingerprint is kept with the run, to tell later
    whether the source has changed since.
    """
    path = f"{table_prefix(root, schema, table)}/{run_id}"
    if path_exists(df.sparkSession, path):
        raise FileExistsError(f"run folder exists: {path}")
    staged = order_by_first_column(df) if sort and df.columns else df
    obs = Observation(f"staged_{new_tag()}")
    staged = staged.observe(obs, *[c.alias(n) for n, c in fingerprint_columns(staged, staged.columns).items()])
    _sized_writer(staged, max_rows).mode("errorifexists").parquet(path)
    found = obs.get
    fingerprint = f"{found['rows']}:{found['s64']}:{found['s32']}"
    State(df.sparkSession, path).put(FINGERPRINT, {"fingerprint": fingerprint})
    files = count_data_files(df.sparkSession, path)
    return StagedRun(schema, table, run_id, path, int(found["rows"]), files, fingerprint)


def staged_fingerprint(spark: SparkSession, run_path: str) -> str:
    """The fingerprint of a run's rows, from its record or else from its files."""
    known = State(spark, run_path).get(FINGERPRINT)
    if known:
        return known["fingerprint"]
    rows = read_run(spark, run_path)
    return table_fingerprint(rows, rows.columns).first()["fingerprint"]


def write_dated_snapshot(df: DataFrame, root: str, schema: str, table: str, ds: str | dt.date) -> str:
    """Write ``df`` as the ``ds=<date>`` folder under the table prefix, replacing only that date.

    The new export is written to a hidden staging folder first; an existing
    export of the date is then moved into the hidden ``_replaced/`` folder and
    the new one renamed into place. Readers never see a half-written date, other
    dates are untouched, and nothing is deleted.
    """
    spark = df.sparkSession
    path = table_prefix(root, schema, table)
    tag = new_tag()
    staging = f"{path}/_staging/ds={ds}-{tag}"
    df.write.mode("errorifexists").parquet(staging)
    target = f"{path}/ds={ds}"
    if path_exists(spark, target):
        move(spark, target, f"{path}/_replaced/ds={ds}-{tag}")
    move(spark, staging, target)
    return path

"""Continuous loading of staged files with Structured Streaming.

A file stream over the stage feeds ``foreachBatch``, which conforms each
micro-batch to the target by column name, stamps lineage and appends it. The
stream's checkpoint records the files seen, and a record beside the target's rows
tells which batch was appended last, so a batch that is replayed after a failure
adds only what is missing. ``trigger(availableNow=True)``
processes everything present and stops, so the same job serves a schedule or a
restart.

For staged run folders, files of runs without ``_SUCCESS`` are held back in a
small list beside the checkpoint and loaded once their run completes.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice import config
from sluice.functions.paths import file_relative_to, run_id_of
from sluice.operators.conform import match_by_name
from sluice.operators.load import Warehouse, glob_escape, insert_rows, lacking_rows
from sluice.operators.versions import State
from sluice.sources.stage import path_exists
from sluice.workspace import new_tag


@dataclass(frozen=True)
class StreamRun:
    batches: int
    rows: int


def _stamp(stream: DataFrame, root: str) -> DataFrame:
    return stream.select(
        "*",
        file_relative_to(F.col("_metadata.file_path"), root).alias(config.SOURCE_FILE_COL),
        F.current_timestamp().alias(config.LOADED_TS_COL),
    )


DEFAULT_MAX_FILES_PER_TRIGGER = 1_000


class _Appender:
    """Appends a stream's batches to a target, each row once.

    Before a batch is appended, a record of it is put beside the target's rows. If the
    record is there already, the batch is a replay after a failure: then only the rows
    that the target lacks are appended, also where a file is held in part. The same goes
    for a stream's first start on a target that other loads have filled. All other
    batches are appended without a look at the target.
    """

    def __init__(self, wh: Warehouse, schema: str, table: str, checkpoint: str):
        self.wh, self.schema, self.table = wh, schema, table
        self.state = State(wh.spark, wh.table_location(schema, table))
        self.name = f"stream_{hashlib.sha1(checkpoint.rstrip('/').encode()).hexdigest()[:12]}_"
        marks = self.state.names()
        self.first_start = not any(m.startswith(self.name) for m in marks) and not wh.read(schema, table).isEmpty()

    def append(self, rows: DataFrame, batch_id: int) -> int:
        """Append a batch; rows appended."""
        current = self.wh.read(self.schema, self.table)
        fresh = match_by_name(rows, current.schema)
        known = self.state.get(f"{self.name}batch")
        if self.first_start or (known and known["batch"] >= batch_id):
            fresh = lacking_rows(fresh, current.join(rows.select(config.SOURCE_FILE_COL).distinct(), config.SOURCE_FILE_COL, "left_semi").select(current.columns))
        self.state.put(f"{self.name}batch", {"batch": batch_id})
        return insert_rows(self.wh, self.schema, self.table, fresh)

    def complete(self, rows: DataFrame) -> int:
        """Append what the target lacks of rows that may have been appended before."""
        current = self.wh.read(self.schema, self.table)
        return insert_rows(self.wh, self.schema, self.table, lacking_rows(match_by_name(rows, current.schema), current))


def ingest_files(spark: SparkSession, source: str, file_schema: StructType, wh: Warehouse, schema: str, table: str,
                 root: str, checkpoint: str, fmt: str = "parquet", options: dict | None = None,
                 max_files: int = DEFAULT_MAX_FILES_PER_TRIGGER) -> StreamRun:
    """Load every file present under ``source`` that the checkpoint has not seen, then stop.

    ``file_schema`` names the files' own fields; they are matched to the target's
    columns ignoring case. The target must exist with its lineage columns.
    """
    reader = spark.readStream.format(fmt).schema(file_schema).option("maxFilesPerTrigger", max_files)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    stream = _stamp(reader.load(source), root)
    counts: list[int] = []
    appender = _Appender(wh, schema, table, checkpoint)

    def load(batch: DataFrame, batch_id: int) -> None:
        counts.append(appender.append(batch, batch_id))

    q = (
        stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return StreamRun(len(counts), sum(counts))


def ingest_staged_runs(spark: SparkSession, prefix: str, file_schema: StructType, wh: Warehouse, schema: str,
                       table: str, root: str, checkpoint: str,
                       max_files: int = DEFAULT_MAX_FILES_PER_TRIGGER) -> StreamRun:
    """Stream a table's ``run_*`` folders, loading files of complete runs only.

    Files whose run lacks ``_SUCCESS`` when their micro-batch runs are recorded in
    a held-file list; each later micro-batch (and each start) loads the held
    files whose run has completed since.
    """
    held_path = f"{checkpoint.rstrip('/')}/held_files"
    reader = spark.readStream.format("parquet").schema(file_schema).option("maxFilesPerTrigger", max_files)
    stream = _stamp(reader.load(f"{prefix.rstrip('/')}/run_*"), root)
    stream = stream.withColumn("_abs_path", F.col("_metadata.file_path"))
    counts: list[int] = []
    appender = _Appender(wh, schema, table, checkpoint)

    def complete(run_paths: list[str]) -> set[str]:
        return {p for p in run_paths if path_exists(spark, f"{p}/_SUCCESS")}

    def release_held() -> int:
        if not path_exists(spark, held_path):
            return 0
        # A batch that is repeated after a crash has listed its files before.
        held = spark.read.parquet(held_path).distinct()
        done = {f for m in appender.state.names() if m.startswith("released_") for f in appender.state.get(m)["files"]}
        held = [r for r in held.collect() if r[config.SOURCE_FILE_COL] not in done]
        ready = complete(sorted({r["run_path"] for r in held}))
        paths = [r["path"] for r in held if r["run_path"] in ready]
        if not paths:
            return 0
        scan = spark.read.schema(file_schema).parquet(*[glob_escape(p) for p in paths])
        rows = appender.complete(_stamp(scan, root))
        appender.state.put(f"released_{new_tag()}", {"files": [r[config.SOURCE_FILE_COL] for r in held if r["run_path"] in ready]})
        return rows

    def load(batch: DataFrame, batch_id: int) -> None:
        # File URIs carry %XX escapes; the file system is asked about the raw names.
        files = [(unquote(r[0]), r[1]) for r in batch.select("_abs_path", config.SOURCE_FILE_COL).distinct().collect()]
        by_uri = {r[1]: r[0] for r in files}
        runs = {r[0]: r[0].rsplit("/", 1)[0] for r in files}
        ready = complete(sorted(set(runs.values())))
        hold = [(runs[r[0]], r[0], r[1]) for r in files if runs[r[0]] not in ready]
        if hold:
            spark.createDataFrame(hold, f"run_path string, path string, {config.SOURCE_FILE_COL} string") \
                .write.mode("append").parquet(held_path)
        ready_files = [f for f, path in by_uri.items() if runs[path] in ready]
        n = 0
        if ready_files:
            n = appender.append(batch.where(F.col(config.SOURCE_FILE_COL).isin(ready_files)).drop("_abs_path"), batch_id)
        counts.append(n + release_held())

    q = (
        stream.writeStream.foreachBatch(load)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    extra = release_held()
    return StreamRun(len(counts), sum(counts) + extra)


def rows_by_run(target: DataFrame, columns: list[str]) -> DataFrame:
    """The target's data columns with the run folder of each row's staged file."""
    return target.select(*[F.col(f"`{c}`") for c in columns], run_id_of(F.col(config.SOURCE_FILE_COL)).alias("run_id"))

"""Reading the stage: run folders of one table and the rows staged in them.

A table's stage prefix is ``<root>/<schema>/tables/<table>/``; each extract run
writes ``run_<YYYYMMDD>_<HHMMSS>/`` beneath it and marks it complete with
``_SUCCESS``. Only folder names and markers are listed on the driver; rows are
read by Spark's Parquet and JSON scans, which skip hidden files (``.crc``) and
``_temporary/`` leftovers.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sluice.functions.paths import run_id_of

RUN_ID_RE = re.compile(r"^run_\d{8}_\d{6}$")


def table_prefix(root: str, schema: str, table: str) -> str:
    return f"{root.rstrip('/')}/{schema}/tables/{table}"


def file_system(spark: SparkSession, path: str):
    """The file system that holds a path, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return bool(fs.exists(p))


def move(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a folder, creating the destination's parent; fails rather than overwrite."""
    fs, p = file_system(spark, src)
    dest = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(dest.getParent())
    if fs.exists(dest) or not fs.rename(p, dest):
        raise OSError(f"cannot move {src} to {dst}")


@dataclass(frozen=True)
class Run:
    run_id: str
    path: str
    complete: bool


def list_runs(spark: SparkSession, prefix: str) -> list[Run]:
    """Run folders under a table prefix in run-id order, with their completeness."""
    fs, p = file_system(spark, prefix)
    if not fs.exists(p):
        return []
    names = sorted(
        s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and RUN_ID_RE.match(s.getPath().getName())
    )
    done = set()
    markers = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(prefix.rstrip("/") + "/run_*/_SUCCESS"))
    for s in markers or []:
        done.add(s.getPath().getParent().getName())
    return [Run(n, f"{prefix.rstrip('/')}/{n}", n in done) for n in names]


def count_data_files(spark: SparkSession, run_path: str) -> int:
    """Parquet data files (not hidden, not markers) directly in a run folder, by one listing."""
    fs, _ = file_system(spark, run_path)
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(run_path.rstrip("/") + "/*.parquet")
    return sum(1 for s in (fs.globStatus(pattern) or []) if not s.getPath().getName().startswith((".", "_")))


def has_data_files(spark: SparkSession, run_path: str) -> bool:
    """Whether a run folder holds a Parquet data file."""
    return count_data_files(spark, run_path) > 0


def complete_runs(spark: SparkSession, prefix: str) -> list[Run]:
    return [r for r in list_runs(spark, prefix) if r.complete]


def read_run(spark: SparkSession, run_path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """The data files of one run folder (Parquet data files, or JSON-lines files)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "parquet":
        reader = reader.option("pathGlobFilter", "*.parquet")
    return reader.load(run_path)


def staged_parquet_scan(spark: SparkSession, prefix: str, run_ids: list[str] | None = None) -> DataFrame:
    """Rows of all complete runs under a prefix (or of the named runs), tagged with ``run_id``.

    Runs are read one by one and unioned by name, so runs whose columns drifted
    keep their own columns (missing ones NULL).
    """
    runs = [r for r in complete_runs(spark, prefix) if run_ids is None or r.run_id in run_ids]
    if not runs:
        raise FileNotFoundError(f"no complete run under {prefix}")
    parts = [read_run(spark, r.path).withColumn("run_id", run_id_of(F.col("_metadata.file_path"))) for r in runs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def latest_run_scan(spark: SparkSession, prefix: str) -> DataFrame:
    """Rows of the latest complete run only: a true snapshot, not the union of runs."""
    runs = complete_runs(spark, prefix)
    if not runs:
        raise FileNotFoundError(f"no complete run under {prefix}")
    return read_run(spark, runs[-1].path)


def infer_staged_schema(spark: SparkSession, prefix: str, complete_only: bool = False) -> StructType:
    """Columns of a table's staged files across runs, merged by name ignoring case.

    Each run's footers are merged by Spark (``mergeSchema``); runs are then merged
    in run order: a column keeps the spelling and type of its earliest run and
    new columns follow in order of first appearance.
    """
    runs = [r for r in list_runs(spark, prefix) if r.complete or not complete_only]
    fields: list[StructField] = []
    seen: set[str] = set()
    for r in runs:
        if not has_data_files(spark, r.path):
            continue
        run_schema = spark.read.option("mergeSchema", True).option("pathGlobFilter", "*.parquet").parquet(r.path).schema
        for f in run_schema.fields:
            if f.name.lower() not in seen:
                seen.add(f.name.lower())
                fields.append(StructField(f.name, f.dataType, True))
    return StructType(fields)


def schema_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """A schema as rows: position (1-based), column_name, data_type."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def staged_json_scan(spark: SparkSession, paths: list[str] | str, target: StructType) -> DataFrame:
    """JSON-lines files mapped onto the target's columns by field name, ignoring case."""
    from sluice.operators.conform import match_by_name

    raw = spark.read.option("primitivesAsString", True).json(paths)
    return match_by_name(raw, target)

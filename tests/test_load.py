"""Staging and loading on small made-up tables: load once, run folders, dated exports, load modes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice import config
from sluice.functions.paths import run_id_of
from sluice.operators.conform import ConstraintViolation
from sluice.operators.load import (
    Warehouse,
    add_lineage_columns,
    append_load,
    copy_into,
    create_table,
    create_table_from_files,
    load_checked,
    overwrite_load,
)
from sluice.operators.sinks import write_dated_snapshot, write_run_snapshot
from sluice.plans.replicate import load_staged_table, replicate_staged
from sluice.sources.databases import SparkCatalogSource
from sluice.sources.stage import staged_parquet_scan, table_prefix
from sluice.workspace import new_tag

from .conftest import assert_same_bag


def _wh(spark, scratch):
    return Warehouse(spark, prefix=f"t{new_tag()}_", location=f"{scratch}/warehouse")


def _ten(spark):
    return spark.createDataFrame([(i, f"n{i}") for i in range(10)], "id int, name string")


def test_two_runs_load_each_file_once(spark, scratch):
    root, wh = f"{scratch}/stage", _wh(spark, scratch)
    rows = _ten(spark)
    staged = write_run_snapshot(rows, root, "s", "two runs", "run_20260101_000000", max_rows=4)
    assert staged.rows == 10 and staged.files >= 3
    assert load_staged_table(wh, root, "s", "two runs") == 10
    assert load_staged_table(wh, root, "s", "two runs") == 0
    write_run_snapshot(rows, root, "s", "two runs", "run_20260102_000000", max_rows=4)
    assert load_staged_table(wh, root, "s", "two runs") == 10
    target = wh.read("s", "two runs")
    assert target.count() == 20
    per_run = {r[0]: r[1] for r in target.groupBy(run_id_of(F.col(config.SOURCE_FILE_COL))).count().collect()}
    assert per_run == {"run_20260101_000000": 10, "run_20260102_000000": 10}


def test_runs_without_success_are_skipped(spark, scratch):
    root, wh = f"{scratch}/stage", _wh(spark, scratch)
    write_run_snapshot(_ten(spark), root, "s", "t", "run_20260101_000000")
    incomplete = f"{table_prefix(root, 's', 't')}/run_20260102_000000"
    _ten(spark).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(incomplete)
    assert load_staged_table(wh, root, "s", "t") == 10
    assert staged_parquet_scan(spark, table_prefix(root, "s", "t")).count() == 10


def test_run_folder_is_never_overwritten(spark, scratch):
    root = f"{scratch}/stage"
    write_run_snapshot(_ten(spark), root, "s", "t", "run_20260101_000000")
    with pytest.raises(FileExistsError):
        write_run_snapshot(_ten(spark).limit(1), root, "s", "t", "run_20260101_000000")
    assert staged_parquet_scan(spark, table_prefix(root, "s", "t")).count() == 10


def test_staged_files_are_sorted_and_capped(spark, scratch):
    rows = spark.createDataFrame([(k,) for k in [None, 5, -5, 1, 2, 1_000_000_000] * 3], "id bigint")
    staged = write_run_snapshot(rows, f"{scratch}/stage", "s", "gaps", "run_20260101_000000", max_rows=4)
    df = spark.read.parquet(staged.path).select("id", F.col("_metadata.file_name").alias("f"), F.col("_metadata.row_index").alias("i"))
    ordered = [r[0] for r in df.orderBy("f", "i").collect()]
    assert ordered == sorted([k for k in ordered if k is not None]) + [None] * 3
    assert max(r[1] for r in df.groupBy("f").count().collect()) <= 4


def test_empty_table_stages_schema_and_creates_empty_target(spark, scratch):
    root, wh = f"{scratch}/stage", _wh(spark, scratch)
    empty = spark.createDataFrame([], "id int, v string")
    assert write_run_snapshot(empty, root, "s", "empty", "run_20260101_000000").rows == 0
    assert create_table_from_files(wh, root, "s", "empty")
    add_lineage_columns(wh, "s", "empty")
    assert copy_into(wh, root, "s", "empty").rows_appended == 0
    assert wh.read("s", "empty").columns == ["id", "v", config.LOADED_TS_COL, config.SOURCE_FILE_COL]


def test_drifted_runs_match_by_name(spark, scratch):
    root, wh = f"{scratch}/stage", _wh(spark, scratch)
    write_run_snapshot(spark.createDataFrame([(1, "a")], "id int, name string"), root, "s", "drift", "run_20260101_000000")
    write_run_snapshot(spark.createDataFrame([("B", 2, "x")], "NAME string, ID bigint, extra string"), root, "s", "drift", "run_20260102_000000")
    write_run_snapshot(spark.createDataFrame([(3,)], "id int"), root, "s", "drift", "run_20260103_000000")
    assert load_staged_table(wh, root, "s", "drift") == 3
    got = sorted(tuple(r) for r in wh.read("s", "drift").select("id", "name").collect())
    assert got == [(1, "a"), (2, "B"), (3, None)]


def test_dated_snapshot_replaces_only_its_date(spark, scratch):
    root = f"{scratch}/export"
    rows = _ten(spark)
    write_dated_snapshot(rows, root, "s", "t", "2026-01-05")
    path = write_dated_snapshot(rows, root, "s", "t", "2026-01-06")
    write_dated_snapshot(rows.limit(3), root, "s", "t", "2026-01-05")
    got = {str(r[0]): r[1] for r in spark.read.parquet(path).groupBy("ds").count().collect()}
    assert got == {"2026-01-05": 3, "2026-01-06": 10}


def test_overwrite_keeps_definition_and_append_keeps_rows(spark, scratch):
    wh = _wh(spark, scratch)
    rows = _ten(spark)
    create_table(wh, "s", "t", rows.schema, {"name": "varchar(3)"})
    append_load(wh, "s", "t", rows.unionByName(rows))
    assert overwrite_load(wh, "s", "t", rows) == 10
    assert_same_bag(wh.read("s", "t"), rows)
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH|length"):
        append_load(wh, "s", "t", spark.createDataFrame([(1, "toolong")], "id int, name string"))
    append_load(wh, "s", "t", rows)
    assert wh.read("s", "t").count() == 20


def test_replicate_staged_twice_adds_one_copy(spark, scratch):
    wh = _wh(spark, scratch)
    db = f"src{new_tag()}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/src'")
    _ten(spark).write.saveAsTable(f"{db}.people")
    source = SparkCatalogSource(spark, [db])
    root = f"{scratch}/stage"
    first = replicate_staged(source, root, wh, run_id="run_20260101_000000").first()
    assert (first["rows_staged"], first["rows_loaded"]) == (10, 10)
    replicate_staged(source, root, wh, run_id="run_20260102_000000")
    assert wh.read(db, "people").count() == 20
    assert load_staged_table(wh, root, db, "people") == 0


def test_load_once_with_escapable_names(spark, scratch):
    root, wh = f"{scratch}/stage", _wh(spark, scratch)
    table = "a%20b+c é"
    write_run_snapshot(_ten(spark), root, "s", table, "run_20260101_000000", max_rows=3)
    assert load_staged_table(wh, root, "s", table) == 10
    assert load_staged_table(wh, root, "s", table) == 0
    files = {r[0] for r in wh.read("s", table).select(config.SOURCE_FILE_COL).distinct().collect()}
    assert all(f.startswith(f"s/tables/{table}/run_20260101_000000/part-") for f in files) and len(files) >= 4


def test_schema_inference_skips_runs_without_data(spark, scratch):
    from sluice.sources.stage import infer_staged_schema

    root = f"{scratch}/stage"
    prefix = table_prefix(root, "s", "t")
    write_run_snapshot(spark.createDataFrame([(1, "a")], "id int, v string"), root, "s", "t", "run_20260102_000000")
    # An earlier run folder holding only its completion marker.
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{prefix}/run_20260101_000000/_SUCCESS")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, True).close()
    assert [f.name for f in infer_staged_schema(spark, prefix).fields] == ["id", "v"]


def test_rows_that_break_constraints_leave_the_target_as_it_was(spark, scratch):
    wh = _wh(spark, scratch)
    plan = [{"name": "id", "type": "int", "nullable": False, "max_length": None}, {"name": "name", "type": "varchar(2)", "nullable": True, "max_length": 2}]
    create_table(wh, "s", "t", _ten(spark).schema)
    assert load_checked(wh, "s", "t", _ten(spark), plan) == {"id": (0, 0), "name": (0, 0)}
    bad = spark.createDataFrame([(None, "ok"), (1, "long"), (2, None)], "id int, name string")
    with pytest.raises(ConstraintViolation) as refused:
        load_checked(wh, "s", "t", bad, plan)
    assert refused.value.counts == {"id": (1, 0), "name": (0, 1)}
    assert wh.read("s", "t").count() == 10

"""Replication jobs on a made-up source: rejected tables leave targets alone, declared types survive."""

from __future__ import annotations

from pyspark.sql import functions as F

from sluice.operators.load import Warehouse, append_load, batch_insert, batch_size_for, create_table, overwrite_load, replace_table
from sluice.operators.versions import old_versions
from sluice.plans.replicate import replicate_direct, replicate_rowwise
from sluice.sources.databases import SparkCatalogSource
from sluice.sources.stage import staged_json_scan
from sluice.workspace import new_tag

CSCHEMA = (
    "table_catalog string, table_schema string, table_name string, ordinal_position int, column_name string, "
    "data_type string, character_maximum_length int, numeric_precision int, numeric_scale int, is_nullable string"
)


def _source(spark, scratch):
    db = f"src{new_tag()}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/src'")
    spark.createDataFrame([(1, "ab"), (2, "cd")], "id bigint, code string").write.saveAsTable(f"{db}.good")
    # Made up for the test: a table breaking its NOT NULL flag and its length limit.
    spark.createDataFrame([(None, "ab"), (2, "toolong")], "id bigint, code string").write.saveAsTable(f"{db}.bad")
    cols = spark.createDataFrame(
        [(db, db, t, 1, "id", "bigint", None, 64, 0, "NO") for t in ("good", "bad")]
        + [(db, db, t, 2, "code", "character", 2, None, None, "YES") for t in ("good", "bad")],
        CSCHEMA,
    )
    return db, SparkCatalogSource(spark, [db]), cols


def test_rejected_table_leaves_target_as_it_was(spark, scratch):
    db, source, cols = _source(spark, scratch)
    wh = Warehouse(spark, prefix=f"t{new_tag()}_", location=f"{scratch}/wh")
    create_table(wh, db, "bad", spark.createDataFrame([], "id bigint, code string").schema)
    spark.createDataFrame([(7, "zz")], "id bigint, code string").write.insertInto(wh.ident(db, "bad"))
    report = {r["table_name"]: r for r in replicate_direct(source, cols, wh, db).collect()}
    assert report["bad"]["status"] == "rejected" and report["bad"]["violations"] == 2
    assert [tuple(r) for r in wh.read(db, "bad").collect()] == [(7, "zz")]
    assert report["good"]["status"] == "loaded" and report["good"]["rows_written"] == 2
    assert report["good"]["split_column"] == "id"
    described = {r["column_name"]: (r["data_type"], r["nullable"]) for r in wh.describe(db, "good").collect()}
    assert described == {"id": ("bigint", False), "code": ("char(2)", True)}


def test_rowwise_reports_batches_and_failures(spark, scratch):
    db, source, cols = _source(spark, scratch)
    wh = Warehouse(spark, prefix=f"t{new_tag()}_", location=f"{scratch}/wh")
    got = {r["table_name"]: tuple(r) for r in replicate_rowwise(source, cols, wh, db).collect()}
    assert got["bad"] == ("bad", 2, 7500, "failed", None, None)
    assert got["good"] == ("good", 2, 7500, "copied", 2, 1)
    assert sorted(tuple(r) for r in wh.read(db, "good").collect()) == [(1, "ab"), (2, "cd")]
    assert not wh.exists(db, "bad")


def test_replace_table_recreates_with_declared_types(spark, scratch):
    wh = Warehouse(spark, prefix=f"t{new_tag()}_", location=f"{scratch}/wh")
    create_table(wh, "s", "t", spark.createDataFrame([], "other string").schema)
    rows = spark.createDataFrame([(1, "d001")], "emp_no bigint, dept_no string")
    target = spark.createDataFrame([], "emp_no bigint not null, dept_no string not null").schema
    assert replace_table(wh, "s", "t", target, {"dept_no": "char(4)"}, rows) == 1
    assert [tuple(r)[1:] for r in wh.describe("s", "t").collect()] == [("emp_no", "bigint", False), ("dept_no", "char(4)", False)]
    assert [tuple(r) for r in wh.read("s", "t").collect()] == [(1, "d001")]


def test_batch_insert_caps_rows_per_file(spark, scratch):
    wh = Warehouse(spark, prefix=f"t{new_tag()}_", location=f"{scratch}/wh")
    rows = spark.range(9000).select(F.col("id"), F.lit("x").alias("a"), F.lit(1).alias("b"), F.lit(2.0).alias("c"))
    assert batch_size_for(4) == 3750
    assert batch_insert(wh, "s", "t", rows.coalesce(1)) == 9000
    per_file = wh.read("s", "t").groupBy(F.col("_metadata.file_name")).count().collect()
    assert max(r[1] for r in per_file) <= 3750 and sum(r[1] for r in per_file) == 9000
    assert batch_insert(wh, "s", "empty", rows.limit(0)) == 0 and wh.read("s", "empty").isEmpty()


def test_staged_json_scan_matches_fields_ignoring_case(spark, scratch):
    path = f"{scratch}/json"
    spark.createDataFrame([(1, "2026-01-05", "Ann", "x")], "EMP_NO long, HIRE_DATE string, First_Name string, EXTRA string").write.json(path)
    target = spark.createDataFrame([], "emp_no bigint, hire_date date, first_name string, profile string").schema
    row = staged_json_scan(spark, path, target).first()
    assert tuple(row) == (1, __import__("datetime").date(2026, 1, 5), "Ann", None)


def test_failed_replacement_keeps_the_old_target(spark, scratch):
    import pytest

    wh = Warehouse(spark, prefix=f"t{new_tag()}_", location=f"{scratch}/wh")
    old = spark.createDataFrame([(1, "ok")], "id bigint, code string")
    replace_table(wh, "s", "t", old.schema, {"code": "varchar(2)"}, old)
    # Made up for the test: a value too long for the declared varchar(2), so the insert fails.
    bad = spark.createDataFrame([(2, "far too long")], "id bigint, code string")
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH|length"):
        replace_table(wh, "s", "t", old.schema, {"code": "varchar(2)"}, bad)
    assert [tuple(r) for r in wh.read("s", "t").collect()] == [(1, "ok")]
    assert [t.name for t in spark.catalog.listTables(wh.database("s"))] == ["t"]


def test_replacing_leaves_no_old_version_of_the_same_run(spark, scratch):
    wh = Warehouse(spark, prefix=f"t{new_tag()}_", location=f"{scratch}/wh")
    first = spark.createDataFrame([(1, "a")], "id bigint, v string")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "id bigint, v string")
    replace_table(wh, "s", "t", first.schema, {}, first)
    replace_table(wh, "s", "t", second.schema, {}, second)
    assert sorted(tuple(r) for r in wh.read("s", "t").collect()) == [(2, "b"), (3, "c")]
    assert [t.name for t in spark.catalog.listTables(wh.database("s"))] == ["t"] and old_versions(wh, "s", "t") == []
    later = Warehouse(spark, prefix=wh.prefix, location=wh.location)  # another run, which made none of the folders
    replace_table(later, "s", "t", first.schema, {}, first)
    (old,) = old_versions(later, "s", "t")
    assert sorted(tuple(r) for r in spark.read.parquet(old).collect()) == [(2, "b"), (3, "c")]


def test_a_table_of_someone_else_is_kept_when_replaced(spark, scratch):
    wh = Warehouse(spark, prefix=f"t{new_tag()}_", location=f"{scratch}/wh")
    wh.ensure_namespace("s")
    rows = spark.createDataFrame([(1, "a")], "id bigint, v string")
    rows.write.saveAsTable(f"{wh.database('s')}.t")
    replace_table(wh, "s", "t", rows.schema, {}, rows.limit(0))
    aside = [t.name for t in spark.catalog.listTables(wh.database("s")) if t.name != "t"]
    assert wh.read("s", "t").isEmpty() and spark.table(f"{wh.database('s')}.{aside[0]}").count() == 1


def test_overwriting_replaces_all_rows_whatever_the_partition_mode(spark, scratch):
    wh = Warehouse(spark, prefix=f"t{new_tag()}_", location=f"{scratch}/wh")
    wh.ensure_namespace("s")
    spark.sql(f"CREATE TABLE {wh.ident('s', 'parts')} (v int, p int) USING parquet PARTITIONED BY (p)")
    rows = spark.createDataFrame([(1, 1), (2, 2), (3, 3)], "v int, p int")
    create_table(wh, "s", "whole", rows.schema, {})
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for table in ("parts", "whole"):
            append_load(wh, "s", table, rows)
            assert overwrite_load(wh, "s", table, rows.limit(1)) == 1
            assert wh.read("s", table).count() == 1
            assert overwrite_load(wh, "s", table, wh.read("s", table).selectExpr("v + 1", "p")) == 1  # reads its own target
            assert wh.read("s", table).first()["v"] == 2
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")

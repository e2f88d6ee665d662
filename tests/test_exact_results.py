"""Results that must hold for interrupted loads, odd names and texts, and any table size."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice import config
from sluice.functions.json import is_valid_json, parse_json_text
from sluice.operators.conform import cast_to_target_types
from sluice.operators.load import Warehouse, copy_into, overwrite_load
from sluice.operators.profile import approx_distinct_profile
from sluice.operators.sinks import write_run_snapshot
from sluice.plans.parallel import for_each_table
from sluice.plans.replicate import load_staged_table
from sluice.sources.catalog import catalog_columns
from sluice.sources.databases import attach_parquet_tables
from sluice.workspace import new_tag


@pytest.fixture()
def warehouse(spark, scratch):
    return Warehouse(spark, prefix=f"t{new_tag()}_", location=f"{scratch}/warehouse")


def test_column_numbers_lose_no_row_of_a_large_catalog(spark, data_root):
    tables, columns = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("src_tables", "src_columns"))
    key = ["table_catalog", "table_schema", "table_name"]
    for catalog in ("hr_prod", "legacy_hr"):
        bases = tables.where((F.col("table_catalog") == catalog) & (F.col("table_type") == "BASE TABLE"))
        bases = bases.where(~F.col("table_schema").isin("pg_catalog", "information_schema"))
        want = columns.join(bases, key, "left_semi").withColumn("column_no", F.row_number().over(Window.partitionBy(*key).orderBy("ordinal_position")))
        got = catalog_columns(tables, columns, catalog)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.select(got.columns).collect()), key=str)


def test_text_after_a_json_document_is_no_document(spark):
    # Texts made up for the test; some are broken on purpose.
    good = ['{"a":1}', " [1, 2] ", "3", '"x"', "null", '{"a":{"b":[]}}']
    bad = ['{"a":1} junk', '{"a":1}}', "1 2", "1,2", "", "{", "1]", '{"a":1}]']
    df = spark.createDataFrame([(t,) for t in [*good, *bad, None]], "t string")
    valid = {r[0]: r[1] for r in df.select("t", is_valid_json(F.col("t"))).collect()}
    assert valid == {t: True for t in good} | {t: False for t in bad} | {None: False}
    parsed = {r[0]: r[1] for r in df.select("t", F.to_json(parse_json_text(F.col("t")))).collect()}
    assert parsed['{"a":1}'] == '{"a":1}' and parsed[" [1, 2] "] == "[1,2]"
    assert all(parsed[t] is None for t in bad)
    for t in bad:
        with pytest.raises(Exception, match="JSON"):
            spark.createDataFrame([(t,)], "t string").select(F.to_json(parse_json_text(F.col("t"), strict=True))).collect()
    strict = spark.createDataFrame([(good[0],), (None,)], "t string").select(F.to_json(parse_json_text(F.col("t"), strict=True)))
    assert [r[0] for r in strict.collect()] == [good[0], None]


def test_names_that_differ_in_case_only_are_cast_apart(spark):
    df = spark.createDataFrame([("1", "2")], "a string, b string").toDF("Name", "name")
    plan = [{"name": n, "type": t, "nullable": True, "max_length": None, "ordinal": i} for i, (n, t) in enumerate([("Name", "int"), ("name", "bigint")])]
    assert tuple(cast_to_target_types(df, plan).first()) == (1, 2)


def test_empty_texts_count_as_a_distinct_value(spark):
    df = spark.createDataFrame([("", ""), ("a", ""), ("b", ""), (None, "")], "x string, y string")
    got = {r["column_name"]: round(r["distinct_estimate"]) for r in approx_distinct_profile({"t": df}).collect()}
    assert got == {"x": 3, "y": 1}


def test_a_file_loaded_in_part_is_completed(spark, scratch, warehouse):
    rows = spark.createDataFrame([(i // 2, "n") for i in range(10)], "id int, name string")
    write_run_snapshot(rows, f"{scratch}/stage", "s", "t", "run_20260101_000000")
    assert load_staged_table(warehouse, f"{scratch}/stage", "s", "t") == 10
    part = spark.createDataFrame(warehouse.read("s", "t").orderBy("id").limit(3).collect(), warehouse.read("s", "t").schema)
    overwrite_load(warehouse, "s", "t", part)
    assert copy_into(warehouse, f"{scratch}/stage", "s", "t").rows_appended == 7
    assert copy_into(warehouse, f"{scratch}/stage", "s", "t").rows_appended == 0
    assert sorted(r[0] for r in warehouse.read("s", "t").select("id").collect()) == [i // 2 for i in range(10)]
    assert warehouse.read("s", "t").where(F.col(config.LOADED_TS_COL).isNull()).isEmpty()


def test_overwriting_keeps_partitioning_comment_and_properties(spark, warehouse):
    warehouse.ensure_namespace("s")
    ident = warehouse.ident("s", "t")
    spark.sql(f"CREATE TABLE {ident} (v int, p string) USING parquet PARTITIONED BY (p) COMMENT 'kept' TBLPROPERTIES ('team' = 'me')")
    spark.sql(f"INSERT INTO {ident} VALUES (1, 'a'), (2, 'b')")
    assert overwrite_load(warehouse, "s", "t", spark.sql("SELECT 3 AS v, 'c' AS p")) == 1
    failing = spark.sql("SELECT CAST(raise_error('stop') AS int) AS v, 'd' AS p")
    with pytest.raises(Exception, match="stop"):
        overwrite_load(warehouse, "s", "t", failing)
    assert [tuple(r) for r in warehouse.read("s", "t").collect()] == [(3, "c")]
    created = spark.sql(f"SHOW CREATE TABLE {ident}").first()[0]
    assert "PARTITIONED BY (p)" in created and "COMMENT 'kept'" in created and "'team' = 'me'" in created


def test_attaching_never_drops_a_table_of_someone_else(spark, scratch):
    schema = f"db_{new_tag()}"
    spark.range(3).write.parquet(f"{scratch}/one/t.parquet")
    spark.range(4).write.parquet(f"{scratch}/two/t.parquet")
    attach_parquet_tables(spark, f"{scratch}/one", {schema: ["t"]})
    attach_parquet_tables(spark, f"{scratch}/two", {schema: ["t"]})
    assert spark.table(f"{schema}.t").count() == 4
    spark.range(5).write.saveAsTable(f"{schema}.managed")
    spark.range(1).write.parquet(f"{scratch}/one/managed.parquet")
    with pytest.raises(ValueError):
        attach_parquet_tables(spark, f"{scratch}/one", {schema: ["managed"]})
    assert spark.table(f"{schema}.managed").count() == 5


def test_a_free_slot_takes_the_next_table_while_a_slow_one_runs():
    last_started = threading.Event()

    def copy(i: int) -> bool:
        if i == 0:  # ends only once the last table has started
            return last_started.wait(20)
        if i == 7:
            last_started.set()
        return True

    assert for_each_table(copy, range(8), in_flight=4) == [True] * 8

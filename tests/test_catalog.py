"""Discovery branches on a made-up catalog: schemas sharing names, views, system schemas, odd names."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.functions.ranking import row_number_within
from sluice.sources.catalog import (
    catalog_columns,
    catalog_schema_tables,
    catalog_tables,
    pick_split_columns,
    select_tables,
)

TABLES = [
    ("db", "sales", "order", "BASE TABLE"),
    ("db", "Sales", "order", "BASE TABLE"),
    ("db", "sales", "order_view", "VIEW"),
    ("db", "sales", "daily report", "BASE TABLE"),
    ("db", "sales", "daily_x", "BASE TABLE"),
    ("db", "pg_catalog", "pg_class", "BASE TABLE"),
    ("db", "information_schema", "tables", "VIEW"),
    ("db", "sales", "order", "BASE TABLE"),
    ("other", "sales", "order", "BASE TABLE"),
]
TSCHEMA = "table_catalog string, table_schema string, table_name string, table_type string"
CSCHEMA = (
    "table_catalog string, table_schema string, table_name string, ordinal_position int, column_name string, "
    "data_type string, character_maximum_length int, numeric_precision int, numeric_scale int, is_nullable string"
)


def test_catalog_tables_exact_names_no_views_no_system(spark):
    got = {tuple(r) for r in catalog_tables(spark.createDataFrame(TABLES, TSCHEMA), "db").collect()}
    assert got == {("sales", "order"), ("Sales", "order"), ("sales", "daily report"), ("sales", "daily_x")}


def test_schema_tables_binary_order(spark):
    got = [tuple(r) for r in catalog_schema_tables(spark.createDataFrame(TABLES, TSCHEMA), "db").orderBy("table_schema", "position").collect()]
    assert ("sales", "daily report", 1) in got and ("sales", "daily_x", 2) in got and ("sales", "order", 3) in got
    assert ("pg_catalog", "pg_class", 1) in got


def test_select_tables_trims_and_exclusion_wins(spark):
    found = spark.createDataFrame([("s", n) for n in ["order", "user", "account", "ORDER", "x"]], "table_schema string, table_name string")
    got = {r[1] for r in select_tables(found, [" order", "", "  ", "account", "ORDER "], ["account ", ""]).collect()}
    assert got == {"order", "ORDER"}
    assert {r[1] for r in select_tables(found, [], ["", "  "]).collect()} == {"order", "user", "account", "ORDER", "x"}


def test_pick_split_columns_branches(spark):
    tables = spark.createDataFrame(
        [("db", "s", t, "BASE TABLE") for t in ("split_named", "split_plain", "split_none", "no_columns")], TSCHEMA
    )
    cols = spark.createDataFrame(
        [
            ("db", "s", "split_named", 1, "qty", "integer", None, 32, 0, "YES"),
            ("db", "s", "split_named", 2, "dept_id", "integer", None, 32, 0, "YES"),
            ("db", "s", "split_named", 3, "id", "bigint", None, 64, 0, "NO"),
            ("db", "s", "split_plain", 1, "code_id", "text", None, None, None, "YES"),
            ("db", "s", "split_plain", 2, "qty", "integer", None, 32, 0, "YES"),
            ("db", "s", "split_plain", 3, "paid", "integer", None, 32, 0, "YES"),
            ("db", "s", "split_none", 1, "code", "text", None, None, None, "YES"),
            ("db", "s", "split_none", 2, "n", "INTEGER", None, None, None, "YES"),
            ("db", "s", "split_none", 3, "m", "int", None, None, None, "YES"),
        ],
        CSCHEMA,
    )
    got = {r["table_name"]: r["split_column"] for r in pick_split_columns(tables, cols).collect()}
    assert got == {"split_named": "dept_id", "split_plain": "qty", "split_none": None, "no_columns": None}


def test_catalog_columns_numbers_without_gaps(spark):
    tables = spark.createDataFrame([("db", "s", "t", "BASE TABLE"), ("db", "s", "v", "VIEW")], TSCHEMA)
    cols = spark.createDataFrame(
        [("db", "s", "t", p, f"c{p}", "text", None, None, None, "YES") for p in (1, 3, 7)]
        + [("db", "s", "v", 1, "c", "text", None, None, None, "YES"), ("db", "s", "gone", 1, "c", "text", None, None, None, "YES")],
        CSCHEMA,
    )
    got = [(r["column_no"], r["ordinal_position"]) for r in catalog_columns(tables, cols, "db").orderBy("column_no").collect()]
    assert got == [(1, 1), (2, 3), (3, 7)]


def test_row_number_within_matches_window_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot" if rng.random() < 0.5 else f"g{rng.randint(0, 30)}", rng.randint(0, 10_000), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, o int, i int")
    got = {(r["i"], r["rn"]) for r in row_number_within(df, ["g"], ["o", "i"], "rn", num_partitions=7).collect()}
    w = Window.partitionBy("g").orderBy("o", "i")
    want = {(r["i"], r["rn"]) for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    assert got == want

"""Conform operators on small made-up frames, with ordinary, extreme and NULL rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sluice.operators.conform import (
    ConstraintViolation,
    align_columns,
    cast_to_target_types,
    check_constraints,
    column_plan,
    constraint_violations,
    match_by_name,
    union_batches,
)
from sluice.plans.jobs import quote_payload_fields, split_bad_json

CSCHEMA = (
    "table_catalog string, table_schema string, table_name string, ordinal_position int, column_name string, "
    "data_type string, character_maximum_length int, numeric_precision int, numeric_scale int, is_nullable string"
)


def _catalog(spark, cols):
    return spark.createDataFrame(
        [("db", "s", "t", i + 1, name, ty, n, p, sc, nul) for i, (name, ty, n, p, sc, nul) in enumerate(cols)], CSCHEMA
    )


def test_align_columns_exact_names_catalog_order(spark):
    df = spark.createDataFrame([(1, "a", "A", 9)], "b int, email string, Email string, x int")
    out = align_columns(df, ["email", "b", "missing"])
    assert out.columns == ["email", "b"] and tuple(out.first()) == ("a", 1)


def test_match_by_name_ignores_case_drops_extra_fills_missing(spark):
    staged = spark.createDataFrame([("7", "Ann", "x")], "ID string, NAME string, extra string")
    target = spark.createDataFrame([], "id bigint, name string, note string").schema
    out = match_by_name(staged, target)
    assert out.schema == target and tuple(out.first()) == (7, "Ann", None)


def test_cast_to_target_types_all_types(spark):
    cat = _catalog(spark, [
        ("id", "integer", None, 32, 0, "NO"), ("s", "smallint", None, 16, 0, "YES"), ("n", "numeric", None, 12, 2, "YES"),
        ("r", "real", None, None, None, "YES"), ("v", "character varying", 5, None, None, "YES"),
        ("c", "character", 3, None, None, "YES"), ("ntz", "timestamp without time zone", None, None, None, "YES"),
        ("js", "jsonb", None, None, None, "YES"), ("arr", "ARRAY", None, None, None, "YES"),
        ("bin", "bytea", None, None, None, "YES"), ("u", "uuid", None, None, None, "YES"),
    ])
    df = spark.createDataFrame(
        [
            (1, 2, "12.50", 0.1, "abc", "x", "2026-01-01 10:00:00", '{"k": 1}', [1, 2], bytearray(b"\x01\xff"), "u-1"),
            (None, None, None, None, None, None, None, "{x", None, None, None),  # made-up broken JSON
        ],
        "id long, s int, n string, r float, v string, c string, ntz string, js string, arr array<int>, bin binary, u string",
    )
    out = cast_to_target_types(df, column_plan(cat))
    types = dict(out.dtypes)
    assert types["id"] == "int" and types["s"] == "smallint" and types["n"] == "decimal(12,2)"
    assert types["r"] == "double" and types["ntz"] == "timestamp_ntz" and types["js"] == "variant"
    assert types["arr"] == "string" and types["bin"] == "string"
    rows = out.select("n", "c", "arr", "bin", F.to_json("js").alias("j")).collect()
    assert rows[0]["n"] == Decimal("12.50") and rows[0]["c"] == "x" and rows[0]["arr"] == "[1,2]"
    assert rows[0]["bin"] == "01FF" and rows[0]["j"] == '{"k":1}'
    assert rows[1]["j"] is None


def test_constraint_violations_and_failed_check(spark):
    cat = _catalog(spark, [("id", "integer", None, 32, 0, "NO"), ("v", "character varying", 2, None, None, "YES")])
    # Made up for the test: a NULL in a NOT NULL column and a value over its length.
    df = spark.createDataFrame([(None, "a"), (1, "abc"), (2, "ok")], "id int, v string")
    plan = column_plan(cat)
    got = {r["column_name"]: (r["null_violations"], r["length_violations"]) for r in constraint_violations(df, plan, "t").collect()}
    assert got == {"id": (1, 0), "v": (0, 1)}
    with pytest.raises(ConstraintViolation):
        check_constraints(df, plan, "t")


def test_length_counts_code_points(spark):
    cat = _catalog(spark, [("v", "varchar", 4, None, None, "YES")])
    # "café" spelled with a combining accent is five code points.
    df = spark.createDataFrame([("café",), ("café",)], "v string")
    got = constraint_violations(df, column_plan(cat), "t").first()
    assert got["length_violations"] == 1


def test_bad_json_lenient_and_strict(spark):
    # Made up for the test: one valid document, one cut-off document, a NULL and an empty text.
    df = spark.createDataFrame([(1, '{"k":1}'), (2, "{x"), (3, None), (4, "")], "quote_id long, payload string")
    good, bad = split_bad_json(df, "quote_id", "payload", "t")
    assert sorted(r["row_key"] for r in bad.collect()) == [2, 4]
    assert good.count() == 2
    assert [r["valid"] for r in quote_payload_fields(df).orderBy("quote_id").collect()] == [True, False, False, False]
    with pytest.raises(Exception, match="(?i)json"):
        quote_payload_fields(df, strict=True).collect()


def test_union_batches_keeps_types_and_rejects_drift(spark):
    a = spark.createDataFrame([(1, None)], "id int, s string")
    b = spark.createDataFrame([(2, "x")], "id int, s string")
    assert union_batches([a, b]).dtypes == [("id", "int"), ("s", "string")]
    with pytest.raises(ValueError):
        union_batches([a, spark.createDataFrame([(2.0, "x")], "id double, s string")])


def test_timestamps_keep_instants(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 12, 0, 0),)], "ts timestamp")
    target = spark.createDataFrame([], "ts timestamp").schema
    assert match_by_name(df, target).first()[0] == dt.datetime(2026, 1, 1, 12, 0, 0)

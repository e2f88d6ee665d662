"""Continuous loads across restarts, distinct estimates and fingerprints."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice import config
from sluice.operators.load import LINEAGE_FIELDS, Warehouse, create_table
from sluice.operators.profile import approx_distinct_profile, data_frames
from sluice.operators.reconcile import reconcile_checksums, table_fingerprint
from sluice.operators.sinks import write_run_snapshot
from sluice.streaming.ingest import ingest_files, ingest_staged_runs
from sluice.workspace import new_tag


def _wh(spark, scratch):
    return Warehouse(spark, prefix=f"t{new_tag()}_", location=f"{scratch}/warehouse")


def test_stream_restart_neither_loses_nor_repeats(spark, scratch):
    root, wh = f"{scratch}/stage", _wh(spark, scratch)
    rows = spark.createDataFrame([(i, f"n{i}") for i in range(30)], "id int, name string")
    create_table(wh, "s", "t", StructType(list(rows.schema.fields) + LINEAGE_FIELDS))
    landing, ck = f"{root}/s/tables/t/in", f"{scratch}/ck"
    rows.where("id < 10").write.parquet(landing)
    assert ingest_files(spark, landing, rows.schema, wh, "s", "t", root, ck).rows == 10
    rows.where("id >= 10").write.mode("append").parquet(landing)
    assert ingest_files(spark, landing, rows.schema, wh, "s", "t", root, ck).rows == 20
    assert ingest_files(spark, landing, rows.schema, wh, "s", "t", root, ck).rows == 0
    target = wh.read("s", "t")
    assert target.count() == 30 and target.select("id").distinct().count() == 30


def test_stream_holds_incomplete_runs_until_complete(spark, scratch):
    root, wh = f"{scratch}/stage", _wh(spark, scratch)
    rows = spark.createDataFrame([(i,) for i in range(5)], "id int")
    create_table(wh, "s", "t x", StructType(list(rows.schema.fields) + LINEAGE_FIELDS))
    prefix, ck = f"{root}/s/tables/t x", f"{scratch}/ck"
    write_run_snapshot(rows, root, "s", "t x", "run_20260101_000000")
    late = f"{prefix}/run_20260102_000000"
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(late)
    ingest_staged_runs(spark, prefix, rows.schema, wh, "s", "t x", root, ck)
    assert wh.read("s", "t x").count() == 5
    spark.createDataFrame([], "id int").write.mode("append").parquet(late)  # the committer now writes _SUCCESS
    ingest_staged_runs(spark, prefix, rows.schema, wh, "s", "t x", root, ck)
    target = wh.read("s", "t x")
    assert target.count() == 10
    assert target.select(config.SOURCE_FILE_COL).distinct().count() >= 2


def test_distinct_estimates_within_five_percent(spark, data_root):
    frames = data_frames(spark, f"{data_root}/sf0.01")
    est = {(r["table_name"], r["column_name"]): r["distinct_estimate"] for r in approx_distinct_profile(frames).collect()}
    for t, df in frames.items():
        exact = df.agg(*[F.count_distinct(c).alias(c) for c in df.columns]).first().asDict()
        for c, n in exact.items():
            e = est[(t, c)]
            assert (e == 0) if n == 0 else abs(e - n) <= 0.05 * n, (t, c, e, n)
    nulls = spark.createDataFrame([(None,), (None,)], "v string")
    assert approx_distinct_profile({"t": nulls}).first()["distinct_estimate"] == 0


def test_fingerprint_is_order_free_and_null_aware(spark):
    a = spark.createDataFrame([(1, None), (None, 1), (2, 3)], "x int, y int")
    b = spark.createDataFrame([(2, 3), (None, 1), (1, None)], "x int, y int").repartition(3)
    swapped = spark.createDataFrame([(None, 1), (None, 1), (2, 3)], "x int, y int")
    def fp(df):
        return table_fingerprint(df, ["x", "y"]).first()["fingerprint"]

    assert fp(a) == fp(b) and fp(a) != fp(swapped)
    res = {r["table_name"]: r["equal"] for r in reconcile_checksums({"same": (a, b), "diff": (a, swapped)}).collect()}
    assert res == {"same": True, "diff": False}


def test_fingerprint_and_sort_take_maps_and_variants(spark):
    from sluice.operators.sinks import order_by_first_column

    df = spark.createDataFrame([(2, {"a": 1}, '{"k":1}'), (1, {"b": 2}, "[1]")], "id int, m map<string,int>, j string")
    df = df.withColumn("v", F.parse_json("j"))
    assert [r[0] for r in order_by_first_column(df).collect()] == [1, 2]
    assert table_fingerprint(df, df.columns).first()["rows"] == 2


def test_duplicate_counts_equal_grouping_on_all_columns(spark, data_root):
    from sluice.operators.profile import exact_duplicate_rows

    frames = data_frames(spark, f"{data_root}/odd")
    got = {r["table_name"]: (r["rows"], r["distinct_rows"], r["max_copies"]) for r in exact_duplicate_rows(frames).collect()}
    for name, df in frames.items():
        copies = [r["count"] for r in df.groupBy(*[f"`{c}`" for c in df.columns]).count().collect()]
        assert got[name] == (sum(copies), len(copies), max(copies, default=1))
    assert any(rows > distinct for rows, distinct, _ in got.values())

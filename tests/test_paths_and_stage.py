"""Path decoding, stage layout parsing and the stage inventory on small made-up listings."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from sluice.functions.paths import is_data_file, percent_decode, stage_path_parts
from sluice.operators.stage_inventory import late_staged_files, stage_runs

ROOT = "s3a://bucket/stage"


def test_percent_decode_only_decodes_hex_escapes(spark):
    df = spark.createDataFrame(
        [("a%20b",), ("ship%rate",), ("a+b",), ("caf%C3%A9",), ("x%zz",), ("100%",), ("%2520",), (None,)], "s string"
    )
    got = [r[0] for r in df.select(percent_decode(F.col("s"))).collect()]
    assert got == ["a b", "ship%rate", "a+b", "café", "x%zz", "100%", "%20", None]


def test_stage_path_parts_and_data_files(spark):
    paths = [
        f"{ROOT}/s/tables/daily report/run_20260101_000000/part-0.parquet",
        f"{ROOT}/s/tables/t/run_20260101_000000/_SUCCESS",
        f"{ROOT}/s/tables/t/run_20260101_000000/.part-0.parquet.crc",
        f"{ROOT}/s/tables/t/run_20260101_000000/_temporary/0/part-0.parquet",
        f"{ROOT}/s/tables/t/not_a_run/part-0.parquet",
        f"{ROOT}/s/other/t/run_20260101_000000/part-0.parquet",
    ]
    df = spark.createDataFrame([(p,) for p in paths], "path string")
    parts = stage_path_parts(F.col("path"), ROOT)
    rows = df.select(parts["table_name"], parts["run_id"], is_data_file(parts["rest"]).alias("d")).collect()
    assert [tuple(r) for r in rows] == [
        ("daily report", "run_20260101_000000", True),
        ("t", "run_20260101_000000", False),
        ("t", "run_20260101_000000", False),
        ("t", "run_20260101_000000", False),
        (None, None, None),
        (None, None, None),
    ]


def _listing(spark, rows):
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint")


def test_stage_runs_counts_data_files_only(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [
        (f"{ROOT}/s/tables/t/run_20260101_000000/part-1.parquet", t0, 10),
        (f"{ROOT}/s/tables/t/run_20260101_000000/part-2.parquet", t0 + dt.timedelta(hours=1), 5),
        (f"{ROOT}/s/tables/t/run_20260101_000000/_SUCCESS", t0 + dt.timedelta(hours=2), 0),
        (f"{ROOT}/s/tables/t/run_20260102_000000/.x.crc", t0, 1),
    ]
    got = {r["run_id"]: r for r in stage_runs(_listing(spark, rows), ROOT).collect()}
    assert got["run_20260101_000000"]["data_files"] == 2 and got["run_20260101_000000"]["bytes"] == 15
    assert got["run_20260101_000000"]["complete"] is True
    assert got["run_20260101_000000"]["last_modified"] == t0 + dt.timedelta(hours=1)
    assert got["run_20260102_000000"]["data_files"] == 0 and got["run_20260102_000000"]["first_modified"] is None


def test_late_staged_files_matches_brute_force(spark):
    rng = random.Random(7)
    t0 = dt.datetime(2026, 1, 1)
    rows = []
    # One hot table with many runs and two small ones; landing times jitter so runs overtake each other.
    for table, n_runs in (("hot", 40), ("a", 3), ("b b", 5)):
        for r in range(n_runs):
            run = f"run_202601{1 + r // 24:02d}_{r % 24:02d}0000"
            for f in range(rng.randint(1, 4)):
                landed = t0 + dt.timedelta(hours=r + rng.choice([0, 0, 0, 5, 30, -2]), minutes=f)
                rows.append((f"{ROOT}/s/tables/{table}/{run}/part-{f}.parquet", landed, 1))
    listing = _listing(spark, rows)
    got = {r["path"]: r["overtaken_by"] for r in late_staged_files(listing, ROOT).collect()}

    files = [(p, p.split("/")[-3], p.split("/")[-2], m) for p, m, _ in rows]
    first = {}
    for _, t, run, m in files:
        first[(t, run)] = min(m, first.get((t, run), m))
    want = {}
    for p, t, run, m in files:
        later = sorted(r for (tt, r), fm in first.items() if tt == t and r > run and fm < m)
        if later:
            want[p] = later[0]
    assert got == want
    assert want

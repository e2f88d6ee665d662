"""Split plans against brute-force versions on small made-up keys with gaps, NULLs and hot keys."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sluice.operators.split import (
    _halved,
    _range_start,
    adaptive_split_plan,
    column_bounds,
    quantile_split_plan,
    split_column_of,
    split_range_skew,
)


def test_split_column_of(spark):
    assert split_column_of(spark.createDataFrame([], "qty int, dept_id int, id bigint").schema) == "dept_id"
    assert split_column_of(spark.createDataFrame([], "code_id string, qty int, paid int").schema) == "qty"
    assert split_column_of(spark.createDataFrame([], "code string, price double").schema) is None


def _keys(spark, keys):
    return spark.createDataFrame([(k,) for k in keys], "id bigint")


def test_split_range_skew_matches_brute_force(spark):
    keys = [None, -5, 1, 2, 1_000_000_000] + list(range(10, 200, 3))
    got = {r["range_no"]: (r["rows"], r["min_key"], r["max_key"]) for r in split_range_skew({"t": _keys(spark, keys)}).collect()}
    lo, hi = -5, 1_000_000_000
    w = hi - lo + 1
    n = min(64, w)
    want = {}
    for k in keys:
        r = 0 if k is None else (k - lo) * n // w
        rows, mn, mx = want.get(r, (0, None, None))
        if k is not None:
            mn = k if mn is None else min(mn, k)
            mx = k if mx is None else max(mx, k)
        want[r] = (rows + 1, mn, mx)
    assert got == want


def test_split_range_skew_flat_and_wide_spans(spark):
    flat = {r["range_no"]: r["rows"] for r in split_range_skew({"t": _keys(spark, [7, 7, 7])}).collect()}
    assert flat == {0: 3}
    wide = _keys(spark, [-(2**63), 2**63 - 1, 0])
    got = {r["range_no"]: r["rows"] for r in split_range_skew({"t": wide}).collect()}
    assert got == {0: 1, 32: 1, 63: 1}


def test_column_bounds_all_null_and_no_column(spark):
    frames = {"nulls": spark.createDataFrame([(None,)], "id int"), "none": spark.createDataFrame([("a",)], "code string")}
    got = {r["table_name"]: (r["split_column"], r["lo"], r["hi"]) for r in column_bounds(frames).collect()}
    assert got == {"nulls": ("id", None, None), "none": (None, None, None)}


def test_quantile_split_plan_within_tolerance(spark):
    rng = random.Random(5)
    keys = [rng.randint(0, 10**6) for _ in range(20_000)] + [42] * 3000 + [None] * 10
    plan = sorted((r["range_no"], r["lower_key"]) for r in quantile_split_plan({"t": _keys(spark, keys)}).collect())
    vals = sorted(k for k in keys if k is not None)
    n = len(vals)
    copies = max(vals.count(v) for v in set(vals))
    assert plan[0] == (0, vals[0])
    assert all(b[1] > a[1] for a, b in zip(plan, plan[1:]))
    for i, key in plan[1:]:
        below = sum(1 for v in vals if v < key)
        assert abs(below - i * n / 64) <= n / 100 + copies


def test_quantile_split_plan_keeps_its_error_bound_with_few_repeated_keys(spark):
    vals = sorted(k for k in range(150) for _ in range(1 + k % 3))
    plan = sorted((r["range_no"], r["lower_key"]) for r in quantile_split_plan({"t": _keys(spark, vals + [None])}).collect())
    assert plan[0] == (0, 0) and all(b[1] > a[1] for a, b in zip(plan, plan[1:]))
    for i, key in plan[1:]:
        assert abs(sum(v < key for v in vals) - i * len(vals) / 64) <= len(vals) / 100 + 3


def _halving(keys, m):
    keys = sorted(k for k in keys if k is not None)
    out = []

    def go(a, b):
        rows = sum(1 for k in keys if a <= k <= b)
        if rows == 0:
            return
        if rows <= m or a == b:
            out.append((a, b, rows))
            return
        mid = (a + b) // 2
        go(a, mid)
        go(mid + 1, b)

    go(keys[0], keys[-1])
    return sorted(out)


def test_adaptive_split_plan_matches_recursion(spark):
    rng = random.Random(11)
    keys = [rng.randint(0, 5000) for _ in range(3000)] + [777] * 900 + [10**9, -(10**6)] + [None]
    got = sorted(tuple(r) for r in adaptive_split_plan(_keys(spark, keys), "id", max_rows=250).collect())
    assert got == _halving(keys, 250)
    assert sum(r[2] for r in got) == len(keys) - 1


def test_adaptive_split_plan_follows_crowded_keys_over_the_widest_span(spark):
    low, high = -(2**63), 2**63 - 1
    crowded = list(range(1000, 1040)) + [1007] * 30
    got = sorted(tuple(r) for r in adaptive_split_plan(_keys(spark, [low, high, *crowded]), "id", max_rows=20).collect())
    want, ranges = [], [(low, high)]
    while ranges:
        a, b = ranges.pop()
        rows = sum(a <= k <= b for k in [low, high, *crowded])
        if rows > 20 and a < b:
            m = (a + b) // 2
            ranges += [(a, m), (m + 1, b)]
        elif rows:
            want.append((a, b, rows))
    assert got == sorted(want)


def test_range_starts_of_many_keys_equal_halving_each(spark):
    for lo, hi in ((-7, 90), (-(2**63), 2**63 - 1)):
        keys = spark.createDataFrame([(k,) for k in (lo, lo + 1, -1, 0, 1, 41, 42, hi - 1, hi)], "k long")
        both = [F.array(_range_start(F.col("k"), lo, hi, n), _halved(F.col("k"), lo, hi, F.lit(n))["range_lo"]) for n in (0, 1, 5, 70)]
        assert all(fast == slow for row in keys.select(*both).collect() for fast, slow in row)

"""Row keys, run histories and quarantined rows, against plain versions on small made-up tables."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from sluice.operators.load import Warehouse
from sluice.operators.row_keys import row_key
from sluice.operators.run_history import row_stretches
from sluice.plans.quarantine import BROKEN_RULES_COL, load_accepted, quarantine_of
from sluice.workspace import new_tag

NAN = float("nan")


def plain_key(columns, rows):
    """Every set of columns, smallest and earliest first."""
    distinct = set(rows)
    for size in range(1, len(columns) + 1):
        for picked in combinations(range(len(columns)), size):
            values = [tuple(r[i] for i in picked) for r in distinct]
            if len(set(values)) == len(values) and not any(v is None for vs in values for v in vs):
                return [columns[i] for i in picked]
    return None


@pytest.mark.parametrize("seed", range(4))
def test_row_key_is_the_smallest_earliest_one(spark, seed):
    rng = random.Random(seed)
    columns = ["a", "b", "C d", "e"]
    rows = [(rng.randrange(4), rng.choice("xyzX"), rng.randrange(5), rng.choice([1, 2, None] if seed % 2 else [1, 2, 3])) for _ in range(3 + 7 * seed)]
    rows += rows[:2]
    table = spark.createDataFrame(rows, "a int, b string, `C d` int, e int")
    assert row_key(table) == plain_key(columns, rows)


def test_row_key_of_odd_tables(spark):
    assert row_key(spark.createDataFrame([], "a int, b int")) == ["a"]
    assert row_key(spark.createDataFrame([(None, 1), (2, 1)], "a int, b int")) is None
    assert row_key(spark.createDataFrame([(0.0, 1), (-0.0, 2), (NAN, 3), (NAN, 3)], "x double, y int")) == ["y"]


def test_row_stretches_follow_gaps_and_empty_runs(spark):
    runs = [f"r{i}" for i in range(7)]  # no row came with r5
    held = {(1, "a", NAN): [0, 1, 2, 3, 4, 6], (1, "A", None): [1, 3, 4], (2, None, 0.5): [6], (3, "b", 1.0): [0]}
    rows = [(*row, runs[i]) for row, found in held.items() for i in found for _ in range(2)]
    got = row_stretches(spark.createDataFrame(rows, "id int, v string, x double, run string"), "run", runs)
    assert got.columns == ["id", "v", "x", "first_run", "last_run"]
    assert sorted((r["id"], r["v"] or "", r["first_run"], r["last_run"]) for r in got.collect()) == [
        (1, "A", "r1", "r1"), (1, "A", "r3", "r4"), (1, "a", "r0", "r4"), (1, "a", "r6", "r6"), (2, "", "r6", "r6"), (3, "b", "r0", "r0"),
    ]


@pytest.mark.parametrize("blocks", [1, 8192])
def test_row_stretches_of_mostly_steady_rows(spark, monkeypatch, blocks):
    monkeypatch.setattr("sluice.operators.run_history.BLOCKS", blocks)
    rng, runs, rows, expected = random.Random(5), ["r0", "r1", "r2", "r3"], [], []
    for i in range(2000):
        held = [0, 1, 2, 3] if i % 10 else sorted(rng.sample(range(4), rng.randrange(1, 5)))
        rows += [(i, rng.choice([None, NAN]) if i % 3 else 0.5, runs[h]) for h in held[:1]] * (2 if i % 7 == 0 else 1)
        rows += [(*rows[-1][:2], runs[h]) for h in held[1:]]
        starts, ends = [h for h in held if h - 1 not in held], [h for h in held if h + 1 not in held]
        expected += [(i, runs[a], runs[b]) for a, b in zip(starts, ends, strict=True)]
    got = row_stretches(spark.createDataFrame(rows, "id int, bits double, run string").withColumn("block", F.col("id")), "run", runs)
    assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["id"], r["first_run"], r["last_run"]) for r in got.collect()) == sorted(expected)


def test_bad_rows_wait_in_the_quarantine_unchanged(spark, scratch):
    plan = [
        {"name": "id", "type": "bigint", "nullable": False, "max_length": None},
        {"name": "name", "type": "varchar(3)", "nullable": False, "max_length": 3},
        {"name": "doc", "type": "variant", "nullable": True, "max_length": None},
    ]
    # Made-up rows; some break the plan's rules on purpose.
    good = [(1, "abc", '{"a": 1}'), (1, "abc", '{"a": 1}'), (2, "é😀 ", None)]
    bad = {(3, None, "{"): ["name: null", "doc: json"], (None, "abcd", "1"): ["id: null", "name: length"], (4, "x", ""): ["doc: json"]}
    wh = Warehouse(spark, prefix=f"t{new_tag()}_", location=f"{scratch}/warehouse")
    for i, kept in enumerate((good + list(bad), [])):  # the second load is of an empty table
        spark.createDataFrame(kept, "id int, name string, doc string").write.parquet(f"{scratch}/source{i}")
        accepted = load_accepted(wh, "s", "t", spark.read.parquet(f"{scratch}/source{i}"), plan)
        aside = {tuple(r)[:3]: r[BROKEN_RULES_COL] for r in wh.read("s", quarantine_of("t")).collect()}
        loaded = wh.read("s", "t")
        assert dict(loaded.dtypes)["doc"] == "variant"
        assert (accepted, loaded.count(), aside) == ((3, 3, bad) if kept else (0, 0, {}))
        assert loaded.where(F.col("name") == "é😀 ").count() == (1 if kept else 0)

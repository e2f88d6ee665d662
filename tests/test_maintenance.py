"""Repairing and compacting targets that staged runs were loaded into."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sluice import config
from sluice.operators.load import Warehouse, overwrite_load
from sluice.operators.maintenance import compact_target, repair_loads, rows_per_file
from sluice.operators.sinks import write_run_snapshot
from sluice.plans.replicate import load_staged_table
from sluice.workspace import new_tag

from .conftest import assert_same_bag


@pytest.fixture()
def loaded(spark, scratch):
    """A target of three runs of 7 rows, one of them repeated."""
    wh, root = Warehouse(spark, prefix=f"t{new_tag()}_", location=f"{scratch}/warehouse"), f"{scratch}/stage"
    for i in range(3):
        rows = [(10 * i + min(j, 5), None if j == 2 else f"v{j}") for j in range(7)]
        write_run_snapshot(spark.createDataFrame(rows, "id int, v string").coalesce(1), root, "s", "t", f"run_2026010{i + 1}_000000")
    load_staged_table(wh, root, "s", "t")
    return wh, root


def test_compaction_fills_files_and_keeps_rows_and_records(spark, scratch, loaded):
    wh, root = loaded
    wh.read("s", "t").write.parquet(f"{scratch}/before")
    assert not compact_target(wh, "s", "t", max_rows=8)  # no two files fit into one
    assert compact_target(wh, "s", "t", max_rows=15)
    assert sorted(r["rows"] for r in rows_per_file(wh, "s", "t").collect()) == [6, 15]
    assert_same_bag(wh.read("s", "t"), spark.read.parquet(f"{scratch}/before"))
    assert load_staged_table(wh, root, "s", "t") == 0
    assert not compact_target(wh, "s", "t", max_rows=15)


def test_repair_replaces_rows_of_damaged_files_only(spark, scratch, loaded):
    wh, root = loaded
    wh.read("s", "t").write.parquet(f"{scratch}/before")
    before = spark.read.parquet(f"{scratch}/before")
    # Made-up damage: the second run is there twice, a value of the third is exchanged, one row has no source.
    stray = before.limit(1).withColumn(config.SOURCE_FILE_COL, F.lit(None).cast("string"))
    exchanged = before.withColumn("v", F.when(F.col("id") == 20, F.lit("v1")).otherwise(F.col("v")))
    overwrite_load(wh, "s", "t", exchanged.unionByName(before.where("id between 10 and 19")).unionByName(stray))
    report = repair_loads(wh, root, "s", "t").orderBy("source_file").collect()
    assert [tuple(r)[1:] for r in report] == [(7, 7, 7), (7, 14, 7), (7, 7, 7)]
    values = ["id", "v", config.SOURCE_FILE_COL]
    assert_same_bag(wh.read("s", "t").select(values), before.unionByName(stray).select(values))
    assert_same_bag(wh.read("s", "t").where("id < 10"), before.unionByName(stray).where("id < 10"))
    assert load_staged_table(wh, root, "s", "t") == 0
    place = wh.table_location("s", "t")
    repair_loads(wh, root, "s", "t")
    assert wh.table_location("s", "t") == place

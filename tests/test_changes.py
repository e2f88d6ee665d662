"""Change logs, repeated loads and evolving targets, against plain versions on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice import config
from sluice.operators.changes import ROW_VERSIONS_SQL, ChangeLog, load_changes, row_differences, row_versions, run_row_versions, with_changes
from sluice.operators.load import LINEAGE_FIELDS, Warehouse, copy_into, create_table, insert_rows, replace_table
from sluice.operators.sinks import order_by_first_column, write_run_snapshot
from sluice.operators.versions import State
from sluice.plans.incremental import append_after_cursor, replicate_changed
from sluice.plans.replicate import load_staged_table
from sluice.sources.databases import SparkCatalogSource
from sluice.streaming.ingest import ingest_files
from sluice.workspace import new_tag

from .conftest import assert_same_as_sql

LOG = ChangeLog("id")
DAY = dt.datetime(2026, 1, 1)
LOG_SCHEMA = "change_seq long, operation string, committed_at timestamp, id long, v string, x double"


@pytest.fixture()
def warehouse(spark, scratch):
    return Warehouse(spark, prefix=f"t{new_tag()}_", location=f"{scratch}/warehouse")


def made_up_log(seed: int, n: int = 150):
    """A snapshot with repeated rows, and changes that share moments, come twice and out of order."""
    rng = random.Random(seed)
    snapshot = [(i, f"v{i}", None) for i in range(20)] + [(3, "v3", None), (3, "v3", None)]
    changes = []
    for seq in range(n):
        op = rng.choice("IUUDD")
        key = rng.choice([7, rng.randrange(30)])  # one row changes in half of all changes
        values = (None, None) if op == "D" else (rng.choice(["a", "b", None]), rng.choice([1.0, float("nan"), None]))
        changes.append((seq, op, DAY + dt.timedelta(hours=seq // 4), key, *values))
    changes += rng.sample(changes, 20)
    rng.shuffle(changes)
    return snapshot, changes


def rows_at(snapshot, changes, moment=None):
    """The plain way: apply the changes one by one."""
    rows = {}
    for r in snapshot:
        rows.setdefault(r[0], []).append(r)
    for c in sorted(set(changes), key=lambda c: c[0]):
        if moment is None or c[2] <= moment:
            rows[c[3]] = [] if c[1] == "D" else [c[3:]]
    return sorted((str(r) for rs in rows.values() for r in rs))


@pytest.mark.parametrize("few_keys", [0, 100])
def test_changed_rows_are_shuffled_once_for_their_sorted_copy(spark, monkeypatch, few_keys):
    monkeypatch.setattr("sluice.operators.changes.FEW_KEYS", few_keys)
    snapshot, made_up = made_up_log(3)
    snapshot += [(None, "no key", None)] * 2
    rows = spark.createDataFrame(snapshot, "id long, v string, x double")
    ordered = order_by_first_column(with_changes(rows, spark.createDataFrame(made_up, LOG_SCHEMA), LOG))
    plan = ordered._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and plan.count("Exchange rangepartitioning") == 1
    got = [tuple(r) for r in ordered.collect()]
    assert sorted(map(str, got)) == rows_at(snapshot, made_up)
    assert [r[0] for r in got] == sorted((r[0] for r in got), key=lambda k: (k is None, k or 0))


@pytest.mark.parametrize("cuts", [[], [5], [3, 4, 17, 30]])
def test_a_target_follows_its_change_log_wherever_loads_are_cut(spark, warehouse, cuts):
    snapshot, changes = made_up_log(1)
    rows, log = spark.createDataFrame(snapshot, "id long, v string, x double"), spark.createDataFrame(changes, LOG_SCHEMA)
    replace_table(warehouse, "s", "t", rows.schema, {}, rows)
    for hours in cuts:
        load_changes(warehouse, "s", "t", log.where(F.col("committed_at") < F.lit(DAY + dt.timedelta(hours=hours))), LOG)
    assert load_changes(warehouse, "s", "t", log, LOG) > 0
    assert load_changes(warehouse, "s", "t", log, LOG) == 0
    assert sorted(str(tuple(r)) for r in warehouse.read("s", "t").collect()) == rows_at(snapshot, changes)


def test_a_failed_change_load_leaves_rows_and_cursor(spark, warehouse):
    snapshot, changes = made_up_log(2, 20)
    rows, log = spark.createDataFrame(snapshot, "id long, v string, x double"), spark.createDataFrame(changes, LOG_SCHEMA)
    replace_table(warehouse, "s", "t", rows.schema, {}, rows)
    broken = log.withColumn("v", F.when(F.col("operation") == "D", F.col("v")).otherwise(F.raise_error(F.lit("stop")).cast("string")))
    with pytest.raises(Exception, match="stop"):
        load_changes(warehouse, "s", "t", broken, LOG)
    assert warehouse.read("s", "t").count() == len(snapshot)
    load_changes(warehouse, "s", "t", log, LOG)
    assert sorted(str(tuple(r)) for r in warehouse.read("s", "t").collect()) == rows_at(snapshot, changes)


def test_versions_give_the_table_as_of_any_moment(spark, data_root):
    snapshot, changes = made_up_log(3)
    rows, log = spark.createDataFrame(snapshot, "id long, v string, x double"), spark.createDataFrame(changes, LOG_SCHEMA)
    found = [tuple(r) for r in row_versions(rows, log, LOG).collect()]
    once = sorted(set(snapshot))
    for hours in (-1, 0, 1, 7, 20, 99):
        moment = DAY + dt.timedelta(hours=hours)
        valid = [r[:3] for r in found if (r[3] is None or r[3] <= moment) and (r[4] is None or r[4] > moment)]
        assert sorted(map(str, valid)) == rows_at(once, changes, moment)
    assert_same_as_sql(run_row_versions(spark, f"{data_root}/sf0.001"), f"{data_root}/sf0.001", ROW_VERSIONS_SQL)


def test_differences_name_the_changed_columns(spark):
    nan = float("nan")
    source = [(1, "a", nan), (2, "b", 0.0), (3, None, 1.0), (3, None, 1.0), (4, "", None), (6, "A", 1.0), (None, "x", 1.0)]
    target = [(1, "a", nan), (2, "b", -0.0), (3, None, 1.0), (4, None, 2.0), (5, "e", None), (6, "a", 1.0), (None, "x", 1.0)]
    schema = "id long, v string, x double"
    found = row_differences(spark.createDataFrame(source + [(7, "g", 1.0)], schema), spark.createDataFrame(target, schema), "id")
    assert sorted(map(tuple, found.collect())) == [(4, "changed", ["v", "x"]), (5, "extra", []), (6, "changed", ["v"]), (7, "missing", [])]


def test_only_rows_after_the_cursor_are_appended(spark, warehouse):
    rows = spark.createDataFrame([(i % 7, DAY + dt.timedelta(hours=i // 2)) for i in range(20)], "v int, at timestamp")
    early = rows.where(F.col("at") < F.lit(DAY + dt.timedelta(hours=4)))
    assert append_after_cursor(warehouse, "s", "t", early, "at")["loaded"] == 8
    assert append_after_cursor(warehouse, "s", "t", early, "at")["loaded"] == 0
    # A load that ended within its append: it left its record and some of the rows.
    state = State(spark, warehouse.table_location("s", "t"))
    state.put("cursor", state.get("cursor") | {"begun": True})
    insert_rows(warehouse, "s", "t", rows.where(F.col("at") >= F.lit(DAY + dt.timedelta(hours=4))).orderBy("at").limit(5))
    done = append_after_cursor(warehouse, "s", "t", rows, "at")
    assert (done["loaded"], done["rows"]) == (12, 20)
    assert sorted(map(tuple, warehouse.read("s", "t").collect())) == sorted(map(tuple, rows.collect()))


def test_unchanged_tables_are_not_staged(spark, scratch, warehouse):
    db = f"src{new_tag()}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/src'")
    for name in ("same", "more"):
        spark.createDataFrame([(1, None), (2, "b")], "id int, v string").write.saveAsTable(f"{db}.{name}")
    source, root = SparkCatalogSource(spark, [db]), f"{scratch}/stage"
    replicate_changed(source, root, warehouse, run_id="run_20260101_000000")
    spark.createDataFrame([(1, None)], "id int, v string").write.insertInto(f"{db}.more")
    got = {r["table_name"]: tuple(r)[1:] for r in replicate_changed(source, root, warehouse, run_id="run_20260102_000000").collect()}
    assert got == {"same": (False, 0, 1), "more": (True, 3, 2)}
    assert (warehouse.read(db, "same").count(), warehouse.read(db, "more").count()) == (2, 5)


def test_a_target_gains_columns_and_wider_types(spark, scratch, warehouse):
    root = f"{scratch}/stage"
    runs = [
        spark.sql("SELECT 1 AS id, 1.5f AS x, CAST(1.25 AS decimal(5,2)) AS d"),
        spark.sql("SELECT 3000000000 AS ID, 'n' AS note, 2.5d AS x, CAST(12345678.123 AS decimal(12,3)) AS d"),
        spark.sql("SELECT CAST(7 AS smallint) AS id, 'late' AS more"),
    ]
    for i, rows in enumerate(runs):
        write_run_snapshot(rows, root, "s", "t", f"run_2026010{i + 1}_000000")
        assert load_staged_table(warehouse, root, "s", "t", evolve=True) == 1
        if i == 0:
            spark.sql(f"COMMENT ON TABLE {warehouse.ident('s', 't')} IS 'it''s kept'")
    target = warehouse.read("s", "t")
    assert {f.name: f.dataType.simpleString() for f in target.drop(config.SOURCE_FILE_COL, config.LOADED_TS_COL).schema} == {
        "id": "bigint", "x": "double", "d": "decimal(12,3)", "note": "string", "more": "string",
    }
    got = sorted((r["id"], r["x"], float(r["d"]) if r["d"] else None, r["note"], r["more"]) for r in target.collect())
    assert got == [(1, 1.5, 1.25, None, None), (7, None, None, None, "late"), (3_000_000_000, 2.5, 12345678.123, "n", None)]
    assert "it's kept" in {r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {warehouse.ident('s', 't')}").collect()}


def test_a_load_opens_no_file_of_earlier_runs(spark, scratch, warehouse):
    root = f"{scratch}/stage"
    rows = spark.createDataFrame([(i,) for i in range(10)], "id int")
    first = write_run_snapshot(rows, root, "s", "t", "run_20260101_000000")
    assert load_staged_table(warehouse, root, "s", "t") == 10
    # Files of the loaded run and of the target that can't be read any more, broken on purpose.
    jvm = spark.sparkContext._jvm
    for folder in (first.path, warehouse.table_location("s", "t")):
        pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/*.parquet")
        fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for status in fs.globStatus(pattern):
            fs.create(status.getPath(), True).close()
    write_run_snapshot(rows, root, "s", "t", "run_20260102_000000")
    assert copy_into(warehouse, root, "s", "t").rows_appended == 10
    assert copy_into(warehouse, root, "s", "t").rows_appended == 0


def test_a_replayed_stream_batch_adds_only_what_is_missing(spark, scratch, warehouse):
    root, landing, checkpoint = f"{scratch}/stage", f"{scratch}/stage/s/tables/t/in", f"{scratch}/checkpoint"
    rows = spark.createDataFrame([(i // 2, f"n{i // 2}") for i in range(10)], "id int, name string").coalesce(1)
    create_table(warehouse, "s", "t", StructType(list(rows.schema.fields) + LINEAGE_FIELDS))
    rows.write.parquet(landing)
    assert ingest_files(spark, landing, rows.schema, warehouse, "s", "t", root, checkpoint).rows == 10
    # The batch's commit is lost together with six of its ten rows, as after a failure within the append.
    held = spark.createDataFrame(warehouse.read("s", "t").limit(4).collect(), warehouse.read("s", "t").schema)
    location = warehouse.table_location("s", "t")
    held.write.mode("overwrite").parquet(f"{scratch}/held")
    mark = {n: State(spark, location).get(n) for n in State(spark, location).names()}
    spark.read.parquet(f"{scratch}/held").write.mode("overwrite").parquet(location)
    for name, record in mark.items():
        State(spark, location).put(name, record)
    jvm = spark.sparkContext._jvm
    commit = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits/0")
    commit.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(commit, False)
    assert ingest_files(spark, landing, rows.schema, warehouse, "s", "t", root, checkpoint).rows == 6
    assert sorted(r[0] for r in warehouse.read("s", "t").collect()) == [i // 2 for i in range(10)]

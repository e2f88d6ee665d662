"""Source databases: JDBC read options, and Parquet tables attached as a Spark-catalog source."""

from __future__ import annotations

from sluice.sources.databases import (
    SNAPSHOT_STATEMENT,
    JdbcSource,
    SparkCatalogSource,
    attach_parquet_tables,
    quote,
    range_read_options,
    snapshot_read_options,
)
from sluice.workspace import new_tag


def test_range_read_options_split_and_fallbacks():
    opts = range_read_options('"s"."t"', "emp_no", 10, 1000, 64, 10_000)
    assert opts == {
        "dbtable": '"s"."t"', "fetchsize": "10000", "partitionColumn": '"emp_no"',
        "lowerBound": "10", "upperBound": "1001", "numPartitions": "64",
    }
    assert range_read_options('"s"."t"', "id", 0, 3, 64)["numPartitions"] == "4"
    for split, lo, hi in ((None, 1, 5), ("id", None, None), ("id", 7, 7)):
        assert range_read_options('"s"."t"', split, lo, hi) == {"dbtable": '"s"."t"', "fetchsize": "10000"}


def test_snapshot_and_quoting():
    assert snapshot_read_options('"s"."t"')["sessionInitStatement"] == SNAPSHOT_STATEMENT
    assert quote('we"ird') == '"we""ird"'
    assert JdbcSource.relation(None, "Employees", "order") == '"Employees"."order"'


def test_attach_parquet_tables_and_catalog_source(spark, scratch):
    folder = f"{scratch}/tables"
    spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string").write.parquet(f"{folder}/t1.parquet")
    spark.createDataFrame([(3,)], "id int").write.parquet(f"{folder}/t2.parquet")
    schema = f"src{new_tag()}"
    src = attach_parquet_tables(spark, folder, {schema: ["t1", "t2"]})
    listed = {tuple(r) for r in src.tables().collect()}
    assert listed == {("spark_catalog", schema, "t1", "BASE TABLE"), ("spark_catalog", schema, "t2", "BASE TABLE")}
    assert src.bounds(schema, "t1", "id") == (1, 2)
    assert src.query(f"SELECT count(*) FROM {schema}.t1").first()[0] == 2
    other = f"{scratch}/other"
    spark.createDataFrame([(9,), (8,), (7,)], "id int").write.parquet(f"{other}/t2.parquet")
    attach_parquet_tables(spark, other, {schema: ["t2"]})
    assert SparkCatalogSource(spark, [schema]).table_scan(schema, "t2").count() == 3


def test_sources_read_once_are_materialized_before_sorting(spark, scratch):
    from sluice.sources.databases import snapshot_rows

    folder = f"{scratch}/tables"
    spark.createDataFrame([(2,), (1,)], "id int").write.parquet(f"{folder}/t.parquet")
    schema = f"src{new_tag()}"
    attach_parquet_tables(spark, folder, {schema: ["t"]})

    class ReadOnce(SparkCatalogSource):
        reads_once = True

    once = snapshot_rows(ReadOnce(spark, [schema]), schema, "t")
    again = snapshot_rows(SparkCatalogSource(spark, [schema]), schema, "t")
    assert "LogicalRDD" in once._jdf.queryExecution().analyzed().toString()
    assert "LogicalRDD" not in again._jdf.queryExecution().analyzed().toString()
    assert sorted(r[0] for r in once.collect()) == [1, 2]


def test_job_settings_come_from_arguments_then_environment_then_defaults():
    from sluice.plans.replicate import parse_args, schema_table_pairs, setting

    _, args = parse_args(["staged", "--url", "jdbc:x", "--mode", "append"])
    env = {"SLUICE_MODE": "overwrite", "SLUICE_SCHEMA": "hr"}
    assert args.job == "staged"
    assert setting(args, "mode", "overwrite", env) == "append"
    assert setting(args, "schema", None, env) == "hr"
    assert setting(args, "fetchsize", 10_000, env) == 10_000
    assert schema_table_pairs("hr.emp, x,public.q") == [("hr", "emp"), ("public", "q")]

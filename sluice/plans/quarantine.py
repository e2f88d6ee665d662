"""Replication that sets bad rows aside instead of failing their table.

Each table is staged once. From the staged run its target gets the rows that keep every
declared rule, and a table beside it, ``<table>__quarantine``, the others, unchanged and
with the rules they break. Repaired rows can be loaded later from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sluice import domain
from sluice.functions.json import is_valid_json
from sluice.operators.conform import cast_to_target_types, column_plan, declared_lengths, target_struct
from sluice.operators.load import Warehouse, replace_table
from sluice.operators.profile import catalog_rows_for
from sluice.operators.sinks import new_run_id, write_run_snapshot
from sluice.operators.versions import switch_to, write_version
from sluice.plans.jobs import attach_source, declared_value_sql, new_warehouse
from sluice.plans.parallel import DEFAULT_TABLES_IN_FLIGHT, for_each_table
from sluice.plans.replicate import discover
from sluice.sources.databases import snapshot_rows
from sluice.sources.stage import read_run
from sluice.workspace import new_workspace, read_table

#: Column of a quarantine that names the rules a row breaks.
BROKEN_RULES_COL = "_etl_broken_rules"


def quarantine_of(table: str) -> str:
    """Name of the table that holds the rows a target didn't accept."""
    return f"{table}__quarantine"


def broken_rules(rows: DataFrame, plan: list[dict]) -> Column:
    """The rules each row breaks, as ``<column>: <rule>`` in the order of the plan's columns.

    ``null``: no value where one is required, also if the rows lack the column. ``length``:
    a text with more characters than declared. ``json``: a text for a semi-structured
    column that isn't one complete JSON document.
    """
    types = {f.name: f.dataType for f in rows.schema.fields}
    found = []
    for p in plan:
        name, text = p["name"], isinstance(types.get(p["name"]), StringType)
        value = F.col(f"`{name}`") if name in types else F.lit(None)
        if not p["nullable"]:
            found.append(F.when(value.isNull(), F.lit(f"{name}: null")))
        if text and p["max_length"] is not None:
            found.append(F.when(F.char_length(value) > int(p["max_length"]), F.lit(f"{name}: length")))
        if text and p["type"] == "variant":
            found.append(F.when(value.isNotNull() & ~is_valid_json(value), F.lit(f"{name}: json")))
    return F.array_compact(F.array(*found)) if found else F.array().cast("array<string>")


def load_accepted(wh: Warehouse, schema: str, table: str, rows: DataFrame, plan: list[dict]) -> int:
    """Replace a target with the acceptable rows and its quarantine with the others; returns rows accepted.

    ``rows`` are read twice, so they must come from files at rest. The quarantine is
    switched first: a load that stops in between leaves the old target, and running it
    again puts both right.
    """
    judged = rows.withColumn(BROKEN_RULES_COL, broken_rules(rows, plan))
    bad = judged.where(F.size(BROKEN_RULES_COL) > 0)
    replace_table(wh, schema, quarantine_of(table), bad.schema, {}, bad)
    good = cast_to_target_types(judged.where(F.size(BROKEN_RULES_COL) == 0).drop(BROKEN_RULES_COL), plan)
    version = write_version(wh, schema, table, good, target_struct(plan), declared_lengths(plan), metrics=[])
    switch_to(wh, schema, table, version, keep_definition=False)
    return version.rows


def replicate_with_quarantine(source, root: str, columns: DataFrame, wh: Warehouse, include=None, exclude=None,
                              run_id: str | None = None, in_flight: int = DEFAULT_TABLES_IN_FLIGHT) -> DataFrame:
    """Replicate every selected table, setting the rows aside that its target doesn't accept.

    ``columns`` holds the source's catalog rows. Reports ``table_name``, ``reasons`` and
    ``rows``: how many rows break exactly these rules, none for the loaded ones.
    """
    spark, run_id = source.spark, run_id or new_run_id()

    def copy(pair: tuple[str, str]) -> tuple:
        schema, table = pair
        plan = column_plan(columns.where((F.col("table_schema") == schema) & (F.col("table_name") == table)))
        staged = write_run_snapshot(snapshot_rows(source, schema, table), root, schema, table, run_id)
        return schema, table, load_accepted(wh, schema, table, read_run(spark, staged.path), plan)

    done = for_each_table(copy, discover(source, include, exclude), in_flight)
    accepted = [(table, [], n) for _, table, n in done if n]
    report = spark.createDataFrame(accepted, "table_name string, reasons array<string>, rows bigint")
    for schema, table, _ in done:
        aside = wh.read(schema, quarantine_of(table)).groupBy(F.col(BROKEN_RULES_COL).alias("reasons")).agg(F.count("*").alias("rows"))
        report = report.unionByName(aside.withColumn("table_name", F.lit(table)))
    return report


def run_replicate_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both source databases replicated, their bad rows set aside."""
    ws = new_workspace(spark, "quarantine")
    columns = catalog_rows_for(read_table(spark, tables_dir, "src_columns"), {t: domain.source_of(t) for t in domain.DATA_TABLES})
    return replicate_with_quarantine(attach_source(spark, tables_dir), f"{ws}/stage", columns, new_warehouse(spark, ws))


def _broken_rules_sql(table: str) -> str:
    found = []
    for column, kind in domain.TABLE_COLUMNS[table]:
        nullable, limit, declared = (declared_value_sql(table, column, w) for w in ("is_nullable", "character_maximum_length", "data_type"))
        found.append(f"CASE WHEN {column} IS NULL AND coalesce(upper({nullable}), '') <> 'YES' THEN '{column}: null' END")
        if kind == "string":
            found.append(f"CASE WHEN length({column}) > {limit} THEN '{column}: length' END")
            found.append(f"CASE WHEN {declared} IN ('json', 'jsonb') AND NOT coalesce(json_valid({column}), true) THEN '{column}: json' END")
    return f"SELECT '{table}' AS table_name, list_filter([{', '.join(found)}], lambda x: x IS NOT NULL) AS reasons FROM {table}"


#: Source rows per table and set of broken rules.
REPLICATE_WITH_QUARANTINE_SQL = (
    "SELECT table_name, reasons, count(*) AS rows FROM (\n" + "\nUNION ALL\n".join(map(_broken_rules_sql, domain.DATA_TABLES)) + "\n) GROUP BY ALL"
)

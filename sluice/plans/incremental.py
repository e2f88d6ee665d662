"""Repeated replication that moves only what is new.

* :func:`replicate_by_cursor` appends the rows after each table's stored cursor.
* :func:`replicate_changed` stages and loads only tables whose rows have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from sluice.functions.cursors import after_cursor, greatest_cursor, parsed_cursor
from sluice.operators.load import Warehouse, create_table, lacking_rows, replace_table
from sluice.operators.reconcile import table_fingerprint
from sluice.operators.sinks import new_run_id, staged_fingerprint, write_run_snapshot
from sluice.operators.versions import State
from sluice.plans.parallel import DEFAULT_TABLES_IN_FLIGHT, for_each_table
from sluice.plans.replicate import discover, load_staged_table
from sluice.sources.databases import snapshot_rows
from sluice.sources.stage import complete_runs, table_prefix
from sluice.workspace import new_tag

#: Record of a target's rows that tells up to where its source was read.
CURSOR = "cursor"


def append_after_cursor(wh: Warehouse, schema: str, table: str, rows: DataFrame, column: str) -> dict:
    """Append the rows whose ``column`` is greater than in any row loaded before.

    The filter reaches the source's scan, so older rows aren't read. Returns the record kept
    with the target: ``cursor``, ``rows`` in the target, and ``loaded`` by this call. An
    append that was cut short is completed: the record then says that one was begun, and
    only rows that the target lacks are added. Rows without a cursor value are loaded only
    by a target's first load.
    """
    if not wh.exists(schema, table):
        create_table(wh, schema, table, rows.schema)
    state = State(wh.spark, wh.table_location(schema, table))
    known = state.get(CURSOR) or {"cursor": None, "rows": 0, "loaded": 0, "begun": False}
    fresh = after_cursor(rows, [column], known["cursor"])
    if known["begun"]:
        held = after_cursor(wh.read(schema, table), [column], known["cursor"])
        before = held.count()
        fresh = lacking_rows(fresh, held)
        reached = held.agg(greatest_cursor([column])).first()[0]
    else:
        before, reached = 0, None
        state.put(CURSOR, known | {"begun": True})
    seen = Observation(f"cursor_{new_tag()}")
    counted = fresh.observe(seen, F.count(F.lit(1)).alias("rows"), greatest_cursor([column]).alias("cursor"))
    counted.write.insertInto(wh.ident(schema, table))
    added = int(seen.get["rows"]) + before
    cursor = max((c for c in (known["cursor"], reached, seen.get["cursor"]) if c), default=None)
    record = {"cursor": cursor, "rows": known["rows"] + added, "loaded": added, "begun": False}
    state.put(CURSOR, record)
    return record


def replicate_by_cursor(source, wh: Warehouse, cursors: dict[str, str], include=None, exclude=None,
                        in_flight: int = DEFAULT_TABLES_IN_FLIGHT) -> DataFrame:
    """Bring each target up to date: new rows are appended where a table has a cursor column.

    ``cursors`` maps table names to a date or time column that grows with new rows. The
    other tables are replaced whole. Reports ``table_name``, ``mode``, ``rows_loaded``,
    ``target_rows`` and ``cursor_value`` per table.
    """
    def load(pair: tuple[str, str]) -> tuple:
        schema, table = pair
        rows = source.table_scan(schema, table)
        if table not in cursors:
            n = replace_table(wh, schema, table, rows.schema, {}, rows)
            return (table, "full", n, n, None)
        done = append_after_cursor(wh, schema, table, rows, cursors[table])
        value = None
        if done["cursor"]:
            parsed = parsed_cursor(F.lit(done["cursor"]), rows, [cursors[table]])["c0"].cast("timestamp")
            value = wh.spark.range(1).select(F.unix_micros(parsed)).first()[0]
        return (table, "incremental", done["loaded"], done["rows"], value)

    found = for_each_table(load, discover(source, include, exclude), in_flight)
    report = wh.spark.createDataFrame(found, "table_name string, mode string, rows_loaded bigint, target_rows bigint, micros bigint")
    return report.withColumn("cursor_value", F.timestamp_micros("micros")).drop("micros")


def replicate_changed(source, root: str, wh: Warehouse, include=None, exclude=None, run_id: str | None = None,
                      in_flight: int = DEFAULT_TABLES_IN_FLIGHT) -> DataFrame:
    """Stage and load only the tables whose rows differ from their latest complete run.

    A table's fingerprint depends on its bag of rows and not on their order. It is compared
    with the one kept with the run, so an unchanged table costs one scan, writes no run
    folder and isn't loaded. Reports ``table_name``, ``changed``, ``rows_staged`` and the
    number of ``runs`` per table.
    """
    run_id = run_id or new_run_id()

    def replicate(pair: tuple[str, str]) -> tuple:
        schema, table = pair
        runs = complete_runs(source.spark, table_prefix(root, schema, table))
        rows = snapshot_rows(source, schema, table)
        if runs and table_fingerprint(rows, rows.columns).first()["fingerprint"] == staged_fingerprint(source.spark, runs[-1].path):
            return (table, False, 0, len(runs))
        staged = write_run_snapshot(rows, root, schema, table, run_id)
        load_staged_table(wh, root, schema, table)
        return (table, True, staged.rows, len(runs) + 1)

    found = for_each_table(replicate, discover(source, include, exclude), in_flight)
    return source.spark.createDataFrame(found, "table_name string, changed boolean, rows_staged bigint, runs int")

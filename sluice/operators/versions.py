"""Versions of a target: complete sets of rows, each in a folder of its own.

A target's files live in one version folder, which the catalog names as the table's
location. A load that replaces rows writes a new folder and then points the table to it
in one catalog call, so readers see the old rows or the new ones and a load that fails
changes nothing. No file is renamed or written twice.

Facts about a version, such as how far a change log was applied or which runs it holds,
are small files in its hidden ``_state`` folder. They change hands with the rows.

A replaced version stays if an earlier run made it, as only files made in the same run
are removed here; :func:`old_versions` lists what an operator may clear.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluice.sources.stage import file_system
from sluice.workspace import new_tag

if TYPE_CHECKING:
    from sluice.operators.load import Warehouse


class State:
    """Small named records kept beside a version's rows."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, f"{folder.rstrip('/')}/_state"

    def names(self) -> set[str]:
        """Names of all records, by one listing; no file is opened."""
        fs, path = file_system(self.spark, self.folder)
        return {s.getPath().getName() for s in fs.listStatus(path)} if fs.exists(path) else set()

    def get(self, name: str) -> dict | None:
        """The record of that name, or None."""
        fs, path = file_system(self.spark, f"{self.folder}/{name}")
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def put(self, name: str, record: dict) -> None:
        """Write a record, in place of one of the same name."""
        fs, path = file_system(self.spark, f"{self.folder}/{name}")
        stream = fs.create(path, True)
        stream.write(bytearray(json.dumps(record).encode()))
        stream.close()


@dataclass(frozen=True)
class Version:
    """Rows written for a target that it doesn't show yet."""

    table: str
    folder: str
    rows: int
    observed: dict = field(default_factory=dict)


def write_version(wh: Warehouse, schema: str, table: str, rows: DataFrame, columns: StructType | None = None,
                  declared: dict[str, str] | None = None, metrics: list[Column] | None = None,
                  state: dict[str, dict] | None = None, batch_rows: int | None = None) -> Version:
    """Write ``rows`` by position into a new version of a target.

    The version has the target's own definition, or the given columns. ``metrics`` are
    aggregates computed by the same write. With them the caller judges the rows, so
    declared lengths aren't enforced. ``state`` holds records to keep with the rows, and
    no file holds more than ``batch_rows`` rows.
    A write that fails leaves nothing behind.
    """
    from sluice.operators.load import create_table

    name, folder = f"{table}__new_{new_tag()}", wh.new_folder(schema, table)
    if columns is None:
        wh.spark.sql(f"CREATE TABLE {wh.local_ident(schema, name)} LIKE {wh.local_ident(schema, table)} LOCATION '{folder}'")
    else:
        create_table(wh, schema, name, columns, declared, folder)
    observation = Observation(f"version_{new_tag()}")
    try:
        if metrics is None and batch_rows is None:
            rows.observe(observation, F.count(F.lit(1)).alias("rows")).write.insertInto(wh.ident(schema, name))
        else:
            counted = rows.observe(observation, F.count(F.lit(1)).alias("rows"), *(metrics or []))
            fields = wh.spark.table(wh.ident(schema, name)).schema.fields
            moved = counted.toDF(*[f"c{i}" for i in range(len(fields))])
            cast = [F.col(f"c{i}").cast(f.dataType).alias(f.name) for i, f in enumerate(fields)]
            moved.select(cast).write.option("maxRecordsPerFile", batch_rows or 0).mode("append").parquet(folder)
        found = observation.get
        for key, record in (state or {}).items():
            State(wh.spark, folder).put(key, record)
    except Exception:
        drop_version(wh, schema, Version(name, folder, 0))
        raise
    return Version(name, folder, int(found["rows"]), found)


def drop_version(wh: Warehouse, schema: str, version: Version) -> None:
    """Remove a version that the target never showed."""
    wh.spark.sql(f"DROP TABLE IF EXISTS {wh.ident(schema, version.table)}")
    wh.remove_folder(version.folder)


def switch_to(wh: Warehouse, schema: str, table: str, version: Version, keep_definition: bool = True) -> None:
    """Show a version as the target's rows.

    The table stays as it is defined and only its location changes. Without
    ``keep_definition`` it takes over the version's columns. The catalog then replaces
    the table's entry in two calls; should a run end between them, the same replacement
    run again creates the target.
    """
    old = wh.table_location(schema, table) if wh.exists(schema, table) else None
    if old and keep_definition:
        wh.spark.sql(f"ALTER TABLE {wh.ident(schema, table)} SET LOCATION '{version.folder}'")
        wh.spark.sql(f"DROP TABLE {wh.ident(schema, version.table)}")
    else:
        if old:
            wh.release(schema, table)
        wh.rename(schema, version.table, table)
    wh.spark.catalog.refreshTable(wh.ident(schema, table))
    if old and old != version.folder:
        wh.remove_folder(old)


def old_versions(wh: Warehouse, schema: str, table: str) -> list[str]:
    """Version folders beside a target's current one, which readers no longer need."""
    current = wh.table_location(schema, table).rstrip("/")
    fs, parent = file_system(wh.spark, current.rsplit("/", 1)[0])
    found = [str(s.getPath().toString()) for s in fs.listStatus(parent) if s.getPath().getName().startswith("version-")]
    return sorted(f for f in found if f.rsplit("/", 1)[1] != current.rsplit("/", 1)[1])

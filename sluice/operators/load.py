"""Loading targets: create, add lineage, load each staged file once, replace, overwrite, append.

Targets are catalog tables. :class:`Warehouse` maps a logical ``schema.table``
to its physical name, so one deployment can keep environments apart with a
database prefix while reports keep the logical names.

Loading each file once (:func:`copy_into`) keeps a record per loaded run beside the
target's rows, so a load looks at new runs only and opens no old file. A run whose load
was begun and not finished, or that another loader may have touched, is compared with
the target's own ``_etl_source_file`` values and rows, and only what is missing is added.
Replacing or emptying the target also resets its records. One writer per target is
assumed, as plain Parquet tables have no transactions.

Loads that replace rows write a new version of the target; see :mod:`sluice.operators.versions`.
"""

from __future__ import annotations

import hashlib
import json
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from sluice import config
from sluice.operators.conform import ConstraintViolation, match_by_name, violation_columns, with_lineage
from sluice.operators.reconcile import row_fingerprint
from sluice.operators.versions import State, drop_version, switch_to, write_version
from sluice.sources.stage import complete_runs, count_data_files, file_system, infer_staged_schema, read_run, table_prefix
from sluice.workspace import new_tag, new_workspace

LINEAGE_FIELDS = [
    StructField(config.LOADED_TS_COL, TimestampType(), True),
    StructField(config.SOURCE_FILE_COL, StringType(), True),
]


NOT_NULL_PROPERTY = "sluice.not_null_columns"


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def physical_name(name: str) -> str:
    """A catalog-safe name: plain lower-case names stay, others get a readable stem and a hash.

    The session catalog accepts only letters, digits and ``_`` and ignores case,
    so ``Employees``, ``employees`` and ``daily report`` need distinct safe names.
    """
    if re.match(r"^[a-z0-9_]+$", name):
        return name
    stem = re.sub(r"[^a-z0-9_]", "_", name.lower())
    return f"{stem}_{hashlib.sha1(name.encode('utf-8')).hexdigest()[:8]}"


class Warehouse:
    """Catalog tables addressed by logical (schema, table).

    ``prefix`` is prepended to every database name; ``location`` roots the
    databases this class creates.
    """

    def __init__(self, spark: SparkSession, prefix: str = "", location: str | None = None, catalog: str = "spark_catalog"):
        self.spark, self.prefix, self.location, self.catalog = spark, prefix, location, catalog
        self._made: set[str] = set()  # version folders of this run, which it may remove again

    def database(self, schema: str) -> str:
        return physical_name(f"{self.prefix}{schema}")

    def ident(self, schema: str, table: str) -> str:
        return f"{_q(self.catalog)}.{_q(self.database(schema))}.{_q(physical_name(table))}"

    def local_ident(self, schema: str, table: str) -> str:
        """The identifier without its catalog, which some statements don't take."""
        return f"{_q(self.database(schema))}.{_q(physical_name(table))}"

    def ensure_namespace(self, schema: str) -> None:
        loc = f" LOCATION '{self.location.rstrip('/')}/{self.database(schema)}.db'" if self.location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(self.catalog)}.{_q(self.database(schema))}{loc}")

    def exists(self, schema: str, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.catalog}.{self.database(schema)}.{physical_name(table)}")

    def read(self, schema: str, table: str) -> DataFrame:
        """The target as it is now; the file listing is refreshed, since other sessions
        (a stream's micro-batches, other jobs) may have written to it."""
        ident = self.ident(schema, table)
        self.spark.catalog.refreshTable(ident)
        return self.spark.table(ident)

    def table_location(self, schema: str, table: str) -> str:
        """The folder holding the target's files."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.ident(schema, table)}").collect()
        return next(r[1] for r in rows if r[0] == "Location")

    def new_folder(self, schema: str, table: str) -> str:
        """An unused folder for a version of the target, under its database's folder."""
        self.ensure_namespace(schema)
        rows = self.spark.sql(f"DESCRIBE DATABASE {_q(self.catalog)}.{_q(self.database(schema))}").collect()
        root = next(r[1] for r in rows if r[0] == "Location")
        folder = f"{root.rstrip('/')}/{physical_name(table)}/version-{new_tag()}"
        self._made.add(folder.rsplit("/", 1)[1])
        return folder

    def remove_folder(self, folder: str) -> None:
        """Remove a version folder if this run made it; others stay."""
        name = folder.rstrip("/").rsplit("/", 1)[1]
        if name in self._made:
            self._made.discard(name)
            fs, path = file_system(self.spark, folder)
            fs.delete(path, True)

    def rename(self, schema: str, table: str, to: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.ident(schema, table)} RENAME TO {self.local_ident(schema, to)}")

    def release(self, schema: str, table: str) -> None:
        """Take a table's entry out of the catalog and keep its files.

        A table whose files the catalog would delete is renamed to ``<table>__replaced_<id>`` instead.
        """
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.ident(schema, table)}").collect()
        if any(r[0] == "Type" and r[1] == "EXTERNAL" for r in rows):
            self.spark.sql(f"DROP TABLE {self.ident(schema, table)}")
        else:
            self.rename(schema, table, f"{physical_name(table)}__replaced_{new_tag()}")

    def describe(self, schema: str, table: str) -> DataFrame:
        """The target's columns: position, column_name, declared data_type and nullable.

        Declared char(n) and varchar(n) types come from the catalog; NOT NULL flags
        from the table property that records them, as Parquet tables do not keep them.
        """
        ident = self.ident(schema, table)
        props = {r[0]: r[1] for r in self.spark.sql(f"SHOW TBLPROPERTIES {ident}").collect()}
        not_null = set(json.loads(props.get(NOT_NULL_PROPERTY, "[]")))
        fields = self.read(schema, table).schema.fields
        out = [
            (i + 1, f.name, declared_type(f), f.name not in not_null)
            for i, f in enumerate(fields)
        ]
        return self.spark.createDataFrame(out, "position int, column_name string, data_type string, nullable boolean")


def declared_type(column: StructField) -> str:
    """A table column's type as declared: Spark keeps char(n) and varchar(n) beside the column."""
    return column.metadata.get("__CHAR_VARCHAR_TYPE_STRING", column.dataType.simpleString())


def ddl_columns(schema: StructType, declared: dict[str, str] | None = None) -> str:
    """Column list for CREATE TABLE; ``declared`` overrides a column's type text (char(n), varchar(n)).

    NOT NULL is recorded as a table property instead, since Parquet tables of
    the session catalog drop it."""
    declared = declared or {}
    return ", ".join(f"{_q(f.name)} {declared.get(f.name, f.dataType.simpleString())}" for f in schema.fields)


def create_table(wh: Warehouse, schema: str, table: str, columns: StructType, declared: dict[str, str] | None = None,
                 folder: str | None = None) -> None:
    """Create an empty target, or one over the Parquet files of ``folder``. Dropping it keeps its files."""
    wh.ensure_namespace(schema)
    folder = folder or wh.new_folder(schema, table)
    not_null = json.dumps([f.name for f in columns.fields if not f.nullable]).replace("'", "\\'")
    wh.spark.sql(
        f"CREATE TABLE {wh.ident(schema, table)} ({ddl_columns(columns, declared)}) USING parquet "
        f"OPTIONS (compression '{config.PARQUET_COMPRESSION}') LOCATION '{folder}' "
        f"TBLPROPERTIES ('{NOT_NULL_PROPERTY}' = '{not_null}')"
    )


def create_table_from_files(wh: Warehouse, root: str, schema: str, table: str) -> bool:
    """Create an empty target from the staged files' merged schema unless it exists; True when created."""
    if wh.exists(schema, table):
        return False
    inferred = infer_staged_schema(wh.spark, table_prefix(root, schema, table), complete_only=True)
    create_table(wh, schema, table, inferred)
    return True


def add_lineage_columns(wh: Warehouse, schema: str, table: str) -> list[str]:
    """Add the lineage columns the target lacks; returns the names added (none on a repeat)."""
    have = {c.lower() for c in wh.read(schema, table).columns}
    missing = [f for f in LINEAGE_FIELDS if f.name.lower() not in have]
    if missing:
        cols = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in missing)
        wh.spark.sql(f"ALTER TABLE {wh.ident(schema, table)} ADD COLUMNS ({cols})")
    return [f.name for f in missing]


_GLOB = re.compile(r"([\[\]{}*?\\])")


def glob_escape(path: str) -> str:
    return _GLOB.sub(r"\\\1", path)


@dataclass(frozen=True)
class LoadResult:
    schema: str
    table: str
    rows_appended: int
    files_loaded: int


def lacking_rows(fresh: DataFrame, held: DataFrame) -> DataFrame:
    """The rows of ``fresh`` that ``held`` lacks, repeats counted.

    Rows are told apart by a 96-bit hash of all columns but the load time, so columns of
    any type take part.
    """
    names = [c for c in fresh.columns if c != config.LOADED_TS_COL]

    def hashed(df: DataFrame) -> DataFrame:
        a, b = row_fingerprint(df, names)
        return df.select(F.struct("*").alias("row"), a.alias("a"), b.alias("b"))

    counts = hashed(held).groupBy("a", "b").agg(F.count("*").alias("held"))
    numbered = hashed(fresh).withColumn("n", F.row_number().over(Window.partitionBy("a", "b").orderBy("a")))
    return numbered.join(counts, ["a", "b"], "left").where(F.col("n") > F.coalesce("held", F.lit(0))).select("row.*")


def loads_of_others(marks: set[str], prefix: str) -> bool:
    """Whether loads other than those whose records start with ``prefix`` have added rows to the target."""
    return not marks or any(not m.startswith(prefix) for m in marks)


def copy_into(wh: Warehouse, root: str, schema: str, table: str, evolve: bool = False) -> LoadResult:
    """Append the rows of staged runs not yet loaded into the target, matched by name, with lineage.

    Inserts only; nothing is updated, deleted or deduplicated. Runs without
    ``_SUCCESS`` are skipped. Each run is matched by its own column names and committed
    on its own, with a record of its files and rows beside the target's. A run whose load
    was cut short is completed: of its files only the rows that the target lacks are added.
    With ``evolve`` the target first gains the columns and wider types of each run.
    """
    from sluice.operators.evolve import evolve_target

    state = State(wh.spark, wh.table_location(schema, table))
    marks = state.names()
    runs = [r for r in complete_runs(wh.spark, table_prefix(root, schema, table)) if f"{r.run_id}.loaded" not in marks]
    appended = files = 0
    current = wh.read(schema, table) if runs else None
    unknown = runs and loads_of_others(marks, "run_") and not current.isEmpty()
    for run in runs:
        n_files = count_data_files(wh.spark, run.path)
        rows = 0
        if n_files:
            staged = read_run(wh.spark, run.path)
            if evolve and evolve_target(wh, schema, table, staged.schema):
                current = wh.read(schema, table)
            fresh = match_by_name(with_lineage(staged, root), current.schema)
            if unknown or f"{run.run_id}.started" in marks:
                mine = F.col(config.SOURCE_FILE_COL).startswith(f"{schema}/tables/{table}/{run.run_id}/")
                fresh = lacking_rows(fresh, current.where(mine))
            state.put(f"{run.run_id}.started", {})
            rows = insert_rows(wh, schema, table, fresh)
        state.put(f"{run.run_id}.loaded", {"files": n_files, "rows": rows})
        appended, files = appended + rows, files + (n_files if rows else 0)
    return LoadResult(schema, table, appended, files)


def replace_table(
    wh: Warehouse, schema: str, table: str, columns: StructType, declared: dict[str, str], rows: DataFrame,
    batch_rows: int | None = None,
) -> int:
    """Replace the target with a table of the given columns holding ``rows``; returns rows written.

    The namespace is created first. The rows are written to a new version, which the
    target takes over once it is complete, so a failed load leaves the target as it was.
    With ``batch_rows`` the rows go in by position in batches, at most one batch per
    committed file. A table with no columns is skipped (0).
    """
    if not columns.fields:
        return 0
    wh.ensure_namespace(schema)
    if batch_rows:
        rows = rows.toDF(*[f.name for f in columns.fields])
    version = write_version(wh, schema, table, rows, columns, declared, batch_rows=batch_rows)
    switch_to(wh, schema, table, version, keep_definition=False)
    return version.rows


def insert_rows(wh: Warehouse, schema: str, table: str, rows: DataFrame) -> int:
    """Positional insert into an existing target, counting rows during the write."""
    obs = Observation(f"insert_{new_tag()}")
    rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(wh.ident(schema, table))
    return int(obs.get["rows"])


def overwrite_load(wh: Warehouse, schema: str, table: str, rows: DataFrame, truncate: bool = True) -> int:
    """Replace all rows of the target with ``rows``.

    With ``truncate`` the table stays as defined: types, NOT NULL flags, partitioning,
    comment and properties. The rows become a new version first, so a query that fails
    leaves the old rows in place, and may read the target. A partitioned target is
    overwritten in place, whole, from a copy of the rows. Without ``truncate`` the table
    takes over the rows' columns.
    """
    if not truncate:
        return replace_table(wh, schema, table, rows.schema, {}, rows)
    if any(c.isPartition for c in wh.spark.catalog.listColumns(wh.ident(schema, table))):
        ready = f"{new_workspace(wh.spark, 'overwrite')}/{new_tag()}"
        rows.write.parquet(ready)
        # A session of its own, as only the session's setting says whether other partitions go too.
        whole = wh.spark.newSession()
        whole.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        copy = whole.read.schema(rows.schema).parquet(ready)
        copy.write.insertInto(wh.ident(schema, table), overwrite=True)
        return copy.count()
    version = write_version(wh, schema, table, rows)
    switch_to(wh, schema, table, version)
    return version.rows


def append_load(wh: Warehouse, schema: str, table: str, rows: DataFrame) -> int:
    """Add the rows to the target, keeping what it holds."""
    return insert_rows(wh, schema, table, rows)


def load_checked(wh: Warehouse, schema: str, table: str, rows: DataFrame, plan: list[dict]) -> dict[str, tuple[int, int]]:
    """Append rows that keep the declared NOT NULL flags and lengths: all of them or none.

    The rows are first written beside the target, and the same pass counts each column's
    violations (nulls, too long). If there are any, the load fails with a
    :class:`ConstraintViolation` that holds the counts, and the target stays as it was.
    An empty target takes the written rows over; one with rows gets them appended.
    """
    checks = violation_columns(rows, plan)
    metrics = [m for i, (_, nulls, longs) in enumerate(checks) for m in (nulls.alias(f"n{i}"), longs.alias(f"l{i}"))]
    version = write_version(wh, schema, table, rows, metrics=metrics)
    counts = {name: (int(version.observed[f"n{i}"]), int(version.observed[f"l{i}"])) for i, (name, _, _) in enumerate(checks)}
    if any(a or b for a, b in counts.values()):
        drop_version(wh, schema, version)
        raise ConstraintViolation(f"{schema}.{table}", counts)
    if wh.read(schema, table).isEmpty():
        switch_to(wh, schema, table, version)
    else:
        append_load(wh, schema, table, wh.read(schema, version.table))
        drop_version(wh, schema, version)
    return counts


def batch_insert(wh: Warehouse, schema: str, table: str, rows: DataFrame) -> int:
    """Create the target with the rows' columns in order, then insert them by position in batches.

    Every committed file holds at most one batch of :func:`batch_size_for` rows.
    A catalog insert does not take a per-write file cap, so the batches are
    appended as Parquet files to the table's own folder, column for column in
    the table's order, and the table is refreshed. An empty input leaves the
    created target empty.
    """
    create_table(wh, schema, table, rows.schema)
    return _append_batches(wh, schema, table, rows, batch_size_for(len(rows.columns)))


def _append_batches(wh: Warehouse, schema: str, table: str, rows: DataFrame, batch: int) -> int:
    """Append rows by position to an existing target, at most ``batch`` rows per committed file."""
    obs = Observation(f"batch_{new_tag()}")
    names = [f.name for f in wh.read(schema, table).schema.fields]
    positional = rows.toDF(*names)
    (
        positional.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.option("maxRecordsPerFile", batch)
        .mode("append")
        .parquet(wh.table_location(schema, table))
    )
    wh.spark.catalog.refreshTable(wh.ident(schema, table))
    return int(obs.get["rows"])


def batch_size_for(n_columns: int) -> int:
    """Rows per insert batch: ``min(10000, 15000 // n_columns)``."""
    return min(10_000, 15_000 // max(1, n_columns))


def jdbc_batch_insert(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None, column_types: str | None = None) -> int:
    """Create a database table with the rows' columns in order and insert them by position in batches.

    Each task inserts its partition over one connection in batches of
    :func:`batch_size_for` rows. An empty input leaves the created table empty.
    The table must not exist yet; an existing table is never dropped here.
    """
    props = dict(properties or {})
    props["batchsize"] = str(batch_size_for(len(rows.columns)))
    if column_types:
        props["createTableColumnTypes"] = column_types
    obs = Observation(f"jdbc_{new_tag()}")
    rows.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").jdbc(url, table, properties=props)
    return int(obs.get["rows"])

"""Source databases: a JDBC database, or namespaces of a Spark catalog.

Both expose the same operations, so the replication jobs run against either:

* ``tables()`` and ``columns()``: the catalog as ``information_schema``-shaped
  DataFrames;
* ``read_table(schema, table, ...)``: the whole table, in parallel key ranges
  when a split column and bounds are given;
* ``snapshot_table(schema, table)``: the whole table from one consistent snapshot;
* ``query(sql)``: a caller's SQL, run where the data lives;
* ``bounds(schema, table, column)``: MIN and MAX, computed by the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import config


def quote(name: str, q: str = '"') -> str:
    return q + name.replace(q, q + q) + q


SNAPSHOT_STATEMENT = "SET SESSION CHARACTERISTICS AS TRANSACTION ISOLATION LEVEL REPEATABLE READ"


def range_read_options(relation: str, split_column: str | None, lo: int | None, hi: int | None,
                       num_partitions: int = config.DEFAULT_NUM_PARTITIONS,
                       fetchsize: int = config.DEFAULT_FETCH_SIZE) -> dict[str, str]:
    """JDBC reader options for a whole-table read.

    With a split column whose bounds exist and differ, up to ``num_partitions``
    key ranges (never more than the keys the span can hold) are read in
    parallel; the bounds only shape the ranges, so rows outside them and NULL
    keys are still read. Otherwise the table is read over one connection.
    """
    opts = {"dbtable": relation, "fetchsize": str(fetchsize)}
    if split_column is None or lo is None or hi is None or lo == hi:
        return opts
    opts.update(
        partitionColumn=quote(split_column),
        lowerBound=str(lo),
        upperBound=str(hi + 1),
        numPartitions=str(max(1, min(num_partitions, hi - lo + 1))),
    )
    return opts


def snapshot_read_options(relation: str, fetchsize: int = config.CHUNK_ROWS) -> dict[str, str]:
    """One connection under REPEATABLE READ: the whole table as of one snapshot."""
    return {"dbtable": relation, "fetchsize": str(fetchsize), "sessionInitStatement": SNAPSHOT_STATEMENT}


class JdbcSource:
    """A database reached over JDBC (PostgreSQL dialect by default).

    Range reads hand Spark the split column and bounds, so each of up to
    ``num_partitions`` tasks reads one key range over its own connection. A
    snapshot read uses a single connection under REPEATABLE READ, so it sees one
    consistent state of the table. Identifiers are quoted for the dialect.

    A plan that reads its input twice (a global sort samples it first) would
    open a second connection and could see another state, so such plans
    materialize a JDBC read once (``reads_once``).
    """

    reads_once = True

    def __init__(self, spark: SparkSession, url: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, name: str | None = None):
        self.spark, self.url, self.name = spark, url, name
        self.options = {"url": url}
        if user is not None:
            self.options["user"] = user
        if password is not None:
            self.options["password"] = password
        if driver is not None:
            self.options["driver"] = driver

    def _reader(self, **extra):
        r = self.spark.read.format("jdbc").options(**self.options)
        return r.options(**{k: str(v) for k, v in extra.items()})

    def relation(self, schema: str, table: str) -> str:
        return f"{quote(schema)}.{quote(table)}"

    def query(self, sql: str, fetchsize: int = config.DEFAULT_FETCH_SIZE) -> DataFrame:
        return self._reader(query=sql, fetchsize=fetchsize).load()

    def tables(self) -> DataFrame:
        return self.query("SELECT table_catalog, table_schema, table_name, table_type FROM information_schema.tables")

    def columns(self) -> DataFrame:
        return self.query(
            "SELECT table_catalog, table_schema, table_name, ordinal_position, column_name, data_type, "
            "character_maximum_length, numeric_precision, numeric_scale, is_nullable FROM information_schema.columns"
        )

    def bounds(self, schema: str, table: str, column: str) -> tuple[int | None, int | None]:
        row = self.query(
            f"SELECT MIN({quote(column)}) AS lo, MAX({quote(column)}) AS hi FROM {self.relation(schema, table)}"
        ).first()
        return (None, None) if row is None or row[0] is None else (int(row[0]), int(row[1]))

    def table_scan(self, schema: str, table: str, fetchsize: int = config.DEFAULT_FETCH_SIZE) -> DataFrame:
        return self._reader(dbtable=self.relation(schema, table), fetchsize=fetchsize).load()

    def read_table(self, schema: str, table: str, split_column: str | None = None,
                   num_partitions: int = config.DEFAULT_NUM_PARTITIONS,
                   fetchsize: int = config.DEFAULT_FETCH_SIZE) -> DataFrame:
        """Range reads on the split column when its bounds exist and differ, else one whole read.

        When the bounds query or the range read fails, a new reader without
        partition options reads the table whole.
        """
        relation = self.relation(schema, table)
        if split_column is not None:
            try:
                lo, hi = self.bounds(schema, table, split_column)
                return self._reader(**range_read_options(relation, split_column, lo, hi, num_partitions, fetchsize)).load()
            except Exception:
                return self.table_scan(schema, table, fetchsize)
        return self.table_scan(schema, table, fetchsize)

    def snapshot_table(self, schema: str, table: str, fetchsize: int = config.CHUNK_ROWS) -> DataFrame:
        return self._reader(**snapshot_read_options(self.relation(schema, table), fetchsize)).load()


class SparkCatalogSource:
    """Namespaces of a Spark catalog used as a source database.

    Tables are read by the catalog's own scans, which are already parallel over
    file splits, so no range options are needed; a file table is at rest, so a
    single read is a consistent snapshot and may be read again.
    """

    reads_once = False

    def __init__(self, spark: SparkSession, schemas: list[str], catalog: str = "spark_catalog", name: str | None = None):
        self.spark, self.schemas, self.catalog = spark, list(schemas), catalog
        self.name = name or catalog

    def relation(self, schema: str, table: str) -> str:
        return f"{quote(self.catalog, '`')}.{quote(schema, '`')}.{quote(table, '`')}"

    def query(self, sql: str, fetchsize: int | None = None) -> DataFrame:
        return self.spark.sql(sql)

    def tables(self) -> DataFrame:
        rows = []
        for s in self.schemas:
            for t in self.spark.catalog.listTables(s):
                if t.isTemporary:
                    continue
                kind = "VIEW" if (t.tableType or "").upper() == "VIEW" else "BASE TABLE"
                rows.append((self.name, s, t.name, kind))
        return self.spark.createDataFrame(rows, "table_catalog string, table_schema string, table_name string, table_type string")

    def bounds(self, schema: str, table: str, column: str) -> tuple[int | None, int | None]:
        row = self.spark.table(self.relation(schema, table)).agg(F.min(column), F.max(column)).first()
        return (None, None) if row[0] is None else (int(row[0]), int(row[1]))

    def table_scan(self, schema: str, table: str, fetchsize: int | None = None) -> DataFrame:
        return self.spark.table(self.relation(schema, table))

    def read_table(self, schema: str, table: str, split_column: str | None = None,
                   num_partitions: int | None = None, fetchsize: int | None = None) -> DataFrame:
        return self.table_scan(schema, table)

    def snapshot_table(self, schema: str, table: str, fetchsize: int | None = None) -> DataFrame:
        return self.table_scan(schema, table)


def snapshot_rows(source, schema: str, table: str) -> DataFrame:
    """The table's snapshot read, materialized once when rereading the source is unsafe."""
    rows = source.snapshot_table(schema, table)
    if getattr(source, "reads_once", False):
        from sluice.workspace import ensure_checkpoint_dir

        ensure_checkpoint_dir(source.spark)
        rows = rows.checkpoint(eager=True)
    return rows


#: Marks the external tables that :func:`attach_parquet_tables` registered.
ATTACHED_PROPERTY = "sluice.attached"


def attach_parquet_tables(spark: SparkSession, tables_dir: str, layout: dict[str, list[str]],
                          database_root: str | None = None) -> SparkCatalogSource:
    """Register ``<tables_dir>/<table>.parquet`` files as catalog tables ``<schema>.<table>``.

    The tables are external: their files stay where they are. A table that this
    function registered at another location is re-pointed; any other table of the
    same name is left alone and raises ``ValueError``. New databases are rooted at
    ``database_root`` (by default under the session's shared folder), never at
    the working directory.
    """
    if database_root is None:
        from sluice.workspace import shared_dir

        database_root = f"{shared_dir(spark)}/sluice/source-databases"
    for schema, tables in layout.items():
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote(schema, '`')} LOCATION '{database_root.rstrip('/')}/{schema}.db'"
        )
        for t in tables:
            ident = f"{quote(schema, '`')}.{quote(t, '`')}"
            loc = f"{tables_dir.rstrip('/')}/{t}.parquet"
            if spark.catalog.tableExists(f"{schema}.{t}"):
                current = [r for r in spark.sql(f"DESCRIBE TABLE EXTENDED {ident}").collect() if r[0] == "Location"]
                if current and current[0][1].rstrip("/").endswith(loc.rstrip("/")):
                    continue
                properties = {r[0] for r in spark.sql(f"SHOW TBLPROPERTIES {ident}").collect()}
                external = any(r[0] == "Type" and r[1] == "EXTERNAL" for r in spark.sql(f"DESCRIBE TABLE EXTENDED {ident}").collect())
                if ATTACHED_PROPERTY not in properties or not external:
                    raise ValueError(f"{schema}.{t} exists and was not attached by this function")
                spark.sql(f"DROP TABLE {ident}")
            spark.sql(f"CREATE TABLE {ident} USING parquet LOCATION '{loc}' TBLPROPERTIES ('{ATTACHED_PROPERTY}' = 'true')")
    return SparkCatalogSource(spark, list(layout))

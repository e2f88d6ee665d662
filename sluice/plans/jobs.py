"""Replication jobs over a folder of source tables.

Each ``run_*`` function takes a session and the folder holding the source
tables (``<name>.parquet``) and returns the job's report as a DataFrame. The
six replicated tables are attached as the source database (``employees.*`` and
``public.stock_quote``); stages, targets and checkpoints go to a new folder
under the session's shared checkpoint folder, and targets to databases with a
per-run prefix, so runs never collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice import config, domain
from sluice.functions.json import array_length, canonical_json, field, is_valid_json, parse_json_text
from sluice.operators.conform import ConstraintViolation, cast_to_target_types, column_plan
from sluice.operators.load import Warehouse, append_load, create_table, load_checked
from sluice.operators.profile import catalog_rows_for, data_catalog, data_frames
from sluice.operators.row_keys import row_key
from sluice.operators.sinks import order_by_first_column, write_run_snapshot
from sluice.plans import replicate as rp
from sluice.plans.parallel import for_each_table
from sluice.sources.databases import SparkCatalogSource, attach_parquet_tables
from sluice.sources.stage import table_prefix
from sluice.workspace import new_tag, new_workspace, read_table

SOURCE_LAYOUT = {"employees": list(domain.HR_TABLES), "public": list(domain.MARKET_TABLES)}
HR_LAYOUT = {"employees": list(domain.HR_TABLES)}


def attach_source(spark: SparkSession, tables_dir: str, layout=None) -> SparkCatalogSource:
    """The source database: the replicated tables attached under their schemas."""
    return attach_parquet_tables(spark, tables_dir, layout or SOURCE_LAYOUT)


def new_warehouse(spark: SparkSession, workspace: str) -> Warehouse:
    return Warehouse(spark, prefix=f"w{new_tag()}_", location=f"{workspace}/warehouse")


# --- source reads -------------------------------------------------------------------------

HIRED_SINCE_2020_SQL = (
    "SELECT emp_no, hire_date, gender FROM employees.employee WHERE hire_date >= DATE '2020-01-01'"
)


def run_jdbc_query_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A caller's SQL run at the source: employees hired since 2020."""
    return attach_source(spark, tables_dir, HR_LAYOUT).query(HIRED_SINCE_2020_SQL)


def run_jdbc_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole quote table over one read with a fixed fetch size."""
    src = attach_source(spark, tables_dir, {"public": ["stock_quote"]})
    return src.table_scan("public", "stock_quote", fetchsize=config.DEFAULT_FETCH_SIZE)


def run_jdbc_partitioned_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """salary and department read whole, in split-column ranges where a split column exists."""
    src = attach_source(spark, tables_dir, {"employees": ["salary", "department"]})
    cols = catalog_rows_for(read_table(spark, tables_dir, "src_columns"), {t: domain.source_of(t) for t in ("salary", "department")})
    out = []
    for table in ("salary", "department"):
        tcols = cols.where(F.col("table_name") == table)
        plan = column_plan(tcols)
        types = {r[0]: r[1] for r in tcols.select("column_name", "data_type").collect()}
        split = rp.split_column_from_catalog(plan, types)
        out.append(src.read_table("employees", table, split, config.DEFAULT_NUM_PARTITIONS, config.DEFAULT_FETCH_SIZE)
                   .withColumn("table_name", F.lit(table)))
    both = out[0].unionByName(out[1], allowMissingColumns=True)
    return both.select("table_name", "emp_no", "amount", "from_date", "to_date", "dept_no", "dept_name")


def run_order_by_first_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return order_by_first_column(read_table(spark, tables_dir, "stock_quote"))


# --- staging ----------------------------------------------------------------------------------


def run_snapshot_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """employee staged from one snapshot as a sorted run, read back with file positions."""
    ws = new_workspace(spark, "snapshot-extract")
    src = attach_source(spark, tables_dir, {"employees": ["employee"]})
    staged = rp.snapshot_extract(src, f"{ws}/stage", "employees", "employee")
    return rp.read_staged_run(spark, staged.path)


def run_stage_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = new_workspace(spark, "stage-tables")
    return rp.stage_tables(attach_source(spark, tables_dir), f"{ws}/stage")


def run_write_run_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """employee written as two runs; a repeat of the second run is refused."""
    ws = new_workspace(spark, "run-snapshot")
    root = f"{ws}/stage"
    employee = read_table(spark, tables_dir, "employee")
    write_run_snapshot(employee, root, "employees", "employee", "run_20260105_010000")
    write_run_snapshot(employee, root, "employees", "employee", "run_20260106_010000")
    try:
        write_run_snapshot(employee, root, "employees", "employee", "run_20260106_010000")
        raise AssertionError("an existing run folder was overwritten")
    except FileExistsError:
        pass
    prefix = table_prefix(root, "employees", "employee")
    from sluice.sources.stage import staged_parquet_scan

    return staged_parquet_scan(spark, prefix).groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))


def run_export_dated_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table exported for 2026-01-05 and 2026-01-06, then 2026-01-05 again."""
    ws = new_workspace(spark, "dated-export")
    root = f"{ws}/export"
    src = attach_source(spark, tables_dir)
    done = []
    for ds in ("2026-01-05", "2026-01-06", "2026-01-05"):
        done = rp.export_dated_snapshots(src, root, ds)
    return rp.read_dated_exports(spark, root, done)


# --- replication ------------------------------------------------------------------------------


def run_replicate_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = new_workspace(spark, "replicate-staged")
    return rp.replicate_staged(attach_source(spark, tables_dir), f"{ws}/stage", new_warehouse(spark, ws))


def _hr_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = read_table(spark, tables_dir, "src_columns")
    return cols.where((F.col("table_catalog") == "hr_prod") & (F.col("table_schema") == "employees"))


def run_replicate_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = new_workspace(spark, "replicate-direct")
    src = attach_source(spark, tables_dir, HR_LAYOUT)
    return rp.replicate_direct(src, _hr_columns(spark, tables_dir), new_warehouse(spark, ws), "employees")


def run_replicate_rowwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    ws = new_workspace(spark, "replicate-rowwise")
    src = attach_source(spark, tables_dir, HR_LAYOUT)
    return rp.replicate_rowwise(src, _hr_columns(spark, tables_dir), new_warehouse(spark, ws), "employees")


def run_find_row_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The columns that identify the rows of every replicated table."""
    found = for_each_table(lambda t: (t, row_key(read_table(spark, tables_dir, t))), list(domain.DATA_TABLES))
    return spark.createDataFrame(found, "table_name string, key_columns array<string>")


def run_load_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each table copied once into an empty target, rows counted by the write itself."""
    ws = new_workspace(spark, "row-counts")
    wh = new_warehouse(spark, ws)
    src = attach_source(spark, tables_dir)

    def copy(pair):
        schema, table = pair
        data = src.table_scan(schema, table)
        create_table(wh, schema, table, data.schema)
        return (table, append_load(wh, schema, table, data))

    return spark.createDataFrame(for_each_table(copy, rp.discover(src)), "table_name string, rows bigint")


def run_jdbc_batch_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """department_employee inserted by position into a new target in batches sized by its column count."""
    from sluice.operators.load import batch_insert

    ws = new_workspace(spark, "batch-insert")
    wh = new_warehouse(spark, ws)
    batch_insert(wh, "employees", "department_employee", read_table(spark, tables_dir, "department_employee"))
    return wh.read("employees", "department_employee")


def run_orders_status_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """orders staged and loaded into a target, then rows and total price per order status on both sides."""
    from sluice.operators.reconcile import reconcile_group_totals

    ws = new_workspace(spark, "orders-reconcile")
    wh = new_warehouse(spark, ws)
    source = attach_source(spark, tables_dir, {"sales": ["orders"]})
    rp.replicate_staged(source, f"{ws}/stage", wh)
    target = wh.read("sales", "orders")
    return reconcile_group_totals(source.table_scan("sales", "orders"), target, "o_orderstatus", "o_totalprice")


# --- conform --------------------------------------------------------------------------------


def run_cast_to_target_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """employee cast by its catalog types in one projection; profile becomes a VARIANT."""
    employee = read_table(spark, tables_dir, "employee")
    plan = column_plan(data_catalog(spark, tables_dir).where(F.col("table_name") == "employee"))
    typed = cast_to_target_types(employee, plan)
    rest = [c for c in typed.columns if c != "profile"]
    return typed.select(
        *rest,
        "profile",
        field(F.col("profile"), "$.badge", "bigint").alias("profile_badge"),
        canonical_json(F.col("profile")).alias("profile_json"),
    )


def run_enforce_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six tables loaded into targets that refuse violations; NOT NULL and length violations per catalog column."""
    frames = data_frames(spark, tables_dir)
    catalog = data_catalog(spark, tables_dir)
    wh = new_warehouse(spark, new_workspace(spark, "constraints"))

    def load(table: str) -> list[tuple]:
        rows, schema = frames[table], domain.source_of(table)[1]
        plan = column_plan(catalog.where(F.col("table_name") == table))
        create_table(wh, schema, table, rows.schema)
        try:
            counts = load_checked(wh, schema, table, rows, plan)
        except ConstraintViolation as refused:
            counts = refused.counts
        return [(table, column, nulls, longs, nulls + longs == 0) for column, (nulls, longs) in counts.items()]

    found = [row for rows in for_each_table(load, list(frames)) for row in rows]
    return spark.createDataFrame(
        found, "table_name string, column_name string, null_violations bigint, length_violations bigint, ok boolean"
    )


def quote_payload_fields(quotes: DataFrame, strict: bool = False) -> DataFrame:
    """payload parsed as a VARIANT and a few of its fields exposed."""
    v = parse_json_text(F.col("payload"), strict)
    parsed = quotes.select("quote_id", F.col("payload"), v.alias("_v"))
    return parsed.select(
        "quote_id",
        (F.col("payload").isNotNull() & F.col("_v").isNotNull()).alias("valid"),
        field(F.col("_v"), "$.cond", "string").alias("cond"),
        field(F.col("_v"), "$.seq", "bigint").alias("seq"),
        field(F.col("_v"), "$.src.feed", "string").alias("feed"),
        array_length(F.col("_v"), "$.tags").alias("n_tags"),
    )


def run_json_to_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quote_payload_fields(read_table(spark, tables_dir, "stock_quote"))


def split_bad_json(df: DataFrame, key: str, column: str, table: str) -> tuple[DataFrame, DataFrame]:
    """(rows with the column parsed, quarantined rows whose text is not one JSON document)."""
    bad = df.where(F.col(column).isNotNull() & ~is_valid_json(F.col(column))).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(key).cast("bigint").alias("row_key"), F.col(column).alias("value"),
    )
    good = df.where(F.col(column).isNull() | is_valid_json(F.col(column))).withColumn(column, parse_json_text(F.col(column)))
    return good, bad


def run_bad_json_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid JSON quarantined to a side table; the remaining rows load with the column parsed."""
    ws = new_workspace(spark, "bad-json")
    side = f"{ws}/quarantine"
    for table, key, column in (("employee", "emp_no", "profile"), ("stock_quote", "quote_id", "payload")):
        good, bad = split_bad_json(read_table(spark, tables_dir, table), key, column, table)
        bad.write.mode("append").parquet(side)
        good.write.mode("errorifexists").parquet(f"{ws}/loaded/{table}")
    return spark.read.parquet(side)


# --- reference SQL (DuckDB) -------------------------------------------------------------------

JDBC_QUERY_SCAN_SQL = "SELECT emp_no, hire_date, gender FROM employee WHERE hire_date >= DATE '2020-01-01'"

JDBC_TABLE_SCAN_SQL = "SELECT * FROM stock_quote"

JDBC_BATCH_INSERT_SQL = "SELECT * FROM department_employee"

JDBC_PARTITIONED_SCAN_SQL = """
SELECT 'salary' AS table_name, emp_no, amount, from_date, to_date, CAST(NULL AS VARCHAR) AS dept_no, CAST(NULL AS VARCHAR) AS dept_name FROM salary
UNION ALL
SELECT 'department', NULL, NULL, NULL, NULL, dept_no, dept_name FROM department
"""

ORDER_BY_FIRST_COLUMN_SQL = "SELECT * FROM stock_quote ORDER BY quote_id NULLS LAST"

WRITE_RUN_SNAPSHOT_SQL = """
SELECT 'run_20260105_010000' AS run_id, CAST(count(*) AS BIGINT) AS rows FROM employee
UNION ALL
SELECT 'run_20260106_010000', CAST(count(*) AS BIGINT) FROM employee
"""

EXPORT_DATED_SNAPSHOTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, DATE '{ds}' AS ds, CAST(count(*) AS BIGINT) AS rows FROM {t}"
    for t in domain.DATA_TABLES
    for ds in ("2026-01-05", "2026-01-06")
)

LOAD_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {t}" for t in domain.DATA_TABLES
)


def _catalog_value(catalog: str, schema: str, table: str, column: str, what: str) -> str:
    return (
        f"(SELECT {what} FROM src_columns WHERE table_catalog = '{catalog}' AND table_schema = '{schema}' "
        f"AND table_name = '{table}' AND column_name = '{column}')"
    )


def declared_value_sql(table: str, column: str, what: str) -> str:
    """What the source catalog declares for a replicated table's column, as SQL."""
    return _catalog_value(*domain.source_of(table), table, column, what)


def _violation_terms(table: str) -> list[tuple[str, str, str]]:
    """(column, NULL-violation SQL, length-violation SQL) per column of a replicated table."""
    catalog, schema = domain.source_of(table)
    out = []
    for c, ty in domain.TABLE_COLUMNS[table]:
        nullable = f"coalesce(upper({_catalog_value(catalog, schema, table, c, 'is_nullable')}) = 'YES', false)"
        nulls = f"CASE WHEN {nullable} THEN 0 ELSE count(*) FILTER (WHERE \"{c}\" IS NULL) END"
        limit = _catalog_value(catalog, schema, table, c, "character_maximum_length")
        longs = f"count(*) FILTER (WHERE length(\"{c}\") > {limit})" if ty == "string" else "0"
        out.append((c, nulls, longs))
    return out


ENFORCE_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({n} AS BIGINT) AS null_violations, "
    f"CAST({lng} AS BIGINT) AS length_violations, ({n}) + ({lng}) = 0 AS ok FROM {t}"
    for t in domain.DATA_TABLES
    for c, n, lng in _violation_terms(t)
)

_SPLIT_SQL = """(SELECT arg_min(column_name, (CASE WHEN column_name = 'id' OR suffix(column_name, '_id') THEN 0 ELSE 1 END, ordinal_position))
  FROM src_columns WHERE table_catalog = 'hr_prod' AND table_schema = 'employees' AND table_name = '{t}'
  AND data_type IN ('smallint', 'integer', 'bigint'))"""

REPLICATE_DIRECT_SQL = "\nUNION ALL\n".join(
    f"""SELECT table_name, target_table, CASE WHEN v > 0 THEN 'rejected' ELSE 'loaded' END AS status,
  CAST(CASE WHEN v > 0 THEN 0 ELSE n END AS BIGINT) AS rows_written, CAST(v AS BIGINT) AS violations, split_column
FROM (SELECT '{t}' AS table_name, 'employees.{t}' AS target_table, count(*) AS n,
  {' + '.join(f'({a}) + ({b})' for _, a, b in _violation_terms(t))} AS v,
  CAST({_SPLIT_SQL.format(t=t)} AS VARCHAR) AS split_column FROM {t})"""
    for t in domain.HR_TABLES
)

REPLICATE_ROWWISE_SQL = "\nUNION ALL\n".join(
    f"""SELECT table_name, n_columns, batch_size, CASE WHEN v > 0 THEN 'failed' ELSE 'copied' END AS status,
  CAST(CASE WHEN v > 0 THEN NULL ELSE n END AS BIGINT) AS rows_inserted,
  CAST(CASE WHEN v > 0 THEN NULL ELSE ceil(n / batch_size) END AS BIGINT) AS batches
FROM (SELECT '{t}' AS table_name, CAST({len(domain.TABLE_COLUMNS[t])} AS INTEGER) AS n_columns,
  CAST(least(10000, 15000 // {len(domain.TABLE_COLUMNS[t])}) AS INTEGER) AS batch_size, count(*) AS n,
  {' + '.join(f'({a}) + ({b})' for _, a, b in _violation_terms(t))} AS v FROM {t})"""
    for t in domain.HR_TABLES
)

JSON_TO_VARIANT_SQL = """
SELECT quote_id,
  coalesce(payload IS NOT NULL AND json_valid(payload), false) AS valid,
  CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.cond') END AS cond,
  CASE WHEN json_valid(payload) THEN TRY_CAST(json_extract(payload, '$.seq') AS BIGINT) END AS seq,
  CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.src.feed') END AS feed,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.tags') = 'ARRAY'
       THEN CAST(json_array_length(payload, '$.tags') AS INTEGER) END AS n_tags
FROM stock_quote
"""

BAD_JSON_ROWS_SQL = """
SELECT 'employee' AS table_name, 'profile' AS column_name, emp_no AS row_key, profile AS value
FROM employee WHERE profile IS NOT NULL AND NOT coalesce(json_valid(profile), false)
UNION ALL
SELECT 'stock_quote', 'payload', quote_id, payload
FROM stock_quote WHERE payload IS NOT NULL AND NOT coalesce(json_valid(payload), false)
"""

ORDERS_STATUS_RECONCILIATION_SQL = """
SELECT o_orderstatus, CAST(count(*) AS BIGINT) AS source_rows, CAST(count(*) AS BIGINT) AS target_rows,
       sum(CAST(o_totalprice AS DECIMAL(18,2))) AS source_total, sum(CAST(o_totalprice AS DECIMAL(18,2))) AS target_total,
       true AS matched
FROM orders GROUP BY o_orderstatus
"""

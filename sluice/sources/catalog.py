"""Discovery over a source database's catalog.

The catalog comes as two DataFrames shaped like ``information_schema``:
tables (``table_catalog, table_schema, table_name, table_type``) and columns
(``table_catalog, table_schema, table_name, ordinal_position, column_name,
data_type, character_maximum_length, numeric_precision, numeric_scale,
is_nullable``). Names are compared exactly as stored: case, blanks, ``%`` and
non-ASCII letters are kept. Relations are matched on (catalog, schema, table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice import config
from sluice.functions.ranking import row_number_within
from sluice.workspace import read_table

RELATION_KEY = ["table_catalog", "table_schema", "table_name"]
INTEGER_TYPES = ("smallint", "integer", "bigint")


def base_tables(tables: DataFrame, catalog: str | None = None, include_system: bool = False) -> DataFrame:
    """Distinct base tables, optionally of one catalog and outside system schemas."""
    cond = F.col("table_type") == F.lit("BASE TABLE")
    if catalog is not None:
        cond = cond & (F.col("table_catalog") == F.lit(catalog))
    if not include_system:
        cond = cond & ~F.col("table_schema").isin(*config.SYSTEM_SCHEMAS)
    return tables.where(cond).select(*RELATION_KEY).distinct()


def catalog_tables(tables: DataFrame, catalog: str) -> DataFrame:
    """(schema, table) of every base table of ``catalog`` outside its system schemas."""
    return base_tables(tables, catalog).select("table_schema", "table_name").distinct()


def catalog_schema_tables(tables: DataFrame, catalog: str) -> DataFrame:
    """Base tables of every schema of ``catalog``, numbered by name in binary order."""
    pairs = base_tables(tables, catalog, include_system=True).select("table_schema", "table_name").distinct()
    return row_number_within(pairs, ["table_schema"], ["table_name"], "position")


def catalog_columns(tables: DataFrame, columns: DataFrame, catalog: str) -> DataFrame:
    """Columns of the catalog's base tables in ordinal order, numbered without gaps."""
    bases = base_tables(tables, catalog)
    cols = columns.join(bases, RELATION_KEY, "left_semi")
    position = F.row_number().over(Window.partitionBy(*RELATION_KEY).orderBy("ordinal_position"))
    ranked = cols.withColumn("column_no", position)
    return ranked.select(
        "table_schema",
        "table_name",
        "column_no",
        "ordinal_position",
        "column_name",
        "data_type",
        "character_maximum_length",
        "numeric_precision",
        "numeric_scale",
        "is_nullable",
    )


def clean_name_list(names) -> list[str]:
    """Trim entries and drop those that become empty."""
    return [n.strip() for n in (names or []) if n is not None and n.strip()]


def select_tables(found: DataFrame, include=None, exclude=None, name_col: str = "table_name") -> DataFrame:
    """Keep tables named in ``include`` (all when empty) and not in ``exclude``; exclusion wins."""
    inc, exc = clean_name_list(include), clean_name_list(exclude)
    out = found
    if inc:
        out = out.where(F.col(name_col).isin(*inc))
    if exc:
        out = out.where(~F.col(name_col).isin(*exc))
    return out


def select_table_pairs(found: DataFrame, include=None, exclude=None) -> DataFrame:
    """Like :func:`select_tables` with (schema, table) pairs as list entries."""
    def clean(pairs):
        return [(s.strip(), t.strip()) for s, t in (pairs or []) if s and t and s.strip() and t.strip()]

    def matches(pairs):
        cond = F.lit(False)
        for s, t in pairs:
            cond = cond | ((F.col("table_schema") == F.lit(s)) & (F.col("table_name") == F.lit(t)))
        return cond

    inc, exc = clean(include), clean(exclude)
    out = found
    if inc:
        out = out.where(matches(inc))
    if exc:
        out = out.where(~matches(exc))
    return out


def pick_split_columns(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Per base table, the integer column to split range reads on, or NULL.

    An integer column named ``id`` or ending in ``_id`` wins, the lowest ordinal
    first; otherwise the lowest-ordinal integer column. Computed as one grouped
    ``min`` over (rank, ordinal), so it needs no per-table window.
    """
    bases = base_tables(tables)
    ints = columns.where(F.col("data_type").isin(*INTEGER_TYPES)).join(bases, RELATION_KEY, "left_semi")
    named = (F.col("column_name") == F.lit("id")) | F.col("column_name").endswith("_id")
    rank = F.struct(F.when(named, 0).otherwise(1).alias("r"), F.col("ordinal_position").alias("o"), F.col("column_name").alias("c"))
    picks = ints.groupBy(*RELATION_KEY).agg(F.min(rank).alias("_pick"))
    return bases.join(picks, RELATION_KEY, "left").select(*RELATION_KEY, F.col("_pick.c").alias("split_column"))


def catalog_orphans(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Relations the two catalogs disagree on: columns without a listed relation, base tables without columns."""
    listed = tables.select(*RELATION_KEY).distinct()
    no_table = (
        columns.distinct()
        .join(listed, RELATION_KEY, "left_anti")
        .groupBy(*RELATION_KEY)
        .agg(F.count(F.lit(1)).alias("n_columns"))
        .withColumn("kind", F.lit("no_table"))
    )
    no_columns = (
        base_tables(tables, include_system=True)
        .join(columns.select(*RELATION_KEY).distinct(), RELATION_KEY, "left_anti")
        .withColumn("kind", F.lit("no_columns"))
        .withColumn("n_columns", F.lit(0).cast("bigint"))
    )
    cols = [*RELATION_KEY, "kind", "n_columns"]
    return no_table.select(*cols).unionByName(no_columns.select(*cols))


def schema_inventory(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Per (catalog, schema): base tables, views, other relations and base-table columns."""
    rel = tables.select(*RELATION_KEY, "table_type").distinct()
    counts = rel.groupBy("table_catalog", "table_schema").agg(
        F.count_distinct(F.when(F.col("table_type") == "BASE TABLE", F.col("table_name"))).alias("base_tables"),
        F.count_distinct(F.when(F.col("table_type") == "VIEW", F.col("table_name"))).alias("views"),
        F.count_distinct(F.when(~F.col("table_type").isin("BASE TABLE", "VIEW"), F.col("table_name"))).alias(
            "other_relations"
        ),
    )
    bases = base_tables(tables, include_system=True)
    ncols = (
        columns.join(bases, RELATION_KEY, "left_semi")
        .groupBy("table_catalog", "table_schema")
        .agg(F.count(F.lit(1)).alias("columns"))
    )
    return counts.join(ncols, ["table_catalog", "table_schema"], "left").select(
        "table_catalog",
        "table_schema",
        "base_tables",
        "views",
        "other_relations",
        F.coalesce(F.col("columns"), F.lit(0)).cast("bigint").alias("columns"),
    )


# --- jobs over the catalog tables ----------------------------------------------------------

HR_CATALOG = "hr_prod"

# Include and exclude lists of the table selection report; blanks and empty entries are deliberate.
SELECT_INCLUDE = [" order", "invoice ", "", "   ", "user", "daily report", "account"]
SELECT_EXCLUDE = ["account ", "ORDER", ""]


def name_conflicts(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Base tables and columns whose names differ only in case, which a target that ignores case would mix up.

    One row per group of clashing names: ``table_catalog``, ``kind`` (``table`` or
    ``column``) and the full ``names``, each once. Tables clash within a catalog, columns
    within their table.
    """
    bases = base_tables(tables)
    table = F.concat_ws(".", "table_schema", "table_name")

    def clashes(found: DataFrame, kind: str, within: list[str], name) -> DataFrame:
        groups = found.groupBy(*within, F.lower(name)).agg(F.sort_array(F.collect_set(name)).alias("names"))
        return groups.where(F.size("names") > 1).select("table_catalog", F.lit(kind).alias("kind"), "names")

    of_bases = columns.join(bases, RELATION_KEY, "left_semi")
    return clashes(bases, "table", ["table_catalog"], table).unionByName(
        clashes(of_bases, "column", RELATION_KEY, F.concat_ws(".", table, "column_name"))
    )


def _catalog(spark: SparkSession, tables_dir: str):
    return read_table(spark, tables_dir, "src_tables"), read_table(spark, tables_dir, "src_columns")


def run_catalog_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_tables(read_table(spark, tables_dir, "src_tables"), HR_CATALOG)


def run_catalog_schema_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_schema_tables(read_table(spark, tables_dir, "src_tables"), HR_CATALOG)


def run_catalog_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_columns(*_catalog(spark, tables_dir), HR_CATALOG)


def run_select_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    found = catalog_tables(read_table(spark, tables_dir, "src_tables"), HR_CATALOG)
    return select_tables(found, SELECT_INCLUDE, SELECT_EXCLUDE)


def run_pick_split_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pick_split_columns(*_catalog(spark, tables_dir))


def run_catalog_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_orphans(*_catalog(spark, tables_dir))


def run_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_conflicts(*_catalog(spark, tables_dir))


def run_schema_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return schema_inventory(*_catalog(spark, tables_dir))


# --- reference SQL (DuckDB) ----------------------------------------------------------------

BASE_TABLES_SQL = """
  bases AS (
    SELECT DISTINCT table_catalog, table_schema, table_name FROM src_tables
    WHERE table_type = 'BASE TABLE' AND table_schema NOT IN ('information_schema', 'pg_catalog')
  )"""

CATALOG_TABLES_SQL = f"""
WITH {BASE_TABLES_SQL}
SELECT DISTINCT table_schema, table_name FROM bases WHERE table_catalog = 'hr_prod'
"""

CATALOG_SCHEMA_TABLES_SQL = """
WITH t AS (
  SELECT DISTINCT table_schema, table_name FROM src_tables
  WHERE table_catalog = 'hr_prod' AND table_type = 'BASE TABLE'
)
SELECT table_schema, table_name,
       CAST(row_number() OVER (PARTITION BY table_schema ORDER BY encode(table_name)) AS INTEGER) AS position
FROM t
"""

CATALOG_COLUMNS_SQL = f"""
WITH {BASE_TABLES_SQL}
SELECT c.table_schema, c.table_name,
       CAST(row_number() OVER (PARTITION BY c.table_catalog, c.table_schema, c.table_name ORDER BY c.ordinal_position) AS INTEGER) AS column_no,
       c.ordinal_position, c.column_name, c.data_type, c.character_maximum_length,
       c.numeric_precision, c.numeric_scale, c.is_nullable
FROM src_columns c JOIN bases b USING (table_catalog, table_schema, table_name)
WHERE c.table_catalog = 'hr_prod'
"""

SELECT_TABLES_SQL = f"""
WITH {BASE_TABLES_SQL}
SELECT DISTINCT table_schema, table_name FROM bases
WHERE table_catalog = 'hr_prod'
  AND table_name IN ('order', 'invoice', 'user', 'daily report', 'account')
  AND table_name NOT IN ('account', 'ORDER')
"""

PICK_SPLIT_COLUMNS_SQL = f"""
WITH {BASE_TABLES_SQL},
ints AS (
  SELECT c.*, CASE WHEN column_name = 'id' OR suffix(column_name, '_id') THEN 0 ELSE 1 END AS r
  FROM src_columns c JOIN bases b USING (table_catalog, table_schema, table_name)
  WHERE data_type IN ('smallint', 'integer', 'bigint')
),
picks AS (
  SELECT table_catalog, table_schema, table_name, arg_min(column_name, (r, ordinal_position)) AS split_column
  FROM ints GROUP BY 1, 2, 3
)
SELECT b.table_catalog, b.table_schema, b.table_name, p.split_column
FROM bases b LEFT JOIN picks p USING (table_catalog, table_schema, table_name)
"""

CATALOG_ORPHANS_SQL = """
WITH listed AS (SELECT DISTINCT table_catalog, table_schema, table_name FROM src_tables),
cols AS (SELECT DISTINCT * FROM src_columns)
SELECT table_catalog, table_schema, table_name, 'no_table' AS kind, CAST(count(*) AS BIGINT) AS n_columns
FROM cols c WHERE NOT EXISTS (
  SELECT 1 FROM listed l WHERE l.table_catalog = c.table_catalog AND l.table_schema = c.table_schema AND l.table_name = c.table_name)
GROUP BY 1, 2, 3
UNION ALL
SELECT DISTINCT table_catalog, table_schema, table_name, 'no_columns', CAST(0 AS BIGINT)
FROM src_tables t WHERE table_type = 'BASE TABLE' AND NOT EXISTS (
  SELECT 1 FROM src_columns c WHERE c.table_catalog = t.table_catalog AND c.table_schema = t.table_schema AND c.table_name = t.table_name)
"""

SCHEMA_INVENTORY_SQL = """
WITH rel AS (SELECT DISTINCT table_catalog, table_schema, table_name, table_type FROM src_tables),
counts AS (
  SELECT table_catalog, table_schema,
         CAST(count(DISTINCT table_name) FILTER (WHERE table_type = 'BASE TABLE') AS BIGINT) AS base_tables,
         CAST(count(DISTINCT table_name) FILTER (WHERE table_type = 'VIEW') AS BIGINT) AS views,
         CAST(count(DISTINCT table_name) FILTER (WHERE table_type NOT IN ('BASE TABLE', 'VIEW')) AS BIGINT) AS other_relations
  FROM rel GROUP BY 1, 2
),
bases AS (SELECT DISTINCT table_catalog, table_schema, table_name FROM src_tables WHERE table_type = 'BASE TABLE'),
ncols AS (
  SELECT c.table_catalog, c.table_schema, count(*) AS n
  FROM src_columns c JOIN bases b USING (table_catalog, table_schema, table_name) GROUP BY 1, 2
)
SELECT c.table_catalog, c.table_schema, c.base_tables, c.views, c.other_relations,
       CAST(coalesce(n.n, 0) AS BIGINT) AS columns
FROM counts c LEFT JOIN ncols n USING (table_catalog, table_schema)
"""

NAME_CONFLICTS_SQL = f"""
WITH {BASE_TABLES_SQL},
names AS (
  SELECT table_catalog, 'table' AS kind, '' AS owner, table_schema || '.' || table_name AS name FROM bases
  UNION ALL
  SELECT table_catalog, 'column', table_schema || '.' || table_name, table_schema || '.' || table_name || '.' || column_name
  FROM src_columns JOIN bases USING (table_catalog, table_schema, table_name)
)
SELECT table_catalog, kind, list_sort(list(DISTINCT name)) AS names
FROM names GROUP BY table_catalog, kind, owner, lower(name) HAVING count(DISTINCT name) > 1
"""

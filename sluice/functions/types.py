"""Source-to-target type mapping.

Two renderings of one map: ``target_type`` gives the Spark type name a column is
loaded as, ``warehouse_type`` the type keyword of the generated warehouse DDL.
Lookup is on the lower-cased declared type and tolerates NULL; an unknown type
lands as a string.

Spark types by lower-cased source type:
smallint -> smallint; integer, int -> int; bigint -> bigint;
numeric, decimal -> decimal(p,s), decimal(38,18) without precision;
real, double precision -> double; text -> string;
character varying, varchar -> varchar(n), string without a length;
character, char -> char(n), char(1) without a length; date -> date;
timestamp without time zone -> timestamp_ntz; timestamp with time zone -> timestamp;
boolean -> boolean; json, jsonb -> variant; anything else -> string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.workspace import read_table

# Warehouse DDL keyword by lower-cased source type; varchar and char take a length.
WAREHOUSE_TYPES = {
    "integer": "INTEGER",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "smallint": "SMALLINT",
    "numeric": "NUMBER",
    "decimal": "NUMBER",
    "real": "FLOAT",
    "double precision": "FLOAT",
    "text": "VARCHAR",
    "date": "DATE",
    "timestamp without time zone": "TIMESTAMP_NTZ",
    "timestamp with time zone": "TIMESTAMP_TZ",
    "boolean": "BOOLEAN",
    "json": "VARIANT",
    "jsonb": "VARIANT",
}

# Spark type name by lower-cased source type, for types that take no parameter.
SPARK_TYPES = {
    "smallint": "smallint",
    "integer": "int",
    "int": "int",
    "bigint": "bigint",
    "real": "double",
    "double precision": "double",
    "text": "string",
    "date": "date",
    "timestamp without time zone": "timestamp_ntz",
    "timestamp with time zone": "timestamp",
    "boolean": "boolean",
    "json": "variant",
    "jsonb": "variant",
}

VARCHAR_NAMES = ("character varying", "varchar")
CHAR_NAMES = ("character", "char")
DECIMAL_NAMES = ("numeric", "decimal")


def _lookup(mapping: dict[str, str], key: Column, default: Column) -> Column:
    expr = None
    for k, v in mapping.items():
        expr = (F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v)))
    return expr.otherwise(default)


def target_type(data_type: Column, max_length: Column, precision: Column, scale: Column) -> Column:
    """Spark type name of the target column (a SQL expression, evaluated per catalog row)."""
    t = F.lower(data_type)
    n = max_length.cast("string")
    decimal = F.when(
        precision.isNull(), F.lit("decimal(38,18)")
    ).otherwise(F.concat(F.lit("decimal("), precision.cast("string"), F.lit(","), F.coalesce(scale, F.lit(0)).cast("string"), F.lit(")")))
    return (
        F.when(t.isin(*DECIMAL_NAMES), decimal)
        .when(t.isin(*VARCHAR_NAMES), F.when(max_length.isNull(), F.lit("string")).otherwise(F.concat(F.lit("varchar("), n, F.lit(")"))))
        .when(t.isin(*CHAR_NAMES), F.concat(F.lit("char("), F.coalesce(n, F.lit("1")), F.lit(")")))
        .otherwise(_lookup(SPARK_TYPES, t, F.lit("string")))
    )


def is_nullable(flag: Column) -> Column:
    """A column is nullable only when its flag, upper-cased, is YES; NULL means NOT NULL."""
    return F.coalesce(F.upper(flag) == F.lit("YES"), F.lit(False))


def warehouse_type(data_type: Column, max_length: Column) -> Column:
    t = F.lower(data_type)
    n = max_length.cast("string")
    return (
        F.when(t.isin(*VARCHAR_NAMES), F.when(max_length.isNull(), F.lit("VARCHAR")).otherwise(F.concat(F.lit("VARCHAR("), n, F.lit(")"))))
        .when(t.isin(*CHAR_NAMES), F.when(max_length.isNull(), F.lit("CHAR")).otherwise(F.concat(F.lit("CHAR("), n, F.lit(")"))))
        .otherwise(_lookup(WAREHOUSE_TYPES, t, F.lit("VARCHAR")))
    )


def map_column_types(columns: DataFrame) -> DataFrame:
    """Every catalog column with its target Spark type and nullability."""
    return columns.select(
        "table_catalog",
        "table_schema",
        "table_name",
        "ordinal_position",
        "column_name",
        target_type(
            F.col("data_type"), F.col("character_maximum_length"), F.col("numeric_precision"), F.col("numeric_scale")
        ).alias("target_type"),
        is_nullable(F.col("is_nullable")).alias("nullable"),
    )


def quote_ident(name: Column) -> Column:
    """Double-quote an identifier, doubling inner quotes."""
    return F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"'))


def target_table_ddl(tables: DataFrame, columns: DataFrame, catalog: str) -> DataFrame:
    """The warehouse statement that replaces each base table's target, columns in ordinal order.

    Each table's pieces are gathered by one grouped ``collect_list``; a table's
    column count is bounded by its database, so one DDL string per table is the
    natural unit.
    """
    from sluice.sources.catalog import RELATION_KEY, base_tables

    bases = base_tables(tables, catalog)
    piece = F.concat(
        quote_ident(F.col("column_name")),
        F.lit(" "),
        warehouse_type(F.col("data_type"), F.col("character_maximum_length")),
        F.when(is_nullable(F.col("is_nullable")), F.lit("")).otherwise(F.lit(" NOT NULL")),
    )
    cols = columns.join(bases, RELATION_KEY, "left_semi").select(
        *RELATION_KEY, F.struct(F.col("ordinal_position").alias("o"), piece.alias("p")).alias("piece")
    )
    body = F.array_join(F.transform(F.array_sort(F.collect_list("piece")), lambda x: x["p"]), ", ")
    return cols.groupBy(*RELATION_KEY).agg(body.alias("_body")).select(
        "table_schema",
        "table_name",
        F.concat(
            F.lit("CREATE OR REPLACE TABLE "),
            quote_ident(F.col("table_schema")),
            F.lit("."),
            quote_ident(F.col("table_name")),
            F.lit(" ("),
            F.col("_body"),
            F.lit(")"),
        ).alias("ddl"),
    )


def catalog_schema(columns: DataFrame) -> list[tuple[str, str, bool, int | None]]:
    """(name, Spark type, nullable, max length) of one table's columns, in ordinal order.

    Collects the table's catalog rows, which are metadata bounded by the
    database's column limit.
    """
    rows = (
        map_column_types(columns)
        .join(columns.select("ordinal_position", "character_maximum_length"), "ordinal_position")
        .orderBy("ordinal_position")
        .select("column_name", "target_type", "nullable", "character_maximum_length")
        .collect()
    )
    return [(r[0], r[1], bool(r[2]), r[3]) for r in rows]


# --- jobs ----------------------------------------------------------------------------------


def run_map_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return map_column_types(read_table(spark, tables_dir, "src_columns"))


def run_target_table_ddl(spark: SparkSession, tables_dir: str) -> DataFrame:
    return target_table_ddl(read_table(spark, tables_dir, "src_tables"), read_table(spark, tables_dir, "src_columns"), "hr_prod")


# --- reference SQL (DuckDB) ----------------------------------------------------------------

MAP_COLUMN_TYPES_SQL = """
SELECT table_catalog, table_schema, table_name, ordinal_position, column_name,
  CASE
    WHEN lower(data_type) = 'smallint' THEN 'smallint'
    WHEN lower(data_type) IN ('integer', 'int') THEN 'int'
    WHEN lower(data_type) = 'bigint' THEN 'bigint'
    WHEN lower(data_type) IN ('numeric', 'decimal') THEN
      CASE WHEN numeric_precision IS NULL THEN 'decimal(38,18)'
           ELSE 'decimal(' || numeric_precision || ',' || coalesce(numeric_scale, 0) || ')' END
    WHEN lower(data_type) IN ('real', 'double precision') THEN 'double'
    WHEN lower(data_type) = 'text' THEN 'string'
    WHEN lower(data_type) IN ('character varying', 'varchar') THEN
      CASE WHEN character_maximum_length IS NULL THEN 'string' ELSE 'varchar(' || character_maximum_length || ')' END
    WHEN lower(data_type) IN ('character', 'char') THEN 'char(' || coalesce(character_maximum_length, 1) || ')'
    WHEN lower(data_type) = 'date' THEN 'date'
    WHEN lower(data_type) = 'timestamp without time zone' THEN 'timestamp_ntz'
    WHEN lower(data_type) = 'timestamp with time zone' THEN 'timestamp'
    WHEN lower(data_type) = 'boolean' THEN 'boolean'
    WHEN lower(data_type) IN ('json', 'jsonb') THEN 'variant'
    ELSE 'string' END AS target_type,
  coalesce(upper(is_nullable) = 'YES', false) AS nullable
FROM src_columns
"""

TARGET_TABLE_DDL_SQL = """
WITH bases AS (
  SELECT DISTINCT table_catalog, table_schema, table_name FROM src_tables
  WHERE table_catalog = 'hr_prod' AND table_type = 'BASE TABLE'
    AND table_schema NOT IN ('information_schema', 'pg_catalog')
),
pieces AS (
  SELECT c.table_schema, c.table_name, c.ordinal_position,
    '"' || replace(c.column_name, '"', '""') || '" ' ||
    CASE
      WHEN lower(data_type) IN ('integer', 'int') THEN 'INTEGER'
      WHEN lower(data_type) = 'bigint' THEN 'BIGINT'
      WHEN lower(data_type) = 'smallint' THEN 'SMALLINT'
      WHEN lower(data_type) IN ('numeric', 'decimal') THEN 'NUMBER'
      WHEN lower(data_type) IN ('real', 'double precision') THEN 'FLOAT'
      WHEN lower(data_type) = 'text' THEN 'VARCHAR'
      WHEN lower(data_type) = 'date' THEN 'DATE'
      WHEN lower(data_type) = 'timestamp without time zone' THEN 'TIMESTAMP_NTZ'
      WHEN lower(data_type) = 'timestamp with time zone' THEN 'TIMESTAMP_TZ'
      WHEN lower(data_type) = 'boolean' THEN 'BOOLEAN'
      WHEN lower(data_type) IN ('json', 'jsonb') THEN 'VARIANT'
      WHEN lower(data_type) IN ('character varying', 'varchar') THEN
        CASE WHEN character_maximum_length IS NULL THEN 'VARCHAR' ELSE 'VARCHAR(' || character_maximum_length || ')' END
      WHEN lower(data_type) IN ('character', 'char') THEN
        CASE WHEN character_maximum_length IS NULL THEN 'CHAR' ELSE 'CHAR(' || character_maximum_length || ')' END
      ELSE 'VARCHAR' END ||
    CASE WHEN coalesce(upper(is_nullable) = 'YES', false) THEN '' ELSE ' NOT NULL' END AS piece
  FROM src_columns c JOIN bases b USING (table_catalog, table_schema, table_name)
)
SELECT table_schema, table_name,
       'CREATE OR REPLACE TABLE "' || replace(table_schema, '"', '""') || '"."' || replace(table_name, '"', '""') || '" ('
       || string_agg(piece, ', ' ORDER BY ordinal_position) || ')' AS ddl
FROM pieces GROUP BY table_schema, table_name
"""

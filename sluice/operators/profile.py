"""Data profiles a replication plan is sized and checked with.

Every profile is one global aggregate per table computing all columns at once,
so each table is scanned once and partial aggregates are combined map-side.
Results are long: one row per (table_name, column_name).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sluice import domain
from sluice.workspace import read_table
from sluice.functions.frames import union_all


def _profile(table: str, df: DataFrame, per_column: dict[str, list[Column]]) -> DataFrame:
    structs = [F.struct(F.lit(c).alias("column_name"), *exprs) for c, exprs in per_column.items()]
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.array(*structs).alias("_cols"))
    return agg.select(F.lit(table).alias("table_name"), "rows", F.explode("_cols").alias("_c")).select(
        "table_name", "rows", "_c.*"
    )


def catalog_rows_for(columns: DataFrame, tables: dict[str, tuple[str, str]]) -> DataFrame:
    """Catalog rows of the named tables; ``tables`` maps table name to (catalog, schema)."""
    cond = F.lit(False)
    for t, (c, s) in tables.items():
        cond = cond | ((F.col("table_catalog") == c) & (F.col("table_schema") == s) & (F.col("table_name") == t))
    return columns.where(cond)


def null_profile(frames: dict[str, DataFrame], catalog_columns: DataFrame) -> DataFrame:
    """Rows and NULLs per column, beside the column's declared nullability."""
    parts = [
        _profile(t, df, {c: [F.count_if(df[c].isNull()).alias("nulls")] for c in df.columns})
        for t, df in frames.items()
    ]
    prof = union_all(parts)
    declared = catalog_columns.select(
        "table_name", "column_name", (F.upper(F.col("is_nullable")) == F.lit("YES")).alias("declared_nullable")
    )
    return prof.join(declared, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "rows", "nulls", "declared_nullable"
    )


def declared_lengths(catalog_columns: DataFrame) -> dict[tuple[str, str], int | None]:
    """(table, column) -> character_maximum_length, collected from catalog metadata."""
    return {
        (r[0], r[1]): r[2]
        for r in catalog_columns.select("table_name", "column_name", "character_maximum_length").collect()
    }


def length_profile(frames: dict[str, DataFrame], catalog_columns: DataFrame) -> DataFrame:
    """Longest value, limit breaches and edge blanks of every string column, in code points."""
    limits = declared_lengths(catalog_columns)
    parts = []
    for t, df in frames.items():
        per = {}
        for f in df.schema.fields:
            if not isinstance(f.dataType, StringType):
                continue
            c, n = df[f.name], limits.get((t, f.name))
            over = F.count_if(F.char_length(c) > F.lit(n)) if n is not None else F.lit(0).cast("bigint")
            per[f.name] = [
                F.max(F.char_length(c)).cast("int").alias("max_chars"),
                F.lit(n).cast("int").alias("declared_max"),
                over.alias("over_limit"),
                F.count_if(c.startswith(" ") | c.endswith(" ")).alias("edge_blanks"),
            ]
        if per:
            parts.append(_profile(t, df, per))
    return union_all(parts).select("table_name", "column_name", "max_chars", "declared_max", "over_limit", "edge_blanks")


def sketch_key(col: Column, data_type) -> Column:
    """A value the HLL sketch accepts (integer, string) that keeps distinct values distinct."""
    name = data_type.simpleString()
    if name in ("bigint", "int", "smallint", "tinyint"):
        return col
    if name in ("string", "binary"):  # the sketch skips empty text, so it gets a hash
        return F.when(col.isNotNull(), F.xxhash64(col))
    if name == "timestamp":
        return F.unix_micros(col)
    if name == "timestamp_ntz":
        return F.unix_micros(col.cast("timestamp"))
    return col.cast("string")


def approx_distinct_profile(frames: dict[str, DataFrame], lg_config_k: int = 16) -> DataFrame:
    """HyperLogLog estimate of distinct non-NULL values per column, with exact row counts.

    One DataSketches HLL sketch per column (2**lg_config_k buckets, about 0.4%
    standard error at 16) is built per partition and merged, so the profile is
    one pass and never gathers values in one task.
    """
    parts = []
    for t, df in frames.items():
        per = {
            f.name: [
                F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key(df[f.name], f.dataType), lg_config_k))
                .cast("double")
                .alias("distinct_estimate")
            ]
            for f in df.schema.fields
        }
        parts.append(_profile(t, df, per))
    return union_all(parts).select("table_name", "column_name", "rows", "distinct_estimate")


def exact_duplicate_rows(frames: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows, repeats and the largest number of copies of one row.

    Rows are counted exactly while only repeated ones are shuffled whole: every
    row is first reduced to a 96-bit hash of its values and NULL flags and the hashes are counted
    (map-side combined, a few bytes per row). A hash seen once is a distinct
    row for certain; rows whose hash occurs more than once, a small share in
    practice, are grouped again on all their columns, so a hash collision can
    never merge two different rows.
    """
    from sluice.operators.reconcile import row_fingerprint

    parts = []
    for t, df in frames.items():
        h64, h32 = row_fingerprint(df, df.columns)
        hashed = df.select("*", h64.alias("_h64"), h32.alias("_h32"))
        per_hash = hashed.groupBy("_h64", "_h32").agg(F.count(F.lit(1)).alias("_n"))
        single = per_hash.where(F.col("_n") == 1).agg(F.count(F.lit(1)).alias("singles"))
        repeated_hashes = per_hash.where(F.col("_n") > 1).select("_h64", "_h32")
        candidates = hashed.join(repeated_hashes, ["_h64", "_h32"], "left_semi").drop("_h64", "_h32")
        copies = candidates.groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
        multi = copies.agg(
            F.count(F.lit(1)).alias("groups"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("grouped_rows"),
            F.coalesce(F.max("_n"), F.lit(1)).cast("bigint").alias("max_copies"),
        )
        stats = single.unionByName(multi, allowMissingColumns=True).agg(
            (F.coalesce(F.sum("singles"), F.lit(0)) + F.coalesce(F.sum("grouped_rows"), F.lit(0))).cast("bigint").alias("rows"),
            (F.coalesce(F.sum("singles"), F.lit(0)) + F.coalesce(F.sum("groups"), F.lit(0))).cast("bigint").alias("distinct_rows"),
            F.coalesce(F.max("max_copies"), F.lit(1)).cast("bigint").alias("max_copies"),
        )
        parts.append(_with_repeats(t, stats))
    return union_all(parts)


def _with_repeats(t: str, stats: DataFrame) -> DataFrame:
    return stats.select(
        F.lit(t).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
        "max_copies",
    )


# Foreign-key style references between the HR tables: (child, column, parent, parent column).
HR_REFERENCES = [
    ("salary", "emp_no", "employee", "emp_no"),
    ("title", "emp_no", "employee", "emp_no"),
    ("department_employee", "emp_no", "employee", "emp_no"),
    ("department_employee", "dept_no", "department", "dept_no"),
]


def dangling_references(frames: dict[str, DataFrame], references=HR_REFERENCES) -> DataFrame:
    """Per reference: child rows, rows pointing to no parent row, and distinct such values.

    Child keys are counted per value first, so a hot key reaches the anti join as
    one row; parent keys are deduplicated before the join.
    """
    parts = []
    for child, col, parent, pcol in references:
        per_value = frames[child].groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        parents = frames[parent].select(F.col(pcol).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        flagged = per_value.join(parents.withColumn("_hit", F.lit(True)), "_k", "left")
        dangling = F.col("_k").isNotNull() & F.col("_hit").isNull()
        parts.append(
            flagged.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.when(dangling, F.col("_n"))), F.lit(0)).cast("bigint").alias("dangling"),
                F.count_if(dangling).alias("dangling_values"),
            ).select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "rows",
                "dangling",
                "dangling_values",
            )
        )
    return union_all(parts)




# --- jobs over the six data tables ---------------------------------------------------------


def data_frames(spark: SparkSession, tables_dir: str, names=domain.DATA_TABLES) -> dict[str, DataFrame]:
    return {t: read_table(spark, tables_dir, t) for t in names}


def data_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = read_table(spark, tables_dir, "src_columns")
    return catalog_rows_for(cols, {t: domain.source_of(t) for t in domain.DATA_TABLES})


def run_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_profile(data_frames(spark, tables_dir), data_catalog(spark, tables_dir))


def run_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return length_profile(data_frames(spark, tables_dir), data_catalog(spark, tables_dir))


def run_approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_profile(data_frames(spark, tables_dir))


def run_exact_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exact_duplicate_rows(data_frames(spark, tables_dir))


def run_dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dangling_references(data_frames(spark, tables_dir, domain.HR_TABLES))


# --- reference SQL (DuckDB), one branch per known column ------------------------------------


def _catalog_join(alias: str = "c") -> str:
    pairs = " OR ".join(
        f"({alias}.table_catalog = '{c}' AND {alias}.table_schema = '{s}' AND {alias}.table_name = '{t}')"
        for c, s, t in domain.SOURCE_TABLES
    )
    return f"SELECT * FROM src_columns {alias} WHERE {pairs}"


NULL_PROFILE_SQL = (
    "WITH cat AS (" + _catalog_join() + "), prof AS (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS rows, "
        f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS nulls FROM {t}"
        for t, cols in domain.TABLE_COLUMNS.items()
        for c, _ in cols
    )
    + ")\nSELECT p.table_name, p.column_name, p.rows, p.nulls, upper(cat.is_nullable) = 'YES' AS declared_nullable\n"
    "FROM prof p LEFT JOIN cat ON cat.table_name = p.table_name AND cat.column_name = p.column_name\n"
)

def _declared_sql(t: str, c: str) -> str:
    return f"(SELECT character_maximum_length FROM cat WHERE table_name = '{t}' AND column_name = '{c}')"


LENGTH_PROFILE_SQL = (
    "WITH cat AS (" + _catalog_join() + ")\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(max(length(\"{c}\")) AS INTEGER) AS max_chars, "
        f"CAST({_declared_sql(t, c)} AS INTEGER) AS declared_max, "
        f"CAST(count(*) FILTER (WHERE length(\"{c}\") > {_declared_sql(t, c)}) AS BIGINT) AS over_limit, "
        f"CAST(count(*) FILTER (WHERE starts_with(\"{c}\", ' ') OR suffix(\"{c}\", ' ')) AS BIGINT) AS edge_blanks FROM {t}"
        for t, cols in domain.TABLE_COLUMNS.items()
        for c, ty in cols
        if ty == "string"
    )
)

EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows, "
    f"CAST(sum(n) - count(*) AS BIGINT) AS repeated, CAST(max(n) AS BIGINT) AS max_copies "
    f"FROM (SELECT count(*) AS n FROM {t} GROUP BY ALL_COLUMNS)"
    .replace("ALL_COLUMNS", ", ".join(f'"{c}"' for c, _ in cols))
    for t, cols in domain.TABLE_COLUMNS.items()
)

DANGLING_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS child_table, '{col}' AS child_column, '{parent}' AS parent_table, "
    f"CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) FILTER (WHERE c.{col} IS NOT NULL AND p.k IS NULL) AS BIGINT) AS dangling, "
    f"CAST(count(DISTINCT c.{col}) FILTER (WHERE c.{col} IS NOT NULL AND p.k IS NULL) AS BIGINT) AS dangling_values "
    f"FROM {child} c LEFT JOIN (SELECT DISTINCT {pcol} AS k FROM {parent}) p ON c.{col} = p.k"
    for child, col, parent, pcol in HR_REFERENCES
)

"""Conform extracted or staged rows to a target's columns, types and constraints.

* :func:`align_columns` keeps the frame's columns named in the catalog, in catalog
  order (names compared exactly).
* :func:`match_by_name` maps file columns onto a target schema ignoring case and
  position, dropping extras and filling missing columns with NULL.
* :func:`with_lineage` stamps rows with the load's scan time and their staged file.
* :func:`cast_to_target_types` applies the catalog's type map in one projection.
* :func:`constraint_violations` counts NOT NULL and length breaches per column in
  one pass, and :func:`check_constraints` fails when any is found.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from sluice import config
from sluice.functions.json import parse_json_text
from sluice.functions.paths import file_relative_to
from sluice.functions.types import is_nullable, target_type


class ConstraintViolation(Exception):
    """Raised when rows break declared NOT NULL flags or length limits."""

    def __init__(self, table: str, counts: dict[str, tuple[int, int]]):
        self.table = table
        self.counts = counts
        bad = {c: v for c, v in counts.items() if v[0] or v[1]}
        super().__init__(f"{table}: constraint violations (nulls, too long) per column: {bad}")


def _positional(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """``df`` with columns renamed by position, so names differing only in case stay apart."""
    return df.toDF(*[f"_c{i}" for i in range(len(df.columns))]), list(df.columns)


def align_columns(df: DataFrame, catalog_names: list[str]) -> DataFrame:
    """The columns present in both, by exact name, in catalog order."""
    renamed, names = _positional(df)
    first = {}
    for i, c in enumerate(names):
        first.setdefault(c, i)
    return renamed.select(*[F.col(f"_c{first[c]}").alias(c) for c in catalog_names if c in first])


def _find(df_columns: list[str], name: str) -> int | None:
    """Index of the column named ``name`` exactly, else ignoring case."""
    for i, c in enumerate(df_columns):
        if c == name:
            return i
    lowered = name.lower()
    for i, c in enumerate(df_columns):
        if c.lower() == lowered:
            return i
    return None


def match_by_name(df: DataFrame, target: StructType) -> DataFrame:
    """Target columns taken from the file column of the same name ignoring case.

    Extra file columns are dropped and missing ones are NULL; values are cast to
    the target types, text to VARIANT by lenient JSON parsing.
    """
    renamed, names = _positional(df)
    types = [f.dataType for f in df.schema.fields]
    out = []
    for f in target.fields:
        i = _find(names, f.name)
        if i is None:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            out.append(_cast(F.col(f"_c{i}"), types[i], f.dataType).alias(f.name))
    return renamed.select(*out)


def _cast(col: Column, source, target) -> Column:
    if source == target:
        return col
    if isinstance(target, VariantType):
        return parse_json_text(col.cast("string")) if not isinstance(source, VariantType) else col
    if isinstance(target, StringType):
        if isinstance(source, (ArrayType, MapType, StructType, VariantType)):
            return F.to_json(col)
        if isinstance(source, BinaryType):
            return F.hex(col)
    return col.cast(target)


def with_lineage(df: DataFrame, stage_root: str, file_first: bool = True) -> DataFrame:
    """Add ``_etl_source_file`` (raw path relative to the stage root) and ``_etl_loaded_timestamp``.

    ``df`` must be a file scan, as the path comes from its ``_metadata`` column.
    The timestamp is the query's start instant, shared by all its rows.
    """
    src = file_relative_to(F.col("_metadata.file_path"), stage_root).alias(config.SOURCE_FILE_COL)
    ts = F.current_timestamp().alias(config.LOADED_TS_COL)
    extra = [src, ts] if file_first else [ts, src]
    return df.select(*[F.col(f"`{c}`") for c in df.columns], *extra)


_PARAM = re.compile(r"^(varchar|char)\(\d+\)$")


def spark_type_for(target_type_name: str) -> str:
    """The type a value is cast to: char(n) and varchar(n) values stay unpadded strings."""
    return "string" if _PARAM.match(target_type_name) else target_type_name


def column_plan(catalog_columns: DataFrame) -> list[dict]:
    """One table's catalog rows, in ordinal order, with their target types (collected metadata)."""
    rows = (
        catalog_columns.select(
            "ordinal_position",
            "column_name",
            target_type(
                F.col("data_type"), F.col("character_maximum_length"), F.col("numeric_precision"), F.col("numeric_scale")
            ).alias("target_type"),
            is_nullable(F.col("is_nullable")).alias("nullable"),
            "character_maximum_length",
        )
        .orderBy("ordinal_position")
        .collect()
    )
    return [
        {"name": r[1], "type": r[2], "nullable": bool(r[3]), "max_length": r[4], "ordinal": r[0]} for r in rows
    ]


def cast_to_target_types(df: DataFrame, plan: list[dict], strict_json: bool = False) -> DataFrame:
    """Every planned column cast to its target type, in one projection, catalog order."""
    present = {f.name: f.dataType for f in df.schema.fields}
    # Columns get unique names first: a table may hold `Name` beside `name`.
    unique = {name: f"_c{i}" for i, name in enumerate(df.columns)}
    df = df.toDF(*unique.values())
    out = []
    for p in plan:
        name, t = p["name"], spark_type_for(p["type"])
        if name not in present:
            continue
        col = F.col(unique[name])
        if t == "variant":
            out.append(parse_json_text(col.cast("string"), strict_json).alias(name))
        else:
            out.append(_cast(col, present[name], DataType.fromDDL(t)).alias(name))
    return df.select(*out)


def target_struct(plan: list[dict]) -> StructType:
    """Spark schema of the target: mapped types and nullability, in catalog order."""
    return StructType([StructField(p["name"], DataType.fromDDL(spark_type_for(p["type"])), p["nullable"]) for p in plan])


def declared_lengths(plan: list[dict]) -> dict[str, str]:
    """The plan's char(n) and varchar(n) types by column, which a target declares beside the value type."""
    return {p["name"]: p["type"] for p in plan if _PARAM.match(p["type"])}


def violation_columns(df: DataFrame, plan: list[dict]) -> list[tuple[str, Column, Column]]:
    """(column, NULL-violation count, length-violation count) aggregate expressions."""
    present = {c: df.schema[c].dataType for c in df.columns}
    out = []
    for p in plan:
        name = p["name"]
        if name in present:
            col = F.col(f"`{name}`")
            nulls = F.count_if(col.isNull()) if not p["nullable"] else F.lit(0).cast("bigint")
            if p["max_length"] is not None and isinstance(present[name], StringType):
                longs = F.count_if(F.char_length(col) > F.lit(int(p["max_length"])))
            else:
                longs = F.lit(0).cast("bigint")
        else:
            nulls = F.count(F.lit(1)) if not p["nullable"] else F.lit(0).cast("bigint")
            longs = F.lit(0).cast("bigint")
        out.append((name, nulls, longs))
    return out


def constraint_violations(df: DataFrame, plan: list[dict], table: str) -> DataFrame:
    """One row per catalog column: NULL and length violations and whether both are zero."""
    exprs = violation_columns(df, plan)
    structs = [F.struct(F.lit(n).alias("column_name"), a.alias("null_violations"), b.alias("length_violations")) for n, a, b in exprs]
    return (
        df.agg(F.array(*structs).alias("_v"))
        .select(F.explode("_v").alias("v"))
        .select(
            F.lit(table).alias("table_name"),
            "v.column_name",
            "v.null_violations",
            "v.length_violations",
            ((F.col("v.null_violations") == 0) & (F.col("v.length_violations") == 0)).alias("ok"),
        )
    )


def check_constraints(df: DataFrame, plan: list[dict], table: str) -> int:
    """Count violations in one pass; raise :class:`ConstraintViolation` when any is found."""
    rows = constraint_violations(df, plan, table).collect()
    counts = {r["column_name"]: (int(r["null_violations"]), int(r["length_violations"])) for r in rows}
    total = sum(a + b for a, b in counts.values())
    if total:
        raise ConstraintViolation(table, counts)
    return 0


def union_batches(batches: list[DataFrame]) -> DataFrame:
    """Bag union of batches of one table; their schemas must be identical.

    Types come from the batches' declared schemas, so a batch holding all the
    NULLs of a column cannot change its type.
    """
    first = batches[0]
    for b in batches[1:]:
        if [(f.name, f.dataType) for f in b.schema.fields] != [(f.name, f.dataType) for f in first.schema.fields]:
            raise ValueError(f"batch schema {b.schema.simpleString()} differs from {first.schema.simpleString()}")
    out = first
    for b in batches[1:]:
        out = out.unionByName(b)
    return out

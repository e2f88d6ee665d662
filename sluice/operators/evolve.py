"""Let a target's columns follow those of its source: add columns, widen types, lose nothing."""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

from sluice.operators.load import NOT_NULL_PROPERTY, Warehouse, create_table, declared_type
from sluice.operators.versions import Version, switch_to
from sluice.workspace import new_tag

#: Digits of Spark's longest decimal.
MOST_DIGITS = 38
#: Types that hold all values of those before them, per family.
_FAMILIES = ([ByteType(), ShortType(), IntegerType(), LongType()], [FloatType(), DoubleType()], [ByteType(), ShortType(), IntegerType(), DoubleType()])


def wider_type(held: DataType, incoming: DataType) -> DataType:
    """The narrowest type for the values of both; ``held`` where there is none."""
    for family in _FAMILIES:
        if held in family and incoming in family:
            return max(held, incoming, key=family.index)
    if isinstance(held, DecimalType) and isinstance(incoming, DecimalType):
        scale = max(held.scale, incoming.scale)
        digits = max(held.precision - held.scale, incoming.precision - incoming.scale) + scale
        if digits <= MOST_DIGITS:
            return DecimalType(digits, scale)
    return held


def evolved_schema(target: StructType, incoming: StructType) -> StructType:
    """The target's columns, widened where the incoming ones are wider, and the incoming columns it lacks.

    Names compare without regard to case, and the target's spelling, order and declared
    lengths stay. No column is dropped, renamed or narrowed.
    """
    wanted = {f.name.lower(): f for f in incoming.fields}
    fields = []
    for f in target.fields:
        other = wanted.pop(f.name.lower(), f)
        fields.append(StructField(f.name, wider_type(f.dataType, other.dataType), True, f.metadata))
    return StructType(fields + [StructField(f.name, f.dataType, True) for f in wanted.values()])


def evolve_target(wh: Warehouse, schema: str, table: str, incoming: StructType) -> list[str]:
    """Change an existing target so that it can take rows with the incoming columns.

    Returns the names of the columns added or widened. The target keeps its files: Parquet
    reads earlier rows with NULL in new columns and their values in the wider type. Its
    comment, properties and NOT NULL flags stay.
    """
    spark, ident = wh.spark, wh.ident(schema, table)
    held = wh.read(schema, table).schema
    wanted = evolved_schema(held, incoming)
    added = wanted.fields[len(held.fields) :]
    widened = [f.name for f, g in zip(wanted.fields, held.fields, strict=False) if f.dataType != g.dataType]
    if widened:
        described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {ident}").collect()}
        properties = {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {ident}").collect() if r[0] != NOT_NULL_PROPERTY}
        flags = {r["column_name"]: r["nullable"] for r in wh.describe(schema, table).collect()}
        columns = StructType([StructField(f.name, f.dataType, flags.get(f.name, True)) for f in wanted.fields])
        name = f"{table}__new_{new_tag()}"
        declared = {f.name: declared_type(f) for f in held.fields if f.name not in widened}
        create_table(wh, schema, name, columns, declared, described["Location"])
        for key, value in properties.items():
            spark.sql(f"ALTER TABLE {wh.ident(schema, name)} SET TBLPROPERTIES ('{_text(key)}' = '{_text(value)}')")
        if described.get("Comment"):
            spark.sql(f"COMMENT ON TABLE {wh.ident(schema, name)} IS '{_text(described['Comment'])}'")
        switch_to(wh, schema, table, Version(name, described["Location"], 0), keep_definition=False)
    elif added:
        columns = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {ident} ADD COLUMNS ({columns})")
    return widened + [f.name for f in added]


def _text(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'")

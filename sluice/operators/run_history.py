"""Collapse a target that gained a full copy of its source with every run.

The history holds each distinct row once per unbroken stretch of runs that had it, so it
grows with the changes of the source and not with the number of runs. The rows of one run
are those whose stretch covers it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice import config
from sluice.functions.paths import run_id_of
from sluice.operators.load import LINEAGE_FIELDS, Warehouse, replace_table
from sluice.operators.reconcile import row_fingerprint
from sluice.operators.versions import State

#: Size of the bitmap that marks changing rows: blocks, and bits in each as Spark's bitmap functions have them. 32 MB in all.
BLOCKS, BLOCK_BITS = 8_192, 32_768


def _marks(rows: DataFrame, a: str) -> DataFrame:
    """A bitmap of the hashes in column ``a``, in blocks; some other hashes share their bits."""
    return rows.groupBy(F.pmod(a, F.lit(BLOCKS)).alias("_marks_block")).agg(F.bitmap_construct_agg(_bit(F.col(a))).alias("_marks_bits"))


def _bit(a: Column) -> Column:
    """The bit of a hash within its block, from other bits of the hash than the block's number."""
    return F.pmod(F.shiftright(a, 13), F.lit(BLOCK_BITS))


def row_stretches(rows: DataFrame, run: str, runs: list[str]) -> DataFrame:
    """Each distinct row with ``first_run`` and ``last_run`` of every unbroken stretch of runs holding it.

    ``run`` names the column with a row's run and ``runs`` lists all runs in order, those
    without rows included. Rows are the same if all other columns are: NULL equals NULL,
    NaN equals NaN. Copies within a run count once. Columns that can't be grouped, such as maps,
    aren't supported.

    Only 96-bit hashes of all rows are shuffled. They tell which rows every run has once;
    these are taken from the first run, and only the others are grouped whole.
    """
    values = [c for c in rows.columns if c != run]
    columns = [F.col(f"`{c}`") for c in values]
    numbered = F.broadcast(rows.sparkSession.createDataFrame(list(enumerate(runs)), "run_no int, held_in string"))
    a, b = row_fingerprint(rows, values)
    placed = rows.join(numbered, F.col(f"`{run}`") == F.col("held_in")).withColumn("_row_hash", a)
    hashes = rows.select(a.alias("a"), b.alias("b"), F.col(f"`{run}`").alias("run")).join(numbered, F.col("run") == F.col("held_in"))
    found = hashes.groupBy("a", "b").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("run_no")).alias("which"))
    every = rows.sparkSession.range(len(runs)).agg(F.bit_xor(F.xxhash64(F.col("id").cast("int")))).first()[0]
    changing = _marks(found.where((F.col("n") != len(runs)) | (F.col("which") != F.lit(every))), "a")
    byte = F.substring("_marks_bits", (_bit(F.col("_row_hash")) / 8).cast("int") + 1, F.lit(1))
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (_bit(F.col("_row_hash")) % 8).cast("int")) == 1
    known = placed.join(F.broadcast(changing), F.pmod("_row_hash", F.lit(BLOCKS)) == F.col("_marks_block"), "left")
    known = known.withColumn("_row_changing", F.coalesce(marked, F.lit(False)))

    held = F.sort_array(F.collect_set(F.struct("run_no", "held_in"))).alias("held")
    once = known.where("_row_changing").groupBy(*columns).agg(held)

    def ends(step: int):
        """The runs whose neighbour, one step on, doesn't hold the row."""
        def is_end(x, i):
            near = F.when(i + step >= 0, F.get("held", i + step))
            return near.isNull() | (near["run_no"] != x["run_no"] + step)
        return F.transform(F.filter("held", is_end), lambda x: x["held_in"])

    stretches = F.arrays_zip(ends(-1).alias("first_run"), ends(1).alias("last_run"))
    some = once.select(*columns, F.explode(stretches).alias("stretch")).select(
        *columns, F.col("stretch")["first_run"].alias("first_run"), F.col("stretch")["last_run"].alias("last_run")
    )
    always = known.where(~F.col("_row_changing") & (F.col("run_no") == 0))
    return some.union(always.select(*columns, F.col("held_in"), F.lit(runs[-1] if runs else None).cast("string")))


def collapse_runs(wh: Warehouse, schema: str, table: str, history: str) -> int:
    """Write the history of an accumulated target as the table ``history``; returns its rows.

    Which run a row came with is read from its source file. The runs are those the target
    has records of and those its rows name. The target itself stays as it is.
    """
    target = wh.read(schema, table)
    lineage = {f.name for f in LINEAGE_FIELDS}
    rows = target.select(*[F.col(f"`{c}`") for c in target.columns if c not in lineage], run_id_of(F.col(config.SOURCE_FILE_COL)).alias("_etl_run"))
    recorded = {m.removesuffix(".loaded") for m in State(wh.spark, wh.table_location(schema, table)).names() if m.startswith("run_") and m.endswith(".loaded")}
    named = {r[0] for r in rows.select("_etl_run").distinct().collect() if r[0]}
    found = row_stretches(rows, "_etl_run", sorted(recorded | named))
    return replace_table(wh, schema, history, found.schema, {}, found)

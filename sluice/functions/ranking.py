"""Row numbers within groups that stay balanced when one group is huge.

``row_number() over (partition by g order by o)`` sends a whole group to one
task. Here the rows are range-partitioned on ``(g, o)`` instead, numbered inside
each partition, and shifted by the counts of the same group in earlier
partitions. Only the per-partition group counts are shuffled a second time. The
partitioned rows are checkpointed, since Spark samples new bounds whenever it
partitions by range again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.workspace import ensure_checkpoint_dir


def row_number_within(
    df: DataFrame, group_cols: list[str], order_cols: list[Column | str], name: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``name``, the 1-based position of each row within its group by ``order_cols``."""
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(g) for g in group_cols], *order).withColumn(
        "_part", F.spark_partition_id()
    )
    ensure_checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint()
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *group_cols).orderBy(*order))
    )
    counts = ranged.groupBy("_part", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return (
        local.join(offsets, ["_part", *group_cols])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )


def next_within(df: DataFrame, group: str, order: str, name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the value of ``order`` in the group's next row, NULL for its last.

    As above, a large group spans several range partitions. Where it does, the last row
    of one takes the first value of the next, of which there is one row per partition.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, group, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    firsts = ranged.groupBy("_part").agg(F.min(F.struct(F.col(group).alias("g"), F.col(order).alias("o"))).alias("f"))
    after = firsts.select("_part", F.lead("f").over(Window.orderBy("_part")).alias("_after"))
    local = ranged.withColumn("_next", F.lead(order).over(Window.partitionBy("_part", group).orderBy(order)))
    beyond = F.when(F.col("_after.g").eqNullSafe(F.col(group)), F.col("_after.o"))
    return local.join(after, "_part").withColumn(name, F.coalesce("_next", beyond)).drop("_part", "_next", "_after")

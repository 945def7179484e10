"""Positions within groups without funnelling a hot group through one task.

``row_number`` over ``Window.partitionBy(group)`` sorts each group in a
single task; a catalog or host holding a third of all rows would then sort a
third of the data alone.  ``positions`` range-partitions by ``(group,
order)`` instead, numbers rows inside each range partition, and adds the
counts of the same group in earlier partitions - the per-partition counts
are a table of at most (partitions x groups) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pkgledger.context import ensure_checkpoint_dir


def positions(df: DataFrame, group: list[str], order: list[str], name: str = "seq") -> DataFrame:
    """``df`` with a 1-based position of each row within ``group`` by ``order`` (ties in any order)."""
    ranged = df.repartitionByRange(*group, *order).withColumn("_pid", F.spark_partition_id())
    local_w = Window.partitionBy("_pid", *group).orderBy(*order)
    # Range bounds are sampled per shuffle, so the numbered rows are checkpointed
    # once: the counts and the rows below then see the same partitions.
    ensure_checkpoint_dir(df.sparkSession)
    local = ranged.withColumn("_local", F.row_number().over(local_w)).checkpoint(eager=True)
    counts = local.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, ["_pid", *group], "inner")
            .withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_off"))

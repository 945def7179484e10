"""Keyed tables that grow by their changes.

A batch writes only the rows it adds, replaces or removes, to a folder of its
own (``<path>/changes=<batch>``); readers take the newest row of each key.  Now
and then a batch writes the merged table instead (``<path>/whole=<batch>``),
from which readers start.  A batch that is retried writes the same folder from
the same earlier ones, and folders not yet complete are passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pkgledger.sources.snapshots import path_exists

CHANGES, WHOLE = "changes", "whole"
# Batches of changes after which the next one writes the merged table.
MERGE_AFTER = 20


def _folders(spark: SparkSession, path: str, before: int | None) -> list[tuple[int, str]]:
    """Number and kind of the complete folders that make up the table, in order, from the last whole one on."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(root):
        kind, _, number = status.getPath().getName().partition("=")
        if kind in (CHANGES, WHOLE) and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append((int(number), kind))
    found = sorted(f for f in found if before is None or f[0] < before)
    whole = [i for i, f in enumerate(found) if f[1] == WHOLE]
    return found[whole[-1]:] if whole else found


def next_batch(spark: SparkSession, path: str) -> int:
    """A number above those of all batches so far."""
    folders = _folders(spark, path, None)
    return folders[-1][0] + 1 if folders else 0


def read_table(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], before: int | None = None) -> DataFrame:
    """The table as it stands, or as it stood before a batch; empty when nothing was written."""
    folders = _folders(spark, path, before)
    if not folders:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("_gone", T.BooleanType()), T.StructField("_batch", T.LongType())])
    rows = spark.read.schema(stored).parquet(*[f"{path}/{kind}={n}" for n, kind in folders])
    rest = [c for c in schema.fieldNames() if c not in keys]
    return (rows.groupBy(*keys).agg(F.max_by(F.struct("_gone", *rest), "_batch").alias("r"))
            .where(~F.col("r._gone")).select(*[c if c in keys else F.col("r")[c].alias(c) for c in schema.fieldNames()]))


def write_changes(rows: DataFrame, batch: int, path: str, schema: T.StructType, keys: list[str]) -> None:
    """Add or replace ``rows``, one per key; those with a true ``_gone`` remove their key."""
    spark = rows.sparkSession
    gone = F.coalesce("_gone", F.lit(False)) if "_gone" in rows.columns else F.lit(False)
    changed = rows.select(*schema.fieldNames(), gone.alias("_gone"))
    kind = CHANGES
    if sum(k == CHANGES for _, k in _folders(spark, path, batch)) >= MERGE_AFTER:
        kind = WHOLE
        current = read_table(spark, path, schema, keys, batch).withColumns({"_gone": F.lit(False), "_new": F.lit(False)})
        both = current.unionByName(changed.withColumn("_new", F.lit(True)))
        rest = [c for c in schema.fieldNames() if c not in keys]
        changed = (both.groupBy(*keys).agg(F.max_by(F.struct("_gone", *rest), "_new").alias("r"))
                   .where(~F.col("r._gone")).select(*keys, "r.*"))
    (changed.withColumn("_batch", F.lit(batch).cast("long")).write.mode("overwrite").parquet(f"{path}/{kind}={batch}"))

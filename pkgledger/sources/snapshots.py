"""Catalog snapshots: the catalogs and their change history written as a new folder.

A snapshot folder is written once and never overwritten: a job that finds
the target folder already present fails before writing anything.  The catalog
is partitioned by ``catalog_id`` so a reader of one catalog prunes the rest;
the ``rebalance`` hint lets AQE split a hot catalog over several files and
merge small ones.

A snapshot made by changing catalogs holds only the new rows of their history
and names the history they continue, which stays where it is.  Both are read as
one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pkgledger.tables import SCHEMAS

CATALOG_SCHEMA = T.StructType([
    T.StructField("catalog_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("git_url", T.StringType()), T.StructField("pkgbuild_path", T.StringType()),
    T.StructField("locked_rev", T.StringType()),
])
CATALOG_COLUMNS = [f.name for f in CATALOG_SCHEMA.fields]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the (possibly remote) file system that holds it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def refuse_existing(spark: SparkSession, target: str) -> None:
    if path_exists(spark, target):
        raise FileExistsError(f"refusing to overwrite existing snapshot {target}")


def write_catalog(catalog: DataFrame, path: str) -> None:
    (catalog.select(*CATALOG_COLUMNS).hint("rebalance", "catalog_id")
     .write.mode("errorifexists").partitionBy("catalog_id").parquet(path))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CATALOG_SCHEMA).parquet(path).select(*CATALOG_COLUMNS)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and return it as read back (file-backed, nothing cached)."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_snapshot(spark: SparkSession, catalog: DataFrame, change_log: DataFrame, target: str,
                   checked: bool = False) -> DataFrame:
    """Write ``catalog`` and ``change_log`` (repeats once) under a new folder ``target``.

    ``checked`` says the caller already refused an existing ``target`` (and
    may have written files of its own there).  Returns the catalog as read
    back from the written files.
    """
    if not checked:
        refuse_existing(spark, target)
    write_catalog(catalog, f"{target}/packages")
    (change_log.select(*SCHEMAS["change_log"].fieldNames()).distinct().hint("rebalance", "catalog_id")
     .write.mode("errorifexists").partitionBy("catalog_id").parquet(f"{target}/change_log"))
    return read_catalog(spark, f"{target}/packages")


def write_next_snapshot(spark: SparkSession, catalog: DataFrame, new_changes: DataFrame, base: str, target: str) -> None:
    """Write ``catalog`` and the history's ``new_changes`` below ``target``; ``base`` is the history's table so far.

    The caller has already refused an existing ``target``.
    """
    write_catalog(catalog, f"{target}/packages")
    (new_changes.select(*SCHEMAS["change_log"].fieldNames()).hint("rebalance", "catalog_id")
     .write.mode("errorifexists").partitionBy("catalog_id").parquet(f"{target}/change_log"))
    spark.createDataFrame([(base,)], "path string").coalesce(1).write.mode("errorifexists").text(f"{target}/continues")


def read_snapshot_history(spark: SparkSession, target: str) -> DataFrame:
    """The whole change history of a snapshot, repeats once."""
    def read(path: str) -> DataFrame:
        return spark.read.schema(SCHEMAS["change_log"]).parquet(path).select(*SCHEMAS["change_log"].fieldNames())

    own = read(f"{target}/change_log")
    if not path_exists(spark, f"{target}/continues"):
        return own
    return own.unionByName(read(spark.read.text(f"{target}/continues").first()[0])).distinct()

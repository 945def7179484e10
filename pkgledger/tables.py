"""Declared schemas of the input tables and a loader that never infers types.

Every table is one Parquet dataset named ``<table>.parquet`` inside a data
folder.  Reading with a declared schema keeps planning cheap (no footer scans
for inference) and makes type drift in the inputs an error instead of a silent
change of results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampNTZType()

SCHEMAS: dict[str, T.StructType] = {
    "hosts": T.StructType([
        T.StructField("host_id", _L), T.StructField("hostname", _S),
        T.StructField("catalog_id", _L), T.StructField("repo_name", _S),
        T.StructField("arch", _S),
    ]),
    "packages": T.StructType([
        T.StructField("catalog_id", _L), T.StructField("name", _S),
        T.StructField("git_url", _S), T.StructField("pkgbuild_path", _S),
        T.StructField("locked_rev", _S),
    ]),
    "requests": T.StructType([
        T.StructField("catalog_id", _L), T.StructField("seq", _L),
        T.StructField("spec", _S), T.StructField("answer", _S),
        T.StructField("requested_at", _TS),
    ]),
    "registry_responses": T.StructType([
        T.StructField("name", _S), T.StructField("fetched_at", _TS),
        T.StructField("response", _S),
    ]),
    "repo_heads": T.StructType([
        T.StructField("git_url", _S), T.StructField("head_rev", _S),
        T.StructField("fetched_at", _TS),
    ]),
    "tree_files": T.StructType([
        T.StructField("git_url", _S), T.StructField("rev", _S),
        T.StructField("path", _S), T.StructField("content", _S),
    ]),
    "version_probes": T.StructType([
        T.StructField("catalog_id", _L), T.StructField("name", _S),
        T.StructField("version", _S), T.StructField("probed_at", _TS),
    ]),
    "decisions": T.StructType([
        T.StructField("catalog_id", _L), T.StructField("name", _S),
        T.StructField("stage", _S), T.StructField("answer", _S),
        T.StructField("answered_at", _TS),
    ]),
    "host_dumps": T.StructType([
        T.StructField("host_id", _L), T.StructField("source", _S),
        T.StructField("line", _S),
    ]),
    "build_runs": T.StructType([
        T.StructField("run_id", _L), T.StructField("host_id", _L),
        T.StructField("name", _S), T.StructField("started_at", _TS),
        T.StructField("finished_at", _TS), T.StructField("exit_code", T.IntegerType()),
        T.StructField("log", _S),
        T.StructField("package_files", T.ArrayType(_S)),
    ]),
    "depends": T.StructType([
        T.StructField("name", _S), T.StructField("depends_on", _S),
    ]),
    "change_log": T.StructType([
        T.StructField("catalog_id", _L), T.StructField("seq", _L),
        T.StructField("ts", _TS), T.StructField("action", _S),
        T.StructField("name", _S), T.StructField("git_url", _S),
        T.StructField("pkgbuild_path", _S), T.StructField("rev", _S),
        T.StructField("fingerprint", _S), T.StructField("armored", _S),
    ]),
    "exported_plans": T.StructType([
        T.StructField("host_id", _L), T.StructField("exported_at", _TS),
        T.StructField("name", _S), T.StructField("plan", _S),
        T.StructField("action", _S),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor for the input tables of one data folder.

    ``Tables(spark, path).hosts`` returns the ``hosts`` DataFrame; nothing is
    read until an action runs, so unused tables cost nothing.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

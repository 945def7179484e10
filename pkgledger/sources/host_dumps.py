"""Parse the raw text each host dumps: sync listings, installed packages, repository files.

A dump row is one line of tool output.  Lines are trimmed (carriage returns
included) and split on runs of white space, all as JVM expressions, so parsing
runs inside whole-stage codegen on the executors that read the dump.  Repeated
lines collapse in a partial aggregate before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgledger.functions.files import is_package_file

from pkgledger.functions.text import field, fields, trim_ws

SYNC = "sync"
LOCAL = "local"
FILES = "files"

# A repository name in a sync listing: letters, digits, '.', '_' or '-'.
REPO_NAME_PATTERN = r"^[A-Za-z0-9._-]+\z"


def read_dump_files(spark, path: str) -> DataFrame:
    """Raw dumps kept as text files ``<path>/host_id=<id>/<source>.txt`` as host_dumps rows.

    ``source`` is the file name without extension (``sync``, ``local`` or
    ``files``); every line becomes one row, blank lines included, so the
    parsers above see exactly what the host wrote.
    """
    meta = F.col("_metadata.file_path")
    return (spark.read.option("recursiveFileLookup", "true").text(path)
            .select(F.regexp_extract(meta, r"host_id=([0-9]+)/", 1).cast("long").alias("host_id"),
                    F.regexp_extract(meta, r"([^/]+)\.txt\z", 1).alias("source"),
                    F.col("value").alias("line")))


def _parsed(host_dumps: DataFrame, source: str) -> DataFrame:
    return (host_dumps.where(F.col("source") == source)
            .select("host_id", fields("line").alias("f")))


def read_built(hosts: DataFrame, host_dumps: DataFrame) -> DataFrame:
    """Packages in each host's own repository: ``(host_id, name, version)``.

    A sync line counts when it has at least three fields and its first field is
    the host's ``repo_name``; lines of hosts missing from ``hosts`` are ignored.
    When one name is listed with several versions the greatest by binary string
    order is kept.  Lines are reduced to one row per host, repository and name
    (map-side) before the host table is joined; a host has one repository name,
    so the join leaves one row per host and name.
    """
    sync = (_parsed(host_dumps, SYNC)
            .where(F.size("f") >= 3)
            .select("host_id", field(F.col("f"), 1).alias("repo"),
                    field(F.col("f"), 2).alias("name"), field(F.col("f"), 3).alias("version"))
            .groupBy("host_id", "repo", "name").agg(F.max("version").alias("version")))
    repos = hosts.select("host_id", F.col("repo_name").alias("repo"))
    return sync.join(repos, ["host_id", "repo"], "inner").select("host_id", "name", "version")


def read_installed(host_dumps: DataFrame) -> DataFrame:
    """Installed packages of every host: ``(host_id, name, version)``."""
    return (_parsed(host_dumps, LOCAL)
            .where(F.size("f") >= 2)
            .select("host_id", field(F.col("f"), 1).alias("name"), field(F.col("f"), 2).alias("version"))
            .groupBy("host_id", "name").agg(F.max("version").alias("version")))


def listed_names(host_dumps: DataFrame) -> DataFrame:
    """Names any sync repository of the host lists: ``(host_id, name)``, distinct."""
    return (_parsed(host_dumps, SYNC)
            .where((F.size("f") >= 3) & field(F.col("f"), 1).rlike(REPO_NAME_PATTERN))
            .select("host_id", field(F.col("f"), 2).alias("name"))
            .distinct())


def repository_files(host_dumps: DataFrame) -> DataFrame:
    """File names in each host's repository folder: ``(host_id, file_name)``, distinct."""
    return (host_dumps.where(F.col("source") == FILES)
            .select("host_id", trim_ws("line").alias("file_name"))
            .where(F.col("file_name") != "")
            .distinct())


def classify_lines(hosts: DataFrame, host_dumps: DataFrame) -> DataFrame:
    """Every distinct trimmed dump line with its kind and how many raw rows carried it.

    ``sync``: ``built`` (the host's own repository), ``other_repo`` or ``bad``;
    ``local``: ``installed`` (exactly two fields) or ``bad``; ``files``:
    ``signature``, ``package`` or ``other``.  Lines are counted per host before
    the host table is joined, so repeated lines cost nothing downstream.
    """
    lines = (host_dumps.select("host_id", "source", trim_ws("line").alias("line"))
             .where(F.col("line") != "")
             .groupBy("host_id", "source", "line").agg(F.count(F.lit(1)).alias("n")))
    repos = hosts.select("host_id", F.col("repo_name").alias("repo"), F.lit(True).alias("known"))
    f = F.split(F.col("line"), r"\s+")
    first = field(f, 1)
    sync = (F.when(F.col("known").isNull() | (F.size(f) < 3), F.lit("bad"))
            .when(first == F.col("repo"), F.lit("built"))
            .when(first.rlike(REPO_NAME_PATTERN), F.lit("other_repo"))
            .otherwise(F.lit("bad")))
    local = F.when(F.size(f) == 2, F.lit("installed")).otherwise(F.lit("bad"))
    files = (F.when(F.col("line").endswith(".sig"), F.lit("signature"))
             .when(is_package_file("line"), F.lit("package"))
             .otherwise(F.lit("other")))
    kind = (F.when(F.col("source") == SYNC, sync)
            .when(F.col("source") == LOCAL, local)
            .when(F.col("source") == FILES, files)
            .otherwise(F.lit("bad")))
    return (lines.join(repos, "host_id", "left")
            .select("host_id", "source", "line", kind.alias("kind"), F.col("n").cast("long").alias("n")))

"""Tables and folders the jobs write for hosts and for later runs.

* host plans: one folder per host (``host_id=<id>``), replaced per host with
  dynamic partition overwrite so a run never touches hosts it did not plan;
* the runs table: the reports of every run, to which a delivery adds only what
  is new, so a report that is delivered again changes nothing;
* repository listings and ingested dump tables: range-partitioned and sorted
  by ``host_id`` so a reader of one host prunes by file statistics, without
  one folder per host;
* the catalog store: one folder per catalog with its entries and keys,
  created once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pkgledger.functions import files as FN
from pkgledger.functions.text import field
from pkgledger.sources.snapshots import refuse_existing, stage
from pkgledger.streaming.sinks import next_batch, read_table, write_changes
from pkgledger.tables import SCHEMAS


def _by_host(df: DataFrame) -> DataFrame:
    return df.repartitionByRange("host_id").sortWithinPartitions("host_id")


# Hosts whose folders one task writes.
HOSTS_A_TASK = 100


def write_host_folders(rows: DataFrame, target: str, n_hosts: int, replace: bool = False) -> None:
    """Write ``rows`` of about ``n_hosts`` hosts to ``target/host_id=<id>``, one file each.

    Opening a file takes longer than writing a host's few rows, so tasks share
    the hosts evenly, however small their rows are.  With ``replace``, folders of
    these hosts are replaced and others stay; without, ``target`` must be new.
    """
    writer = rows.repartition(n_hosts // HOSTS_A_TASK + 1, "host_id").write.partitionBy("host_id")
    if replace:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(target)
    else:
        writer.mode("errorifexists").parquet(target)


def export_host_plans(spark: SparkSession, plans: DataFrame, target: str, hosts: DataFrame | None = None) -> DataFrame:
    """Write ``plans`` to ``target/plans/host_id=<id>`` and a per-host manifest; return the rows.

    ``hosts`` (``host_id``) are the hosts of the run. One with nothing to do
    gets a plan of a single row without name, plan and action, which replaces
    its previous plan, and a manifest row with 0.

    ``plans`` should be file-backed (staged) so writing it twice does not
    recompute it.
    """
    written = plans
    if hosts is not None:
        idle = hosts.select("host_id").distinct().join(plans, "host_id", "left_anti")
        written = plans.unionByName(idle, allowMissingColumns=True)
    n_hosts = written.select("host_id").distinct().count()
    write_host_folders(written, f"{target}/plans", n_hosts, replace=True)
    manifest = written.groupBy("host_id").agg(
        F.count("plan").alias("n_rows"),
        *[F.count_if(F.col("plan") == p).alias(f"n_{p}") for p in ("build", "install", "remove")])
    write_host_folders(manifest, f"{target}/manifest", n_hosts, replace=True)
    return plans


REPORTS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("digest", T.LongType()), T.StructField("host_id", T.LongType()),
    T.StructField("name", T.StringType()), T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()), T.StructField("exit_code", T.IntegerType()),
    T.StructField("log_length", T.IntegerType()), T.StructField("copies", T.LongType()),
])
REPORT_KEY = ["run_id", "digest"]


def current_runs(reports: DataFrame) -> DataFrame:
    """One row per run from its stored reports: the finished one, else the one with the longest log."""
    order = F.struct(F.col("finished_at").isNotNull(), "finished_at", F.when(F.col("finished_at").isNotNull(), F.col("exit_code")), "log_length")
    fields = ["host_id", "name", "started_at", "finished_at", "exit_code"]
    status = F.when(F.col("r.finished_at").isNotNull(), F.lit("finished")).otherwise(F.lit("running"))
    return (reports.groupBy("run_id").agg(F.max_by(F.struct(*fields), order).alias("r"), F.sum("copies").alias("n_reports"))
            .select("run_id", "r.*", status.alias("status"), "n_reports"))


def read_runs(spark: SparkSession, target: str) -> DataFrame:
    """The runs table at ``target``."""
    return current_runs(read_table(spark, target, REPORTS_SCHEMA, REPORT_KEY))


def upsert_runs(spark: SparkSession, build_runs: DataFrame, target: str) -> DataFrame:
    """Merge a delivery of build reports into the runs table at ``target``; return its runs as they now stand.

    The table keeps each different report of a run once, without its log, with
    the most copies that one delivery brought.  Reports that come in several
    deliveries thus add up, and delivering the same ones again writes nothing.
    """
    batch = next_batch(spark, target)
    content = [c for c in SCHEMAS["build_runs"].fieldNames() if c != "run_id"]
    incoming = (build_runs.groupBy("run_id", F.xxhash64(*content).alias("digest"), "host_id", "name", "started_at", "finished_at", "exit_code",
                                   F.length("log").alias("log_length")).agg(F.count(F.lit(1)).alias("copies")))
    stored = read_table(spark, target, REPORTS_SCHEMA, REPORT_KEY).select(*REPORT_KEY, F.col("copies").alias("had"))
    more = incoming.join(stored, REPORT_KEY, "left").where(F.col("had").isNull() | (F.col("copies") > F.col("had")))
    write_changes(more, batch, target, REPORTS_SCHEMA, REPORT_KEY)
    own = read_table(spark, target, REPORTS_SCHEMA, REPORT_KEY).join(build_runs.select("run_id").distinct(), "run_id", "left_semi")
    return current_runs(own)


def write_listing(spark: SparkSession, listing: DataFrame, target: str) -> DataFrame:
    """Write repository listings sorted by host; return them as read back."""
    refuse_existing(spark, target)
    _by_host(listing).write.mode("errorifexists").parquet(target)
    return spark.read.schema(listing.schema).parquet(target)


def write_ingested(spark: SparkSession, classified: DataFrame, target: str) -> DataFrame:
    """Write clean built, installed and package-file tables and quarantine bad lines.

    Returns the classified distinct lines.
    """
    refuse_existing(spark, target)
    c = stage(classified, f"{target}/lines")
    f = F.split(F.col("line"), r"\s+")
    built = c.where(F.col("kind") == "built").select(
        "host_id", field(f, 2).alias("name"), field(f, 3).alias("version"))
    built = built.groupBy("host_id", "name").agg(F.max("version").alias("version"))
    installed = c.where(F.col("kind") == "installed").select(
        "host_id", field(f, 1).alias("name"), field(f, 2).alias("version"))
    installed = installed.groupBy("host_id", "name").agg(F.max("version").alias("version"))
    files = c.where(F.col("kind") == "package").select(
        "host_id", F.col("line").alias("file_name"), FN.stem("line").alias("name"), FN.version("line").alias("version"))
    bad = c.where(F.col("kind") == "bad").select("host_id", "source", "line", "n")
    for name, df in (("built", built), ("installed", installed), ("package_files", files), ("quarantine", bad)):
        _by_host(df).write.mode("errorifexists").parquet(f"{target}/{name}")
    return c


STORE_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("git_url", T.StringType()), T.StructField("pkgbuild_path", T.StringType()),
    T.StructField("locked_rev", T.StringType()), T.StructField("fingerprint", T.StringType()),
    T.StructField("armored", T.StringType()), T.StructField("seq", T.LongType()),
    T.StructField("catalog_id", T.LongType()),
])


def init_catalog_store(spark: SparkSession, entries: DataFrame, keyring: DataFrame, target: str) -> DataFrame:
    """Create the store: ``target/catalog_id=<id>`` holds that catalog's entries and keys.

    Fails without writing when ``target`` exists.  Returns per catalog the
    number of entries and keys written.
    """
    refuse_existing(spark, target)
    null = F.lit(None).cast("string")
    pk = entries.select(F.lit("package").alias("kind"), "name", "git_url", "pkgbuild_path", "locked_rev",
                        null.alias("fingerprint"), null.alias("armored"), F.lit(None).cast("long").alias("seq"),
                        "catalog_id")
    keys = keyring.select(F.lit("key").alias("kind"), null.alias("name"), null.alias("git_url"),
                          null.alias("pkgbuild_path"), null.alias("locked_rev"), "fingerprint", "armored", "seq",
                          "catalog_id")
    (pk.unionByName(keys).hint("rebalance", "catalog_id")
     .write.mode("errorifexists").partitionBy("catalog_id").parquet(target))
    stored = spark.read.schema(STORE_SCHEMA).parquet(target)
    return (stored.groupBy("catalog_id")
            .agg(F.count_if(F.col("kind") == "package").alias("n_packages"),
                 F.count_if(F.col("kind") == "key").alias("n_keys"))
            .select("catalog_id", F.col("n_packages").cast("long"), F.col("n_keys").cast("long")))

"""Structured Streaming jobs over the change history and the build reports.

Sources are file streams over a folder with a declared schema (new files are
new arrivals).  State lives in Spark's checkpointed state store:

* ``follow_changes`` keeps, per package, the winning row of a streaming
  ``max_by`` aggregate.  A later-arriving row with a smaller ``seq`` never
  replaces it, a re-delivered row changes nothing, and a winning ``remove``
  stays in state as a tombstone so an older ``add`` cannot revive the package.
* ``change_rate`` counts every change once, however often and however late it
  is delivered, per event-time window.
* ``latest_build_state`` and ``build_activity`` must count each run id once by
  its best report, even when reports of one run id arrive in different
  batches with different contents.  Each micro-batch merges its reports into
  a runs table keyed by run id and then recomputes only the keys (host and
  package, or package and hour) whose runs changed.

Every query runs with ``trigger(availableNow=True)`` into tables that grow by
the keys each batch changes; restarting with the same checkpoint and output folders
resumes where the last run stopped, without loss or duplicates.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pkgledger.sources.snapshots import is_dir
from pkgledger.streaming.sinks import read_table, write_changes
from pkgledger.tables import SCHEMAS, table_path


def event_time(ntz_col: str) -> F.Column:
    """The UTC instant of a wall-clock (``timestamp_ntz``) column, for watermarks and windows.

    Goes through epoch microseconds, so the session time zone plays no part.
    """
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {ntz_col})"))


def read_stream(spark: SparkSession, source_dir: str, table: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table's Parquet files under ``source_dir``."""
    r = spark.readStream.schema(SCHEMAS[table]).format("parquet")
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.load(source_dir)


def stream_table(spark: SparkSession, data_dir: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of one input table, whether it is a single Parquet file or a folder of them."""
    path = table_path(data_dir, table)
    if is_dir(spark, path):
        return read_stream(spark, path, table, max_files_per_trigger=max_files_per_trigger)
    return read_stream(spark, data_dir, table, posixpath.basename(path), max_files_per_trigger)


def _run_batches(stream: DataFrame, checkpoint_dir: str, step, name: str) -> None:
    """Run ``step(batch, batch_id)`` over every available micro-batch (append mode), then stop."""
    q = (stream.writeStream.outputMode("append")
         .option("checkpointLocation", checkpoint_dir)
         .foreachBatch(step)
         .trigger(availableNow=True)
         .queryName(name)
         .start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _run(stream: DataFrame, out_dir: str, checkpoint_dir: str, schema: T.StructType, keys: list[str], name: str) -> None:
    q = (stream.writeStream.outputMode("update")
         .option("checkpointLocation", checkpoint_dir)
         .foreachBatch(lambda df, bid: write_changes(df, bid, out_dir, schema, keys))
         .trigger(availableNow=True)
         .queryName(name)
         .start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


PACKAGE_KEY = ["catalog_id", "name"]
REPLICA_STATE = T.StructType([
    T.StructField("catalog_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("seq", T.LongType()), T.StructField("action", T.StringType()),
    T.StructField("git_url", T.StringType()), T.StructField("pkgbuild_path", T.StringType()),
    T.StructField("rev", T.StringType()),
])


def follow_changes(changes: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Keep the replica state (winning change per package, tombstones included) current."""
    rec = F.struct("seq", "action", "git_url", "pkgbuild_path", "rev")
    state = (changes.where(F.col("action").isin("add", "update", "remove") & F.col("name").isNotNull())
             .groupBy("catalog_id", "name").agg(F.max_by(rec, F.col("seq")).alias("w"))
             .select("catalog_id", "name", "w.*"))
    _run(state, out_dir, checkpoint_dir, REPLICA_STATE, PACKAGE_KEY, "follow_changes")


def replica(spark: SparkSession, out_dir: str) -> DataFrame:
    """Present packages of the replica: the state without tombstones."""
    s = read_table(spark, out_dir, REPLICA_STATE, PACKAGE_KEY)
    return (s.where(F.col("action") != "remove")
            .select("catalog_id", "name", "git_url", "pkgbuild_path", F.col("rev").alias("locked_rev"), "seq"))


BUILD_STATE = T.StructType([
    T.StructField("host_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("run_id", T.LongType()), T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()), T.StructField("exit_code", T.IntegerType()),
])
RUN_STATE = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("host_id", T.LongType()),
    T.StructField("name", T.StringType()), T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("finished_at", T.TimestampNTZType()), T.StructField("exit_code", T.IntegerType()),
    T.StructField("log_len", T.IntegerType()),
])
_RUN_FIELDS = [f.name for f in RUN_STATE.fields]


def _report_order() -> F.Column:
    return F.struct(F.col("finished_at").isNotNull(), "finished_at", "exit_code", "log_len")


def _upsert_runs(batch: DataFrame, batch_id: int, runs_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Merge a batch of reports into the runs table (one chosen report per run id).

    Returns the new runs table, and the previous and new chosen reports of
    the runs this batch touched, so callers can refresh only what moved.
    """
    spark = batch.sparkSession
    incoming = batch.select(*[c for c in _RUN_FIELDS if c != "log_len"], F.length("log").alias("log_len"))
    touched = incoming.select("run_id").distinct()
    old = read_table(spark, runs_dir, RUN_STATE, ["run_id"], batch_id).join(touched, "run_id", "left_semi")
    rec = F.struct(*[c for c in _RUN_FIELDS if c != "run_id"])
    chosen = (old.unionByName(incoming).groupBy("run_id").agg(F.max_by(rec, _report_order()).alias("r"))
              .select("run_id", "r.*"))
    write_changes(chosen, batch_id, runs_dir, RUN_STATE, ["run_id"])
    runs = read_table(spark, runs_dir, RUN_STATE, ["run_id"], batch_id + 1)
    return runs, old, runs.join(touched, "run_id", "left_semi")


def _replace_keys(out_dir: str, batch_id: int, schema: T.StructType, keys: list[str], affected: DataFrame, fresh: DataFrame) -> None:
    """Write the ``fresh`` rows of the ``affected`` keys; a key without one is removed."""
    rows = affected.join(fresh.withColumn("_gone", F.lit(False)), keys, "left").withColumn("_gone", F.col("_gone").isNull())
    write_changes(rows, batch_id, out_dir, schema, keys)


def latest_build_state(reports: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Keep the newest run per host and package, with its chosen report, current.

    Each micro-batch first merges its reports into a runs table keyed by run
    id (so a run id counts once, with its best report, whenever its reports
    arrive), then recomputes the newest run only for the host-package pairs
    whose runs changed.  A late report of an older run therefore never
    replaces a newer one, and re-delivered reports change nothing.
    """
    runs_dir = f"{out_dir}/runs"
    state_dir = f"{out_dir}/state"

    def step(batch: DataFrame, batch_id: int) -> None:
        runs, old, new = _upsert_runs(batch, batch_id, runs_dir)
        affected = old.select("host_id", "name").unionByName(new.select("host_id", "name")).distinct()
        rec = F.struct("run_id", "started_at", "finished_at", "exit_code")
        fresh = (runs.join(affected, ["host_id", "name"], "left_semi")
                 .groupBy("host_id", "name").agg(F.max_by(rec, F.struct("started_at", "run_id")).alias("w"))
                 .select("host_id", "name", "w.*"))
        _replace_keys(state_dir, batch_id, BUILD_STATE, ["host_id", "name"], affected, fresh)

    _run_batches(reports, checkpoint_dir, step, "latest_build_state")


def build_state(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table(spark, f"{out_dir}/state", BUILD_STATE, ["host_id", "name"])


CHANGE_RATE_KEY = ["catalog_id", "day", "action"]
CHANGE_RATE = T.StructType([
    T.StructField("catalog_id", T.LongType()), T.StructField("day", T.DateType()),
    T.StructField("action", T.StringType()), T.StructField("n", T.LongType()),
])


def change_rate(changes: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Changes per catalog, day and action; each ``(catalog_id, seq)`` counts once, however late it arrives.

    There is no watermark, so no row is ever dropped as late; the state keeps one
    short key per commit. Long histories belong in the RocksDB state store.
    """
    counted = (changes.withColumn("event", event_time("ts"))
               .dropDuplicates(["catalog_id", "seq"])
               .groupBy("catalog_id", F.window("event", "1 day").alias("w"), F.to_date("ts").alias("day"), "action")
               .agg(F.count(F.lit(1)).alias("n"))
               .select("catalog_id", "day", "action", "n"))
    _run(counted, out_dir, checkpoint_dir, CHANGE_RATE, CHANGE_RATE_KEY, "change_rate")


def change_rate_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table(spark, out_dir, CHANGE_RATE, CHANGE_RATE_KEY)


BUILD_ACTIVITY = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("n_finished", T.LongType()), T.StructField("n_failed", T.LongType()),
])


def build_activity(reports: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Finished and failed builds per package and hour; each run counts once, by its chosen report.

    The runs table keyed by run id absorbs late and repeated reports; only the
    package-hour windows whose runs changed are recounted, so a report that
    arrives weeks late still lands in its own hour.
    """
    runs_dir = f"{out_dir}/runs"
    state_dir = f"{out_dir}/state"

    def windows(df: DataFrame) -> DataFrame:
        return (df.where(F.col("finished_at").isNotNull())
                .select("name", F.date_trunc("hour", "finished_at").alias("window_start")))

    def step(batch: DataFrame, batch_id: int) -> None:
        runs, old, new = _upsert_runs(batch, batch_id, runs_dir)
        affected = windows(old).unionByName(windows(new)).distinct()
        fresh = (runs.where(F.col("finished_at").isNotNull())
                 .withColumn("window_start", F.date_trunc("hour", "finished_at"))
                 .join(affected, ["name", "window_start"], "left_semi")
                 .groupBy("name", "window_start")
                 .agg(F.count(F.lit(1)).alias("n_finished"),
                      F.count_if(~F.col("exit_code").eqNullSafe(0)).alias("n_failed")))
        _replace_keys(state_dir, batch_id, BUILD_ACTIVITY, ["name", "window_start"], affected, fresh)

    _run_batches(reports, checkpoint_dir, step, "build_activity")


def build_activity_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table(spark, f"{out_dir}/state", BUILD_ACTIVITY, ["name", "window_start"])

"""Locks over time: which revision a build came from, and how long it has lagged behind.

A build meets the history of its package as of the moment it started.  That
as-of join sorts builds and locks together by time over range partitions, so a
package with a long history, or one that every host builds, is spread over many
tasks and no build is paired with more than one lock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pkgledger.context import checkpointed, ensure_checkpoint_dir
from pkgledger.functions.times import days_between
from pkgledger.operators import builds as B
from pkgledger.operators import catalog as C
from pkgledger.operators.fleet import followed_hosts
from pkgledger.operators.ordering import positions

_KEY = ["catalog_id", "name"]


def latest_as_of(events: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """``events`` with the best change of their key made until then, as column ``latest``.

    ``events`` and ``changes`` both carry ``keys`` and a time ``at``; a change
    also carries ``change``, a struct whose greatest value is the best.  A
    change at the event's own time counts.  Events without one get null.
    """
    payload = [c for c in events.columns if c not in (*keys, "at")]
    rows = (events.select(*keys, "at", F.lit(1).alias("_side"), F.struct(*payload).alias("_event"))
            .unionByName(changes.select(*keys, "at", F.lit(0).alias("_side"), "change"), allowMissingColumns=True))
    ranged = rows.repartitionByRange(*keys, "at", "_side").withColumn("_pid", F.spark_partition_id())
    seen = Window.partitionBy("_pid", *keys).orderBy("at", "_side").rowsBetween(Window.unboundedPreceding, 0)
    # Range bounds are sampled per shuffle; the checkpoint lets both reads below see the same partitions.
    ensure_checkpoint_dir(events.sparkSession)
    local = ranged.withColumn("_seen", F.max("change").over(seen)).checkpoint(eager=True)
    # What earlier partitions hold of a key that reaches into later ones: a row per key and partition.
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = (local.groupBy("_pid", *keys).agg(F.max("change").alias("_best"))
               .select("_pid", *keys, F.max("_best").over(before).alias("_carried")).where(F.col("_carried").isNotNull()))
    return (local.where(F.col("_side") == 1).join(carried, ["_pid", *keys], "left")
            .select(*keys, "at", "_event.*", F.greatest("_seen", "_carried").alias("latest")))


def package_locks(change_log: DataFrame) -> DataFrame:
    """Every add and update of a package once: ``(catalog_id, name, seq, ts, rev)``."""
    return (C.package_changes(change_log).where(F.col("action") != "remove")
            .groupBy(*_KEY, "seq").agg(F.min(F.struct("ts", "rev")).alias("r"))
            .select(*_KEY, "seq", "r.ts", "r.rev"))


def last_good_builds(build_runs: DataFrame) -> DataFrame:
    """The successful run per host and package that started last: ``(host_id, name, started_at)``."""
    good = B.finished_runs(build_runs).where(~F.col("failed"))
    return good.groupBy("host_id", "name").agg(F.max("started_at").alias("started_at"))


def stale_build_age(hosts: DataFrame, build_runs: DataFrame, change_log: DataFrame, as_of) -> DataFrame:
    """Builds made from another revision than today's lock, and for how many days until ``as_of``.

    A build came from the last lock recorded when it started.  It is stale since
    the lock that followed the last one of that revision, so a package locked
    back to the revision it was built from counts as current again.
    """
    # Read by the as-of join, the order of locks and their ends.
    locks = checkpointed(package_locks(change_log))
    current = C.last_change(C.package_changes(change_log)).where(F.col("action") != "remove").select(*_KEY)
    ends = locks.groupBy(*_KEY).agg(F.max_by(F.struct("rev"), "seq").alias("last"), F.min_by("ts", "seq").alias("first_ts"))
    ends = ends.join(current, _KEY, "left_semi").select(*_KEY, F.col("last.rev").alias("locked_rev"), "first_ts")
    builds = (last_good_builds(build_runs).join(followed_hosts(hosts), "host_id")
              .select(*_KEY, F.col("started_at").alias("at"), "host_id"))
    changes = locks.select(*_KEY, F.col("ts").alias("at"), F.struct("seq", "rev").alias("change"))
    stale = (latest_as_of(builds, changes, _KEY).select("host_id", *_KEY, F.col("latest.rev").alias("built_rev"))
             .join(ends, _KEY).where(~F.col("built_rev").eqNullSafe(F.col("locked_rev"))))
    order = positions(locks, _KEY, ["seq"], "nth")
    following = order.select(*_KEY, (F.col("nth") - 1).alias("nth"), F.col("ts").alias("next_ts"))
    moved = (order.groupBy(*_KEY, F.col("rev").alias("built_rev")).agg(F.max("nth").alias("nth"))
             .join(following, [*_KEY, "nth"]).drop("nth"))
    same = [stale[c].eqNullSafe(moved[c]) for c in (*_KEY, "built_rev")]
    since = F.coalesce("next_ts", "first_ts")
    return stale.join(moved, same[0] & same[1] & same[2], "left").select(
        "host_id", stale["catalog_id"], stale["name"], stale["built_rev"], "locked_rev", since.alias("stale_since"),
        days_between(since, C.timestamp_literal(as_of)).alias("stale_days"))


def breaking_updates(hosts: DataFrame, build_runs: DataFrame, change_log: DataFrame) -> DataFrame:
    """Locked revisions under which a package's builds fail more often than under the one before.

    Neighbouring locks of the same revision count as one period, and locks that
    nobody built from are passed over.  Builds are counted per lock and host
    first, so what is put in order are the locks of a package, not its builds.
    """
    runs = (B.finished_runs(build_runs).join(followed_hosts(hosts), "host_id")
            .select(*_KEY, F.col("started_at").alias("at"), "host_id", "failed"))
    changes = C.package_changes(change_log).select(*_KEY, F.col("ts").alias("at"), F.struct("seq", "action", "rev").alias("change"))
    counted = checkpointed(
        latest_as_of(runs, changes, _KEY).where(F.col("latest.action") != "remove")
        .groupBy(*_KEY, "latest.seq", "latest.rev", "host_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("failed").alias("bad")))
    by_seq = Window.partitionBy(*_KEY).orderBy("seq")
    starts = (~F.col("rev").eqNullSafe(F.lag("rev").over(by_seq))).cast("int")
    periods = (counted.select(*_KEY, "seq", "rev").distinct().withColumn("starts", starts)
               .select(*_KEY, "seq", F.sum("starts").over(by_seq).alias("period")))
    totals = (counted.join(periods, [*_KEY, "seq"]).groupBy(*_KEY, "period", "host_id")
              .agg(F.min("seq").alias("seq"), F.first("rev").alias("rev"), F.sum("n").alias("n"), F.sum("bad").alias("bad"))
              .groupBy(*_KEY, "period")
              .agg(F.min("seq").alias("seq"), F.first("rev").alias("rev"), F.sum("n").alias("n_runs"), F.sum("bad").alias("n_failed"),
                   F.count_if(F.col("bad") > 0).alias("n_failed_hosts")))
    before = F.lag(F.struct("rev", "n_runs", "n_failed")).over(Window.partitionBy(*_KEY).orderBy("period"))
    return (totals.withColumn("prev", before)
            .where(F.col("n_failed") * F.col("prev.n_runs") > F.col("prev.n_failed") * F.col("n_runs"))
            .select(*_KEY, "seq", "rev", "n_runs", "n_failed", "n_failed_hosts", F.col("prev.rev").alias("prev_rev"),
                    F.col("prev.n_runs").alias("prev_runs"), F.col("prev.n_failed").alias("prev_failed")))

"""Build runs reported by hosts: de-duplicate reports, judge outcomes, match files.

A run may be reported several times (re-sent copies, an unfinished report
followed by the finished one).  ``chosen_reports`` keeps one report per
``run_id`` with a single partial aggregate (``max_by`` over an ordering
struct).  Whatever a job needs from the multi-kilobyte ``log`` is derived
before that aggregate, so only small flags and strings cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgledger.context import checkpointed
from pkgledger.functions import files as FN
from pkgledger.functions.text import lines, trim_ws
from pkgledger.operators.ordering import positions

# The build tool's message when a source signature's key is not trusted.
PGP_MESSAGE = "One or more PGP signatures could not be verified"
# The key id follows this phrase in the tool's log.
UNKNOWN_KEY_PATTERN = r"unknown public key ([0-9A-Fa-f]{16})"
REPORT_COLUMNS = ["run_id", "host_id", "name", "started_at", "finished_at", "exit_code"]


def _report_order() -> Column:
    """Finished reports beat unfinished ones; then later finish, higher exit code, longer log."""
    return F.struct(F.col("finished_at").isNotNull(), F.col("finished_at"), F.col("exit_code"),
                    F.length("log"))


def chosen_reports(build_runs: DataFrame, **derived: Column) -> DataFrame:
    """One row per ``run_id``: its chosen report, ``status`` and ``n_reports``.

    ``derived`` columns are computed on every raw report (typically from the
    log) and the chosen report's values are kept.
    """
    cols = REPORT_COLUMNS[1:] + list(derived)
    rec = F.struct(*[F.col(c) for c in REPORT_COLUMNS[1:]], *[v.alias(k) for k, v in derived.items()])
    return (build_runs
            .groupBy("run_id")
            .agg(F.max_by(rec, _report_order()).alias("r"), F.count(F.lit(1)).alias("n_reports"))
            .select("run_id", *[F.col("r")[c].alias(c) for c in cols],
                    F.when(F.col("r.finished_at").isNotNull(), F.lit("finished")).otherwise(F.lit("running"))
                    .alias("status"),
                    "n_reports"))


def finished_runs(build_runs: DataFrame, **derived: Column) -> DataFrame:
    """Chosen reports of finished runs, with ``failed`` (exit code other than 0)."""
    return (chosen_reports(build_runs, **derived)
            .where(F.col("finished_at").isNotNull())
            .withColumn("failed", failed_exit(F.col("exit_code"))))


def failed_exit(exit_code: Column) -> Column:
    """A finished run failed unless its exit code is 0 (a missing code counts as failed)."""
    return ~exit_code.eqNullSafe(0)


def needs_pgp_key(log: str | Column = "log") -> Column:
    c = F.col(log) if isinstance(log, str) else log
    return c.contains(PGP_MESSAGE)


def triage_builds(build_runs: DataFrame) -> DataFrame:
    """Per run: succeeded (null while unfinished) and whether the log shows an untrusted key."""
    r = chosen_reports(build_runs, needs_pgp_key=needs_pgp_key())
    succeeded = F.when(F.col("finished_at").isNotNull(), F.col("exit_code").eqNullSafe(0))
    return r.select("run_id", "host_id", "name", succeeded.alias("succeeded"), "needs_pgp_key")


def failure_rates(build_runs: DataFrame) -> DataFrame:
    """Per package: finished runs, failures, untrusted-key runs, hosts and failure rate.

    Counting distinct hosts is a two-level aggregate (per host, then per
    package), both partial, so a package built everywhere is no hot spot.
    """
    r = finished_runs(build_runs, pgp=needs_pgp_key())
    per_host = r.groupBy("name", "host_id").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_if("failed").alias("n_failed"), F.count_if("pgp").alias("n_pgp"))
    return (per_host.groupBy("name")
            .agg(F.sum("n_runs").alias("n_runs"), F.sum("n_failed").alias("n_failed"),
                 F.sum("n_pgp").alias("n_pgp"), F.count(F.lit(1)).alias("n_hosts"))
            .select("name", *[F.col(c).cast("long").alias(c) for c in ("n_runs", "n_failed", "n_pgp", "n_hosts")],
                    (F.col("n_failed") / F.col("n_runs")).cast("double").alias("failure_rate")))


def failure_signature(log: str | Column = "log") -> Column:
    """First log line with ``ERROR`` or ``error:``, trimmed, digit runs masked as ``#``."""
    c = F.col(log) if isinstance(log, str) else log
    hits = F.filter(lines(c), lambda l: l.contains("ERROR") | l.contains("error:"))
    first = F.try_element_at(hits, F.lit(1))
    return F.coalesce(F.regexp_replace(trim_ws(first), "[0-9]+", "#"), F.lit("(none)"))


def failure_signatures(build_runs: DataFrame) -> DataFrame:
    """Failed runs grouped by masked first error line: runs, hosts and packages per signature."""
    sig = F.when(failed_exit(F.col("exit_code")), failure_signature())
    r = finished_runs(build_runs, signature=sig).where(F.col("failed"))
    return (r.groupBy("signature")
            .agg(F.count(F.lit(1)).alias("n_runs"), F.countDistinct("host_id").alias("n_hosts"),
                 F.countDistinct("name").alias("n_names")))


def cited_keys(build_runs: DataFrame) -> DataFrame:
    """``(run_id, host_id, name, key_id)`` for every untrusted key a failed run's log names."""
    keys = F.when(failed_exit(F.col("exit_code")), F.regexp_extract_all("log", F.lit(UNKNOWN_KEY_PATTERN), 1))
    r = finished_runs(build_runs, keys=keys).where(F.col("failed"))
    return (r.select("run_id", "host_id", "name", F.explode("keys").alias("key_id"))
            .select("run_id", "host_id", "name", F.upper("key_id").alias("key_id")).distinct())


def missing_pgp_keys(hosts: DataFrame, build_runs: DataFrame, keyring: DataFrame) -> DataFrame:
    """Per catalog, keys that failed builds asked for and its trusted keyring lacks.

    "The keyring has a fingerprint ending with the key id" becomes an
    equi-join on the fingerprint's last 16 characters, upper-cased.
    """
    h = hosts.where(F.col("catalog_id").isNotNull()).select("host_id", "catalog_id")
    trusted = (keyring.select("catalog_id", F.upper(F.substring("fingerprint", -16, 16)).alias("key_id"))
               .where(F.length("key_id") == 16).distinct())
    cited = cited_keys(build_runs).join(h, "host_id", "inner")
    return (cited.join(trusted, ["catalog_id", "key_id"], "left_anti")
            .groupBy("catalog_id", "key_id")
            .agg(F.countDistinct("run_id").alias("n_runs"), F.countDistinct("name").alias("n_names")))


def flaky_builds(build_runs: DataFrame) -> DataFrame:
    """Host-package pairs whose finished runs switch between success and failure at least twice.

    Runs are numbered within their pair by ``(started_at, run_id)`` with
    range-partitioned positions, and each run is joined to the next one by
    ``(host_id, name, position + 1)``: an equi-join on unique keys, so a pair
    with a huge history is spread over many tasks instead of one window.
    """
    r = finished_runs(build_runs).select("host_id", "name", "started_at", "run_id", "failed")
    numbered = positions(r, ["host_id", "name"], ["started_at", "run_id"], "pos").select(
        "host_id", "name", "pos", "failed")
    nxt = numbered.select("host_id", "name", (F.col("pos") - 1).alias("pos"), F.col("failed").alias("next_failed"))
    pairs = numbered.join(nxt, ["host_id", "name", "pos"], "left")
    return (pairs.groupBy("host_id", "name")
            .agg(F.count(F.lit(1)).alias("n_runs"), F.count_if("failed").alias("n_failed"),
                 F.count_if(F.col("next_failed").isNotNull() & (F.col("next_failed") != F.col("failed")))
                 .alias("n_flips"))
            .where(F.col("n_flips") >= 2))


def failure_streaks(build_runs: DataFrame) -> DataFrame:
    """Pairs whose latest run failed: streak length, start of the streak, last success.

    Two partial aggregates and a join instead of a window: the latest run and
    the latest success per pair, then the runs after that success.
    """
    # Read twice below, so the de-duplicated runs are computed once.
    r = checkpointed(finished_runs(build_runs).select("host_id", "name", "run_id", "started_at", "finished_at",
                                                      "failed", F.struct("finished_at", "run_id").alias("k")))
    last = (r.groupBy("host_id", "name")
            .agg(F.max_by("failed", "k").alias("last_failed"),
                 F.max(F.when(~F.col("failed"), F.col("k"))).alias("ok_k")))
    failing = last.where(F.col("last_failed"))
    after = r.join(failing, ["host_id", "name"], "inner").where(F.col("ok_k").isNull() | (F.col("k") > F.col("ok_k")))
    return (after.groupBy("host_id", "name")
            .agg(F.count(F.lit(1)).alias("streak"), F.min_by("started_at", "k").alias("failing_since"),
                 F.first("ok_k").alias("ok_k"))
            .select("host_id", "name", F.col("streak").cast("long").alias("streak"), "failing_since",
                    F.col("ok_k.finished_at").alias("last_success_at")))


def latest_finished(build_runs: DataFrame, *more: str) -> DataFrame:
    """The latest finished report per ``(host_id, name)``: greatest finish, then run id; ``more`` columns on request."""
    rec = F.struct("run_id", "finished_at", "exit_code", *more)
    order = F.struct("finished_at", "run_id", "exit_code")
    return (build_runs.where(F.col("finished_at").isNotNull())
            .groupBy("host_id", "name").agg(F.max_by(rec, order).alias("r"))
            .select("host_id", "name", "r.*"))


def duration_quantiles(build_runs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 build seconds per package (rank error about 1/accuracy)."""
    r = finished_runs(build_runs).select(
        "name", (F.expr("timestampdiff(MICROSECOND, started_at, finished_at)") / F.lit(1e6)).alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return (r.groupBy("name").agg(F.count(F.lit(1)).alias("n_runs"), q.alias("q"))
            .select("name", "n_runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# -- package files -----------------------------------------------------------------

def published_versions(build_runs: DataFrame) -> DataFrame:
    """``(host_id, name, version)`` published by each pair's latest finished run, when it succeeded.

    Every output file of that run publishes its stem; when two runs publish
    the same stem on a host, the later finish (then run id) wins.
    """
    latest = latest_finished(build_runs, "package_files").where(F.col("exit_code") == 0)
    files = latest.select("host_id", "run_id", "finished_at", F.explode("package_files").alias("f"))
    return (files.where(FN.splits("f"))
            .select("host_id", FN.stem("f").alias("name"), FN.version("f").alias("version"),
                    F.struct("finished_at", "run_id", FN.version("f")).alias("k"))
            .groupBy("host_id", "name").agg(F.max_by("version", "k").alias("version")))


def publish_builds(built: DataFrame, build_runs: DataFrame) -> DataFrame:
    """New repository listing per host and the versions it replaces."""
    old = built.select("host_id", "name", F.col("version").alias("old"))
    new = published_versions(build_runs).select("host_id", "name", F.col("version").alias("new"))
    j = old.join(new, ["host_id", "name"], "full_outer")
    superseded = F.when(F.col("new").isNotNull() & F.col("old").isNotNull() & (F.col("new") != F.col("old")),
                        F.col("old"))
    return j.select("host_id", "name", F.coalesce("new", "old").alias("version"),
                    superseded.alias("superseded_version"))


def _hyphen_prefixes(file_name: Column) -> Column:
    """Every prefix of a file name that ends just before a ``-``."""
    parts = F.split(file_name, "-", -1)
    n = F.size(parts)
    return F.when(n > 1, F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                                     lambda i: F.array_join(F.slice(parts, F.lit(1), i), "-")))


def match_artifacts(target_outputs: DataFrame, host_files: DataFrame) -> DataFrame:
    """Stored files belonging to each target's recipe outputs, ``exact`` or ``glob_only``.

    ``target_outputs`` is ``(host_id, name, output)`` with output file names,
    ``host_files`` is ``(host_id, file_name)``.  Exact matches are an
    equi-join on ``(host_id, stem, suffix)``.  The loose ``stem-*-suffix``
    pattern is also an equi-join: each stored file is exploded into its
    hyphen-delimited prefixes and joined on the output's stem, then the
    suffix is checked - never a ``LIKE`` join over all pairs of a host.
    """
    # Both sides are read by the exact and the loose match, so each is reduced and computed once.
    outs = checkpointed(target_outputs.where(FN.splits("output"))
                        .select("host_id", "name", FN.stem("output").alias("stem"), FN.suffix("output").alias("suffix"))
                        .distinct())
    files = checkpointed(host_files.select("host_id", "file_name"))
    exact = (files.where(FN.splits("file_name"))
             .select("host_id", "file_name", FN.stem("file_name").alias("stem"), FN.suffix("file_name").alias("suffix"))
             .join(outs, ["host_id", "stem", "suffix"], "inner")
             .select("host_id", "name", "file_name", F.lit(2).alias("rank")))
    loose = (files.select("host_id", "file_name", F.explode(_hyphen_prefixes(F.col("file_name"))).alias("stem"))
             .join(outs, ["host_id", "stem"], "inner")
             .where(F.col("file_name").endswith(F.concat(F.lit("-"), F.col("suffix")))
                    & (F.length("file_name") >= F.length("stem") + F.length("suffix") + 3))
             .select("host_id", "name", "file_name", F.lit(1).alias("rank")))
    return (exact.unionByName(loose)
            .groupBy("host_id", "name", "file_name").agg(F.max("rank").alias("rank"))
            .select("host_id", "name", "file_name",
                    F.when(F.col("rank") == 2, F.lit("exact")).otherwise(F.lit("glob_only")).alias("match")))


def orphan_artifacts(package_files: DataFrame, built: DataFrame) -> DataFrame:
    """Package files the host's repository listing no longer references."""
    f = package_files.select("host_id", "file_name", FN.stem("file_name").alias("stem"),
                             FN.version("file_name").alias("version"))
    listing = built.select("host_id", F.col("name").alias("stem"), F.col("version").alias("listed"))
    reason = (F.when(F.col("listed").isNull(), F.lit("unlisted"))
              .when(F.col("listed") != F.col("version"), F.lit("superseded")))
    return (f.join(listing, ["host_id", "stem"], "left")
            .select("host_id", "file_name", "stem", "version", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))

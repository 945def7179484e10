"""Fleet-wide roll-ups: drift per catalog, version skew, host compliance, reach.

Roll-ups that only need host facts that exist (a package built or installed)
start from those facts and attach the host's catalog, instead of first
expanding every host against every catalog entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pkgledger.functions.answers import PENDING, decision
from pkgledger.functions.text import field, fields
from pkgledger.functions.versions import CURRENT, NOT_BUILT, STALE, UNKNOWN
from pkgledger.operators.approvals import stage_answers
from pkgledger.operators.drift import file_change_counts
from pkgledger.operators.fleet import followed_hosts
from pkgledger.sources.host_dumps import REPO_NAME_PATTERN, SYNC


def fleet_drift_summary(stale: DataFrame) -> DataFrame:
    """Per catalog: hosts, host-package pairs and pairs per build state."""
    states = [(CURRENT, "n_current"), (STALE, "n_stale"), (NOT_BUILT, "n_not_built"), (UNKNOWN, "n_unknown")]
    per_host = stale.groupBy("catalog_id", "host_id").agg(
        F.count(F.lit(1)).alias("n_pairs"), *[F.count_if(F.col("state") == s).alias(c) for s, c in states])
    cols = ["n_pairs"] + [c for _, c in states]
    g = per_host.groupBy("catalog_id").agg(F.count(F.lit(1)).alias("n_hosts"),
                                           *[F.sum(c).alias(c) for c in cols])
    return g.select("catalog_id", F.col("n_hosts").cast("long").alias("n_hosts"),
                    *[F.col(c).cast("long").alias(c) for c in cols],
                    (F.col("n_current") / F.col("n_pairs")).cast("double").alias("share_current"))


def hosts_per_catalog(hosts: DataFrame) -> DataFrame:
    return followed_hosts(hosts).groupBy("catalog_id").agg(F.count(F.lit(1)).alias("n_hosts"))


def _installed_entries(hosts: DataFrame, entries: DataFrame, installed: DataFrame) -> DataFrame:
    """Installed packages that are entries of the host's catalog, with the catalog id."""
    return (installed.join(followed_hosts(hosts), "host_id", "inner")
            .join(entries.select("catalog_id", "name"), ["catalog_id", "name"], "left_semi"))


def version_skew(hosts: DataFrame, entries: DataFrame, versions: DataFrame, installed: DataFrame) -> DataFrame:
    """Per entry of a followed catalog: installed versions in use, the most common, and hits on target."""
    per_version = (_installed_entries(hosts, entries, installed)
                   .groupBy("catalog_id", "name", "version").agg(F.count(F.lit(1)).alias("cnt")))
    stats = (per_version.join(versions.select("catalog_id", "name", "target_version"), ["catalog_id", "name"], "left")
             .groupBy("catalog_id", "name")
             .agg(F.sum("cnt").alias("n_installed"), F.count(F.lit(1)).alias("n_versions"),
                  F.sum(F.when(F.col("version") == F.col("target_version"), F.col("cnt")).otherwise(0)).alias("n_at_target"),
                  F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("version").alias("v"))).alias("top")))
    return (entries.select("catalog_id", "name")
            .join(hosts_per_catalog(hosts), "catalog_id", "inner")
            .join(stats, ["catalog_id", "name"], "left")
            .select("catalog_id", "name", F.col("n_hosts").cast("long").alias("n_hosts"),
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("n_installed", "n_versions", "n_at_target")],
                    F.col("top.v").alias("top_version")))


def host_compliance(hosts: DataFrame, entries: DataFrame, versions: DataFrame, built: DataFrame,
                    installed: DataFrame) -> DataFrame:
    """Per host: catalog size, builds and installs at target, installed entries, leftovers."""
    h = followed_hosts(hosts)
    n_targets = entries.groupBy("catalog_id").agg(F.count(F.lit(1)).alias("n_targets"))
    tv = versions.select("catalog_id", "name", "target_version", F.lit(True).alias("entry"))
    b = (built.join(h, "host_id", "inner").join(tv, ["catalog_id", "name"], "left")
         .groupBy("host_id").agg(
             F.count_if(F.col("entry").isNotNull() & (F.col("version") == F.col("target_version"))).alias("n_built_current"),
             F.count_if(F.col("entry").isNull()).alias("n_leftover")))
    i = (installed.join(h, "host_id", "inner").join(tv, ["catalog_id", "name"], "inner")
         .groupBy("host_id").agg(
             F.count(F.lit(1)).alias("n_installed"),
             F.count_if(F.col("version") == F.col("target_version")).alias("n_installed_current")))
    cols = ["n_targets", "n_built_current", "n_installed", "n_installed_current", "n_leftover"]
    return (h.join(n_targets, "catalog_id", "left").join(b, "host_id", "left").join(i, "host_id", "left")
            .select("host_id", "catalog_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols]))


def foreign_installs(installed: DataFrame, listed: DataFrame) -> DataFrame:
    """Installed packages that no sync repository of the host lists."""
    return installed.join(listed, ["host_id", "name"], "left_anti").select("host_id", "name", "version")


def package_reach_approx(installed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per installed name, its number of hosts and an estimate of its distinct versions.

    ``installed`` has one row per host and name, so counting rows counts hosts.

    The sketches merge map-side, so a package installed on every host of the
    fleet costs one small sketch per task, not one row per host.
    """
    return (installed.groupBy("name")
            .agg(F.count(F.lit(1)).alias("approx_hosts"),
                 F.approx_count_distinct("version", rsd).alias("approx_versions"))
            .select("name", F.col("approx_hosts").cast("long"), F.col("approx_versions").cast("long")))


def pending_approvals(hosts: DataFrame, entries: DataFrame, changes: DataFrame, decisions: DataFrame) -> DataFrame:
    """Entries with upstream changes still waiting for a review or merge answer."""
    cand = entries.select("catalog_id", "name").join(file_change_counts(changes), ["catalog_id", "name"], "inner")
    stages = []
    for stage in ("review", "merge"):
        stages.append(cand.join(stage_answers(decisions, stage), ["catalog_id", "name"], "left")
                      .where(decision("answer") == PENDING)
                      .select("catalog_id", "name", F.lit(stage).alias("stage"), "n_files"))
    pending = stages[0].unionByName(stages[1])
    return (pending.join(hosts_per_catalog(hosts), "catalog_id", "left")
            .select("catalog_id", "name", "stage", F.col("n_files").cast("long").alias("n_files"),
                    F.coalesce("n_hosts", F.lit(0)).cast("long").alias("n_hosts")))


def shadowed_packages(hosts: DataFrame, host_dumps: DataFrame) -> DataFrame:
    """Packages of a host's own repository that another sync repository also lists.

    The package manager takes the first repository that lists a name, so a
    fleet-built package shadowed by a distribution package (or the reverse)
    is a common source of drift.  One row per host, name and other
    repository, with both versions.
    """
    lines = (host_dumps.where(F.col("source") == SYNC).select("host_id", fields("line").alias("f"))
             .where((F.size("f") >= 3) & field(F.col("f"), 1).rlike(REPO_NAME_PATTERN))
             .select("host_id", field(F.col("f"), 1).alias("repo"), field(F.col("f"), 2).alias("name"),
                     field(F.col("f"), 3).alias("version"))
             .groupBy("host_id", "repo", "name").agg(F.max("version").alias("version")))
    own = (lines.join(hosts.select("host_id", F.col("repo_name").alias("repo")), ["host_id", "repo"], "inner")
           .select("host_id", "name", F.col("version").alias("own_version"), F.col("repo").alias("own_repo")))
    other = lines.select("host_id", "name", F.col("repo").alias("other_repo"), F.col("version").alias("other_version"))
    return (own.join(other, ["host_id", "name"], "inner")
            .where(F.col("other_repo") != F.col("own_repo"))
            .select("host_id", "name", "own_version", "other_repo", "other_version"))


def build_time_estimate(plan: DataFrame, durations: DataFrame) -> DataFrame:
    """Per host: packages to build and the expected build time from fleet-wide medians.

    ``plan`` is check-mode build plan rows; ``durations`` is
    ``(name, n_runs, p50, p90, p99)``.  Packages never built anywhere have no
    estimate and are counted in ``n_unestimated``.
    """
    todo = plan.where(F.col("action") != "skip").select("host_id", "name")
    j = todo.join(durations.select("name", "p50", "p90"), "name", "left")
    return (j.groupBy("host_id")
            .agg(F.count(F.lit(1)).alias("n_builds"), F.count_if(F.col("p50").isNull()).alias("n_unestimated"),
                 F.sum("p50").alias("median_seconds"), F.sum("p90").alias("p90_seconds"))
            .select("host_id", F.col("n_builds").cast("long"), F.col("n_unestimated").cast("long"),
                    F.coalesce("median_seconds", F.lit(0.0)).cast("double").alias("median_seconds"),
                    F.coalesce("p90_seconds", F.lit(0.0)).cast("double").alias("p90_seconds")))


def catalog_drift_between_hosts(hosts: DataFrame, entries: DataFrame, built: DataFrame) -> DataFrame:
    """Hosts with a package built that their catalog's hosts have in several versions.

    Hosts are counted per version and package before they are joined back, so
    hosts of a large catalog are never compared with each other.
    """
    rows = (built.join(followed_hosts(hosts), "host_id")
            .join(entries.select("catalog_id", "name"), ["catalog_id", "name"], "left_semi")
            .select("catalog_id", "name", "host_id", F.col("version").alias("built_version")))
    same = rows.groupBy("catalog_id", "name", "built_version").agg(F.count(F.lit(1)).alias("n_same"))
    drifting = (same.groupBy("catalog_id", "name").agg(F.count(F.lit(1)).alias("n_versions"), F.sum("n_same").alias("n_hosts"))
                .where(F.col("n_versions") > 1))
    counts = same.join(drifting, ["catalog_id", "name"])
    return rows.join(counts, ["catalog_id", "name", "built_version"]).select(
        "catalog_id", "name", "host_id", "built_version", "n_versions", "n_hosts", "n_same")


def shared_approvals(entries: DataFrame, changes: DataFrame, repo_heads: DataFrame, change_log: DataFrame) -> DataFrame:
    """Waiting recipe updates whose new revision other catalogs have approved: how many, and when first.

    Approvals are summed up per recipe and revision, with the two catalogs that
    approved first; whatever the candidate's own catalog adds is taken off, so
    catalogs are never paired with each other.
    """
    recipe = ["git_url", "pkgbuild_path", "head_rev"]
    approved = (change_log.where(F.col("action").isin("add", "update") & F.col("rev").isNotNull())
                .groupBy("git_url", "pkgbuild_path", F.col("rev").alias("head_rev"), "catalog_id").agg(F.min("ts").alias("ts")))
    # The earliest approval, and the earliest by any catalog but that one.
    order = Window.partitionBy(*recipe).orderBy("ts", "catalog_id")
    firsts = (approved.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= 2).groupBy(*recipe)
              .agg(F.min_by("catalog_id", "nth").alias("first_catalog"), F.min("ts").alias("first_ts"), F.max("ts").alias("second_ts")))
    totals = approved.groupBy(*recipe).agg(F.count(F.lit(1)).alias("n")).join(firsts, recipe)
    own = approved.select(*recipe, "catalog_id", F.lit(1).alias("own"))
    waiting = (entries.select("catalog_id", "name", "git_url", "pkgbuild_path")
               .join(file_change_counts(changes), ["catalog_id", "name"], "left_semi")
               .join(repo_heads.select("git_url", "head_rev"), "git_url"))
    n = F.col("n") - F.coalesce("own", F.lit(0))
    first = F.when(F.col("first_catalog") == F.col("catalog_id"), F.col("second_ts")).otherwise(F.col("first_ts"))
    return (waiting.join(totals, recipe).join(own, [*recipe, "catalog_id"], "left")
            .where(n > 0).select("catalog_id", "name", "head_rev", n.alias("n_catalogs"), first.alias("first_approved_at")))


def nightly_report(hosts: DataFrame, host_dumps: DataFrame, build_runs: DataFrame, lines: DataFrame, streaks: DataFrame,
                   plans: DataFrame, changed: DataFrame) -> DataFrame:
    """Counts of a nightly run for every host that any of the first three tables names.

    Each source is counted per host before the counts meet.
    """
    names = ["n_bad_lines", "n_failing", "n_build", "n_install", "n_remove", "n_changed"]
    one = F.lit(1).cast("long")
    counted = [lines.where(F.col("kind") == "bad").select("host_id", F.col("n").alias("n_bad_lines")),
               streaks.select("host_id", one.alias("n_failing")), changed.select("host_id", one.alias("n_changed"))]
    counted += [plans.where(F.col("plan") == p).select("host_id", one.alias(f"n_{p}")) for p in ("build", "install", "remove")]
    rows = hosts.select("host_id").unionByName(host_dumps.select("host_id").distinct()).unionByName(build_runs.select("host_id").distinct())
    known = rows.distinct()
    for part in counted:
        rows = rows.unionByName(part, allowMissingColumns=True)
    totals = rows.groupBy("host_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in names])
    return totals.join(known, "host_id", "left_semi")

"""What each host must build, install, upgrade or remove.

Outcomes that depend only on the catalog (a recipe change was approved) are
decided per catalog entry and joined to the host rows; outcomes that depend on
a host (its build state, its latest run) are decided per host row.  Per-host
roll-ups (a failed build anywhere on the host) are aggregates joined back,
never windows over a host's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgledger.context import checkpointed
from pkgledger.functions import sources as S
from pkgledger.functions.answers import APPROVED
from pkgledger.functions.versions import CURRENT
from pkgledger.operators import approvals as AP
from pkgledger.operators import builds as B
from pkgledger.operators import catalog as C
from pkgledger.operators.drift import file_change_counts
from pkgledger.operators.fleet import followed_hosts
from pkgledger.operators.ordering import positions


def catalog_updates(entries: DataFrame, changes: DataFrame, decisions: DataFrame,
                    repo_heads: DataFrame) -> DataFrame:
    """Per entry: whether an approved recipe change moves its lock, and VCS approval."""
    dec = AP.stage_decisions(decisions)
    heads = repo_heads.select("git_url", "head_rev")
    j = (entries.select("catalog_id", "name", "git_url", "locked_rev")
         .join(file_change_counts(changes), ["catalog_id", "name"], "left")
         .join(dec, ["catalog_id", "name"], "left")
         .join(heads, "git_url", "left"))
    recipe_ok = ((F.coalesce("n_files", F.lit(0)) > 0) & (F.col("review_decision") == APPROVED)
                 & (F.col("merge_decision") == APPROVED))
    vcs_ok = S.is_vcs("name") & (F.col("vcs_decision") == APPROVED)
    return j.select("catalog_id", "name", "locked_rev", "head_rev",
                    F.coalesce(recipe_ok, F.lit(False)).alias("recipe_ok"),
                    F.coalesce(vcs_ok, F.lit(False)).alias("vcs_ok"))


def plan_update(stale: DataFrame, updates: DataFrame) -> DataFrame:
    """``recipe_updated``, ``vcs_updated`` or ``no_change`` per host and entry, with the new lock."""
    j = stale.select("host_id", "catalog_id", "name", "state").join(updates, ["catalog_id", "name"], "inner")
    outcome = (F.when(F.col("recipe_ok"), F.lit("recipe_updated"))
               .when(F.col("vcs_ok") & (F.col("state") != CURRENT), F.lit("vcs_updated"))
               .otherwise(F.lit("no_change")))
    new_rev = (F.when(F.col("recipe_ok"), F.col("head_rev"))
               .when(F.col("vcs_ok") & (F.col("state") != CURRENT), F.col("locked_rev")))
    return j.select("host_id", "catalog_id", "name", outcome.alias("outcome"), new_rev.alias("new_rev"))


def moved_locks(hosts: DataFrame, updates: DataFrame) -> DataFrame:
    """Each entry whose recipe change a host takes, with its new lock."""
    followed = followed_hosts(hosts).select("catalog_id").distinct()
    return (updates.where("recipe_ok").join(followed, "catalog_id", "left_semi")
            .select("catalog_id", "name", F.col("head_rev").alias("new_rev")))


def relocked_catalog(entries: DataFrame, moved: DataFrame) -> DataFrame:
    m = moved.select("catalog_id", "name", F.col("new_rev"))
    return (entries.join(m, ["catalog_id", "name"], "left")
            .select("catalog_id", "name", "git_url", "pkgbuild_path",
                    F.coalesce("new_rev", "locked_rev").alias("locked_rev")))


def update_changes(entries: DataFrame, moved: DataFrame, change_log: DataFrame, ts) -> DataFrame:
    """``update`` history rows for moved locks, numbered after each catalog's last commit in name order."""
    last = change_log.groupBy("catalog_id").agg(F.max("seq").alias("last_seq"))
    numbered = positions(moved.select("catalog_id", "name", "new_rev"), ["catalog_id"], ["name"], "pos")
    return (numbered.join(entries.select("catalog_id", "name", "git_url", "pkgbuild_path"), ["catalog_id", "name"])
            .join(last, "catalog_id", "left")
            .select("catalog_id",
                    (F.coalesce("last_seq", F.lit(0)) + F.col("pos")).cast("long").alias("seq"),
                    F.lit(ts).cast("timestamp_ntz").alias("ts"), F.lit("update").alias("action"), "name",
                    "git_url", "pkgbuild_path", F.col("new_rev").alias("rev"),
                    F.lit(None).cast("string").alias("fingerprint"), F.lit(None).cast("string").alias("armored")))


def build_gate(plan: DataFrame, build_runs: DataFrame) -> DataFrame:
    """Per host: batch size, rows that count as built, verdict and whether install may follow.

    A skipped package counts as built; a build row counts only when its latest
    finished run succeeded.  Only ``all_built`` may install.
    """
    latest = B.latest_finished(build_runs).select("host_id", "name", F.col("exit_code").eqNullSafe(0).alias("ok"))
    j = plan.join(latest, ["host_id", "name"], "left")
    ok = (F.col("action") == "skip") | ((F.col("action") == "build") & F.coalesce("ok", F.lit(False)))
    g = j.groupBy("host_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(ok).alias("n_ok"))
    verdict = (F.when(F.col("n_ok") == 0, F.lit("none_built"))
               .when(F.col("n_ok") == F.col("n"), F.lit("all_built"))
               .otherwise(F.lit("partial")))
    return g.select("host_id", F.col("n").cast("long").alias("n"), F.col("n_ok").cast("long").alias("n_ok"),
                    verdict.alias("verdict"), (verdict == "all_built").alias("may_install"))


def upgrade_plan(update_plan: DataFrame, build_runs: DataFrame) -> DataFrame:
    """Build only what the update step changed, install what built, report what failed.

    One failure does not block the other installs; ``host_failed`` flags every
    row of a host with at least one failed build.
    """
    latest = B.latest_finished(build_runs).select("host_id", "name", "run_id", "exit_code")
    j = update_plan.select("host_id", "name", F.col("outcome").alias("update_outcome")).join(
        latest, ["host_id", "name"], "left")
    outcome = (F.when(F.col("update_outcome") == "no_change", F.lit("not_updated"))
               .when(F.col("run_id").isNull(), F.lit("awaiting_build"))
               .when(F.col("exit_code").eqNullSafe(0), F.lit("installed"))
               .otherwise(F.lit("build_failed")))
    # Read twice below (rows and per-host flag), so computed once.
    rows = checkpointed(j.select("host_id", "name", "update_outcome", outcome.alias("outcome")))
    failed_hosts = (rows.where(F.col("outcome") == "build_failed").select("host_id").distinct()
                    .withColumn("host_failed", F.lit(True)))
    return (rows.join(failed_hosts, "host_id", "left")
            .select("host_id", "name", "update_outcome", "outcome",
                    F.coalesce("host_failed", F.lit(False)).alias("host_failed")))


def removal_targets(change_log: DataFrame) -> DataFrame:
    """Per catalog, names whose latest package change is a removal."""
    return (C.last_change(C.package_changes(change_log))
            .where(F.col("action") == "remove").select("catalog_id", "name"))


def remove_plan(hosts: DataFrame, entries: DataFrame, targets: DataFrame, built: DataFrame,
                installed: DataFrame, matches: DataFrame) -> DataFrame:
    """Per host and removed package: drop from repository and catalog, files to delete, uninstall.

    ``targets`` are ``(catalog_id, name)``, removed on every host of the
    catalog, or ``(host_id, catalog_id, name)`` for names given per host.
    """
    pairs = targets if "host_id" in targets.columns else followed_hosts(hosts).join(targets, "catalog_id", "inner")
    files = (matches.where(F.col("match") == "exact")
             .groupBy("host_id", "name").agg(F.array_sort(F.collect_set("file_name")).alias("exact_files")))
    j = (pairs
         .join(built.select("host_id", "name", F.lit(True).alias("b")), ["host_id", "name"], "left")
         .join(entries.select("catalog_id", "name", F.lit(True).alias("c")), ["catalog_id", "name"], "left")
         .join(installed.select("host_id", "name", F.lit(True).alias("i")), ["host_id", "name"], "left")
         .join(files, ["host_id", "name"], "left"))
    drop_built = F.coalesce("b", F.lit(False))
    drop_catalog = F.coalesce("c", F.lit(False))
    empty = F.array().cast("array<string>")
    return j.select("host_id", "name", drop_built.alias("drop_built"), drop_catalog.alias("drop_catalog"),
                    F.coalesce("i", F.lit(False)).alias("uninstall"),
                    F.when(drop_built, F.coalesce("exact_files", empty)).otherwise(empty).alias("files"),
                    F.when(drop_built | drop_catalog, F.lit("removed")).otherwise(F.lit("not_present")).alias("outcome"))


def host_plans(build: DataFrame, install: DataFrame, remove: DataFrame) -> DataFrame:
    """The rows each host fetches: ``(host_id, name, plan, action)``."""
    b = build.where(F.col("action") == "build").select("host_id", "name", F.lit("build").alias("plan"), "action")
    i = (install.where(F.col("action").isin("install", "replace"))
         .select("host_id", "name", F.lit("install").alias("plan"), "action"))
    r = (remove.where(F.col("uninstall") | F.col("drop_built"))
         .select("host_id", "name", F.lit("remove").alias("plan"),
                 F.when(F.col("uninstall"), F.lit("uninstall")).otherwise(F.lit("drop")).alias("action")))
    return b.unionByName(i).unionByName(r)


def last_exported(exported_plans: DataFrame) -> DataFrame:
    """Each host's plan as last exported; an export with nothing to do has no rows here."""
    last = exported_plans.groupBy("host_id").agg(F.max("exported_at").alias("exported_at"))
    entry = F.col("name").isNotNull() & F.col("plan").isNotNull() & F.col("action").isNotNull()
    return (exported_plans.join(last, ["host_id", "exported_at"], "left_semi").where(entry)
            .select("host_id", "name", "plan", "action"))


def plan_diff(hosts: DataFrame, before: DataFrame, now: DataFrame) -> DataFrame:
    """Entries added to, removed from or changed in each followed host's plan."""
    old = before.join(followed_hosts(hosts), "host_id", "left_semi").withColumnRenamed("action", "old_action")
    j = old.join(now.withColumnRenamed("action", "new_action"), ["host_id", "name", "plan"], "full_outer")
    change = (F.when(F.col("old_action").isNull(), F.lit("added"))
              .when(F.col("new_action").isNull(), F.lit("removed"))
              .when(F.col("old_action") != F.col("new_action"), F.lit("changed")))
    return (j.select("host_id", "name", "plan", change.alias("change"), "old_action", "new_action")
            .where(F.col("change").isNotNull()))

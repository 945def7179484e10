"""Drift between what catalogs lock, what upstream has, and what hosts built.

Catalog-level facts (target versions, upstream file changes, approvals) are
computed once per catalog entry - or once per distinct repository revision
pair - and only then joined to hosts, so the host fan-out carries a few short
columns instead of recipe text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgledger.functions import sources as S
from pkgledger.functions.text import lines
from pkgledger.functions.versions import CURRENT, build_state
from pkgledger.operators.fleet import host_pairs

FILE_CHANGES = ("added", "deleted", "modified")


def stale_builds(hosts: DataFrame, versions: DataFrame, built: DataFrame,
                 targets: DataFrame | None = None) -> DataFrame:
    """Per host and catalog entry (or ``targets`` only): built version, target version and build state."""
    b = built.select("host_id", "name", F.col("version").alias("built_version"))
    return (host_pairs(hosts, versions.select("catalog_id", "name", "target_version"), targets)
            .join(b, ["host_id", "name"], "left")
            .select("host_id", "catalog_id", "name", "built_version", "target_version",
                    build_state("built_version", "target_version").alias("state")))


def build_plan(stale: DataFrame, mode: str = "check") -> DataFrame:
    """``skip``, ``build`` or ``rebuild`` per stale_builds row.

    ``check`` skips current packages and builds the rest, ``force`` rebuilds
    everything, ``upgrade`` builds everything.
    """
    if mode == "check":
        action = F.when(F.col("state") == CURRENT, F.lit("skip")).otherwise(F.lit("build"))
    elif mode == "force":
        action = F.lit("rebuild")
    elif mode == "upgrade":
        action = F.lit("build")
    else:
        raise ValueError(f"unknown build mode {mode!r}")
    return stale.select("host_id", "catalog_id", "name", "state", action.alias("action"))


def install_actions(pairs: DataFrame, built: DataFrame, installed: DataFrame, force: bool = False) -> DataFrame:
    """``unavailable``, ``install``, ``replace``, ``skip`` or ``reinstall`` per row of ``pairs`` (``host_id, name``)."""
    b = built.select("host_id", "name", F.col("version").alias("to_version"))
    i = installed.select("host_id", "name", F.col("version").alias("from_version"))
    same = F.lit("reinstall") if force else F.lit("skip")
    action = (F.when(F.col("to_version").isNull(), F.lit("unavailable"))
              .when(F.col("from_version").isNull(), F.lit("install"))
              .when(F.col("to_version") != F.col("from_version"), F.lit("replace"))
              .otherwise(same))
    return (pairs.join(b, ["host_id", "name"], "left")
            .join(i, ["host_id", "name"], "left")
            .select("host_id", "name", action.alias("action"), "from_version", "to_version"))


def install_plan(hosts: DataFrame, entries: DataFrame, built: DataFrame, installed: DataFrame,
                 force: bool = False, targets: DataFrame | None = None) -> DataFrame:
    """The install action per host and catalog entry (or ``targets`` only)."""
    return install_actions(host_pairs(hosts, entries.select("catalog_id", "name"), targets), built, installed, force)


# -- upstream changes -------------------------------------------------------------

def _locks_and_heads(entries: DataFrame, repo_heads: DataFrame, tree_files: DataFrame) -> DataFrame:
    """Entries with lock, head, recipe folder and whether both trees exist."""
    heads = repo_heads.select("git_url", "head_rev")
    trees = tree_files.select("git_url", "rev").distinct()
    lock_tree = trees.select("git_url", F.col("rev").alias("locked_rev"), F.lit(True).alias("has_lock_tree"))
    head_tree = trees.select("git_url", F.col("rev").alias("head_rev"), F.lit(True).alias("has_head_tree"))
    return (entries.select("catalog_id", "name", "git_url", "pkgbuild_path", "locked_rev",
                           S.recipe_dir("pkgbuild_path").alias("recipe_dir"))
            .join(heads, "git_url", "left")
            .join(lock_tree, ["git_url", "locked_rev"], "left")
            .join(head_tree, ["git_url", "head_rev"], "left"))


def _known(e: DataFrame) -> Column:
    return (F.col("locked_rev").isNotNull() & F.col("head_rev").isNotNull() & F.col("pkgbuild_path").isNotNull()
            & F.col("has_lock_tree").isNotNull() & F.col("has_head_tree").isNotNull())


def _ancestor_dirs(path: Column) -> Column:
    """Every folder a path lies under: ``.`` and each prefix ending before a ``/``."""
    parts = F.split(path, "/", -1)
    n = F.size(parts)
    prefixes = F.transform(F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
                           lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    return F.array_union(F.array(F.lit(".")), F.when(n > 1, prefixes).otherwise(F.array().cast("array<string>")))


def _revision_pairs(e: DataFrame) -> DataFrame:
    return (e.where(_known(e) & (F.col("locked_rev") != F.col("head_rev")))
            .select("git_url", "locked_rev", "head_rev").distinct())


def changed_files(pairs: DataFrame, tree_files: DataFrame) -> DataFrame:
    """Files added, deleted or modified between each distinct (lock, head) pair of a repository.

    Contents are compared by SHA-256. One scan hashes each file once, so only
    digests cross the shuffle, and both revisions of a file meet in an aggregate.
    """
    digests = tree_files.select("git_url", "rev", "path", F.sha2("content", 256).alias("digest"))
    sides = pairs.select("git_url", "locked_rev", "head_rev",
                         F.explode(F.array("locked_rev", "head_rev")).alias("rev"))
    at = lambda rev: F.max(F.when(F.col("rev") == F.col(rev), F.col("digest")))
    both = (digests.join(sides, ["git_url", "rev"], "inner")
            .groupBy("git_url", "locked_rev", "head_rev", "path")
            .agg(at("locked_rev").alias("lock_digest"), at("head_rev").alias("head_digest")))
    change = (F.when(F.col("lock_digest").isNull(), F.lit("added"))
              .when(F.col("head_digest").isNull(), F.lit("deleted"))
              .when(F.col("lock_digest") != F.col("head_digest"), F.lit("modified")))
    return (both.select("git_url", "locked_rev", "head_rev", "path", change.alias("change"))
            .where(F.col("change").isNotNull()))


def upstream_changes(entries: DataFrame, repo_heads: DataFrame, tree_files: DataFrame) -> DataFrame:
    """Files changed between each entry's lock and its repository head, inside its recipe folder.

    Each distinct ``(git_url, lock, head)`` is diffed once however many
    catalogs lock it.  Restricting to the recipe folder is an equi-join: every
    changed path is exploded into the folders it lies under and joined on the
    entry's folder, instead of a prefix (``startswith``) join that would be
    quadratic in a large monorepo.  An entry whose lock, head, recipe path or
    either tree is missing gets one ``unknown`` row with a null path.
    """
    e = _locks_and_heads(entries, repo_heads, tree_files)
    unknown = (e.where(~_known(e))
               .select("catalog_id", "name", F.lit(None).cast("string").alias("path"), F.lit("unknown").alias("change")))
    changes = (changed_files(_revision_pairs(e), tree_files)
               .select("git_url", "locked_rev", "head_rev", "path", "change",
                       F.explode(_ancestor_dirs(F.col("path"))).alias("recipe_dir")))
    moved = e.where(_known(e) & (F.col("locked_rev") != F.col("head_rev")))
    found = (moved.join(changes, ["git_url", "locked_rev", "head_rev", "recipe_dir"], "inner")
             .select("catalog_id", "name", "path", "change"))
    return found.unionByName(unknown)


def file_change_counts(changes: DataFrame) -> DataFrame:
    """Number of added, deleted or modified files per entry (``unknown`` rows excluded)."""
    return (changes.where(F.col("change").isin(*FILE_CHANGES))
            .groupBy("catalog_id", "name").agg(F.count(F.lit(1)).alias("n_files")))


def review_diff(entries: DataFrame, repo_heads: DataFrame, tree_files: DataFrame) -> DataFrame:
    """Lines added (``+``) and removed (``-``) per changed recipe-folder file, as multiset counts.

    Line counts are computed once per distinct repository revision pair and
    file, with a partial aggregate, so a line repeated thousands of times (a
    blank line, say) costs one row per task before the shuffle.  One more scan
    reads the text, of changed files only.
    """
    e = _locks_and_heads(entries, repo_heads, tree_files)
    changes = (changed_files(_revision_pairs(e), tree_files)
               .select("git_url", "locked_rev", "head_rev", "path",
                       F.explode(_ancestor_dirs(F.col("path"))).alias("recipe_dir")))
    moved = e.where(_known(e) & (F.col("locked_rev") != F.col("head_rev")))
    targets = moved.join(changes, ["git_url", "locked_rev", "head_rev", "recipe_dir"], "inner").select(
        "catalog_id", "name", "git_url", "locked_rev", "head_rev", "path")
    files = targets.select("git_url", "locked_rev", "head_rev", "path").distinct()
    sides = files.select("*", F.inline(F.array(F.struct(F.col("locked_rev").alias("rev"), F.lit(-1).alias("d")),
                                               F.struct(F.col("head_rev").alias("rev"), F.lit(1).alias("d")))))
    counts = (tree_files.join(sides, ["git_url", "rev", "path"], "inner")
              .select("git_url", "locked_rev", "head_rev", "path", F.explode(lines("content")).alias("line"), "d")
              .groupBy("git_url", "locked_rev", "head_rev", "path", "line")
              .agg(F.sum("d").alias("delta"))
              .where(F.col("delta") != 0))
    return (targets.join(counts, ["git_url", "locked_rev", "head_rev", "path"], "inner")
            .select("catalog_id", "name", "path",
                    F.when(F.col("delta") > 0, F.lit("+")).otherwise(F.lit("-")).alias("side"),
                    "line", F.abs("delta").cast("long").alias("n")))

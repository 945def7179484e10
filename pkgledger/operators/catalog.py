"""The catalogs themselves: entries, order, validation, history replay, keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgledger.operators.ordering import positions

PACKAGE_FIELDS = ["git_url", "pkgbuild_path", "locked_rev"]
PACKAGE_ACTIONS = ["add", "update", "remove"]
KEY_ACTIONS = ["key_import", "key_delete"]


def catalog_entries(packages: DataFrame) -> DataFrame:
    """The catalog as a keyed store would hold it.

    Exact repeats collapse to one row; a ``(catalog_id, name)`` carried by more
    than one distinct row is ambiguous and left out.  The test compares the
    smallest and largest full record per key, so it is one partial aggregate
    (map-side combined, skew-proof) instead of a distinct followed by a count.
    """
    rec = F.struct(*PACKAGE_FIELDS)
    return (packages
            .groupBy("catalog_id", "name")
            .agg(F.min(rec).alias("lo"), F.max(rec).alias("hi"))
            .where(F.col("lo").eqNullSafe(F.col("hi")))
            .select("catalog_id", "name", *[F.col("lo")[c].alias(c) for c in PACKAGE_FIELDS]))


def list_packages(entries: DataFrame) -> DataFrame:
    """Each catalog's entries numbered by name in binary (code point) order.

    Catalogs are skewed, so numbering uses range partitions rather than one
    window task per catalog.
    """
    return positions(entries.select("catalog_id", "name"), ["catalog_id"], ["name"]).select("catalog_id", "seq", "name")


def source_usage(entries: DataFrame) -> DataFrame:
    """Number of catalog entries per source repository URL (exact URL text)."""
    return (entries.where(F.col("git_url").isNotNull())
            .groupBy("catalog_id", "git_url")
            .agg(F.count(F.lit(1)).alias("n_packages")))


def validate_catalog(packages: DataFrame) -> DataFrame:
    """Rows a keyed, not-null store would reject: ``(catalog_id, name, rule, n)``.

    ``duplicate_key`` counts the rows sharing a key (exact repeats included);
    ``null_<field>`` counts that key's rows missing the field.  One aggregate,
    then an unpivot of the four counters.
    """
    counts = packages.groupBy("catalog_id", "name").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in PACKAGE_FIELDS])
    rules = F.array(
        F.struct(F.lit("duplicate_key").alias("rule"),
                 F.when(F.col("rows") > 1, F.col("rows")).otherwise(F.lit(0)).alias("n")),
        *[F.struct(F.lit(f"null_{c}").alias("rule"), F.col(f"null_{c}").alias("n")) for c in PACKAGE_FIELDS])
    return (counts.select("catalog_id", "name", F.inline(rules))
            .where(F.col("n") > 0)
            .select("catalog_id", "name", "rule", F.col("n").cast("long").alias("n")))


def package_changes(change_log: DataFrame) -> DataFrame:
    """Package rows of the history (add, update, remove with a name), repeats included."""
    return (change_log
            .where(F.col("action").isin(PACKAGE_ACTIONS) & F.col("name").isNotNull())
            .select("catalog_id", "seq", "ts", "action", "name", "git_url", "pkgbuild_path", "rev"))


def timestamp_literal(value) -> F.Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value).cast("timestamp_ntz")


def last_change(changes: DataFrame) -> DataFrame:
    """The greatest-``seq`` change per ``(catalog_id, name)``.

    ``max_by`` over a struct is a partial aggregate: every task keeps one row
    per key before the shuffle, so a package with a huge history costs no more
    shuffle than one with a single change.
    """
    rec = F.struct("seq", "action", "git_url", "pkgbuild_path", "rev", "ts")
    return (changes.groupBy("catalog_id", "name")
            .agg(F.max_by(rec, F.col("seq")).alias("w"))
            .select("catalog_id", "name", "w.*"))


def catalog_as_of(change_log: DataFrame, as_of=None, seq: int | None = None) -> DataFrame:
    """Catalogs and locks replayed from history up to time ``as_of`` and/or commit ``seq``.

    Both bounds are inclusive; with neither, the whole history is replayed.
    The greatest ``seq`` per package wins whatever its time stamp or arrival
    order, and a winning ``remove`` deletes the package.
    """
    changes = package_changes(change_log)
    if as_of is not None:
        changes = changes.where(F.col("ts") <= timestamp_literal(as_of))
    if seq is not None:
        changes = changes.where(F.col("seq") <= F.lit(seq))
    return (last_change(changes)
            .where(F.col("action") != "remove")
            .select("catalog_id", "name", "git_url", "pkgbuild_path",
                    F.col("rev").alias("locked_rev"), "seq"))


def apply_changes(entries: DataFrame, change_log: DataFrame, since) -> DataFrame:
    """Stored catalog entries with the changes stamped at or after ``since`` applied."""
    changes = package_changes(change_log).where(F.col("ts") >= timestamp_literal(since))
    last = last_change(changes)
    kept = entries.join(last.select("catalog_id", "name"), ["catalog_id", "name"], "left_anti")
    changed = (last.where(F.col("action") != "remove")
               .select("catalog_id", "name", "git_url", "pkgbuild_path", F.col("rev").alias("locked_rev")))
    return kept.select("catalog_id", "name", *PACKAGE_FIELDS).unionByName(changed)


def key_operations(change_log: DataFrame) -> DataFrame:
    return (change_log
            .where(F.col("action").isin(KEY_ACTIONS) & F.col("fingerprint").isNotNull())
            .select("catalog_id", "seq", "action", "fingerprint", "armored"))


def merge_keyring(change_log: DataFrame) -> DataFrame:
    """Trusted keys per catalog: the last import or delete per fingerprint wins."""
    rec = F.struct("seq", "action", "armored")
    return (key_operations(change_log)
            .groupBy("catalog_id", "fingerprint")
            .agg(F.max_by(rec, F.col("seq")).alias("w"))
            .where(F.col("w.action") == "key_import")
            .select("catalog_id", "fingerprint", F.col("w.armored").alias("armored"), F.col("w.seq").alias("seq")))


def snapshot_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Packages added, removed, moved (source or recipe path) or relocked between two catalogs."""
    a = before.select("catalog_id", "name", F.lit(True).alias("in_a"),
                      F.col("git_url").alias("a_url"), F.col("pkgbuild_path").alias("a_path"),
                      F.col("locked_rev").alias("old_rev"))
    b = after.select("catalog_id", "name", F.lit(True).alias("in_b"),
                     F.col("git_url").alias("b_url"), F.col("pkgbuild_path").alias("b_path"),
                     F.col("locked_rev").alias("new_rev"))
    j = a.join(b, ["catalog_id", "name"], "full_outer")
    change = (F.when(F.col("in_a").isNull(), F.lit("added"))
              .when(F.col("in_b").isNull(), F.lit("removed"))
              .when(~F.col("a_url").eqNullSafe(F.col("b_url")) | ~F.col("a_path").eqNullSafe(F.col("b_path")),
                    F.lit("moved"))
              .when(~F.col("old_rev").eqNullSafe(F.col("new_rev")), F.lit("relocked")))
    return (j.select("catalog_id", "name", change.alias("change"), "old_rev", "new_rev")
            .where(F.col("change").isNotNull()))


def recorded_locks(change_log: DataFrame) -> DataFrame:
    """When each revision of a package was last locked: ``(catalog_id, name, locked_rev, locked_since)``."""
    return (change_log.where(F.col("action").isin("add", "update") & F.col("rev").isNotNull())
            .groupBy("catalog_id", "name", F.col("rev").alias("locked_rev"))
            .agg(F.max("ts").alias("locked_since")))


def lock_age(entries: DataFrame, repo_heads: DataFrame, change_log: DataFrame) -> DataFrame:
    """Since when each entry's lock is recorded in history, and whether the head moved past it."""
    recorded = recorded_locks(change_log)
    heads = repo_heads.select("git_url", "head_rev")
    j = (entries.join(recorded, ["catalog_id", "name", "locked_rev"], "left")
         .join(heads, "git_url", "left"))
    moved = F.when(F.col("head_rev").isNotNull() & F.col("locked_rev").isNotNull(),
                   F.col("head_rev") != F.col("locked_rev"))
    return j.select("catalog_id", "name", "locked_rev", "locked_since", moved.alias("head_moved"))


def merge_catalogs(entries: DataFrame, change_log: DataFrame) -> DataFrame:
    """One entry per name of several catalogs: ``same``, ``relocked`` to the latest lock, or a source ``conflict``.

    Everything is a minimum or maximum per name, so a package that every
    catalog lists is combined before it is shuffled.
    """
    url = F.when(F.col("git_url").endswith(".git"), F.col("git_url")).otherwise(F.concat("git_url", F.lit(".git")))
    source = F.struct("git_url", "pkgbuild_path")
    latest = F.struct("locked_since", "locked_rev")
    merged = (entries.join(recorded_locks(change_log), ["catalog_id", "name", "locked_rev"], "left").withColumn("git_url", url)
              .groupBy("name")
              .agg(F.count(F.lit(1)).alias("n_catalogs"), F.min(source).alias("source"), F.max(source).alias("other"),
                   F.min(F.struct("locked_rev")).alias("rev"), F.max(F.struct("locked_rev")).alias("other_rev"), F.max(latest).alias("latest")))
    agreed = F.col("source") == F.col("other")
    outcome = (F.when(~agreed, F.lit("conflict")).when(F.col("rev") != F.col("other_rev"), F.lit("relocked")).otherwise(F.lit("same")))
    return merged.select("name", outcome.alias("outcome"), "n_catalogs", *[
        F.when(agreed, F.col(c)).alias(c.split(".")[1]) for c in ("source.git_url", "source.pkgbuild_path", "latest.locked_rev")])

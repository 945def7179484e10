"""Catalog packages fanned out to the hosts that follow each catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgledger.functions import sources as S
from pkgledger.operators.catalog import list_packages
from pkgledger.operators.ordering import positions

NOT_BUILT_LABEL = "Not built"
NOT_INSTALLED_LABEL = "Not installed"


def followed_hosts(hosts: DataFrame) -> DataFrame:
    """Hosts that follow a catalog: ``(host_id, catalog_id)``."""
    return hosts.where(F.col("catalog_id").isNotNull()).select("host_id", "catalog_id")


def named_targets(hosts: DataFrame, names: DataFrame) -> DataFrame:
    """``(host_id, catalog_id, name)`` for each distinct pair of ``names`` (``host_id, name``).

    ``catalog_id`` is null for hosts that are unknown or follow no catalog.
    """
    return (names.select("host_id", "name").distinct()
            .join(hosts.select("host_id", "catalog_id"), "host_id", "left")
            .select("host_id", "catalog_id", "name"))


def host_pairs(hosts: DataFrame, entries: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """One row per host and entry of the catalog it follows, or only those of ``targets`` (see ``named_targets``).

    Work that depends only on the catalog (origin, recipe versions) should be
    done on ``entries`` before this fan-out.  Catalogs are skewed (a few have
    most hosts), so the join relies on AQE: the host side is small per row and
    is broadcast at run time when its measured size allows, otherwise the
    skew-join split spreads a hot catalog over several tasks.
    """
    if targets is not None:
        return targets.join(entries, ["catalog_id", "name"], "inner")
    return followed_hosts(hosts).join(entries, "catalog_id", "inner")


def status_report(hosts: DataFrame, entries: DataFrame, built: DataFrame, installed: DataFrame) -> DataFrame:
    """Every catalog entry on every host with origin, built and installed versions.

    Gaps read ``Not built`` / ``Not installed``; names outside the catalog give
    no row.  The two left joins share the ``(host_id, name)`` partitioning, so
    the fan-out is shuffled once.
    """
    labelled = entries.select("catalog_id", "name", S.origin("git_url").alias("origin"))
    b = built.select("host_id", "name", F.col("version").alias("built_version"))
    i = installed.select("host_id", "name", F.col("version").alias("installed_version"))
    return (host_pairs(hosts, labelled)
            .join(b, ["host_id", "name"], "left")
            .join(i, ["host_id", "name"], "left")
            .select("host_id", "catalog_id", "name", "origin",
                    F.coalesce("built_version", F.lit(NOT_BUILT_LABEL)).alias("built_version"),
                    F.coalesce("installed_version", F.lit(NOT_INSTALLED_LABEL)).alias("installed_version")))


def classify_sources(entries: DataFrame) -> DataFrame:
    """Origin, VCS flag, recipe folder and public recipe address of each entry."""
    return entries.select(
        "catalog_id", "name",
        S.origin("git_url").alias("origin"),
        S.is_vcs("name").alias("is_vcs"),
        S.recipe_dir("pkgbuild_path").alias("recipe_dir"),
        S.recipe_url("git_url", "pkgbuild_path").alias("recipe_url"))


def select_targets(hosts: DataFrame, entries: DataFrame, all: bool | None = None,
                   names: DataFrame | None = None) -> DataFrame:
    """Per-host targets ``(host_id, catalog_id, seq, name, known)``.

    With ``all``: every entry of each followed catalog, numbered in the
    catalog's processing order.  With ``names`` (``(host_id, name)``): each
    host's names numbered in binary order, ``known`` when the name is an entry
    of the host's catalog (``catalog_id`` is null for a host without one).
    Exactly one of the two must be given.
    """
    if bool(all) == (names is not None):
        raise ValueError("give exactly one of all=True or names")
    if all:
        ordered = list_packages(entries)
        return (followed_hosts(hosts).join(ordered, "catalog_id", "inner")
                .select("host_id", "catalog_id", "seq", "name", F.lit(True).alias("known")))
    n = names.select("host_id", "name").distinct()
    numbered = positions(n, ["host_id"], ["name"])
    cat = hosts.select("host_id", "catalog_id")
    known = entries.select("catalog_id", "name", F.lit(True).alias("k"))
    return (numbered.join(cat, "host_id", "left").join(known, ["catalog_id", "name"], "left")
            .select("host_id", "catalog_id", "seq", "name", F.coalesce("k", F.lit(False)).alias("known")))

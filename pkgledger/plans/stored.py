"""Plans that use package files hosts already hold: copying builds, and going back in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgledger.functions import files as FN
from pkgledger.operators import recipes as R
from pkgledger.operators.fleet import followed_hosts, host_pairs
from pkgledger.operators.ordering import positions


def stored_packages(host_files: DataFrame) -> DataFrame:
    """Package files of every host with the name, version and architecture in their file names."""
    return (host_files.where(FN.is_package_file("file_name"))
            .select("host_id", "file_name", FN.stem("file_name").alias("name"), FN.version("file_name").alias("version"),
                    F.substring_index(FN.suffix("file_name"), ".", 1).alias("arch")))


def reusable_builds(hosts: DataFrame, build: DataFrame, versions: DataFrame, host_files: DataFrame) -> DataFrame:
    """Per planned build, how many other hosts of the catalog hold a fitting file, and one of them.

    Files are indexed by catalog, name, version and the architecture they fit,
    with the first and last host that holds one: whichever of the two is not
    the receiving host can give it.  No host is ever paired with another.
    """
    placed = hosts.where(F.col("catalog_id").isNotNull()).select("host_id", "catalog_id", F.col("arch").alias("fits"))
    files = stored_packages(host_files).join(placed.drop("fits"), "host_id")
    # A file for any architecture fits every one that the catalog's hosts have.
    anywhere = files.where(F.col("arch") == "any").join(placed.select("catalog_id", "fits").distinct(), "catalog_id")
    fitting = files.where(F.col("arch") != "any").withColumn("fits", F.col("arch")).unionByName(anywhere)
    index = ["catalog_id", "name", "version", "fits"]
    holders = fitting.groupBy(*index, "host_id").agg(F.min("file_name").alias("file_name"))
    donor = F.struct("host_id", "file_name")
    donors = holders.groupBy(*index).agg(F.count(F.lit(1)).alias("n"), F.min(donor).alias("first"), F.max(donor).alias("last"))
    wanted = (build.where(F.col("action") == "build").select("host_id", "catalog_id", "name")
              .join(versions.select("catalog_id", "name", F.col("target_version").alias("version")), ["catalog_id", "name"])
              .join(placed.select("host_id", "fits"), "host_id"))
    j = (wanted.join(donors, index, "left")
         .join(holders.select(*index, "host_id", F.lit(1).alias("own")), [*index, "host_id"], "left"))
    n = F.coalesce(F.col("n") - F.coalesce("own", F.lit(0)), F.lit(0))
    other = F.when(n > 0, F.when(F.col("first.host_id") != F.col("host_id"), F.col("first")).otherwise(F.col("last")))
    return (j.select("host_id", "catalog_id", "name", F.col("version").alias("target_version"), n.alias("n_donors"), other.alias("donor"))
            .select("host_id", "catalog_id", "name", "target_version", "n_donors",
                    F.col("donor.host_id").alias("donor_host_id"), F.col("donor.file_name").alias("file_name")))


def rollback_plan(hosts: DataFrame, past: DataFrame, entries: DataFrame, tree_files: DataFrame,
                  version_probes: DataFrame, installed: DataFrame, host_files: DataFrame) -> DataFrame:
    """What takes every host back to the ``past`` catalog it follows.

    A past entry is kept, installed from a stored file or rebuilt; it is
    ``unknown`` where its recipe doesn't state a version, since probes describe
    today's sources.  Packages that only today's catalog lists are uninstalled.
    """
    versions = R.recipe_versions(past, tree_files, version_probes.where(F.lit(False)))
    files = stored_packages(host_files).select("host_id", "name", F.col("version").alias("target_version"), F.lit(True).alias("held")).distinct()
    have = installed.select("host_id", "name", F.col("version").alias("installed_version"))
    target = F.col("target_version")
    action = (F.when(target == F.col("installed_version"), F.lit("keep"))
              .when(target.isNull(), F.lit("unknown"))
              .when(F.col("held"), F.lit("install"))
              .otherwise(F.lit("rebuild")))
    back = (host_pairs(hosts, versions).join(have, ["host_id", "name"], "left")
            .join(files, ["host_id", "name", "target_version"], "left")
            .select("host_id", "catalog_id", "name", "target_version", "installed_version", action.alias("action")))
    newer = entries.select("catalog_id", "name").join(past, ["catalog_id", "name"], "left_anti")
    gone = (have.join(followed_hosts(hosts), "host_id").join(newer, ["catalog_id", "name"], "left_semi")
            .select("host_id", "catalog_id", "name", F.lit(None).cast("string").alias("target_version"), "installed_version",
                    F.lit("uninstall").alias("action")))
    return back.unionByName(gone)


def shared_build_plan(hosts: DataFrame, reusable: DataFrame) -> DataFrame:
    """Builds that no stored file spares, once per catalog and architecture, dealt out to its hosts in turn.

    ``reusable`` are the rows of ``reusable_builds``.
    """
    group = ["catalog_id", "arch"]
    placed = hosts.where(F.col("catalog_id").isNotNull()).select("host_id", *group)
    waiting = (reusable.where((F.col("n_donors") == 0) & F.col("target_version").isNotNull())
               .join(placed.select("host_id", "arch"), "host_id")
               .groupBy(*group, "name").agg(F.min("target_version").alias("target_version"), F.count(F.lit(1)).alias("n_hosts")))
    builders = positions(placed, group, ["host_id"], "turn").withColumnRenamed("host_id", "builder_host_id")
    dealt = (positions(waiting, group, ["name"], "nth").join(placed.groupBy(*group).agg(F.count(F.lit(1)).alias("n")), group)
             .withColumn("turn", (F.col("nth") - 1) % F.col("n") + 1))
    return dealt.join(builders, [*group, "turn"]).select(*group, "name", "target_version", "n_hosts", "builder_host_id")

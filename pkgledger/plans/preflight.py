"""What will make planned builds fail, found before they start."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgledger.context import checkpointed
from pkgledger.operators import graph as G
from pkgledger.operators.keys import recipe_keys
from pkgledger.operators.recipes import locked_files


def recipe_problems(entries: DataFrame, tree_files: DataFrame, keyring: DataFrame) -> DataFrame:
    """Entries without a locked recipe, and signing keys that their recipe needs and their catalog doesn't trust."""
    recipes = locked_files(tree_files, keys=F.coalesce(recipe_keys(), F.array().cast("array<string>")))
    found = entries.join(recipes, ["git_url", "locked_rev", "pkgbuild_path"], "left")
    missing = found.where(F.col("keys").isNull()).select("catalog_id", "name", F.lit("recipe_missing").alias("problem"), F.lit("").alias("detail"))
    trusted = keyring.select("catalog_id", F.upper("fingerprint").alias("detail"))
    untrusted = (found.select("catalog_id", "name", F.lit("key_missing").alias("problem"), F.explode("keys").alias("detail"))
                 .join(trusted, ["catalog_id", "detail"], "left_anti").select(missing.columns))
    return missing.unionByName(untrusted)


def build_preflight(hosts: DataFrame, build: DataFrame, entries: DataFrame, tree_files: DataFrame, keyring: DataFrame,
                    edges: DataFrame, installed: DataFrame, listed: DataFrame) -> DataFrame:
    """One row per problem of a planned build: its recipe, its signing keys, or a dependency its host can't get.

    Dependencies are walked once per class of hosts that plan the same builds
    and have and list the same packages.
    """
    planned = checkpointed(build.where(F.col("action") == "build").select("host_id", "catalog_id", "name"))
    recipe = planned.join(recipe_problems(entries, tree_files, keyring), ["catalog_id", "name"]).select("host_id", "name", "problem", "detail")
    have, offered = checkpointed(installed.select("host_id", "name")), checkpointed(listed)
    traits = [df.select("host_id", F.concat(F.lit(kind), "name").alias("name")) for kind, df in (("plans ", planned), ("has ", have), ("lists ", offered))]
    classes = G.host_classes(hosts, traits[0].unionByName(traits[1]).unionByName(traits[2]))

    def walk(reps: DataFrame) -> DataFrame:
        own = [df.join(reps.withColumnRenamed("rep_id", "host_id"), "host_id", "left_semi") for df in (planned, have, offered)]
        return G.unobtainable_dependencies(own[0], edges, own[1], own[2])

    in_catalog = entries.select("catalog_id", F.col("name").alias("dependency"), F.lit("dependency_not_built").alias("problem"))
    lacking = (G.for_representatives(classes, walk).join(hosts.select("host_id", "catalog_id"), "host_id")
               .join(in_catalog, ["catalog_id", "dependency"], "left")
               .select("host_id", "name", F.coalesce("problem", F.lit("dependency_unavailable")).alias("problem"), F.col("dependency").alias("detail")))
    return recipe.unionByName(lacking)

"""What is installed on each host, where it came from and under which licences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgledger.functions.text import unquote
from pkgledger.operators.recipes import locked_files

# The last licence array of a recipe; it begins a line and may span several.
LICENSE_LIST_PATTERN = r"(?s)\A(?:.*\n)?license=\(([^)]*)\)"
# An element: white space inside quotes belongs to it.
ELEMENT_PATTERN = r"""(?:"[^"]*"|'[^']*'|\S)+"""


def recipe_licenses(content: str = "content") -> Column:
    """Licences that a recipe's text names, comments left out, each once and in order."""
    listed = F.regexp_extract(F.regexp_replace(content, r"#[^\n]*", ""), LICENSE_LIST_PATTERN, 1)
    names = F.transform(F.regexp_extract_all(listed, F.lit(ELEMENT_PATTERN), 0), unquote)
    return F.when(F.col(content).contains("license=("), F.array_sort(F.array_distinct(names))).otherwise(F.array().cast("array<string>"))


def host_bill_of_materials(hosts: DataFrame, entries: DataFrame, versions: DataFrame, tree_files: DataFrame,
                           built: DataFrame, installed: DataFrame, listed: DataFrame) -> DataFrame:
    """Every installed package with its origin; source, revision and licences where it is its catalog's current version."""
    recipes = locked_files(tree_files, licenses=recipe_licenses())
    known = (entries.join(recipes, ["git_url", "locked_rev", "pkgbuild_path"], "left").join(versions, ["catalog_id", "name"])
             .select("catalog_id", "name", "target_version", F.struct("git_url", F.col("locked_rev").alias("rev"), "licenses").alias("source")))
    origin = (F.when(F.col("source").isNotNull(), F.lit("catalog")).when(F.col("own"), F.lit("leftover"))
              .when(F.col("listed"), F.lit("distribution")).otherwise(F.lit("foreign")))
    current = F.when(F.col("version") == F.col("target_version"), F.col("source"))
    return (installed.join(built.select("host_id", "name", F.lit(True).alias("own")), ["host_id", "name"], "left")
            .join(listed.select("host_id", "name", F.lit(True).alias("listed")), ["host_id", "name"], "left")
            .join(hosts.select("host_id", "catalog_id"), "host_id", "left").join(known, ["catalog_id", "name"], "left")
            .select("host_id", "name", "version", origin.alias("origin"), current.alias("source"))
            .select("host_id", "name", "version", "origin", "source.git_url", "source.rev", "source.licenses"))

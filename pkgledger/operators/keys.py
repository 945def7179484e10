"""Signing keys that recipes ask for, against those that catalogs trust."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgledger.operators.recipes import locked_files

# The array a recipe lists its authors' keys in; it begins a line and may span several.
KEY_LIST_PATTERN = r"(?<![^\n])validpgpkeys=\(([^)]*)\)"
# A whole fingerprint: 40 hex digits that are no part of a longer string of them.
FINGERPRINT_PATTERN = r"(?<![0-9A-Fa-f])([0-9A-Fa-f]{40})(?![0-9A-Fa-f])"


def recipe_keys(content: str = "content") -> Column:
    """Upper-case fingerprints that a recipe's text names, comments left out, each once."""
    text = F.regexp_replace(content, r"#[^\n]*", "")
    listed = F.array_join(F.regexp_extract_all(text, F.lit(KEY_LIST_PATTERN), 1), " ")
    keys = F.array_distinct(F.regexp_extract_all(F.upper(listed), F.lit(FINGERPRINT_PATTERN), 1))
    return F.when(F.col(content).contains("validpgpkeys=("), keys)


def signing_key_audit(entries: DataFrame, tree_files: DataFrame, keyring: DataFrame) -> DataFrame:
    """Keys per catalog that locked recipes need, that it trusts, or both, with the number of entries needing them.

    Keys are read in the scan of the recipes, so no recipe text is moved.
    """
    keys = locked_files(tree_files, keys=recipe_keys()).where(F.size("keys") > 0)
    needed = (entries.join(keys, ["git_url", "locked_rev", "pkgbuild_path"])
              .select("catalog_id", F.explode("keys").alias("fingerprint"))
              .groupBy("catalog_id", "fingerprint").agg(F.count(F.lit(1)).alias("n")))
    trusted = keyring.select("catalog_id", F.upper("fingerprint").alias("fingerprint"), F.lit(True).alias("trusted")).distinct()
    status = F.when(F.col("trusted").isNull(), F.lit("missing")).when(F.col("n").isNull(), F.lit("unused")).otherwise(F.lit("used"))
    return needed.join(trusted, ["catalog_id", "fingerprint"], "full_outer").select(
        "catalog_id", "fingerprint", status.alias("status"), F.coalesce("n", F.lit(0)).cast("long").alias("n_packages"))

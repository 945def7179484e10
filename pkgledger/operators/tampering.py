"""Signs of tampering in recipe updates that wait for review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgledger.operators.keys import recipe_keys
from pkgledger.operators.recipes import COMPUTED_PATTERN, locked_files, static_versions

# What follows "://" in an address, up to its path, query or the end of the word.
AUTHORITY_PATTERN = r"""://([^/?)"'\s]*)"""
# Hex digits of MD5, SHA-256 and SHA-512 checksums.
CHECKSUM_LENGTHS = (32, 64, 128)


def download_hosts(text: Column) -> Column:
    """Lower-case host names of all addresses in a text, without users and ports."""
    found = F.transform(F.regexp_extract_all(text, F.lit(AUTHORITY_PATTERN), 1),
                        lambda a: F.lower(F.substring_index(F.substring_index(a, "@", -1), ":", 1)))
    return F.array_distinct(F.filter(found, lambda h: h != ""))


def checksums(text: Column) -> Column:
    """Lower-case hex strings that are exactly as long as a checksum."""
    digits = F.regexp_extract_all(F.lower(text), F.lit("[0-9a-f]{32,}"), 0)
    return F.array_distinct(F.filter(digits, lambda d: F.length(d).isin(*CHECKSUM_LENGTHS)))


def suspicious_updates(entries: DataFrame, repo_heads: DataFrame, tree_files: DataFrame, changes: DataFrame) -> DataFrame:
    """Download hosts that a changed recipe adds, and checksums and signing keys that it drops.

    ``changes`` are the files changed since each entry's lock.  A new version
    has new checksums, so those count only where the version stayed.  The few
    values compared are taken from the recipes in the scan.
    """
    text = F.regexp_replace("content", r"#[^\n]*", "")
    none = F.array().cast("array<string>")
    recipes = locked_files(tree_files, version=static_versions()["pkgver"], hosts=download_hosts(text), sums=checksums(text),
                           keys=F.coalesce(recipe_keys(), none))
    values = F.struct("version", "hosts", "sums", "keys")
    old = recipes.select("git_url", "locked_rev", "pkgbuild_path", values.alias("old"))
    new = recipes.select("git_url", F.col("locked_rev").alias("head_rev"), "pkgbuild_path", values.alias("new"))
    changed = changes.where(F.col("change") == "modified").select("catalog_id", "name", F.col("path").alias("pkgbuild_path"))
    both = (entries.join(changed, ["catalog_id", "name", "pkgbuild_path"], "left_semi")
            .join(repo_heads.select("git_url", "head_rev"), "git_url")
            .join(old, ["git_url", "locked_rev", "pkgbuild_path"]).join(new, ["git_url", "head_rev", "pkgbuild_path"]))
    version = F.col("old.version")
    same_version = (version == F.col("new.version")) & (version != "") & ~version.rlike(COMPUTED_PATTERN)
    signs = [("new_host", F.array_except("new.hosts", "old.hosts")),
             ("checksum_replaced", F.when(same_version, F.array_except("old.sums", "new.sums")).otherwise(none)),
             ("key_dropped", F.array_except("old.keys", "new.keys"))]
    found = F.array(*[F.struct(F.lit(s).alias("sign"), d.alias("details")) for s, d in signs])
    return both.select("catalog_id", "name", F.inline(found)).select("catalog_id", "name", "sign", F.explode("details").alias("detail"))

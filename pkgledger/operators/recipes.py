"""Add requests and build recipes: parse, resolve and version them without running them.

Recipes are untrusted shell programs, so nothing here evaluates them.  All
parsing is done with JVM-side string and higher-order array functions over one
row at a time: splitting a recipe into lines and scanning them never needs a
shuffle.  Work that depends only on a recipe is done once per distinct
``(git_url, rev, path)`` and joined back to the catalogs that use it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgledger.functions import sources as S
from pkgledger.functions.text import lines, trim_ws, unquote
from pkgledger.functions.versions import full_version

RECIPE_FILE = "PKGBUILD"
RECIPE_VARS = ["pkgname", "pkgbase", "pkgver", "pkgrel", "epoch"]
VERSION_VARS = ["pkgver", "pkgrel", "epoch"]
# Characters a package name may consist of.
NAME_PATTERN = r"^[A-Za-z0-9@._+-]+\z"
URL_SCHEME_PATTERN = r"^(ssh|git|https)://"
COMPUTED_PATTERN = r"[$`]"


# -- requests ------------------------------------------------------------------

def _after_first(s: Column, ch: str) -> Column:
    return s.substr(F.instr(s, ch) + 1, F.lit(2147483647))


def normalize_requests(requests: DataFrame, extra=()) -> DataFrame:
    """Split ``source[#path][!name]`` specs into flag, source, recipe path and name hint.

    The hint is what follows the first ``!``; the recipe path is taken after
    cutting at the last ``!``, so ``G#a!x!y`` has path ``a!x`` and hint ``x!y``.
    """
    s = F.col("spec")
    has_bang = F.instr(s, "!") > 0
    cut = F.when(has_bang, F.regexp_extract(s, r"^(?s)(.*)!", 1)).otherwise(s)
    after_hash = F.regexp_extract(cut, r"^(?s)[^#]*#(.*)\z", 1)
    p = F.regexp_replace(after_hash, r"PKGBUILD\z", "")
    p = F.regexp_replace(p, r"^/", "")
    p = F.regexp_replace(p, r"/\z", "")
    path = (F.when(F.instr(cut, "#") == 0, F.lit(RECIPE_FILE))
            .when(p == "", F.lit(RECIPE_FILE))
            .otherwise(F.concat(p, F.lit("/" + RECIPE_FILE))))
    return requests.select(
        "catalog_id", "seq", "spec",
        (~s.rlike(URL_SCHEME_PATTERN)).alias("is_aur"),
        F.regexp_extract(s, r"^(?s)([^#!]*)", 1).alias("base"),
        path.alias("pkgbuild_path"),
        F.when(has_bang, _after_first(s, "!")).otherwise(F.lit("")).alias("name_hint"),
        *extra)


def resolve_sources(normalized: DataFrame, registry: DataFrame) -> DataFrame:
    """Attach the git repository of each request's recipe.

    Registry names map through the registry's base package; URLs are used as
    given with ``.git`` appended when missing.  An unregistered name gets error
    ``not_found``.
    """
    reg = registry.select(F.col("name").alias("base"), "pkgbase")
    aur_url = F.concat(F.lit("https://aur.archlinux.org/"), F.col("pkgbase"), F.lit(".git"))
    direct = F.when(F.col("base").endswith(".git"), F.col("base")).otherwise(F.concat("base", F.lit(".git")))
    j = normalized.join(reg, "base", "left")
    git_url = F.when(F.col("is_aur"), aur_url).otherwise(direct)
    error = F.when(F.col("is_aur") & F.col("pkgbase").isNull(), F.lit("not_found"))
    return j.select(*normalized.columns, git_url.alias("git_url"), error.alias("error"))


# -- recipe text -----------------------------------------------------------------

def _var_value(content: Column, var: str) -> Column:
    """Assignments of ``var`` as the catalog tool's grep/sed pipeline reads them."""
    cut = F.transform(lines(content), lambda l: F.regexp_replace(l, r"(?s)#.*", ""))
    kept = F.filter(cut, lambda l: l.rlike(r"(^|[^A-Za-z0-9_])" + var + "="))
    values = F.transform(kept, lambda l: l.substr(F.instr(l, var + "=") + len(var) + 1, F.lit(2147483647)))
    return F.array_join(F.filter(values, lambda v: v != ""), "\n")


def _named_value(var: str) -> Column:
    """``_var_value`` of a file's text, without splitting texts that never assign ``var``."""
    return F.when(F.col("content").contains(var + "="), _var_value(F.col("content"), var)).otherwise("")


def is_recipe_path(path: str | Column) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return (p == RECIPE_FILE) | p.endswith("/" + RECIPE_FILE)


def extract_recipe_vars(tree_files: DataFrame, names=RECIPE_VARS) -> DataFrame:
    """One row per recipe file and variable with the raw assigned text.

    Lines are cut at their first ``#``; a line counts when the variable name
    starts it or follows a character that cannot be part of a name, directly
    followed by ``=``.  The value is the text after the first ``VAR=`` of each
    counted line, non-empty results joined by line feeds.  Nothing is trimmed,
    unquoted or expanded.
    """
    pairs = F.array(*[F.struct(F.lit(v).alias("var"), _var_value(F.col("content"), v).alias("value"))
                      for v in names])
    return (tree_files.where(is_recipe_path("path"))
            .select("git_url", "rev", "path", F.inline(pairs)))


def _static_value(content: Column, var: str) -> Column:
    """Value of the last unindented ``VAR=`` line: comment cut, trimmed, unquoted."""
    hits = F.filter(lines(content), lambda l: l.startswith(var + "="))
    last = F.try_element_at(hits, F.lit(-1))
    raw = last.substr(F.lit(len(var) + 2), F.lit(2147483647))
    return unquote(trim_ws(F.regexp_replace(raw, r"(?s)#.*", "")))


def locked_files(tree_files: DataFrame, **values: Column) -> DataFrame:
    """``values`` of every file, keyed as catalog entries name their recipe.

    The values are short and taken from the text in the scan, so a join with
    entries never moves recipe text.
    """
    return tree_files.select("git_url", F.col("rev").alias("locked_rev"), F.col("path").alias("pkgbuild_path"),
                             *[v.alias(k) for k, v in values.items()])


def static_versions() -> dict[str, Column]:
    """Static ``pkgver``, ``pkgrel`` and ``epoch`` of a file's text (null when absent)."""
    # Most files assign none of them; the cheap test spares splitting those into lines.
    return {v: F.when(F.col("content").contains(v + "="), _static_value(F.col("content"), v)) for v in VERSION_VARS}


def _computed(c: Column) -> Column:
    return F.coalesce(c.rlike(COMPUTED_PATTERN), F.lit(False))


def recipe_versions(entries: DataFrame, tree_files: DataFrame, version_probes: DataFrame) -> DataFrame:
    """Version each entry's locked recipe would build: ``static``, ``probe`` or ``unknown``.

    VCS packages and recipes whose version is computed (``$`` or a backtick)
    take the outside probe; otherwise the static assignments give
    ``[epoch:]pkgver-pkgrel``.
    """
    vals = locked_files(tree_files, **static_versions()).where(F.coalesce(*VERSION_VARS).isNotNull())
    probes = version_probes.groupBy("catalog_id", "name").agg(F.max("version").alias("probe"))
    j = (entries.select("catalog_id", "name", "git_url", "pkgbuild_path", "locked_rev")
         .join(vals, ["git_url", "locked_rev", "pkgbuild_path"], "left")
         .join(probes, ["catalog_id", "name"], "left"))
    use_probe = S.is_vcs("name") | _computed(F.col("pkgver")) | _computed(F.col("pkgrel")) | _computed(F.col("epoch"))
    has_static = (F.coalesce(F.col("pkgver"), F.lit("")) != "") & (F.coalesce(F.col("pkgrel"), F.lit("")) != "")
    static = full_version("epoch", "pkgver", "pkgrel")
    target = (F.when(use_probe, F.col("probe"))
              .when(has_static, static))
    source = (F.when(use_probe, F.when(F.col("probe").isNotNull(), F.lit("probe")).otherwise(F.lit("unknown")))
              .when(has_static, F.lit("static"))
              .otherwise(F.lit("unknown")))
    return j.select("catalog_id", "name", target.alias("target_version"), source.alias("version_source"))


def _name_words(pkgname_value: Column) -> Column:
    v = trim_ws(pkgname_value)
    v = F.when(v.rlike(r"^(?s)\(.*\)\z"), v.substr(F.lit(2), F.length(v) - 2)).otherwise(v)
    words = F.filter(F.split(v, r"\s+"), lambda w: w != "")
    return F.transform(words, lambda w: unquote(w))


def recipe_lint(entries: DataFrame, tree_files: DataFrame) -> DataFrame:
    """Problems in locked recipes that block static versioning, naming or building."""
    recipes = locked_files(tree_files, **static_versions(), crlf=F.col("content").contains("\r"),
                           words=_name_words(_named_value("pkgname")))
    j = (entries.select("catalog_id", "name", "git_url", "pkgbuild_path", "locked_rev")
         .join(recipes.withColumn("found", F.lit(True)), ["git_url", "locked_rev", "pkgbuild_path"], "left"))
    present = F.col("found").isNotNull()

    def empty(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit("")) == ""

    checks = [
        ("recipe_missing", ~present),
        ("computed_version", present & (_computed(F.col("pkgver")) | _computed(F.col("pkgrel"))
                                        | _computed(F.col("epoch")))),
        ("no_pkgver", present & empty("pkgver")),
        ("no_pkgrel", present & empty("pkgrel")),
        ("crlf", present & F.col("crlf")),
        ("name_mismatch", present & ~F.array_contains(F.col("words"), F.col("name"))),
    ]
    issues = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return (j.select("catalog_id", "name", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue")))


# -- names -------------------------------------------------------------------------

def resolve_names(resolved: DataFrame, repo_heads: DataFrame, tree_files: DataFrame) -> DataFrame:
    """Name each request: hint, registry name or the head recipe's ``pkgname``, lower-cased.

    URL requests need the recipe at the repository head; a split recipe
    (``pkgbase`` set) needs a hint; a ``pkgname`` that is not one plain word is
    ``name_unknown``.  Adds ``head_rev``, ``recipe_found``, ``name`` and ``error``.
    """
    heads = repo_heads.select("git_url", "head_rev")
    recipes = locked_files(tree_files, recipe_found=F.lit(True), pkgbase_value=_named_value("pkgbase"),
                           pkgname_value=_named_value("pkgname")).withColumnRenamed("locked_rev", "head_rev")
    j = (resolved.join(heads, "git_url", "left")
         .join(recipes, ["git_url", "head_rev", "pkgbuild_path"], "left"))
    found = F.coalesce(F.col("recipe_found"), F.lit(False))
    pkgname = unquote(trim_ws(F.col("pkgname_value")))
    url_name = (F.when(F.col("name_hint") != "", F.lower("name_hint"))
                .when(F.col("pkgbase_value") != "", F.lit(None))
                .when(pkgname.rlike(NAME_PATTERN), F.lower(pkgname)))
    url_error = (F.when(F.col("name_hint") != "", F.lit(None))
                 .when(F.col("pkgbase_value") != "", F.lit("split_needs_hint"))
                 .when(pkgname.rlike(NAME_PATTERN), F.lit(None))
                 .otherwise(F.lit("name_unknown")))
    name = (F.when(F.col("error").isNotNull(), F.lit(None))
            .when(F.col("is_aur"), F.lower("base"))
            .when(~found, F.lit(None))
            .otherwise(url_name))
    error = (F.when(F.col("error").isNotNull(), F.col("error"))
             .when(F.col("is_aur"), F.lit(None))
             .when(~found, F.lit("recipe_missing"))
             .otherwise(url_error))
    keep = [c for c in resolved.columns if c != "error"]
    return j.select(*keep, "head_rev", found.alias("recipe_found"),
                    name.cast("string").alias("name"), error.cast("string").alias("error"))

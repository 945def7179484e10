"""Secrets in texts, told apart by who else has them.

Patterns find candidates; the hash of every candidate's value is then counted
over the whole corpus by distinct repositories and owners. A value that many
owners share is a copied example; one that a single owner has looks live. The
looser pattern, long strings of letters and digits without a name or a known
prefix, is reported only where its value belongs to a single owner.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pkgledger.llm.storage import stored

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, group that holds the value, and least length of that group. The last kind is the loose one.
KINDS = [
    ("assign", ASSIGN, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("opaque", r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{28,}", 0, 28),
]
LOOSE = len(KINDS) - 1
#: Matches handled together: arrays grow match by match only within a part.
_PART = 100
_SPAN = "struct<start:int,kind:int,end:int,value:bigint>"


def _matches(text: Column, kind: int) -> Column:
    """Spans of one kind, leftmost first and never overlapping, with a hash of each value.

    What stands between the matches gives their places: ``split`` cuts at
    exactly the matches that ``regexp_extract_all`` returns.
    """
    _, pattern, group, least = KINDS[kind]
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.expr(f"CAST(array() AS array<{_SPAN}>)")

    def add(done: Column, pair: Column) -> Column:
        at = done["at"] + F.length(pair["between"])
        end = at + F.length(pair["found"])
        value = F.regexp_extract(pair["found"], pattern, group)
        span = F.struct(at.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), F.xxhash64(value).alias("value"))
        valid = F.length(value) >= least
        if kind == LOOSE:
            valid = valid & value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~value.rlike("^([0-9a-f]+|AKIA[A-Z0-9]+)$")
        spans = F.when(valid, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def parted(pairs: Column) -> Column:
        part = lambda i: F.slice(pairs, i * _PART + 1, F.lit(_PART))
        sizes = F.transform(parts := F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / _PART).cast("int")), lambda i: F.aggregate(
            part(i), F.lit(0), lambda n, p: n + F.length(p["between"]) + F.length(p["found"])))
        starts = F.aggregate(sizes, F.array(F.lit(0)), lambda s, n: F.concat(s, F.array(F.element_at(s, -1) + n)))
        return _once(starts, lambda s: F.flatten(F.transform(parts, lambda i: F.aggregate(
            part(i), F.struct(F.get(s, i).alias("at"), none.alias("spans")), add, lambda d: d["spans"]))))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda b, f: F.struct(b.alias("between"), f.alias("found")))
    return F.when(text.rlike(pattern), _once(pairs, parted)).otherwise(none)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def candidates(docs: DataFrame, text_col: str, id_col: str, repository: Column, owner: Column) -> DataFrame:
    """A row per document with the spans of all kinds; texts are read once and left behind."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(F.col(id_col).alias("doc_id"), repository.alias("repository"), owner.alias("owner"),
                        F.concat(*(_matches(text, k) for k in range(len(KINDS)))).alias("spans"))
    return stored(found, "secret-candidates").withColumn("row", F.monotonically_increasing_id())


def ownership(found: DataFrame) -> DataFrame:
    """Per value: in how many repositories and with how many owners it occurs. Each repository counts once."""
    places = found.select(F.explode("spans.value").alias("value"), "repository", "owner").distinct()
    return places.groupBy("value", "owner").agg(F.count("*").alias("n")).groupBy("value").agg(
        F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners"))


def secrets(docs: DataFrame, repository: Column, owner: Column, text_col: str = "text", id_col: str = "doc_id", copied_from: int = 3) -> DataFrame:
    """Secrets of every document: counts by kind, their places, and how many look live or copied.

    Returns a row per input row: ``doc_id, n_assign, n_access, n_hex`` (named,
    access-key and hexadecimal ones), ``base_sha256`` (digest of those spans),
    ``spans`` (all spans as ``kind:start:end``, by start), ``n_live`` (values that
    one owner has) and ``n_copied`` (values of ``copied_from`` owners or more).
    Places are code points, end exclusive. Null counts as empty; a row without an
    owner or repository belongs to an unnamed one.
    """
    name = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    found = candidates(docs, text_col, id_col, name(repository), name(owner))
    one = found.select("row", "doc_id", F.explode_outer("spans").alias("span")).withColumn("value", F.col("span.value"))
    judged = one.join(ownership(found), "value", "left").filter(f"span IS NULL OR span.kind < {LOOSE} OR n_owners = 1")
    kinds = F.array(*(F.lit(k[0]) for k in KINDS))
    written = F.concat_ws(":", F.element_at(kinds, F.col("span.kind") + 1), "span.start", "span.end")
    rows = judged.groupBy("row", "doc_id").agg(
        *(F.count_if(F.col("span.kind") == k).alias(f"n_{KINDS[k][0]}") for k in range(LOOSE)),
        F.array_sort(F.collect_list(F.when(F.col("span").isNotNull(), F.struct("span.start", "span.kind", written.alias("written"))))).alias("all"),
        F.count_if(F.col("n_owners") == 1).alias("n_live"), F.count_if(F.col("n_owners") >= copied_from).alias("n_copied"))
    rows = found.select("row", "doc_id").join(rows.drop("doc_id"), "row", "left")
    base = F.filter(F.coalesce("all", F.expr("array()")), lambda s: s["kind"] < LOOSE)
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return rows.select("doc_id", number("n_assign"), number("n_access"), number("n_hex"),
                       F.sha2(F.array_join(F.coalesce(base["written"], F.expr("array('')")), ","), 256).alias("base_sha256"),
                       F.array_join(F.coalesce(F.col("all")["written"], F.expr("array('')")), ",").alias("spans"), number("n_live"), number("n_copied"))

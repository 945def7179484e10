"""The corpus pipeline and its filters against plain Python, with missing and repeated ids.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pkgledger.llm import decontaminate, exact_dedup, html_text, quality, secret_scan, similar_sets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng, n, kind="w", vocabulary=3000):
    return " ".join(f"{kind}{rng.randrange(vocabulary)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    found = [words(rng, rng.randrange(20, 120)) for _ in range(40)]
    near = [t.split() for t in found[:10]]
    for t in near:
        t[len(t) // 2] = "changed"
    return [None, "", "", " ", *found, *found[:15], *(" ".join(t) for t in near)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Ids are missing, or the same for different texts."""
    rows = [(None if k % 7 == 0 else k % 5, t, "en", f"row {k}", k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_one_row_of_each_text_stays(docs, texts):
    kept = exact_dedup.without_copies(docs).collect()
    assert Counter(r.text or "" for r in kept) == Counter({t or "" for t in texts})
    assert exact_dedup.without_copies(docs).columns == docs.columns


def shingles(text, size=5):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()


def test_one_row_of_each_group_stays(docs, texts):
    kept = [r.n_chars for r in similar_sets.one_of_each(docs, size=5, percent=80).collect()]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    assert len(set(group)) < len({t or "" for t in texts})
    assert Counter(group[k] for k in kept) == Counter(set(group))


def test_rows_with_a_benchmark_passage_go(spark, docs, texts):
    passage = texts[8].split()[3:13]
    benchmark = spark.createDataFrame([("a", " ".join(passage).upper()), ("b", None), ("c", "never said")], "item_id string, text string")
    leaked = lambda t: f" {' '.join(passage)} " in f" {t or ''} "
    want = [k for k, t in enumerate(texts) if not leaked(t)]
    assert 0 < len(want) < len(texts)
    for max_chars in (1_000_000, 20):
        kept = decontaminate.without_benchmark(docs, benchmark, max_chars=max_chars).collect()
        assert sorted(r.n_chars for r in kept) == want


def test_poor_rows_go(spark):
    rng = random.Random(3)
    rows = [(k, words(rng, 60, "good" if k % 2 else "bad", 40), "en", "s", k) for k in range(300)]
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(300)], "doc_id long, quality int, toxic int")
    # Rows without an id, or with one of a text of the other kind, are judged by their own text.
    rows += [(None if k % 2 else 1, words(rng, 60, "good" if k % 3 else "bad", 40), "en", "s", 1000 + k) for k in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.n_chars for r in quality.without_poor(docs.filter("n_chars >= 1000").unionByName(docs.filter("n_chars < 300")), labels).collect()}
    assert kept == {n for _, t, _, _, n in rows if t.startswith("good")}


def test_pipeline_of_stages(spark, data_root):
    """Every stage keeps the documents' columns, and what the last one packs is what the others kept."""
    data_dir = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.unionByName(docs.withColumn("doc_id", F.lit(None).cast("long")))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, data_dir)
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count(), name
        if name == "exact dedup":
            assert kept.count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs.filter("doc_id IS NOT NULL"), data_dir)
    assert packed.select("doc_id").distinct().count() == docs.filter("doc_id IS NOT NULL").count()


PAGE = "<body><nav>menu</nav>{}<h1>Head</h1><p>Some long text of the article, with many words.</p>{}{}</body>"


@pytest.mark.parametrize("around", [("<article>", "</article>"), ('<div class="post">', "</div>")])
@pytest.mark.parametrize("name, stays", [
    ('id="related-work"', True), ('id="search-algorithms"', True), ('id="social-impact"', True), ('id="notice-and-consent"', True), ('class="comment-on-law"', True),
    ('class="related-posts"', False), ('class="share"', False), ('id="comments"', False), ('class="cookie-notice"', False), ('id="x" class="big newsletter-signup"', False)])
def test_sections_of_an_article(around, name, stays):
    html = PAGE.format(around[0], f"<section {name}><p>Inner words</p></section>", around[1])
    assert ("Inner words" in html_text.text_at(list(html_text.blocks(html)), None)) == stays


def test_tables_without_closing_tags():
    html = "<article><h1>T</h1><table>" + "<tr><td>a<td>b" * 20_000 + "</table><p>end</p></article>"
    found = list(html_text.blocks(html))
    assert html_text.text_at(found, None) == "T\n" + "a\nb\n" * 20_000 + "end"
    assert max(len(b.around) for b in found) == 4


def test_secrets_in_a_text_full_of_them(spark):
    n = 100_000
    text = "é" + "token=abcdef " * n
    row = secret_scan.secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"), F.lit("r"), F.lit("o")).first()
    assert row.n_assign == n
    assert row.spans == ",".join(f"assign:{1 + 13 * k}:{13 + 13 * k}" for k in range(n))

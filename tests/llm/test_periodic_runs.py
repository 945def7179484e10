"""Runs and collapsed texts against brute force, over small texts made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from pkgledger.llm.periodic_runs import periodic_runs, repeating_parts, run_digests, runs_of


def brute_runs(words, least):
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            run = words[i:end + q]
            if len(run) >= max(least, 2 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((i, len(run), q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng, letters):
    """A few stretches, some of them repeated in whole and in part."""
    out = []
    for _ in range(rng.randrange(1, 4)):
        part = [rng.choice(letters) for _ in range(rng.randrange(1, 9))]
        out += (part * 9)[:rng.randrange(1, 50)]
    return out


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_of_several_sequences(least):
    rng = random.Random(least)
    for _ in range(150):
        texts = [repetitive(rng, range(rng.choice([1, 2, 3, 6]))) for _ in range(3)]
        got = runs_of([np.array(t, np.uint64) for t in texts], least)
        assert [[tuple(r) for r in rows.tolist()] for rows in got] == [brute_runs(t, least) for t in texts]


def test_no_run_reaches_outside_the_repeating_parts():
    rng = random.Random(4)
    for _ in range(200):
        words = repetitive(rng, range(3)) + [rng.randrange(50) for _ in range(60)] + repetitive(rng, range(3))
        parts = repeating_parts(np.array(words, np.uint64), 12)
        assert all(any(a <= s and s + n <= b for a, b in parts) for s, n, _ in brute_runs(words, 12))


def test_rows(spark):
    rng = random.Random(9)
    texts = [None, "", " \t\n", "one", "a b " * 20, "A a " * 12, "na " * 11, "na " * 12, " ".join(map(str, range(300))), "ab\u0085cd " * 12]
    texts += [" ".join(repetitive(rng, ["x", "y", "Zé", "zé"])) for _ in range(60)]
    texts += [" ".join(f"w{k % 7001}" for k in range(60_000))]
    rows = list(enumerate(texts)) + [(3, "b " * 30), (None, "c " * 30)]
    found = periodic_runs(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, runs string, n_words int"))
    got = {(r.doc_id, r.n_words): r for r in found.collect()}
    assert found.count() == len(rows)
    digests = {(r.doc_id, r.runs_sha256): r for r in run_digests(found).collect()}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = brute_runs(words, 12) if len(words) < 10_000 else [(0, 60_000, 7001)]
        row = got[i, len(words)]
        assert [tuple(r) for r in row.runs] == runs
        dropped = {k for s, n, q in runs for k in range(s + q, s + n)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert row.collapsed == collapsed
        digest = digests[i, hashlib.sha256("".join(f"{s},{n},{q}\n" for s, n, q in runs).encode()).hexdigest()]
        s, n, q = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        assert tuple(digest)[:6] == (i, len(runs), s, n, q, 1000 * n // q if runs else None)
        assert digest.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()


def test_empty_table(spark):
    assert run_digests(periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).collect() == []

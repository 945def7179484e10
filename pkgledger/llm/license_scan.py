"""Licence notices in texts: winnowed fingerprints find candidates, banded alignment decides.

An inverted index holds the fingerprints of all templates. A document's own
fingerprints that occur in it name a template and a diagonal; around that
diagonal the words of both are aligned. Relatives share most of their words, so
a match also needs the version and the telling words of its template, and no
others. It reports how much of the template it covers, and where it stands in the text.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pkgledger.llm.license_notices import NAMES, TELLING, TEMPLATES
from pkgledger.llm.text import ALPHANUMERIC, raw_bytes, run_hashes, sliced, word_hashes, word_spans

#: Words of a fingerprinted run, and of how many neighbouring runs the smallest hash is kept.
RUN, WINDOW = 3, 2


def fingerprints(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed hashes of runs of words and where (in ``words``) each run starts. Any four shared words share one."""
    hashes, n = run_hashes(words, counts, RUN)
    owner = np.repeat(np.arange(len(counts)), n)
    firsts, run_firsts = np.cumsum(counts) - counts, np.cumsum(n) - n
    places = firsts[owner] + np.arange(len(hashes)) - run_firsts[owner]
    keep = np.zeros(len(hashes), bool)
    keep[run_firsts[n == 1]] = True
    left = np.flatnonzero(owner[1:] == owner[:-1])
    keep[np.where(hashes[left] < hashes[left + 1], left, left + 1)] = True
    return hashes[keep], places[keep]


def _words(text: str) -> np.ndarray:
    data, offsets = raw_bytes(pa.array([text]))
    starts, ends, _ = word_spans(data, offsets, ALPHANUMERIC)
    return word_hashes(data, starts, ends)


@functools.lru_cache(maxsize=1)
def _telling() -> tuple[dict[int, list[tuple[list[int], str]]], dict[int, tuple[str, ...]]]:
    """Telling words by their first, and the words that are numbers or versions such as v2."""
    phrases: dict[int, list[tuple[list[int], str]]] = {}
    for phrase, says in TELLING.items():
        first, *rest = _words(phrase).tolist()
        phrases.setdefault(first, []).append((rest, says))
    numbers = {int(_words(f"{v}{n}")[0]): (str(n),) for v in ("", "v") for n in range(10)}
    # GPLv2 is one word that says both.
    for short in ("gpl", "lgpl", "agpl"):
        for n in range(1, 4):
            numbers[int(_words(f"{short}v{n}")[0])] = (short, str(n))
    return phrases, numbers


def marks(words: list[int]) -> tuple[frozenset[str], frozenset[str]]:
    """What the telling words say, and the versions: neighbouring numbers, without a zero at the end."""
    phrases, numbers = _telling()
    says, versions, version = set(), set(), []
    for i, word in enumerate([*words, 0]):
        if word in numbers:
            *short, digit = numbers[word]
            says.update(short)
            version.append(digit)
            continue
        if version:
            versions.add(".".join(version[:-1] if len(version) > 1 and version[-1] == "0" else version))
            version = []
        for rest, what in phrases.get(word, ()):
            if words[i + 1:i + 1 + len(rest)] == rest:
                says.add(what)
    return frozenset(says), frozenset(versions)


@functools.lru_cache(maxsize=4)
def _marks_of(templates: tuple[tuple[str, str], ...]) -> list[tuple[frozenset[str], frozenset[str]]]:
    return [marks(_words(t).tolist()) for _, t in templates]


@functools.lru_cache(maxsize=4)
def _index(templates: tuple[tuple[str, str], ...]) -> tuple[list[list[int]], np.ndarray, np.ndarray, np.ndarray]:
    """Words of all templates, and the inverted index: sorted fingerprints with template and place."""
    words = [_words(t) for _, t in templates]
    rows = []
    for k, w in enumerate(words):
        # All runs of a template are indexed, so whichever a document keeps is found.
        hashes, _ = run_hashes(w, np.array([len(w)]), RUN)
        rows += [(h, k, at) for at, h in enumerate(hashes.tolist())]
    rows.sort()
    hashes, owners, places = (np.array(c, t) for c, t in zip(zip(*rows), (np.uint64, np.int64, np.int64)))
    return [w.tolist() for w in words], hashes, owners, places


def aligned(template: list[int], words: list[int], diagonal: int, band: int) -> tuple[int, int, int]:
    """Most template words matched in order within ``band`` of ``diagonal``, and the first and last word of the text that match."""
    width = 2 * band + 1
    none = (0, -1, -1)
    above = [none] * (width + 1)
    for i, word in enumerate(template):
        row, left = [], none
        for c in range(width):
            j = i + diagonal + c - band
            best = above[c + 1] if above[c + 1][0] > left[0] else left
            if 0 <= j < len(words) and words[j] == word:
                n, first, _ = above[c]
                if n + 1 > best[0]:
                    best = (n + 1, j if first < 0 else first, j)
            row.append(best)
            left = best
        above = [*row, none]
    return max(above, key=lambda cell: cell[0])


def _found(words: list[int], anchors: list[tuple[int, int]], templates: list[list[int]], telling: list[tuple[frozenset[str], frozenset[str]]],
           least: float) -> list[tuple[int, float, int, int]]:
    """Matches of one document: template, coverage, first and last word; of overlapping ones the longest stays."""
    matches, done = [], set()
    for k, diagonal in sorted(anchors):
        template = templates[k]
        band = max(2, len(template) // 10)
        if any((k, d) in done for d in range(diagonal - band, diagonal + band + 1)):
            continue
        says, versions = telling[k]
        near = marks(words[max(0, diagonal - band):max(0, diagonal + len(template) + band)])
        if not (says <= near[0] and versions <= near[1]):
            continue
        n, first, last = aligned(template, words, diagonal, band)
        if n >= least * len(template):
            own = marks(words[first:last + 1])
            # Numbers in a notice without a version count its conditions, names in one without a name are holders.
            if (own[0] if says & NAMES else own[0] - NAMES) != says or versions and own[1] != versions:
                continue
            matches.append((n, k, n / len(template), first, last))
        done.add((k, diagonal))
    kept = []
    for n, k, coverage, first, last in sorted(matches, key=lambda m: (-m[0], -m[2], m[3], m[1])):
        if all(last < a or first > b for _, _, a, b in kept):
            kept.append((k, coverage, first, last))
    return sorted(kept, key=lambda m: m[2])


_MATCH = pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])


def _scan(templates: tuple[tuple[str, str], ...], least: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of, hashes, owners, places = _index(templates)
        telling = _marks_of(templates)
        for b in batches:
            for at, part in sliced(b.column(1)):
                data, offsets = raw_bytes(part)
                starts, ends, counts = word_spans(data, offsets, ALPHANUMERIC)
                words = word_hashes(data, starts, ends)
                prints, where = fingerprints(words, counts)
                lo, hi = np.searchsorted(hashes, prints, "left"), np.searchsorted(hashes, prints, "right")
                firsts = np.cumsum(counts) - counts
                anchors: dict[int, set[tuple[int, int]]] = {}
                for p in np.flatnonzero(hi > lo):
                    doc = int(np.searchsorted(firsts, where[p], "right")) - 1
                    for e in range(lo[p], hi[p]):
                        anchors.setdefault(doc, set()).add((int(owners[e]), int(where[p] - firsts[doc] - places[e])))
                out: list[list[dict]] = [[] for _ in range(len(part))]
                for doc, own in anchors.items():
                    first, text = firsts[doc], data[offsets[doc]:offsets[doc + 1]].tobytes()
                    chars = lambda byte: len(text[:byte - offsets[doc]].decode("utf-8", "replace"))
                    for k, coverage, a, z in _found(words[first:first + counts[doc]].tolist(), list(own), words_of, telling, least):
                        out[doc].append({"license": templates[k][0], "coverage": coverage, "start": chars(starts[first + a]), "end": chars(ends[first + z])})
                yield pa.RecordBatch.from_arrays([b.column(0).slice(at, len(part)), pa.array(out, pa.list_(_MATCH))], names=["doc_id", "matches"])
    return scan


def licenses(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.85, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, n_matches, licenses, matches`` per row: licence notices that cover ``least`` of a template or more.

    ``licenses`` lists the distinct identifiers in order; ``matches`` has
    identifier, coverage and span (code points, end exclusive) of each notice in
    text order. Null counts as empty. Templates need at least three words.
    """
    found = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        _scan(tuple(templates), least), "doc_id long, matches array<struct<license:string,coverage:double,start:int,end:int>>")
    return found.select("doc_id", F.size("matches").cast("long").alias("n_matches"), F.array_sort(F.array_distinct("matches.license")).alias("licenses"), "matches")

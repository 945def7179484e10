"""Suffix trees of integer sequences, and how far two suffixes of one agree."""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """Ukkonen's suffix tree of ``symbols``, whose last one must occur nowhere else.

    ``agreement`` answers in constant time: a tour of the tree notes the lowest
    node between neighbouring leaves, and the lowest of a stretch of the tour is
    the common ancestor of its ends.
    """

    def __init__(self, symbols: list[int]):
        self.symbols = symbols
        self._build()
        self.rank, between = self.tour(np.asarray(symbols))
        self._lowest = [between]
        width = 1
        while 2 * width <= len(between):
            above = self._lowest[-1]
            self._lowest.append(np.minimum(above[:-width], above[width:]))
            width *= 2

    def _build(self) -> None:
        s, n = self.symbols, len(self.symbols)
        span = max(s) + 1
        # The edge into node v reads s[first[v]:last[v]]; children are found by parent and first symbol.
        first, last, link, child = [0], [0], [0], {}
        node, edge, length, waiting = 0, 0, 0, 0
        for i, c in enumerate(s):
            waiting += 1
            inner = 0
            while waiting:
                if not length:
                    edge = i
                key = node * span + s[edge]
                below = child.get(key)
                if below is None:
                    child[key] = len(first)
                    first.append(i)
                    last.append(n)
                    link.append(0)
                    if inner:
                        link[inner] = node
                        inner = 0
                else:
                    start = first[below]
                    size = last[below] - start
                    if length >= size:
                        node = below
                        edge += size
                        length -= size
                        continue
                    if s[start + length] == c:
                        length += 1
                        if inner:
                            link[inner] = node
                        break
                    split = len(first)
                    first += (start, i)
                    last += (start + length, n)
                    link += (0, 0)
                    child[key] = split
                    first[below] = start + length
                    child[split * span + s[start + length]] = below
                    child[split * span + c] = split + 1
                    if inner:
                        link[inner] = split
                    inner = split
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = i - waiting + 1
        keys = np.fromiter(child.keys(), np.int64, len(child))
        self._nodes = np.fromiter(child.values(), np.int64, len(child))
        self._parents = keys // span
        self._first, self._last = np.array(first), np.array(last)

    def tour(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every suffix's rank when symbols compare as their values in ``order`` (one per place), and how far neighbours agree."""
        n = len(self.symbols)
        by_parent = np.lexsort((-order[self._first[self._nodes]], self._parents))
        children = self._nodes[by_parent].tolist()
        bounds = np.searchsorted(self._parents[by_parent], np.arange(len(self._first) + 1)).tolist()
        sizes = (self._last - self._first).tolist()
        suffixes, between = [], []
        # A child's entry carries its parent's depth; the first child read keeps the branching point met before it.
        stack, branch = [(0, 0, False)], 0
        while stack:
            v, depth, later = stack.pop()
            if later:
                branch = depth
            depth += sizes[v]
            a, b = bounds[v], bounds[v + 1]
            if a == b:
                suffixes.append(n - depth)
                between.append(branch)
            else:
                stack += [(w, depth, True) for w in children[a:b - 1]]
                stack.append((children[b - 1], depth, False))
        rank = np.empty(n, np.int64)
        rank[suffixes] = np.arange(n)
        return rank, np.array(between, np.int32)

    def agreement(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``i`` and ``j`` (never the same) have in common at their start."""
        a, b = self.rank[i], self.rank[j]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        out = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            row = self._lowest[k]
            out[at] = np.minimum(row[low[at]], row[high[at] - (1 << k)])
        return out

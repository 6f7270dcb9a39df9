"""Benchmark passages in training documents, found by Wu-Manber search over words.

All windows of the benchmark are searched at once. A table of shifts, keyed by the hash of the last few words at
the cursor, says how far no window can end, so most words are never looked at. Where the shift is zero, the hash of
those last words selects the windows that end so, and these are compared word by word.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import ALNUM, Texts, Words, mix, with_text_columns

# Words of a block: its hash decides the shift.
BLOCK = 3
# Window ends that one cursor scans; the cursors of a slice move side by side.
SEGMENT = 256
# Pairs of a place in a text and a window that are compared at a time.
PAIRS = 1 << 18

OVERLAP_FIELDS = T.StructType(
    [T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()), T.StructField("items", T.ArrayType(T.StringType()))]
)


class WindowSearch:
    """Search for windows of equal length: ``words`` has a row of words for each, ``items`` the items with it."""

    def __init__(self, words: list[tuple[bytes, ...]], items: list[list[str]]):
        self.words, self.items, self.size = words, items, len(words[0])
        self.block = min(BLOCK, self.size)
        vocabulary = {w: None for row in words for w in row}
        joined = b" ".join(vocabulary)
        of = dict(zip(vocabulary, Words(Texts(np.frombuffer(joined, np.uint8), np.array([0, len(joined)])), ALNUM).hashes().tolist()))
        rows = np.array([[of[w] for w in row] for row in words], np.uint64)
        suffix = self._block_hash(rows, self.size - 1)
        order = np.argsort(suffix, kind="stable")
        self.order, self.rows, self.suffix = order, rows[order], suffix[order]
        bits = max(16, (rows.size * 8).bit_length())
        self.mask = np.uint64((1 << bits) - 1)
        self.shift = np.full(1 << bits, self.size - self.block + 1, np.int64)
        for end in range(self.block - 1, self.size):
            np.minimum.at(self.shift, self._block_hash(rows, end) & self.mask, self.size - 1 - end)

    def _block_hash(self, rows: np.ndarray, end) -> np.ndarray:
        total = np.uint64(0)
        for i in range(self.block):
            total = mix(total + rows[..., end - i])
        return total

    def ends(self, hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Words at which a window may end, by the table of shifts."""
        a, b = first[:-1] + self.size - 1, first[1:]
        a, b = a[a < b], b[a < b]
        parts = -(-(b - a) // SEGMENT)
        part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        at = np.repeat(a, parts) + part * SEGMENT
        stop = np.minimum(at + SEGMENT, np.repeat(b, parts))
        found = []
        while len(at):
            step = self.shift[self._block_hash(hashes, at) & self.mask]
            found.append(at[step == 0])
            at = at + np.maximum(step, 1)
            at, stop = at[at < stop], stop[at < stop]
        return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)

    def matches(self, hashes: np.ndarray, first: np.ndarray):
        """Places of last words and the windows whose words have the same hashes there."""
        ends = self.ends(hashes, first)
        suffix = self._block_hash(hashes, ends) if len(ends) else np.zeros(0, np.uint64)
        low, high = np.searchsorted(self.suffix, suffix), np.searchsorted(self.suffix, suffix, "right")
        ends, low, n = ends[high > low], low[high > low], (high - low)[high > low]
        total, start = np.cumsum(n), 0
        while start < len(ends):
            stop = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + PAIRS, "right")))
            m = n[start:stop]
            end = np.repeat(ends[start:stop], m)
            window = np.repeat(low[start:stop], m) + np.arange(m.sum()) - np.repeat(np.cumsum(m) - m, m)
            for i in range(self.size):
                same = self.rows[window, -1 - i] == hashes[end - i]
                end, window = end[same], window[same]
            yield from zip(end.tolist(), self.order[window].tolist())
            start = stop


def benchmark_windows(benchmark: DataFrame, window: int, id: str, text: str) -> list[WindowSearch]:
    """A search for each length of window that the benchmark's items give."""
    by_size: dict[int, dict[tuple[bytes, ...], set[str]]] = {}
    for item, body in benchmark.where(F.col(text).isNotNull()).select(F.col(id).cast("string"), text).toLocalIterator():
        raw = np.frombuffer(body.encode(), np.uint8)
        w = Words(Texts(raw, np.array([0, len(raw)])), ALNUM, lower=True)
        data = w.data.tobytes()
        words = [data[a:b] for a, b in zip(w.start.tolist(), w.end.tolist())]
        size, named = min(window, len(words)), [] if item is None else [item]
        for i in range(len(words) - size + 1 if size else 0):
            by_size.setdefault(size, {}).setdefault(tuple(words[i : i + size]), set()).update(named)
    return [WindowSearch(list(x), [sorted(v) for v in x.values()]) for _, x in sorted(by_size.items())]


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``docs`` plus ``n_words``, ``n_hit`` and ``items``: words inside benchmark windows, and the items they are from.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Each ``window`` consecutive
    words of an item make a window; a shorter item is one window. ``items`` has the ids as strings, in order, each
    once; an item without an id is searched like others, but not listed. Null or empty texts have no words; an empty
    benchmark hits nothing. Columns of ``docs`` that have the names of new ones are replaced.

    The benchmark is a curated set of test items, small beside the documents: its windows, about 150 bytes for
    each word of it, go to every executor.
    """
    searches = docs.sparkSession.sparkContext.broadcast(benchmark_windows(benchmark, window, item_id, item_text))

    def setup():
        return lambda texts: _overlap(texts, searches.value)

    return with_text_columns(docs, text, OVERLAP_FIELDS, setup)


def _overlap(texts: Texts, searches: list[WindowSearch]) -> list:
    words = Words(texts, ALNUM, lower=True)
    hashes, first = words.hashes(), words.first
    covered, items = np.zeros(len(words) + 1, np.int64), [set() for _ in range(len(texts))]
    data, text_of = words.data, words.text_of()
    for search in searches:
        for end, window in search.matches(hashes, first):
            begin = end - search.size + 1
            if all(data[a:b].tobytes() == w for a, b, w in zip(words.start[begin : end + 1], words.end[begin : end + 1], search.words[window])):
                covered[begin] += 1
                covered[end + 1] -= 1
                items[text_of[end]].update(search.items[window])
    hit = np.concatenate([[0], np.cumsum(np.cumsum(covered)[:-1] > 0)])
    return [words.counts(), np.diff(hit[first]), [sorted(x) for x in items]]

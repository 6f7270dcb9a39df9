"""Removal of passages that repeat earlier text word for word.

Fixed blocks anchor the search. A window of words that repeats holds, where it stands first, a whole block of
that text's non-overlapping blocks of half a window. So the index holds only such blocks, every rolling run of
that length probes it, and only windows around a hit can repeat. Those windows are then compared by their full
hashes and their order, which extends each hit to the longest exact repeat.

Documents travel in pages: compressed runs of whole texts. A page asks each hash bucket about all its runs in one
message of packed, sorted hashes. A passage that a million documents share costs an entry a page and never a pair
of documents.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import SPACED, Texts, Words, run_hashes, slices

PAGE_BYTES = 2 << 20
# Rolling runs that one bucket of the block index answers, and the hash bits it tells apart. About one run in a
# hundred hits by chance; the comparison of whole windows drops it.
BUCKET_RUNS = 4 << 20
BUCKET_BITS = 26
_NO_ID = np.iinfo(np.int64).min


def remove_repeated_passages(docs: DataFrame, window: int = 20, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``kept_text``.

    Words are runs of bytes other than ASCII white space. A word is removed if it lies in a run of ``window``
    words that also starts earlier: in a document with a smaller id, or before it in the same document. The input
    alone decides, not what is left of it. ``kept_text`` joins the kept words with one space. Null texts have no
    words; texts of fewer than ``window`` words stay whole; null ids count as the smallest, and rows with equal
    ids as one document. Other columns are ignored.

    The documents are read several times and must come in the same order each time, as rows of stored files do;
    the job fails if they don't. Windows count as equal if the 64-bit hashes of their words agree.
    """
    if window < 2:
        raise ValueError("a window has two words or more")
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets, half = int(size // 6 // BUCKET_RUNS) + 1, (window + 1) // 2
    pages = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(_pages, "page long, ids binary, offsets binary, texts binary")

    probes = pages.mapInArrow(lambda rows: _probes(rows, half, buckets), "bucket int, page long, blocks binary, others binary")
    near = pages.join(_answers(probes, _shared_runs), "page", "left")
    windows = near.mapInArrow(lambda rows: _windows(rows, window, half, buckets), "bucket int, page long, hashes binary, ids binary, starts binary")
    found = pages.join(_answers(windows, _later_windows), "page", "left")
    return found.mapInArrow(lambda rows: _cut(rows, window), "id long, n_words long, n_removed long, kept_text string").withColumnRenamed("id", id)


def _answers(asked: DataFrame, answer) -> DataFrame:
    """Each bucket's answers to its messages, gathered again by page."""
    back = asked.groupBy("bucket").applyInArrow(answer, "bucket int, page long, found binary")
    return back.groupBy("page").agg(F.collect_list(F.struct("bucket", "found")).alias("answers"))


def _pack(a: np.ndarray) -> bytes:
    """The array's bytes, compressed place by place: first the lowest byte of each value, then the next."""
    planes = np.ascontiguousarray(a.view(np.uint8).reshape(-1, a.itemsize).T) if len(a) else b""
    return zstandard.ZstdCompressor(1).compress(planes)


def _unpack(blob: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel() if len(raw) else np.zeros(0, kind)


def _pack_sorted(a: np.ndarray) -> bytes:
    """Ascending values below 2**32 as 16-bit or, with a wide gap, 32-bit differences."""
    gaps = np.diff(a, prepend=a.dtype.type(0))
    return gaps.astype(np.uint16 if not len(gaps) or gaps.max() < 1 << 16 else np.uint32).tobytes() + bytes([2 if not len(gaps) or gaps.max() < 1 << 16 else 4])


def _unpack_sorted(blob: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(blob, np.uint16 if blob[-1] == 2 else np.uint32, (len(blob) - 1) // blob[-1]), dtype=np.uint32)


def _batch(schema: dict[str, pa.DataType], rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(zip(*rows) if rows else [[]] * len(schema), schema.values())], names=list(schema))


def _pages(batches):
    kinds = {"page": pa.int64(), "ids": pa.binary(), "offsets": pa.binary(), "texts": pa.binary()}
    for batch in batches:
        for rows, texts in slices(batch, "text", PAGE_BYTES):
            ids = rows.column("id").fill_null(int(_NO_ID)).to_numpy(zero_copy_only=False)
            made = _pack(ids), _pack(texts.offsets), zstandard.ZstdCompressor(3).compress(texts.data.tobytes())
            page = xxhash.xxh64_intdigest(b"".join(made)) - (1 << 63)
            yield _batch(kinds, [(page, *made)])


class _Page:
    """The words of a page's texts and the hashes of their runs."""

    def __init__(self, row: dict):
        data = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["texts"]), np.uint8)
        self.page, self.ids = row["page"], _unpack(row["ids"], np.int64)
        self.texts = Texts(data, _unpack(row["offsets"], np.int64))
        self.words = Words(self.texts, SPACED)
        self.text_of, self.hashes = self.words.text_of(), self.words.hashes()

    def runs(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of the runs of ``size`` words that lie in one text, and the runs' hashes."""
        n = max(0, len(self.hashes) - size + 1)
        at = np.flatnonzero(self.text_of[:n] == self.text_of[size - 1 :][:n])
        return at, run_hashes(self.hashes, size)[at]

    def places(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The document id of each run, and its first word's number in the document."""
        text = self.text_of[at]
        return self.ids[text], (at - self.words.first[text]).astype(np.int32)


def _rows(batches, answers: bool = False):
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            if answers and row["answers"] is None:
                raise RuntimeError("the documents came in another order when they were read again; write them to files first")
            yield row


def _bucket_keys(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket above the hash bits that it tells apart."""
    return ((hashes >> np.uint64(BUCKET_BITS + 1)) % np.uint64(buckets)) << np.uint64(BUCKET_BITS) | hashes & np.uint64((1 << BUCKET_BITS) - 1)


def _dealt(keys: np.ndarray, buckets: int) -> list[np.ndarray]:
    """Ascending keys by bucket, without the bucket."""
    cuts = np.searchsorted(keys, np.arange(1, buckets, dtype=np.uint64) << np.uint64(BUCKET_BITS))
    return np.split((keys & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.uint32), cuts)


def _probes(batches, half: int, buckets: int):
    """Asks each bucket about a page's runs, those that are blocks of the index apart from the others."""
    kinds = {"bucket": pa.int32(), "page": pa.int64(), "blocks": pa.binary(), "others": pa.binary()}
    for row in _rows(batches):
        page = _Page(row)
        at, runs = page.runs(half)
        keys, block = _bucket_keys(runs, buckets), page.places(at)[1] % half == 0
        blocks = np.unique(keys[block])
        others = np.setdiff1d(keys[~block], blocks)
        yield _batch(kinds, [(b, page.page, _pack_sorted(x), _pack_sorted(y)) for b, (x, y) in enumerate(zip(_dealt(blocks, buckets), _dealt(others, buckets))) if b == 0 or len(x) or len(y)])


def _shared_runs(asked: pa.Table) -> pa.Table:
    """Tells each page which of its runs equal a block of the index and occur in another page too."""
    pages, blocks, others = (asked.column(c).to_pylist() for c in ("page", "blocks", "others"))
    seen = np.zeros(1 << BUCKET_BITS, np.uint8)  # 1: in one page, 2: in more, 4: a block
    for x, is_block in [*((b, True) for b in blocks), *((o, False) for o in others)]:
        runs = _unpack_sorted(x)
        have = seen[runs]
        seen[runs] = np.where(have & 3, 2, 1) | (have & 4) | (4 if is_block else 0)
    found = []
    for x, y in zip(blocks, others):
        runs = np.sort(np.concatenate([_unpack_sorted(x), _unpack_sorted(y)]))
        found.append(_pack_sorted(runs[seen[runs] == 6]))
    return pa.table({"bucket": asked.column("bucket"), "page": pa.array(pages, pa.int64()), "found": pa.array(found, pa.binary())})


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def _windows(batches, window: int, half: int, buckets: int):
    """Asks about each different window around a hit, with the place where the page has it first."""
    kinds = {"bucket": pa.int32(), "page": pa.int64(), "hashes": pa.binary(), "ids": pa.binary(), "starts": pa.binary()}
    for row in _rows(batches, answers=True):
        page = _Page(row)
        at, runs = page.runs(half)
        known = np.sort(np.concatenate([np.zeros(0, np.uint64), *(_unpack_sorted(a["found"]).astype(np.uint64) | np.uint64(a["bucket"] << BUCKET_BITS) for a in row["answers"])]))
        hits = np.zeros(len(page.hashes) + window, np.int64)
        hits[at] = np.isin(_bucket_keys(runs, buckets), known) | _repeated(runs)
        total = np.concatenate([[0], np.cumsum(hits)])
        at, runs = page.runs(window)
        near = total[at + window - half + 1] > total[at]
        at, runs = at[near], runs[near]
        ids, starts = page.places(at)
        order = np.lexsort((starts, ids, runs))
        order = order[np.diff(runs[order], prepend=~runs[order[:1]]) != 0]
        runs, ids, starts = runs[order], ids[order], starts[order]
        bucket = (runs % np.uint64(buckets)).astype(np.int32)
        yield _batch(kinds, [(b, page.page, _pack(runs[own]), _pack(ids[own]), _pack(starts[own])) for b in range(buckets) if len(own := np.flatnonzero(bucket == b)) or b == 0])


def _later_windows(asked: pa.Table) -> pa.Table:
    """Tells each page which of its windows start earlier in another page."""
    parts = [[_unpack(x, kind) for x in asked.column(c).to_pylist()] for c, kind in (("hashes", np.uint64), ("ids", np.int64), ("starts", np.int32))]
    runs, ids, starts = (np.concatenate(p) for p in parts)
    order = np.lexsort((starts, ids, runs))
    first = np.flatnonzero(np.diff(runs[order], prepend=~runs[order[:1]]) != 0)
    of = np.repeat(order[first], np.diff(first, append=len(order)))  # by place in the order: where the window stands first
    later = np.zeros(len(runs), bool)
    later[order] = (ids[order] != ids[of]) | (starts[order] != starts[of])
    cuts = np.cumsum([len(x) for x in parts[0]])[:-1]
    found = [_pack(x[y]) for x, y in zip(parts[0], np.split(later, cuts))]
    return pa.table({"bucket": asked.column("bucket"), "page": asked.column("page"), "found": pa.array(found, pa.binary())})


def _cut(batches, window: int):
    """Removes the words of windows that start earlier, elsewhere or in the page."""
    kinds = {"id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept_text": pa.string()}
    for row in _rows(batches, answers=True):
        page = _Page(row)
        at, runs = page.runs(window)
        cut = np.isin(runs, np.concatenate([np.zeros(0, np.uint64), *(_unpack(a["found"], np.uint64) for a in row["answers"])]))
        again = np.flatnonzero(_repeated(runs))
        ids, starts = page.places(at[again])
        order = np.lexsort((starts, ids, runs[again]))
        first = np.flatnonzero(np.diff(runs[again][order], prepend=~runs[again][order[:1]]) != 0)
        of = np.repeat(order[first], np.diff(first, append=len(order)))
        cut[again[order]] |= (ids[order] != ids[of]) | (starts[order] != starts[of])
        covered = np.zeros(len(page.hashes) + 1, np.int64)
        np.add.at(covered, at[cut], 1)
        np.subtract.at(covered, at[cut] + window, 1)
        gone = np.cumsum(covered)[:-1] > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[page.words.first])
        kept, first = [], page.words.first
        for i, blob in enumerate(page.texts.blobs()):
            words = blob.split()
            kept.append(b" ".join(compress(words, ~gone[first[i] : first[i + 1]]) if removed[i] else words).decode())
        ids = [None if i == _NO_ID else i for i in page.ids.tolist()]
        yield _batch(kinds, list(zip(ids, page.words.counts().tolist(), removed.tolist(), kept)))

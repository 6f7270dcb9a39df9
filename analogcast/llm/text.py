"""Whole text columns as NumPy byte arrays: slices of a batch, their words, and hashes of words and word runs.

Python tasks receive Arrow batches. A slice holds whole texts of about ``SLICE_BYTES`` bytes, so the arrays
made from it stay small whatever a batch holds; only a single text longer than that makes a larger slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20

# A-Z to a-z, all other bytes unchanged.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_SPACE = {0x20, *range(0x09, 0x0E)}
_ALNUM = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
# Bytes that belong to words: all but ASCII white space, or digits, a-z and non-ASCII characters.
SPACED = np.array([b not in _SPACE for b in range(256)])
ALNUM = np.array([b in _ALNUM for b in range(256)])
LETTERS = np.array([b in _ALNUM and not 0x30 <= b < 0x3A for b in range(256)])

# Odd multipliers of the polynomial hashes; 1 - r has only one factor of two.
_BYTE_BASE = 0x9E3779B97F4A7C13
_WORD_BASE = 0xC2B2AE3D27D4EB4B
_BYTE_VALUE = np.random.default_rng(20120312).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and ``base ** -i`` modulo 2**64 for i below ``n``."""
    have = _powers.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        have = tuple(np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, b, np.uint64))]) for b in (base, pow(base, -1, 1 << 64)))
        if n <= SLICE_BYTES + 1:  # a longer text's powers are not kept
            _powers[base] = have
    return have[0][:n], have[1][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values; one-to-one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Texts:
    """Whole texts side by side: ``data[offsets[i]:offsets[i + 1]]`` is text i in UTF-8 (null: no bytes)."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def blobs(self) -> list[bytes]:
        raw, o = self.data.tobytes(), self.offsets.tolist()
        return [raw[a:b] for a, b in zip(o, o[1:])]


class Words:
    """Words of ``texts``: byte positions ``start`` to ``end``; text i has words ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, texts: Texts, table: np.ndarray, lower: bool = False):
        data = LOWER[texts.data] if lower else texts.data
        inside = table[data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        cut = texts.offsets[1:-1]
        cut = cut[(cut > 0) & (cut < len(data))]
        begins[cut] = inside[cut]
        ends[cut - 1] = inside[cut - 1]
        self.data, self.start, self.end = data, np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, texts.offsets)

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, the same wherever the word stands."""
        up, down = powers(_BYTE_BASE, len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * up[:-1], out=total[1:])
        return mix((total[self.end] - total[self.start]) * down[self.start])


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each ``size`` consecutive word hashes, by first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(_WORD_BASE, len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=total[1:])
    return mix((total[size:] - total[:n]) * down[:n])


def column_texts(column: pa.Array) -> Texts:
    """The texts of a string column without copying them."""
    column = (column if pa.types.is_string(column.type) else column.cast(pa.string())).fill_null("")
    _, offsets, data = column.buffers()
    o = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64) if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(raw[o[0] : o[-1]], o - o[0])


def slices(batch: pa.RecordBatch, text: str, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Runs of rows whose texts together hold about ``slice_bytes`` bytes, one row at least."""
    texts, row = column_texts(batch.column(text)), 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(texts.offsets, texts.offsets[row] + slice_bytes, "right")) - 1)
        o = texts.offsets[row : end + 1]
        yield batch.slice(row, end - row), Texts(texts.data[o[0] : o[-1]], o - o[0])
        row = end


def with_text_columns(docs: DataFrame, text: str, fields: T.StructType, setup: Callable[[], Callable[[Texts], list]]) -> DataFrame:
    """``docs`` plus the columns ``fields``, computed from the texts.

    Each task calls ``setup`` once; what it returns gets slices of whole texts and gives a list of column
    values for each field. An input column with the name of a new one is replaced.
    """
    names = [f.name for f in fields]
    kept = docs.select(*[f"`{c}`" for c in docs.columns if c not in names])
    schema = T.StructType([*kept.schema.fields, *fields.fields])
    if text not in kept.columns:
        raise ValueError(f"there is no text column {text!r} beside the new columns")

    def run(batches):
        from pyspark.sql.pandas.types import to_arrow_type

        work, kinds = setup(), [to_arrow_type(f.dataType) for f in fields]
        for batch in batches:
            for rows, texts in slices(batch, text):
                new = [pa.array(v, kind) for v, kind in zip(work(texts), kinds)]
                yield pa.RecordBatch.from_arrays([*rows.columns, *new], names=[*rows.schema.names, *names])

    return kept.mapInArrow(run, schema)

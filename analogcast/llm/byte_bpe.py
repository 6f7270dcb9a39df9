"""Byte-level BPE encoding and decoding of whole texts.

A SentencePiece BPE model is serialised straight from the ranks of the vocabulary: each token's bytes are mapped to
printable characters, its score is its negative rank, and normalisation is the identity. The piece number is then the
token id. Texts are split into pre-tokens, each encoded by itself; ids are decoded by the inverse mapping.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable
from functools import cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import Texts, with_text_columns

# White space as Unicode defines it, which \s is not in every library.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+"
# Different pre-tokens that a task remembers before it starts anew.
REMEMBERED = 500_000

ENCODED_FIELDS = T.StructType([T.StructField("ids", T.StringType()), T.StructField("n_tokens", T.LongType()), T.StructField("decoded", T.BinaryType())])


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its rank on each line.

    A file that the driver has is read there; any other path is read by Spark.
    """
    if os.path.isfile(path):
        with open(path, encoding="ascii") as file:
            lines = file.read().splitlines()
    else:
        lines = [r.value for r in spark.read.text(path).collect()]
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def _printable() -> list[str]:
    """A character for each byte: itself if it is visible, else one from 256 on in order."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(256, 512))
    return [chr(b if b in visible else next(rest)) for b in range(256)]


PRINTABLE = _printable()
# The same mapping for str.translate of text read as Latin-1.
_TO_PRINTABLE = {b: c for b, c in enumerate(PRINTABLE)}
_BREAK = "\ud800"
_PRINTED_BREAK = "".join(PRINTABLE[b] for b in _BREAK.encode("utf-8", "surrogatepass"))


def _field(number: int, value: bytes | str | int | float) -> bytes:
    """A field of a protocol buffer message."""

    def varint(x: int) -> bytes:
        out = b""
        while x > 127:
            out, x = out + bytes([x & 127 | 128]), x >> 7
        return out + bytes([x])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    raw = value.encode() if isinstance(value, str) else value
    return varint(number << 3 | 2) + varint(len(raw)) + raw


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """The serialised BPE model whose piece numbers are the ranks; the unknown piece comes last.

    Ranks run from 0 without a gap.
    """
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("ranks must run from 0 without a gap")
    pieces = [_field(1, _field(1, t.decode("latin-1").translate(_TO_PRINTABLE)) + _field(2, float(-rank))) for rank, t in enumerate(tokens)]
    unknown = _field(1, _field(1, "<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(40, len(tokens)))  # model_type BPE, unk_id
    normalizer = _field(3, _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))  # no dummy prefix, no white-space rules
    return b"".join([*pieces, unknown, trainer, normalizer])


@cache
def stand_ins() -> dict[str, str]:
    """Characters that are letters or numbers by one Unicode version and not by another, each with one that is alike.

    Texts are split as the library tiktoken splits them, whose Unicode version differs from that of ``regex``. An
    encoding of single bytes shows which characters it takes for letters and numbers.
    """
    every = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)]))
    kind: dict[str, dict[str, str]] = {"there": {}, "here": {}}
    for pattern, like in ((r"\p{L}+", "é"), (r"\p{N}+", "5")):
        encoding = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        kind["there"] |= dict.fromkeys(bytes(encoding.encode_ordinary(every)).decode(), like)
        kind["here"] |= dict.fromkeys("".join(regex.findall(pattern, every)), like)
    return {c: kind["there"].get(c, "§") for c in kind["there"].keys() | kind["here"].keys() if kind["there"].get(c) != kind["here"].get(c)}


class ByteBpe:
    """Encoder and decoder of one task. Ids are held as numbers of four bytes, lowest first."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(ranks))
        self.whole = {t.decode(): r.to_bytes(4, "little") for t, r in ranks.items() if _is_text(t)}
        self.split = regex.compile(SPLIT_PATTERN)
        # Pre-tokens with characters that may split otherwise are never remembered, so they are always noticed.
        self.unsure, self.alike = frozenset(stand_ins()), str.maketrans(stand_ins())
        self.usual = {t: i for t, i in self.whole.items() if self.unsure.isdisjoint(t)}
        self.known = dict(self.usual)
        self.tokens = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        self.decimals = pa.array(map(str, range(len(ranks))), pa.string())

    def _merged(self, parts: list[str]) -> dict[str, bytes]:
        """The ids of each of the pre-tokens ``parts``."""
        # All are mapped at once: no text holds a lone surrogate, so its bytes tell them apart.
        mapped = _BREAK.join(parts).encode("utf-8", "surrogatepass").decode("latin-1").translate(_TO_PRINTABLE).split(_PRINTED_BREAK)
        found = self.pieces.encode(mapped, num_threads=1)
        packed = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        ends = list(accumulate((4 * len(ids) for ids in found), initial=0))
        return {part: packed[a:b] for part, a, b in zip(parts, ends, ends[1:])}

    def packed(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text."""
        if len(self.known) > REMEMBERED + len(self.usual):
            self.known = dict(self.usual)
        split = [self.split.findall(t) for t in texts]
        new = set().union(*split).difference(self.known)
        odd = set() if self.unsure.isdisjoint("".join(new)) else {p for p in new if not self.unsure.isdisjoint(p)}
        if new := list(new - odd):
            # A pre-token that is a token itself stays one, even where merges would not lead to it.
            self.known.update(self._merged(new))
        ids_of = self.known.__getitem__
        return [self._packed_unsure(t) if odd and not odd.isdisjoint(parts) else b"".join(map(ids_of, parts)) for t, parts in zip(texts, split)]

    def _packed_unsure(self, text: str) -> bytes:
        """The ids of a text that is split as its stand-ins are."""
        parts = [text[m.start() : m.end()] for m in self.split.finditer(text.translate(self.alike))]
        ids = self._merged(list(set(parts))) | self.whole
        return b"".join(map(ids.__getitem__, parts))

    def written(self, packed: list[bytes]) -> pa.Array:
        """The ids of each text in decimal, joined by commas."""
        return pc.binary_join(_looked_up(self.decimals, packed), ",")

    def decoded(self, packed: list[bytes]) -> pa.Array:
        """The bytes that the ids of each text stand for."""
        return pc.binary_join(_looked_up(self.tokens, packed), b"")

    def encode(self, text: str) -> str:
        """The text's token ids in decimal, joined by commas."""
        return self.written(self.packed([text]))[0].as_py()


def _looked_up(values: pa.Array, packed: list[bytes]) -> pa.ListArray:
    """For each text the ``values`` at its ids."""
    ends = pa.array(accumulate((len(p) // 4 for p in packed), initial=0), pa.int32())
    return pa.ListArray.from_arrays(ends, values.take(pa.array(np.frombuffer(b"".join(packed), "<u4"))))


def _is_text(token: bytes) -> bool:
    try:
        return bool(token.decode())
    except UnicodeDecodeError:
        return False


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``docs`` plus ``ids``, ``n_tokens`` and ``decoded``.

    ``ids`` has the token ids in decimal, joined by commas, without special tokens: their strings in a text are
    ordinary text. ``decoded`` has the bytes that the ids stand for. Null and empty texts have no ids. Columns of
    ``docs`` that have the names of new ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def setup() -> Callable[[Texts], list]:
        coder = ByteBpe(shared.value)

        def work(texts: Texts) -> list:
            packed = coder.packed([t.decode() for t in texts.blobs()])
            return [coder.written(packed), [len(p) // 4 for p in packed], coder.decoded(packed)]

        return work

    return with_text_columns(docs, text, ENCODED_FIELDS, setup)


def pack_texts(docs: DataFrame, ranks: dict[bytes, int], token_bytes: int, text: str = "text") -> DataFrame:
    """``docs`` plus ``packed``: the token ids of each text as binary numbers of ``token_bytes`` bytes, lowest first.

    Null and empty texts have no ids. Ids that ``token_bytes`` can't hold fail the job. A column ``packed`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def setup() -> Callable[[Texts], list]:
        coder = ByteBpe(shared.value)

        def narrowed(packed: bytes) -> bytes:
            ids = np.frombuffer(packed, "<u4")
            if len(ids) and int(ids.max()) >> 8 * token_bytes:
                raise OverflowError(f"token id {ids.max()} does not fit {token_bytes} bytes")
            return ids.view(np.uint8).reshape(-1, 4)[:, :token_bytes].tobytes()

        return lambda texts: [[narrowed(p) for p in coder.packed([t.decode() for t in texts.blobs()])]]

    return with_text_columns(docs, text, T.StructType([T.StructField("packed", T.BinaryType())]), setup)


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """``encoded`` with SHA-256 digests ``ids_sha256`` and ``decoded_sha256`` in place of ids and bytes."""
    return encoded.withColumns({"ids_sha256": F.sha2("ids", 256), "decoded_sha256": F.sha2("decoded", 256)}).drop("ids", "decoded")

"""Token sequences of a fixed capacity, packed with pieces of documents by bounded-space best fit.

Each task packs its pieces one after the other. It holds a bounded number of open sequences, found through a bitset with
one bit for each amount of free space: a piece goes to the fullest sequence that has room for it. Where none has, a new
one is opened, and if too many are open, the fullest closes first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .text import Texts, with_text_columns

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OPEN_SEQUENCES = 1024
# Pieces that one task packs. More of them waste less room at its end.
TASK_PIECES = 1 << 14
_ID_BYTES = 4


def with_token_ids(docs: DataFrame, ranks: dict[bytes, int], end_id: int, text: str = "text") -> DataFrame:
    """``docs`` plus ``ids``: each text's byte-level BPE ids and ``end_id``, as 32-bit numbers, lowest byte first.

    Strings of special tokens are ordinary text. Null and empty texts have ``end_id`` alone. A column ``ids`` is replaced.
    """
    shared, end = docs.sparkSession.sparkContext.broadcast(ranks), end_id.to_bytes(_ID_BYTES, "little")

    def setup():
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})

        def work(texts: Texts) -> list:
            return [[coder.encode_to_numpy(t.decode(), disallowed_special=()).astype("<u4").tobytes() + end for t in texts.blobs()]]

        return work

    return with_text_columns(docs, text, T.StructType([T.StructField("ids", T.BinaryType())]), setup)


def document_pieces(encoded: DataFrame, capacity: int) -> DataFrame:
    """One row for each piece of the documents' ``ids``, with ``piece``, ``start``, ``length`` and the piece's own ``ids``.

    Only documents of more than ``capacity`` ids are cut. All their pieces hold ``capacity`` ids but the first, which has
    what is left over. Null or empty ids give no piece. Columns with the names of new ones are replaced.
    """
    total = (F.octet_length("ids") / _ID_BYTES).cast("long")
    first = F.pmod(total - 1, F.lit(capacity)) + 1
    begins = F.when(total > 0, F.concat(F.array(F.lit(0).cast("long")), F.when(total > first, F.sequence(first, total - 1, F.lit(capacity).cast("long"))).otherwise(F.array().cast("array<bigint>"))))
    kept = [f"`{c}`" for c in encoded.columns if c not in ("piece", "start", "length", "ids")]
    cut = encoded.select(*kept, F.col("ids").alias("_all"), first.alias("_first"), F.posexplode(begins).alias("piece", "start"))
    length = F.when(F.col("piece") == 0, F.col("_first")).otherwise(F.lit(capacity).cast("long"))
    return cut.select(*kept, "piece", "start", length.alias("length"), F.substring("_all", (F.col("start") * _ID_BYTES + 1).cast("int"), (length * _ID_BYTES).cast("int")).alias("ids"))


class OpenSequences:
    """The open sequences of one task, at most ``limit`` of them."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.open = self.made = self.rooms = 0  # ``rooms`` has bit f set if an open sequence has f places free
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, room: int) -> int:
        """The last sequence with just ``room`` places free, no longer open."""
        found = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms ^= 1 << room
        self.open -= 1
        return found

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that a piece goes to, and its offset there."""
        if fitting := self.rooms >> size:
            room = (fitting & -fitting).bit_length() - 1 + size
            sequence = self._take(room)
        else:
            if self.open == self.limit:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            room, sequence, self.made = self.capacity, self.made, self.made + 1
        if left := room - size:
            self.by_room[left].append(sequence)
            self.rooms |= 1 << left
            self.open += 1
        return sequence, self.capacity - room


def pack_best_fit(pieces: DataFrame, capacity: int, size: str = "length", open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` plus ``sequence_id``, any number, and ``offset``, the piece's place in that sequence.

    A sequence holds pieces of ``capacity`` in all, side by side from 0. The column ``size`` lies between 1 and
    ``capacity``; anything else, or null, fails the job. Rows are written to the checkpoint folder and dealt evenly to
    tasks, equal ones too, so pass narrow ones. Columns called ``sequence_id`` or ``offset`` are replaced.

    Pieces come in an order that keeps few sequences open for long: those near half the capacity first, and every
    large piece together with the small ones that fill it up.
    """
    stored = materialize(pieces.drop("sequence_id", "offset").withColumn("_size", F.col(size).cast("long")))
    columns = [c for c in stored.columns if c != "_size"]
    tasks = -(-stored.count() // TASK_PIECES) or 1
    dealt = stored.repartition(tasks).sortWithinPartitions(F.least("_size", capacity - F.col("_size")).desc(), "_size")
    schema = T.StructType([*stored.select(*[f"`{c}`" for c in columns]).schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def pack(batches):
        packed, first = OpenSequences(capacity, open_sequences), TaskContext.get().partitionId() << 40
        for batch in batches:
            sizes = batch.column("_size").to_pylist()
            if any(s is None or not 0 < s <= capacity for s in sizes):
                raise ValueError(f"sizes lie between 1 and {capacity}")
            places = np.array([packed.place(s) for s in sizes], np.int64).reshape(-1, 2)
            kept = [batch.column(c) for c in columns]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(places[:, 0] + first), pa.array(places[:, 1])], names=schema.names)

    return dealt.mapInArrow(pack, schema)

"""Packing against a plain best fit, and token ids against the tokenizer's own file. All texts are made up for the test."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from analogcast.llm import packing
from analogcast.llm.byte_bpe import read_ranks
from analogcast.llm.queries import packed_documents

FOLDER = os.environ["TOKENIZER_DIR"]


def plain_best_fit(sizes, capacity, limit):
    """Sequence and offset of each piece by a search through all open sequences."""
    open_, made, out = {}, 0, []
    for size in sizes:
        fitting = [(room, -n) for n, room in open_.items() if room >= size]
        if fitting:
            room = min(fitting)[0]
        else:
            if len(open_) == limit:
                full = min(open_.values())
                del open_[next(n for n in reversed(open_) if open_[n] == full)]
            room, open_[made], made = capacity, capacity, made + 1
        n = next(n for n in reversed(open_) if open_[n] == room)
        out.append((n, capacity - room))
        del open_[n]
        if room > size:
            open_[n] = room - size
    return out


@pytest.mark.parametrize("limit", [1, 3, 1000])
def test_bitset_finds_the_fullest_that_fits(limit):
    rng = random.Random(limit)
    sizes = [rng.randint(1, 50) for _ in range(600)]
    packed = packing.OpenSequences(50, limit)
    assert [packed.place(s) for s in sizes] == plain_best_fit(sizes, 50, limit)


def check_sequences(rows, capacity):
    """Pieces lie side by side from 0 in sequences no longer than the capacity."""
    held = defaultdict(list)
    for r in rows:
        held[r.sequence_id].append((r.offset, r.length))
    for pieces in held.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity
    return len(held)


def test_packs_equal_rows_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "TASK_PIECES", 500)
    rng = random.Random(3)
    rows = [(None, 7, "x")] * 900 + [(i, rng.randint(1, 64), None) for i in range(1500)]
    df = spark.createDataFrame(rows, "doc_id long, length long, offset string")
    packed = packing.pack_best_fit(df, 64)
    assert packed.columns == ["doc_id", "length", "sequence_id", "offset"]
    got = packed.collect()
    assert sorted((r.doc_id or -1, r.length) for r in got) == sorted((a or -1, b) for a, b, _ in rows)
    assert check_sequences(got, 64) <= 1.02 * sum(b for _, b, _ in rows) / 64 + 5
    assert packing.pack_best_fit(df.limit(0), 64).collect() == []
    with pytest.raises(PythonException, match="sizes lie between"):
        packing.pack_best_fit(df, 63).collect()


def test_documents_are_cut_and_packed_whole(spark, tmp_path):
    rng = random.Random(8)
    words = ["road", "speed", "Straße", "über", "snow,", "42", "\n\n", "  ", "<|endoftext|>", "日本", "🙂", "it's"]
    texts = [None, "", " ", "a"] + [" ".join(rng.choice(words) for _ in range(n)) for n in (3, 700, 5000, 20000, 1, 1, 900)]
    docs = spark.createDataFrame([(i, t, "en", "web", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = packed_documents(spark, str(tmp_path)).collect()

    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    want = {}
    for i, t in enumerate(texts):
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        first = (len(ids) - 1) % 1024 + 1
        for piece, start in enumerate([0, *range(first, len(ids), 1024)]):
            part = ids[start : first if start == 0 else start + 1024]
            want[i, piece] = (start, len(part), crc32(np.array(part, "<u4").tobytes()))
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in got} == want
    assert check_sequences(got, 1024) <= sum(length for _, length, _ in want.values()) // 1024 + 2


def test_pieces_without_ids_and_with_clashing_columns(spark):
    ranks = read_ranks(spark, f"{FOLDER}/byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(1, "a b c", "old")], "doc_id long, text string, start string")
    rows = packing.document_pieces(packing.with_token_ids(docs, ranks, 2), 3).collect()
    assert [(r.piece, r.start, r.length, len(r.ids)) for r in rows] == [(0, 0, 1, 4), (1, 1, 3, 12)]
    none = spark.createDataFrame([(1, None), (2, b"")], "doc_id long, ids binary")
    assert packing.document_pieces(none, 3).collect() == []

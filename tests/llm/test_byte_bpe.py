"""Token ids against the tokenizer library of the rank files, and exact round trips."""

import os
import random
import unicodedata

import numpy as np
import pytest
import tiktoken

from analogcast.llm import byte_bpe

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks():
    if not os.path.isfile(RANKS):
        pytest.skip("TOKENIZER_DIR names no folder with rank files")
    return byte_bpe.read_ranks(None, RANKS)


def test_ids_and_round_trip(spark, ranks):
    rng = random.Random(1)
    known = tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    letters = "aab eé's\n\t 01<|endoftext|>ß漢字🙂 　​\x1c\x85d"
    texts = ["".join(rng.choice(letters) for _ in range(n)) for n in (1, 2, 5, 40, 500, 9000) for _ in range(20)]
    texts += [" ".join(t.decode("utf-8", "ignore") for t in rng.sample(sorted(ranks), 300)) for _ in range(20)] + ["a" * 5000, "", None, "<unk> <s>", "it's  we'll\r\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS ids")
    for r in byte_bpe.encode_texts(docs, ranks).collect():
        text = texts[r.doc_id] or ""
        ids = known.encode_ordinary(text)
        assert r["ids"] == ",".join(map(str, ids)) and r.n_tokens == len(ids)
        assert r.decoded == text.encode()
    for r in byte_bpe.pack_texts(docs, ranks, 2).collect():
        assert np.frombuffer(r.packed, "<u2").tolist() == known.encode_ordinary(texts[r.doc_id] or "")


def test_every_character_splits_alike(ranks):
    """All assigned characters, and those that are letters or numbers in one version of Unicode only."""
    coder, known = byte_bpe.ByteBpe(ranks), tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    unsure = byte_bpe.stand_ins()
    tried = sorted({c for c in map(chr, range(0x20000)) if unicodedata.category(c) not in ("Cn", "Cs")} | unsure.keys())
    for i in range(0, len(tried), 64):
        text = "".join(f"a{c}a1{c}1 {c} {c}{c}!" for c in tried[i : i + 64])
        assert coder.encode(text) == ",".join(map(str, known.encode_ordinary(text)))


def test_texts_beside_those_with_newer_characters(ranks):
    """What a text with such characters was split into has no effect on later texts."""
    coder, known = byte_bpe.ByteBpe(ranks), tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for c in sorted(byte_bpe.stand_ins())[::500]:
        for text in (c, f"{c}!", f"a{c}", f"a {c}!", f"5{c}5", "plain text!", f"é{c}é 's{c}"):
            assert coder.encode(text) == ",".join(map(str, known.encode_ordinary(text))), text


def test_texts_of_a_slice_are_merged_at_once(ranks, monkeypatch):
    """New words of many texts meet the model in one call, and each text has the ids that it has alone."""
    coder, known = byte_bpe.ByteBpe(ranks), tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [f"qzxv{i} wörtlich{i}\n漢{i}字  " for i in range(50)] + ["", "qzxv1"]
    calls, merged = [], coder._merged
    monkeypatch.setattr(coder, "_merged", lambda parts: calls.append(parts) or merged(parts))
    packed = coder.packed(texts)
    assert len(calls) == 1
    assert coder.written(packed).to_pylist() == [",".join(map(str, known.encode_ordinary(t))) for t in texts]
    assert coder.decoded(packed).to_pylist() == [t.encode() for t in texts]

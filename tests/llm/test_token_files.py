"""Token counts of flat files against the lists they were written from."""

import random

import numpy as np
import pytest

from analogcast.llm import token_files

END = 50256


@pytest.mark.parametrize("block,token_bytes", [(1 << 20, 4), (7, 4), (7, 2)])
def test_counts_of_written_documents(spark, monkeypatch, tmp_path, block, token_bytes):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", block)
    rng = random.Random(block)
    docs = [[rng.choice([0, 10, 80, 13, 50255, 65535]) for _ in range(rng.choice([0, 1, 6, 7, 8, 40]))] for _ in range(60)]
    rows = [(np.array(d, token_files.KINDS[token_bytes]).tobytes(),) for d in docs] + [(None,), (b"",)]
    token_files.write_token_files(spark.createDataFrame(rows, "packed binary").coalesce(1), str(tmp_path / "a"), END, token_bytes)
    got = sorted((r.document, r.first_token, r.n_tokens) for r in token_files.count_document_tokens(spark, str(tmp_path / "a"), END, token_bytes).collect())
    assert [n for _, _, n in got] == [*map(len, docs), 0, 0]
    assert [d for d, _, _ in got] == list(range(62))
    assert [f for _, f, _ in got] == [sum(len(d) + 1 for d in docs[:i]) for i in range(61)] + [sum(map(len, docs)) + 61]


def test_open_end_and_no_documents(spark, tmp_path):
    np.array([5, END, 6, 7], "<u4").tofile(tmp_path / "open")
    np.array([END], "<u4").tofile(tmp_path / "one")
    np.array([], "<u4").tofile(tmp_path / "none")
    got = token_files.count_document_tokens(spark, str(tmp_path), END)
    assert sorted((r.file[-4:], r.document, r.n_tokens) for r in got.collect()) == [("/one", 0, 0), ("open", 0, 1), ("open", 1, 2)]

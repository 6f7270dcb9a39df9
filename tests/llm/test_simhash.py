"""Fingerprints and their groups against brute-force versions over small made-up texts."""

import random

import numpy as np
import pytest
import xxhash

from analogcast.llm import simhash


def fingerprint(text, k=3):
    words = (text or "").encode().translate(bytes([*range(65), *range(97, 123), *range(91, 256)])).split()
    runs = [b" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    h = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components(values, distance):
    label = {i: i for i, _ in values}
    changed = True
    while changed:
        changed = False
        for i, x in values:
            for j, y in values:
                if (x ^ y).bit_count() <= distance and label[i] > label[j]:
                    label[i], changed = label[j], True
    return label


def test_fingerprints(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["One", "two", "trÉs", "4,", " x"]) for _ in range(n)) for n in (1, 2, 3, 4, 50, 9000)] + [None, "", " \n", "a\x0bb\x1cc d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'clash' AS fingerprint")
    got = {r.doc_id: r.fingerprint % 2**64 for r in simhash.with_fingerprint(docs).collect()}
    assert got == {i: fingerprint(t) for i, t in enumerate(texts)}


@pytest.mark.parametrize("block", [4096, 7])
def test_groups(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK_ROWS", block)
    rng = random.Random(2)
    values, i = [], 0
    for _ in range(25):
        x = rng.getrandbits(64)
        for _ in range(rng.choice([1, 2, 12])):
            for b in rng.sample(range(64), rng.choice([0, 1, 2, 3])):
                x ^= 1 << b
            values.append((i := i + rng.choice([1, 3]), x))
    values += [(1000, 0), (1001, 0), (1002, 7), (1003, 2**64 - 1)]
    rng.shuffle(values)
    df = spark.createDataFrame([(i, int(np.uint64(x).view(np.int64))) for i, x in values], "doc_id long, fingerprint long")
    got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(df).collect()}
    assert got == components(values, 3)
    assert simhash.near_duplicate_groups(df.limit(0)).collect() == []


def test_partitions_cover_the_distance():
    sample = np.random.default_rng(1).integers(0, 1 << 63, 500).astype(np.uint64)
    for rows in (1000, 10**6, 10**9, 10**11):
        parts = simhash.choose_partitions(sample, rows, 3)
        assert sum(t + 1 for _, t in parts) == 4
        assert all(a & b == 0 for i, (a, _) in enumerate(parts) for b, _ in parts[:i])

"""Shards are contiguous, balanced and gapless."""

import random

import pytest

from analogcast.llm.sharding import contiguous_shards


@pytest.mark.parametrize("rows,shards", [(2000, 16), (5, 16), (1, 3), (0, 4)])
def test_contiguous_and_balanced(spark, rows, shards):
    rng = random.Random(rows)
    data = [(i, rng.choice([1, 10, 500])) for i in range(rows)]
    rng.shuffle(data)
    df = spark.createDataFrame(data, "id long, size long").selectExpr("*", "'x' AS slot")
    got = sorted(map(tuple, contiguous_shards(df, shards, "size", ["id"]).collect()))
    assert [r[:2] for r in got] == sorted(data)
    assert [r[2] for r in got] == sorted(r[2] for r in got)
    for s in {r[2] for r in got}:
        own = [r for r in got if r[2] == s]
        assert [r[3] for r in own] == list(range(len(own)))
        if rows > 1000:
            assert abs(sum(r[1] for r in own) - sum(r[1] for r in got) / shards) <= 500
    assert all(0 <= r[2] < shards for r in got)


def test_repeated_and_null_ids(spark):
    df = spark.createDataFrame([(None, 5), (None, 5), (3, 5), (3, 5)], "id long, size long")
    assert sorted((r.shard, r.slot) for r in contiguous_shards(df, 2, "size", ["id"]).collect()) == [(0, 0), (0, 1), (1, 0), (1, 1)]

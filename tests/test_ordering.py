"""Ranks inside groups that are split into buckets. Scores are made up for the test."""

import io
from contextlib import redirect_stdout

from pyspark.sql import functions as F

from analogcast.operators.ordering import bucket_of, rank_in_buckets


def test_bucket_is_the_number_of_cuts_below(spark):
    made = [([1.0, 2.0, 5.0], 2.0, 1), ([1.0, 2.0, 5.0], 9.0, 3), ([1.0, 2.0, 5.0], 0.0, 0), ([4.0], 4.5, 1), ([], 1.0, 0), ([float(i) for i in range(63)], 40.5, 41)]
    got = spark.createDataFrame(made, "cuts array<double>, score double, below int").withColumn("got", bucket_of(F.col("score"), F.col("cuts"), 64))
    assert got.filter("got <> below").count() == 0


def test_only_buckets_with_wanted_ranks_are_sorted(spark):
    scores = spark.range(200).selectExpr("id % 2 AS pair_id", "id", "CAST(id * 37 % 101 AS DOUBLE) AS score", "20 AS low", "35 AS high")
    order = (["pair_id"], F.floor(F.col("score") / 10), ["score", "id"], "rank")
    some = rank_in_buckets(scores, *order, between=("low", "high"))
    every = rank_in_buckets(scores, *order).filter("rank >= 20 AND rank < 35")
    assert some.count() == 30 and some.exceptAll(every).count() == 0
    out = io.StringIO()
    with redirect_stdout(out):
        some.explain()
    plan = out.getvalue()
    assert "_off" in plan[plan.index("Window"):] and "_bn" in plan[plan.index("Window"):]

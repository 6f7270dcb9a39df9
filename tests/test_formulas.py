"""Worked examples of the time grid, memory scores, blending and relaxation on small built rows."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from analogcast.config import ForecastParams
from analogcast.functions.timegrid import from_ordinal, parse_mixed_timestamp, to_ordinal, with_grid_keys
from analogcast.operators.features import memory_scores, timed_memory_scores
from analogcast.operators.analogs import analog_futures, relaxation, severity_radius


def test_grid_keys_round_half_up_and_cross_the_year(spark):
    rows = [
        (1, "2011-12-31 23:58"),  # rounds into the next year
        (2, "1/2/2012 8:02:30"),  # exactly half: rounds up to 08:05
        (3, "2012-01-02 08:02:29"),
        (4, "2012-02-29 00:00:00"),
        (5, "not a time"),
        (6, None),
    ]
    df = spark.createDataFrame(rows, "seq long, insert_time string")
    out = with_grid_keys(df.select("seq", parse_mixed_timestamp(F.col("insert_time")).alias("ts")))
    got = {r["seq"]: r for r in out.collect()}
    assert got[1]["snapped"] == datetime(2012, 1, 1, 0, 0)
    assert got[2]["snapped"] == datetime(2012, 1, 2, 8, 5)
    assert got[3]["snapped"] == datetime(2012, 1, 2, 8, 0)
    # 2 January 2012 is a Monday; 29 February 2012 a Wednesday.
    assert (got[2]["dow"], got[2]["slot"]) == (0, 97)
    assert (got[4]["dow"], got[4]["slot"]) == (2, 0)
    assert got[5]["ts"] is None and got[6]["ts"] is None


def test_ordinal_dates_round_trip(spark):
    df = spark.createDataFrame([(datetime(2012, 1, 1, 12, 0),), (datetime(2012, 12, 31, 6, 0),)], "ts timestamp_ntz")
    out = df.select(to_ordinal(F.col("ts")).alias("o")).withColumn("back", from_ordinal(F.col("o"))).collect()
    assert out[0]["o"] == 2012000.5
    assert out[0]["back"] == datetime(2012, 1, 1, 12, 0)
    assert out[1]["o"] == 2012365.25  # leap year: 31 December is day 365, zero-based


def test_memory_example_and_blocks(spark):
    # Memory 3, weights 4, 2, 2; residuals 8, 16, 24, 32 give 0, 4, 10, 144.
    df = spark.createDataFrame([(1, i, float(x)) for i, x in enumerate([8, 16, 24, 32])], "pair_id long, row_no int, x double")
    for block in (3, 4, 100):
        params = ForecastParams(memory_block_rows=block)
        out = memory_scores(df, {"score": "x"}, [4.0, 2.0, 2.0], params).orderBy("row_no").collect()
        assert [r["score"] for r in out] == [0.0, 4.0, 10.0, 144.0], block


def test_memory_counts_null_as_zero(spark):
    df = spark.createDataFrame([(1, 0, 8.0), (1, 1, None), (1, 2, 24.0), (1, 3, 32.0)], "pair_id long, row_no int, x double")
    out = memory_scores(df, {"score": "x"}, [4.0, 2.0, 2.0]).orderBy("row_no").collect()
    assert [r["score"] for r in out] == [0.0, 4.0, 2.0, 112.0]


def test_severity_radius(spark):
    df = spark.createDataFrame([(0.0,), (4.9,), (5.0,), (12.6,)], "w double")
    got = [r[0] for r in df.select(severity_radius(F.col("w"))).collect()]
    assert got == [30, 30, 60, 150]


def test_relaxation_picks_first_level_above_ten(spark):
    rows = []
    # Segment 1: 11 rows at level 0, so level 0. Segment 2: 6 at level 0 and 6 at level 2, so level 2.
    # Segment 3: exactly 10 rows overall, so too few.
    rows += [(0, 1, 0)] * 11
    rows += [(0, 2, 0)] * 6 + [(0, 2, 2)] * 6
    rows += [(0, 3, 1)] * 10 + [(0, 3, None)] * 5
    df = spark.createDataFrame(rows, "scenario_id int, pair_id long, level int")
    got = {r["pair_id"]: (r["level"], r["n"], r["status"]) for r in relaxation(df).collect()}
    assert got[1] == (0, 11, "ok")
    assert got[2] == (2, 12, "ok")
    assert got[3][0] is None and got[3][2] == "insufficient_history"


def test_futures_are_the_next_rows_inside_the_date_range(spark):
    day = datetime(2012, 3, 1)
    rows = [(7, r, day + timedelta(minutes=5 * r), float(10 * r)) for r in range(10)]
    features = spark.createDataFrame(rows, "pair_id long, row_no int, ts timestamp_ntz, residual double")
    # The first range ends with row 8, the second is open; row 9 has no future.
    wanted = [(0, 7, 101, 1, day + timedelta(minutes=40)), (0, 7, 107, 7, day + timedelta(minutes=40)), (1, 7, 107, 7, None), (1, 7, 109, 9, None)]
    analogs = spark.createDataFrame(wanted, "scenario_id int, pair_id long, seq long, row_no int, end_ts timestamp_ntz")
    got = {(r["scenario_id"], r["analog_seq"], r["horizon"], r["future_residual"]) for r in analog_futures(analogs, features, 3).collect()}
    assert got == {(0, 101, 1, 20.0), (0, 101, 2, 30.0), (0, 101, 3, 40.0), (0, 107, 1, 80.0), (1, 107, 1, 80.0), (1, 107, 2, 90.0)}


def test_memory_of_a_split_segment_equals_that_of_one_block(spark):
    rows = [(1, r, None if r == 4 else float(r % 5), f"n{r}") for r in range(23)]
    df = spark.createDataFrame(rows, "pair_id long, row_no int, x double, note string")
    weights = [4.0, 2.0, 1.0]

    def scores(block):
        out = memory_scores(df, {"score": "x"}, weights, ForecastParams(memory_block_rows=block))
        return sorted((r["row_no"], r["note"], r["score"]) for r in out.collect())

    assert scores(3) == scores(7) == scores(1000)
    assert len(scores(3)) == 23


@pytest.mark.parametrize("scores", [memory_scores, timed_memory_scores])
def test_a_segment_is_scored_by_several_tasks(spark, scores):
    """Also when its rows come from a join that left them all in one partition."""
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        rows = spark.range(400).selectExpr("7L AS pair_id", "CAST(id AS INT) AS row_no", "id AS tick", "1D AS x").repartition(4, "pair_id")
        found = scores(rows, {"score": "x"}, [2.0, 1.0], ForecastParams(memory_block_rows=20))
        parts = found.groupBy(F.spark_partition_id().alias("part")).count().collect()
    finally:
        spark.conf.set(setting, before)
    assert len(parts) > 1 and sum(r["count"] for r in parts) == 400

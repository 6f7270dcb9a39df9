"""Memories and futures by time, over series with a gap and a repeated tick."""

from datetime import datetime, timedelta

from analogcast.config import ForecastParams
from analogcast.functions.timegrid import tick_of
from analogcast.operators.analogs import timed_futures
from analogcast.operators.features import timed_memory_scores
from analogcast.plans import jobs
from pyspark.sql import functions as F

DAY = datetime(2012, 3, 1)


def _series(spark, rows):
    made = [(7, i, DAY + timedelta(minutes=5 * step), x) for i, (step, x) in enumerate(rows)]
    return spark.createDataFrame(made, "pair_id long, row_no int, ts timestamp_ntz, residual double").withColumn("tick", tick_of(F.col("ts")))


def test_memory_by_time(spark):
    # Step 1 has two readings of mean 6, steps 3 and 4 none, step 5 an unknown speed.
    rows = _series(spark, [(0, 8.0), (1, 4.0), (1, 8.0), (2, 10.0), (5, None), (6, 1.0), (7, 2.0)])
    expected = [0.0, 8 * 4 / 8, 8 * 4 / 8, (6 * 4 + 8 * 2) / 8, 10 * 2.0, 0.0, 4.0]
    for block in (3, 5, 65536):
        found = timed_memory_scores(rows, {"score": "residual"}, [4.0, 2.0, 2.0], ForecastParams(memory_block_rows=block))
        assert [r.score for r in found.orderBy("row_no").collect()] == expected, block


def test_futures_by_time(spark):
    features = _series(spark, [(0, 8.0), (1, 4.0), (1, 8.0), (2, 10.0), (5, None), (6, 1.0)])
    wanted = [(0, 7, 100, 0, DAY, None), (0, 7, 103, 3, DAY + timedelta(minutes=10), DAY + timedelta(minutes=25))]
    analogs = spark.createDataFrame(wanted, "scenario_id int, pair_id long, seq long, row_no int, ts timestamp_ntz, end_ts timestamp_ntz")
    found = {(r.analog_seq, r.horizon, r.future_residual) for r in timed_futures(analogs, features, 4).collect()}
    assert found == {(100, 1, 6.0), (100, 2, 10.0), (103, 3, None)}


def test_jobs_take_given_conditions_steps_and_measures(spark, small_dir):
    params = ForecastParams(step="time", horizon=12, traffic_measure="residual")
    bands = jobs.live_forecast(spark, small_dir, params=params).filter("status = 'ok'")
    assert {r.n for r in bands.groupBy("pair_id").agg(F.count("*").alias("n")).collect()} == {12}
    segment = bands.first().pair_id
    given = spark.createDataFrame([(segment, 0.0, 1.0)], "pair_id long, traffic_score double, weather_score double")
    found = jobs.weather_band_matches(spark, small_dir, conditions=given)
    low, high = found.agg(F.min("weather_score"), F.max("weather_score")).first()
    assert -1.0 <= low <= high <= 3.0 and [r.pair_id for r in found.select("pair_id").distinct().collect()] == [segment]

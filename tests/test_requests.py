"""Requests answered as of their own moments. Requests, scores and speeds are made up for the test."""

import io
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from analogcast.operators import analogs as A
from analogcast.plans import jobs
from analogcast.sources.tables import read_table

FORECAST = ["pair_id", "status", "horizon", "ts", "y_min", "y10", "y25", "y50", "y75", "y90", "y_max"]


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def asked(spark, small_dir, tmp_path_factory):
    """Four busy roads, all feed payloads in one table, and requests of every kind."""
    folder = str(tmp_path_factory.mktemp("asked"))
    for name in ("segments", "stations", "weather_files", "station_pages", "decay_weights"):
        table = read_table(spark, small_dir, name)
        (table.filter("pair_id < 5004") if name == "segments" else table).write.parquet(f"{folder}/{name}.parquet")
    read_table(spark, small_dir, "readings").filter("pair_id < 5004").coalesce(1).write.parquet(f"{folder}/readings.parquet")
    snapshots, archive = (read_table(spark, small_dir, f"feed_{n}") for n in ("snapshots", "archive"))
    snapshots.unionByName(archive).write.parquet(f"{folder}/feed_snapshots.parquet")
    archive.limit(0).write.parquet(f"{folder}/feed_archive.parquet")
    at = datetime(2012, 3, 10, 20, 50)
    made = [
        (1, at, "today", None, True, True, True, None, None),
        (2, at - timedelta(days=1), "weekday", None, True, False, True, "2012010", None),
        (3, at, "today", None, True, True, True, None, None),  # the same question again
        (4, at, "friday", "17:30", True, True, True, None, None),
        (5, at, "today", None, True, True, False, "2012010", "2012011"),
        (6, at, "someday", None, True, True, True, None, None),
        (7, at, "today", None, True, True, False, "2013000", None),
    ]
    schema = "request_id long, submitted_at timestamp_ntz, day string, clock string, use_weather boolean, use_traffic boolean, predict boolean, start_date string, end_date string"
    spark.createDataFrame(made, schema).write.parquet(f"{folder}/forecast_requests.parquet")
    return folder, at


def test_answers_equal_live_forecasts_at_their_own_moment(spark, asked):
    folder, at = asked
    told = jobs.request_forecasts(spark, folder).cache()
    answer = lambda i: rows(told.filter(F.col("request_id") == i).select(*FORECAST))
    end = datetime(2012, 3, 9)  # the day of the earliest request begins there
    assert answer(1) == answer(3) == rows(jobs.live_forecast(spark, folder, as_of=at, archive_end=end))
    assert answer(2) == rows(jobs.live_forecast(spark, folder, as_of=at - timedelta(days=1), archive_end=end, day="weekday", start=datetime(2012, 1, 11), use_traffic=False))
    assert {r.status for r in told.filter("request_id = 1").collect()} >= {"ok"}
    assert {(r.pair_id, r.mode) for r in told.filter("request_id = 4").collect()} == {(p, "typical") for p in range(5000, 5004)}
    reported = told.filter("request_id = 5").select("insert_time").distinct().collect()
    assert reported and all("2012-01-11T00:00:00" <= r.insert_time <= "2012-01-12T00:00:00" for r in reported)
    assert [r.status for r in told.filter("request_id IN (6, 7)").orderBy("request_id").collect()] == ["invalid_request", "no_readings"]


@pytest.mark.parametrize("band,count,score,first,last", [(0.125, 1024, 511.0, 384, 638), (0.1, 200, 40.0, 1, 79)])
def test_traffic_band_edges(spark, band, count, score, first, last):
    """With 200 rows, 41 of them at or below the score, a tenth each way keeps under 150, so a fifth counts: 41 - 40 to 41 + 40 - 1."""
    history = spark.range(count).selectExpr("0 AS scenario_id", "1L AS pair_id", "CAST(id AS INT) AS row_no", "CAST(id AS DOUBLE) AS traffic_score")
    conditions = spark.createDataFrame([(0, 1, score, band)], "scenario_id int, pair_id long, traffic_score double, traffic_band double")
    kept = [r["rank"] for r in A.traffic_band(history, conditions).collect()]
    assert (min(kept), max(kept), len(kept)) == (first, last, last - first + 1)

"""Odd values of the sources and formulas, with results worked out by hand. Pages and payloads are made up."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from analogcast.config import FORECAST_STATS, PROFILE_STATS, RESIDUAL_STATS
from analogcast.functions.timegrid import parse_mixed_timestamp
from analogcast.operators import conditions as C
from analogcast.operators import forecast as FC
from analogcast.plans import jobs
from analogcast.plans.pipeline import Pipeline
from analogcast.sinks.tables import merge_stored_profiles, read_stored_profiles
from analogcast.sources import feeds, station_pages


def test_seconds_end_at_59(spark):
    texts = ["2012-03-01 06:03:59", "2012-03-01 06:03:60", "3/1/2012 6:03", "3/1/2012 6:03:61"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_mixed_timestamp(F.col("t"))).collect()]
    assert got == [datetime(2012, 3, 1, 6, 3, 59), None, datetime(2012, 3, 1, 6, 3), None]


def test_a_boolean_is_no_speed(spark):
    body = '{"lastUpdated": "Sun Mar 11 2012 23:01:03 GMT-0500", "pairData": {"1": {"speed": true, "stale": false}, "2": {"speed": "57"}, "3": {"speed": 58.5}, "4": {"speed": "fast"}}}'
    snaps = spark.createDataFrame([(1, "current", datetime(2012, 3, 11, 23, 2), body)], "snapshot_id long, feed string, landed_at timestamp_ntz, body string")
    assert {r.pair_id: r.speed for r in feeds.current_feed_rows(snaps).rows.collect()} == {1: None, 2: 57.0, 3: 58.5, 4: None}


def test_page_text_may_hold_line_breaks(spark):
    cells = ["x"] * 8 + ["10", "12:54", "", "", "Light\nRain", *[""] * 13] + ["x"] * 18
    table = "".join(f"<td\n class='a'>{c}</td>" for c in cells)
    rows = [(1, "A", datetime(2012, 3, 10, 13), "table", table), (2, "A", datetime(2012, 3, 10, 13), "rss", "<title>Site</title><title>\nHaze and 48 F\n</title>")]
    pages = spark.createDataFrame(rows, "page_id long, station_code string, fetched_at timestamp_ntz, format string, body string")
    report = station_pages.page_reports(pages, datetime(2012, 3, 10, 13)).first()
    assert (report.report_ts, report.condition) == (datetime(2012, 3, 10, 12, 54), "Light\nRain")
    assert station_pages.station_headlines(pages).first().headline.strip() == "Haze and 48 F"


def test_no_residual_gives_no_speed(spark):
    quantiles = spark.createDataFrame([(0, 1, 1, *[None] * 7), (0, 1, 2, *[-2.0] * 7)], f"scenario_id int, pair_id long, horizon int, {', '.join(c + ' double' for c in RESIDUAL_STATS)}")
    base = spark.createDataFrame([(0, 1, h, *[50.0] * 7) for h in (1, 2)], f"scenario_id int, pair_id long, horizon int, {', '.join(c + ' double' for c in PROFILE_STATS)}")
    ceilings = spark.createDataFrame([(1, 30.0)], "pair_id long, max_speed double")
    current = spark.createDataFrame([(0, 1, 50.0)], "scenario_id int, pair_id long, current_speed double")
    got = {r.horizon: [r[c] for c in FORECAST_STATS] for r in FC.blend_forecast(quantiles, base, ceilings, current).collect()}
    assert got[1] == [None] * 7
    assert None not in got[2]


def test_newest_report_of_an_age_counts(spark):
    at = datetime(2012, 3, 10, 12)
    rows = [("A", 1, at, 0, 2, "snow"), ("A", 1, at, 1, 2, "clear"), ("A", 1, at, 2, 6, "rain")]
    reports = spark.createDataFrame(rows, "station_code string, page_id long, fetched_at timestamp_ntz, report_no int, age long, weather string")
    got = {r.step: r.weather for r in C.recent_weather_sequence(reports, at, 8).collect()}
    # Step 4 is as near to the reports of age 2 as to that of age 6.
    assert got == {0: "snow", 1: "snow", 2: "snow", 3: "snow", 4: "snow", 5: "rain", 6: "rain", 7: "rain"}


def test_a_moment_finds_a_snapshot_of_any_age(spark):
    moments = spark.createDataFrame([(datetime(2012, 3, 10, 12),), (datetime(2012, 3, 5, 0, 30),), (datetime(2012, 3, 1),)], "as_of timestamp_ntz")
    snaps = spark.createDataFrame([(7, datetime(2012, 3, 5, 1)), (8, datetime(2012, 3, 5, 0, 10)), (9, datetime(2012, 3, 10, 13))], "snapshot_id long, as_of timestamp_ntz")
    got = {r.as_of.day: (r.current_id, r.recent_id) for r in C.moments_table(moments, snaps, snaps.withColumnRenamed("as_of", "start")).collect()}
    assert got == {10: (7, 7), 5: (8, 8), 1: (None, None)}


def test_profile_store_keeps_stored_rows(spark, small_dir, tmp_path):
    path = str(tmp_path / "store")
    profile = Pipeline(spark, small_dir).profile()
    ids = [r.pair_id for r in profile.select("pair_id").distinct().orderBy("pair_id").limit(2).collect()]
    assert read_stored_profiles(spark, path) is None
    merge_stored_profiles(profile.where(F.col("pair_id") == ids[0]), path)
    merge_stored_profiles(profile.where(F.col("pair_id").isin(ids)), path)
    assert read_stored_profiles(spark, path).count() == profile.where(F.col("pair_id").isin(ids)).count()
    (tmp_path / "broken").mkdir()
    with pytest.raises(Exception):
        read_stored_profiles(spark, str(tmp_path / "broken"))


def test_live_requests_with_open_dates_are_forecast(spark, small_dir):
    got = jobs.request_forecasts(spark, small_dir).groupBy("request_id", "mode").agg(F.max(F.when(F.col("status") == "ok", 1).otherwise(0)).alias("ok")).collect()
    live = [r.ok for r in got if r.mode == "live"]
    assert len(live) > 3 and sum(live) >= len(live) - 1


def test_later_readings_change_no_analogs(spark, small_dir):
    pl = Pipeline(spark, small_dir, reuse=True)
    as_of = pl.resolve_as_of(None).replace(hour=12)
    st = pl.live_forecast_stages(as_of)
    assert st["analogs"].where(F.col("ts") > F.lit(as_of).cast("timestamp_ntz")).count() == 0
    assert st["features"].agg(F.max("ts")).first()[0] <= as_of

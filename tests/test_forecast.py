"""Properties of the live forecast and the typical-day outlook on the smallest tables."""

from pyspark.sql import functions as F

from analogcast.config import FORECAST_STATS
from analogcast.plans import jobs


def test_live_forecast_properties(spark, small_dir):
    fc = jobs.live_forecast(spark, small_dir).cache()
    catalog = spark.read.parquet(f"{small_dir}/segments.parquet").select("pair_id").distinct()
    statuses = fc.select("pair_id", "status").distinct()
    # Every catalog segment has exactly one status.
    assert statuses.count() == catalog.count()
    assert statuses.select("pair_id").distinct().count() == catalog.count()
    assert {r[0] for r in statuses.select("status").distinct().collect()} <= {"ok", "insufficient_history", "no_live_data"}
    ok = fc.filter(F.col("status") == "ok")
    per = ok.groupBy("pair_id").agg(F.count("*").alias("n"), F.min("horizon").alias("lo"), F.max("horizon").alias("hi")).collect()
    assert per, "no segment was forecast"
    assert all((r["n"], r["lo"], r["hi"]) == (288, 1, 288) for r in per)
    assert ok.filter(F.col("y50").isNull()).count() == 0


def test_typical_outlook_gives_bands(spark, data_root):
    # At the smallest size one slot holds too few readings; the next size has enough on its busiest segments.
    out = jobs.typical_day_outlook(spark, f"{data_root}/sf0.01", day="Friday ", clock="17:30").cache()
    statuses = {r[0] for r in out.select("status").distinct().collect()}
    assert statuses <= {"ok", "insufficient_history"}
    ok = out.filter(F.col("status") == "ok")
    assert ok.count() > 0 and ok.count() % 288 == 0
    row = ok.orderBy("pair_id", "horizon").first()
    assert row["horizon"] == 1 and all(row[c] is not None for c in FORECAST_STATS)


def test_request_forecasts_answer_every_request(spark, small_dir):
    out = jobs.request_forecasts(spark, small_dir).cache()
    resolved = jobs.scenario_resolution(spark, small_dir)
    # Every forecast or invalid request is answered; a report may find no readings in its range.
    asked = {r[0] for r in resolved.filter(F.col("mode") != "report").select("request_id").collect()}
    answered = {r[0] for r in out.select("request_id").distinct().collect()}
    assert asked <= answered
    modes = {r[0] for r in out.select("mode").distinct().collect()}
    assert modes <= {"live", "typical", "report", "invalid"}
    reports = out.filter(F.col("mode") == "report")
    assert reports.filter(F.col("speed") > 85).count() == 0
    steps = out.filter(F.col("mode").isin("live", "typical") & (F.col("status") == "ok"))
    per = steps.groupBy("request_id", "pair_id").count().filter(F.col("count") != 288)
    assert per.count() == 0


def test_approx_profile_within_rank_error(spark, small_dir):
    approx = jobs.approx_weekly_profile(spark, small_dir, accuracy=1000)
    clean = jobs.clean_readings(spark, small_dir).filter(F.col("speed").isNotNull())
    keys = ["pair_id", "dow", "slot"]
    # Rank of every approximate median among its cell's speeds: at most n / accuracy (plus one) from the exact rank.
    ranked = clean.join(approx.select(*keys, "n", "p50"), keys).groupBy(*keys, "n", "p50").agg(
        F.sum(F.when(F.col("speed") < F.col("p50"), 1).otherwise(0)).alias("below"),
        F.sum(F.when(F.col("speed") <= F.col("p50"), 1).otherwise(0)).alias("upto"),
    )
    target = F.ceil(F.col("n") * 0.5)
    err = F.greatest(F.col("below") + 1 - target, target - F.col("upto"), F.lit(0))
    bad = ranked.filter(err > F.floor(F.col("n") / 1000) + 1)
    assert bad.count() == 0
    assert approx.filter(~((F.col("p_min") <= F.col("p10")) & (F.col("p10") <= F.col("p50")) & (F.col("p50") <= F.col("p90")) & (F.col("p90") <= F.col("p_max")))).count() == 0

"""Spells of bad weather, and what they did to speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from analogcast.functions.timegrid import hour_key_of_tick, hour_key_to_timestamp


def storm_hours(hourly: DataFrame) -> DataFrame:
    """``station_code, hour_ts, first_hour, last_hour, weather`` of each hour in a run of hours that aren't clear.

    ``weather`` is the run's worst: snow, then rain, then fog. An hour without a report is clear.
    """
    station = Window.partitionBy("station_code").orderBy("hour_ts")
    bad = hourly.filter(F.col("weather") != "clear")
    # In a run, the hour and its number among the bad hours grow together.
    run = F.timestamp_add("HOUR", -F.row_number().over(station), F.col("hour_ts"))
    storm = Window.partitionBy("station_code", "_run")
    worst = lambda kind: F.max(F.col("weather") == kind).over(storm)
    return bad.withColumn("_run", run).select(
        "station_code",
        "hour_ts",
        F.min("hour_ts").over(storm).alias("first_hour"),
        F.max("hour_ts").over(storm).alias("last_hour"),
        F.when(worst("snow"), F.lit("snow")).when(worst("rain"), F.lit("rain")).otherwise(F.lit("fog")).alias("weather"),
    )


def storm_effects(residuals: DataFrame, nearest: DataFrame, hourly: DataFrame) -> DataFrame:
    """For each storm and segment it struck, the mean departure from usual speeds and when the segment was back to usual.

    ``residuals`` has ``pair_id, tick, snapped, residual``; ``nearest`` each segment's ``station_code``. A segment is back
    with its first reading of a later hour that is at or above usual, null if there is none. Readings are summed up by
    hour first, so a busy segment is small when it is put in order.
    """
    hour = hour_key_to_timestamp(hour_key_of_tick(F.col("tick"))).alias("hour_ts")
    hours = residuals.filter(F.col("residual").isNotNull()).groupBy("pair_id", hour).agg(
        F.count("*").alias("n"), F.sum("residual").alias("total"), F.min(F.when(F.col("residual") >= 0, F.col("snapped"))).alias("good_at")
    )
    struck = hours.join(nearest.select("pair_id", "station_code"), "pair_id").join(storm_hours(hourly), ["station_code", "hour_ts"])
    storms = struck.groupBy("pair_id", "first_hour", "last_hour", "weather").agg(F.sum("n").alias("n"), F.round(F.sum("total") / F.sum("n"), 6).alias("mean_residual"))
    # A storm stands at its last hour among the segment's hours and looks at those after it.
    known = hours.select("pair_id", F.col("hour_ts").alias("_hour"), "good_at")
    both = storms.withColumn("_hour", F.col("last_hour")).unionByName(known, allowMissingColumns=True)
    later = Window.partitionBy("pair_id").orderBy(F.unix_micros(F.col("_hour").cast("timestamp"))).rangeBetween(1, Window.unboundedFollowing)
    found = both.withColumn("back_at", F.min("good_at").over(later)).filter(F.col("first_hour").isNotNull())
    return found.select("pair_id", "first_hour", "last_hour", "weather", F.col("n").cast("long").alias("n"), "mean_residual", "back_at")

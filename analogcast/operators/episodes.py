"""Slowdown episodes: spells in which a segment ran well below its usual speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from analogcast.functions.timegrid import tick_to_timestamp


def tick_departures(residuals: DataFrame) -> DataFrame:
    """Mean residual of each segment and tick, rounded to hundredths; ticks without one are left out.

    Residuals are added as whole hundredths, so the mean does not depend on the order of the readings.
    """
    known = residuals.filter(F.col("residual").isNotNull())
    mean = F.sum(F.round(F.col("residual") * 100).cast("long")) / F.count("residual")
    return known.groupBy("pair_id", "tick").agg((F.round(mean) / 100).alias("departure"))


def slowdown_episodes(departures: DataFrame, drop: float, gap_minutes: int) -> DataFrame:
    """Longest runs of slow ticks: ``pair_id, tick`` (the first), ``start_ts, end_ts, ticks, worst``.

    A tick is slow at a departure of ``-drop`` or lower. Any other tick ends an
    episode, and so does a gap of more than ``gap_minutes``. A segment has at most
    one row per tick here, so its window grows with time and not with its readings.
    """
    by_time = Window.partitionBy("pair_id").orderBy("tick")
    slow = F.col("departure") <= -F.lit(float(drop))
    goes_on = F.lag(slow).over(by_time) & ((F.col("tick") - F.lag("tick").over(by_time)) * 5 <= gap_minutes)
    marked = departures.select("*", slow.alias("_slow"), F.coalesce(goes_on, F.lit(False)).alias("_goes_on"))
    numbered = marked.withColumn("_episode", F.sum(F.when(F.col("_goes_on"), 0).otherwise(1)).over(by_time))
    found = numbered.filter("_slow").groupBy("pair_id", "_episode").agg(
        F.min("tick").alias("tick"), F.max("tick").alias("_last"), F.count(F.lit(1)).alias("ticks"), F.min("departure").alias("worst")
    )
    return found.select("pair_id", "tick", tick_to_timestamp(F.col("tick")).alias("start_ts"), tick_to_timestamp(F.col("_last")).alias("end_ts"), "ticks", "worst")

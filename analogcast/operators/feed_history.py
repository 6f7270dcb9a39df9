"""Speeds of landed recent feeds as readings that the archive lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from analogcast.functions.timegrid import tick_of, tick_to_timestamp
from analogcast.sources.feeds import recent_time

SPEED_COLUMNS = ("pair_id", "tick", "snapped", "speed", "snapshot_id")


def feed_speeds(recent_keys: DataFrame, segments: DataFrame) -> DataFrame:
    """One speed per catalog segment and five-minute tick of the recent payloads.

    ``recent_keys`` comes from :func:`analogcast.sources.feeds.recent_keys`. Of
    several payloads with a speed for a tick the latest start wins, then the
    latest landing, then the highest id.
    """
    newest = tick_of(recent_time(F.col("start")))
    values = recent_keys.filter(F.col("start").isNotNull()).select(
        "pair_id", "snapshot_id", "start", "landed_at", newest.alias("_newest"), F.size("values").alias("_n"), F.posexplode("values").alias("pos", "speed")
    )
    known = values.filter(F.col("speed").isNotNull()).join(segments.select("pair_id").distinct(), "pair_id", "left_semi")
    tick = (F.col("_newest") - (F.col("_n") - 1 - F.col("pos"))).cast("long")
    best = F.max(F.struct("start", "landed_at", "snapshot_id", "speed")).alias("_best")
    return known.groupBy("pair_id", tick.alias("tick")).agg(best).select(
        "pair_id", "tick", tick_to_timestamp(F.col("tick")).alias("snapped"), F.col("_best.speed").alias("speed"), F.col("_best.snapshot_id").alias("snapshot_id")
    )


def missing_speeds(speeds: DataFrame, known: DataFrame) -> DataFrame:
    """The rows of ``speeds`` whose segment and tick have no speed in ``known`` yet."""
    have = known.filter(F.col("speed").isNotNull()).select("pair_id", "tick").distinct()
    return speeds.join(have, ["pair_id", "tick"], "left_anti").select(*SPEED_COLUMNS)

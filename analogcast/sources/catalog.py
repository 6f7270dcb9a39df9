"""Segment catalog geometry and the weather station lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def segment_centroids(segments: DataFrame) -> DataFrame:
    """Plain mean of each polyline's points; segments without points give no row.

    The mean is an array expression on each row, so no explode or shuffle is needed.
    """
    points = F.filter(
        F.col("path"),
        lambda p: p.isNotNull() & (F.size(p) >= 2) & p[0].isNotNull() & p[1].isNotNull(),
    )
    with_pts = segments.select("pair_id", points.alias("_pts")).filter(
        F.col("_pts").isNotNull() & (F.size("_pts") > 0)
    )
    n = F.size("_pts")
    lat = F.aggregate("_pts", F.lit(0.0), lambda acc, p: acc + p[0]) / n
    lon = F.aggregate("_pts", F.lit(0.0), lambda acc, p: acc + p[1]) / n
    return with_pts.select("pair_id", lat.alias("lat"), lon.alias("lon"), n.cast("int").alias("points"))


def _valid_position():
    return F.col("lat").between(-90.0, 90.0) & F.col("lon").between(-180.0, 180.0)


def station_rows(stations: DataFrame) -> DataFrame:
    """The two station lists with copies removed and names trimmed."""
    return (
        stations.dropDuplicates(["list", "list_order"])
        .withColumn("name", F.trim(F.col("name")))
        .withColumn("code", F.trim(F.col("code")))
    )


def live_station_candidates(stations: DataFrame) -> DataFrame:
    """Live-list stations with a code and a possible position."""
    return (
        station_rows(stations)
        .filter((F.col("list") == "live") & F.col("code").isNotNull() & _valid_position())
        .select(F.col("code").alias("station_code"), "lat", "lon", "list_order")
    )


def station_directory(stations: DataFrame) -> DataFrame:
    """One row per station code: the live row if there is one, else the first archive row."""
    rows = station_rows(stations).filter(F.col("code").isNotNull())
    rank = F.struct(F.when(F.col("list") == "live", 0).otherwise(1).alias("k"), F.col("list_order").alias("o"))
    rows = rows.withColumn("_rank", rank).withColumn("_valid", _valid_position())
    picked = rows.groupBy("code").agg(
        F.min_by(F.struct("name", "lat", "lon", "_valid"), F.col("_rank")).alias("r"),
        F.min(F.when(F.col("list") == "live", F.col("list_order"))).alias("live_order"),
    )
    return picked.select(
        "code",
        F.col("r.name").alias("name"),
        F.when(F.col("r._valid"), F.col("r.lat")).alias("lat"),
        F.when(F.col("r._valid"), F.col("r.lon")).alias("lon"),
        F.col("live_order").isNotNull().alias("live"),
        F.col("live_order").cast("int").alias("live_order"),
    )


def default_station_code(stations: DataFrame) -> DataFrame:
    """One-row frame naming the fallback station: the first archive-list station with a code."""
    rows = station_rows(stations).filter((F.col("list") == "archive") & F.col("code").isNotNull())
    return rows.agg(F.min_by("code", "list_order").alias("default_code"))

"""Assigning weather stations to road segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from analogcast.sources.catalog import live_station_candidates, segment_centroids


# Grids of square cells: sides of 1/32 degree in the first, four times as long in each further one. The last has one cell.
GRIDS = 8


def _in_cells(rows: DataFrame, around: bool) -> DataFrame:
    """``rows`` with the cell ``_y, _x`` of their position in the grid ``_grid``; with ``around`` also in each cell next to it."""
    whole = F.col("_grid") == GRIDS - 1
    side = F.pow(F.lit(4.0), F.col("_grid")) / 32
    steps = F.when(whole | F.lit(not around), F.array(F.lit(0))).otherwise(F.array(*map(F.lit, (-1, 0, 1))))
    rows = rows.withColumn("_north", F.explode(steps)).withColumn("_east", F.explode(steps))
    cell = {to: F.when(whole, 0).otherwise(F.floor(F.col(at) / side) + F.col(step)) for to, at, step in (("_y", "lat", "_north"), ("_x", "lon", "_east"))}
    return rows.withColumns(cell).drop("_north", "_east")


def nearest_station(centroids: DataFrame, stations: DataFrame) -> DataFrame:
    """For each centroid, the live station of least squared degree distance; ties to the lower list_order.

    Stations stand in grids of ever wider cells. The finest grid with a station in or next to a centroid's cell bounds
    the distance to less than three cells; the cells of the next grid around the centroid then hold every station as
    near. So a centroid meets the stations of its surroundings only, however many there are elsewhere.
    """
    cell, every_grid = ["_grid", "_y", "_x"], F.explode(F.sequence(F.lit(0), F.lit(GRIDS - 1))).alias("_grid")
    placed = _in_cells(live_station_candidates(stations).select("*", every_grid), around=False)
    placed = placed.withColumnsRenamed({"lat": "_lat", "lon": "_lon"})
    positions = centroids.select("lat", "lon").distinct()
    near = _in_cells(positions.select("*", every_grid), around=True).join(placed.select(cell).distinct(), cell)
    finest = near.groupBy("lat", "lon").agg(F.min("_grid").alias("_grid"))
    wider = finest.withColumn("_grid", F.least(F.col("_grid") + 1, F.lit(GRIDS - 1)))
    met = _in_cells(wider, around=True).join(placed, cell)
    distance = ((F.col("lat") - F.col("_lat")) ** 2 + (F.col("lon") - F.col("_lon")) ** 2).alias("dist2")
    best = met.groupBy("lat", "lon").agg(F.min(F.struct(distance, "list_order", "station_code")).alias("_best"))
    return centroids.select("pair_id", "lat", "lon").join(best, ["lat", "lon"]).select("pair_id", "_best.station_code", "_best.dist2")


def station_assignment(segments: DataFrame, stations: DataFrame, default_code, only=None) -> DataFrame:
    """Every catalog segment's nearest station, or ``default_code`` when its position is unknown.

    With ``only`` every segment has that station.
    """
    cents = segment_centroids(segments)
    near = nearest_station(cents, stations)
    return (
        segments.select("pair_id")
        .distinct()
        .join(cents.select("pair_id", F.col("lat").alias("centroid_lat"), F.col("lon").alias("centroid_lon")), "pair_id", "left")
        .join(near.select("pair_id", "station_code"), "pair_id", "left")
        .select(
            "pair_id",
            "centroid_lat",
            "centroid_lon",
            F.when(F.lit(only is not None), F.lit(only))
            .when(F.col("centroid_lat").isNull(), F.lit(default_code))
            .otherwise(F.coalesce(F.col("station_code"), F.lit(default_code)))
            .alias("station_code"),
        )
    )

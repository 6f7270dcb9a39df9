"""Access to the landed Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the forecaster reads, one Parquet file or folder each.
TABLES = (
    "readings",
    "segments",
    "stations",
    "weather_files",
    "feed_snapshots",
    "feed_archive",
    "station_pages",
    "road_volumes",
    "decay_weights",
    "forecast_requests",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

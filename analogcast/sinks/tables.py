"""Stored tables: the weekly profile store and the feature table."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from analogcast.operators.feed_history import missing_speeds
from analogcast.operators.profile import PROFILE_COLUMNS, merge_profiles
from analogcast.session import child_names, path_exists

# Spark passes over folders with such a name when it reads the folder above.
VERSIONS = "_versions"


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version of the table stored at ``path``, if there is one."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{VERSIONS}/version=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return max((f.getPath().getParent().toString() for f in found or []), default=None)


def store_version(table: DataFrame, path: str, form: str = "parquet") -> DataFrame:
    """Store a whole table as a new version beside the earlier ones and read it back.

    A version counts once Spark has marked it complete, so readers see the old table or the new one and never a part.
    """
    folder = f"{path.rstrip('/')}/{VERSIONS}/version={datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    table.write.format(form).save(folder)
    return table.sparkSession.read.schema(table.schema).format(form).load(folder)


def read_stored_profiles(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored profile table at ``path``, or ``None`` when nothing is stored there yet.

    A plain Parquet table counts as long as it has no complete version beside it.
    """
    folder = newest_version(spark, path)
    if folder is None:
        if not path_exists(spark, path) or child_names(spark, path) == [VERSIONS]:
            return None
        folder = path
    # Where the segment is a partition, it comes back from the folder names; give it its own type again.
    return spark.read.parquet(folder).withColumn("pair_id", F.col("pair_id").cast("long")).select(*PROFILE_COLUMNS)


def merge_stored_profiles(built: DataFrame, path: str) -> DataFrame:
    """Add the built rows of segments that the store does not hold, and return the stored table.

    Stored rows stay unchanged. Without new segments no new version is written.
    """
    stored = read_stored_profiles(built.sparkSession, path)
    if stored is None:
        return store_version(built.select(*PROFILE_COLUMNS), path)
    if built.join(stored, "pair_id", "left_anti").isEmpty():
        return stored
    return store_version(merge_profiles(stored, built), path)


def append_feed_speeds(speeds: DataFrame, path: str) -> DataFrame:
    """Append the speeds whose segment and tick the stored table lacks and return the whole table."""
    spark = speeds.sparkSession
    if path_exists(spark, path):
        speeds = missing_speeds(speeds, spark.read.parquet(path))
    speeds.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def write_features(features: DataFrame, path: str) -> None:
    """Write the feature table clustered by segment and time, for later searches and exports."""
    (
        features.repartitionByRange("pair_id", "tick")
        .sortWithinPartitions("pair_id", "tick", "seq")
        .write.parquet(path)
    )


def export_features_csv(features: DataFrame, path: str) -> None:
    """Export the feature table as CSV with one folder per segment."""
    features.select(*[F.col(c).cast("string") if c in ("ts",) else F.col(c) for c in features.columns]).write.partitionBy("pair_id").option("header", True).csv(path)


def write_clean_readings(clean: DataFrame, path: str) -> None:
    """Write clean readings partitioned by day, so later date bounds prune whole folders at the scan.

    Rows are range-partitioned by day, segment and tick, so a busy day is split
    over many tasks instead of landing in one.
    """
    (
        clean.withColumn("day", F.to_date(F.col("snapped")))
        .repartitionByRange("day", "pair_id", "tick")
        .sortWithinPartitions("day", "pair_id", "tick", "seq")
        .write.partitionBy("day")
        .parquet(path)
    )

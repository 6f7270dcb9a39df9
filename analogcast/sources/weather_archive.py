"""Monthly weather archive files: merging, parsing and hourly classes.

Each landed file is one row holding its whole text. Lines are exploded with
their positions, the header is found per file by name, and the data cells
are picked by the header's column positions, whatever their order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from analogcast.functions.timegrid import hour_key_of_timestamp, hour_key_to_timestamp
from analogcast.functions.weather_codes import classify_weather_codes

ARCHIVE_COLUMNS = ("file_name", "line_no", "station_code", "report_date", "report_time", "ts", "weather_type")


@dataclass(frozen=True)
class MergedArchive:
    """Parsed reports of all files, and per file the data lines skipped as short."""

    reports: DataFrame
    skipped: DataFrame


def merge_station_archive(files: DataFrame) -> MergedArchive:
    """Union all monthly files into one report table, keeping duplicate files' lines."""
    lines = files.select(
        "file_name",
        "station_code",
        F.posexplode(F.split(F.col("body"), r"\r?\n")).alias("pos", "line"),
    ).withColumn("line_no", (F.col("pos") + 1).cast("int"))

    header = (
        lines.filter(F.col("line").contains("SkyCondition"))
        .groupBy("file_name")
        .agg(F.min_by("line", "line_no").alias("header"), F.min("line_no").alias("header_no"))
        .withColumn("_cols", F.transform(F.split("header", ","), lambda c: F.trim(c)))
        .select(
            "file_name",
            "header_no",
            F.size("_cols").alias("n_cols"),
            F.array_position("_cols", "Date").cast("int").alias("i_date"),
            F.array_position("_cols", "Time").cast("int").alias("i_time"),
            F.array_position("_cols", "WeatherType").cast("int").alias("i_type"),
        )
    )

    data = (
        lines.join(header, "file_name")
        .filter((F.col("line_no") > F.col("header_no")) & (F.trim(F.col("line")) != ""))
        .withColumn("cells", F.split(F.col("line"), ","))
    )
    full = data.filter(F.size("cells") == F.col("n_cols"))
    skipped = (
        data.filter(F.size("cells") != F.col("n_cols"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("skipped_lines"))
    )

    def cell(idx: str):
        return F.when(F.col(idx) > 0, F.try_element_at(F.col("cells"), F.col(idx)))

    date_i = F.trim(cell("i_date")).try_cast("int")
    time_i = F.trim(cell("i_time")).try_cast("int")
    hh = F.floor(time_i / 100).cast("int")
    mm = (time_i % 100).cast("int")
    ts = F.when(
        (time_i >= 0) & (hh < 24) & (mm < 60),
        F.try_make_timestamp_ntz(
            F.floor(date_i / 10000).cast("int"),
            (F.floor(date_i / 100) % 100).cast("int"),
            (date_i % 100).cast("int"),
            hh,
            mm,
            F.lit(0),
        ),
    )
    reports = full.select(
        "file_name",
        "line_no",
        "station_code",
        date_i.alias("report_date"),
        time_i.alias("report_time"),
        ts.alias("ts"),
        cell("i_type").alias("weather_type"),
    )
    return MergedArchive(reports=reports, skipped=skipped)


def weather_reports(archive: DataFrame) -> DataFrame:
    """Reports with a valid time, their nearest hour and weather class."""
    return archive.filter(F.col("ts").isNotNull()).select(
        "file_name",
        "line_no",
        "station_code",
        "ts",
        hour_key_to_timestamp(hour_key_of_timestamp(F.col("ts"))).alias("hour_ts"),
        "weather_type",
        classify_weather_codes(F.col("weather_type")).alias("weather"),
    )


def hourly_weather(reports: DataFrame) -> DataFrame:
    """One class per station and hour: the earliest report rounding to it.

    ``min_by`` combines map-side, so a station with many specials stays cheap.
    """
    return reports.groupBy("station_code", "hour_ts").agg(
        F.min_by("weather", F.struct("ts", "file_name", "line_no")).alias("weather")
    )

"""Landed station web pages: table reports and feed headlines.

Cells are pulled with regular expressions on the JVM; no HTML library runs
per row. A table page holds 8 leading cells, then 18 cells per report newest
first (day of month, clock, ..., condition text at offset 4), then trailing cells.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from analogcast.functions.timegrid import wall_seconds
from analogcast.functions.weather_codes import classify_weather_text

LEADING_CELLS = 8
CELLS_PER_REPORT = 18
DAY_OFFSET, CLOCK_OFFSET, CONDITION_OFFSET = 0, 1, 4


def _cells(body) -> F.Column:
    return F.regexp_extract_all(body, F.lit(r"(?s)<td[^>]*>(.*?)</td>"), 1)


def has_report(page_format, body) -> F.Column:
    """Whether a page is a table page with a report: cells for one beside the leading and trailing ones."""
    return (page_format == "table") & (F.size(_cells(body)) >= 2 * CELLS_PER_REPORT)


def _as_of_lit(as_of) -> F.Column:
    if isinstance(as_of, F.Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, datetime) else datetime.fromisoformat(str(as_of))).cast("timestamp_ntz")


def page_reports(pages: DataFrame, as_of) -> DataFrame:
    """Reports of table pages with their time in ``as_of``'s month and age in five-minute steps."""
    now = _as_of_lit(as_of)
    tables = pages.filter(F.col("format") == "table").select(
        "page_id",
        "station_code",
        "fetched_at",
        _cells(F.col("body")).alias("cells"),
    )
    n_reports = (F.floor(F.size("cells") / CELLS_PER_REPORT) - 1).cast("int")
    idx = tables.withColumn("_n", n_reports).filter(F.col("_n") > 0).select(
        "page_id", "station_code", "fetched_at", "cells",
        F.explode(F.sequence(F.lit(0), F.col("_n") - 1)).alias("report_no"),
    )

    def cell(offset: int):
        return F.try_element_at(
            F.col("cells"), F.col("report_no") * CELLS_PER_REPORT + (LEADING_CELLS + offset + 1)
        )

    day = F.trim(cell(DAY_OFFSET)).try_cast("int")
    clock = F.trim(cell(CLOCK_OFFSET))
    hh = F.regexp_extract(clock, r"^(\d{1,2}):(\d{2})$", 1).try_cast("int")
    mm = F.regexp_extract(clock, r"^(\d{1,2}):(\d{2})$", 2).try_cast("int")
    this_month = F.try_make_timestamp_ntz(F.year(now), F.month(now), day, hh, mm, F.lit(0))
    prev = F.add_months(F.to_date(now), -1)
    prev_month = F.try_make_timestamp_ntz(F.year(prev), F.month(prev), day, hh, mm, F.lit(0))
    report_ts = F.when(this_month.isNull() | (this_month > now), prev_month).otherwise(this_month)
    condition = F.trim(cell(CONDITION_OFFSET))
    out = idx.select(
        "page_id",
        "station_code",
        "fetched_at",
        F.col("report_no").cast("int").alias("report_no"),
        report_ts.alias("report_ts"),
        condition.alias("condition"),
        classify_weather_text(condition).alias("weather"),
    )
    return out.withColumn(
        "age", F.floor((wall_seconds(now) - wall_seconds(F.col("report_ts"))) / 300).cast("long")
    )


def station_headlines(pages: DataFrame) -> DataFrame:
    """Condition named in the last ``<title>`` of each feed page, and its class."""
    rss = pages.filter(F.col("format") == "rss")
    titles = F.regexp_extract_all(F.col("body"), F.lit(r"(?s)<title[^>]*>(.*?)</title>"), 1)
    headline = F.trim(F.try_element_at(titles, F.lit(-1)))
    return rss.select(
        "page_id",
        "station_code",
        "fetched_at",
        headline.alias("headline"),
    ).withColumn(
        "weather", F.when(F.col("headline").isNotNull(), classify_weather_text(F.col("headline")))
        .otherwise(F.lit("clear"))
    )

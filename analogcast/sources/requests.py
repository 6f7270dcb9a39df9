"""Submitted forecast requests resolved into scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from analogcast.functions.timegrid import ordinal_day_to_timestamp, parse_weekday_name, snap_to_grid, weekday_index

_CLOCK = r"^\s*(\d{1,2}):(\d{2})\s*$"


def resolve_scenarios(requests: DataFrame) -> DataFrame:
    """Allowed weekdays, baseline day, start time and active filters of every request.

    Modes: ``report`` when no prediction is asked, ``typical`` when a clock time
    is given, ``live`` otherwise, and ``invalid`` for an unknown day.
    """
    d0 = weekday_index(F.col("submitted_at"))
    day = F.lower(F.trim(F.col("day")))
    named = parse_weekday_name(F.col("day"))
    days = (
        F.when(day == "today", F.array(d0))
        .when(day == "weekday", F.array(*[F.lit(i) for i in range(5)]))
        .when(day == "weekend", F.array(F.lit(5), F.lit(6)))
        .when(named.isNotNull(), F.array(named))
    )
    hh = F.regexp_extract(F.col("clock"), _CLOCK, 1).try_cast("int")
    mm = F.regexp_extract(F.col("clock"), _CLOCK, 2).try_cast("int")
    sub = F.col("submitted_at")
    typical_start = F.try_make_timestamp_ntz(F.year(sub), F.month(sub), F.dayofmonth(sub), hh, mm, F.lit(0))
    has_clock = F.col("clock").isNotNull()
    mode = (
        F.when(days.isNull(), F.lit("invalid"))
        .when(~F.col("predict"), F.lit("report"))
        .when(has_clock, F.lit("typical"))
        .otherwise(F.lit("live"))
    )
    typical_dow = (
        F.when(day == "weekend", F.greatest(F.lit(5), d0))
        .when(day == "weekday", F.when(d0 >= 5, F.lit(1)).otherwise(d0))
        .when(day == "today", d0)
        .otherwise(named)
    )
    out = requests.select(
        "request_id",
        mode.alias("mode"),
        days.cast("array<int>").alias("days"),
        d0.alias("_d0"),
        typical_dow.alias("_typical_dow"),
        F.when(has_clock & F.col("predict"), typical_start).otherwise(snap_to_grid(sub)).alias("start"),
        "use_weather",
        "use_traffic",
        "start_date",
        "end_date",
        "submitted_at",
    )
    typical = F.col("mode") == "typical"
    return out.select(
        "request_id",
        "mode",
        "days",
        F.when(typical, F.col("_typical_dow")).otherwise(F.col("_d0")).cast("int").alias("baseline_dow"),
        F.when(F.col("mode") == "invalid", F.lit(None).cast("timestamp_ntz")).otherwise(F.col("start")).alias("start"),
        F.when(typical, F.lit(False)).otherwise(F.col("use_weather")).alias("use_weather"),
        F.when(typical, F.lit(False)).otherwise(F.col("use_traffic")).alias("use_traffic"),
        ordinal_day_to_timestamp(F.col("start_date")).alias("range_start"),
        ordinal_day_to_timestamp(F.col("end_date")).alias("range_end"),
        "submitted_at",
    )


def class_days(days):
    """Weekday class of a requested set: weekend if it holds only 5 and 6, else weekdays."""
    is_weekend = F.forall(days, lambda d: d >= 5)
    return F.when(is_weekend, F.array(F.lit(5), F.lit(6))).otherwise(F.array(*[F.lit(i) for i in range(5)]))

"""Column expressions for the five-minute time grid.

Times are wall-clock values without a zone (``timestamp_ntz``). Every
expression here works on calendar fields, so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from analogcast.config import SLOTS_PER_DAY, SLOTS_PER_WEEK, STEP_SECONDS

# 1970-01-01 was a Thursday: tick 0 sits at week slot 3 * 288 = 864.
EPOCH_WEEK_SLOT = 864

# Seconds stop at 59: 60 would pass as the next minute.
_TIME_STYLES = r"^(\d{4}-\d{1,2}-\d{1,2}|\d{1,2}/\d{1,2}/\d{4}) \d{1,2}:\d{2}(:[0-5]\d)?$"

_WEEKDAY_NAMES = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")


def epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def wall_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock time, as a long."""
    return (
        F.unix_date(F.to_date(ts)).cast("long") * 86400
        + F.hour(ts).cast("long") * 3600
        + F.minute(ts).cast("long") * 60
        + F.floor(F.second(ts)).cast("long")
    )


def from_wall_seconds(seconds: Column) -> Column:
    """The wall-clock ``timestamp_ntz`` that many seconds after 1970-01-01."""
    return F.timestamp_add("SECOND", seconds.cast("long"), epoch_ntz())


def _time_parts(text: Column) -> Column:
    """The numbers of a landed time in their written order; null if it has neither style."""
    t = F.trim(text)
    return F.split(F.when(t.rlike(_TIME_STYLES), t), "[-/ :]")


def _time_of_parts(parts: Column) -> Column:
    year_first = F.length(F.get(parts, F.lit(0))) == 4

    def date_part(dashed: int, slashed: int) -> Column:
        return F.get(parts, F.when(year_first, F.lit(dashed)).otherwise(F.lit(slashed))).cast("int")

    hour, minute, second = (F.get(parts, F.lit(i)).cast("int") for i in (3, 4, 5))
    seconds = F.when(parts.isNotNull(), F.coalesce(second, F.lit(0)))
    return F.try_make_timestamp_ntz(date_part(0, 2), date_part(1, 0), date_part(2, 1), hour, minute, seconds)


def parse_mixed_timestamp(text: Column) -> Column:
    """Read ``yyyy-MM-dd H:mm[:ss]`` or ``M/d/yyyy H:mm[:ss]`` (trimmed); null otherwise."""
    return _time_of_parts(_time_parts(text))


def with_parsed_time(df, text_col: str = "insert_time", out: str = "ts"):
    """``df`` plus the parsed time of ``text_col`` as ``out``, evaluated once per row.

    The parse is produced by a generator, which filters on ``out`` cannot be
    pushed through; otherwise a later ``out IS NOT NULL`` filter would be
    rewritten into a second evaluation of the whole parse.
    """
    split = df.withColumn("_parts", _time_parts(F.col(text_col)))
    return split.select(*df.columns, F.inline(F.array(F.struct(_time_of_parts(F.col("_parts")).alias(out)))))


def tick_of(ts: Column) -> Column:
    """Five-minute index since the epoch, halves rounding up."""
    return F.floor((wall_seconds(ts) + STEP_SECONDS // 2) / STEP_SECONDS).cast("long")


def week_slot_of_tick(tick: Column) -> Column:
    return F.pmod(tick + EPOCH_WEEK_SLOT, F.lit(SLOTS_PER_WEEK)).cast("int")


def dow_of_week_slot(week_slot: Column) -> Column:
    return F.floor(week_slot / SLOTS_PER_DAY).cast("int")


def slot_of_week_slot(week_slot: Column) -> Column:
    return F.pmod(week_slot, F.lit(SLOTS_PER_DAY)).cast("int")


def tick_to_timestamp(tick: Column) -> Column:
    return from_wall_seconds(tick * STEP_SECONDS)


def hour_key_of_tick(tick: Column) -> Column:
    """Nearest whole hour of a tick, halves up, as an hour index since the epoch."""
    return F.floor((tick + 6) / 12).cast("long")


def hour_key_of_timestamp(ts: Column) -> Column:
    """Nearest whole hour of a wall-clock time by its minute, halves up."""
    return F.floor((wall_seconds(ts) + 1800) / 3600).cast("long")


def hour_key_to_timestamp(hour_key: Column) -> Column:
    return from_wall_seconds(hour_key * 3600)


def snap_to_grid(ts: Column) -> Column:
    """Round a wall-clock time to the nearest five minutes, halves up."""
    return tick_to_timestamp(tick_of(ts))


def with_grid_keys(df, ts_col: str = "ts"):
    """Add ``snapped, tick, week_slot, dow, slot, hour_key`` for a time column."""
    return (
        df.withColumn("tick", tick_of(F.col(ts_col)))
        .withColumn("snapped", tick_to_timestamp(F.col("tick")))
        .withColumn("week_slot", week_slot_of_tick(F.col("tick")))
        .withColumn("dow", dow_of_week_slot(F.col("week_slot")))
        .withColumn("slot", slot_of_week_slot(F.col("week_slot")))
        .withColumn("hour_key", hour_key_of_tick(F.col("tick")))
    )


def weekday_index(ts: Column) -> Column:
    """Weekday of a time, Monday = 0."""
    return (F.dayofweek(ts) + 5) % 7


def to_ordinal(ts: Column) -> Column:
    """``YYYYDOY.fff`` with a zero-based day of year, rounded to 3 places."""
    secs = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))
    raw = F.year(ts) * 1000 + (F.dayofyear(ts) - 1) + secs / 86400.0
    return F.round(F.round(raw.cast("double"), 6), 3)


def from_ordinal(ordinal: Column) -> Column:
    """Inverse of :func:`to_ordinal`, rounded to the second."""
    whole = F.floor(ordinal).cast("long")
    year = F.floor(whole / 1000).cast("int")
    day = F.pmod(whole, F.lit(1000)).cast("int")
    secs = F.round(F.round((ordinal - whole) * 86400.0, 6), 0).cast("long")
    midnight = F.date_add(F.make_date(year, F.lit(1), F.lit(1)), day).cast("timestamp_ntz")
    return F.timestamp_add("SECOND", secs, midnight)


def ordinal_day_to_timestamp(text: Column) -> Column:
    """``YYYYDOY`` text (zero-based day of year) to the midnight it names; null if invalid."""
    t = F.trim(text)
    ok = t.rlike(r"^\d{7}$")
    year = F.substring(t, 1, 4).try_cast("int")
    day = F.substring(t, 5, 3).try_cast("int")
    start = F.try_make_timestamp_ntz(year, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.when(ok & (day < 366), F.timestamp_add("DAY", day, start))


def parse_weekday_name(text: Column) -> Column:
    """Monday = 0 .. Sunday = 6 from a weekday name (any case, padded) or digit."""
    t = F.lower(F.trim(text))
    expr = F.when(t.rlike(r"^[0-6]$"), t.cast("int"))
    for i, name in enumerate(_WEEKDAY_NAMES):
        expr = expr.when(t == name, F.lit(i))
    return expr


def circular_distance(a: Column, b: Column, period: int = SLOTS_PER_WEEK) -> Column:
    d = F.pmod(a - b, F.lit(period))
    return F.least(d, F.lit(period) - d)

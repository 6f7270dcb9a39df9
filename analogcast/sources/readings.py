"""The raw sensor archive: validation, cleaning and quality accounting.

Raw lines carry ``seq, pair_id, insert_time, speed`` as landed text. Cleaning
drops sentinel lines and ids outside the catalog, quarantines lines whose time
does not parse, types the speed and adds the five-minute grid keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from analogcast.config import SENTINEL
from analogcast.functions.numeric import parse_speed
from analogcast.functions.timegrid import parse_mixed_timestamp, with_grid_keys, with_parsed_time

CLEAN_COLUMNS = ("seq", "pair_id", "ts", "snapped", "tick", "week_slot", "dow", "slot", "speed")


def has_sentinel(df: DataFrame) -> Column:
    """True where any string cell is exactly the two-character sentinel; nulls are not sentinels."""
    cols = [F.col(f.name) for f in df.schema.fields if f.dataType.simpleString() == "string"]
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.coalesce(c == F.lit(SENTINEL), F.lit(False))
    return cond


def drop_sentinel_rows(raw: DataFrame) -> DataFrame:
    """Keep raw lines in which no cell equals the sentinel; columns pass unchanged."""
    return raw.filter(~has_sentinel(raw))


def normalize_timestamps(raw: DataFrame) -> DataFrame:
    """``seq, ts``: every raw line with its time read from either date style, null if unreadable."""
    return raw.select("seq", parse_mixed_timestamp(F.col("insert_time")).alias("ts"))


def grid_keys(raw: DataFrame) -> DataFrame:
    """Snapped time and calendar keys of every raw line whose time parses."""
    parsed = with_parsed_time(raw.select("seq", "insert_time")).filter(F.col("ts").isNotNull())
    return with_grid_keys(parsed).select("seq", "snapped", "tick", "week_slot", "dow", "slot", "hour_key")


@dataclass(frozen=True)
class CleanReadings:
    """Typed readings on the grid, and the lines set aside with a reason."""

    clean: DataFrame
    quarantine: DataFrame


def typed_lines(raw: DataFrame) -> DataFrame:
    """Every archive line with its time read, its speed typed, and the ``reason`` if it can't be used."""
    tagged = with_parsed_time(
        raw.select(
            "seq",
            "pair_id",
            "insert_time",
            "speed",
            has_sentinel(raw.select("insert_time", "speed")).alias("_sentinel"),
        )
    )
    reason = F.when(F.col("_sentinel"), F.lit("sentinel")).when(F.col("ts").isNull(), F.lit("unparseable_time"))
    return tagged.withColumns({"reason": reason, "speed_text": F.col("speed")}).drop("_sentinel").withColumn("speed", parse_speed(F.col("speed")))


def clean_readings(raw: DataFrame, catalog: DataFrame) -> CleanReadings:
    """Validate raw archive lines for catalog segments.

    ``catalog`` needs a ``pair_id`` column. Re-delivered copies stay as separate rows.
    """
    lines = typed_lines(raw)
    ids = catalog.select("pair_id").distinct()
    in_catalog = lines.join(ids, "pair_id", "left_semi")
    clean = with_grid_keys(in_catalog.filter(F.col("reason").isNull())).select(*CLEAN_COLUMNS)
    outside = lines.join(ids, "pair_id", "left_anti").withColumn("reason", F.lit("not_in_catalog"))
    rejected = in_catalog.filter(F.col("reason").isNotNull()).unionByName(outside)
    return CleanReadings(clean=clean, quarantine=rejected.select("seq", "pair_id", "insert_time", F.col("speed_text").alias("speed"), "reason"))


def reading_quality_summary(raw: DataFrame, segments: DataFrame) -> DataFrame:
    """Per pair_id of the archive: what validation does to its lines.

    Counts come from one partial aggregation per (pair_id, time, speed text),
    so a segment holding most of the archive is still combined map-side.
    """
    tagged = raw.select(
        "pair_id",
        "speed",
        has_sentinel(raw.select("insert_time", "speed")).alias("_sentinel"),
        parse_mixed_timestamp(F.col("insert_time")).alias("ts"),
    )
    tagged = tagged.withColumn(
        "_kind",
        F.when(F.col("_sentinel"), F.lit("sentinel"))
        .when(F.col("ts").isNull(), F.lit("bad_time"))
        .otherwise(F.lit("kept")),
    )
    per_value = tagged.groupBy("pair_id", "_kind", "ts", "speed").agg(
        F.count(F.lit(1)).alias("_n"),
    )
    per_value = per_value.withColumn(
        "_null_speed", (F.col("_kind") == "kept") & parse_speed(F.col("speed")).isNull()
    )
    summary = per_value.groupBy("pair_id").agg(
        F.sum("_n").alias("total_rows"),
        F.sum(F.when(F.col("_kind") == "sentinel", F.col("_n")).otherwise(0)).alias("sentinel_rows"),
        F.sum(F.when(F.col("_kind") == "bad_time", F.col("_n")).otherwise(0)).alias("bad_time_rows"),
        F.sum(F.when(F.col("_null_speed"), F.col("_n")).otherwise(0)).alias("null_speed_rows"),
        F.sum(F.when(F.col("_kind") == "kept", F.col("_n")).otherwise(0)).alias("kept_rows"),
        F.sum(F.when(F.col("_kind") == "kept", F.col("_n") - 1).otherwise(0)).alias("copy_rows"),
    )
    ids = segments.select("pair_id").distinct().withColumn("in_catalog", F.lit(True))
    return (
        summary.join(ids, "pair_id", "left")
        .select(
            "pair_id",
            F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
            *[F.col(c).cast("long").alias(c) for c in (
                "total_rows", "sentinel_rows", "bad_time_rows", "null_speed_rows", "kept_rows", "copy_rows"
            )],
        )
    )


def segment_catalog(raw: DataFrame, segments: DataFrame) -> DataFrame:
    """Every pair_id seen in the catalog or the archive, with catalog and reading flags."""
    counts = raw.groupBy("pair_id").agg(F.count(F.lit(1)).alias("reading_rows"))
    cat = segments.groupBy("pair_id").agg(F.first(F.trim(F.col("description")), ignorenulls=True).alias("description"))
    cat = cat.withColumn("in_catalog", F.lit(True))
    return counts.join(cat, "pair_id", "full").select(
        "pair_id",
        F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
        F.coalesce(F.col("reading_rows"), F.lit(0)).cast("long").alias("reading_rows"),
        "description",
    )


def date_range(df: DataFrame, start, end, col: str = "snapped") -> DataFrame:
    """Rows with ``start <= col <= end``; a ``None`` bound is open. Pushed to the scan where possible."""
    out = df
    if start is not None:
        out = out.filter(F.col(col) >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        out = out.filter(F.col(col) <= F.lit(end).cast("timestamp_ntz"))
    return out


def day_choice_dows(choice) -> list[int]:
    """Weekdays of a day choice: a dow 0..6, ``weekdays`` (0..4) or ``weekend`` (5, 6)."""
    if isinstance(choice, str):
        c = choice.strip().lower()
        if c in ("weekday", "weekdays"):
            return [0, 1, 2, 3, 4]
        if c == "weekend":
            return [5, 6]
        return [int(c)]
    return [int(choice)]


def day_slot_history(clean: DataFrame, pair_ids, day_choice, slot: int) -> DataFrame:
    """Clean readings of given segments at one slot on one weekday, on weekdays or on weekends."""
    dows = day_choice_dows(day_choice)
    return clean.filter(
        F.col("pair_id").isin(list(pair_ids)) & F.col("dow").isin(dows) & (F.col("slot") == int(slot))
    ).select("seq", "pair_id", "snapped", "dow", "slot", "speed")

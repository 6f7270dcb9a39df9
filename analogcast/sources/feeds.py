"""Landed live-feed payloads: current speeds and recent speed histories.

Payloads are parsed once into Spark's VARIANT type, so numbers given as text,
flags given as 0/1 and values that are not lists are all handled by typed,
null-safe extraction on the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from analogcast.functions.numeric import parse_speed

# Feed stamps look like "Tue Nov 04 2014 08:02:31 GMT-0500": weekday, month, day, year, clock, zone.
FEED_TIME_PATTERN = r"^\s*\w{3}\s+(\w{3})\s+(\d{1,2})\s+(\d{4})\s+(\d{1,2}):(\d{2}):(\d{2})"
ISO_TIME_PATTERN = r"^\s*(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2}))?\s*$"
# From the first to the newest of the 72 values of a recent payload.
RECENT_SPAN_MINUTES = 355
# English month abbreviations in calendar order.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


@dataclass(frozen=True)
class FeedRows:
    rows: DataFrame
    quarantine: DataFrame


def feed_timestamp(text):
    """Read ``Tue Nov 04 2014 08:02:31 GMT-0500`` as wall-clock time, weekday and zone ignored."""
    def part(i):
        return F.regexp_extract(text, FEED_TIME_PATTERN, i)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), part(1)).cast("int")
    return F.when(
        text.rlike(FEED_TIME_PATTERN) & (month > 0),
        F.try_make_timestamp_ntz(
            part(3).cast("int"), month, part(2).cast("int"), part(4).cast("int"), part(5).cast("int"), part(6).cast("int")
        ),
    )


def iso_timestamp(text):
    """Read ``YYYY-MM-DDTHH:MM[:SS]`` as wall-clock time; null otherwise."""
    def part(i):
        return F.regexp_extract(text, ISO_TIME_PATTERN, i)

    secs = F.when(part(6) == "", F.lit(0)).otherwise(part(6).cast("int"))
    return F.when(
        text.rlike(ISO_TIME_PATTERN),
        F.try_make_timestamp_ntz(
            part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), part(4).cast("int"), part(5).cast("int"), secs
        ),
    )


def _parsed(snapshots: DataFrame, feed: str) -> DataFrame:
    return snapshots.filter(F.col("feed") == feed).withColumn("_v", F.try_parse_json(F.col("body")))


def _quarantine(parsed: DataFrame, valid) -> DataFrame:
    return parsed.filter(~valid).select(
        "snapshot_id", "feed", "landed_at", "body", F.lit("invalid_payload").alias("reason")
    )


def current_snapshots(snapshots: DataFrame) -> FeedRows:
    """Valid current-feed payloads, one row each, with ``as_of`` and the pair map."""
    p = _parsed(snapshots, "current")
    as_of = feed_timestamp(F.try_variant_get("_v", "$.lastUpdated", "string"))
    pairs = F.try_variant_get("_v", "$.pairData", "map<string,variant>")
    p = p.withColumn("as_of", as_of).withColumn("_pairs", pairs)
    valid = F.coalesce(F.col("_v").isNotNull() & F.col("as_of").isNotNull() & F.col("_pairs").isNotNull(), F.lit(False))
    rows = p.filter(valid).select("snapshot_id", "landed_at", "as_of", "_pairs", "body")
    return FeedRows(rows=rows, quarantine=_quarantine(p, valid))


def _flag(v):
    text = F.lower(F.trim(F.try_variant_get(v, "$.stale", "string")))
    return F.when(text.isin("true", "1"), F.lit(True)).when(text.isin("false", "0"), F.lit(False))


def _number(v, path: str):
    """A number or numeric text; null for anything else, booleans too."""
    return parse_speed(F.try_variant_get(v, path, "string"))


def live_speeds(current: DataFrame) -> DataFrame:
    """One row per segment of each payload that :func:`current_snapshots` gives: live speed and stale flag."""
    return current.select("snapshot_id", "landed_at", "as_of", F.explode("_pairs").alias("_key", "_entry")).select(
        "snapshot_id",
        "landed_at",
        "as_of",
        F.col("_key").try_cast("long").alias("pair_id"),
        _number(F.col("_entry"), "$.speed").alias("speed"),
        _flag(F.col("_entry")).alias("stale"),
    ).filter(F.col("pair_id").isNotNull())


def current_feed_rows(snapshots: DataFrame) -> FeedRows:
    """One row per current snapshot and segment: live speed and stale flag."""
    snaps = current_snapshots(snapshots)
    return FeedRows(rows=live_speeds(snaps.rows), quarantine=snaps.quarantine)


def recent_snapshots(snapshots: DataFrame) -> FeedRows:
    """Valid recent-feed payloads, one row each, with ``start`` and the key map."""
    p = _parsed(snapshots, "recent")
    start = iso_timestamp(F.try_variant_get("_v", "$.Start", "string"))
    obj = F.try_variant_get("_v", "$", "map<string,variant>")
    p = p.withColumn("start", start).withColumn("_obj", obj)
    valid = F.coalesce(F.col("_v").isNotNull() & F.col("_obj").isNotNull(), F.lit(False))
    rows = p.filter(valid).select("snapshot_id", "landed_at", "start", "_obj", "body")
    return FeedRows(rows=rows, quarantine=_quarantine(p, valid))


def recent_time(start):
    """When the newest value of a recent payload was measured: 355 minutes after its ``Start``."""
    return F.timestamp_add("MINUTE", F.lit(RECENT_SPAN_MINUTES), start)


def recent_keys(recent: DataFrame) -> DataFrame:
    """``snapshot_id, pair_id, values``: every key but Start; ``values`` null unless a list."""
    return (
        recent.select("snapshot_id", "landed_at", "start", F.explode("_obj").alias("_key", "_val"))
        .filter(F.col("_key") != "Start")
        .select(
            "snapshot_id",
            "landed_at",
            "start",
            F.col("_key").try_cast("long").alias("pair_id"),
            F.try_variant_get("_val", "$", "array<variant>").alias("_items"),
        )
        .filter(F.col("pair_id").isNotNull())
        .withColumn(
            "values", F.transform("_items", lambda e: _number(e, "$"))
        )
        .drop("_items")
    )


def aged_speeds(keys: DataFrame) -> DataFrame:
    """One row per list position of what :func:`recent_keys` gives; age 0 is the newest value."""
    return keys.filter(F.col("values").isNotNull()).select(
        "snapshot_id", "start", "pair_id", F.size("values").alias("_n"),
        F.posexplode("values").alias("pos", "speed"),
    ).select(
        "snapshot_id",
        "start",
        "pair_id",
        F.col("pos").cast("int").alias("pos"),
        (F.col("_n") - 1 - F.col("pos")).cast("int").alias("age"),
        "speed",
    )


def recent_feed_rows(snapshots: DataFrame) -> FeedRows:
    """One row per recent snapshot, segment and list position; age 0 is the newest value."""
    snaps = recent_snapshots(snapshots)
    return FeedRows(rows=aged_speeds(recent_keys(snaps.rows)), quarantine=snaps.quarantine)

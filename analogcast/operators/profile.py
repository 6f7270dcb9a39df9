"""Weekly speed profiles: cell statistics, gap filling, circular smoothing.

A profile holds, per segment, weekday and five-minute slot, seven statistics of
speed. Cells are aggregated with Spark's exact ``percentile``, which combines a
value-to-count map on the map side, so a segment holding a third of the archive
never buffers its raw rows in one task. The later steps work on the 2,016-row
grid per segment, whose size does not grow with the archive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from analogcast.config import DEFAULT_PARAMS, PERCENTILES, PROFILE_STATS, SLOTS_PER_DAY, SLOTS_PER_WEEK, ForecastParams
from analogcast.functions.numeric import round_half_away

PROFILE_COLUMNS = ("pair_id", "dow", "slot", *PROFILE_STATS)
_MIDDLE_STATS = PROFILE_STATS[1:-1]


def profile_inputs(clean: DataFrame, as_of=None) -> DataFrame:
    """Clean readings that may feed a profile: non-null speed, at or before ``as_of``."""
    out = clean.filter(F.col("speed").isNotNull())
    if as_of is not None:
        out = out.filter(F.col("ts") <= F.lit(as_of).cast("timestamp_ntz"))
    return out


def segment_mean_speed(clean: DataFrame) -> DataFrame:
    """Mean speed per segment over all its non-null readings, copies counted."""
    return (
        clean.filter(F.col("speed").isNotNull())
        .groupBy("pair_id")
        .agg(F.count("speed").alias("n"), F.avg("speed").alias("mean_speed"))
    )


def raw_profile_quantiles(clean: DataFrame, copies: str | None = None) -> DataFrame:
    """Exact statistics of every occupied (segment, weekday, slot) cell, plus the segment mean.

    A row counts as often as the column ``copies`` says, or once.
    The mean comes from a window over the segment's cells (at most 2,016 rows),
    which leaves the cells partitioned by segment for the fill and smoothing steps.
    """
    times = F.lit(1) if copies is None else F.col(copies)
    cells = (
        clean.filter(F.col("speed").isNotNull())
        .groupBy("pair_id", "dow", "slot")
        .agg(
            F.sum(times).alias("n"),
            F.min("speed").alias("p_min"),
            F.percentile("speed", list(PERCENTILES), times).alias("_q"),
            F.max("speed").alias("p_max"),
            F.sum(F.col("speed") * times).alias("_sum"),
        )
    )
    seg = Window.partitionBy("pair_id")
    return cells.select(
        "pair_id",
        "dow",
        "slot",
        F.col("n").cast("long").alias("n"),
        "p_min",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(_MIDDLE_STATS)],
        "p_max",
        (F.sum("_sum").over(seg) / F.sum("n").over(seg)).alias("mean_speed"),
    )


def approx_profile_quantiles(clean: DataFrame, accuracy: int = DEFAULT_PARAMS.approx_accuracy) -> DataFrame:
    """Cell statistics with ``percentile_approx``: each percentile is an observed speed
    whose rank is within ``n / accuracy`` of the exact one; bounded memory per cell."""
    cells = (
        clean.filter(F.col("speed").isNotNull())
        .groupBy("pair_id", "dow", "slot")
        .agg(
            F.count("speed").alias("n"),
            F.min("speed").alias("p_min"),
            F.percentile_approx("speed", list(PERCENTILES), accuracy).alias("_q"),
            F.max("speed").alias("p_max"),
        )
    )
    return cells.select(
        "pair_id",
        "dow",
        "slot",
        F.col("n").cast("long").alias("n"),
        "p_min",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(_MIDDLE_STATS)],
        "p_max",
    )


def fill_profile(raw: DataFrame, stats: Sequence[str] = PROFILE_STATS) -> DataFrame:
    """Complete the 7 x 288 grid of every profiled segment, for the columns ``stats``.

    An empty cell takes the nearest earlier occupied slot of its weekday; leading
    empty slots take the segment's mean speed. Each segment's occupied cells (at
    most 2,016) are gathered into one map and the grid is generated from it, so
    the cell aggregate is computed once and stays partitioned by segment.
    """
    cell = F.struct(*stats)
    segs = raw.groupBy("pair_id").agg(
        F.map_from_entries(
            F.collect_list(F.struct((F.col("dow") * SLOTS_PER_DAY + F.col("slot")).alias("ws"), cell.alias("c")))
        ).alias("_cells"),
        F.first("mean_speed").alias("mean_speed"),
    )
    grid = segs.select(
        "pair_id",
        "mean_speed",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(SLOTS_PER_WEEK - 1)), lambda ws: F.try_element_at(F.col("_cells"), ws))
        ).alias("ws", "_cell"),
    ).select(
        "pair_id",
        "mean_speed",
        F.floor(F.col("ws") / SLOTS_PER_DAY).cast("int").alias("dow"),
        F.pmod(F.col("ws"), F.lit(SLOTS_PER_DAY)).cast("int").alias("slot"),
        "_cell",
    )
    w = Window.partitionBy("pair_id", "dow").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    carried = grid.withColumn("_cell", F.last("_cell", ignorenulls=True).over(w))
    return carried.select(
        "pair_id",
        "dow",
        "slot",
        *[F.coalesce(F.col(f"_cell.{s}"), F.col("mean_speed")).alias(s) for s in stats],
    )


def smooth_profile(filled: DataFrame, params: ForecastParams = DEFAULT_PARAMS, stats: Sequence[str] = PROFILE_STATS) -> DataFrame:
    """Circular moving mean of slots ``i - before .. i + after`` within each weekday, rounded.

    Each (segment, weekday) gathers its 288 filled slots into an array; every
    smoothed value is the mean of the wrapped neighbours, summed in slot order.
    """
    before, after = params.smoothing_before, params.smoothing_after
    width = float(before + after + 1)
    days = filled.groupBy("pair_id", "dow").agg(
        F.array_sort(F.collect_list(F.struct("slot", *stats))).alias("_a")
    )
    offsets = F.sequence(F.lit(-before), F.lit(after))

    def smoothed(stat: str):
        def mean_at(slots, i):
            total = F.aggregate(
                offsets,
                F.lit(0.0),
                lambda acc, k: acc + F.element_at(slots, F.pmod(i + k, F.lit(SLOTS_PER_DAY)) + 1)[stat],
            )
            return round_half_away(total / F.lit(width))

        # The outer transform holds the sorted slots, which would else be sorted again for each of their uses.
        every = F.sequence(F.lit(0), F.lit(SLOTS_PER_DAY - 1))
        return F.transform(F.array("_a"), lambda slots: F.transform(every, lambda i: mean_at(slots, i)))[0].alias(stat)

    arrays = days.select("pair_id", "dow", *[smoothed(s) for s in stats])
    return arrays.select(
        "pair_id", "dow", F.posexplode(F.arrays_zip(*stats)).alias("slot", "_v")
    ).select("pair_id", "dow", F.col("slot").cast("int").alias("slot"), *[F.col(f"_v.{s}").alias(s) for s in stats])


def build_weekly_profile(clean: DataFrame, as_of=None, params: ForecastParams = DEFAULT_PARAMS) -> DataFrame:
    """Clean readings to the smoothed weekly profile: 2,016 rows per segment with readings."""
    raw = raw_profile_quantiles(profile_inputs(clean, as_of))
    return smooth_profile(fill_profile(raw), params).select(*PROFILE_COLUMNS)


def profile_of_counts(counts: DataFrame, params: ForecastParams = DEFAULT_PARAMS) -> DataFrame:
    """The smoothed weekly profile from counts ``pair_id, dow, slot, speed, n``, which may be split in any way."""
    return smooth_profile(fill_profile(raw_profile_quantiles(counts, "n")), params).select(*PROFILE_COLUMNS)


def merge_profiles(stored: DataFrame, built: DataFrame) -> DataFrame:
    """Stored rows unchanged, plus built rows of segments the store does not hold."""
    fresh = built.join(stored.select("pair_id").distinct(), "pair_id", "left_anti")
    return stored.select(*PROFILE_COLUMNS).unionByName(fresh.select(*PROFILE_COLUMNS))


def borrow_profiles(profile: DataFrame, pair_ids: DataFrame, donor_id) -> DataFrame:
    """Copy the donor's whole weekly profile to each listed segment that has none."""
    missing = (
        pair_ids.select("pair_id")
        .distinct()
        .join(profile.select("pair_id").distinct(), "pair_id", "left_anti")
        .withColumn("_donor", F.lit(donor_id).cast("long"))
    )
    donor = profile.withColumnRenamed("pair_id", "_donor")
    return missing.join(donor, "_donor").select(*PROFILE_COLUMNS)


def busiest_profiled_segment(clean: DataFrame) -> DataFrame:
    """One-row frame with the segment having the most non-null readings (lowest id on ties)."""
    counts = clean.filter(F.col("speed").isNotNull()).groupBy("pair_id").count()
    return counts.agg(F.min_by("pair_id", F.struct(-F.col("count"), F.col("pair_id"))).alias("donor"))


def with_week_slot(profile: DataFrame) -> DataFrame:
    return profile.withColumn("week_slot", (F.col("dow") * SLOTS_PER_DAY + F.col("slot")).cast("int"))


def weekly_medians(profile: DataFrame) -> DataFrame:
    """``pair_id, _usual``: each segment's medians in order of their 2,016 week slots."""
    cells = with_week_slot(profile).groupBy("pair_id").agg(F.array_sort(F.collect_list(F.struct("week_slot", "p50"))).alias("_cells"))
    return cells.select("pair_id", F.col("_cells.p50").alias("_usual"))


def segment_ceilings(clean: DataFrame, segments: DataFrame, as_of=None, fill: float = DEFAULT_PARAMS.ceiling_fill) -> DataFrame:
    """Highest non-null speed of every catalog segment; ``fill`` for segments without one."""
    maxima = profile_inputs(clean, as_of).groupBy("pair_id").agg(F.max("speed").alias("_max"))
    return (
        segments.select("pair_id")
        .distinct()
        .join(maxima, "pair_id", "left")
        .select("pair_id", F.coalesce(F.col("_max"), F.lit(float(fill))).alias("max_speed"))
    )

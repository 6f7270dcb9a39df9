"""From analog futures to speed bands: horizon statistics, baseline, blend, spread.

All frames are keyed by ``(scenario_id, pair_id[, horizon])``; each step after
the futures aggregate works on at most H rows per scenario and segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from analogcast.config import (
    DEFAULT_PARAMS,
    FORECAST_STATS,
    PERCENTILES,
    PROFILE_STATS,
    RESIDUAL_STATS,
    SLOTS_PER_WEEK,
    TRAVEL_STATS,
    ForecastParams,
)
from analogcast.functions.numeric import round_half_away
from analogcast.functions.timegrid import tick_to_timestamp
from analogcast.operators.analogs import KEYS
from analogcast.operators.profile import with_week_slot


def _horizon_grid(keys: DataFrame, horizon: int) -> DataFrame:
    return keys.select(*KEYS, F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")).withColumn(
        "horizon", F.col("horizon").cast("int")
    )


def horizon_quantiles(futures: DataFrame, relaxed: DataFrame, horizon: int) -> DataFrame:
    """Seven statistics of future residuals per segment and horizon; empty horizons repeat the last."""
    vals = futures.filter(F.col("future_residual").isNotNull())
    agg = vals.groupBy(*KEYS, "horizon").agg(
        F.min("future_residual").alias("_mn"),
        F.percentile("future_residual", list(PERCENTILES)).alias("_q"),
        F.max("future_residual").alias("_mx"),
    )
    stats = agg.select(
        *KEYS,
        "horizon",
        F.struct(
            F.col("_mn").alias(RESIDUAL_STATS[0]),
            *[F.col("_q")[i].alias(RESIDUAL_STATS[i + 1]) for i in range(len(PERCENTILES))],
            F.col("_mx").alias(RESIDUAL_STATS[-1]),
        ).alias("_s"),
    )
    ok = relaxed.filter(F.col("status") == "ok").select(*KEYS)
    grid = _horizon_grid(ok, horizon).join(stats, [*KEYS, "horizon"], "left")
    w = Window.partitionBy(*KEYS).orderBy("horizon").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.withColumn("_s", F.last("_s", ignorenulls=True).over(w))
    return filled.select(*KEYS, "horizon", *[F.col(f"_s.{s}").alias(s) for s in RESIDUAL_STATS])


def baseline_ahead(starts: DataFrame, profile: DataFrame, horizon: int) -> DataFrame:
    """Profile statistics for the H steps after each scenario's start, rolling over the week.

    ``starts`` holds ``scenario_id, pair_id, start_tick, baseline_week_slot``.
    """
    grid = starts.select(
        *KEYS, "start_tick", "baseline_week_slot", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    ).select(
        *KEYS,
        F.col("horizon").cast("int").alias("horizon"),
        tick_to_timestamp(F.col("start_tick") + F.col("horizon")).alias("ts"),
        F.pmod(F.col("baseline_week_slot") + F.col("horizon"), F.lit(SLOTS_PER_WEEK)).cast("int").alias("week_slot"),
    )
    prof = with_week_slot(profile).select("pair_id", "week_slot", *PROFILE_STATS)
    return grid.join(prof, ["pair_id", "week_slot"]).select(*KEYS, "horizon", "ts", "week_slot", *PROFILE_STATS)


def blend_forecast(
    quantiles: DataFrame,
    baseline: DataFrame,
    ceilings: DataFrame,
    current: DataFrame,
    params: ForecastParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Residual statistics back to speeds: add the baseline median, cap at the ceiling,
    ease in from the current speed and out to the profile."""
    base = baseline.select(*KEYS, "horizon", F.col("p50").alias("_s"))
    cur = current.select(*KEYS, F.col("current_speed").alias("_cur"))
    joined = (
        quantiles.join(base, [*KEYS, "horizon"])
        .join(ceilings.select("pair_id", F.col("max_speed").alias("_cap")), "pair_id", "left")
        .join(cur, KEYS, "left")
    )
    i = F.col("horizon") - 1
    a = F.least(F.lit(params.blend_in_steps), i + 1) / F.lit(float(params.blend_in_steps))
    d = F.least(i, F.lit(params.return_steps)) / F.lit(float(params.return_steps))
    s = F.col("_s")
    out = []
    for r, y in zip(RESIDUAL_STATS, FORECAST_STATS):
        # least() skips nulls, so a missing residual would become the ceiling.
        capped = F.when(F.col(r).isNotNull(), F.least(F.col(r) + s, F.coalesce(F.col("_cap"), F.col(r) + s)))
        value = (capped * a + (F.lit(1.0) - a) * F.coalesce(F.col("_cur"), s)) * (F.lit(1.0) - d) + d * s
        out.append(round_half_away(value).alias(y))
    return joined.select(*KEYS, "horizon", *out)


def spread_percentiles(blended: DataFrame, baseline: DataFrame, params: ForecastParams = DEFAULT_PARAMS) -> DataFrame:
    """Keep each statistic at least a growing fraction of the profile's spread from the median."""
    joined = blended.join(baseline.select(*KEYS, "horizon", *PROFILE_STATS), [*KEYS, "horizon"])
    i = F.col("horizon") - 1
    grow = F.least(i, F.lit(params.spread_steps)) / F.lit(float(params.spread_steps)) * F.lit(params.min_spread_factor)
    y50 = F.col("y50")
    cols = []
    for y, p in zip(FORECAST_STATS, PROFILE_STATS):
        if y == "y50":
            cols.append(y50)
            continue
        m = grow * (F.col(p) - F.col("p50"))
        cols.append(F.when(F.abs(F.col(y) - y50) < F.abs(m), round_half_away(y50 + m)).otherwise(F.col(y)).alias(y))
    return joined.select(*KEYS, "horizon", *cols)


def forecast_coverage(scenario_segments: DataFrame, live_ids: DataFrame, relaxed: DataFrame) -> DataFrame:
    """Status of every requested (scenario, catalog segment): ok, insufficient_history or no_live_data."""
    grid = scenario_segments.select(*KEYS).distinct()
    live = live_ids.select(*KEYS).distinct().withColumn("_live", F.lit(True))
    rel = relaxed.select(*KEYS, F.col("status").alias("_rel"))
    joined = grid.join(live, KEYS, "left").join(rel, KEYS, "left")
    status = (
        F.when(F.col("_live").isNull(), F.lit("no_live_data"))
        .when(F.col("_rel").isNull() | (F.col("_rel") != "ok"), F.lit("insufficient_history"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(*KEYS, status.alias("status"))


def travel_time_bands(bands: DataFrame, segments: DataFrame) -> DataFrame:
    """Speed bands to travel-time bands in seconds, labels mirrored (fast speed = short time)."""
    dist = segments.select("pair_id", F.col("distance").alias("_miles"))
    joined = bands.join(dist, "pair_id", "left")

    def seconds(speed_col: str):
        v = F.col(speed_col)
        return F.when(F.col("_miles").isNotNull() & (v > 0), F.lit(3600.0) * F.col("_miles") / v)

    mirrored = list(zip(TRAVEL_STATS, reversed(FORECAST_STATS)))
    keys = [c for c in bands.columns if c not in FORECAST_STATS]
    return joined.select(*keys, *[seconds(y).alias(t) for t, y in mirrored])

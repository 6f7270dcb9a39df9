"""Analog search: past readings whose weather, traffic, weekday and time resemble the present.

Everything is keyed by ``(scenario_id, pair_id)`` so several forecast requests
run in one plan. A *conditions* frame holds one row per scenario and segment:

``scenario_id, pair_id, traffic_score, weather_score, current_speed,
target_week_slot, days (array<int>), class_days (array<int>), radius_minutes,
start_ts, end_ts`` (the last two nullable for an open range).

Order of the filters matters: date range, weather band, traffic band ranked
among the weather-matched rows, then weekday and time with relaxation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from analogcast.config import DEFAULT_PARAMS, SLOTS_PER_DAY, ForecastParams
from analogcast.functions.timegrid import circular_distance, tick_of
from analogcast.operators.ordering import bucket_of, quantile_cuts, rank_in_buckets
from analogcast.session import materialize

KEYS = ["scenario_id", "pair_id"]
LEVELS = 5


def severity_radius(weather_score: Column, params: ForecastParams = DEFAULT_PARAMS) -> Column:
    """Matching radius in minutes: ``base * max(floor(w / divisor), 1)``."""
    return (
        F.lit(params.base_radius_minutes)
        * F.greatest(F.floor(weather_score / F.lit(params.severity_divisor)), F.lit(1))
    ).cast("int")


def ranged_history(features: DataFrame, conditions: DataFrame) -> DataFrame:
    """Feature rows of each scenario's segments inside its date range."""
    hist = features.join(conditions.select(*KEYS, "start_ts", "end_ts"), "pair_id")
    return hist.filter(
        (F.col("start_ts").isNull() | (F.col("ts") >= F.col("start_ts"))) & (F.col("end_ts").isNull() | (F.col("ts") <= F.col("end_ts")))
    )


def weather_band(history: DataFrame, conditions: DataFrame, params: ForecastParams = DEFAULT_PARAMS) -> DataFrame:
    """Rows whose weather memory lies within ``max(0.3 w, 2)`` of the scenario's score ``w``, inclusive.

    Scenarios whose ``use_weather`` is false keep all their rows.
    """
    w = F.col("_w")
    half = F.greatest(F.lit(params.weather_band_fraction) * w, F.lit(params.weather_band_floor))
    cond = conditions.select(*KEYS, F.col("weather_score").alias("_w"), _flag(conditions, "use_weather").alias("_used"))
    return (
        history.join(cond, KEYS)
        .filter(~F.col("_used") | ((F.col("weather_score") >= w - half) & (F.col("weather_score") <= w + half)))
        .drop("_w", "_used")
    )


def _flag(conditions: DataFrame, name: str) -> Column:
    """A scenario's choice of filter; on without such a column."""
    return F.col(name) if name in conditions.columns else F.lit(True)


def traffic_band(candidates: DataFrame, conditions: DataFrame, params: ForecastParams = DEFAULT_PARAMS) -> DataFrame:
    """Rows ranked near the scenario's traffic score among ``candidates`` of each segment.

    Ranks (by score, ties by row number) are exact but computed per score
    bucket, so a busy segment is ranked by many tasks.
    """
    own = F.col("traffic_band") if "traffic_band" in conditions.columns else F.lit(params.traffic_band)
    # Thousandths of a row, as whole numbers: an edge that falls on a row must not slip by float noise.
    cond = conditions.select(*KEYS, F.col("traffic_score").alias("_c"), F.round(own * 1000).cast("long").alias("_r"))
    rows = candidates.join(cond, KEYS)
    stats = rows.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("_L"),
        F.max("traffic_score").alias("_max"),
        F.sum(F.when(F.col("traffic_score") <= F.col("_c"), 1).otherwise(0)).alias("_le"),
        F.first("_c").alias("_c"),
        F.first("_r").alias("_r"),
        quantile_cuts("traffic_score", params.rank_buckets).alias("_cuts"),
    )
    stats = stats.withColumn("_g", F.when(F.col("_c") >= F.col("_max"), 999 * F.col("_L")).otherwise(1000 * F.col("_le")))

    def edges(times: int) -> dict[str, Column]:
        return {
            f"_lo{times}": F.expr(f"greatest(_g - {times} * _r * _L, 0) div 1000"),
            f"_hi{times}": F.expr(f"(least(_g + {times} * _r * _L, 1000 * _L) - 1000) div 1000"),
        }

    stats = stats.withColumns({**edges(1), **edges(2)})
    times = F.when(F.col("_hi1") - F.col("_lo1") < params.traffic_band_min_rows, 2).otherwise(1)
    # One row for each scenario and segment, stored so that the candidates need not be dealt out to meet it.
    band = stats.select(
        *KEYS,
        "_cuts",
        F.when(times == 2, F.col("_lo2")).otherwise(F.col("_lo1")).alias("_lo"),
        F.when(times == 2, F.col("_hi2")).otherwise(F.col("_hi1")).alias("_hi"),
        (times * F.col("_r") / 1000).alias("band"),
    )
    ranked = rank_in_buckets(
        candidates.join(materialize(band), KEYS),
        KEYS,
        bucket_of(F.col("traffic_score"), F.col("_cuts"), params.rank_buckets),
        ["traffic_score", "row_no"],
        "rank",
        between=("_lo", "_hi"),
    )
    return ranked.drop("_lo", "_hi", "_cuts")


def _day_distance(days: Column, week_slot: Column, target_slot: Column) -> Column:
    return F.array_min(
        F.transform(days, lambda d: circular_distance(week_slot, d * SLOTS_PER_DAY + target_slot))
    )


def time_levels(candidates: DataFrame, conditions: DataFrame) -> DataFrame:
    """Tag each candidate with the narrowest relaxation level it belongs to (null if none).

    Level 0 is the requested weekdays at radius R; levels 1..4 the day class at
    R, 2R, 4R and 8R. A row matches a level if its week slot is within
    ``floor(radius / 5)`` slots, circularly, of the target slot on an allowed day.
    """
    cond = conditions.select(*KEYS, "target_week_slot", "days", "class_days", "radius_minutes")
    rows = candidates.join(cond, KEYS)
    target = F.pmod(F.col("target_week_slot"), F.lit(SLOTS_PER_DAY))
    d_req = _day_distance(F.col("days"), F.col("week_slot"), target)
    d_cls = _day_distance(F.col("class_days"), F.col("week_slot"), target)
    radius = F.col("radius_minutes")

    def k(mult: int) -> Column:
        return F.floor(radius * mult / 5)

    level = (
        F.when(d_req <= k(1), 0)
        .when(d_cls <= k(1), 1)
        .when(d_cls <= k(2), 2)
        .when(d_cls <= k(4), 3)
        .when(d_cls <= k(8), 4)
    )
    return rows.withColumn("level", level.cast("int")).drop("target_week_slot", "days", "class_days", "radius_minutes")


def time_neighbourhood(history: DataFrame, target_week_slot: int, radius_minutes: int, dows) -> DataFrame:
    """Rows within a circular radius of a target slot on any allowed weekday."""
    k = radius_minutes // 5
    target = target_week_slot % SLOTS_PER_DAY
    days = F.array(*[F.lit(int(d)) for d in dows])
    dist = _day_distance(days, F.col("week_slot"), F.lit(target))
    return history.filter(dist <= k)


def relaxation(levelled: DataFrame, params: ForecastParams = DEFAULT_PARAMS) -> DataFrame:
    """Per scenario and segment: the lowest level with more than ``min_analogs`` rows."""
    counts = levelled.groupBy(*KEYS).agg(
        *[F.sum(F.when(F.col("level") <= lv, 1).otherwise(0)).alias(f"_n{lv}") for lv in range(LEVELS)]
    )
    need = params.min_analogs
    level = None
    for lv in range(LEVELS):
        cond = F.col(f"_n{lv}") > need
        level = F.when(cond, F.lit(lv)) if level is None else level.when(cond, F.lit(lv))
    n = None
    for lv in range(LEVELS):
        cond = F.col(f"_n{lv}") > need
        n = F.when(cond, F.col(f"_n{lv}")) if n is None else n.when(cond, F.col(f"_n{lv}"))
    n = n.otherwise(F.col(f"_n{LEVELS - 1}"))
    return counts.select(
        *KEYS,
        level.cast("int").alias("level"),
        n.cast("long").alias("n"),
        F.when(level.isNull(), F.lit("insufficient_history")).otherwise(F.lit("ok")).alias("status"),
    )


def chosen_analogs(levelled: DataFrame, relaxed: DataFrame) -> DataFrame:
    """Candidates inside the chosen level of segments with status ok."""
    ok = relaxed.filter(F.col("status") == "ok").select(*KEYS, F.col("level").alias("_chosen"))
    return levelled.join(ok, KEYS).filter(F.col("level") <= F.col("_chosen")).drop("_chosen")


def timed_futures(analogs: DataFrame, features: DataFrame, horizon: int) -> DataFrame:
    """Each analog paired with the mean residual of the five-minute ticks 1..H after it inside the date range.

    A tick without a reading gives no row. A tick that the range cuts gives none either.
    """
    ticks = features.groupBy("pair_id", tick_of(F.col("ts")).alias("row_no")).agg(F.max("ts").alias("ts"), F.avg("residual").alias("residual"))
    return analog_futures(analogs.withColumn("row_no", tick_of(F.col("ts"))), ticks, horizon)


def analog_futures(analogs: DataFrame, features: DataFrame, horizon: int) -> DataFrame:
    """Each analog paired with the residual of the rows 1..H after it inside the date range.

    Residuals are packed into blocks of H consecutive rows. An analog's future
    lies in two blocks at most, so it is shuffled once for each of them and
    becomes H rows only after the join.
    """
    row = F.struct("row_no", "ts", "residual")
    blocks = features.groupBy("pair_id", F.floor(F.col("row_no") / horizon).alias("_block")).agg(F.collect_list(row).alias("_rows"))
    met = F.sequence(F.floor((F.col("row_no") + 1) / horizon), F.floor((F.col("row_no") + horizon) / horizon))
    wanted = analogs.select(*KEYS, F.col("seq").alias("analog_seq"), "row_no", "end_ts", F.explode(met).alias("_block"))
    step = F.col("_row.row_no") - F.col("row_no")
    known = F.col("end_ts").isNull() | (F.col("_row.ts") <= F.col("end_ts"))
    return (
        wanted.join(blocks, ["pair_id", "_block"])
        .withColumn("_row", F.explode("_rows"))
        .filter(step.between(1, horizon) & known)
        .select(*KEYS, "analog_seq", step.cast("int").alias("horizon"), F.col("_row.residual").alias("future_residual"))
    )


def search_analogs(features: DataFrame, conditions: DataFrame, params: ForecastParams = DEFAULT_PARAMS):
    """Run the whole search; returns ``(history, candidates, levelled, relaxed, analogs)``.

    The columns ``use_weather`` and ``use_traffic`` of ``conditions`` say which filters each scenario has, so that
    scenarios with different filters share one search. ``traffic_band``, if there, replaces the parameter of that name.
    """
    history = ranged_history(features, conditions)
    cands = history.select(*KEYS, "seq", "ts", "row_no", "week_slot", "traffic_score", "weather_score", "residual", "end_ts")
    # Ranking reads the candidates three times, and its result is read twice.
    cands = materialize(weather_band(cands, conditions, params).join(conditions.select(*KEYS, _flag(conditions, "use_traffic").alias("_ranked")), KEYS))
    ranked = traffic_band(cands.filter("_ranked"), conditions, params).drop("_ranked")
    cands = materialize(ranked.unionByName(cands.filter("NOT _ranked").drop("_ranked"), allowMissingColumns=True))
    levelled = time_levels(cands, conditions)
    relaxed = relaxation(levelled, params)
    analogs = chosen_analogs(levelled, relaxed)
    return history, cands, levelled, relaxed, analogs

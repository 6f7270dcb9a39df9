"""The per-reading feature table: row numbers, residuals, weather and memory scores."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from analogcast.config import DEFAULT_PARAMS, ForecastParams
from analogcast.functions.numeric import round_half_away
from analogcast.functions.timegrid import hour_key_of_tick, hour_key_to_timestamp
from analogcast.functions.weather_codes import weather_cost
from analogcast.operators.ordering import rank_in_buckets

FEATURE_COLUMNS = (
    "pair_id", "seq", "ts", "tick", "dow", "slot", "row_no", "speed", "residual", "weather",
    "traffic_score", "weather_score",
)


def load_weights(decay_weights: DataFrame, memory: int) -> list[float]:
    """The first ``memory`` decay weights, lag 1 first.

    The weight table is a parameter list; only ``memory`` values are read.
    """
    rows = (
        decay_weights.filter(F.col("lag").between(1, memory))
        .select("lag", "weight")
        .orderBy("lag")
        .collect()
    )
    lags = [r["lag"] for r in rows]
    if lags != list(range(1, memory + 1)):
        raise ValueError(f"decay weights must cover lags 1..{memory} exactly once")
    return [float(r["weight"]) for r in rows]


def number_rows(df: DataFrame, params: ForecastParams = DEFAULT_PARAMS, keys: Sequence[str] = ("pair_id",)) -> DataFrame:
    """``row_no`` from 0 within each segment by ``(tick, seq)``, ranked day by day."""
    bucket = F.floor(F.col("tick") / params.row_bucket_ticks)
    return rank_in_buckets(df, keys, bucket, ["tick", "seq"], "row_no")


def attach_residual(clean: DataFrame, profile: DataFrame) -> DataFrame:
    """Join readings to their profile cell: ``residual = round(speed - p50, 2)``; unprofiled segments drop."""
    cells = profile.select("pair_id", "dow", "slot", "p50")
    return clean.join(cells, ["pair_id", "dow", "slot"]).withColumn(
        "residual", round_half_away(F.col("speed") - F.col("p50"), 2)
    )


def attach_weather(clean: DataFrame, assignment: DataFrame, hourly: DataFrame) -> DataFrame:
    """Weather class of each reading's station at its nearest hour; clear without a report."""
    # One row for each segment: sent to all tasks, or a task would have to sort all readings of its segment.
    return (
        clean.join(F.broadcast(assignment.select("pair_id", "station_code")), "pair_id", "left")
        .withColumn("hour_ts", hour_key_to_timestamp(hour_key_of_tick(F.col("tick"))))
        .join(hourly, ["station_code", "hour_ts"], "left")
        .withColumn("weather", F.coalesce(F.col("weather"), F.lit("clear")))
    )


def memory_scores(
    df: DataFrame,
    inputs: dict[str, str],
    weights: Sequence[float],
    params: ForecastParams = DEFAULT_PARAMS,
    keys: Sequence[str] = ("pair_id",),
    order: str = "row_no",
) -> DataFrame:
    """Decay-weighted sums of the preceding ``len(weights)`` rows, the current row excluded.

    ``inputs`` maps output column to input column; nulls count as 0. With
    ``m = min(row, len(weights))`` the score is the raw sum when ``m`` is the
    full window and the raw sum divided by the weights' total otherwise.
    ``order`` must number each group's rows 0, 1, 2, ... without gaps.

    Rows are processed in blocks of ``memory_block_rows`` consecutive row
    numbers; each block also receives the last rows of the block before it as
    read-only context, so a very long or very busy segment is split across
    tasks and every row still sees its whole window. Inside a block the sums
    are one vectorized convolution over Arrow columns: a 72-term weighted sum
    per row is far cheaper there than as window functions, and a block's size
    is bounded by the parameter. All columns of ``df`` pass through the blocks,
    so select those that are needed first.
    """
    m = len(weights)
    total = float(sum(weights))
    block = params.memory_block_rows
    if block < m:
        raise ValueError("memory_block_rows must be at least the memory length")
    # The last rows of a block go to the next one too.
    own = F.floor(F.col(order) / block)
    blocks = F.when(F.pmod(F.col(order), F.lit(block)) >= block - m, F.array(own, own + 1)).otherwise(F.array(own))
    # kernel[k] is the weight of lag k; lag 0 (the current row) weighs nothing.
    kernel = np.concatenate([[0.0], np.asarray(weights, dtype="float64")])
    columns = df.columns
    schema = StructType(df.schema.fields + [StructField(out, DoubleType()) for out in inputs])

    def score(table: pa.Table) -> pa.Table:
        table = table.sort_by(order)
        rows = table[order].to_numpy()
        scored = table.select(columns)
        for out, col in inputs.items():
            values = table[col].cast(pa.float64()).fill_null(0.0).to_numpy()
            raw = np.convolve(values, kernel)[: len(rows)]
            scored = scored.append_column(out, pa.array(np.where(rows >= m, raw, raw / total)))
        return scored.filter(pa.array(rows // block == table["_block"].to_numpy()))

    return _dealt_by_block(df.withColumn("_block", F.explode(blocks)), keys).groupBy(*keys, "_block").applyInArrow(score, schema)


def _dealt_by_block(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with a group's blocks in different tasks.

    Rows that an earlier join left dealt out by ``keys`` alone would be grouped where they are, a whole segment in one task.
    """
    return rows.repartition(*keys, "_block")


def timed_memory_scores(
    df: DataFrame,
    inputs: dict[str, str],
    weights: Sequence[float],
    params: ForecastParams = DEFAULT_PARAMS,
    keys: Sequence[str] = ("pair_id",),
) -> DataFrame:
    """Like :func:`memory_scores`, with lags in five-minute ticks instead of rows.

    A weight belongs to the tick so many steps back. Ticks without a reading
    count 0, and several readings of one tick count as their mean, so an outage
    does not draw older traffic nearer. Rows of one tick share a score. The sum
    is divided by the weights' total until the group's first tick is
    ``len(weights)`` ticks back.
    """
    m, block = len(weights), params.memory_block_rows
    total = float(sum(weights))
    if block < m:
        raise ValueError("memory_block_rows must be at least the memory length")
    first = df.groupBy(*keys).agg(F.min("tick").alias("_first"))
    own = F.floor(F.col("tick") / block)
    blocks = F.when(F.pmod(F.col("tick"), F.lit(block)) >= block - m, F.array(own, own + 1)).otherwise(F.array(own))
    kernel = np.concatenate([[0.0], np.asarray(weights, dtype="float64")])
    columns = df.columns
    schema = StructType(df.schema.fields + [StructField(out, DoubleType()) for out in inputs])

    def score(table: pa.Table) -> pa.Table:
        ticks, number = table["tick"].to_numpy(), table["_block"][0].as_py()
        at = ticks - (number * block - m)
        whole = ticks - table["_first"].to_numpy() >= m
        scored = table.select(columns)
        for out, col in inputs.items():
            values = table[col].cast(pa.float64())
            known = values.is_valid().to_numpy()
            sums = np.bincount(at[known], values.fill_null(0.0).to_numpy()[known], block + m)
            means = sums / np.maximum(np.bincount(at[known], minlength=block + m), 1)
            raw = np.convolve(means, kernel)[at]
            scored = scored.append_column(out, pa.array(np.where(whole, raw, raw / total)))
        return scored.filter(pa.array(ticks // block == number))

    rows = df.join(first, list(keys)).select(*columns, "_first", F.explode(blocks).alias("_block"))
    return _dealt_by_block(rows, keys).groupBy(*keys, "_block").applyInArrow(score, schema)


def memories(df: DataFrame, inputs: dict[str, str], weights: Sequence[float], params: ForecastParams = DEFAULT_PARAMS) -> DataFrame:
    """Memory scores of each segment's rows, by rows or by time as ``params.step`` says."""
    if params.step not in ("row", "time"):
        raise ValueError(f"unknown step: {params.step!r}")
    return (memory_scores if params.step == "row" else timed_memory_scores)(df, inputs, weights, params)


def build_features(
    clean: DataFrame,
    profile: DataFrame,
    assignment: DataFrame,
    hourly: DataFrame,
    weights: Sequence[float],
    params: ForecastParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Clean readings of profiled segments with row numbers, residuals, weather and both memory scores."""
    # Numbering reads its input twice, so it comes before the joins.
    profiled = clean.join(profile.select("pair_id").distinct(), "pair_id", "left_semi")
    with_residual = attach_residual(number_rows(profiled, params), profile)
    with_weather = attach_weather(with_residual, assignment, hourly).withColumn(
        "_cost", weather_cost(F.col("weather"), params.weather_costs)
    )
    kept = [c for c in FEATURE_COLUMNS if c not in ("traffic_score", "weather_score")] + ["snapped", "week_slot", "station_code"]
    scores = {"traffic_score": "residual", "weather_score": "_cost"}
    scored = memories(with_weather.select(*kept, "_cost"), scores, weights, params)
    return scored.select(*FEATURE_COLUMNS, "snapped", "week_slot", "station_code")

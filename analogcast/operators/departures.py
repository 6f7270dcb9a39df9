"""Trip times through changing speeds, and the best departure nearby."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEP_MINUTES, NEARBY_STEPS = 5, 12


def _minutes(speeds: np.ndarray, miles: float) -> np.ndarray:
    """Minutes from the start of each step until ``miles`` are driven; NaN where the steps end first."""
    speeds = np.maximum(np.nan_to_num(speeds), 0.0)
    # Sixtieths of a mile driven by the start of each step.
    driven = np.concatenate([[0.0], np.cumsum(speeds * STEP_MINUTES)])
    goal = driven[:-1] + miles * 60
    last = np.searchsorted(driven, goal) - 1  # the step in which the goal is reached
    arrives = last < len(speeds)
    at = np.where(arrives, last, 0)
    rest = np.divide(goal - driven[at], speeds[at], out=np.zeros(len(speeds)), where=arrives)
    return np.where(arrives, (at - np.arange(len(speeds))) * STEP_MINUTES + rest, np.nan)


def trip_minutes(forecast: DataFrame, segments: DataFrame) -> DataFrame:
    """``pair_id, step, ts, minutes, best_minutes`` for each step of ``forecast`` (``pair_id, horizon, ts, y50``).

    A driver crosses the segment at the median speed of whichever step the clock is in. ``best_minutes`` is the
    least among departures up to an hour earlier or later. Segments without a distance above 0 give no rows.
    """

    def cross(steps: pd.DataFrame) -> pd.DataFrame:
        steps = steps.sort_values("horizon", ignore_index=True)
        minutes = pd.Series(_minutes(steps["y50"].to_numpy("float64"), float(steps["distance"][0])))
        best = minutes.rolling(2 * NEARBY_STEPS + 1, center=True, min_periods=1).min()
        return pd.DataFrame({"pair_id": steps["pair_id"], "step": steps["horizon"], "ts": steps["ts"], "minutes": minutes, "best_minutes": best})

    roads = segments.filter(F.col("distance") > 0).select("pair_id", F.col("distance").cast("double").alias("distance"))
    rows = forecast.select("pair_id", "horizon", "ts", F.col("y50").cast("double").alias("y50")).join(roads, "pair_id")
    return rows.groupBy("pair_id").applyInPandas(cross, "pair_id long, step int, ts timestamp_ntz, minutes double, best_minutes double")

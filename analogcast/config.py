"""Model parameters shared by every job.

All defaults describe the forecaster's standard behaviour: a five-minute grid,
a six-hour memory, a 24-hour horizon and seven statistics per step.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Percentile statistics carried by profiles and forecasts, as fractions.
PERCENTILES = (0.10, 0.25, 0.50, 0.75, 0.90)

# Stat column suffixes in order: minimum, five percentiles, maximum.
STAT_NAMES = ("min", "10", "25", "50", "75", "90", "max")

# Column names of the stat families (profile, residual, forecast, travel time).
PROFILE_STATS = ("p_min", "p10", "p25", "p50", "p75", "p90", "p_max")
RESIDUAL_STATS = ("r_min", "r10", "r25", "r50", "r75", "r90", "r_max")
FORECAST_STATS = ("y_min", "y10", "y25", "y50", "y75", "y90", "y_max")
TRAVEL_STATS = ("t_min", "t10", "t25", "t50", "t75", "t90", "t_max")

SLOTS_PER_DAY = 288
SLOTS_PER_WEEK = 2016
STEP_SECONDS = 300

# Weather class costs used by the memory scores: snow 3, rain 1, fog 1, clear 0.
WEATHER_COSTS = {"snow": 3.0, "rain": 1.0, "fog": 1.0, "clear": 0.0}

# The missing-value sentinel of the sensor archive: backslash followed by N.
SENTINEL = "\\N"


@dataclass(frozen=True)
class ForecastParams:
    """Tunable parameters of profile building, memory and analog matching."""

    horizon: int = 288
    smoothing_before: int = 6
    smoothing_after: int = 5
    memory: int = 72
    # What memories look back over and futures look ahead over: "row" counts a segment's readings, "time" five-minute steps.
    step: str = "row"
    # What past traffic is ranked by: its "memory" of the hours before, or the "residual" of the moment alone.
    traffic_measure: str = "memory"
    weather_band_fraction: float = 0.3
    weather_band_floor: float = 2.0
    traffic_band: float = 0.1
    traffic_band_min_rows: int = 150
    base_radius_minutes: int = 30
    severity_divisor: float = 2.5
    min_analogs: int = 10
    blend_in_steps: int = 12
    return_steps: int = 576
    spread_steps: int = 24
    min_spread_factor: float = 0.75
    report_speed_cap: float = 85.0
    ceiling_fill: float = 0.001
    approx_accuracy: int = 1000
    # Ticks per bucket when numbering rows in time order (one day by default).
    row_bucket_ticks: int = 288
    # Rows per block for the six-hour memory windows.
    memory_block_rows: int = 65536
    # Buckets per segment when ranking history by traffic score.
    rank_buckets: int = 64
    weather_costs: dict = field(default_factory=lambda: dict(WEATHER_COSTS))


DEFAULT_PARAMS = ForecastParams()

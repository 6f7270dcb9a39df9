"""Numeric helpers that keep rounding stable across engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column, scale: int = 0) -> Column:
    """Round half away from zero after settling float noise at six places.

    Means and blends often land on an exact half; a value such as
    ``2.4999999999`` must round like ``2.5``.
    """
    return F.round(F.round(col.cast("double"), 6), scale)


def parse_speed(text: Column) -> Column:
    """A speed typed as text (``58``, `` 61.5 ``) as a double; blank or junk gives null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"), t.cast("double"))

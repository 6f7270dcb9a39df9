"""Weather classification as column expressions.

Two vocabularies exist: the archive's present-weather codes and the condition
text shown on station pages. Both map to ``snow, rain, fog, clear`` with the
first matching class winning, in the order snow, rain, fog.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from analogcast.config import WEATHER_COSTS

# Archive weather-type codes per class, checked in this order (case-sensitive).
CODE_CLASSES = (
    ("snow", ("SN", "FZ")),
    ("rain", ("RA", "TS")),
    ("fog", ("FG", "HZ", "BR")),
)

# Words of station-page condition text per class, checked in this order (case-sensitive).
TEXT_CLASSES = (
    ("snow", ("Snow", "Ice", "Freezing")),
    ("rain", ("Rain", "Thunderstorm")),
    ("fog", ("Fog", "Haze", "Dust", "Funnel", "Tornado")),
)


def _classify(text: Column, table) -> Column:
    t = F.coalesce(text, F.lit(""))
    expr = None
    for label, needles in table:
        cond = None
        for needle in needles:
            c = t.contains(needle)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit("clear"))


def classify_weather_codes(codes: Column) -> Column:
    """Class of an archive ``WeatherType`` cell; blank or unknown is clear."""
    return _classify(codes, CODE_CLASSES)


def classify_weather_text(text: Column) -> Column:
    """Class of a condition text such as ``Light Rain``; unknown text is clear."""
    return _classify(text, TEXT_CLASSES)


def weather_cost(weather: Column, costs: dict | None = None) -> Column:
    """Memory cost of a weather class; unknown or missing classes cost 0."""
    costs = costs or WEATHER_COSTS
    expr = None
    for label, cost in costs.items():
        cond = weather == label
        expr = F.when(cond, F.lit(float(cost))) if expr is None else expr.when(cond, F.lit(float(cost)))
    return expr.otherwise(F.lit(0.0))

"""Analog forecasting of road speeds on Spark.

The package turns a raw archive of travel-time sensor readings, weather
station archives and live feeds into weekly speed profiles, six-hour memory
scores, and percentile speed forecasts for the next 24 hours, found from the
past situations that most resemble the present.
"""

__version__ = "0.1.0"

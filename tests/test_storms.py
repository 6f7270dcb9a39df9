"""Storms and their effects by hand. Weather and speeds are made up for the test."""

from datetime import datetime, timedelta

from analogcast.operators.storms import storm_effects

DAY = datetime(2012, 1, 9)


def hour(h):
    return DAY + timedelta(hours=h)


def test_effects_by_hand(spark):
    weather = {1: "rain", 2: "fog", 3: "snow", 4: "clear", 5: "fog", 7: "rain"}  # no report at 6
    hourly = spark.createDataFrame([("A", hour(h), w) for h, w in weather.items()] + [("B", hour(2), "rain")], "station_code string, hour_ts timestamp_ntz, weather string")
    at = lambda h, minute: (DAY + timedelta(hours=h, minutes=minute), int((DAY - datetime(1970, 1, 1)).total_seconds()) // 300 + h * 12 + minute // 5)
    told = [(1, 1, 0, -4.0), (1, 3, 25, -9.0), (1, 3, 25, -9.0), (1, 3, 30, 2.0), (1, 5, 0, -1.0), (1, 6, 10, 0.0), (1, 6, 5, 3.0), (1, 7, 0, None), (2, 2, 0, -3.0), (3, 2, 0, -3.0)]
    residuals = spark.createDataFrame([(p, *at(h, m), r) for p, h, m, r in told], "pair_id long, snapped timestamp_ntz, tick long, residual double")
    nearest = spark.createDataFrame([(1, "A"), (2, "B")], "pair_id long, station_code string")
    got = sorted(map(tuple, storm_effects(residuals, nearest, hourly).collect()))
    assert got == [
        (1, hour(1), hour(3), "snow", 3, -7.333333, at(3, 30)[0]),  # 3:30 belongs to hour 4
        (1, hour(5), hour(5), "fog", 1, -1.0, at(6, 5)[0]),
        (2, hour(2), hour(2), "rain", 1, -3.0, None),
    ]

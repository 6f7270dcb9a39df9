"""Trip times on speeds written by hand."""

from datetime import datetime, timedelta

from analogcast.operators.departures import trip_minutes


def test_trip_minutes_cross_steps(spark):
    at = datetime(2012, 3, 12, 8)
    speeds = {1: [30.0, 60.0, 60.0, 0.0], 2: [60.0] * 30, 3: [50.0]}
    rows = [(p, i + 1, at + timedelta(minutes=5 * i), v) for p, vs in speeds.items() for i, v in enumerate(vs)]
    forecast = spark.createDataFrame(rows, "pair_id long, horizon int, ts timestamp_ntz, y50 double")
    segments = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 0.0)], "pair_id long, distance double")
    got = {(r.pair_id, r.step): (r.minutes, r.best_minutes) for r in trip_minutes(forecast, segments).collect()}
    # 2.5 miles in the first five minutes, the other 2.5 at a mile a minute; nobody arrives in the standstill.
    assert [got[1, s] for s in (1, 2, 3, 4)] == [(7.5, 5.0), (5.0, 5.0), (5.0, 5.0), (None, 5.0)]
    assert all(got[2, s] == (5.0, 5.0) for s in range(1, 31)) and len(got) == 34

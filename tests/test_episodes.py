"""Slowdown episodes and archived feed speeds on rows written by hand."""

from datetime import datetime, timedelta

from analogcast.operators.episodes import slowdown_episodes, tick_departures
from analogcast.plans import jobs
from analogcast.sinks.tables import newest_version


def test_episodes_end_at_other_ticks_and_long_gaps(spark):
    rows = [(1, 10, -20.0), (1, 10, -10.0), (1, 10, None), (1, 11, -15.01), (1, 12, -14.99), (1, 13, -16.0), (1, 19, -30.5), (1, 26, -15.0), (1, 27, None), (1, 28, -40.0), (2, 29, -15.0), (2, 30, 3.0)]
    got = slowdown_episodes(tick_departures(spark.createDataFrame(rows, "pair_id long, tick long, residual double")), 15, 30)
    at = lambda tick: datetime(1970, 1, 1) + timedelta(minutes=5 * tick)
    assert sorted(tuple(r) for r in got.drop("tick").collect()) == [
        (1, at(10), at(11), 2, -15.01),
        (1, at(13), at(19), 2, -30.5),
        (1, at(26), at(28), 2, -40.0),
        (2, at(29), at(29), 1, -15.0),
    ]


def test_feed_speeds_fill_the_archive_once(spark, tmp_path):
    # Payloads and readings made up for the test.
    landed = datetime(2012, 3, 12, 6)
    feed = "snapshot_id long, feed string, landed_at timestamp_ntz, body string"
    spark.createDataFrame(
        [
            (1, "recent", landed, '{"Start": "2012-03-12T00:00", "7": [50, null, 52], "8": null, "99": [1]}'),
            (2, "recent", landed, '{"Start": "2012-03-12T00:05", "7": [61, "62", 63]}'),
            (3, "recent", landed, "{"),
        ],
        feed,
    ).write.parquet(str(tmp_path / "feed_snapshots.parquet"))
    spark.createDataFrame([(4, "recent", landed + timedelta(hours=1), '{"Start": "2012-03-12T00:05", "7": [71]}')], feed).write.parquet(str(tmp_path / "feed_archive.parquet"))
    spark.createDataFrame([(7,), (8,)], "pair_id long").write.parquet(str(tmp_path / "segments.parquet"))
    readings = [(1, 7, "2012-03-12 05:51:00", "40"), (2, 7, "2012-03-12 05:45:00", "")]
    spark.createDataFrame(readings, "seq long, pair_id long, insert_time string, speed string").write.parquet(str(tmp_path / "readings.parquet"))
    got = jobs.live_speed_archiving(spark, str(tmp_path))
    at = lambda minute: datetime(2012, 3, 12, 5) + timedelta(minutes=minute)
    expected = [(at(45), 50.0, 1), (at(55), 62.0, 2), (at(60), 71.0, 4)]
    assert sorted((r.snapped, r.speed, r.snapshot_id) for r in got.collect()) == expected
    store = str(tmp_path / "store")
    for _ in range(2):
        stored = jobs.live_speed_archiving(spark, str(tmp_path), store)
        assert sorted((r.snapped, r.speed, r.snapshot_id) for r in stored.collect()) == expected
    assert [r.snapshot_id for r in spark.read.parquet(newest_version(spark, f"{store}/quarantine")).collect()] == [3]

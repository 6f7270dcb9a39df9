"""Feed payload parsing on small made-up snapshots, including broken ones."""

from datetime import datetime

from analogcast.sources import feeds


def _snapshots(spark, rows):
    return spark.createDataFrame(rows, "snapshot_id long, feed string, landed_at timestamp_ntz, body string")


def test_current_feed_rows(spark):
    t = datetime(2012, 3, 11, 23, 5)
    # Made-up payloads: a number, a numeric string, a 0/1 stale flag, and a truncated document.
    rows = [
        (1, "current", t, '{"lastUpdated": "Sun Mar 11 2012 23:01:03 GMT-0500", "pairData": {"5000": {"speed": "57", "stale": false}, "5001": {"speed": 61.5, "stale": 1}}}'),
        (2, "current", t, '{"lastUpdated": "Sun Mar 11 2012 23:06:03 GMT-0500", "pairData": {"5000": {"spe'),
    ]
    out = feeds.current_feed_rows(_snapshots(spark, rows))
    got = sorted((r["pair_id"], r["speed"], r["stale"], r["as_of"]) for r in out.rows.collect())
    assert got == [(5000, 57.0, False, datetime(2012, 3, 11, 23, 1, 3)), (5001, 61.5, True, datetime(2012, 3, 11, 23, 1, 3))]
    assert [r["snapshot_id"] for r in out.quarantine.collect()] == [2]


def test_recent_feed_rows(spark):
    t = datetime(2012, 3, 11, 23, 5)
    # Made-up payload: a list with a null, a null value and a value that is not a list.
    rows = [(3, "recent", t, '{"Start": "2012-03-11T17:05:00", "5000": [60, null, 55], "5001": null, "5002": "n/a"}')]
    out = feeds.recent_feed_rows(_snapshots(spark, rows)).rows
    got = sorted((r["pair_id"], r["pos"], r["age"], r["speed"]) for r in out.collect())
    assert got == [(5000, 0, 2, 60.0), (5000, 1, 1, None), (5000, 2, 0, 55.0)]
    assert {r["start"] for r in out.collect()} == {datetime(2012, 3, 11, 17, 5)}

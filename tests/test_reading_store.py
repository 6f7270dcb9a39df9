"""Stored readings against the raw archive: profiles from counts, files that land later, and restarts."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from analogcast.functions.timegrid import with_grid_keys
from analogcast.operators import profile as P
from analogcast.plans import jobs
from analogcast.sources.reading_store import ReadingStore
from analogcast.sources.readings import clean_readings, typed_lines
from analogcast.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def landed(spark, small_dir, tmp_path_factory):
    """The archive in two files, of which only the first has landed yet."""
    folder = tmp_path_factory.mktemp("landed")
    raw = read_table(spark, small_dir, "readings").withColumn("part", F.when(F.col("seq") % 7 == 3, 2).otherwise(1))
    for part in (1, 2):
        raw.filter(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{folder}/wait{part}")
    return folder


def test_counts_add_up_to_a_full_build(spark, small_dir, landed, tmp_path):
    segments = read_table(spark, small_dir, "segments")
    archive, store = tmp_path / "readings.parquet", ReadingStore(spark, str(tmp_path / "store"))
    archive.mkdir()
    assert ReadingStore(spark, str(tmp_path / "none")).clean.collect() == []
    raw = None
    for part in (1, 2):
        for file in (landed / f"wait{part}").glob("*.parquet"):
            (archive / f"{part}.parquet").write_bytes(file.read_bytes())
        for _ in range(2):  # the second run finds nothing new
            store.take_in(str(archive))
        new = spark.read.parquet(str(landed / f"wait{part}"))
        raw = new if raw is None else raw.unionByName(new)
        clean = clean_readings(raw, segments).clean
        assert rows(store.clean.join(segments, "pair_id", "left_semi").select("seq", "pair_id", "ts", "speed")) == rows(clean.select("seq", "pair_id", "ts", "speed"))
        moment = datetime(2012, 2, 5, 23, 59) if part == 1 else None
        assert rows(store.profile(segments, moment)) == (full := rows(P.build_weekly_profile(clean, moment)))
        refreshed = rows(store.refresh_profiles(segments))
    assert refreshed == full
    assert store.quarantine.filter("reason = 'unparseable_time'").count() == typed_lines(raw).filter("reason = 'unparseable_time'").count()


def test_a_date_range_reads_its_days_only(spark, small_dir, tmp_path, capsys):
    store = ReadingStore(spark, str(tmp_path / "store")).take_in(f"{small_dir}/readings.parquet")
    start, end = datetime(2012, 1, 5, 6), datetime(2012, 1, 6)
    part = store.in_range(start, end)
    part.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters" in plan and "(day#" in plan.split("PartitionFilters")[1].split("\n")[0]
    clean = with_grid_keys(typed_lines(read_table(spark, small_dir, "readings")).filter("reason IS NULL"))
    assert rows(part.select("seq")) == rows(clean.filter(F.col("snapped").between(F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz"))).select("seq"))


def test_weekly_moves_match_profiles_built_for_each_week(spark, small_dir, tmp_path):
    got = {(r.pair_id, r.week_end): (r.new_readings, r.moved_cells, r.largest_move) for r in jobs.profile_upkeep(spark, small_dir, str(tmp_path)).collect()}
    clean = clean_readings(read_table(spark, small_dir, "readings"), read_table(spark, small_dir, "segments")).clean.cache()
    weeks = [datetime(2011, 12, 26), datetime(2012, 1, 2), datetime(2012, 1, 9)]
    before = {}
    for week in weeks:
        so_far = clean.filter(F.col("snapped") < F.lit(week).cast("timestamp_ntz"))
        new = {r.pair_id: r.n for r in so_far.filter(F.col("snapped") >= F.lit(week).cast("timestamp_ntz") - F.expr("INTERVAL 7 DAYS")).groupBy("pair_id").agg(F.count("speed").alias("n")).collect()}
        now = {}
        for r in P.build_weekly_profile(so_far).collect():
            now.setdefault(r.pair_id, {})[r.dow, r.slot] = r.p50
        for pair, cells in now.items():
            moves = [abs(v - before[pair][k]) for k, v in cells.items()] if pair in before else None
            assert got[pair, week] == (new.get(pair, 0), moves and sum(m > 0 for m in moves), moves and max(moves))
        assert {p for p, w in got if w == week} == set(now)
        before = now
    newest = clean.agg(F.max("snapped")).first()[0]
    assert newest < max(w for _, w in got) <= newest + timedelta(days=7)

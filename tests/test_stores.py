"""Tables that jobs store are read back unchanged."""

from pyspark.sql import functions as F

from analogcast.plans import jobs


def test_jobs_store_their_tables(spark, small_dir, tmp_path):
    for name in ("segment_ceilings", "station_assignment", "station_archive_merge"):
        job = getattr(jobs, name)
        plain = job(spark, small_dir)
        stored = job(spark, small_dir, store=str(tmp_path / name))
        assert stored.schema.names == plain.schema.names
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, plain.collect())), name


def test_features_are_exported_per_segment(spark, small_dir, tmp_path):
    out = str(tmp_path / "csv")
    features = jobs.reading_features(spark, small_dir, csv_folder=out)
    exported = spark.read.option("header", True).option("inferSchema", True).csv(out)
    assert exported.count() == features.count()
    assert exported.select("pair_id").distinct().count() == features.select("pair_id").distinct().count()


def test_only_new_segments_gain_profiles(spark, small_dir, tmp_path):
    whole = jobs.weekly_profile(spark, small_dir).cache()
    kept = whole.agg({"pair_id": "min"}).first()[0]
    # A stored row that no build would give shows that stored segments stay as they are.
    stored = whole.filter(whole.pair_id == kept).withColumn("p50", F.lit(-1.0))
    expected = sorted(whole.filter(whole.pair_id != kept).unionByName(stored).collect())
    assert sorted(jobs.profile_merge(spark, small_dir, stored=stored).collect()) == expected
    folder = str(tmp_path / "profiles")
    stored.write.parquet(folder)
    for _ in range(2):
        assert sorted(jobs.weekly_profile(spark, small_dir, store=folder).collect()) == expected

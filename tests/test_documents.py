"""Document sinks: written and read back."""

import gzip
import io
import json
import os

from pyspark.sql import functions as F

from analogcast.plans import jobs


def test_report_documents_written_gzipped(spark, small_dir, tmp_path):
    out = str(tmp_path / "reports")
    docs = jobs.report_documents(spark, small_dir, start="2012-03-01 00:00:00", end="2012-03-05 00:00:00", out_dir=out, run_label="r1")
    files = [f for f in os.listdir(os.path.join(out, "run=r1")) if f.endswith(".gz")]
    assert files
    lines = []
    for f in files:
        with gzip.open(os.path.join(out, "run=r1", f), "rt") as fh:
            lines += [json.loads(line) for line in fh if line.strip()]
    assert len(lines) == docs.count()
    report = jobs.history_report(spark, small_dir, start="2012-03-01 00:00:00", end="2012-03-05 00:00:00")
    total = 0
    for doc in lines:
        assert doc["Start"] == "2012-03-01T00:00:00" and doc["End"] == "2012-03-05T00:00:00"
        (key,) = [k for k in doc if k not in ("Start", "End")]
        assert len(doc[key]["speed"]) == len(doc[key]["insert_time"])
        assert doc[key]["insert_time"] == sorted(doc[key]["insert_time"])
        assert all(s == "null" or s <= 85 for s in doc[key]["speed"])
        total += len(doc[key]["speed"])
    assert total == report.count()


def test_profile_store_appends_only_new_segments(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    store = str(tmp_path / "profiles")
    built = jobs.weekly_profile(spark, small_dir)
    ids = sorted(r[0] for r in built.select("pair_id").distinct().collect())
    # Seed the store with one segment whose stored values differ from a fresh build.
    seeded = built.filter(F.col("pair_id") == ids[0]).withColumn("p50", F.lit(-1.0))
    seeded.write.partitionBy("pair_id").parquet(store)
    out = jobs.weekly_profile(spark, small_dir, store=store)
    assert out.count() == built.count()
    assert out.filter(F.col("pair_id") == ids[0]).filter(F.col("p50") != -1.0).count() == 0
    again = jobs.weekly_profile(spark, small_dir, store=store)
    assert again.count() == built.count()


def test_clean_readings_written_by_day_read_back(spark, small_dir, tmp_path):
    from analogcast.sinks.tables import write_clean_readings

    clean = jobs.clean_readings(spark, small_dir)
    out = str(tmp_path / "clean")
    write_clean_readings(clean, out)
    back = spark.read.parquet(out).drop("day").select(*clean.columns)
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def test_features_written_and_read_back(spark, small_dir, tmp_path):
    from analogcast.sinks.tables import write_features

    feats = jobs.reading_features(spark, small_dir)
    out = str(tmp_path / "features")
    write_features(feats, out)
    assert spark.read.parquet(out).count() == feats.count()

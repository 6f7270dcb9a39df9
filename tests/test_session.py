"""Session settings that jobs over large tables need."""

from analogcast.plans.pipeline import Pipeline

SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
SCANNED = "spark.sql.files.maxPartitionBytes"


def test_large_shuffles_get_more_partitions_unless_the_session_names_a_number(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "12")
    Pipeline(session, small_dir)
    assert int(session.conf.get(SETTING)) >= 1000
    session.conf.set(SETTING, "30")
    Pipeline(session, small_dir)
    assert session.conf.get(SETTING) == "30"


def test_a_task_scans_few_bytes_of_a_table_unless_the_session_names_a_number(spark, small_dir):
    session = spark.newSession()
    Pipeline(session, small_dir)
    assert session.conf.get(SCANNED) == "8m"
    session.conf.set(SCANNED, "64m")
    Pipeline(session, small_dir)
    assert session.conf.get(SCANNED) == "64m"

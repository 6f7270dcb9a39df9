"""Session settings the jobs expect, and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "analogcast", extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    Wall-clock times are handled as ``timestamp_ntz``; the session zone is
    pinned to UTC so conversions at the edges are stable.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


SHUFFLE_PARTITIONS = 1024
# Readings and counts of speeds take a few bytes a row in files, and up to a hundred times as much in a sort or a group.
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": "8m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m"}
FILE_ROWS = 1_000_000


def divide_shuffles(spark: SparkSession) -> None:
    """Let scans and shuffles of large tables have more partitions, so that a task's share does not grow with the input.

    Adaptive execution merges small partitions again but can't divide large ones that a sort or a group needs whole. A
    session that names numbers of its own keeps them.
    """
    for name, size in TASK_BYTES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, size)
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if spark.conf.get(setting, None) is None:
        spark.conf.set(setting, max(SHUFFLE_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, if set."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(value)
        return value
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate that several stages read.

    With a checkpoint folder configured the frame is written there as Parquet:
    a lost executor costs no recompute from the raw archive, each reader scans
    only the columns it needs, and Spark plans joins by the table's real size.
    Without one it is persisted to memory and local disk.
    """
    folder = checkpoint_dir(df.sparkSession)
    if not folder:
        return df.persist(StorageLevel.MEMORY_AND_DISK)
    path = f"{folder}/table-{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", FILE_ROWS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder; set ``fallback`` only when none is configured."""
    current = checkpoint_dir(spark)
    if current:
        spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any file system that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isFile()


def file_version(spark: SparkSession, path: str) -> str:
    """Size and time of a single file; empty for a folder, to which files are added."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    status = target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target)
    return f"{status.getLen()}-{status.getModificationTime()}" if status.isFile() else ""


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any file system that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder, on any file system that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [f.getPath().getName() for f in target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)]


def work_folder(spark: SparkSession, name: str, source: str) -> str:
    """A folder for a job's state and output under the shared checkpoint folder.

    The folder is named after the job and its source, so restarts over the same
    source resume from their checkpoint and other sources never share it.

    ``spark.checkpoint.dir`` or the session must name one.
    """
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a shared folder for jobs that keep state")
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:12]
    return os.path.join(base, f"{name}-{tag}")

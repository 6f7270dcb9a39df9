"""Files that land in a folder, taken in once each."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from analogcast.session import is_file


def take_in_batches(spark: SparkSession, landed: str, folder: str, add: Callable[[DataFrame, int], None], bytes_per_batch: int | None = None) -> None:
    """Hands the Parquet files that landed since the last run to ``add(batch, batch_id)``, in any order.

    ``landed`` is the folder that files land in, or one landed file. The checkpoint in ``folder`` remembers what was taken
    in; a batch that broke off comes again with the same ``batch_id`` and files.
    """
    reader = spark.readStream.schema(spark.read.parquet(landed).schema)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if is_file(spark, landed):
        # A table landed as one file: watch its folder for that file name.
        landed, name = os.path.split(landed)
        reader = reader.option("pathGlobFilter", name)
    started = reader.parquet(landed).writeStream.foreachBatch(add).option("checkpointLocation", os.path.join(folder, "checkpoint"))
    started.trigger(availableNow=True).start().awaitTermination()

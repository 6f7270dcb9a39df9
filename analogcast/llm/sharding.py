"""Contiguous shards of nearly equal size.

Rows are put in order over many partitions. The partitions' byte totals, added up in order, say where each partition
begins in the whole; a running sum inside it then gives every row its place, and the places are cut at equal targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def contiguous_shards(rows: DataFrame, shards: int, size: str, order: list[str]) -> DataFrame:
    """``rows`` plus ``shard``, from 0 to ``shards - 1``, and ``slot``, the row's number in its shard.

    In the order of the columns ``order`` (nulls first) each shard holds the next run of rows whose ``size`` is a
    ``shards``-th of the whole; it is off by less than one row. Sizes are above 0. Rows equal in all of ``order`` may
    swap places. Input columns called ``shard`` or ``slot`` are replaced. Pass narrow rows: they are sorted and written
    to the checkpoint folder once.
    """
    rows = rows.drop("shard", "slot")
    ordered = rows.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = ordered.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count("*").alias("_rows"))
    # One row for each partition, however many rows there are.
    offsets = totals.select("_part", F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows"))
    whole = ordered.agg(F.sum(size)).first()[0] or 1
    inside = Window.partitionBy("_part").orderBy(*order)
    placed = ordered.join(F.broadcast(offsets), "_part").select(
        *rows.columns,
        (F.col("_bytes") + F.sum(size).over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size)).alias("_at"),
        (F.col("_rows") + F.row_number().over(inside) - 1).alias("_row"),
    )
    placed = placed.withColumn("shard", F.floor(F.col("_at").cast("decimal(38,0)") * shards / F.lit(whole)).cast("int")).checkpoint()
    starts = placed.groupBy("shard").agg(F.min("_row").alias("_start"))
    return placed.join(F.broadcast(starts), "shard").select(*rows.columns, "shard", (F.col("_row") - F.col("_start")).alias("slot"))

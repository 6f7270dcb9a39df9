"""Flat token files: ids of two or four bytes, lowest first, an end-of-document id after each document, no index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Kinds of token by their bytes.
KINDS = {2: "<u2", 4: "<u4"}
# Tokens of a block: the unit of the scan, whatever the length of files and documents.
BLOCK_TOKENS = 1 << 20


def write_token_files(packed: DataFrame, path: str, end_id: int, token_bytes: int = 4, ids: str = "packed") -> None:
    """Writes a file for each partition of ``packed``, whose column ``ids`` has binary ids of ``token_bytes`` bytes.

    The end-of-document id takes the place of the line end of a text file. Null or empty ids make an empty document.
    """
    end = np.array([end_id], KINDS[token_bytes]).tobytes().decode("latin-1")
    packed.select(F.col(ids).cast("string")).write.option("encoding", "ISO-8859-1").option("lineSep", end).text(path)


def count_document_tokens(spark: SparkSession, path: str, end_id: int, token_bytes: int = 4) -> DataFrame:
    """One row per document in the flat files at ``path``: ``file``, ``document``, ``first_token`` and ``n_tokens``.

    ``document`` numbers a file's documents from 0, ``first_token`` is where one begins, and ``n_tokens`` leaves the
    end-of-document id out. Tokens after the last such id are a document too; two ids in a row hold an empty one.
    A file is a whole number of tokens and under 2 GB, as Spark reads binary files whole.

    Files are cut into blocks. Each block is searched for the id by itself; running totals over a file's blocks then
    say how many documents came before a block and where the one that reaches into it began.
    """
    size = token_bytes * BLOCK_TOKENS
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).where("length > 0")
    starts = F.expr(f"explode(sequence(0L, length - 1, {size}L))")
    blocks = files.select("path", "length", "content", starts.alias("at")).select(
        F.col("path").alias("file"), (F.col("at") / token_bytes).cast("long").alias("block"), (F.col("length") / token_bytes).cast("long").alias("tokens"), F.expr(f"substring(content, CAST(at AS INT) + 1, {size})").alias("raw")
    )
    ends = blocks.mapInArrow(lambda batches: _ends(batches, end_id, KINDS[token_bytes]), "file string, block long, tokens long, ends array<bigint>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # An end after the last token closes a document that has no id of its own.
    last = F.when((F.col("block") + BLOCK_TOKENS >= F.col("tokens")) & (F.coalesce(F.element_at("ends", -1), F.lit(-1)) != F.col("tokens") - 1), F.array("tokens")).otherwise(F.array().cast("array<bigint>"))
    stitched = ends.withColumn("ends", F.concat("ends", last)).select(
        "file",
        "ends",
        F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.max(F.array_max("ends")).over(before) + 1, F.lit(0)).alias("begun"),
    )
    starts = F.expr("concat(array(begun), transform(slice(ends, 1, greatest(size(ends) - 1, 0)), e -> e + 1))")
    each = stitched.where(F.size("ends") > 0).select("file", "documents", F.posexplode(F.arrays_zip(starts.alias("start"), F.col("ends").alias("end"))).alias("i", "span"))
    return each.select("file", (F.col("documents") + F.col("i")).alias("document"), F.col("span.start").alias("first_token"), (F.col("span.end") - F.col("span.start")).alias("n_tokens"))


def _ends(batches, end_id: int, kind: str):
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            raw = row.column("raw")[0].as_buffer()
            ends = np.flatnonzero(np.frombuffer(raw, kind) == end_id) + row.column("block")[0].as_py()
            lists = pa.ListArray.from_arrays(pa.array([0, len(ends)], pa.int32()), pa.array(ends, pa.int64()))
            yield pa.RecordBatch.from_arrays([*row.columns[:3], lists], names=["file", "block", "tokens", "ends"])

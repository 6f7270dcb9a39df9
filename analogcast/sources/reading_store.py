"""Readings taken in once: typed lines by day, and counts of speeds that add up to a profile of any moment.

Landed archive files are read as a stream, so each line is parsed once, also after a restart. A batch is written into
folders of its own and counts from the moment it is recorded as complete; one that broke off leaves nothing behind that
readers see. Lines of all segments are kept. The catalog is applied by the reader, so that it may change.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from analogcast.config import DEFAULT_PARAMS, ForecastParams
from analogcast.functions.timegrid import with_grid_keys
from analogcast.operators import profile as P
from analogcast.session import FILE_ROWS, path_exists
from analogcast.sources.landing import take_in_batches
from analogcast.sources.readings import CLEAN_COLUMNS, date_range, typed_lines

COUNT_COLUMNS = ("pair_id", "day", "dow", "slot", "speed", "n")
COUNT_SCHEMA = "pair_id long, day date, dow int, slot int, speed double, n long"
LINE_SCHEMA = (
    "seq long, pair_id long, ts timestamp_ntz, snapped timestamp_ntz, tick long, week_slot int, dow int, slot int, speed double, "
    "insert_time string, speed_text string, reason string, day date"
)


def speed_counts(clean: DataFrame) -> DataFrame:
    """How often each speed occurs per segment, day and slot. Counts of different readings add up."""
    known = clean.filter(F.col("speed").isNotNull())
    return known.groupBy("pair_id", "day", "dow", "slot", "speed").agg(F.count(F.lit(1)).alias("n")).select(*COUNT_COLUMNS)


@dataclass(frozen=True)
class ReadingStore:
    """The stored readings in ``folder``, which all executors share."""

    spark: SparkSession
    folder: str

    def _path(self, table: str) -> str:
        return os.path.join(self.folder, table)

    def take_in(self, landed: str) -> ReadingStore:
        """Adds the lines of all files at ``landed`` (a folder or one file) that were not taken in before."""

        def add(batch: DataFrame, batch_id: int) -> None:
            done = self._path("batches")
            if path_exists(self.spark, done) and not self.spark.read.parquet(done).filter(F.col("batch_id") == batch_id).isEmpty():
                return
            part = f"batch_id={batch_id}/part={uuid.uuid4().hex}"
            # Usable lines have no text any more, the others no day. One pass over the batch types and writes both.
            lines, used = with_grid_keys(typed_lines(batch)), F.col("reason").isNull()
            by_day = lines.select(*CLEAN_COLUMNS, F.when(~used, F.col("insert_time")).alias("insert_time"), F.when(~used, F.col("speed_text")).alias("speed_text"), "reason", F.when(used, F.to_date("snapped")).alias("day"))
            by_day.hint("rebalance", "day").sortWithinPartitions("day", "pair_id", "tick").write.option("maxRecordsPerFile", FILE_ROWS).partitionBy("day").parquet(os.path.join(self._path("lines"), part))
            typed = self.spark.read.schema(by_day.schema).parquet(os.path.join(self._path("lines"), part)).filter(used)
            speed_counts(typed).sortWithinPartitions("pair_id").write.option("maxRecordsPerFile", FILE_ROWS).parquet(os.path.join(self._path("counts"), part))
            self.spark.createDataFrame([(batch_id, part.partition("part=")[2])], "batch_id long, part string").coalesce(1).write.mode("append").parquet(done)

        take_in_batches(self.spark, landed, self.folder, add)
        return self

    def _table(self, name: str, schema: str) -> DataFrame:
        """The complete batches of a table."""
        if not path_exists(self.spark, self._path("batches")):
            return self.spark.createDataFrame([], schema)
        parts = [r.part for r in self.spark.read.parquet(self._path("batches")).select("part").collect()]
        return self.spark.read.schema(f"{schema}, batch_id long, part string").parquet(self._path(name)).filter(F.col("part").isin(parts)).drop("part")

    @property
    def clean(self) -> DataFrame:
        """Typed readings of all segments; a filter on ``day`` reads the folders of those days only."""
        return self._table("lines", LINE_SCHEMA).filter(F.col("reason").isNull()).select(*CLEAN_COLUMNS, "day")

    @property
    def quarantine(self) -> DataFrame:
        """Lines that can't be used, with the reason."""
        return self._table("lines", LINE_SCHEMA).filter(F.col("reason").isNotNull()).select("seq", "pair_id", "insert_time", F.col("speed_text").alias("speed"), "reason")

    def in_range(self, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
        """Typed readings with ``start <= snapped <= end``, from the folders of these days."""
        found = date_range(self.clean, start, end)
        if start is not None:
            found = found.filter(F.col("day") >= start.date())
        return found if end is None else found.filter(F.col("day") <= end.date())

    def counts(self, as_of: datetime | None = None) -> DataFrame:
        """Speed counts of the readings up to ``as_of``: those of whole days as stored, those of its own day counted anew."""
        stored = self._table("counts", COUNT_SCHEMA)
        if as_of is None:
            return stored.select(*COUNT_COLUMNS)
        day = as_of.date()
        # A reading just before midnight is snapped to the next day.
        last = self.clean.filter(F.col("day").between(day, day + timedelta(days=1)) & (F.col("ts") <= F.lit(as_of).cast("timestamp_ntz")))
        return stored.filter(F.col("day") < day).select(*COUNT_COLUMNS).unionByName(speed_counts(last))

    def profile(self, segments: DataFrame, as_of: datetime | None = None, params: ForecastParams = DEFAULT_PARAMS) -> DataFrame:
        """The weekly profile of the catalog's segments from all readings up to ``as_of``, made from counts."""
        known = self.counts(as_of).join(segments.select("pair_id").distinct(), "pair_id", "left_semi")
        return P.profile_of_counts(known, params)

    def refresh_profiles(self, segments: DataFrame, params: ForecastParams = DEFAULT_PARAMS) -> DataFrame:
        """The stored profiles, after those of segments with newer readings were built again from counts.

        Each refresh adds the rows of its segments; the newest of a segment count.
        """
        newest = self._table("counts", COUNT_SCHEMA).groupBy("pair_id").agg(F.max("batch_id").alias("batch_id"))
        newest = newest.join(segments.select("pair_id").distinct(), "pair_id", "left_semi")
        path = self._path("profiles")
        if path_exists(self.spark, path):
            stored = self.spark.read.parquet(path).groupBy("pair_id").agg(F.max("batch_id").alias("_stored"))
            newest = newest.join(stored, "pair_id", "left").filter(F.col("_stored").isNull() | (F.col("batch_id") > F.col("_stored"))).drop("_stored")
        if not path_exists(self.spark, path) or not newest.isEmpty():
            built = P.profile_of_counts(self.counts().join(newest, "pair_id", "left_semi"), params)
            built.join(newest, "pair_id").write.mode("append").parquet(path)
        rows = self.spark.read.parquet(path)
        latest = rows.groupBy("pair_id").agg(F.max("batch_id").alias("batch_id"))
        return rows.join(latest, ["pair_id", "batch_id"], "left_semi").select(*P.PROFILE_COLUMNS)

"""How far usual speeds move from week to week, from stored speed counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from analogcast.config import DEFAULT_PARAMS, ForecastParams
from analogcast.operators.profile import fill_profile, smooth_profile


def week_end_of(day: Column) -> Column:
    """The first Monday after a day."""
    return F.date_add(day, 7 - F.weekday(day))


def weekly_moves(counts: DataFrame, newest_day: DataFrame, params: ForecastParams = DEFAULT_PARAMS) -> DataFrame:
    """For each segment and week end, the new readings of the week and how many cell medians moved, and how far.

    ``counts`` has ``pair_id, day, dow, slot, speed, n``; ``newest_day`` one row with the last day that any segment has a
    reading on. The profile at a week's end is made from all days before it. It can only have moved in weeks with new
    readings, so others get zeros without a profile of their own. A segment's first week has no earlier profile: null.
    """
    cell, segment = ["pair_id", "dow", "slot"], Window.partitionBy("pair_id").orderBy("week_end")
    speeds = counts.groupBy(*cell, week_end_of(F.col("day")).alias("week_end"), "speed").agg(F.sum("n").alias("n"))
    weeks = speeds.groupBy("pair_id", "week_end").agg(F.sum("n").alias("new_readings"), F.sum(F.col("speed") * F.col("n")).alias("_sum"))
    weeks = weeks.select(
        "pair_id", "week_end", "new_readings", F.row_number().over(segment).alias("k"), (F.sum("_sum").over(segment) / F.sum("new_readings").over(segment)).alias("mean_speed"), F.count("*").over(Window.partitionBy("pair_id")).alias("last")
    )
    # A cell's median over all weeks so far holds until the next week in which the cell has readings.
    so_far = Window.partitionBy(*cell).orderBy("k").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    medians = speeds.join(weeks.select("pair_id", "week_end", "k", "last"), ["pair_id", "week_end"]).select(*cell, "k", "last", F.percentile("speed", F.lit(0.5), F.col("n")).over(so_far).alias("p50")).distinct()
    until = F.coalesce(F.lead("k").over(Window.partitionBy(*cell).orderBy("k")) - 1, "last")
    held = medians.withColumn("_until", until).select(*cell, "p50", F.explode(F.sequence("k", "_until")).alias("k")).join(weeks.select("pair_id", "k", "mean_speed"), ["pair_id", "k"])
    # Each week of a segment is a profile of its own.
    profiles = smooth_profile(fill_profile(held.withColumn("pair_id", F.struct("pair_id", "k")), ["p50"]), params, ["p50"]).select("pair_id.pair_id", "pair_id.k", "dow", "slot", "p50")
    move = F.abs(F.col("p50") - F.lag("p50").over(Window.partitionBy(*cell).orderBy("k")))
    moves = profiles.withColumn("move", move).groupBy("pair_id", "k").agg(F.count_if(F.col("move") > 0).cast("int").alias("moved_cells"), F.max("move").alias("largest_move"))

    spans = weeks.groupBy("pair_id").agg(F.min("week_end").alias("first")).crossJoin(F.broadcast(newest_day.select(week_end_of(F.first(newest_day.columns[0])).alias("end"))))
    every = spans.select("pair_id", "first", F.explode(F.sequence("first", "end", F.expr("INTERVAL 7 DAYS"))).alias("week_end"))
    told = every.join(weeks.join(moves, ["pair_id", "k"]), ["pair_id", "week_end"], "left")
    later = F.col("week_end") > F.col("first")
    return told.select(
        "pair_id",
        F.col("week_end").cast("timestamp_ntz").alias("week_end"),
        F.coalesce("new_readings", F.lit(0)).cast("long").alias("new_readings"),
        F.when(later, F.coalesce("moved_cells", F.lit(0))).alias("moved_cells"),
        F.when(later, F.coalesce("largest_move", F.lit(0.0))).alias("largest_move"),
    )

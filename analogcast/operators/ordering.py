"""Exact ranks inside very large groups without sorting a group in one task.

A rank inside a group normally needs one window partition per group, so a
segment holding a third of the archive would be sorted by a single task.
Instead rows are split into ordered buckets (days of readings, or score
ranges); bucket sizes are counted with a partial aggregation, turned into
running offsets on the small count table, and each bucket is ranked on its
own. The result equals ``row_number()`` over the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from analogcast.session import materialize


def rank_in_buckets(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order: Sequence[str],
    out: str = "row_no",
    between: tuple[str, str] | None = None,
) -> DataFrame:
    """Zero-based rank of each row within ``keys`` by ``order``.

    ``bucket`` must be non-decreasing in ``order`` within a group, and ``order``
    must be unique within a group so ranks are deterministic.

    ``between`` names two columns with one value per group: only rows with
    ``first <= rank < second`` are returned, and buckets without any are left
    out before rows are dealt out and sorted.
    """
    keys = list(keys)
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    running = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_bn").over(running), F.lit(0)).alias("_off"), "_bn")
    if between:
        # Stored first, so that the rows meet a table of known size.
        offsets = materialize(offsets)
    rows = tagged.join(offsets, [*keys, "_bucket"])
    if between:
        low, high = map(F.col, between)
        rows = rows.filter((F.col("_off") < high) & (F.col("_off") + F.col("_bn") > low))
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    ranked = rows.withColumn(out, (F.row_number().over(inner) - 1 + F.col("_off")).cast("int")).drop("_bucket", "_off", "_bn")
    return ranked.filter((F.col(out) >= low) & (F.col(out) < high)) if between else ranked


def quantile_cuts(score: str, n_buckets: int, accuracy: int = 1000) -> Column:
    """Aggregate: up to ``n_buckets - 1`` approximate cut points of a group's scores.

    Bucket boundaries only balance the work; exactness of ranks does not depend on them.
    """
    fractions = [i / n_buckets for i in range(1, n_buckets)]
    return F.array_distinct(F.percentile_approx(score, fractions, accuracy))


def bucket_of(score: Column, cuts: Column, n_buckets: int) -> Column:
    """Index of the score range a value falls in: the number of the ascending ``cuts`` below it, found by halving."""
    below = F.lit(0)
    for step in (1 << i for i in reversed(range((n_buckets - 1).bit_length()))):
        below = below + F.when(F.get(cuts, below + (step - 1)) < score, step).otherwise(0)
    return below

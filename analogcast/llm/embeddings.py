"""Near-duplicate vectors by cosine, compared exactly.

Vectors are turned onto the principal axes of a sample, so that a few leading coordinates carry most of each product.
Unit vectors of a high cosine have near leading coordinates: bins of that coordinate meet only themselves and their
neighbours, tile by tile. Inside a pair of tiles the products grow by a few coordinates at a time, and a pair of
vectors is dropped as soon as the norms of what is left can't lift it to the threshold.
"""

from __future__ import annotations

from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .forest import Forest

# Vectors that the axes are fitted to; any axes give the same result.
SAMPLE = 4096
TILE = 2048
# Coordinates added at a time, and pairs held at a time.
STEP = 16
PAIRS = 1 << 18


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: ``id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their labels are equal and their cosine in double precision is at least
    ``threshold``, which must be over 0. ``n_links`` counts the linked others, ``component_id`` is the smallest id
    that links lead to, and ``kept`` marks the vector of that id. Vectors without a label, null, empty or zero ones,
    those with null, NaN or infinite parts and those of other lengths link with nothing. Equal vectors of a label are
    compared once and counted as often as they occur. Columns other than the three are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold lies above 0 and at most at 1")
    sound = F.expr("label IS NOT NULL AND forall(v, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('inf')) AND exists(v, x -> x <> 0)")
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("v")).withColumn("v", F.when(sound, F.col("v")))
    nodes = rows.where("v IS NOT NULL").groupBy("label", "v").agg(F.min("id").alias("node"), F.count("*").alias("copies")).checkpoint()

    axes = _axes([r.v for r in nodes.select("v").orderBy(F.xxhash64("node")).limit(SAMPLE).collect()])
    width = sqrt(2 - 2 * threshold) + 1e-6
    binned = nodes.mapInPandas(lambda frames: _bins(frames, axes, width), "node long, size int, bin int")
    binned = nodes.join(binned, "node").withColumn("block_hash", F.xxhash64("node"))
    blocks = binned.groupBy("label", "size", "bin").agg(F.ceil(F.count("*") / TILE).cast("int").alias("n"))
    beside = lambda d, name: blocks.select("label", "size", (F.col("bin") - d).alias("bin"), F.col("n").alias(name))
    blocks = blocks.join(beside(1, "n_next"), ["label", "size", "bin"], "left").join(beside(-1, "n_before"), ["label", "size", "bin"], "left")
    tiles = F.expr("""explode(concat(
        transform(sequence(0, n - 1), o -> named_struct('bin', bin, 'next', bin, 'a', least(o, block), 'b', greatest(o, block), 'right', o < block)),
        if(n_next IS NULL, array(), transform(sequence(0, coalesce(n_next, 1) - 1), o -> named_struct('bin', bin, 'next', bin + 1, 'a', block, 'b', o, 'right', false))),
        if(n_before IS NULL, array(), transform(sequence(0, coalesce(n_before, 1) - 1), o -> named_struct('bin', bin - 1, 'next', bin, 'a', o, 'b', block, 'right', true)))))""")
    dealt = binned.join(blocks, ["label", "size", "bin"]).withColumn("block", F.expr("CAST(pmod(block_hash, n) AS INT)")).select("label", "size", "node", "copies", "v", tiles.alias("tile"))
    dealt = dealt.select("label", "size", "tile.bin", "tile.next", "tile.a", "tile.b", "tile.right", "node", "copies", "v")
    found = dealt.groupBy("label", "size", "bin", "next", "a", "b").applyInArrow(lambda table: _compare(table, axes, threshold), "node long, links long, other long").checkpoint()

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = nodes.join(links, "node", "left").join(connected_components(found.where("other IS NOT NULL"), "node", "other").withColumnRenamed("component", "c"), "node", "left")
    named = named.select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("c", "node").alias("component_id"))
    out = rows.join(named, ["label", "v"], "left").select(F.col("id").alias(id), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.col(id) == F.col("component_id"))


def _axes(sample: list[list[float]]) -> dict[int, np.ndarray]:
    """Principal axes for each length of vector in the sample, the strongest first."""
    by_size: dict[int, list] = {}
    for v in sample:
        by_size.setdefault(len(v), []).append(v)
    out = {}
    for size, rows in by_size.items():
        unit = _unit(np.array(rows, float))[0]
        out[size] = np.linalg.eigh(np.cov(unit.T).reshape(size, size) if len(unit) > 1 else np.eye(size))[1][:, ::-1]
    return out


def _unit(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    return rows / norms[:, None], norms


def _turned(unit: np.ndarray, axes: dict[int, np.ndarray]) -> np.ndarray:
    return unit @ axes[unit.shape[1]] if unit.shape[1] in axes else unit


def _bins(frames, axes: dict[int, np.ndarray], width: float):
    import pandas as pd

    for frame in frames:
        sizes = frame["v"].map(len)
        for size in sizes.unique():
            own = frame[sizes == size]
            lead = _turned(_unit(np.array(own["v"].tolist(), float))[0], axes)[:, 0]
            yield pd.DataFrame({"node": own["node"], "size": size, "bin": np.floor(lead / width).astype(int)})


def _compare(table: pa.Table, axes: dict[int, np.ndarray], threshold: float) -> pa.Table:
    """Links between the left and the right rows of a pair of tiles, or among the rows of one tile."""
    node, copies, right = (table.column(c).to_numpy() for c in ("node", "copies", "right"))
    rows = np.array(table.column("v").to_pylist(), float)
    unit, norms = _unit(rows)
    turned = _turned(unit, axes)
    rest = np.sqrt(np.cumsum((turned**2)[:, ::-1], axis=1)[:, ::-1])  # norm of the coordinates from each one on
    first = [table.column(c)[0].as_py() for c in ("bin", "next", "a", "b")]
    alone = first[0] == first[1] and first[2] == first[3]
    left, other = (np.arange(len(node)), np.arange(len(node))) if alone else (np.flatnonzero(~right), np.flatnonzero(right))
    total, forest, size = np.zeros(len(node), np.int64), Forest(len(node)), rows.shape[1]
    for start in range(0, len(left), chunk := max(1, PAIRS // max(1, len(other)))):
        some = left[start : start + chunk]
        near = turned[some, :STEP] @ turned[other, :STEP].T
        bound = near + (np.outer(rest[some, STEP], rest[other, STEP]) if size > STEP else 0)
        i, j = np.nonzero(bound >= threshold - 1e-9)
        product, a, b = near[i, j], some[i], other[j]
        if alone:
            product, a, b = product[a < b], a[a < b], b[a < b]
        for at in range(STEP, size, STEP):
            product = product + np.einsum("ij,ij->i", turned[a, at : at + STEP], turned[b, at : at + STEP])
            left_over = rest[a, at + STEP] * rest[b, at + STEP] if at + STEP < size else 0
            on = product + left_over >= threshold - 1e-9
            product, a, b = product[on], a[on], b[on]
        on = np.einsum("ij,ij->i", rows[a], rows[b]) / (norms[a] * norms[b]) >= threshold
        a, b = a[on], b[on]
        np.add.at(total, a, copies[b])
        np.add.at(total, b, copies[a])
        forest.add(a, b)
    some = np.flatnonzero(total)
    a, b = np.array(forest.links, np.int64).reshape(-1, 2).T
    out = [np.concatenate([node[some], node[a]]), np.concatenate([total[some], np.zeros(len(a), np.int64)])]
    return pa.table({"node": out[0], "links": out[1], "other": pa.array([None] * len(some) + node[b].tolist(), pa.int64())})

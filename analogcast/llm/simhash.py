"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in at most ``max_distance`` bits are found by a generalised pigeonhole search. Correlated
bits form partitions; each partition gets its own threshold, and the thresholds are chosen so that every pair within
the distance agrees within the threshold in some partition. Dynamic programming picks those that cost least by an
estimate of the index rows and the candidate pairs they cause. Candidates are then verified on all 64 bits.
"""

from __future__ import annotations

from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import connected_components
from .forest import Forest
from .text import LOWER, Texts, with_text_columns

# Fingerprints that the choice of partitions looks at; the search itself covers all.
SAMPLE = 2048
# Rows of one index key that are compared in one go. A key with more is split, and its parts meet pair by pair.
BLOCK_ROWS = 4096
# Cost of comparing a pair against that of shuffling an index row.
PAIR_COST = 0.02


def with_fingerprint(docs: DataFrame, shingle: int = 3, text: str = "text") -> DataFrame:
    """``docs`` plus ``fingerprint``, a 64-bit SimHash of the whole text as a long.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased. Each ``shingle`` consecutive words,
    repeats included, are joined with spaces and hashed by XXH64 with seed 42; a text of fewer words gives one
    shingle. A bit is set if over half of the hashes have it. Null texts and texts without words get 0.
    """
    return with_text_columns(docs, text, T.StructType([T.StructField("fingerprint", T.LongType())]), lambda: lambda texts: [_fingerprints(texts, shingle)])


def _fingerprints(texts: Texts, shingle: int) -> np.ndarray:
    out, digest = np.zeros(len(texts), np.uint64), xxhash.xxh64_intdigest
    for i, blob in enumerate(Texts(LOWER[texts.data], texts.offsets).blobs()):
        words = blob.split()
        if not words:
            continue
        text = b" ".join(words)
        ends = list(accumulate((len(w) + 1 for w in words), initial=-1))[1:]
        starts = [0, *(e + 1 for e in ends[:-1])]
        n = max(1, len(words) - shingle + 1)
        hashes = np.fromiter((digest(text[a:b], 42) for a, b in zip(starts[:n], ends[min(shingle, len(words)) - 1 :])), np.uint64, n)
        ones = sum(np.unpackbits(hashes[k : k + 4096].view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64) for k in range(0, n, 4096))
        out[i] = np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0]
    return out.view(np.int64)


def near_duplicate_groups(fingerprints: DataFrame, max_distance: int = 3, id: str = "doc_id", fingerprint: str = "fingerprint") -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id``: the smallest id that links of ``max_distance`` bits lead to.

    Equal fingerprints are one node of the search, whatever their number, so copies never form pairs. A row whose
    id is null is compared like others; its group is named by the smallest id that is there, or is null.
    """
    rows = fingerprints.select(F.col(id).alias("id"), F.col(fingerprint).alias("f")).checkpoint()
    nodes = rows.groupBy("f").agg(F.min("id").alias("id")).checkpoint()
    sample = [r.f for r in nodes.select("f").orderBy(F.xxhash64("f")).limit(SAMPLE).collect()]
    parts = choose_partitions(np.array(sample, np.int64).view(np.uint64), nodes.count(), max_distance)
    keys = nodes.select("f").mapInArrow(lambda batches: _index_rows(batches, parts), "part int, key long, f long")
    large = keys.groupBy("part", "key").count().where(F.col("count") > BLOCK_ROWS).select("part", "key", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks"))
    keys = keys.join(large, ["part", "key"], "left").withColumn("block", F.expr("CAST(pmod(xxhash64(f), coalesce(blocks, 1)) AS INT)"))
    others = F.expr("transform(sequence(0, coalesce(blocks, 1) - 1), o -> named_struct('a', least(o, block), 'b', greatest(o, block)))")
    dealt = keys.select("part", "key", F.explode(others).alias("blocks"), "f").repartition("part", "key", "blocks").sortWithinPartitions("part", "key", "blocks")
    links = dealt.select("part", "key", "blocks.a", "blocks.b", "f").mapInArrow(lambda batches: _links(batches, max_distance), "a long, b long")
    # Components of fingerprints, then the smallest document id of each.
    groups = nodes.join(connected_components(links).withColumnRenamed("node", "f"), "f", "left").withColumn("component", F.coalesce("component", "f"))
    first = groups.groupBy("component").agg(F.min("id").alias("component_id"))
    named = groups.join(first, "component").select("f", "component_id")
    return rows.join(named, "f").select(F.col("id").alias(id), F.col("f").alias(fingerprint), "component_id")


def choose_partitions(sample: np.ndarray, rows: int, max_distance: int) -> list[tuple[int, int]]:
    """Bit masks and thresholds such that fingerprints within ``max_distance`` bits are within some threshold.

    With thresholds t, that holds if the sum of t + 1 is ``max_distance + 1``: a pair beyond all of them differs in
    more bits. A threshold of -1 leaves a partition out.
    """
    bits = np.unpackbits(sample.view(np.uint8), bitorder="little").reshape(-1, 64).astype(float)
    with np.errstate(invalid="ignore", divide="ignore"):
        together = np.nan_to_num(np.abs(np.corrcoef(bits.T))) if len(bits) > 1 else np.zeros((64, 64))
    pairs = (sample[:, None] ^ sample[None, :])[np.triu_indices(len(sample), 1)]
    best = None
    for m in range(1, max_distance + 3):
        masks = _correlated_masks(together, m)
        plans = {0: (0.0, [])}  # by the sum of t + 1
        for mask in masks:
            apart, width = np.bitwise_count(pairs & np.uint64(mask)), mask.bit_count()
            step = dict(plans)
            for used, (cost, chosen) in plans.items():
                for t in range(max_distance + 1 - used):
                    share = sum(comb(width, k) for k in range(t + 1)) / 2**width
                    share = max(share, float((apart <= t).mean()) if len(apart) else 0)
                    total = cost + rows * sum(comb(width, k) for k in range((t + 1) // 2 + 1)) + PAIR_COST * share * rows * rows / 2
                    if used + t + 1 not in step or total < step[used + t + 1][0]:
                        step[used + t + 1] = total, [*chosen, (mask, t)]
            plans = step
        plan = plans[max_distance + 1]
        best = plan if best is None or plan[0] < best[0] else best
    return best[1]


def _correlated_masks(together: np.ndarray, m: int) -> list[int]:
    """The 64 bits in ``m`` groups; each takes the bits that correlate most with those it has."""
    free, masks = set(range(64)), []
    for width in [len(x) for x in np.array_split(np.arange(64), m)]:
        own = [min(free)]
        free.discard(own[0])
        while len(own) < width:
            own.append(max(sorted(free), key=lambda b: together[b, own].sum()))
            free.discard(own[-1])
        masks.append(sum(1 << b for b in own))
    return masks


def _index_rows(batches, parts: list[tuple[int, int]]):
    """A row for each partition and each value that the partition's bits reach by flips of half its threshold."""
    flips = []
    for mask, t in parts:
        own = [1 << b for b in range(64) if mask >> b & 1]
        flips.append(np.array([sum(c) for k in range((t + 1) // 2 + 1) for c in combinations(own, k)], np.uint64))
    for batch in batches:
        f = batch.column(0).to_numpy().view(np.uint64)
        for part, ((mask, _), flip) in enumerate(zip(parts, flips)):
            keys = ((f & np.uint64(mask))[:, None] ^ flip).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), part, np.int32)), pa.array(keys.view(np.int64)), pa.array(np.repeat(f, len(flip)).view(np.int64))], names=["part", "key", "f"])


def _links(batches, max_distance: int):
    """Links within each run of rows with equal keys, thinned to a forest. A run may span batches."""
    rest = None
    for batch in batches:
        table = np.rec.fromarrays([c.to_numpy(zero_copy_only=False) for c in batch.columns], names="part,key,a,b,f")
        table = table if rest is None else np.concatenate([rest, table])
        last = np.flatnonzero(table[["part", "key", "a", "b"]] != table[["part", "key", "a", "b"]][-1])
        cut = last[-1] + 1 if len(last) else 0
        yield from _linked(table[:cut], max_distance)
        rest = table[cut:]
    if rest is not None:
        yield from _linked(rest, max_distance)


def _linked(table: np.ndarray, max_distance: int):
    if not len(table):
        return
    f, forest = table["f"].view(np.uint64) if table["f"].flags.contiguous else np.ascontiguousarray(table["f"]).view(np.uint64), Forest(len(table))
    own = np.ascontiguousarray(table["key"])
    new = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (table["part"][1:] != table["part"][:-1]) | (table["a"][1:] != table["a"][:-1]) | (table["b"][1:] != table["b"][:-1])]))
    end = np.repeat(np.append(new[1:], len(table)), np.diff(new, append=len(table)))
    rows, step = np.arange(len(table)), 1
    while len(rows := rows[rows + step < end[rows]]):
        a = rows[forest.root[rows] != forest.root[rows + step]]
        a = a[np.bitwise_count(f[a] ^ f[a + step]) <= max_distance]
        if len(a):
            forest.add(a, a + step)
        step += 1
    if forest.links:
        a, b = np.array(forest.links).T
        yield pa.RecordBatch.from_arrays([pa.array(f[a].view(np.int64)), pa.array(f[b].view(np.int64))], names=["a", "b"])

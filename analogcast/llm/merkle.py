"""A Merkle manifest of a table: a root digest, and for each row the proof that it is part of it.

Digests travel forward through the tree as messages to parents, taken from a priority queue in the order of node labels
(level, then place). A task holds the queue of one block of nodes, some levels high; messages that leave the block wait
outside of it, in a stored table that Spark's shuffle puts in label order for the next tasks. The reversed sweep hands
each node the end of its proof from above, down to the leaves.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import materialize

# Children of a node, and the levels that a task climbs at a time.
FANOUT = 8
LEVELS = 3
BLOCK = FANOUT**LEVELS

PATH = "array<struct<before: string, after: string>>"
_NODE = "tree struct<named: boolean, name: string>, at long, n long, digest string"


def record_digest(*columns: Column) -> Column:
    """SHA-256 of a row in lower-case hexadecimal digits: each value as its length in UTF-8 bytes, a colon and its text.

    A null is a hyphen.
    """
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and the siblings on its path lead to."""
    return F.aggregate(path, digest, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))


def proof_text(path: Column) -> Column:
    """All sibling digests of a path, from the leaf's level up, left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def with_merkle_paths(rows: DataFrame, digest: str, group: str, order: list[str]) -> DataFrame:
    """``rows`` plus ``subroot``, ``root`` and ``path``.

    Each group's rows are the leaves of a tree, in the order of the columns ``order`` and then of their digests (nulls
    first). While a tree has several nodes, every eight in a row, or those left over at its end, become the digest of
    their digests. The subroots, in the bytewise order of the groups' names (null first), are the leaves of the tree
    above. ``path`` has the siblings to the left and right of each node from the leaf to the root, none for a node on its
    own. Equal rows may swap places. Null digests fail the job. Columns with the names of new ones are replaced, and
    names that begin with ``_merkle`` are taken.

    Rows are sorted and written to the checkpoint folder, so pass narrow ones.
    """
    rows = rows.drop("subroot", "root", "path")
    tree = F.struct(F.col(group).isNotNull().alias("named"), F.coalesce(F.col(group).cast("string"), F.lit("")).alias("name"))
    leaves = _numbered(rows, tree, digest, order)
    below = _climbed(leaves)
    one_tree = F.struct(F.lit(False).alias("named"), F.lit("").alias("name"))
    subroots = below[-1].select(F.col("_merkle.tree").alias("subtree"), F.col("_merkle.digest").alias("subroot"))
    above = _climbed(_numbered(subroots, one_tree, "subroot", ["subtree"]))
    top = above[-1].select("_merkle.digest").first()
    tops = _descended(above, above[-1].select(F.struct("_merkle.tree", "_merkle.at").alias("_merkle"), F.array().cast(PATH).alias("path")))
    tops = tops.select(F.struct(F.col("subtree").alias("tree"), F.lit(0).cast("long").alias("at")).alias("_merkle"), "path", "subroot")
    found = _descended(below, tops)
    return found.select(*[f"`{c}`" for c in rows.columns], "subroot", F.lit(top and top[0]).alias("root"), "path")


def _numbered(rows: DataFrame, tree: Column, digest: str, order: list[str]) -> DataFrame:
    """``rows`` plus ``_merkle``: the tree, the place in it from 0, the tree's number of rows and the digest."""
    by = ["_merkle_tree", *order, digest, "_merkle_row"]  # the stored row number splits any run of equal rows
    stored = materialize(rows.withColumns({"_merkle_tree": tree, "_merkle_row": F.monotonically_increasing_id()}))
    parts = materialize(stored.repartitionByRange(*by).withColumn("_merkle_part", F.spark_partition_id()))
    keys = ["_merkle_tree", "_merkle_part"]
    whole = Window.partitionBy("_merkle_tree")
    before = whole.orderBy("_merkle_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy(*keys).agg(F.count("*").alias("_merkle_n"))
    sizes = sizes.select(*keys, F.coalesce(F.sum("_merkle_n").over(before), F.lit(0)).alias("_merkle_before"), F.sum("_merkle_n").over(whole).alias("_merkle_n"))
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*by[1:])) - 1 + F.col("_merkle_before")
    node = F.struct(F.col("_merkle_tree").alias("tree"), place.alias("at"), F.col("_merkle_n").alias("n"), F.col(digest).alias("digest"))
    return materialize(parts.join(sizes, keys).select(*[f"`{c}`" for c in rows.columns], node.alias("_merkle")))


def _climbed(leaves: DataFrame) -> list[DataFrame]:
    """``leaves``, the nodes ``LEVELS`` above them, those above these, and so on to one node for each tree."""
    stages, most = [leaves], leaves.agg(F.max("_merkle.n")).first()[0] or 0
    while most > 1:
        nodes = stages[-1].select("_merkle.*")
        roots = nodes.groupBy("tree", F.expr(f"at div {BLOCK}").alias("block")).applyInArrow(_root_of_block, _NODE)
        stages.append(materialize(roots.select(F.struct("*").alias("_merkle"))))
        most = -(-most // BLOCK)
    return stages


def _descended(stages: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the ``path`` to the root, and with the other columns of ``tops``, which has a row for each tree."""
    for nodes in reversed(stages[:-1]):
        extra = [f for f in tops.schema.fields if f.name not in ("_merkle", "path")]
        schema = StructType([*nodes.schema.fields, *extra, tops.schema["path"]])
        above = tops.withColumns({"tree": F.col("_merkle.tree"), "block": F.col("_merkle.at")}).groupBy("tree", "block")
        here = nodes.withColumns({"_merkle_tree": F.col("_merkle.tree"), "_merkle_block": F.expr(f"_merkle.at div {BLOCK}")}).groupBy("_merkle_tree", "_merkle_block")
        tops = here.cogroup(above).applyInArrow(partial(_paths_in_block, names=nodes.columns, extra=[f.name for f in extra]), schema)
    if len(stages) == 1:  # every tree has one row
        key = lambda c: F.struct(c["tree"], c["at"])
        return stages[0].withColumn("_merkle_key", key(F.col("_merkle"))).join(tops.withColumn("_merkle_key", key(F.col("_merkle"))).drop("_merkle"), "_merkle_key").drop("_merkle_key")
    return tops


def _height(n: int) -> int:
    """Levels above ``n`` leaves up to one node, ``LEVELS`` at most."""
    height = 0
    while n > 1 and height < LEVELS:
        n, height = -(-n // FANOUT), height + 1
    return height


def _swept(digests: list[str], height: int) -> tuple[str, dict]:
    """The digest of the node ``height`` above ``digests``, and the digests that each node under it received."""
    received: dict[tuple[int, int], list[str]] = {}
    queue = [(0, i, 0, d) for i, d in enumerate(digests)]  # level and place of the receiver, place among its children, digest
    while True:
        level, place, _, digest = heappop(queue)
        if level:
            parts = [digest]
            while queue and queue[0][:2] == (level, place):
                parts.append(heappop(queue)[3])
            received[level, place] = parts
            digest = sha256("".join(parts).encode()).hexdigest()
        if level == height:
            return digest, received
        heappush(queue, (level + 1, place // FANOUT, place % FANOUT, digest))


def _root_of_block(table: pa.Table) -> pa.Table:
    table = table.sort_by("at")
    n, at = table["n"][0].as_py(), table["at"][0].as_py()
    digest, _ = _swept(table["digest"].to_pylist(), _height(n))
    return pa.table({"tree": table["tree"].slice(0, 1), "at": [at // BLOCK], "n": [-(-n // BLOCK)], "digest": [digest]})


def _paths_in_block(rows: pa.Table, above: pa.Table, names: list[str], extra: list[str]) -> pa.Table:
    nodes = pa.table(rows["_merkle"].combine_chunks().flatten(), names=["tree", "at", "n", "digest"])
    order = pa.compute.sort_indices(nodes["at"])
    rows, digests = rows.take(order).select(names), nodes["digest"].take(order).to_pylist()
    height = _height(nodes["n"][0].as_py())
    _, received = _swept(digests, height)
    # The same labels in reverse: each node sends its children what it got, behind their siblings.
    queue, paths = [(-height, 0, [(p["before"], p["after"]) for p in above["path"][0].as_py()])], [None] * len(digests)
    while queue:
        level, place, path = heappop(queue)
        if not level:
            paths[-place] = path
            continue
        parts = received[-level, -place]
        for i in range(len(parts)):
            heappush(queue, (level + 1, place * FANOUT - i, [("".join(parts[:i]), "".join(parts[i + 1 :])), *path]))
    flat = [pair for path in paths for pair in path]
    sides = pa.StructArray.from_arrays([pa.array([p[i] for p in flat], pa.string()) for i in (0, 1)], ["before", "after"])
    ends = pa.array(range(0, len(flat) + 1, len(paths[0])) if flat else [0] * (len(paths) + 1), pa.int32())
    for name in extra:
        rows = rows.append_column(name, pa.chunked_array([pa.repeat(above[name][0], len(paths))]))
    return rows.append_column("path", pa.ListArray.from_arrays(ends, sides))

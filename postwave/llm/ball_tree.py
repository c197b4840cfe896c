"""Exact search for the largest inner products with a ball tree per shard."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.llm.vectors import BLOCK_ROWS, QUERY_ROWS, Best, blocks, every_nth, search, usable

LEAF_ROWS = 256


def _bounds(size: int, depth: int) -> list[np.ndarray]:
    """Row limits of the nodes on each level; every node has half of its parent's rows."""
    return [np.linspace(0, size, 2 ** level + 1).round().astype(int) for level in range(depth + 1)]


def build(ids: np.ndarray, data: np.ndarray) -> list[np.ndarray]:
    """Order a shard's vectors as a balanced tree; returns ids, vectors, ball centres and radii."""
    depth = max(0, int(np.ceil(np.log2(len(ids) / LEAF_ROWS))))
    order = np.lexsort((ids,))
    levels = _bounds(len(ids), depth)
    for limits, halves in zip(levels, levels[1:]):
        for a, b, middle in zip(limits, limits[1:], halves[1::2]):
            own = data[order[a:b]]
            far = own[((own - own.mean(0)) ** 2).sum(1).argmax()]
            other = own[((own - far) ** 2).sum(1).argmax()]
            order[a:b] = order[a:b][np.argpartition(own @ (far - other), min(middle - a, b - a - 1))]
    data = data[order]
    nodes = [data[a:b] for limits in levels for a, b in zip(limits, limits[1:])]
    centres = np.array([own.mean(0) for own in nodes])
    radii = np.array([np.sqrt(((own - c) ** 2).sum(1).max()) for own, c in zip(nodes, centres)])
    return [ids[order], data, centres, radii]


def visit(best: Best, block: dict) -> None:
    """Branch and bound: each query visits leaves by their upper bound until none can reach its kth score.

    No vector in a ball has a larger inner product with q than
    ``q . centre + |q| * radius``; a leaf's bound is the least on its path.
    """
    ids = np.frombuffer(block["ids"], np.int64)
    data, radii = np.frombuffer(block["data"]).reshape(len(ids), -1), np.frombuffer(block["radii"])
    centres = np.frombuffer(block["centres"]).reshape(len(radii), -1)
    reach = best.queries @ centres.T + np.sqrt((best.queries ** 2).sum(1))[:, None] * radii
    reach += 1e-9 * np.abs(reach) + 1e-9
    depth = (len(radii) + 1).bit_length() - 2
    bound = reach[:, :1]
    for level in range(1, depth + 1):
        bound = np.minimum(np.repeat(bound, 2, axis=1), reach[:, 2 ** level - 1:2 ** (level + 1) - 1])
    limits = _bounds(len(ids), depth)[-1]
    order = np.argsort(-bound, axis=1, kind="stable")
    for turn in order.T:
        open_ = np.flatnonzero(bound[np.arange(len(turn)), turn] >= best.least)
        if not len(open_):
            break
        for leaf in np.unique(turn[open_]):
            a, b = limits[leaf], limits[leaf + 1]
            best.add(open_[turn[open_] == leaf], ids[a:b], data[a:b])


def top_products(vectors: DataFrame, queries: DataFrame, k: int, lanes: int | None = None) -> DataFrame:
    """The ``k`` largest inner products of each query among all vectors but those of its own id.

    Both tables have ``vec_id`` and ``vector``; vectors are compared with queries
    of the same length.  Shards are dealt over ``lanes`` tasks and every query
    block goes to each lane, so each pair of blocks meets once and neither side
    is broadcast or held whole.  A vector that repeats counts once.
    """
    lanes = lanes or int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = F.size("vector")
    shards = blocks(vectors.withColumn("size", size), "size", BLOCK_ROWS, build, ("centres", "radii"))
    asked = blocks(queries.withColumn("size", size), "size", QUERY_ROWS)
    lane = F.pmod(F.xxhash64("ids"), F.lit(lanes)).cast("int")
    return search(
        shards.select(F.struct("size", lane.alias("lane")).alias("meet"), "ids", "data", "centres", "radii"),
        asked.select("*", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
        .select(F.struct("size", "lane").alias("meet"), "ids", "data"), "meet", k, visit)


def whole_number_neighbours(embeddings: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """Top ``k`` of every ``every``-th vector, on components scaled and rounded down to whole numbers."""
    whole = usable(embeddings).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return top_products(whole, every_nth(whole, every), k).withColumn("score", F.col("score").cast("long"))

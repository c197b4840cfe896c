"""Approximate nearest neighbours by cosine from balanced posting lists."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postwave.llm.sampling import bounded_sample
from postwave.llm.vectors import BLOCK_ROWS, QUERY_ROWS, Best, blocks, every_nth, matrix, search, usable

SAMPLE_ROWS = 20_000
LIST_ROWS = 200
MOST_LISTS = 1024
COPIES = 4                   # lists that a vector between clusters may be in
COPY_RATIO = 1.25            # how much farther than the nearest centroid such a list's may be
SEARCH_RATIO = 1.25          # the same for the lists that a query reads
SEARCH_SHARE = 5             # a query reads at most one in so many lists (at least 8)


class Centroids:
    """Cluster centres of unit vectors, and a neighbour graph to find the nearest ones."""

    def __init__(self, sample: np.ndarray, lists: int, rounds: int = 6, links: int = 24):
        groups = [sample]
        while len(groups) < lists:                          # halve the largest: balanced from the start
            own = groups.pop(int(np.argmax([len(g) for g in groups])))
            far = own[(own @ own.mean(0)).argmin()]
            order = np.argsort(own @ (far - own[(own @ far).argmin()]), kind="stable")
            groups += [own[order[:len(own) // 2]], own[order[len(own) // 2:]]]
        self.centres = self._unit(np.array([g.mean(0) for g in groups]))
        for _ in range(rounds):
            nearest = (sample @ self.centres.T).argmax(1)
            sums = np.zeros_like(self.centres)
            np.add.at(sums, nearest, sample)
            self.centres = self._unit(np.where(np.bincount(nearest, minlength=lists)[:, None] > 0, sums, self.centres))
        near = self.centres @ self.centres.T
        self.graph = np.argsort(-near, axis=1, kind="stable")[:, :links]
        self.graph[:, -1] = (np.arange(lists) * 7 + 1) % lists     # one far link each keeps the graph in one piece

    @staticmethod
    def _unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.sqrt((rows ** 2).sum(1, keepdims=True)), 1e-300)

    def nearest(self, vectors: np.ndarray, width: int, ratio: float) -> list[np.ndarray]:
        """Up to ``width`` clusters of each vector, none over ``ratio`` times as far as the nearest.

        Best-first walks over the graph, all vectors a step at a time: each looks
        at the neighbours of its best centre not yet left, until that centre is
        worse than the ``width`` best seen.
        """
        vectors, count = self._unit(vectors), len(self.centres)
        width = min(width, count)
        rows = np.arange(len(vectors))
        near = np.full((len(vectors), count), -np.inf)
        left = np.zeros(near.shape, bool)
        near[:, 0] = vectors @ self.centres[0]
        walking = rows
        while len(walking):
            ahead = np.where(left[walking], -np.inf, near[walking])
            at = ahead.argmax(1)
            worst = np.partition(near[walking], -width, axis=1)[:, -width]
            go = (ahead[np.arange(len(at)), at] >= worst) & (ahead.max(1) > -np.inf)
            walking, at = walking[go], at[go]
            left[walking, at] = True
            around = self.graph[at]
            near[walking[:, None], around] = np.einsum("ij,ikj->ik", vectors[walking], self.centres[around])
        order = np.argsort(-near, axis=1, kind="stable")[:, :width]
        away = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(near, order, 1), 0))
        return [o[d <= ratio * d[0] + 1e-12] for o, d in zip(order, away)]


def fit(vectors: DataFrame, rows: int = SAMPLE_ROWS) -> Centroids | None:
    """Centroids from about ``rows`` of the vectors; their number is bounded and so fits every task.

    None if there are no vectors.
    """
    sample = bounded_sample(vectors, "vec_id", rows).toPandas()
    if not len(sample):
        return None
    lists = min(MOST_LISTS, max(1, vectors.count() // LIST_ROWS), max(1, len(sample) // 8))
    return Centroids(Centroids._unit(np.stack(sample.vector.to_list())), lists)


def clusters(vector: Column, centroids: Centroids, width: int, ratio: float) -> Column:
    """Numbers of the clusters a vector belongs to."""
    @F.arrow_udf("array<int>")
    def lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                found = centroids.nearest(matrix(batch.slice(start, 1000)), width, ratio)
                yield pa.array(found, pa.list_(pa.int32()))
    return lists(vector)


def visit(best: Best, block: dict) -> None:
    ids = np.frombuffer(block["ids"], np.int64)
    best.add(np.arange(len(best.ids)), ids, np.frombuffer(block["data"]).reshape(len(ids), -1))


def nearest_neighbours(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """About the ``k`` nearest vectors by cosine of every ``every``-th vector.

    Every vector is posted under its nearest centroid, and under others nearly
    as near, so that neighbours across a boundary share a list.  A query reads
    the lists whose centroids are nearly as near as its nearest one.  Lists are
    stored in blocks of bounded size.  Zero vectors take no part; all vectors
    must have the same length.
    """
    vectors = usable(embeddings).where(F.exists("vector", lambda x: x != 0))
    centroids = fit(vectors)
    if centroids is None:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    unit = vectors.withColumn("norm", norm).select(
        "vec_id", F.transform("vector", lambda x: x / F.col("norm")).alias("vector"))
    post = lambda rows, width, ratio: rows.select(
        F.explode(clusters(F.col("vector"), centroids, width, ratio)).alias("list"), "vec_id", "vector")
    width = max(8, len(centroids.centres) // SEARCH_SHARE)
    return search(blocks(post(unit, COPIES, COPY_RATIO), "list", BLOCK_ROWS),
                  blocks(post(every_nth(unit, every), width, SEARCH_RATIO), "list", QUERY_ROWS), "list", k, visit)

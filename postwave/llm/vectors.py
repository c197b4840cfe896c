"""Shared parts of the vector searches: blocks of vectors, pairs of blocks, and best lists."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
QUERY_ROWS = 1024
HELD_BLOCKS = 64                # query blocks whose best lists a task keeps at a time
FOUND = "query_id long, vec_id long, score double"


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (array of double) of rows without a null or non-finite component."""
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return embeddings.select("vec_id", vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & (F.size("vector") > 0) & ~bad)


def every_nth(vectors: DataFrame, n: int) -> DataFrame:
    """Queries: vectors whose id is divisible by ``n``, one per id (the smallest, if an id has several)."""
    return vectors.where(F.col("vec_id") % n == 0).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def matrix(column: pa.Array) -> np.ndarray:
    """Rows of a column of equally long arrays."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distinct(ids: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Leave out repeated rows, which would crowd others out of the best."""
    if len(np.unique(ids)) == len(ids):
        return ids, data
    first = {(i, row.tobytes()): n for n, (i, row) in enumerate(zip(ids.tolist(), data))}
    rows = np.array(sorted(first.values()))
    return ids[rows], data[rows]


def blocks(vectors: DataFrame, key: str, rows: int, build: Callable[[np.ndarray, np.ndarray], list] | None = None,
           extra: tuple[str, ...] = ()) -> DataFrame:
    """Pack ``key, vec_id, vector`` rows into blocks of about ``rows``.

    A key with more rows gets several blocks, so no block grows with the data.
    Repeated rows count once.
    Returns ``key, ids, data`` with one binary column more for each name in
    ``extra``, which ``build`` makes from ids and vectors (after reordering both).
    """
    parts = vectors.groupBy(key).agg(F.ceil(F.count("*") / rows).alias("parts"))
    dealt = vectors.join(parts, key).withColumn("part", F.pmod(F.xxhash64("vec_id", "vector"), "parts")).drop("parts")
    schema = dealt.select(key).schema.add("ids", "binary").add("data", "binary")
    for name in extra:
        schema = schema.add(name, "binary")

    def pack(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table["vec_id"].to_numpy()
        ids, data = _distinct(ids, matrix(table["vector"].chunk(0)))
        made = [ids, data] if build is None else build(ids, data)
        columns = [table[key].slice(0, 1), *(pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in made)]
        return pa.table(columns, names=[key, "ids", "data", *extra])

    return dealt.groupBy(key, "part").applyInArrow(pack, schema)


class Best:
    """The ``k`` best vectors so far of each query in a block, ties to the smaller id."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.least = np.full(len(ids), -np.inf)             # score of the kth best so far
        self.found = tuple(np.empty(0, t) for t in (np.int64, np.int64, np.float64))

    def add(self, at: np.ndarray, ids: np.ndarray, data: np.ndarray) -> None:
        """Take in vectors for the queries numbered ``at``.

        The matrix product only preselects: its last bits depend on a vector's
        place, so what may count is scored again on its own.
        """
        rough = self.queries[at] @ data.T
        rough[self.ids[at][:, None] == ids] = -np.inf
        least = self.least[at]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(rough, -self.k, axis=1)[:, -self.k])
        row, column = np.nonzero((rough >= (least - 1e-9 * np.abs(least) - 1e-12)[:, None]) & (rough > -np.inf))
        row, scores = at[row], (self.queries[at[row]] * data[column]).sum(1)
        row, vec, scores = (np.concatenate(x) for x in zip(self.found, (row, ids[column], scores)))
        order = np.lexsort((vec, -scores, row))
        row, vec, scores = row[order], vec[order], scores[order]
        fresh = np.append(True, (row[1:] != row[:-1]) | (vec[1:] != vec[:-1]) | (scores[1:] != scores[:-1]))[:len(row)]
        row, vec, scores = row[fresh], vec[fresh], scores[fresh]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        keep = rank < self.k
        self.found = row[keep], vec[keep], scores[keep]
        last = rank == self.k - 1
        self.least[row[last]] = scores[last]


def search(blocks: DataFrame, queries: DataFrame, key: str, k: int,
           visit: Callable[[Best, dict], None]) -> DataFrame:
    """Best ``k`` vectors of each query over all pairs of blocks with equal ``key``.

    ``visit`` takes a pair's vectors into the query block's best list.  A task keeps
    the lists of ``HELD_BLOCKS`` query blocks, so that most pairs start from the kth
    score of those before them.  Returns ``query_id, rank, vec_id, score``.
    """
    pairs = blocks.join(queries.withColumnsRenamed({"ids": "query_ids", "data": "query_data"}), key)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, Best] = {}

        def hand_on() -> Iterator[pa.RecordBatch]:
            while known:
                best = known.popitem()[1]
                row, vec, score = best.found
                yield pa.RecordBatch.from_arrays([pa.array(best.ids[row]), pa.array(vec), pa.array(score)],
                                                 ["query_id", "vec_id", "score"])
        for batch in batches:
            for i in range(len(batch)):
                block = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                if (name := block["query_ids"]) not in known:
                    if len(known) == HELD_BLOCKS:
                        yield from hand_on()
                    ids = np.frombuffer(name, np.int64)
                    known[name] = Best(ids, np.frombuffer(block["query_data"]).reshape(len(ids), -1), k)
                visit(known[name], block)
        yield from hand_on()

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(run, FOUND).distinct().withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))

"""Lloyd's clustering of whole-number vectors, with the dimensions dealt over shards.

Vectors are cut into slices of ``SHARD_COLUMNS`` components.  Each slice gives its
exact part of the squared distances to the centroids' slices, the parts of a block
of vectors are added up to find the nearest centroids, and each shard then moves
its own slice of the centroids.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postwave.sources.workspace import fresh_dir, written

SHARD_COLUMNS = 32
BLOCK_ROWS = 4096
LARGEST = 1 << 26               # larger components would not leave room for exact squares in 64 bits


def whole_vectors(embeddings: DataFrame, dimensions: int = 64, scale: int = 64) -> DataFrame:
    """``vec_id`` and ``vector``: ``floor(scale * x)`` of each component of the vectors that take part.

    Vectors of another length, and those with a null, non-finite or over-large
    component (beyond ``LARGEST`` after scaling), are left out.
    """
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    fits = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False)))
    return (embeddings.where((F.size("embedding") == dimensions) & fits)
            .select("vec_id", scaled.cast("array<int>").alias("vector")))


def _slices(vectors: DataFrame) -> DataFrame:
    """Blocks of vectors as rows ``block, shard, ids, data``; only shard 0 has the ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                rows = batch.slice(start, BLOCK_ROWS)
                data = rows["vector"].flatten().to_numpy().reshape(len(rows), -1)
                ids = rows["vec_id"].to_pylist()
                for shard, first in enumerate(range(0, data.shape[1], SHARD_COLUMNS)):
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([block], pa.int64()), "shard": pa.array([shard], pa.int32()),
                        "ids": pa.array([None if shard else ids], pa.list_(pa.int64())),
                        "data": [np.ascontiguousarray(data[:, first:first + SHARD_COLUMNS]).tobytes()]})
                block += 1
    return vectors.mapInArrow(cut, "block long, shard int, ids array<long>, data binary")


def _assigned(slices: DataFrame, centroids: DataFrame, k: int) -> DataFrame:
    """``block, nearest, distance``: for each vector of a block its centroid (ties to the smaller number)."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, data, centres in zip(*(batch[n] for n in ("block", "data", "centres"))):
                centres = np.frombuffer(centres.as_py(), np.int64).reshape(k, -1)
                data = np.frombuffer(data.as_py(), np.int32).reshape(-1, centres.shape[1]).astype(np.int64)
                parts = np.stack([((data - c) ** 2).sum(1) for c in centres], 1)
                yield pa.RecordBatch.from_pydict({"block": pa.array([block.as_py()]), "parts": [parts.tobytes()]})

    def least(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in table["parts"]).reshape(-1, k)
        nearest = total.argmin(1)
        return pa.table({"block": table["block"].slice(0, 1), "nearest": [nearest.astype(np.int32).tobytes()],
                         "distance": pa.array([total.min(1)], pa.list_(pa.int64()))})

    near = F.broadcast(centroids)                       # k times the dimensions, whatever the number of vectors
    parts = slices.select("block", "shard", "data").join(near, "shard").mapInArrow(partial, "block long, parts binary")
    return parts.groupBy("block").applyInArrow(least, "block long, nearest binary, distance array<long>")


def _moved(slices: DataFrame, assigned: DataFrame, centroids: DataFrame, k: int) -> DataFrame:
    """Each shard's slice of the centroids, moved to the floor of the mean of their vectors; empty ones stay."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for shard, data, nearest in zip(*(batch[n].to_pylist() for n in ("shard", "data", "nearest"))):
                nearest = np.frombuffer(nearest, np.int32)
                data = np.frombuffer(data, np.int32).reshape(len(nearest), -1).astype(np.int64)
                own = sums.setdefault(shard, np.zeros((k, data.shape[1] + 1), np.int64))
                for c in np.unique(nearest):
                    own[c, :-1] += data[nearest == c].sum(0)
                    own[c, -1] += (nearest == c).sum()
        for shard, own in sums.items():
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()),
                                              "sums": pa.array([own.ravel()], pa.list_(pa.int64()))})

    def move(table: pa.Table) -> pa.Table:
        total = sum(np.array(x.as_py()) for x in table["sums"]).reshape(k, -1)
        before = np.frombuffer(table["centres"][0].as_py(), np.int64).reshape(k, -1)
        count = total[:, -1:]
        after = np.where(count > 0, total[:, :-1] // np.maximum(count, 1), before)
        return pa.table({"shard": table["shard"].slice(0, 1), "centres": [after.tobytes()]})

    sums = (slices.select("block", "shard", "data").join(assigned.select("block", "nearest"), "block")
            .mapInArrow(add, "shard int, sums array<long>"))
    return sums.join(F.broadcast(centroids), "shard").groupBy("shard").applyInArrow(move, "shard int, centres binary")


def clusters(vectors: DataFrame, k: int = 16, rounds: int = 3) -> tuple[DataFrame, DataFrame]:
    """Cluster ``vec_id, vector`` rows: ``vec_id, cluster, distance``, and ``cluster, centroid``.

    The first centroids are the ``k`` vectors (or all, if fewer) with the smallest
    SHA-256 of ``1:<vec_id>``; rows that share an id are told apart by their
    vectors.  Each round assigns every vector to the nearest centroid and moves
    each non-empty centroid to the floor of its vectors' mean; all of it is exact.
    A repeated row counts as a vector of its own.  Distances are squared.
    """
    spark, folder = vectors.sparkSession, fresh_dir(vectors.sparkSession, "centroids")
    slices = written(spark, _slices(vectors), f"{folder}/slices")
    draw = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = [r["vector"] for r in vectors.orderBy(draw, "vector").limit(k).select("vector").collect()]
    if not first:
        return (spark.createDataFrame([], "vec_id long, cluster int, distance long"),
                spark.createDataFrame([], "cluster int, centroid array<long>"))
    k, start = len(first), np.array(first, np.int64)
    centroids = spark.createDataFrame(
        [(shard, bytearray(np.ascontiguousarray(start[:, at:at + SHARD_COLUMNS]).tobytes()))
         for shard, at in enumerate(range(0, start.shape[1], SHARD_COLUMNS))], "shard int, centres binary")
    for turn in range(rounds):
        assigned = written(spark, _assigned(slices, centroids, k), f"{folder}/assigned-{turn}")
        centroids = written(spark, _moved(slices, assigned, centroids, k), f"{folder}/centroids-{turn}")
    assigned = _assigned(slices, centroids, k)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, nearest, distance in zip(*(batch[n] for n in ("ids", "nearest", "distance"))):
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array(np.frombuffer(nearest.as_py(), np.int32)), distance.values],
                    ["vec_id", "cluster", "distance"])
    members = (slices.where("shard = 0").select("block", "ids").join(assigned, "block")
               .mapInArrow(unpack, "vec_id long, cluster int, distance long"))
    moved = [r["centres"] for r in centroids.orderBy("shard").collect()]
    final = np.hstack([np.frombuffer(c, np.int64).reshape(k, -1) for c in moved]).tolist()
    return members, spark.createDataFrame(list(enumerate(final)), "cluster int, centroid array<long>")


def cluster_report(embeddings: DataFrame) -> DataFrame:
    """Cluster, distance and inertia of every vector, with a digest of its centroid (components joined by commas)."""
    members, centroids = clusters(whole_vectors(embeddings))
    members = written(members.sparkSession, members, fresh_dir(members.sparkSession, "clusters"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    sums = members.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    return (members.join(F.broadcast(sums), "cluster").crossJoin(F.broadcast(sums.agg(F.sum("cluster_inertia").alias("inertia"))))
            .join(F.broadcast(centroids.select("cluster", digest.alias("centroid_sha256"))), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))

"""Exact k-means on whole-number vectors, sparing most distance calculations by bounds.

Each vector remembers the round in which it was last compared with all centroids, and how far
its own and the next nearest one were then. Since a centroid's history is kept, those distances
are loosened by how far the centroid has moved in total since that round, not by the sum of its
steps. Where the bounds can't rule out another centroid, the vector is compared with all again.

Vectors are packed into blocks and written once, in buckets. A round reads them beside a small
table of what each remembers, with the same buckets, so nothing is shuffled but the sums of the
vectors that changed cluster.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.session import new_run_dir, saved

BLOCK = 4096  # vectors
LARGEST = 2**27  # components beyond it would give squared distances that no long can hold
MEMORY = np.dtype([("cluster", "<i4"), ("round", "<i4"), ("own", "<f8"), ("other", "<f8")])


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector from each centroid; all values are whole numbers."""
    if max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0)) <= 2**21 and x.shape[1] <= 256:
        x, centroids = x.astype(float), centroids.astype(float)  # sums stay below 2**53
    return ((x * x).sum(1)[:, None] - 2 * (x @ centroids.T) + (centroids * centroids).sum(1)).astype(np.int64)


@dataclass
class Centroids:
    """All positions of the centroids so far: (round, centroid, component)."""

    history: np.ndarray

    def __post_init__(self):
        self.now = len(self.history) - 1
        moved = np.sqrt(((self.history[-1] - self.history).astype(float) ** 2).sum(axis=2))
        # How far each centroid moved since a round, and the farthest that any other one did.
        self.moved, far = moved, np.sort(moved, axis=1)
        second = far[:, -2:-1] if moved.shape[1] > 1 else far
        self.others_moved = np.where(moved == far[:, -1:], second, far[:, -1:])

    def assign(self, x: np.ndarray, memory: np.ndarray) -> np.ndarray:
        """What each vector remembers after this round; of equally near centroids the first is taken."""
        was, since = memory["cluster"], memory["round"]
        at_most = memory["own"] + self.moved[since, was]
        at_least = memory["other"] - self.others_moved[since, was]
        unsure = np.flatnonzero(~(at_most * (1 + 1e-9) < at_least))
        if not len(unsure):
            return memory
        distance, memory = squared_distances(x[unsure], self.history[-1]), memory.copy()
        near, row = distance.argmin(axis=1), np.arange(len(unsure))
        own = distance[row, near].copy()
        distance[row, near] = np.iinfo(np.int64).max
        memory["cluster"][unsure], memory["round"][unsure] = near, self.now
        memory["own"][unsure], memory["other"][unsure] = np.sqrt(own), np.sqrt(distance.min(axis=1).astype(float))
        return memory


def _matrix(parts: bytes, dims: int) -> np.ndarray:
    return np.frombuffer(parts, "<i4").reshape(-1, dims).astype(np.int64)


def _remembered(memory: bytes | None, vectors: int) -> np.ndarray:
    """A vector that was never compared knows nothing, so its bounds can't hold."""
    if memory is not None:
        return np.frombuffer(memory, MEMORY)
    fresh = np.zeros(vectors, MEMORY)
    fresh["own"] = np.inf
    return fresh


def changed_sums(x: np.ndarray, before: np.ndarray | None, after: np.ndarray, clusters: int) -> np.ndarray:
    """(cluster, components and count): what vectors that changed cluster add to it and take from their old one."""
    x = np.column_stack([x, np.ones(len(x), np.int64)])
    out = np.zeros((clusters, x.shape[1]), np.int64)
    moved = np.arange(len(x)) if before is None else np.flatnonzero(before != after)
    for cluster, sign in ((after, 1),) if before is None else ((after, 1), (before, -1)):
        inside = cluster[moved][None, :] == np.arange(clusters)[:, None]
        out += sign * (inside.astype(float) @ x[moved].astype(float)).astype(np.int64)  # below 2**53 for a block
    return out


class Blocks:
    """Tables of one row a block, bucketed alike so that they join where they lie."""

    def __init__(self, spark):
        self.spark, self.tables = spark, []
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(self, rows: DataFrame, spread: bool = False) -> DataFrame:
        name = f"vector_blocks_{uuid.uuid4().hex}"
        self.tables.append(name)
        rows = rows.repartition(self.buckets, "block") if spread else rows
        rows.write.bucketBy(self.buckets, "block").option("path", new_run_dir(self.spark, "vector-blocks")).saveAsTable(name)
        return self.spark.table(name)

    def close(self) -> None:
        """Forget the tables' names."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def whole_vectors(vectors: DataFrame, dims: int, scale: int) -> DataFrame:
    """(vec_id, parts): floor(scale * component) of each vector with ``dims`` finite components."""
    parts = F.transform("embedding", lambda v: F.floor(v.cast("double") * scale))
    bad = lambda v: v.isNull() | F.isnan(v) | (F.abs(v.cast("double") * scale) >= LARGEST)
    return vectors.where((F.size("embedding") == dims) & ~F.exists("embedding", bad)).select("vec_id", parts.cast("array<int>").alias("parts"))


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of (vec_id, parts) as blocks of ``BLOCK`` vectors, numbered by task."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for i in range(0, batch.num_rows, BLOCK):
            rows = batch.slice(i, BLOCK)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([block], pa.int64()), "ids": pa.array([rows.column(0).to_pylist()], pa.list_(pa.int64())),
                "parts": pa.array([rows.column(1).flatten().to_numpy().astype("<i4").tobytes()], pa.binary())})
            block += 1


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dims: int = 64, scale: int = 256, seed: int = 2) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid) of each usable vector.

    Vectors (vec_id, embedding) with exactly ``dims`` components, none of them null or not
    finite, are taken as floor(``scale`` * component); others take no part, nor do those
    beyond 2**27 after scaling. The first centroids are the ``clusters`` vectors with the
    smallest sha256 of "seed:vec_id". Each round assigns every vector to its nearest
    centroid, ties to the smaller number, and moves each centroid to the floor of its
    vectors' mean; one without vectors stays. After the last round vectors are assigned
    once more. ``distance`` is squared; the two inertias sum it over the cluster and over
    all. Repeated rows count each; without usable vectors the result is empty.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dims, scale)
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = np.array([r.parts for r in whole.orderBy(key, "parts").select("parts").limit(clusters).collect()], np.int64).reshape(-1, dims)
    k, history = len(first), first[None]
    totals = np.zeros((k, dims + 1), object)
    result = "vec_id long, cluster int, distance long"
    if not k:
        return spark.createDataFrame([], f"{result}, cluster_inertia long, inertia long, centroid array<long>")
    tables = Blocks(spark)
    try:
        blocks = tables.write(whole.mapInArrow(pack, "block long, ids array<long>, parts binary"), spread=True)
        known = blocks.select("block", "parts", F.lit(None).cast("binary").alias("memory"))
        for _ in range(rounds):
            centroids = Centroids(history)

            def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for block, parts, memory in zip(*(c.to_pylist() for c in batch.columns)):
                        x = _matrix(parts, dims)
                        before = _remembered(memory, len(x))
                        after = centroids.assign(x, before)
                        sums = changed_sums(x, before["cluster"] if memory is not None else None, after["cluster"], k)
                        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64()), "memory": pa.array([after.tobytes()], pa.binary()),
                                                          "sums": pa.array([sums.ravel().tolist()], pa.list_(pa.int64()))})

            memory = tables.write(known.mapInArrow(step, "block long, memory binary, sums array<long>"), spread=True)
            for r in memory.select(F.posexplode("sums").alias("at", "part")).where("part != 0").groupBy("at").agg(
                    F.sum(F.col("part").cast("decimal(38,0)")).alias("sum")).collect():
                totals[divmod(r["at"], dims + 1)] += int(r["sum"])
            mean = [[s // t[-1] for s in t[:-1]] if t[-1] else old for t, old in zip(totals, history[-1].tolist())]
            history = np.concatenate([history, np.array([mean], np.int64)])
            known = blocks.join(memory.hint("shuffle_hash"), "block").select("block", "parts", "memory")
        centroids = Centroids(history)

        def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, parts, memory in zip(*(c.to_pylist() for c in batch.columns)):
                    x = _matrix(parts, dims)
                    cluster = centroids.assign(x, _remembered(memory, len(x)))["cluster"]
                    distance = ((x - history[-1][cluster]) ** 2).sum(axis=1)
                    yield pa.RecordBatch.from_pydict({"vec_id": pa.array(ids, pa.int64()), "cluster": pa.array(cluster), "distance": pa.array(distance)})

        with_ids = (blocks.join(memory.hint("shuffle_hash"), "block").select("ids", "parts", "memory") if rounds
                    else blocks.select("ids", "parts", F.lit(None).cast("binary").alias("memory")))
        assigned = saved(with_ids.mapInArrow(last, result), "clusters")
    finally:
        tables.close()
    inertia = {r.cluster: int(r.inertia) for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = spark.createDataFrame([(c, n, sum(inertia.values()), history[-1][c].tolist()) for c, n in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")

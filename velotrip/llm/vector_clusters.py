"""K-means over embeddings in whole numbers, with dictionaries of subvectors.

A vector is cut into blocks of two components.  Vectors are encoded once, some thousands at a
time: for each block, the distinct subvectors and every vector's code into them.  Nothing is lost,
and as components take few different values, a block has far fewer subvectors than there are
vectors.  In a round, each subvector's distances to the centroids are computed once; a vector's
distances are the sums of those its codes point to.

All sums are exact, so results depend neither on the order of rows nor on how they are dealt.  The
driver holds the centroids only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velotrip.sinks.storage import shared_dir

DIMENSIONS, SCALE = 64, 64
CLUSTERS, ROUNDS, SEED = 16, 3, 1
BLOCK = 2
# Vectors that share dictionaries.
VECTORS_AT_ONCE = 16_384
# Larger whole numbers could give distances that no long holds.
LARGEST = 1 << 26

ENCODED = "ids array<long>, subvectors binary, sizes array<int>, codes binary"


def usable(vector: Column, dimensions: int = DIMENSIONS) -> Column:
    """Whether a vector has exactly ``dimensions`` components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """``floor(SCALE * x)`` of every component."""
    scaled = np.floor(SCALE * vectors.astype(np.float64))
    if len(scaled) and np.abs(scaled).max() > LARGEST:
        raise ValueError(f"embedding components must lie within {LARGEST // SCALE} of 0")
    return scaled.astype(np.int64)


class Encoded:
    """Vectors as codes into the distinct subvectors of each block."""

    def __init__(self, subvectors: list[np.ndarray], codes: np.ndarray):
        self.subvectors, self.codes = subvectors, codes

    @classmethod
    def of(cls, vectors: np.ndarray) -> Encoded:
        subvectors, codes = [], []
        for at in range(0, vectors.shape[1], BLOCK):
            block = vectors[:, at:at + BLOCK]
            pair = block[:, 0] << 32 | block[:, 1] & 0xFFFFFFFF
            _, first, code = np.unique(pair, return_index=True, return_inverse=True)
            subvectors.append(block[first])
            codes.append(code)
        return cls(subvectors, np.array(codes, np.int32))

    def distances(self, centroids: np.ndarray) -> np.ndarray:
        """Squared distances of all vectors (rows) to all centroids (columns)."""
        total = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for k, (found, codes) in enumerate(zip(self.subvectors, self.codes)):
            apart = found[:, None] - centroids[None, :, k * BLOCK:(k + 1) * BLOCK]
            total += (apart**2).sum(2)[codes]
        return total

    def sums(self, clusters: np.ndarray, count: int) -> np.ndarray:
        """The sum of each cluster's vectors (rows), from how often it holds each subvector."""
        parts = []
        for found, codes in zip(self.subvectors, self.codes):
            held = np.bincount(clusters * len(found) + codes, minlength=count * len(found))
            parts.append(held.reshape(count, len(found)) @ found)
        return np.concatenate(parts, 1)


def encode(vectors: DataFrame) -> DataFrame:
    """Rows of ``ENCODED``, each for some thousands of (vec_id, embedding)."""
    def pack(ids: list, rows: list[np.ndarray]) -> pa.RecordBatch:
        found = Encoded.of(whole_numbers(np.concatenate(rows)))
        return pa.RecordBatch.from_arrays([
            pa.array([ids], pa.list_(pa.int64())), pa.array([np.concatenate(found.subvectors).tobytes()]),
            pa.array([[len(s) for s in found.subvectors]], pa.list_(pa.int32())), pa.array([found.codes.tobytes()]),
        ], names=["ids", "subvectors", "sizes", "codes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = [], []
        for batch in batches:
            for at in range(0, batch.num_rows, VECTORS_AT_ONCE):
                part = batch.slice(at, VECTORS_AT_ONCE)
                if ids and len(ids) + part.num_rows > VECTORS_AT_ONCE:
                    yield pack(ids, rows)
                    ids, rows = [], []
                ids += part.column(0).to_pylist()
                rows.append(part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, -1))
        if ids:
            yield pack(ids, rows)

    return vectors.select("vec_id", "embedding").mapInArrow(run, ENCODED)


def map_encoded(encoded: DataFrame, compute: Callable[[list, Encoded], dict], fields: str) -> DataFrame:
    """The rows that ``compute`` makes of each group of encoded vectors, given their ids too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                subvectors = np.frombuffer(row["subvectors"], np.int64).reshape(sum(row["sizes"]), -1)
                codes = np.frombuffer(row["codes"], np.int32).reshape(len(row["sizes"]), -1)
                found = Encoded(np.split(subvectors, np.cumsum(row["sizes"])[:-1]), codes)
                yield pa.RecordBatch.from_pydict(compute(row["ids"], found))

    return encoded.mapInArrow(run, fields)


def starting_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in that order."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.where("vec_id is not null").orderBy(place, "embedding").limit(clusters).select("embedding").collect()
    return whole_numbers(np.array([r.embedding for r in first], float).reshape(len(first), DIMENSIONS))


def moved_centroids(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of the vectors nearest to each centroid; one without vectors stays where it is."""
    count = len(centroids)

    def compute(_: list, found: Encoded) -> dict:
        nearest = found.distances(centroids).argmin(1)
        return {"cluster": np.arange(count), "n": np.bincount(nearest, minlength=count),
                "sums": list(found.sums(nearest, count))}

    parts = map_encoded(encoded, compute, "cluster long, n long, sums array<long>")
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("at", "x")).groupBy("cluster", "at").agg(
        F.sum("n").alias("n"), F.sum("x").alias("x")).where("n > 0").collect()
    moved = centroids.copy()
    for row in totals:
        moved[row.cluster, row.at] = row.x // row.n
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS,
                    seed: int = SEED) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of every usable vector, and the centroids, numbered from 0.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.  Vectors of another length
    or with a component that is null or not finite are left out.  Ties go to the smaller number.  With
    fewer vectors than ``clusters``, each is a centroid; equal vectors can make equal centroids, of which
    only the first gets vectors.  Vectors without an id are clustered but never start a cluster.
    """
    shared_dir(vectors.sparkSession)
    kept = vectors.select("vec_id", "embedding").where(usable(F.col("embedding")))
    centroids = starting_centroids(kept, clusters, seed)
    encoded = encode(kept if len(centroids) else kept.limit(0)).checkpoint()
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(encoded, centroids)

    def compute(ids: list, found: Encoded) -> dict:
        apart = found.distances(centroids)
        return {"vec_id": pa.array(ids, pa.int64()), "cluster": apart.argmin(1).astype(np.int32), "distance": apart.min(1)}

    return map_encoded(encoded, compute, "vec_id long, cluster int, distance long"), centroids


def cluster_report(vectors: DataFrame) -> DataFrame:
    """Per usable vector: vec_id, cluster, distance, the sums of distances of its cluster and of all, and its centroid's digest.

    The digest is the SHA-256 of the centroid's components, joined by commas.
    """
    assigned, centroids = cluster_vectors(vectors)
    assigned = assigned.checkpoint()
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    clusters = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")) \
        .withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy())) \
        .join(vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

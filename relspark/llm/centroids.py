"""Centroid clustering of integer vectors by a progressive search over Walsh-Hadamard coefficients.

The transform only adds and subtracts, so integers stay exact, and squared distances between
coefficients are those between vectors, times 64. Its first coefficients, with the fewest changes of
sign, hold the coarse shape. Differences are added up from coarse to fine; a centroid whose sum so far
exceeds the whole distance to another one is out, and only the others are followed to the last
coefficient.

Vectors are transformed once, into a table in the shared folder, which every round of the clustering
reads. A round sends one sum for each centroid and coefficient from each task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relspark.llm.corpus import ship_library
from relspark.session import fresh_path
from relspark.sources.tables import table_path

SIZE = 64
SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
#: Coefficients after which centroids are dropped.
STEPS = (4, 16, 32, SIZE)
#: The largest component, once scaled: distances between coefficients still fit 64 bits.
LARGEST = 1 << 24


def walsh(size: int = SIZE) -> np.ndarray:
    """The Hadamard matrix (a power of 2 in size) with its rows in order of their changes of sign."""
    rows = np.ones((1, 1))
    while len(rows) < size:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows) != 0).sum(axis=1))]


WALSH = walsh()


def coefficients(vectors: np.ndarray) -> np.ndarray:
    """Transform integer rows; sums stay far below 2^53, so floating point is exact."""
    return (vectors @ WALSH.T).astype(np.int64)


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of coefficients the nearest centroid, the first one of several, and the squared distance."""
    sums = ((rows[:, None, :STEPS[0]] - centroids[:, :STEPS[0]]) ** 2).sum(axis=2)
    bound = ((rows - centroids[sums.argmin(axis=1)]) ** 2).sum(axis=1)[:, None]
    left = sums <= bound
    for start, end in zip(STEPS, STEPS[1:]):
        row, centroid = np.nonzero(left)
        sums[row, centroid] += ((rows[row, start:end] - centroids[centroid, start:end]) ** 2).sum(axis=1)
        left &= sums <= bound
    sums[~left] = np.iinfo(np.int64).max
    return sums.argmin(axis=1), sums.min(axis=1) // SIZE


def usable(vector: Column) -> Column:
    """Whether a vector has exactly 64 components and all are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == SIZE) & finite, F.lit(False))


def transform(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """vec_id and the packed coefficients of every usable vector; raises if a component is too large to be exact."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(SCALE * batch["vector"].flatten().to_numpy(zero_copy_only=False)).reshape(-1, SIZE)
            if whole.size and np.abs(whole).max() > LARGEST:
                raise ValueError(f"components beyond {LARGEST // SCALE} can't be clustered exactly")
            packed = coefficients(whole).astype("<i4").tobytes()
            offsets = pa.py_buffer(np.arange(0, len(packed) + 1, 4 * SIZE, dtype=np.int32).tobytes())
            found = pa.Array.from_buffers(pa.binary(), len(whole), [None, offsets, pa.py_buffer(packed)])
            yield pa.RecordBatch.from_arrays([batch["vec_id"], found], ["vec_id", "packed"])

    kept = vectors.filter(usable(F.col(vector))).select(F.col(vec_id).cast("bigint").alias("vec_id"),
                                                        F.col(vector).cast("array<double>").alias("vector"))
    return kept.mapInArrow(rows, "vec_id bigint, packed binary")


def unpacked(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), "<i4").reshape(-1, SIZE).astype(np.int64)


def first_centroids(rows: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The coefficients of the vectors whose hashed ids are the smallest, in that order."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = rows.orderBy(key, "packed").limit(clusters).collect()
    return unpacked(pa.array([x.packed for x in first], pa.binary()))


def moved(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid's new coefficients: those of its vectors' mean, rounded down; without vectors it stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), SIZE + 1), np.int64)
        for batch in batches:
            found = unpacked(batch["packed"])
            cluster, _ = nearest(found, centroids)
            for c in np.unique(cluster):
                own = found[cluster == c]
                totals[c] += np.append(own.sum(axis=0), len(own))
        cluster, place = np.nonzero(totals)
        yield pa.RecordBatch.from_pydict({"cluster": cluster, "place": place, "total": totals[cluster, place]})

    parts = rows.select("packed").mapInArrow(sums, "cluster bigint, place bigint, total bigint")
    totals = np.zeros((len(centroids), SIZE + 1), object)
    for x in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals[x.cluster, x.place] = int(x.total)
    signs, after = WALSH.astype(int).astype(object), centroids.copy()
    for c in np.flatnonzero(totals[:, SIZE]):
        mean = totals[c, :SIZE] @ signs // SIZE // totals[c, SIZE]  # the transform undone, then divided: both exact
        after[c] = coefficients(mean.astype(np.int64))
    return after


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED,
                    vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Cluster vectors of 64 components, scaled by 1024 and rounded down, around moving centroids.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia (distances summed over the
    cluster and over all) and centroid_sha256, of the final centroid's components joined by commas.
    Vectors that are NULL, of another length or with a NULL or infinite component or NaN are left out. Repeated
    rows count each; of vectors with one id, the one with the smaller coefficients comes first. Fewer
    vectors than clusters give as many clusters as vectors, and none give no rows.
    """
    spark = vectors.sparkSession
    ship_library(spark)
    path = fresh_path(spark, "coefficients")
    transform(vectors, vec_id, vector).write.parquet(path)
    rows = spark.read.parquet(path)
    centroids, before = first_centroids(rows, clusters, seed), None
    for _ in range(rounds):
        if before is not None and np.array_equal(before, centroids):
            break  # no later round would change anything
        before, centroids = centroids, moved(rows, centroids) if len(centroids) else centroids

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(unpacked(batch["packed"]), centroids)
            yield pa.RecordBatch.from_pydict({"vec_id": batch["vec_id"], "cluster": pa.array(cluster, pa.int32()), "distance": distance})

    path = fresh_path(spark, "clusters")
    rows.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint").write.parquet(path)
    assigned = spark.read.parquet(path)
    inertia = {x.cluster: x.inertia for x in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    means = (centroids @ WALSH.astype(np.int64)) // SIZE
    named = [(c, inertia[c], sum(inertia.values()), hashlib.sha256(",".join(map(str, means[c].tolist())).encode()).hexdigest())
             for c in sorted(inertia)]
    final = spark.createDataFrame(named, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(final), "cluster").select("vec_id", "cluster", "distance", *final.columns[1:])


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The embeddings table in eight clusters."""
    return cluster_vectors(spark.read.parquet(table_path(base_dir, "embeddings")))

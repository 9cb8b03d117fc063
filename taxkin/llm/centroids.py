"""Clusters of whole-number vectors by nearest centroid, exact in every distance.

Most centroids are ruled out without looking at whole vectors.  Vectors are rotated onto
their principal components once; the first few rotated coordinates and the length of the
rest are stored beside the vector.  For a vector and a centroid, the squared distance of the
first coordinates plus the squared difference of the two remaining lengths can't exceed
their squared distance.  Only centroids whose bound doesn't lie above a distance already
known are compared in full, in whole numbers, so rounding never decides.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxkin.llm.vectors import add_all, all_finite, fold, matrix, whole_numbers
from taxkin.session import checkpoint_root

ROWS_AT_ONCE = 2048
LARGEST_ENTRY = 1 << 28  # beyond it, a squared distance may not fit 64 bits
SLACK = 1e-12  # what rounding can add to a bound, as a share of both squared lengths, with a wide margin

RESULT = ("vec_id long, cluster int, distance long, cluster_inertia long, inertia long, "
          "centroid_sha256 string, compared int")


@dataclass(frozen=True)
class Rotation:
    """Leading principal directions of the vectors, and the point they turn around."""

    centre: np.ndarray
    leading: np.ndarray

    def __call__(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First rotated coordinates of every vector, and the length of what they leave out."""
        moved = vectors - self.centre
        first = moved @ self.leading
        return first, np.linalg.norm(moved - first @ self.leading.T, axis=1)


def _fit_rotation(vectors: DataFrame, leading: int) -> Rotation | None:
    def moments(batch: pa.RecordBatch) -> tuple:
        x = matrix(batch.column("x"))
        if np.abs(x).max(initial=0) > LARGEST_ENTRY:
            raise ValueError(f"a vector has an entry beyond {LARGEST_ENTRY}; use a smaller scale")
        return len(x), x.sum(axis=0)

    total = fold(vectors.select("x"), moments, add_all)
    if total is None:
        return None
    centre = total[1] / total[0]

    def scatter(batch: pa.RecordBatch) -> tuple:
        moved = matrix(batch.column("x")) - centre
        return (moved.T @ moved,)

    (scattered,) = fold(vectors.select("x"), scatter, add_all)
    return Rotation(centre, np.linalg.eigh(scattered)[1][:, ::-1][:, :leading])


def nearest(
    x: np.ndarray, first: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: Rotation
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest centroid (ties: the smaller number), its squared distance, and centroids compared."""
    first_c, rest_c = rotation(centroids)
    bound = ((first[:, None, :] - first_c) ** 2).sum(axis=2) + (rest[:, None] - rest_c) ** 2
    squares, squares_c = (first**2).sum(axis=1) + rest**2, (first_c**2).sum(axis=1) + rest_c**2
    bound -= SLACK * (squares[:, None] + squares_c)
    guess = bound.argmin(axis=1)
    known = ((x - centroids[guess]) ** 2).sum(axis=1)
    rows, numbers = np.nonzero(bound <= known[:, None])
    exact = np.full(bound.shape, np.iinfo(np.int64).max)
    exact[rows, numbers] = ((x[rows] - centroids[numbers]) ** 2).sum(axis=1)
    cluster = exact.argmin(axis=1)
    return cluster, exact[np.arange(len(x)), cluster], np.bincount(rows, minlength=len(x))


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray, rotation: Rotation) -> Iterator[tuple]:
    for lo in range(0, batch.num_rows, ROWS_AT_ONCE):
        part = batch.slice(lo, ROWS_AT_ONCE)
        x = matrix(part.column("x"))
        rest = part.column("rest").to_numpy(zero_copy_only=False)
        yield part, x, *nearest(x, matrix(part.column("first")), rest, centroids, rotation)


def cluster_vectors(
    embeddings: DataFrame, clusters: int = 40, rounds: int = 5, scale: int = 256, dimensions: int = 64,
    leading: int = 8, seed: int = 2,
) -> DataFrame:
    """Cluster every vector of ``embeddings`` (vec_id, embedding) around ``clusters`` centroids.

    Each entry c counts as floor(scale * c).  The first centroids are the vectors with the
    smallest SHA-256 of "seed:vec_id"; each round moves every centroid with vectors to their mean,
    rounded down per entry.  Returned per vector: its cluster, squared distance, the distances
    summed over its cluster and over all, a digest of its centroid, and how many centroids
    were compared in full.

    Vectors that are null, have another length, or hold a null or non-finite entry are left
    out; other columns are ignored.  Repeated rows count each, and share a result.  With fewer vectors than
    centroids, every vector starts one.  An empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    kept = embeddings.where((F.size("embedding") == dimensions) & all_finite("embedding"))
    vectors = kept.select(F.col("vec_id").cast("long").alias("vec_id"), whole_numbers("embedding", scale).alias("x"))
    rotation = _fit_rotation(vectors, leading)
    if rotation is None:
        return spark.createDataFrame([], RESULT)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, rest = rotation(matrix(batch.column("x")))
            offsets = np.arange(0, first.size + 1, first.shape[1], dtype=np.int32)
            columns = [*batch.columns, pa.ListArray.from_arrays(offsets, first.ravel()), pa.array(rest)]
            yield pa.record_batch(columns, names=["vec_id", "x", "first", "rest"])

    path = f"{checkpoint_root(spark)}/rotated-{uuid.uuid4().hex}"
    vectors.mapInArrow(rotate, "vec_id long, x array<long>, first array<double>, rest double").write.parquet(path)
    stored = spark.read.parquet(path)

    # At most ``clusters`` vectors come to the driver.
    by_hash = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id")), 256)
    centroids = np.array([r.x for r in stored.orderBy(by_hash, "x").limit(clusters).select("x").collect()])

    def totals(batch: pa.RecordBatch) -> tuple:
        counts, inertia = np.zeros((2, len(centroids)), dtype=np.int64)
        sums = np.zeros(centroids.shape, dtype=np.int64)
        for _, x, cluster, distance, _ in _assigned(batch, centroids, rotation):
            np.add.at(counts, cluster, 1)
            np.add.at(sums, cluster, x)
            np.add.at(inertia, cluster, distance)
        return counts, sums, inertia

    for _ in range(rounds):
        counts, sums, _ = fold(stored, totals, add_all)
        means = sums // np.maximum(counts, 1)[:, None]
        centroids = np.where(counts[:, None] > 0, means, centroids)
    inertia = fold(stored, totals, add_all)[2]
    digests = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, cluster, distance, compared in _assigned(batch, centroids, rotation):
                yield pa.record_batch(
                    [part.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance),
                     pa.array(inertia[cluster]), pa.array(np.full(len(cluster), inertia.sum())),
                     pa.array(digests[cluster].tolist()), pa.array(compared.astype(np.int32))],
                    names=["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256", "compared"],
                )

    return stored.mapInArrow(label, RESULT)

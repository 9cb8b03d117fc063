"""Whitening of vectors: uncorrelated components of unit variance, from a spectrum built up bit by bit.

The covariance matrix is never formed.  Each task keeps the eigenvalues and eigenvectors
of the scatter it has seen and adds vectors to them one at a time.  Adding x x' to a known
spectrum moves every eigenvalue to the one root of a *secular equation* between it and the
next; directions that x doesn't touch, and equal eigenvalues, are set aside first
(*deflation*).  A batch is first turned, by a QR factorisation, into as few vectors as
there are dimensions with the same scatter.  The spectra of all tasks are joined by the same
updates, one for each eigenvector.  Last, the vectors are projected on the eigenvectors found
and the small scatter of these projections is solved (*Rayleigh-Ritz*), which removes what
rounding has added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxkin.llm.vectors import add_all, fold, matrix

HALVINGS = 60  # of the interval that holds a root; leaves about a rounding error of it
NEGLIGIBLE = 1e-15  # share of the largest eigenvalue that a deflated direction may hold
NO_VARIANCE = 1e-12  # components under this share of the largest variance count as constant
HALF_BITS = 26  # exact sums of squares are built from halves of this size

RESULT = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, "
          "explained double, identity_error double")


class Spectrum(NamedTuple):
    """Eigenvalues in ascending order and their eigenvectors, as columns."""

    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def zero(cls, dimensions: int) -> Spectrum:
        return cls(np.zeros(dimensions), np.eye(dimensions))


def _merge_equal(values: np.ndarray, vectors: np.ndarray, z: np.ndarray, least: float) -> None:
    """Turn pairs of equal eigenvalues so that x lies in one direction of each; in place."""
    for i in range(len(values) - 1):
        if values[i + 1] - values[i] <= least and z[i]:
            length = np.hypot(z[i], z[i + 1])
            c, s = z[i + 1] / length, z[i] / length
            pair = vectors[:, [i, i + 1]]
            vectors[:, i], vectors[:, i + 1] = pair @ [c, -s], pair @ [s, c]
            z[i], z[i + 1] = 0.0, length


def _secular_roots(d: np.ndarray, z: np.ndarray) -> np.ndarray:
    """``gaps[i, j]`` = d[j] - root i of 1 + sum(z**2 / (d - root)) = 0, for ascending d.

    Roots are sought as distances from the nearer end of their interval, which keeps the
    gaps accurate where a root lies close to an eigenvalue.
    """
    ends = np.append(d[1:], d[-1] + z @ z)
    width = ends - d

    def above(gaps: np.ndarray) -> np.ndarray:
        return 1 + (z**2 / gaps).sum(axis=1) > 0

    right = ~above(d - (d + width / 2)[:, None])
    right[-1] = False  # there is no eigenvalue at the end of the last interval
    origin = np.where(right, ends, d)
    low, high = np.where(right, -width / 2, 0.0), np.where(right, 0.0, width / 2)
    high[-1] = width[-1]
    from_origin = d - origin[:, None]
    for _ in range(HALVINGS):
        middle = (low + high) / 2
        over = above(from_origin - middle[:, None])
        low, high = np.where(over, low, middle), np.where(over, middle, high)
    # The end away from the origin is never an eigenvalue itself.
    return from_origin - np.where(right, low, high)[:, None]


def add_vector(spectrum: Spectrum, x: np.ndarray) -> Spectrum:
    """The spectrum of V diag(values) V' + x x'."""
    values, vectors = spectrum.values, spectrum.vectors.copy()
    z = vectors.T @ x
    size = np.linalg.norm(z)
    if not size:
        return spectrum
    least = NEGLIGIBLE * max(values[-1], size**2)
    z[np.abs(z) * size <= least] = 0.0
    _merge_equal(values, vectors, z, least)
    moves = np.abs(z) * size > least
    if not moves.any():
        return spectrum
    d = values[moves]
    gaps = _secular_roots(d, z[moves])
    # The vector for which the roots found are exact: eigenvectors made from it are orthogonal.
    between = d - d[:, None]
    np.fill_diagonal(between, 1.0)
    ratios = -gaps / between.T
    z_exact = np.sqrt(np.abs(ratios.prod(axis=0))) * np.sign(z[moves])
    turned = z_exact / gaps
    turned /= np.linalg.norm(turned, axis=1)[:, None]
    values = values.copy()
    values[moves] = d - np.diag(gaps)
    vectors[:, moves] = vectors[:, moves] @ turned.T
    order = np.argsort(values, kind="stable")
    return Spectrum(values[order], vectors[:, order])


def join_spectra(a: Spectrum, b: Spectrum) -> Spectrum:
    """The spectrum of the sum of two scatters."""
    for value, vector in zip(b.values, b.vectors.T):
        if value > 0:
            a = add_vector(a, np.sqrt(value) * vector)
    return a


class _Centring(NamedTuple):
    """Whole-number count and sums: deviations from the mean come out exact, times ``n``."""

    n: int
    sums: np.ndarray

    def scaled(self, batch: pa.RecordBatch) -> np.ndarray:
        return self.n * matrix(batch.column("x")) - self.sums

    def __call__(self, batch: pa.RecordBatch) -> np.ndarray:
        return self.scaled(batch) / self.n


def _fit_centring(vectors: DataFrame) -> _Centring | None:
    total = fold(vectors, lambda b: (b.num_rows, matrix(b.column("x")).sum(axis=0)), add_all)
    if total is None:
        return None
    centring = _Centring(int(total[0]), total[1])

    def furthest(batch: pa.RecordBatch) -> float:
        return float(np.abs(matrix(batch.column("x")).astype(float) * centring.n - centring.sums).max())

    if fold(vectors, furthest, max) >= 2.0 ** (2 * HALF_BITS):
        raise ValueError(f"count times the largest deviation takes over {2 * HALF_BITS} bits; use a smaller scale")
    return centring


def _squares_by_halves(scaled: np.ndarray) -> list[pa.Array]:
    """Sums of squares per row in three parts that each fit 64 bits: high, cross and low."""
    scaled = np.abs(scaled)
    high, low = scaled >> HALF_BITS, scaled & ((1 << HALF_BITS) - 1)
    return [pa.array((a * b).sum(axis=1)) for a, b in ((high, high), (high, low), (low, low))]


def whiten_vectors(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Whitened components of every vector of ``vectors`` (vec_id, x: whole numbers).

    One row per vector and component, numbered from 1 by falling variance: the vector's
    deviation from the mean along the component, over the component's standard deviation.
    Beside it: the number of vectors n, ``deviation`` (n * n times the squared distance from
    the mean, exact), the component's share of the variance, and ``identity_error``, by how much the
    covariance of all whitened values differs from the identity at most.

    All vectors count for the mean and the covariance, repeated rows each.  Vectors whose
    length isn't the commonest one (of equally common ones, the largest) are left out, as are
    null ones; other columns are ignored.  Along a component without variance every vector
    is null, and ``identity_error`` leaves it out.  An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    lengths = vectors.where(F.size("x") > 0).groupBy(F.size("x").alias("length")).count()
    commonest = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if commonest is None:
        return spark.createDataFrame([], RESULT)
    kept = vectors.where(F.size("x") == commonest.length).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("x").cast("array<long>").alias("x")
    )
    centred = _fit_centring(kept.select("x"))

    def spectrum(batch: pa.RecordBatch) -> Spectrum:
        found = Spectrum.zero(len(centred.sums))
        for row in np.linalg.qr(centred(batch), mode="r"):
            found = add_vector(found, row)
        return found

    basis = np.linalg.qr(fold(kept.select("x"), spectrum, join_spectra).vectors)[0]

    def projected_scatter(batch: pa.RecordBatch) -> tuple:
        projected = centred(batch) @ basis
        return (projected.T @ projected,)

    (scatter,) = fold(kept.select("x"), projected_scatter, add_all)
    values, turn = np.linalg.eigh(scatter / centred.n)
    values, axes = values[::-1][:components], (basis @ turn)[:, ::-1][:, :components]
    varied = values > NO_VARIANCE * max(values[0], 0.0)
    scaled_axes = axes / np.sqrt(np.where(varied, values, np.inf))

    def whitened_scatter(batch: pa.RecordBatch) -> tuple:
        white = centred(batch) @ scaled_axes
        return (white.T @ white,)

    (whitened,) = fold(kept.select("x"), whitened_scatter, add_all)
    error = np.abs(whitened / centred.n - np.diag(varied)).max()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = centred(batch) @ scaled_axes
            offsets = np.arange(0, white.size + 1, white.shape[1], dtype=np.int32)
            entries = pa.array(white.ravel(), mask=~np.tile(varied, len(white)))
            yield pa.record_batch(
                [batch.column("vec_id"), *_squares_by_halves(centred.scaled(batch)), pa.ListArray.from_arrays(offsets, entries)],
                names=["vec_id", "high", "cross", "low", "white"],
            )

    shares = F.array(*[F.lit(float(v)) for v in values / np.trace(scatter) * centred.n]) if varied.any() else None
    rows = kept.mapInArrow(project, "vec_id long, high long, cross long, low long, white array<double>")
    half = F.lit(1 << HALF_BITS).cast("decimal(38,0)")
    return rows.select(
        "vec_id", ((F.col("high") * half + 2 * F.col("cross")) * half + F.col("low")).cast("decimal(38,0)").alias("deviation"),
        F.posexplode("white").alias("_position", "whitened"),
    ).select(
        "vec_id", (F.col("_position") + 1).alias("component"), F.lit(centred.n).cast("long").alias("n"), "deviation", "whitened",
        (F.lit(None).cast("double") if shares is None else shares[F.col("_position")]).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )

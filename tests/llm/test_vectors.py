"""Operators on vectors, against plain numpy versions of their results."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxkin.llm import centroids, whitening

SCHEMA = "vec_id long, embedding array<float>, cluster int, x string"


def _rows(n, dimensions, seed=1):
    """Made-up vectors around five points, with copies, and rows that hold no usable vector."""
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(5, dimensions)) * np.linspace(2, 0.01, dimensions)
    vectors = (points[rng.integers(0, 5, n)] + rng.normal(size=(n, dimensions)) * 0.1).astype(np.float32)
    vectors[n // 2] = vectors[0]
    rows = [(i, v.tolist(), 1, "x") for i, v in enumerate(vectors)]
    odd = [None, [], [1.0], [None] * dimensions, [float("nan")] * dimensions, [float("inf")] * dimensions]
    return rows + [rows[3]] + [(1000 + i, v, None, None) for i, v in enumerate(odd)]


def _plain_clusters(vectors, clusters, rounds):
    order = sorted(range(len(vectors)), key=lambda i: (hashlib.sha256(f"2:{vectors[i][0]}".encode()).hexdigest(), vectors[i][1]))
    x = np.array([v for _, v in vectors])
    middle = x[order[:clusters]]
    for step in range(rounds + 1):
        distance = ((x[:, None] - middle) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if step < rounds:
            middle = np.array([x[cluster == k].sum(axis=0) // (cluster == k).sum() if (cluster == k).any() else m
                               for k, m in enumerate(middle)])
    return cluster, distance.min(axis=1), middle


@pytest.mark.parametrize("n", [300, 12])
def test_clusters_equal_a_plain_search(spark, n):
    rows = _rows(n, 16)
    got = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), 20, 4, dimensions=16, leading=3).collect()
    vectors = [(i, np.floor(np.array(v, dtype=float) * 256).astype(int).tolist()) for i, v, *_ in rows[: n + 1]]
    cluster, distance, middle = _plain_clusters(vectors, 20, 4)
    inertia = [int(distance[cluster == k].sum()) for k in cluster]
    digest = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middle.tolist()]
    expected = [(i, int(k), int(d), t, int(distance.sum()), digest[k])
                for (i, _), k, d, t in zip(vectors, cluster, distance, inertia)]
    assert sorted(tuple(r)[:6] for r in got) == sorted(expected)
    if n == 300:
        assert np.mean([r.compared for r in got]) < 10


def test_no_vectors_no_clusters(spark):
    rows = _rows(5, 4)[6:]
    assert centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA)).count() == 0
    assert centroids.cluster_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_adding_vectors_one_by_one_gives_the_spectrum_of_their_scatter():
    rng = np.random.default_rng(7)
    repeated = np.eye(8)[[0, 0, 1, 2, 2]] * 3.0
    x = np.concatenate([repeated, np.zeros((1, 8)), rng.normal(size=(40, 8)) * np.geomspace(1e3, 1e-3, 8)])
    found = whitening.Spectrum.zero(8)
    for i, row in enumerate(x):
        found = whitening.add_vector(found, row)
        scatter = x[: i + 1].T @ x[: i + 1]
        assert np.allclose(found.values, np.linalg.eigvalsh(scatter), atol=1e-12 * np.abs(scatter).max() + 1e-14)
        assert np.allclose(found.vectors.T @ found.vectors, np.eye(8), atol=1e-12)
        assert np.allclose(found.vectors * found.values @ found.vectors.T, scatter, atol=1e-12 * np.abs(scatter).max() + 1e-14)


def _whole(rows, shift):
    return [(i, [int(np.floor(c * 64)) + shift for c in v]) for i, v, *_ in rows]


def test_whitened_components_equal_an_eigendecomposition(spark):
    rows = _whole(_rows(400, 12)[:401], 1_000_000)
    df = spark.createDataFrame([*rows, (5, None), (6, [1, 2])], "vec_id long, x array<long>")
    got = whitening.whiten_vectors(df.withColumn("n", F.lit("x")).repartition(3), 5).collect()
    x = np.array([v for _, v in rows], dtype=object)
    exact = (len(x) * x - x.sum(axis=0)).astype(float) / len(x)
    values, axes = np.linalg.eigh(exact.T @ exact / len(x))
    expected = exact @ axes[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    assert len(got) == 5 * len(rows)
    by_vector = {}
    for r in sorted(got, key=lambda r: r.component):
        by_vector.setdefault(r.vec_id, {})[r.component] = r
    for (i, v), row in zip(rows, expected):
        mine = by_vector[i]
        assert int(mine[1].deviation) == sum((len(x) * a - b) ** 2 for a, b in zip(v, x.sum(axis=0)))
        assert np.allclose(np.abs([mine[k].whitened for k in range(1, 6)]), np.abs(row), atol=1e-9)
        assert np.allclose([mine[k].explained for k in range(1, 6)], values[::-1][:5] / values.sum())
    assert {r.n for r in got} == {len(x)} and max(r.identity_error for r in got) < 1e-9


def test_components_without_variance_are_null(spark):
    rows = [(i, [7, i % 2, 5]) for i in range(10)]
    got = whitening.whiten_vectors(spark.createDataFrame(rows, "vec_id long, x array<long>")).collect()
    assert {(r.component, r.whitened is None) for r in got} == {(1, False), (2, True), (3, True)}
    same = spark.createDataFrame([(1, [3, 3]), (2, [3, 3])], "vec_id long, x array<long>")
    assert {r.whitened for r in whitening.whiten_vectors(same).collect()} == {None}
    assert whitening.whiten_vectors(same.limit(0)).count() == 0

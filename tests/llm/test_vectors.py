"""Whitening and clustering of vectors, compared with plain numpy over the whole table."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from pyspark.sql import functions as F

from playlens.llm.clustering import cluster_vectors
from playlens.llm.queries import clustered_embeddings, whitened_embeddings
from playlens.llm.spectral import eigenvectors
from playlens.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, point string, cluster int"


def table(spark, vectors):
    """Vectors numbered from 0, beside columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, v, "x", 9) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def finite(vectors):
    return [(i, v) for i, v in enumerate(vectors) if v is not None and all(c is not None and np.isfinite(c) for c in v)]


@pytest.mark.parametrize("matrix", [
    np.eye(4), np.zeros((3, 3)), np.ones((5, 5)), np.diag([0.0, 1, 2]), np.diag([3.0, 3, 3, 1, 1]),
    np.cov(np.random.default_rng(1).standard_normal((40, 300))), np.array([[2.0]])])
def test_eigenvectors_also_of_equal_eigenvalues(matrix):
    values, vectors = eigenvectors(matrix, 32)
    np.testing.assert_allclose(values, np.linalg.eigvalsh(matrix)[::-1][:32], atol=1e-12)
    np.testing.assert_allclose(matrix @ vectors, vectors * values, atol=1e-12)
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-12)


def test_whitening_equals_numpy_and_leaves_unusable_vectors_out(spark):
    rng = np.random.default_rng(2)
    vectors = [list(map(float, v)) for v in rng.standard_normal((60, 5)) @ rng.standard_normal((5, 5)) + 300]
    vectors += [vectors[0], None, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, []]
    rows = {row["id"]: row for row in whiten(table(spark, vectors)).collect()}
    ids = [i for i, v in finite(vectors) if v]
    assert sorted(rows) == ids

    x = np.floor(64 * np.array([vectors[i] for i in ids], dtype=np.float32).astype(float)).astype(int)
    away = len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = away / len(x) @ axes[:, ::-1] / np.sqrt(values[::-1])
    got = np.array([rows[i]["whitened"] for i in ids])
    np.testing.assert_allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert [rows[i]["deviation"] for i in ids] == (away**2).sum(axis=1).tolist()
    np.testing.assert_allclose(rows[0]["explained"], values[::-1] / values.sum())
    assert rows[0]["identity_error"] < 1e-9 and rows[0]["n"] == len(ids)


def test_whitening_of_equal_vectors_and_of_none(spark):
    rows = whiten(table(spark, [[1.0, 2.0]] * 3)).collect()
    assert [(row["deviation"], row["whitened"]) for row in rows] == [(0, [])] * 3
    assert whiten(table(spark, [None])).count() == 0
    assert whiten(table(spark, [])).count() == 0


def test_vectors_of_other_length_are_whitened_apart(spark):
    rng = np.random.default_rng(3)
    short, long = (rng.standard_normal((20, width)).tolist() for width in (2, 3))
    both = {row["id"]: row["whitened"] for row in whiten(table(spark, short + long)).collect()}
    alone = {row["id"]: row["whitened"] for row in whiten(table(spark, short)).collect()}
    for i, values in alone.items():
        np.testing.assert_allclose(np.abs(both[i]), np.abs(values), atol=1e-9)
    assert len(both[len(short)]) == 3


def plain_clusters(points, places, rounds):
    for left in range(rounds, -1, -1):
        far = ((points[:, None] - places[None]) ** 2).sum(axis=2)
        cluster = far.argmin(axis=1)
        if left:
            places = np.array([points[cluster == j].sum(axis=0) // max((cluster == j).sum(), 1)
                               if (cluster == j).any() else place for j, place in enumerate(places)])
    return cluster, far.min(axis=1), places


@pytest.mark.parametrize("spread", [1, 40])
def test_clusters_equal_plain_search_with_ties(spark, spread):
    # Few different whole numbers make many equal distances and repeated vectors.
    rng = np.random.default_rng(spread)
    points = rng.integers(-spread, spread + 1, (400, 3))
    found, clusters = cluster_vectors(table(spark, (points / 64).tolist() + [None, [1.0, None, 2.0], [1.0]]),
                                      first=-F.col("id"), width=3, clusters=9, rounds=6)
    cluster, far, places = plain_clusters(points, points[::-1][:9], 6)
    assert [tuple(row) for row in found.orderBy("id").collect()] == list(zip(range(400), cluster.tolist(), far.tolist()))
    rows = clusters.orderBy("cluster").collect()
    assert [row["centroid"] for row in rows] == places.tolist()
    assert sum(row["cluster_inertia"] for row in rows) == far.sum()


def test_clusters_of_few_vectors_and_of_none(spark):
    found, clusters = cluster_vectors(table(spark, [[0.0], [1.0]]), first=F.col("id"), width=1)
    assert found.orderBy("id").collect() == [(0, 0, 0), (1, 1, 0)] and clusters.count() == 2
    found, clusters = cluster_vectors(table(spark, [None]), first=F.col("id"), width=1)
    assert found.count() == clusters.count() == 0


def test_embedding_jobs(spark, data_root):
    """On the table with NULLs: 32 rows for each usable vector, and clusters as plain search gives them."""
    tables = f"{data_root}/odd"
    rows = {row["vec_id"]: row["embedding"] for row in spark.read.parquet(f"{tables}/embeddings.parquet").collect()}
    rows = {i: v for i, v in rows.items() if v is not None and len(v) == 64 and all(c is not None and np.isfinite(c) for c in v)}
    assert whitened_embeddings(spark, tables).count() == 32 * len(rows)

    ids = sorted(rows, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    points = np.floor(64 * np.array([rows[i] for i in ids])).astype(int)
    cluster, far, places = plain_clusters(points, points[:16], 3)
    got = {row["vec_id"]: row for row in clustered_embeddings(spark, tables).collect()}
    assert [(got[i]["cluster"], got[i]["distance"]) for i in ids] == list(zip(cluster, far))
    assert {row["inertia"] for row in got.values()} == {far.sum()}
    assert got[ids[0]]["centroid_sha256"] == hashlib.sha256(",".join(map(str, places[cluster[0]])).encode()).hexdigest()

"""The embedding operators against direct computations on small made-up vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from rainmill.llm.centroids import cluster_vectors
from rainmill.llm.near_vectors import colliding, group_near_vectors, least_collisions, unit_rows
from rainmill.llm.whitening import covariance, products, refined_eigenvectors, whiten

#: Extra columns carry names that the operators use inside.
SCHEMA = "vec_id long, embedding array<float>, label int, id string, x string, cluster string"
ODD = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 1.0, 2.0], [3e30, 1.0, 1.0]]


def frame(spark, vectors, labels=None, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    labels = [0] * len(vectors) if labels is None else labels
    return spark.createDataFrame(
        [(i, None if v is None else [None if c is None else float(c) for c in v], l, "a", "b", "c")
         for i, v, l in zip(ids, vectors, labels)], SCHEMA)


def clusters_by_hand(vectors, k, rounds):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int)
    order = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = x[order[:k]].copy()

    def assign():
        apart = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(rounds):
        cluster, _ = assign()
        for c in set(cluster.tolist()):
            centroids[c] = x[cluster == c].sum(axis=0) // (cluster == c).sum()
    return (*assign(), centroids)


def test_clusters_equal_a_direct_computation(spark):
    rng = np.random.default_rng(1)
    # Coarse values make equal distances and equal vectors common.
    vectors = rng.integers(-2, 3, (300, 3)) / 2
    rows, centroids = cluster_vectors(
        frame(spark, [*vectors.tolist(), *ODD]), clusters=7, rounds=3, dimensions=3, pivots=3)
    cluster, distance, expected = clusters_by_hand(vectors, 7, 3)
    assert centroids == expected.tolist()
    assert sorted(map(tuple, rows.collect())) == [
        (i, c, d) for i, (c, d) in enumerate(zip(cluster.tolist(), distance.tolist()))]


def test_clusters_of_few_or_no_vectors(spark):
    rows, centroids = cluster_vectors(frame(spark, [[1, 2, 3], [1, 2, 3]]), dimensions=3)
    assert centroids == [[256, 512, 768]] * 2
    assert {tuple(r) for r in rows.collect()} == {(0, 0, 0), (1, 0, 0)}
    rows, centroids = cluster_vectors(frame(spark, ODD), dimensions=3)
    assert rows.columns == ["vec_id", "cluster", "distance"] and not rows.collect() and not centroids


@pytest.mark.parametrize("values", [
    [9, 7, 4, 1], [5, 5, 5, 1], [5 + 1e-9, 5, 5 - 1e-9, 1], [3, 3, 1, 1], [2, 1e-9, 1e-12, 0]])
def test_eigenvectors_are_right_in_double_precision(values):
    # Orthogonal without rounding, so that the matrix has exactly these eigenvectors.
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], np.longdouble) / 2
    matrix = turn @ np.diag(np.array(values, np.longdouble)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, x = refined_eigenvectors(matrix)
    assert np.allclose(found, values, rtol=1e-14, atol=1e-15)
    assert np.abs(x.T @ x - np.eye(4)).max() < 1e-15
    assert np.abs((matrix @ x - x * found)).max() < 4e-15
    for i, value in enumerate(values):
        if min(abs(value - v) for j, v in enumerate(values) if j != i) > 1e-10:
            assert abs(abs(float(turn[:, i] @ x[:, i])) - 1) < 1e-15


def test_covariance_is_exact_for_large_numbers():
    x = np.random.default_rng(3).integers(-(1 << 23), 1 << 23, (50, 3))
    centre = (x.sum(axis=0) // 50).tolist()
    got = covariance(products(x - centre).tolist(), x.sum(axis=0).tolist(), centre, 50)
    assert np.allclose(got.astype(float), np.cov(x.T, bias=True), rtol=1e-12)


def test_whitening_equals_a_direct_computation(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((200, 5)) @ np.diag([4, 3, 2, 1, 0.5])).astype(np.float32)
    vectors = np.vstack([vectors, vectors[:1], vectors[:1], vectors[:1]])
    rows, facts = whiten(frame(spark, [*vectors.tolist(), *ODD, [1, 2]]), components=3)
    x = np.floor(vectors.astype(float) * 256)
    distinct = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = (x - distinct.mean(axis=0)) @ axes[:, :1:-1] / np.sqrt(values[:1:-1])
    got = sorted(map(tuple, rows.collect()))
    assert [r[0] for r in got] == list(range(len(x)))
    assert [r[1] for r in got] == ((len(distinct) * x - distinct.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert np.allclose(np.abs([r[2] for r in got]), np.abs(expected), atol=1e-9)
    assert facts["n"] == 200 and facts["identity_error"] < 1e-9
    assert np.allclose(facts["explained"], values[:1:-1] / values.sum())


def test_whitening_without_variance_or_rows(spark):
    rows, facts = whiten(frame(spark, [[1, 2]] * 3))
    assert [tuple(r) for r in rows.orderBy("vec_id").collect()] == [(i, 0, []) for i in range(3)]
    assert facts["n"] == 1 and facts["explained"] == []
    rows, facts = whiten(frame(spark, ODD[:5]))
    assert not rows.collect() and facts["n"] == 0


def groups_by_hand(vectors, labels, cosine):
    n = len(vectors)
    links = [set() for _ in range(n)]
    for i in range(n):
        for j in range(i):
            a, b = np.array(vectors[i], float), np.array(vectors[j], float)
            if labels[i] == labels[j] and a @ b / np.sqrt((a @ a) * (b @ b)) >= cosine:
                links[i].add(j)
                links[j].add(i)
    component = list(range(n))
    for _ in range(n):
        component = [min(component[k] for k in (i, *links[i])) for i in range(n)]
    return [(i, len(links[i]), component[i], component[i] == i) for i in range(n)]


@pytest.mark.parametrize("block", [4096, 40])
def test_near_vectors_equal_all_pairs(spark, block):
    """Also where cells are split, and where copies too close to split fill several blocks."""
    rng = np.random.default_rng(5)
    base = rng.standard_normal((60, 16))
    close = base[:20] + 0.05 * rng.standard_normal((20, 16))
    crowd = base[50] + 0.07 * rng.standard_normal((100, 16))
    vectors = np.vstack([base, base[:5], 2 * base[:5], close, crowd]).astype(np.float32).tolist()
    labels = [i % 2 for i in range(50)] + [0] * (len(vectors) - 50)
    odd = [None, [0.0] * 16, [float("nan")] * 16, base[0].tolist(), base[0].tolist()]
    ids = [*range(len(vectors) + 4), None]
    rows = group_near_vectors(frame(spark, vectors + odd, [*labels, 0, 0, 0, None, 0], ids), block=block)
    alone = [(i, 0, i, True) for i in range(len(vectors), len(vectors) + 4)]
    got = sorted(map(tuple, rows.where("vec_id IS NOT NULL").collect()))
    assert got == groups_by_hand(vectors, labels, 0.98) + alone
    assert [tuple(r) for r in rows.where("vec_id IS NULL").collect()] == [(None, 0, None, True)]


def test_pairs_at_the_limit_are_found_and_others_rarely_compared():
    rng = np.random.default_rng(6)
    first = unit_rows(rng.standard_normal((2000, 32)))
    aside = rng.standard_normal((2000, 32))
    aside = unit_rows(aside - (aside * first).sum(axis=1, keepdims=True) * first)
    second = 0.98 * first + np.sqrt(1 - 0.98 ** 2) * aside
    pairs = compared = 0
    for i, near in colliding(np.vstack([first, second]), 2000, 0.98):
        pairs += i + 2000 in near
        compared += len(near)
    assert pairs >= 1998
    assert compared < 2 * pairs
    assert least_collisions() > 10


def test_near_vectors_of_an_empty_table(spark):
    rows = group_near_vectors(frame(spark, []))
    assert rows.columns == ["vec_id", "n_links", "component_id", "kept"] and not rows.collect()

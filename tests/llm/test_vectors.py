"""Whitening and near duplicates of embeddings against dense computations on small made-up vectors."""

from fractions import Fraction

import numpy as np
import pytest

from wayline.llm import cross_polytope, whitening
from wayline.llm.exact_spectrum import characteristic_polynomial, eigenvectors, largest_roots, polynomial_modulo, primes

SCHEMA = "vec_id long, embedding array<float>, node string, found int"
NAN, INF = float("nan"), float("inf")


def _frame(spark, rows):
    return spark.createDataFrame([(i, v if v is None else [float(x) if x is not None else None for x in v], "clash", 0) for i, v in rows], SCHEMA)


def _near_copies(rng, size, groups, noise):
    centres = rng.normal(size=(groups, size))
    return centres[rng.integers(0, groups, 400)] + noise * rng.normal(size=(400, size))


def _expected(vectors, cosine=0.95):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = units @ units.T >= cosine
    reach = linked
    while True:
        further = (reach.astype(int) @ linked) > 0
        if (further == reach).all():
            return linked.sum(axis=1) - 1, reach.argmax(axis=1)
        reach = further


@pytest.mark.parametrize("max_bucket", [20_000, 7])
def test_links_equal_all_pairs_also_when_buckets_are_dealt_out(spark, max_bucket):
    vectors = _near_copies(np.random.default_rng(3), 48, 60, 0.15).astype(np.float32)
    vectors[50:80] = vectors[0]
    links, component = _expected(vectors.astype(float))
    assert links.max() > 30 and (links == 0).sum() < 390
    found = cross_polytope.near_duplicate_vectors(_frame(spark, enumerate(vectors.tolist())), max_bucket=max_bucket).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        i: (links[i], component[i], component[i] == i) for i in range(len(vectors))}


def test_buckets_meet_for_nearly_all_pairs_at_the_threshold():
    rng = np.random.default_rng(4)
    a, b = rng.normal(size=(2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.95 * a + np.sqrt(1 - 0.95**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    for hashes in (2, 3):
        hashing = cross_polytope.CrossPolytopeHash(hashes=hashes)
        x, y = hashing.buckets(a), hashing.buckets(b)
        assert (x[:, :, :, None] == y[:, :, None, :]).any(axis=(1, 2, 3)).mean() > 0.999


def test_links_of_odd_vectors(spark):
    rows = [(5, [1, 0, 0]), (3, [2, 0, 0]), (9, None), (8, []), (7, [0, 0, 0]), (6, [NAN, 1, 0]), (4, [INF, 1, 0]), (2, [None, 1, 0]),
            (1, [1, 0]), (10, [3]), (11, [1]), (None, [5, 0, 0]), (12, [0, 1, 0]), (12, [0, 1, 0])]
    found = sorted(((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in cross_polytope.near_duplicate_vectors(_frame(spark, rows)).collect()))
    alone = [(i, 0, i, True) for i in (1, 2, 4, 6, 7, 8, 9)]
    assert found == sorted([(0, 2, 3, False), (3, 2, 3, True), (5, 2, 3, False), (10, 1, 10, True), (11, 1, 10, False), (12, 1, 12, True), (12, 1, 12, True), *alone])
    assert cross_polytope.near_duplicate_vectors(_frame(spark, [])).count() == 0


def test_spectrum_of_matrices_with_known_roots(spark):
    rng = np.random.default_rng(5)
    for roots in ([7, 7, 7, 2, 0], [1], [0, 0], [10**12 + 1, 10**12, 5, 5, 1, 0]):
        turn = np.eye(len(roots), dtype=object) * 1
        matrix = np.diag(np.array(roots, dtype=object))
        order = rng.permutation(len(roots))
        matrix = (turn[order] @ matrix @ turn[order].T)
        polynomial = characteristic_polynomial(spark, matrix)
        expected = [1]
        for root in roots:
            expected = [a - root * b for a, b in zip([0, *expected], [*expected, 0])]
        assert polynomial == expected
        positive = sorted((r for r in roots if r), reverse=True)
        assert largest_roots(polynomial, 9) == [r << 128 for r in positive]
        vectors = eigenvectors(matrix, largest_roots(polynomial, 9))
        assert np.allclose(vectors @ vectors.T, np.eye(len(positive)))
        assert np.allclose(vectors @ matrix.astype(float), np.array(positive)[:, None] * vectors)


def test_polynomial_modulo_a_prime_equals_power_sums():
    matrix, prime = np.random.default_rng(6).integers(-50, 50, (7, 7)), primes(1)[0]
    coefficients = [Fraction(1)]
    power = np.eye(7, dtype=object)
    traces = []
    for k in range(1, 8):
        power = power @ matrix.astype(object)
        traces.append(int(np.trace(power)))
        coefficients.append(-sum(coefficients[k - i] * traces[i - 1] for i in range(1, k + 1)) / k)
    assert polynomial_modulo(matrix, prime).tolist() == [int(c) % prime for c in reversed(coefficients)]


def test_whitening_equals_a_dense_computation(spark):
    vectors = (np.random.default_rng(7).normal(size=(300, 5)) @ np.diag([3, 2, 1, 0.5, 0.1])).astype(np.float32)
    rows = _frame(spark, [*enumerate(vectors.tolist()), (900, None), (901, [1, NAN, 0, 0, 0]), (902, [1, 2]), (903, [])])
    model = whitening.fit_whitening(rows, components=3)
    found = rows.select("vec_id", whitening.whitened(model, rows).alias("w")).toPandas().set_index("vec_id").w
    assert found.loc[900:].isna().all() and model.rows == 300
    steps = np.floor(vectors.astype(float) * 1024)
    values, directions = np.linalg.eigh(np.cov(steps.T, bias=True))
    expected = (steps - steps.mean(axis=0)) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert np.allclose(np.abs(np.stack([r["whitened"] for r in found.loc[:299]])), np.abs(expected))
    assert np.allclose(model.explained, values[::-1][:3] / values.sum())
    sums = [int(s) for s in steps.sum(axis=0)]
    assert [int(r["deviation"]) for r in found.loc[:299]] == [sum((300 * int(x) - s) ** 2 for x, s in zip(row, sums)) for row in steps]


def test_products_of_large_steps_are_exact():
    steps = np.floor(np.random.default_rng(8).normal(size=(50, 3)) * 2.0**45)
    whole = [[int(x) for x in row] for row in steps]
    assert whitening.exact_products(steps).tolist() == [[sum(r[i] * r[j] for r in whole) for j in range(3)] for i in range(3)]


def test_whitening_without_variance_has_no_components(spark):
    for rows in ([], [(1, None)], [(1, [1, 2])], [(1, [1, 2]), (1, [1, 2])]):
        frame = _frame(spark, rows)
        model = whitening.fit_whitening(frame)
        assert model.variances == ()
        assert [r.w and r.w.whitened for r in frame.select(whitening.whitened(model, frame).alias("w")).collect()] == [v and [] for _, v in rows]

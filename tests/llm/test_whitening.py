import math
import random

import numpy as np

from pvcube.llm.whitening import centred_squares, covariance, whiten

SCHEMA = "vec_id long, embedding array<float>, n long, component string, x int"


def plain(vectors, components=4):
    """Deviations, projections and shares by numpy's own covariance of the distinct vectors."""
    whole = {i: tuple(math.floor(256 * float(np.float32(c))) for c in v) for i, v in vectors.items()}
    distinct = np.array(sorted(set(whole.values())), float)
    matrix = np.atleast_2d(np.cov(distinct.T, bias=True))
    values, directions = np.linalg.eigh(matrix)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    n, sums = len(distinct), distinct.sum(axis=0).astype(int).tolist()
    deviation = {i: sum((n * a - s) ** 2 for a, s in zip(v, sums)) for i, v in whole.items()}
    white = {i: (np.array(v) - distinct.mean(axis=0)) @ directions / np.sqrt(values) for i, v in whole.items()}
    return n, deviation, white, values / np.trace(matrix)


def test_matches_numpy(spark):
    draw = random.Random(4)
    # Every dimension has a spread of its own, so that components are well apart.
    vectors = {i: [draw.gauss(3, 0.2 * 2**k) for k in range(6)] for i in range(80)}
    vectors |= {i: vectors[i % 7] for i in range(80, 120)}
    odd = [(200, None), (201, []), (202, [1.0, None] + [0.0] * 4), (203, [float("nan")] * 6), (204, [float("-inf")] * 6), (205, [1.0])]
    rows = [(i, v, 1, "c", None) for i, v in [*vectors.items(), *odd]]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    n, deviation, white, explained = plain(vectors)
    assert sorted((r.vec_id, r.component) for r in found) == [(i, k) for i in sorted(vectors) for k in (1, 2, 3, 4)]
    sign = {r.component: math.copysign(1, r.whitened * white[0][r.component - 1]) for r in found if r.vec_id == 0}
    for r in found:
        assert (r.n, r.deviation) == (n, deviation[r.vec_id])
        assert math.isclose(r.whitened * sign[r.component], white[r.vec_id][r.component - 1], abs_tol=1e-9)
        assert math.isclose(r.explained, explained[r.component - 1], rel_tol=1e-9) and r.identity_error < 1e-9


def test_empty_and_constant_tables(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).collect() == []
    same = spark.createDataFrame([(i, [1.0, 2.0], 1, None, None) for i in (1, 1, None)], SCHEMA)
    rows = whiten(same).collect()
    assert len(rows) == 6 and all((r.n, r.deviation, r.whitened, r.explained, r.identity_error) == (1, 0, None, None, None) for r in rows)


def test_sums_stay_exact_beyond_64_bits():
    x = np.array([[2**40, -(2**40), 3], [5, 2**41, -7]])
    centre = np.array([0, 1])
    a, b = x.astype(object)
    b = b - 1
    assert centred_squares(x, centre) == [(a * a).sum(), (b * b).sum(), ((a + b) ** 2).sum()]
    matrix = covariance(3, x.sum(axis=1).tolist(), centre.tolist(), centred_squares(x, centre))
    assert np.allclose(matrix, np.cov(x.astype(float), bias=True), rtol=1e-12)

"""Matrix products against NumPy, on rectangular, square and sparse inputs."""

from __future__ import annotations

import numpy as np

from millrace.operators import matrix as mx
from millrace.sources.matrices import line_cells


def _cells(spark, name, rows):
    df = spark.createDataFrame([(name, i, " ".join(str(x) for x in r)) for i, r in enumerate(rows)],
                               "matrix string, row_index long, line string")
    return line_cells(df).select("i", "j", "v")


def _dense(rows, shape):
    out = np.zeros(shape)
    for r in rows:
        out[r.i, r.j] = r.v
    return out


A = [[3, 0, -1], [2, 5, 4], [0, 0, 0], [-6, 1, 9]]
B = [[1, 4, -2, 0], [0, 3, 8, 5], [7, -1, 2, 6]]


def test_rectangular_product(spark):
    got = _dense(mx.checked_product(_cells(spark, "a", A), _cells(spark, "b", B)).collect(), (4, 4))
    assert np.array_equal(got, np.array(A) @ np.array(B))


def test_square_product_without_broadcast(spark):
    got = mx.multiply(_cells(spark, "a", [[1, 2], [3, 4]]), _cells(spark, "b", [[5, 6], [7, 8]]),
                      broadcast_cells=0).collect()
    assert np.array_equal(_dense(got, (2, 2)), [[19, 22], [43, 50]])


def test_salted_product_matches_broadcast_product(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(-5, 9, size=(40, 7))
    b = rng.integers(-5, 9, size=(7, 5))
    got = mx.multiply(_cells(spark, "a", a.tolist()), _cells(spark, "b", b.tolist()),
                      broadcast_cells=0, salts=6).collect()
    assert np.array_equal(_dense(got, (40, 5)), a @ b)


def test_shape_mismatch_fails(spark):
    import pytest
    with pytest.raises(Exception, match="shapes"):
        mx.checked_product(_cells(spark, "a", A), _cells(spark, "b", A)).collect()


def test_sparse_product_and_dense_rows(spark):
    left = mx.nonzero(_cells(spark, "a", [[0, 2], [0, 0]]))
    right = mx.nonzero(_cells(spark, "b", [[0, 0], [3, 0]]))
    prod = mx.nonzero(mx.multiply(left, right))
    assert [(r.i, r.j, r.v) for r in prod.collect()] == [(0, 0, 6.0)]
    rows = {r.i: r.values for r in mx.dense_rows(prod, 2).collect()}
    assert rows == {0: [6.0, 0.0]}
    every = mx.dense_rows(prod, 2, spark.createDataFrame([(0,), (1,)], "i long"))
    assert {r.i: r.values for r in every.collect()} == {0: [6.0, 0.0], 1: [0.0, 0.0]}


def test_power_and_gram(spark):
    p = [[1, 0, 2], [0, 1, 1], [2, 1, 0]]
    got = _dense(mx.power(_cells(spark, "p", p), 5).collect(), (3, 3))
    assert np.array_equal(got, np.linalg.matrix_power(np.array(p), 5))
    m = np.array([[1.5, -2, 0], [3, 4.25, 1], [0, 0, 0]])
    rows = spark.createDataFrame([(r.tolist(),) for r in m], "values array<double>")
    got = np.zeros((3, 3))
    for r in mx.gram(rows.repartition(3)).collect():
        got[r.a, r.b] = r.v
    assert np.array_equal(got, m.T @ m)


def test_bad_number_fails(spark):
    import pytest
    with pytest.raises(Exception, match="not a number"):
        _cells(spark, "a", [["1", "x"]]).collect()

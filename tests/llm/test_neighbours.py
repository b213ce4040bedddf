"""Vantage-point search against brute force."""

import math

import numpy as np
import pytest

from millrace.llm import neighbours
from millrace.llm.neighbours import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(vectors, queries, k):
    found = {}
    for query, own in queries.items():
        scores = [(-sum(a * b for a, b in zip(own, other, strict=True)), name)
                  for name, other in vectors.items() if name != query and len(other) == len(own)]
        found[query] = [name for _, name in sorted(scores)[:k]]
    return found


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(5)
    made = {n: (draw.integers(-8, 9, 6) / 4 * draw.integers(1, 4)).tolist() for n in range(1500)}
    made = {n: v for n, v in made.items() if any(v)}
    return made | {n: made[3] for n in range(2000, 2100)} | {5000: [1.0, 2.0], 5020: [3.0, 1.0]}


def answers(df):
    found = {}
    for row in sorted(df.collect(), key=lambda row: (row.query_id, row.rank)):
        found.setdefault(row.query_id, []).append(row.vec_id)
        assert row.rank == len(found[row.query_id])
    return found


def test_factor_one_is_exact_over_shards_and_blocks(spark, vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_ROWS", 400)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 40)
    odd = [(9000, None), (9020, [0.0] * 6), (9040, [1.0, None]),
           (9060, [math.nan] * 6), (9080, [math.inf] * 6), (9100, [])]
    df = spark.createDataFrame([(n, v, 1, "x") for n, v in [*vectors.items(), *odd]], SCHEMA)
    found = answers(nearest_vectors(df, df.where("vec_id % 20 = 0"), k=7, factor=1.0))
    assert found == brute_force(vectors, {n: v for n, v in vectors.items() if n % 20 == 0}, 7)


def test_default_factor_keeps_recall(spark):
    draw = np.random.default_rng(6)
    made = draw.normal(size=(3000, 32))
    df = spark.createDataFrame([(n, v.tolist(), 1, "x") for n, v in enumerate(made)], SCHEMA)
    found = answers(nearest_vectors(df, df.where("vec_id % 20 = 0")))
    scores = made[::20] @ made.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    best = np.argsort(-scores, axis=1)[:, :20]
    recall = np.mean([len({*found[20 * n]} & {*row.tolist()}) / 20 for n, row in enumerate(best)])
    assert recall > 0.95


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert nearest_vectors(df, df).count() == 0

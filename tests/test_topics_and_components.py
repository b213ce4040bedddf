"""Paper topics and main directions of a matrix, against NumPy and plain Python."""

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from millrace.operators.matrix import principal_components
from millrace.operators.topics import dealt_by_paper, find_topics, strongest_terms
from millrace.plans import matrices


def bags_frame(spark, bags):
    return spark.createDataFrame([(name, term, n) for name, bag in bags.items() for term, n in bag.items()],
                                 "id string, term string, tf long")


def plain_topics(bags, k, rounds=20):
    holding = Counter(term for bag in bags.values() for term in bag)
    terms = sorted(holding)
    vectors = {}
    for name, bag in bags.items():
        vector = np.array([bag.get(term, 0) * math.log(len(bags) / holding[term]) for term in terms])
        if vector.any():
            vectors[name] = vector / np.linalg.norm(vector)
    centres = [vectors[name] for name in sorted(vectors, key=lambda name: hashlib.md5(name.encode()).digest())[:k]]
    before = None
    for _ in range(rounds):
        cosines = {name: [float(vector @ centre) for centre in centres] for name, vector in vectors.items()}
        topics = {name: next(i for i, x in enumerate(found) if x >= max(found) - 1e-9)
                  for name, found in cosines.items()}
        if topics == before:
            break
        before = topics
        sums = defaultdict(float)
        for name, topic in topics.items():
            sums[topic] = sums[topic] + vectors[name]
        centres = [sums[i] / np.linalg.norm(sums[i]) if i in sums else centre for i, centre in enumerate(centres)]
    return {name: (topic, cosines[name][topic]) for name, topic in topics.items()}


@pytest.mark.parametrize("k, rounds, common", [(4, 20, 1 << 21), (4, 1, 1 << 21), (100, 20, 1 << 21), (4, 20, 12)])
def test_topics_equal_a_plain_version(spark, scratch, monkeypatch, k, rounds, common):
    monkeypatch.setattr("millrace.operators.topics.COMMON_WEIGHTS", common)
    random = np.random.default_rng(5)
    bags = {f"p{i}": {"common": 1} | dict(Counter(f"t{t}" for t in random.integers(i % 3 * 6, i % 3 * 6 + 9, 8)))
            for i in range(40)}
    bags |= {"copy": bags["p1"], "usual": {"common": 3}}       # the last one has no term of its own
    members, centres = find_topics(bags_frame(spark, bags), scratch, k, rounds)
    found = {row.id: (row.topic, row.cosine) for row in members.collect()}
    wanted = plain_topics(bags, k, rounds)
    assert found.keys() == wanted.keys() and "usual" not in found
    for name, (topic, cosine) in wanted.items():
        assert found[name] == (topic, pytest.approx(cosine))
    terms = strongest_terms(centres, 2).collect()
    assert {row.rank for row in terms} == {1, 2} and all(0 < row.weight <= 1 for row in terms)


def test_rounds_leave_papers_where_they_are(spark, capsys):
    rows = [(f"p{i % 9}", f"t{i}", 1.0) for i in range(30)]
    vectors = dealt_by_paper(spark.createDataFrame(rows, "id string, term string, weight double"))
    assert {tuple(row) for row in vectors.collect()} == set(rows)
    vectors.groupBy("id").count().explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "Exchange" not in plan


def test_no_papers_have_no_topics(spark, scratch):
    members, centres = find_topics(bags_frame(spark, {"a": {"x": 1}}), scratch)
    assert members.collect() == [] and centres.collect() == []


def rows_frame(spark, rows):
    return spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(rows)],
                                 "i long, values array<double>")


def test_directions_of_small_matrices(spark):
    found, _ = principal_components(rows_frame(spark, [[1000001, 5], [1000002, 3], [1000003, 1]]))
    assert len(found) == 1      # all rows lie on one line
    assert found[0][:3] == (1, pytest.approx(5), pytest.approx(1))
    assert found[0][3] == pytest.approx([-1 / math.sqrt(5), 2 / math.sqrt(5)])
    for rows in ([], [[1, 2]], [[0.1, 0.7]] * 7):
        assert principal_components(rows_frame(spark, rows))[0] == []


def test_directions_equal_numpy(spark, odd, scratch):
    lines = spark.read.parquet(f"{odd}/matrix_lines.parquet").where("matrix = 'm'").orderBy("row_index").collect()
    m = np.array([[float(v) for v in row.line.split(" ")] for row in lines])
    x = m - m.mean(axis=0)
    _, lengths, directions = np.linalg.svd(x, full_matrices=False)
    found = matrices.matrix_principal_components(spark, odd, scratch).orderBy("component").collect()
    assert [row.component for row in found] == [1, 2, 3, 4, 5]
    for row, length, direction in zip(found, lengths, directions, strict=False):
        direction = direction * np.sign(direction[np.argmax(np.abs(direction))])
        assert row.variance == pytest.approx(length ** 2 / (len(m) - 1))
        assert row.share == pytest.approx(length ** 2 / (lengths ** 2).sum())
        assert row.loadings == pytest.approx(direction.tolist(), abs=1e-6)
    places = spark.read.parquet(f"{scratch}/positions").orderBy("row_index").collect()
    loadings = np.array([row.loadings for row in found]).T
    assert np.allclose([row.positions for row in places], x @ loadings)

"""Toxicity scores: held-out accuracy on rows that the test builds, and odd rows."""

import random

import pytest

from millrace.llm.toxicity import score_toxicity, train


@pytest.fixture(scope="module")
def rows():
    # Texts made up for the test: two mild words stand for abuse.
    draw = random.Random(3)
    plain = [f"word{n}" for n in range(200)]
    made = []
    for number in range(600):
        toxic = number % 4 == 0
        words = draw.choices(plain, k=30) + (["rotten", "scoundrel"] if toxic else [])
        draw.shuffle(words)
        made.append((number, " ".join(words), int(toxic)))
    return made


@pytest.fixture(scope="module")
def model(spark, rows):
    documents = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(row[0], row[2]) for row in rows if row[0] % 3]
                                   + [(None, 1), (1, None)], "doc_id long, toxic int")
    return train(documents, labels)


def test_held_out_texts_are_told_apart(spark, rows, model):
    held_out = [row for row in rows if row[0] % 3 == 0]
    df = spark.createDataFrame(held_out, "doc_id long, text string, toxic int")
    marked = {row.doc_id: row.score >= 0.7 for row in score_toxicity(df, model).collect()}
    right = sum(marked[number] == bool(toxic) for number, _, toxic in held_out)
    assert right >= 0.95 * len(held_out)
    assert len(model) < 1000          # most weights are exactly zero


def test_odd_texts_have_a_score(spark, model):
    texts = [None, "", " ", "\0", "word1 " * 200_000, "rotten scoundrel", "rotten scoundrel"]
    df = spark.createDataFrame([(n, text, 9.0) for n, text in enumerate(texts)],
                               "doc_id long, text string, score double")
    found = {row.doc_id: row.score for row in score_toxicity(df, model).collect()}
    assert all(0 <= score <= 1 for score in found.values())
    assert found[0] == found[1] == found[2] < 0.5
    assert found[5] == found[6] > found[0]


def test_without_labels_all_texts_score_alike(spark):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    model = train(documents, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model == {}
    assert len({row.score for row in score_toxicity(documents, model).collect()}) == 1
    assert score_toxicity(documents.limit(0), model).count() == 0

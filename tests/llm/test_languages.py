"""Language prediction: held-out accuracy on made-up languages, and odd rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.languages import (Model, bucket_rarity, fit_temperature, letter_runs,
                                    likelihoods, predict_languages, train)

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schn", "erz", "ung", "ei"], "cc": ["до", "на", "во", "ши"]}


@pytest.fixture(scope="module")
def rows():
    # Texts of three languages made up for the test.
    draw = random.Random(3)
    return [(number, " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(draw.randint(3, 40))), lang)
            for number in range(600) for lang in [draw.choice(["aa", "aa", "bb", "cc"])]]


@pytest.fixture(scope="module")
def model(spark, rows):
    known = [row for row in rows if row[0] % 3] + [(1000, None, "aa"), (1001, "kalomi", None), (None, "x", "bb")]
    return train(spark.createDataFrame(known, "doc_id long, text string, lang string"))


def test_held_out_texts_get_their_language(spark, rows, model):
    df = spark.createDataFrame([row for row in rows if row[0] % 3 == 0], "doc_id long, text string, lang string")
    found = predict_languages(df, model).collect()
    assert sum(row.lang == row.lang_pred for row in found) >= 0.99 * len(found)
    assert model.languages == ["aa", "bb", "cc"]
    assert len(model.weights) < 2000          # most weights are exactly zero


def test_odd_texts(spark, model):
    texts = [None, "", " 12 !", "kalomi", "kalomi", "KALOMI " * 100_000, "do\0schnerzung"]
    df = spark.createDataFrame([(n, text, 7, n) for n, text in enumerate(texts)],
                               "doc_id int, text string, score int, `odd.name` int")
    found = sorted(predict_languages(df, model).collect())
    assert [row.lang_pred for row in found] == ["und"] * 3 + ["aa"] * 3 + ["bb"]
    assert [row.score for row in found[:3]] == [0.0] * 3
    assert all(1 / 3 <= row.score <= 1 for row in found[3:])
    assert found[3].score == found[4].score


def test_without_labels_nothing_is_known(spark):
    df = spark.createDataFrame([(1, "kalomi", None)], "doc_id long, text string, lang string")
    model = train(df)
    assert model.languages == []
    assert predict_languages(df, model).first().lang_pred == "und"
    assert predict_languages(df.limit(0), Model()).count() == 0


def test_runs_and_rarity_equal_plain_counts(spark):
    texts = ["Aba, ab", "b", "", "İ b9c"]

    def plain(text):
        words = "".join(letter if letter.isalpha() else " " for letter in text.lower()).split()
        return sorted(f" {word} "[at:at + size] for word in words for size in (1, 2, 3)
                      for at in range(len(word) + 3 - size) if f" {word} "[at:at + size] != " ")

    buckets, owners = letter_runs(texts)
    names: dict[int, str] = {}
    for number, text in enumerate(texts):
        assert len(buckets[owners == number]) == len(plain(text))
        alone = letter_runs([text])[0]
        assert sorted(alone) == sorted(buckets[owners == number])
        names.update(zip(alone.tolist(), [text] * len(alone), strict=True))
    rarity = bucket_rarity(spark.createDataFrame([(text,) for text in texts], "text string"))
    held = np.bincount(np.concatenate([np.unique(letter_runs([text])[0]) for text in texts]), minlength=len(rarity))
    assert np.allclose(rarity, np.log(5 / (1 + held)))


def test_temperature_cools_sure_models_and_heats_wrong_ones():
    scores = np.array([[2.0, 0.0]] * 100)
    right, mixed = np.zeros(100, int), np.array([0, 0, 1, 0] * 25)
    assert fit_temperature(scores, right) < 1 < fit_temperature(scores, mixed)
    assert likelihoods(scores, fit_temperature(scores, mixed))[0, 0] == pytest.approx(0.75, abs=0.02)


def test_model_is_the_same_however_rows_are_spread(spark, rows, model):
    df = spark.createDataFrame([row for row in rows if row[0] % 3], "doc_id long, text string, lang string")
    again = train(df.repartition(5, F.rand(1)))
    other = train(df.repartition(2))
    assert np.array_equal(again.weights, other.weights)

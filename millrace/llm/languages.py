"""Languages of texts from the letters that stand together in their words.

A text's features are its runs of one to three letters, weighted by how often they
occur in it and how few texts of the corpus have them. A multinomial logistic model
learns with the follow-the-regularised-leader rule; its elastic net leaves most weights
at exactly zero. A temperature, fitted on texts set aside, then makes its
probabilities honest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.bpe import cut_text
from millrace.llm.token_counts import byte_groups

#: Feature buckets that runs of letters are hashed into.
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
#: At most so many texts are learned from, in turn from each language, chosen by hash.
TRAINING_ROWS = 12_000
ROWS_PER_LANGUAGE = 3_000
GROUP_CHARS = 1 << 20
PIECE_CHARS = 1 << 18
#: Shares of a text's runs are small numbers; this brings the weights near one.
SCALE = 10.0
#: What a text whose language cannot be told is given.
UNKNOWN = "und"


@dataclass(frozen=True)
class Learning:
    """Settings: ``l1`` keeps weights at zero, ``l2`` keeps the others small; every
    ``aside``-th text serves to fit the temperature only."""

    rate: float = 0.5
    smoothing: float = 1.0
    l1: float = 0.1
    l2: float = 0.1
    passes: int = 2
    aside: int = 5


@dataclass(frozen=True)
class Model:
    """Languages, rarity of each bucket, the row of ``weights`` that each telling bucket
    has (row 0 is all zero), and the temperature."""

    languages: list[str] = field(default_factory=list)
    rarity: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, np.float32))
    rows: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, np.int32))
    weights: np.ndarray = field(default_factory=lambda: np.zeros((1, 0), np.float32))
    temperature: float = 1.0


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def letter_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all runs of one to three letters, and the text of each.

    A run lies in one word; the word's beginning and end count as letters.
    """
    lowered = [text.lower() for text in texts]
    codes = np.frombuffer("\0".join(["", *lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1
    owners = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
    inside = _letters()[codes]
    kept = inside.copy()
    kept[0] = True
    kept[1:] |= inside[:-1]                     # one separator after each word
    owners = np.concatenate([owners[:1], owners])[kept]
    inside, codes = inside[kept], np.where(inside[kept], codes[kept], np.uint32(1))
    spread, shift = np.uint32(0x9E3779B1), np.uint32(32 - BUCKET_BITS)
    pairs = codes[:-1] * np.uint32(0x85EBCA6B) + codes[1:]
    runs = [(codes, inside, 0), (pairs ^ np.uint32(0x27D4EB2F), np.ones(len(pairs), bool), 1),
            (pairs[:-1] * np.uint32(0xC2B2AE35) + codes[2:], inside[1:-1], 2)]
    return (np.concatenate([((run[use] * spread) >> shift).astype(np.int32) for run, use, _ in runs]),
            np.concatenate([owners[size:][use] for _, use, size in runs]))


def _grouped(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and rows of whole texts, group by group; long texts come in pieces."""
    pieces = ((row, piece) for row, text in enumerate(texts) if text
              for piece in cut_text(text, PIECE_CHARS))
    for group in byte_groups(pieces, GROUP_CHARS):
        buckets, owners = letter_runs([piece for _, piece in group])
        yield buckets, np.array([row for row, _ in group])[owners]


def _counted(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, bucket and number of its runs for each bucket that a text has, by row."""
    found = [np.unique(rows * BUCKETS + buckets, return_counts=True) for buckets, rows in _grouped(texts)]
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    keys, at = np.unique(np.concatenate([keys for keys, _ in found]), return_inverse=True)
    counts = np.bincount(at, np.concatenate([counts for _, counts in found])).astype(np.int64)
    return keys // BUCKETS, keys % BUCKETS, counts


def bucket_rarity(texts_df: DataFrame) -> np.ndarray:
    """Inverse document frequency of each bucket over all rows of ``texts_df``."""
    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            seen += batch.num_rows
            held += np.bincount(_counted(batch.column("text").to_pylist())[1], minlength=BUCKETS)
        there = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(there, -1)), pa.array(np.append(held[there], seen))],
            names=["bucket", "held"])

    # No more rows than there are buckets come to the driver.
    totals = (texts_df.select("text").mapInArrow(holders, "bucket long, held long")
              .groupBy("bucket").agg(F.sum("held").alias("held")).toPandas())
    held = np.zeros(BUCKETS + 1)
    held[totals["bucket"]] = totals["held"]
    return np.log((1 + held[-1]) / (1 + held[:-1])).astype(np.float32)


def learn(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int,
          how: Learning) -> np.ndarray:
    """Weights of all buckets for each class after ``passes`` over the rows, one by one."""
    z, n = np.zeros((BUCKETS, classes), np.float32), np.zeros((BUCKETS, classes), np.float32)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - how.l1, 0)
        return -pull / ((how.smoothing + np.sqrt(n[at])) / how.rate + how.l2)

    for _ in range(how.passes):
        for (buckets, values), label in zip(rows, labels, strict=True):
            now = weights(buckets)
            error = likelihoods((values @ now)[None, :], 1.0)[0]
            error[label] -= 1
            slope = values[:, None] * error
            grown = np.sqrt(n[buckets] + slope * slope)
            z[buckets] += slope - (grown - np.sqrt(n[buckets])) / how.rate * now
            n[buckets] += slope * slope
    return weights(slice(None))


def likelihoods(scores: np.ndarray, temperature: float) -> np.ndarray:
    """Each row's scores as probabilities."""
    raised = np.exp((scores - scores.max(axis=1, keepdims=True)) / temperature)
    return raised / raised.sum(axis=1, keepdims=True)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature under which the true labels are likeliest.

    One more text than there are is taken to have another label, so that a model
    without errors on these few texts isn't called certain.
    """
    if not len(labels):
        return 1.0
    wanted = np.full(scores.shape, 1 / (len(labels) + 2) / max(1, scores.shape[1] - 1))
    wanted[np.arange(len(labels)), labels] = (len(labels) + 1) / (len(labels) + 2)
    tried = np.geomspace(0.02, 50, 120)
    losses = [-(wanted * np.log(likelihoods(scores, heat) + 1e-300)).sum() for heat in tried]
    return float(tried[int(np.argmin(losses))])


def train(texts_df: DataFrame, how: Learning = Learning(), rows: int = TRAINING_ROWS) -> Model:
    """A model of the languages in column ``lang``, learned from ``text``.

    Letter statistics cover all rows; weights are learned from ``rows`` of them at
    most, in turn from each language. Rows without doc_id, text or lang are left out.
    """
    texts_df = texts_df.select("doc_id", "text", "lang").dropna()
    rarity = bucket_rarity(texts_df)
    order = [F.xxhash64("doc_id"), "doc_id"]
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(*order))
    chosen_df = (texts_df.select("doc_id", "lang", turn.alias("turn")).where(F.col("turn") <= ROWS_PER_LANGUAGE)
                 .orderBy("turn", "lang").limit(rows).select("doc_id", "lang").distinct())

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            owners, buckets, counts = _counted(batch["text"])
            values = counts * rarity[buckets] / np.maximum(np.bincount(owners, counts), 1)[owners]
            edges = np.searchsorted(owners, np.arange(1, len(batch)))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "lang": batch["lang"],
                "buckets": [part.tobytes() for part in np.split(buckets.astype(np.int32), edges)],
                "shares": [part.tobytes() for part in np.split(values.astype(np.float32), edges)]})

    def learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = pd.concat(batches) if (batches := list(batches)) else pd.DataFrame()
        if not len(seen):
            return
        languages, labels = np.unique(seen["lang"].to_numpy(str), return_inverse=True)
        texts = [(np.frombuffer(one, np.int32), SCALE * np.frombuffer(two, np.float32))
                 for one, two in zip(seen["buckets"], seen["shares"], strict=True)]
        aside = np.arange(len(texts)) % how.aside == how.aside - 1
        weights = learn([texts[row] for row in np.flatnonzero(~aside)], labels[~aside], len(languages), how)
        scores = np.array([texts[row][1] @ weights[texts[row][0]] for row in np.flatnonzero(aside)]
                          ).reshape(-1, len(languages))
        telling = np.flatnonzero(weights.any(axis=1))
        yield pd.DataFrame({"languages": [languages.tolist()], "buckets": [telling.astype(np.int32).tobytes()],
                            "weights": [weights[telling].astype(np.float32).tobytes()],
                            "temperature": [fit_temperature(scores, labels[aside])]})

    # One task learns, in a fixed order, from a number of rows that is bounded above.
    id_type = texts_df.schema["doc_id"].dataType.simpleString()
    found = (texts_df.join(F.broadcast(chosen_df), ["doc_id", "lang"]).select("doc_id", "text", "lang")
             .mapInPandas(hashed, f"doc_id {id_type}, lang string, buckets binary, shares binary")
             .repartition(1).sortWithinPartitions(*order, "lang", "shares")
             .mapInPandas(learned, "languages array<string>, buckets binary, weights binary, temperature double")
             .first())
    if found is None:
        return Model()
    telling = np.frombuffer(found.buckets, np.int32)
    rows_of = np.zeros(BUCKETS, np.int32)
    rows_of[telling] = np.arange(1, len(telling) + 1)
    weights = np.frombuffer(found.weights, np.float32).reshape(len(telling), len(found.languages))
    return Model(found.languages, rarity, rows_of, np.concatenate([np.zeros_like(weights[:1], shape=(
        1, len(found.languages))), weights]), found.temperature)


def predict_languages(documents_df: DataFrame, model: Model) -> DataFrame:
    """``documents_df`` with ``lang_pred`` and ``score``, its probability (0 to 1).

    Only the whole text is looked at. Null texts, texts without a letter, and all
    texts if the model knows no language, get ``und`` and 0. Equal probabilities give
    the alphabetically first language. Columns already named so are replaced.
    """
    shared = documents_df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        scores, runs = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
        for buckets, rows in _grouped(texts):
            runs += np.bincount(rows, minlength=len(texts))
            there = model.rows[buckets] > 0
            buckets, rows = buckets[there], rows[there]
            told = model.weights[model.rows[buckets]] * model.rarity[buckets][:, None]
            for number in range(len(model.languages)):
                scores[:, number] += np.bincount(rows, told[:, number], len(texts))
        known = (runs > 0) & bool(model.languages)
        names, best = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if known.any():
            likely = likelihoods(SCALE * scores[known] / runs[known, None], model.temperature)
            names[known] = np.array(model.languages, object)[likely.argmax(axis=1)]
            best[known] = likely.max(axis=1)
        return pd.DataFrame({"lang_pred": names, "score": best})

    kept = [name for name in documents_df.columns if name not in ("lang_pred", "score")]
    return (documents_df.withColumn("\0found", predicted("text"))
            .select(*(F.col(f"`{name}`") for name in kept), F.col("\0found.lang_pred"), F.col("\0found.score")))

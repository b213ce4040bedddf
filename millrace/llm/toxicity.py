"""Toxicity scores from a sparse logistic model over hashed words.

The model learns with FTRL-proximal: each weight has its own learning rate, and L1
regularisation leaves all but the telling features at exactly zero. What is left
is small enough to send to every worker, whatever the corpus's size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.shingles import SPACES, mix, word_codes

#: Feature buckets; the model can never hold more weights than this.
BUCKETS = 1 << 20
#: At most so many labelled texts are learned from, chosen by a hash of their id.
TRAINING_ROWS = 10_000
_SEPARATORS = SPACES.copy()
_SEPARATORS[[byte for byte in range(128) if not chr(byte).isalnum()]] = True


@dataclass(frozen=True)
class Learning:
    """FTRL-proximal settings; ``l1`` is the pull that keeps a weight at zero."""

    rate: float = 1.0
    smoothing: float = 1.0
    l1: float = 4.0
    l2: float = 0.1
    passes: int = 3


def features(texts: list[bytes], telling: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature buckets of all texts, end to end, and the text of each.

    Features are words, beginnings of words (which inflected forms share), pairs of
    neighbouring words, and pairs with one word skipped between them. With a table
    of ``telling`` buckets only those are looked for.
    """
    words, owners = word_codes(texts, _SEPARATORS)
    starts, _ = word_codes(texts, _SEPARATORS, beginning=4)
    codes, places = [words, mix(starts, np.uint64(1))], [owners, owners]
    for gap in (1, 2):
        together = owners[:-gap] == owners[gap:]
        codes.append((mix(words[:-gap], words[gap:]) + np.uint64(gap))[together])
        places.append(owners[:-gap][together])
    holders = np.concatenate(places)
    buckets = (np.concatenate(codes) % np.uint64(BUCKETS)).astype(np.int64)
    if telling is not None:
        there = telling[buckets] != 0
        holders, buckets = holders[there], buckets[there]
    keys = np.unique(holders * BUCKETS + buckets)
    return keys % BUCKETS, keys // BUCKETS


def learn(rows: list[np.ndarray], labels: np.ndarray, how: Learning) -> dict[int, float]:
    """The non-zero weights after seeing the texts one by one, ``passes`` times."""
    z, n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - how.l1, 0)
        return -pull / ((how.smoothing + np.sqrt(n[at])) / how.rate + how.l2)

    for _ in range(how.passes):
        for row, label in zip(rows, labels, strict=True):
            now = weights(row)
            error = 1 / (1 + np.exp(-np.clip(now.sum() + BIAS, -30, 30))) - label
            grown = np.sqrt(n[row] + error * error)
            z[row] += error - (grown - np.sqrt(n[row])) / how.rate * now
            n[row] += error * error
    final = weights(slice(None))
    return {int(bucket): float(final[bucket]) for bucket in np.flatnonzero(final)}


#: Log-odds of a text without any telling feature.
BIAS = -3.0


def train(documents_df: DataFrame, labels_df: DataFrame, how: Learning = Learning(),
          rows: int = TRAINING_ROWS) -> dict[int, float]:
    """Weights learned from the texts whose doc_id ``labels_df`` marks ``toxic`` 0 or 1.

    Rows without id or label are left out; without any, all weights are zero.
    """
    chosen_df = (labels_df.where("doc_id is not null and toxic in (0, 1)")
                 .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
                 .limit(rows))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, owners = features([(text or "").encode() for text in batch["text"]])
            parts = np.split(found.astype("<i4"), np.searchsorted(owners, np.arange(1, len(batch))))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"],
                                "buckets": [part.tobytes() for part in parts]})

    def learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = pd.concat(batches) if (batches := list(batches)) else pd.DataFrame()
        if len(seen):
            model = learn([np.frombuffer(row, "<i4") for row in seen["buckets"]],
                          seen["toxic"].to_numpy(), how)
            yield pd.DataFrame({"bucket": list(model.keys()), "weight": list(model.values())})

    # One task learns, in a fixed order, from a number of rows that is bounded above.
    model_df = (documents_df.select("doc_id", "text").join(F.broadcast(chosen_df), "doc_id")
                .mapInPandas(hashed, "doc_id long, toxic int, buckets binary")
                .repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "toxic")
                .mapInPandas(learned, "bucket int, weight double"))
    return {row.bucket: row.weight for row in model_df.collect()}


def score_toxicity(documents_df: DataFrame, model: dict[int, float]) -> DataFrame:
    """``documents_df`` with ``score``, from 0 to 1: how likely the whole text is toxic.

    Only the text is looked at. Null and empty texts get the score of a text without
    telling words. A column already named score is replaced.
    """
    table = np.zeros(BUCKETS, np.float32)
    table[list(model.keys())] = list(model.values())
    shared = documents_df.sparkSession.sparkContext.broadcast(table)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        totals = []
        raw = [(text or "").encode() for text in texts]
        for first in range(0, len(raw), 256):
            part = raw[first:first + 256]
            found, owners = features(part, shared.value)
            totals.append(np.bincount(owners, shared.value[found], len(part)))
        return pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate(totals) + BIAS, -30, 30))))

    return documents_df.withColumn("score", score("text"))

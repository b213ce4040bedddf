"""Removal of long strings that an earlier document already has.

Prefix doubling names every string by a rank: a string of twice the length is the
pair of its halves' ranks. Ranks are fingerprints, so each worker names its own
texts and only the order of equal ranks needs Spark. To sort few of them, every
string of the full length is filed under its least half-length string: neighbours
mostly share it and travel as one run. Runs whose half string occurs only once never
travel, and those whose half string no other document has are dropped on arrival. Runs
that agree in part are ranked string by string.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.rough_counts import count_roughly, group_bits, level_of
from millrace.llm.shingles import BYTE_CODES, mix
from millrace.llm.units import slices

BATCH_BYTES = 2 << 20
#: Half strings are chosen for their small ranks, so these are mixed again to be counted.
SPREAD = np.uint64(5)
PLACES = np.uint64((1 << 30) - 1)


class Runs(NamedTuple):
    """Neighbouring strings filed together: text, first string's place, how many,
    the half string's rank, and a name for the whole run's bytes."""

    owner: np.ndarray
    first: np.ndarray
    count: np.ndarray
    half: np.ndarray
    name: np.ndarray


def doubled(ranks: np.ndarray, length: int, wanted: int) -> np.ndarray:
    """Ranks of all strings of ``wanted`` bytes from those of ``length``, offset by offset."""
    while length < wanted:
        step = min(length, wanted - length)
        ranks = mix(ranks[:-step], ranks[step:]) if len(ranks) > step else ranks[:0]
        length += step
    return ranks


def file_runs(texts: list[bytes], length: int) -> tuple[Runs, np.ndarray, np.ndarray]:
    """The runs of all texts, the ranks of all strings of ``length``, and where in
    them each text starts."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes) - sizes
    half = length // 2
    halves = doubled(BYTE_CODES[np.frombuffer(b"".join(texts), np.uint8)], 1, half)
    ranks = doubled(halves, half, length)
    # The least half string of each string; the leftmost of equal ones.
    least = (halves & ~PLACES) | np.arange(len(halves), dtype=np.uint64)
    width, spans = length - half + 1, 1
    while spans < width:
        step = min(spans, width - spans)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        spans += step
    counts = np.maximum(sizes - length + 1, 0)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = starts[owner] + place
    filed = (least[at] & PLACES).astype(np.int64)
    new = np.flatnonzero((np.diff(filed, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    many = np.diff(new, append=len(owner))
    name = mix(mix(ranks[at[new]], ranks[at[new] + many - 1]), many.astype(np.uint64))
    return Runs(owner[new], place[new], many, halves[filed[new]], name), ranks, starts


def squeeze(column: np.ndarray) -> bytes:
    """A column's steps from row to row, compressed with like bytes side by side."""
    steps = np.diff(column, prepend=column.dtype.type(0))
    return zstandard.compress(steps.view(np.uint8).reshape(len(steps), -1).T.tobytes(), 1)


def widen(value: bytes, kind: str) -> np.ndarray:
    """The column that ``squeeze`` took."""
    flat = np.frombuffer(zstandard.decompress(value), np.uint8)
    steps = np.ascontiguousarray(flat.reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]
    return np.cumsum(steps, dtype=kind)


def _packed(bucket: np.ndarray, *columns: np.ndarray) -> pd.DataFrame:
    """One row per bucket, its part of each column as bytes."""
    order = np.argsort(bucket, kind="stable")
    names, edges = np.unique(bucket[order], return_index=True)
    parts = [np.split(column[order], edges[1:]) for column in columns] if len(names) else [[]] * len(columns)
    return pd.DataFrame({"bucket": names} | {
        f"part{n}": [squeeze(x) for x in part] for n, part in enumerate(parts)})


def _columns(rows: pd.DataFrame, *kinds: str) -> list[np.ndarray]:
    return [np.concatenate([widen(value, kind) for value in rows[f"part{n}"]])
            for n, kind in enumerate(kinds)]


def _group_least(keys: list[np.ndarray], documents: np.ndarray) -> np.ndarray:
    """The smallest document among the rows with equal ``keys`` (sorted by them)."""
    new = np.zeros(len(documents), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    edges = np.flatnonzero(new)
    return np.minimum.reduceat(documents, edges)[np.cumsum(new) - 1] if len(edges) else documents


def compare_runs(rows: pd.DataFrame) -> pd.DataFrame:
    """What is known of each run after sorting one bucket: ``spans`` holds
    first * 2 ** 7 + count * 2 + (1 if its strings must be ranked one by one)."""
    half, name, documents, first, count = _columns(rows, "<u4", "<u8", "<i8", "<i4", "u1")
    order = np.lexsort((documents, name, half))
    half, name, documents = half[order], name[order], documents[order]
    same = _group_least([half, name], documents)
    least = _group_least([half], documents)
    most = -_group_least([half], -documents)
    mixed = _group_least([half], name.view(np.int64)) != -_group_least([half], -(name.view(np.int64)))
    repeated = documents > same
    open_ = ~repeated & mixed & (least != most)
    use = repeated | open_
    spans = (first[order].astype(np.int64) << 7) + (count[order].astype(np.int64) << 1) + open_
    return pd.DataFrame({"doc_id": documents[use], "span": spans[use]})


def compare_strings(rows: pd.DataFrame) -> pd.DataFrame:
    """The strings of one bucket that a smaller document has, as spans."""
    rank, documents, first = _columns(rows, "<u8", "<i8", "<i4")
    order = np.lexsort((documents, rank))
    rank, documents, first = rank[order], documents[order], first[order].astype(np.int64)
    use = documents > _group_least([rank], documents)
    documents, first = documents[use], first[use]
    order = np.lexsort((first, documents))
    documents, first = documents[order], first[order]
    new = np.ones(len(first), bool)
    new[1:] = (documents[1:] != documents[:-1]) | (first[1:] != first[:-1] + 1)
    edges = np.flatnonzero(new)
    count = np.diff(edges, append=len(first))
    return pd.DataFrame({"doc_id": documents[edges], "span": (first[edges] << 32) + count})


def whole_letters(text: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` without the bytes of letters that would stay in part."""
    first = np.flatnonzero((text & 0xC0) != 0x80)
    return np.repeat(np.logical_and.reduceat(gone, first), np.diff(first, append=len(text))) if len(text) else gone


def _cover(size: int, length: int, runs: np.ndarray, strings: np.ndarray) -> np.ndarray:
    """Which of ``size`` bytes lie in a repeated string."""
    done = runs[(runs & 1) == 0]
    first = np.concatenate([done >> 7, strings >> 32])
    count = np.concatenate([(done & 127) >> 1, strings & 0xFFFFFFFF])
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, np.minimum(first, size), 1)
    np.subtract.at(edge, np.minimum(first + count + length - 1, size), 1)
    return np.cumsum(edge[:-1]) > 0


def remove_repeats(documents_df: DataFrame, length: int = 50, letters: bool = False) -> DataFrame:
    """``documents_df`` without ``text``, with what is left of each text's UTF-8 bytes.

    A byte goes if it lies in a string of ``length`` bytes that also starts in a
    document with a smaller doc_id; strings are judged on the input and never reach
    across documents. Columns: n_bytes, n_removed, n_spans (maximal removed runs) and
    kept (the remaining bytes). With ``letters`` a letter of several bytes stays if one
    of them does, so what is left is valid text. Null texts are empty; repeated rows of
    one doc_id are one document, so different texts need different ids. A text without
    doc_id is kept whole and takes nothing from others. Columns already named so are
    replaced. ``length`` is 2 to 120.
    """
    texts_df = (documents_df.where("doc_id is not null")
                .select("doc_id", F.encode("text", "UTF-8").alias("text")))
    buckets = 1 << group_bits(texts_df)

    def halves(batch: pd.DataFrame) -> np.ndarray:
        texts, found, held, start = batch["text"].tolist(), [np.empty(0, np.uint64)], 0, 0
        for end, text in enumerate(texts, 1):
            held += len(text or b"")
            if held >= BATCH_BYTES or end == len(texts):
                runs, _, _ = file_runs([text or b"" for text in texts[start:end]], length)
                found.append(mix(runs.half, SPREAD))
                start, held = end, 0
        return np.concatenate(found)

    shared = count_roughly(texts_df, halves)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", BATCH_BYTES)):
            runs, _, _ = file_runs([text or b"" for text in batch.column("text").to_pylist()], length)
            ids = batch.column("doc_id").to_numpy().astype("<i8")
            often = level_of(shared.value, mix(runs.half, SPREAD)) > 0
            runs = Runs(*(column[often] for column in runs))
            # Half strings that only seem equal are told apart later, so half a rank will do.
            yield pa.RecordBatch.from_pandas(_packed(
                (runs.half % np.uint64(buckets)).astype(np.int64),
                (runs.half >> np.uint64(32)).astype("<u4"), runs.name, ids[runs.owner],
                runs.first.astype("<i4"), runs.count.astype("u1")), schema=pa.schema(
                    [("bucket", pa.int64()), *((f"part{n}", pa.binary()) for n in range(5))]))

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking = (whole.filter(pc.is_valid(whole.column("_runs"))) for whole in batches)
        for batch in (part for whole in asking for part in slices(whole, "_text", BATCH_BYTES)):
            runs, ranks, starts = file_runs(batch.column("_text").to_pylist(), length)
            ids = batch.column("doc_id").to_numpy().astype("<i8")
            asked = np.concatenate([np.array(spans, np.int64) + (row << 40) for row, spans in
                                    enumerate(batch.column("_runs").to_pylist())] or [[]]).astype(np.int64)
            asked = asked[(asked & 1) == 1]
            use = np.isin((runs.owner << 40) + (runs.first << 7) + (runs.count << 1) + 1, asked)
            owner, first, count, half = (part[use] for part in runs[:4])
            place = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
            owner, half = np.repeat(owner, count), np.repeat(half, count)
            yield pa.RecordBatch.from_pandas(_packed(
                (half % np.uint64(buckets)).astype(np.int64), ranks[starts[owner] + place], ids[owner],
                place.astype("<i4")), schema=pa.schema(
                    [("bucket", pa.int64()), *((f"part{n}", pa.binary()) for n in range(3))]))

    runs_df = (texts_df.mapInArrow(filed, "bucket long, part0 binary, part1 binary, part2 binary, "
                                   "part3 binary, part4 binary")
               .groupBy("bucket").applyInPandas(compare_runs, "doc_id long, span long")
               .groupBy("doc_id").agg(F.collect_list("span").alias("_runs")).checkpoint())
    made = {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary"}
    names = [name for name in documents_df.columns if name not in (*made, "text")]
    schema = documents_df.select(*names, *(F.lit(None).cast(kind).alias(name)
                                           for name, kind in made.items())).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs, strings in zip(*(batch.column(name).to_pylist() for name in
                                             ("_text", "_runs", "_strings")), strict=True):
                text = text or b""
                gone = _cover(len(text), length, np.array(runs or [], np.int64),
                              np.array(strings or [], np.int64))
                if letters:
                    gone = whole_letters(np.frombuffer(text, np.uint8), gone)
                rows.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                             np.frombuffer(text, np.uint8)[~gone].tobytes()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names),
                 *(pa.array(column, pa.binary() if name == "kept" else pa.int64())
                   for name, column in zip(made, columns, strict=True))], names=[*names, *made])

    # Both uses read the same columns, so Spark shuffles the texts once.
    known_df = (documents_df.select(*names, F.encode("text", "UTF-8").alias("_text"))
                .join(runs_df, "doc_id", "left").select(*names, "_text", "_runs"))
    strings_df = (known_df.mapInArrow(opened, "bucket long, part0 binary, part1 binary, part2 binary")
                  .groupBy("bucket").applyInPandas(compare_strings, "doc_id long, span long")
                  .groupBy("doc_id").agg(F.collect_list("span").alias("_strings")))
    return (known_df.join(strings_df, "doc_id", "left")
            .select(*names, "_text", "_runs", "_strings").mapInArrow(cut, schema))

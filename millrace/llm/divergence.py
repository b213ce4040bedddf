"""How far the words of each source lie from those of its language.

The terms that enough documents of a language use are sorted and compiled into
minimal acyclic transducers, which give each term its place in that order. All texts
are then streamed through them again, so what is counted, shuffled and compared are
numbers, and a smaller number is also the alphabetically earlier term.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.lexicon import compile_automaton, look_up
from millrace.llm.units import Units, slices, split_units

BATCH_BYTES = 4 << 20
#: Terms in one transducer; each is compiled by one task.
SHARD_TERMS = 1 << 16
#: Transducers that workers hold at once; the texts are read again for further ones.
SHARDS_AT_ONCE = 32
#: Terms whose shares are compared in one task, for all sources of a language.
BLOCK_TERMS = 1024
#: Shares are whole numbers of this part, so that sums of them are exact.
WHOLE = 1_000_000_000
SMOOTHING = 5

_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


def split_terms(texts: pa.Array) -> Units:
    """Runs of ASCII letters, lower-cased, and of all letters and signs beyond ASCII.

    Between neighbouring separators lie empty terms, which count for nothing.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return split_units(pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(_LETTERS[data])))


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in (part for whole in batches for part in slices(whole, "text", BATCH_BYTES)):
        for lang in pc.unique(batch.column("lang")):
            yield lang.as_py(), batch.filter(pc.equal(batch.column("lang"), lang))


def kept_terms(texts_df: DataFrame, least_documents: int) -> DataFrame:
    """lang and term for each term in ``least_documents`` texts of its language or more."""
    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in _by_language(batches):
            terms = split_terms(batch.column("text"))
            owners = np.repeat(np.arange(batch.num_rows), terms.counts)
            held = np.unique(owners * len(terms.distinct) + terms.codes) % max(1, len(terms.distinct))
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms.distinct), pa.string()), terms.distinct,
                 pa.array(np.bincount(held, minlength=len(terms.distinct)), pa.int64())],
                names=["lang", "term", "documents"])

    return (texts_df.select("lang", "text")
            .mapInArrow(holders, "lang string, term string, documents long").where("term != ''")
            .groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
            .where(F.col("documents") >= least_documents).select("lang", "term"))


def compile_shards(terms_df: DataFrame) -> DataFrame:
    """Transducers over the sorted terms: lang, first term, how many, and the arrays."""
    def compiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in
                zip(batch.column("lang").to_pylist(), batch.column("term").to_pylist(), strict=True))
        for lang, group in groupby(enumerate(rows), lambda row: (row[1][0], row[0] // SHARD_TERMS)):
            terms = [term for _, (_, term) in group]
            arrays = compile_automaton([term.encode() for term in terms])
            yield pa.RecordBatch.from_pylist([{
                "lang": lang[0], "first": terms[0], "terms": len(terms),
                "arrays": [array.astype(np.int64).tobytes() for array in arrays]}])

    return (terms_df.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
            .mapInArrow(compiled, "lang string, first string, terms long, arrays array<binary>"))


class Vocabulary(NamedTuple):
    """Transducers laid end to end; ``begins`` lists for each language the first term,
    start state and first number of its transducers, in order."""

    begins: dict[str, list[tuple[str, int, int]]]
    keys: np.ndarray
    targets: np.ndarray
    adds: np.ndarray
    ends: np.ndarray

    @staticmethod
    def joined(shards: list, firsts: list[int]) -> Vocabulary:
        begins: dict[str, list[tuple[str, int, int]]] = {}
        parts, state = [], 0
        for shard, first in zip(shards, firsts, strict=True):
            keys, targets, adds, ends = (np.frombuffer(array, np.int64) for array in shard.arrays)
            begins.setdefault(shard.lang, []).append((shard.first, state, first))
            parts.append((keys + state * 256, targets + state, adds, ends))
            state += len(ends)
        return Vocabulary(begins, *(np.concatenate(arrays) for arrays in zip(*parts, strict=True)))

    def numbers(self, lang: str, terms: pa.Array) -> np.ndarray:
        """Each term's place among the sorted terms of its language, or -1."""
        begins = self.begins.get(lang)
        if not begins:
            return np.full(len(terms), -1)
        heads = [head for head, _, _ in begins]
        own = ([max(0, bisect_right(heads, term) - 1) for term in terms.to_pylist()]
               if len(heads) > 1 else [0] * len(terms))
        starts = np.array([start[1:] for start in begins], np.int64)[own].reshape(-1, 2)
        return look_up(terms, self.keys, self.targets, self.adds, self.ends, starts[:, 0], starts[:, 1])

    def spell(self, lang: str, number: int) -> str | None:
        """The term at a place; None if another vocabulary holds it."""
        begins = self.begins.get(lang, [])
        own = bisect_right([first for _, _, first in begins], number) - 1
        if own < 0:
            return None
        _, state, first = begins[own]
        left, spelled = number - first, bytearray()
        while left or not self.ends[state]:
            low, high = np.searchsorted(self.keys, [state * 256, state * 256 + 256])
            edge = low + int(np.searchsorted(self.adds[low:high], left, side="right")) - 1
            if edge < low:
                return None
            spelled.append(int(self.keys[edge]) & 255)
            state, left = int(self.targets[edge]), left - int(self.adds[edge])
        return spelled.decode()


def _recount(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in _by_language(batches):
            terms = split_terms(batch.column("text"))
            numbers = shared.value.numbers(lang, terms.distinct)[terms.codes]
            sources = batch.column("source").dictionary_encode()
            owners = np.repeat(sources.indices.to_numpy(), terms.counts)
            width = int(numbers.max(initial=0)) + 1
            found, counts = np.unique((owners * width + numbers)[numbers >= 0], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()),
                 sources.dictionary.take(pa.array(found // width)),
                 pa.array(found % width, pa.int64()), pa.array(counts, pa.int64())],
                names=["lang", "source", "number", "made"])

    return counted


def _share(made: Column | str, total: Column | str, terms: Column | str) -> Column:
    """1 + floor(WHOLE * (made + 5) / (total + 5 * terms)), exact for any count."""
    return F.call_function(
        "div", (F.col(made) if isinstance(made, str) else made).cast("decimal(20,0)") * WHOLE
        + SMOOTHING * WHOLE, F.greatest(F.col(total) + SMOOTHING * F.col(terms), F.lit(1))
        .cast("decimal(20,0)")) + 1


def _distances(block: pd.DataFrame) -> pd.DataFrame:
    """Sums of share differences between all sources of a language, over one block of terms."""
    sources, rows = np.unique(block["source"], return_inverse=True)
    plain = block["place"].isna().to_numpy()
    shares = np.zeros((len(sources), int(block["width"].max())), np.int64)
    shares[rows[plain]] = block["share"].to_numpy()[plain, None]
    shares[rows[~plain], block["place"].to_numpy()[~plain].astype(np.int64)] = block["share"].to_numpy()[~plain]
    return pd.concat([pd.DataFrame({
        "lang": block["lang"].iloc[0], "source": source, "item": np.delete(sources, row),
        "value": np.delete(np.abs(shares - shares[row]).sum(axis=1), row)})
        for row, source in enumerate(sources)])


def audit_sources(documents_df: DataFrame, least_documents: int = 30, top: int = 50) -> DataFrame:
    """Compares the term shares of all sources of each language.

    Returns lang, source, part, item, value and rank. Part ``pair`` gives the summed
    share difference to each other source of the language, part ``term`` the ``top``
    terms that a source uses more than its language does. Only terms in
    ``least_documents`` texts of the language count. Shares are smoothed and counted
    in billionths. Null text, lang and source are read as empty; repeated rows count
    each; sources without any term are compared too. Other columns are ignored.
    """
    spark = documents_df.sparkSession
    texts_df = documents_df.select(*(F.coalesce(name, F.lit("")).alias(name)
                                     for name in ("lang", "source", "text")))
    shards_df = compile_shards(kept_terms(texts_df, least_documents)).checkpoint()
    shards = shards_df.drop("arrays").orderBy("lang", "first").collect()
    firsts, sizes = [], {}
    for shard in shards:
        firsts.append(sizes.get(shard.lang, 0))
        sizes[shard.lang] = firsts[-1] + shard.terms
    held, counts_df = [], spark.createDataFrame([], "lang string, source string, number long, made long")
    for start in range(0, len(shards), SHARDS_AT_ONCE):
        part, until = shards[start], shards[start + SHARDS_AT_ONCE:][:1]
        place = F.struct("lang", "first")
        chosen = place >= F.struct(F.lit(part.lang), F.lit(part.first))
        if until:
            chosen &= place < F.struct(F.lit(until[0].lang), F.lit(until[0].first))
        held.append(spark.sparkContext.broadcast(Vocabulary.joined(
            shards_df.where(chosen).orderBy("lang", "first").collect(),
            firsts[start:start + SHARDS_AT_ONCE])))
        counts_df = counts_df.union(texts_df.mapInArrow(_recount(held[-1]), counts_df.schema))
    counts_df = (counts_df.groupBy("lang", "source", "number").agg(F.sum("made").alias("made"))
                 .checkpoint())

    sizes_df = spark.createDataFrame(list(sizes.items()), "lang string, terms long")
    totals_df = (texts_df.select("lang", "source").distinct()
                 .join(counts_df.groupBy("lang", "source").agg(F.sum("made").alias("total")),
                       ["lang", "source"], "left")
                 .join(sizes_df, "lang", "left").na.fill(0, ["total", "terms"]))
    shares_df = counts_df.join(totals_df, ["lang", "source"]).withColumn(
        "share", _share("made", "total", "terms"))

    block = F.floor(F.col("number") / BLOCK_TERMS)
    width = F.least(F.lit(BLOCK_TERMS), F.col("terms") - F.col("block") * BLOCK_TERMS)
    # One row without a place gives a source's share of all terms that it lacks.
    absent_df = totals_df.select(
        "lang", "source", "terms", F.lit(None).cast("double").alias("place"),
        _share(F.lit(0), "total", "terms").alias("share"),
        F.explode(F.sequence(F.lit(0), F.greatest(
            F.floor((F.col("terms") - 1) / BLOCK_TERMS), F.lit(0)))).alias("block"))
    pairs_df = (shares_df.select("lang", "source", "terms", (F.col("number") % BLOCK_TERMS).cast("double").alias("place"),
                                 "share", block.alias("block")).union(absent_df)
                .select("lang", "source", "place", "share", "block", width.alias("width"))
                .groupBy("lang", "block")
                .applyInPandas(_distances, "lang string, source string, item string, value long")
                .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    group = Window.partitionBy("lang", "source")
    ranked_df = pairs_df.select("lang", "source", F.lit("pair").alias("part"), "item", "value",
                                F.row_number().over(group.orderBy(F.desc("value"), "item")).alias("rank"))

    whole_df = counts_df.groupBy("lang", "number").agg(F.sum("made").alias("made"))
    whole_df = (whole_df.join(totals_df.groupBy("lang").agg(
        F.sum("total").alias("total"), F.max("terms").alias("terms")), "lang")
        .select("lang", "number", _share("made", "total", "terms").alias("usual")))

    def speller(shared) -> Callable[[Column, Column], Column]:
        @F.pandas_udf("string")
        def spelled(langs: pd.Series, numbers: pd.Series) -> pd.Series:
            return pd.Series([shared.value.spell(*row) for row in zip(langs, numbers, strict=True)],
                             dtype=object)
        return spelled

    terms = [speller(shared)("lang", "number") for shared in held] or [F.lit("")]
    terms_df = (shares_df.join(whole_df, ["lang", "number"]).where("share > usual")
                .withColumn("value", F.col("share") - F.col("usual"))
                .withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "number")))
                .where(F.col("rank") <= top)
                .select("lang", "source", F.lit("term"), F.coalesce(*terms), "value", "rank"))
    return ranked_df.union(terms_df)

"""Byte-pair encoding and decoding of whole texts with a compiled lexicon.

The corpus's frequent words and their ids are compiled once into a minimal acyclic
transducer: a word automaton in which common endings share states and whose edges
add up to the word's number. Workers memory-map that file and look all distinct
words of a batch up together; a word that is not in it is merged exactly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.bpe import SPACE, byte_level_encoder, token_spellings
from millrace.llm.units import gather, slices, split_units, sums
from millrace.session import work_area

#: Upper bound of the lexicon's words, and so of what the driver and workers hold.
LEXICON_WORDS = 1 << 16
#: Longer units stay out of it: where texts have no spaces, a unit can be a whole text.
UNIT_BYTES = 64
#: Texts with these have a space that a token may reach across; they are encoded whole.
UNSAFE = f"\0|[{SPACE}] [{SPACE}]"
#: Text whose units are counted at a time.
BATCH_BYTES = 4 << 20
#: Encoding and decoding hold some 25 bytes of indices for each byte of a batch.
CODING_BYTES = 2 << 20


def compile_automaton(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A minimal automaton over sorted distinct ``words``.

    Returns edge keys (state * 256 + byte, ascending), edge targets, what each edge
    adds to the word's number, and which states end a word. State 0 is the start.
    """
    register: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    path: list[list] = [[False, []]]            # open states: [ends a word, edges]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth:
            ends, edges = path.pop()
            key = (ends, tuple(edges))
            if key not in register:
                register[key] = len(states)
                states.append(key)
            path[-1][1].append((last[len(path) - 1], register[key]))

    for word in words:
        shared = next((place for place, (a, b) in enumerate(zip(word, last, strict=False))
                       if a != b), min(len(word), len(last)))
        close(shared + 1)
        path.extend([False, []] for _ in word[shared:])
        path[-1][0] = True
        last = word
    close(1)
    states.append((path[0][0], tuple(path[0][1])))
    below = np.zeros(len(states), np.int64)     # words that can follow from a state
    keys, targets, adds = [], [], []
    for state, (ends, edges) in enumerate(states):
        passed = int(ends)
        for byte, target in edges:
            keys.append((len(states) - 1 - state) * 256 + byte)
            targets.append(len(states) - 1 - target)
            adds.append(passed)
            passed += int(below[target])
        below[state] = passed
    order = np.argsort(np.array(keys, np.int64))
    return (np.array(keys, np.int64)[order], np.array(targets, np.int64)[order],
            np.array(adds, np.int64)[order],
            np.array([ends for ends, _ in reversed(states)], np.int64))


def look_up(words: pa.Array, keys: np.ndarray, targets: np.ndarray, adds: np.ndarray,
            ends: np.ndarray, state: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Each word's number, or -1; all words advance through the automaton byte by byte.

    ``state`` and ``number`` say where each word starts and what it starts to count from.
    """
    raw = words.cast(pa.binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int32)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
    starts, lengths = offsets[:-1].astype(np.int64), np.diff(offsets)
    found = np.full(len(words), -1, np.int64)
    live, step = np.arange(len(words)), 0
    while len(live) and len(keys):
        over = lengths[live] == step
        done = over & (ends[state] == 1)
        found[live[done]] = number[done]
        live, state, number = live[~over], state[~over], number[~over]
        key = state * 256 + data[starts[live] + step]
        edge = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        there = keys[edge] == key
        live, edge = live[there], edge[there]
        state, number, step = targets[edge], number[there] + adds[edge], step + 1
    return found


class Lexicon:
    """A memory-mapped transducer file: words to token ids."""

    def __init__(self, path: str):
        data = np.memmap(path, np.int64, "r")
        sizes = data[1:1 + int(data[0])]
        (self.keys, self.targets, self.adds, self.ends, self.firsts,
         self.ids) = np.split(data[1 + len(sizes):], np.cumsum(sizes)[:-1])

    @staticmethod
    def pack(words: list[bytes], ids: list[list[int]]) -> bytes:
        """The file's content for sorted distinct ``words`` and the ids of each."""
        firsts = np.cumsum([0, *map(len, ids)])
        parts = [*compile_automaton(words), firsts,
                 np.fromiter(chain.from_iterable(ids), np.int64)]
        return np.concatenate([[len(parts)], [len(part) for part in parts], *parts]
                              ).astype(np.int64).tobytes()

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Each word's number in the lexicon, or -1."""
        return look_up(words, self.keys, self.targets, self.adds, self.ends,
                       np.zeros(len(words), np.int64), np.zeros(len(words), np.int64))


@lru_cache(maxsize=2)
def open_lexicon(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))


def frequent_units(documents_df: DataFrame, limit: int = LEXICON_WORDS) -> DataFrame:
    """The most frequent space-led units of up to ``UNIT_BYTES``: at most ``limit``, and
    of units that are equally frequent all or none, so that no task has to rank them."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "text", BATCH_BYTES)):
            units = split_units(batch.column("text"), keep_space=True)
            made = np.bincount(units.codes, minlength=len(units.distinct))
            short = pa.compute.less_equal(pa.compute.binary_length(units.distinct), UNIT_BYTES)
            yield pa.RecordBatch.from_arrays([units.distinct, pa.array(made, pa.int64())],
                                             names=["unit", "made"]).filter(short)

    counted_df = (documents_df.select("text").mapInArrow(counts, "unit string, made long")
                  .groupBy("unit").agg(F.sum("made").alias("made")).checkpoint())
    # One row for each frequency that occurs, far fewer than units.
    often_df = counted_df.groupBy("made").agg(F.count("*").alias("units")).withColumn(
        "units", F.sum("units").over(Window.orderBy(F.desc("made"))))
    least_df = often_df.where(F.col("units") <= limit).agg(F.min("made").alias("least"))
    return counted_df.join(F.broadcast(least_df), F.col("made") >= F.col("least")).select("unit", "made")


def share_lexicon(spark: SparkSession, units: list[str], tokenizer_path: str) -> str:
    """Compile ``units`` and hand the file to every executor; returns its name."""
    encoder = byte_level_encoder(tokenizer_path)
    words = sorted({unit.encode() for unit in units})
    content = Lexicon.pack(words, [encoder.encode(word.decode()) for word in words])
    name = f"lexicon-{uuid.uuid4().hex}"
    jvm, target = spark._jvm, f"{work_area(spark, 'lexicon')}/{name}"
    path = jvm.org.apache.hadoop.fs.Path(target)
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    stream.write(bytearray(content))
    stream.close()
    spark.sparkContext.addFile(target)
    return name


def encode_texts(documents_df: DataFrame, tokenizer_path: str,
                 lexicon_words: int = LEXICON_WORDS) -> DataFrame:
    """doc_id and ``ids``: each whole text's token ids, as little-endian unsigned
    32-bit integers in one binary value.

    Ids equal the tokenizers library's without added begin or end tokens; special
    strings inside a text become their special id. Null and empty texts have no
    ids. Columns other than doc_id and text are ignored.
    """
    spark = documents_df.sparkSession
    units = [row.unit for row in frequent_units(documents_df, lexicon_words).collect()]
    name = share_lexicon(spark, units, tokenizer_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, encoder = open_lexicon(name), byte_level_encoder(tokenizer_path)
        for batch in (part for whole in batches for part in slices(whole, "text", CODING_BYTES)):
            texts = batch.column("text").fill_null("")
            unsafe = pa.compute.match_substring_regex(texts, UNSAFE)
            units = split_units(pa.compute.if_else(unsafe, "", texts), keep_space=True)
            numbers = lexicon.numbers(units.distinct)
            known = numbers >= 0
            merged = [encoder.encode(unit) for unit in
                      units.distinct.filter(pa.array(~known)).to_pylist()]
            # The batch's ids: those of the lexicon, then those merged just now.
            firsts = np.concatenate([lexicon.firsts, lexicon.firsts[-1]
                                     + np.cumsum([len(ids) for ids in merged], dtype=np.int64)])
            values = np.concatenate([lexicon.ids, np.fromiter(
                (number for ids in merged for number in ids), np.int64)]).astype("<u4")
            numbers[~known] = len(lexicon.firsts) - 1 + np.arange(len(merged))
            codes = numbers[units.codes]
            lengths = np.diff(firsts)
            flat = gather(values, lengths, codes)
            ends = np.cumsum(sums(lengths[codes], units.counts))
            found = [flat[start:end].tobytes() for start, end in zip([0, *ends], ends, strict=False)]
            for row in np.flatnonzero(unsafe.to_numpy(zero_copy_only=False)):
                found[row] = np.array(encoder.encode(texts[int(row)].as_py()), "<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "ids"])

    id_type = documents_df.schema["doc_id"].dataType.simpleString()
    return documents_df.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids binary")


def decode_ids(ids_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """``ids_df`` with ``text``, the text that its column ``ids`` stands for.

    Special ids give their strings; bytes that are no valid UTF-8 give U+FFFD.
    Null ids give an empty text, and a column already named text is replaced.
    """
    kept = [name for name in ids_df.columns if name != "text"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled, lengths = token_spellings(tokenizer_path)
        for batch in (part for whole in batches for part in slices(whole, "ids", CODING_BYTES)):
            raw = batch.column("ids").to_pylist()
            codes = np.frombuffer(b"".join(value or b"" for value in raw), "<u4")
            text = gather(spelled, lengths, codes)
            counts = np.array([len(value or b"") // 4 for value in raw])
            ends = np.concatenate([[0], np.cumsum(lengths[codes])])[np.cumsum(counts)].tolist()
            texts = [text[start:end].tobytes().decode("utf-8", "replace")
                     for start, end in zip([0, *ends], ends, strict=False)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(texts, pa.string())],
                names=[*kept, "text"])

    schema = ids_df.select(*kept, F.lit("").alias("text")).schema
    return ids_df.select(*kept).mapInArrow(decode, schema)

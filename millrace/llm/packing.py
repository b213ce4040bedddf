"""Packing of tokenized documents into fixed-length training sequences.

Harmonic packing: a piece of between capacity/(k+1) and capacity/k tokens belongs
to class k, and every sequence of that class takes exactly k pieces. Which
sequence a piece joins then follows from its number within its class, so workers
fill sequences without seeing each other's pieces. Documents may be cut, so a
length that would leave a gap is first trimmed to a size that fills its class.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.bpe import word_end_encoder
from millrace.llm.units import gather, slices, split_units, sums

PIECES = ("start long, length long, ids_crc32 long, doc_tokens long, "
          "class int, task int, place long")


def piece_lengths(tokens: int, capacity: int, gap_share: float) -> list[int]:
    """How a document of ``tokens`` ids is cut, longest pieces first.

    A rest stays whole when k pieces of its length leave at most ``gap_share`` of a
    sequence empty; otherwise a piece that fills class k+1 is taken off it.
    """
    pieces, rest = [capacity] * (tokens // capacity), tokens % capacity
    while rest:
        fit = capacity // rest
        whole = capacity - fit * rest <= gap_share * capacity
        pieces.append(rest if whole else capacity // (fit + 1))
        rest -= pieces[-1]
    return pieces


def pack_documents(documents_df: DataFrame, tokenizer_path: str, capacity: int = 2048,
                   end_id: int = 1, gap_share: float = 1 / 64) -> DataFrame:
    """Where each piece of each document lies: one row per piece.

    ``documents_df`` has ``doc_id`` and ``text``; other columns are ignored, and a
    null or empty text is a document of the end id alone. Columns: doc_id, start
    (the document's ids before the piece), length, ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers), doc_tokens (end id included),
    sequence_id and offset, which is gapless from 0 in each sequence. At most one
    sequence of each class is left partly filled. Repeated rows are packed each.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_end_encoder(tokenizer_path), TaskContext.get().partitionId()
        table = [piece_lengths(rest, capacity, gap_share) for rest in range(capacity)]
        filled: Counter[int] = Counter()
        for batch in (part for whole in batches for part in slices(whole, "text")):
            units = split_units(batch.column("text"))
            ids, counts = encoder.encode(units.distinct.to_pylist())
            flat = gather(ids, counts, units.codes).astype("<u4")
            ends = np.cumsum(sums(counts[units.codes], units.counts))
            rows, first = [], 0
            for doc_id, end in zip(batch.column("doc_id").to_pylist(), ends.tolist(), strict=True):
                own = np.append(flat[first:end], np.uint32(end_id)).astype("<u4")
                start, first = 0, end
                for length in [capacity] * (len(own) // capacity) + table[len(own) % capacity]:
                    fit = capacity // length
                    rows.append((doc_id, start, length, zlib.crc32(own[start:start + length]),
                                 len(own), fit, task, filled[fit]))
                    filled[fit] += 1
                    start += length
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in
                 zip(zip(*rows, strict=True), arrow_schema, strict=True)], schema=arrow_schema)

    id_type = documents_df.schema["doc_id"].dataType.simpleString()
    arrow_schema = pa.schema([("doc_id", pa.int32() if id_type == "int" else
                               pa.string() if id_type == "string" else pa.int64()),
                              *((name, pa.int64()) for name in
                                ("start", "length", "ids_crc32", "doc_tokens")),
                              ("class", pa.int32()), ("task", pa.int32()), ("place", pa.int64())])
    # A piece's place counts within its task, so the pieces must not be made twice.
    pieces_df = (documents_df.select("doc_id", "text")
                 .mapInArrow(pieces, f"doc_id {id_type}, {PIECES}").checkpoint())
    before = Window.partitionBy("class").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets_df = (pieces_df.groupBy("class", "task").agg(F.count("*").alias("made"))
                  .select("class", "task", F.coalesce(F.sum("made").over(before), F.lit(0))
                          .alias("earlier")))
    number = F.col("place") + F.col("earlier")
    within = Window.partitionBy("sequence_id").orderBy("number")
    return (pieces_df.join(offsets_df, ["class", "task"])
            .withColumn("number", number)
            .withColumn("sequence_id", F.floor(F.col("number") / F.col("class")) * capacity
                        + F.col("class") - 1)
            .withColumn("offset", F.sum("length").over(within) - F.col("length"))
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                    "offset"))

"""Where the tokens of two tokenizers end together, and how firmly ids belong together.

Both tokenizers spell the same bytes, so their tokens can be merged like two sorted
lists of end offsets. All texts of a batch are merged in lockstep: one array holds
everyone's place in both lists, each step moves the places on, and texts that are done
leave the arrays. Long texts take part in several stretches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.bpe import byte_level_encoder, token_spellings
from millrace.llm.lexicon import UNSAFE
from millrace.llm.units import gather, slices, split_units, sums
from millrace.session import work_area

BATCH_BYTES = 2 << 20
STRETCH_BYTES = 1024
#: Linked id pairs that every worker holds counts of; rarer ones are joined.
COMMON_PAIRS = 1 << 20
_LOW = np.int64((1 << 32) - 1)


@lru_cache(maxsize=4)
def piece_model(path: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray, np.ndarray]:
    """The model, the bytes of all its pieces end to end, and how many each has."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    spelled = [bytes([int(piece[1:-1], 16)]) if model.is_byte(number)
               else piece.replace("▁", " ").encode()
               for number in range(model.get_piece_size()) for piece in [model.id_to_piece(number)]]
    return (model, np.frombuffer(b"".join(spelled), np.uint8),
            np.fromiter(map(len, spelled), np.int64, len(spelled)))


@lru_cache(maxsize=4)
def separable(path: str) -> bool:
    """Whether spaces only begin pieces of the model, so that none crosses to the next word."""
    model = piece_model(path)[0]
    return not any("▁" in model.id_to_piece(number).lstrip("▁") for number in range(model.get_piece_size()))


def split_apart(texts: pa.Array, may_cut: bool) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct parts between single spaces, the part at each place, and places per text.

    Texts in which a token may reach across a space are one part.
    """
    joined = pc.match_substring_regex(texts, f"{UNSAFE}|^ |  | $" if may_cut else ".|\n")
    units = split_units(pc.if_else(joined, "", texts))
    codes = units.codes.astype(np.int64)
    held = joined.to_numpy(zero_copy_only=False)
    codes[(np.cumsum(units.counts) - units.counts)[held]] = len(units.distinct) + np.arange(held.sum())
    return [*units.distinct.to_pylist(), *texts.filter(joined).to_pylist()], codes, units.counts


def merge_ends(ends_a: np.ndarray, ends_b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of both sides that end at the same offset, in order.

    ``starts`` are offsets from which stretches are merged side by side, the first
    being the beginning.
    """
    place_a, place_b = (np.searchsorted(ends, starts, side="right") for ends in (ends_a, ends_b))
    stop_a, stop_b = np.append(place_a[1:], len(ends_a)), np.append(place_b[1:], len(ends_b))
    found_a, found_b = [place_a[:0]], [place_b[:0]]
    while True:
        live = (place_a < stop_a) & (place_b < stop_b)
        if not live.all():
            place_a, place_b, stop_a, stop_b = (x[live] for x in (place_a, place_b, stop_a, stop_b))
        if not len(place_a):
            break
        end_a, end_b = ends_a[place_a], ends_b[place_b]
        same = end_a == end_b
        found_a.append(place_a[same])
        found_b.append(place_b[same])
        place_a = place_a + (end_a <= end_b)
        place_b = place_b + (end_b <= end_a)
    # Ends rise on both sides, so sorting each side keeps its partner.
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


@lru_cache(maxsize=4)
def _digits(size: int) -> np.ndarray:
    """Decimal digits of all numbers below ``size``, a row of bytes for each: unused
    places are zero, and one after the digits is free."""
    numbers, width = np.arange(size), len(str(size - 1))
    powers = 10 ** np.arange(width - 1, -1, -1)
    out = np.zeros((size, width + 1), np.uint8)
    out[:, :-1] = np.where((numbers[:, None] >= powers) | (powers == 1), numbers[:, None] // powers % 10 + 48, 0)
    return out


def write_groups(ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray,
                 counts: np.ndarray) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``counts`` are all texts' tokens."""
    places_a = np.arange(len(ids_a)) + np.repeat(np.append(0, last_b + 1)[:-1], np.diff(last_a, prepend=-1))
    places_b = np.arange(len(ids_b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
    numbers = np.empty(len(ids_a) + len(ids_b), np.int64)
    numbers[places_a], numbers[places_b] = ids_a, ids_b
    letters = _digits(1 << int(numbers.max(initial=1)).bit_length())[numbers]
    letters[:, -1] = ord(",")
    letters[places_a[last_a], -1] = ord("|")
    letters[places_b[last_b], -1] = ord(";")
    ends = np.cumsum(counts)
    letters[ends[counts > 0] - 1, -1] = 0
    used = letters != 0
    offsets = np.append(0, np.cumsum(used.sum(axis=1)))[np.append(0, ends)]
    return pa.StringArray.from_buffers(len(counts), pa.py_buffer(offsets.astype(np.int32)),
                                       pa.py_buffer(letters[used]))


def align_tokens(documents_df: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Aligns the tokens of a byte-level tokenizer (A) and a sentencepiece model (B).

    Returns for each row doc_id, ``n_a`` and ``n_b`` tokens, ``n_groups`` between
    offsets where tokens of both end, the ``groups`` as ``a1,a2|b1;a3|b2,b3``, and
    ``links``: the id pairs that end together, as little-endian 64-bit integers with A
    in the upper half. Both see the text with a space before it, and strings of special
    tokens are ordinary text. Null and empty texts, and texts that B does not spell
    byte for byte, have no tokens. Other columns are ignored.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(byte_level_path)
        model, bytes_b, sizes_b = piece_model(piece_path)
        bytes_a, sizes_a = token_spellings(byte_level_path)
        for batch in (part for whole in batches for part in slices(whole, "text", BATCH_BYTES)):
            texts = batch.column("text").fill_null("")
            raw = [f" {text}".encode() if text else b"" for text in texts.to_pylist()]
            lengths = np.fromiter(map(len, raw), np.int64, len(raw))
            units, places, counts = split_apart(texts, separable(piece_path))
            found_a = [encoder.encode_plain(f" {unit}") if unit else [] for unit in units]
            found_b = model.encode(units, num_threads=1)
            sides = []
            for found, spelled, sizes in ((found_a, bytes_a, sizes_a), (found_b, bytes_b, sizes_b)):
                made = np.fromiter(map(len, found), np.int64, len(found))
                ids = gather(np.fromiter(chain.from_iterable(found), np.int64), made, places)
                rows = np.repeat(np.arange(len(texts)), sums(made[places], counts))
                whole = np.bincount(rows, sizes[ids], len(texts)) == lengths
                ids, rows = ids[whole[rows]], rows[whole[rows]]
                wanted = np.frombuffer(b"".join(x for x, fits in zip(raw, whole, strict=True) if fits), np.uint8)
                wrong = np.flatnonzero(gather(spelled, sizes, ids) != wanted)
                whole[np.repeat(np.flatnonzero(whole), lengths[whole])[wrong]] = False
                sides.append((ids, rows, sizes, whole))
            whole = sides[0][3] & sides[1][3]
            (ids_a, rows_a, ends_a), (ids_b, rows_b, ends_b) = (
                (ids[whole[rows]], rows[whole[rows]], np.cumsum(sizes[ids[whole[rows]]]))
                for ids, rows, sizes, _ in sides)
            lengths = np.where(whole, lengths, 0)
            stretches = -(-lengths // STRETCH_BYTES)
            first = np.cumsum(stretches) - stretches
            starts = (np.repeat(np.cumsum(lengths) - lengths, stretches)
                      + (np.arange(stretches.sum()) - np.repeat(first, stretches)) * STRETCH_BYTES)
            last_a, last_b = merge_ends(ends_a, ends_b, starts)
            links = ids_a[last_a] << 32 | ids_b[last_b]
            n_a, n_b, n_groups = (np.bincount(rows, minlength=len(texts))
                                  for rows in (rows_a, rows_b, rows_a[last_a]))
            offsets = pa.py_buffer(np.append(0, np.cumsum(n_groups) * 8).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_a), pa.array(n_b), pa.array(n_groups),
                 write_groups(ids_a, ids_b, last_a, last_b, n_a + n_b),
                 pa.Array.from_buffers(pa.binary(), len(texts), [None, offsets, pa.py_buffer(links)])],
                names=["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    id_type = documents_df.schema["doc_id"].dataType.simpleString()
    return documents_df.select("doc_id", "text").mapInArrow(
        aligned, f"doc_id {id_type}, n_a long, n_b long, n_groups long, groups string, links binary")


def _flat(links: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links end to end, and the row of each."""
    values = links.to_pylist()
    return (np.frombuffer(b"".join(values), np.int64),
            np.repeat(np.arange(len(values)), [len(value) // 8 for value in values]))


def weigh_links(aligned_df: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``aligned_df`` with its ``links`` weighed by how often the corpus links their ids.

    ``count_sum`` adds up the counts of a row's links; ``n_best`` is how many of them
    have the highest count that their B id has with any A id, ties included. Links are
    left out of the result.
    """
    spark, path = aligned_df.sparkSession, work_area(aligned_df.sparkSession, "links")
    aligned_df.withColumn("link_row", F.monotonically_increasing_id()).write.option(
        "compression", "zstd").parquet(path)
    aligned_df = spark.read.parquet(path)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, "links", 8 * BATCH_BYTES)):
            pairs, made = np.unique(_flat(batch.column("links"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(made)], names=["pair", "made"])

    pairs_df = (aligned_df.select("links").mapInArrow(counted, "pair long, made long")
                .groupBy("pair").agg(F.sum("made").alias("made")).checkpoint())
    id_b = F.col("pair").bitwiseAND(F.lit(int(_LOW))).alias("id_b")
    # A row for each id of one vocabulary, so small at any corpus size.
    most_df = pairs_df.groupBy(id_b).agg(F.max("made").alias("most"))
    pairs_df = (pairs_df.withColumn("id_b", id_b).join(F.broadcast(most_df), "id_b")
                .select("pair", "made", (F.col("made") == F.col("most")).cast("long").alias("best")))
    common = pairs_df.orderBy(F.desc("made"), "pair").limit(common_pairs).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast([common[name].to_numpy() for name in ("pair", "made", "best")])

    kept = [field for field in aligned_df.schema if field.name not in ("links", "n_best", "count_sum")]

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, made, best = shared.value
        for batch in (part for whole in batches for part in slices(whole, "links", 8 * BATCH_BYTES)):
            links, rows = _flat(batch.column("links"))
            at = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)
            known = pairs[at] == links if len(pairs) else np.zeros(len(links), bool)
            sums = []
            for values in (best, made):
                total = np.append(0, np.cumsum(np.where(known, values[at], 0) if len(pairs) else links[:0]))
                edges = np.searchsorted(rows, np.arange(batch.num_rows + 1))
                sums.append(pa.array(np.diff(total[edges])))
            rest = np.split(links[~known], np.searchsorted(rows[~known], np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(field.name) for field in kept), *sums,
                 pa.array(rest, pa.list_(pa.int64()))],
                names=[*(field.name for field in kept), "n_best", "count_sum", "rest"])

    schema = aligned_df.select(*(f"`{field.name}`" for field in kept), F.lit(0).cast("long").alias("n_best"),
                               F.lit(0).cast("long").alias("count_sum"),
                               F.array(F.lit(0).cast("long")).alias("rest")).schema
    weighed_df = aligned_df.mapInArrow(weighed, schema)
    if len(common) == common_pairs:
        rare_df = (weighed_df.select("link_row", F.explode("rest").alias("pair"))
                   .join(pairs_df, "pair").groupBy("link_row")
                   .agg(F.sum("best").alias("more_best"), F.sum("made").alias("more_made")))
        weighed_df = (weighed_df.join(rare_df, "link_row", "left").na.fill(0, ["more_best", "more_made"])
                      .withColumn("n_best", F.col("n_best") + F.col("more_best"))
                      .withColumn("count_sum", F.col("count_sum") + F.col("more_made"))
                      .drop("more_best", "more_made"))
    return weighed_df.drop("link_row", "rest")

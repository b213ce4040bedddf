"""Groups of texts whose word-shingle sets overlap by a given share.

Linked sets differ in few shingles. Cut each set into more pieces than that, take one
piece more than can differ, rare ones first, and two linked sets have one of them in
common, so texts that share one are candidates. A piece holds several shingles, which
texts that merely use the same phrases do not share as a whole. How rare a piece is only
decides how many candidates there are, so a table of fixed size with rough counts will do. Large groups
of candidates are first split by sketches of their sets. The candidates of a block are then searched exactly: a text's inverted lists are merged where they are short and probed by
binary search where they are long (DivideSkip), and texts that reach the required
overlap are linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import connected_components, merged_components
from millrace.llm.rough_counts import count_roughly, group_bits, level_of
from millrace.llm.shingles import mix, shingle_sets
from millrace.llm.sketches import alike_sets, sketches

#: Texts in one block of the exact search; larger groups are searched block by block.
BLOCK_TEXTS = 2000
BATCH_TEXTS = 1000
#: Sets up to this size are compared by single shingles.
SMALL_SET = 64


def shared_pieces(codes: np.ndarray, sizes: np.ndarray,
                  percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pieces of all sets, the set of each, and how many of its rarest each set needs so
    that linked sets have one in common.

    A piece is what a set has in one of many equal ranges of fingerprints. Sets that
    differ in at most ``k`` shingles differ in at most ``k`` ranges, so ``k + 1`` pieces
    do. The number of ranges must be the same for both: sets are banded by size, and each
    is cut for its own band and for the next. Small sets, and those with too few pieces,
    are cut into single shingles.
    """
    rows = np.repeat(np.arange(len(sizes)), sizes)
    width = math.log(100 / (percent - 0.5))       # more than linked sizes can differ
    own_band = np.floor(np.log(np.maximum(sizes, 1)) / width)
    single = np.zeros(len(sizes), bool)
    for band in (own_band, own_band + 1):
        largest = np.floor(np.exp((band + 1) * width)).astype(np.int64) + 1
        differing = 2 * largest * (100 - percent) // (100 + percent)
        ranges = differing + differing // 2 + 1
        small = largest <= SMALL_SET
        inside = ~small[rows]
        part, owners = codes[inside], rows[inside]
        # Sets are sorted by fingerprint, so the shingles of a range stand together.
        places = (part >> np.uint64(32)) * ranges[owners].astype(np.uint64) >> np.uint64(32)
        fresh = np.ones(len(part), bool)
        fresh[1:] = (places[1:] != places[:-1]) | (owners[1:] != owners[:-1])
        firsts = np.flatnonzero(fresh)
        owners = owners[firsts]
        single |= small | (np.bincount(owners, minlength=len(sizes)) <= differing)
        if len(firsts):
            yield mix(np.add.reduceat(part, firsts), band[owners].astype(np.uint64)), owners, differing + 1
    inside = single[rows]
    yield codes[inside], rows[inside], sizes - -(-sizes * percent // 100) + 1


def rare_marks(codes: np.ndarray, sizes: np.ndarray, percent: int,
               levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest pieces of all sets, of which linked sets share one, and the set of
    each. Pieces that occur only once are left out, as nobody shares them."""
    marks, holders = [], []
    for pieces, rows, needed in shared_pieces(codes, sizes, percent):
        level = level_of(levels, pieces)
        counts = np.bincount(rows, minlength=len(sizes))
        # Pieces are in the order of fingerprints, which decides between equally rare ones.
        order = np.argsort(rows * 256 + level, kind="stable")
        places = np.arange(len(pieces)) - np.repeat(np.cumsum(counts) - counts, counts)
        chosen = order[places < needed[rows]]
        chosen = chosen[level[chosen] > 0]
        marks.append(pieces[chosen])
        holders.append(rows[chosen])
    return np.concatenate(marks), np.concatenate(holders)


def stars(marks: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ties all names with an equal mark to the least: pairs of name and least, then
    the rows that hold each mark's least name."""
    order = np.lexsort((names, marks))
    marks, names = marks[order], names[order]
    first = np.ones(len(marks), bool)
    first[1:] = marks[1:] != marks[:-1]
    least = names[np.flatnonzero(first)][np.cumsum(first) - 1] if len(marks) else names
    apart = names != least
    pairs = np.unique(np.column_stack([names[apart], least[apart]]), axis=0)
    return pairs[:, 0], pairs[:, 1], order[first]


def search_block(codes: np.ndarray, sizes: np.ndarray, sides: np.ndarray,
                 percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each set's row and the later rows linked to it, by T-occurrence search.

    ``sides`` splits the block: rows of side 0 only meet rows of side 1, while rows
    of side 2 meet each other.
    """
    rows = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((rows, codes))
    holders = rows[order]
    firsts = np.flatnonzero(np.diff(codes[order], prepend=np.uint64(0)) != 0) if len(codes) else order
    if len(codes) and (not len(firsts) or firsts[0] != 0):
        firsts = np.concatenate([[0], firsts])
    lengths = np.diff(firsts, append=len(codes))
    lists = np.empty(len(codes), np.int64)
    lists[order] = np.repeat(np.arange(len(firsts)), lengths)
    ends = np.cumsum(sizes)
    for row in range(len(sizes) - 1):
        own = lists[ends[row] - sizes[row]:ends[row]]
        own = own[np.argsort(lengths[own], kind="stable")]
        own = own[lengths[own] > 1]
        need = -(-int(sizes[row]) * percent // 100)
        if len(own) < need:
            continue
        # The longest lists are probed; whoever reaches the overlap is on the others too.
        long = int((need - 1) / (1 + 0.05 * math.log2(lengths[own[-1]])))
        short = own[:len(own) - long]
        merged = np.sort(np.concatenate([holders[firsts[x]:firsts[x] + lengths[x]] for x in short]))
        found, counts = np.unique(merged, return_counts=True)
        able = (counts >= need - long) & (found > row) & ((sides[row] == 2) | (sides[found] != sides[row]))
        able &= (sizes[found] * percent <= 100 * sizes[row]) & (sizes[row] * percent <= 100 * sizes[found])
        found, counts = found[able], counts[able]
        for left, name in zip(range(long, 0, -1), own[len(own) - long:], strict=True):
            if not len(found):
                break
            members = holders[firsts[name]:firsts[name] + lengths[name]]
            spot = np.minimum(np.searchsorted(members, found), len(members) - 1)
            counts = counts + (members[spot] == found)
            if left % 32 == 1:
                able = counts + left - 1 >= need
                found, counts = found[able], counts[able]
        linked = 100 * counts >= percent * (sizes[row] + sizes[found] - counts)
        if linked.any():
            yield row, found[linked]


def _grouped(tied_df: DataFrame) -> DataFrame:
    """set, component and members, the size of its group, of all sets tied to another."""
    groups_df = tied_df.select(F.col("node").alias("set"), "component").union(
        tied_df.select("component", "component").distinct())
    return groups_df.join(groups_df.groupBy("component").agg(F.count("*").alias("members")), "component").select(
        "set", "component", "members").checkpoint()


def shingle_groups(documents_df: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and n_links for each row of ``documents_df``.

    Texts are linked when their sets of ``size``-word shingles have a Jaccard
    similarity of ``percent`` or more; component_id is the smallest doc_id that links
    lead to, itself included, and n_links counts a text's links, copies included.
    Shorter texts are one shingle; texts without words (or null) are linked with
    nothing. Columns other than doc_id and text are ignored.
    """
    texts_df = documents_df.select("doc_id", "text")
    buckets = 1 << group_bits(texts_df)

    def sets(batch: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray]]:
        for first in range(0, len(batch), BATCH_TEXTS):
            part = batch.iloc[first:first + BATCH_TEXTS]
            codes, sizes = shingle_sets([(text or "").encode() for text in part["text"]], size)
            names = np.zeros(len(part), np.uint64)
            full = sizes > 0
            if full.any():
                names[full] = np.add.reduceat(mix(codes, np.uint64(3)), (np.cumsum(sizes) - sizes)[full])
            yield part, codes, sizes, mix(names, sizes.astype(np.uint64)).astype(np.int64)

    def names(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, codes, sizes, found in (x for batch in batches for x in sets(batch)):
            yield pd.DataFrame({"doc_id": part["doc_id"], "n_shingles": sizes, "set": found,
                                "sketch": sketches(codes, sizes)})

    shared = count_roughly(texts_df, lambda batch: np.concatenate(
        [pieces for _, codes, sizes, _ in sets(batch) for pieces, _, _ in shared_pieces(codes, sizes, percent)]
        or [np.empty(0, np.uint64)]))

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, codes, sizes, found in (x for batch in batches for x in sets(batch)):
            marks, owners = rare_marks(codes, sizes, percent, shared.value)
            held = found[owners]
            tied, least, kept = stars(marks, held)
            # What a batch has tied needs one name per mark to be tied to the rest.
            marks, held = marks[kept], held[kept]
            bucket = (marks % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [(x, marks[order[a:b]].tobytes(), held[order[a:b]].tobytes(), b"")
                    for x, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if b > a]
            rows.append((int(found[0] % buckets), b"", tied.tobytes(), least.tobytes()))
            yield pd.DataFrame(rows, columns=["bucket", "marks", "sets", "least"])

    def tied(blocks: pd.DataFrame) -> pd.DataFrame:
        local = blocks["marks"].str.len() == 0
        marks = np.frombuffer(b"".join(blocks["marks"]), np.uint64)
        one, two, _ = stars(marks, np.frombuffer(b"".join(blocks["sets"][~local]), np.int64))
        return pd.DataFrame({
            "one": np.concatenate([one, np.frombuffer(b"".join(blocks["sets"][local]), np.int64)]),
            "two": np.concatenate([two, np.frombuffer(b"".join(blocks["least"]), np.int64)])})

    named_df = texts_df.mapInPandas(
        names, "doc_id long, n_shingles long, set long, sketch binary").checkpoint()
    copies_df = named_df.where("n_shingles > 0").groupBy("set").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    pairs_df = (texts_df.mapInPandas(marked, "bucket long, marks binary, sets binary, least binary")
                .groupBy("bucket").applyInPandas(tied, "one long, two long"))
    groups_df = _grouped(connected_components(pairs_df))
    large_df = groups_df.where(F.col("members") > BLOCK_TEXTS)
    if not large_df.isEmpty():
        groups_df = groups_df.where(F.col("members") <= BLOCK_TEXTS).union(
            _grouped(alike_sets(large_df, named_df, percent)))
    blocks = max(1, -(-groups_df.count() // BLOCK_TEXTS))
    # Small groups share a block; a large one is cut, and its cuts meet two by two.
    cuts = F.ceil(F.col("members") / BLOCK_TEXTS).cast("int")
    placed_df = (groups_df.join(copies_df, "set")
                 .withColumn("cuts", cuts)
                 .withColumn("block", F.when(F.col("cuts") == 1, F.pmod(F.xxhash64("component"), F.lit(blocks)))
                             .otherwise(F.col("component")))
                 .withColumn("cut", F.pmod(F.xxhash64("set"), F.col("cuts")).cast("int"))
                 .select(F.col("first").alias("doc_id"), "copies", "block", "cuts", "cut"))

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, codes, sizes, _ in (x for batch in batches for x in sets(batch)):
            split = np.split(codes, np.cumsum(sizes)[:-1])
            yield part.drop(columns="text").assign(codes=[x.tobytes() for x in split])

    def linked(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
        sizes = (block["codes"].str.len() // 8).to_numpy()
        one, two = block["one"].iloc[0], block["two"].iloc[0]
        sides = np.full(len(block), 2) if one == two else (block["cut"] == two).to_numpy().astype(int)
        ids, copies = block["doc_id"].to_numpy(), block["copies"].to_numpy()
        links, root = np.zeros(len(block), np.int64), np.arange(len(block))

        def top(row: int) -> int:
            while root[row] != row:
                root[row] = root[root[row]]
                row = root[row]
            return row

        for row, found in search_block(np.frombuffer(b"".join(block["codes"]), np.uint64), sizes, sides, percent):
            links[row] += copies[found].sum()
            links[found] += copies[row]
            for other in found.tolist():
                a, b = top(row), top(other)
                root[max(a, b)] = min(a, b)
        return pd.DataFrame({"doc_id": ids, "root": ids[[top(row) for row in range(len(block))]],
                             "links": links, "whole": block["cuts"] == 1})[links > 0]

    numbers = F.sequence(F.lit(0), F.col("cuts") - 1)
    links_df = (texts_df.join(placed_df, "doc_id")
                .mapInPandas(coded, "doc_id long, copies long, block long, cuts int, cut int, codes binary")
                .withColumn("other", F.explode(numbers))
                .withColumn("one", F.least("cut", "other")).withColumn("two", F.greatest("cut", "other"))
                .groupBy("block", "cuts", "one", "two")
                .applyInPandas(linked, "doc_id long, root long, links long, whole boolean").checkpoint())
    roots_df = merged_components(links_df.select("doc_id", "root", "whole")).toDF("first", "root")
    totals_df = links_df.groupBy(F.col("doc_id").alias("first")).agg(F.sum("links").alias("links"))
    sets_df = (copies_df.join(roots_df, "first", "left").join(totals_df, "first", "left")
               .select("set", F.coalesce("root", "first").alias("root"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")))
    return named_df.join(sets_df, "set", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(F.col("doc_id")).alias("component_id"),
        F.when(F.col("n_shingles") > 0, F.col("links")).otherwise(0).alias("n_links"))

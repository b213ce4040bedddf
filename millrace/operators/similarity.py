"""Paper search by Jaccard distance and term-count cosine similarity.

Papers become bags of summary tokens: whitespace-run tokens, English stop
words removed case-sensitively, then lower-cased (so ``The`` survives as
``the``). Queries become term lists the other way round: lower-cased first,
then stop words removed. Records sharing an id merge into one bag.

Scoring never pairs every paper with every query. Paper term counts are
joined to query term counts on the term (the query side is small and
broadcast when its measured size allows), which yields only the
(query, paper) pairs sharing at least one term, with their overlap and dot
product. Papers sharing nothing with a query all score the same (Jaccard
distance 1, cosine 0), so the searches add just the few such papers that can
still win under the tie rule instead of enumerating them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import words
from millrace.operators.ranking import first_per_group, top_k_per_group


def paper_tokens(papers: DataFrame, stops: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``*keep, id, term``: one row per kept token occurrence of every record's summary."""
    raw = papers.where(F.col("summary").isNotNull()).select(
        *keep, "id", F.explode(words("summary")).alias("raw"))
    kept = raw.join(stops.select(F.col("word").alias("raw")), "raw", "left_anti")
    return kept.select(*keep, "id", F.lower("raw").alias("term"))


def token_bags(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, id, tokens, size``: each id's bag sorted ascending, repeats kept."""
    return tokens.groupBy(*by, "id").agg(F.sort_array(F.collect_list("term")).alias("tokens"),
                                         F.count(F.lit(1)).alias("size"))


def term_frequencies(tokens: DataFrame) -> DataFrame:
    """``id, term, tf``: raw term counts, no weighting, no stemming."""
    return tokens.groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf"))


def bag_stats(tf: DataFrame) -> DataFrame:
    """``id, bag_size, distinct_terms, sum_sq`` per bag."""
    return tf.groupBy("id").agg(F.sum("tf").alias("bag_size"),
                                F.count(F.lit(1)).alias("distinct_terms"),
                                F.sum(F.col("tf") * F.col("tf")).alias("sum_sq"))


@dataclass(frozen=True)
class SearchIndex:
    """Term counts (``id, term, tf``) and per-bag figures (``id, bag_size,
    distinct_terms, sum_sq``) of a corpus: everything a search reads."""

    tf: DataFrame
    stats: DataFrame


def build_index(tokens: DataFrame) -> SearchIndex:
    tf = term_frequencies(tokens)
    return SearchIndex(tf, bag_stats(tf))


def write_index(index: SearchIndex, path: str) -> SearchIndex:
    """Stores the index as two Parquet tables and returns them as read back, so
    the several branches of a search read it instead of re-tokenizing."""
    index.tf.write.parquet(f"{path}/tf")
    spark = index.tf.sparkSession
    tf = spark.read.parquet(f"{path}/tf")
    bag_stats(tf).write.parquet(f"{path}/stats")
    return SearchIndex(tf, spark.read.parquet(f"{path}/stats"))


def query_tokens(queries: DataFrame, stops: DataFrame) -> DataFrame:
    """``query_id, position, term``: lower-cased query tokens minus stop words."""
    raw = queries.select("query_id", F.posexplode(words("text")).alias("position", "raw"))
    lowered = raw.select("query_id", "position", F.lower("raw").alias("term"))
    return lowered.join(stops.select(F.col("word").alias("term")), "term", "left_anti")


def query_term_lists(queries: DataFrame, stops: DataFrame) -> DataFrame:
    """``query_id, terms``: surviving terms in text order; empty list when none."""
    toks = query_tokens(queries, stops)
    lists = toks.groupBy("query_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "term"))).alias("t"))
    return (queries.select("query_id").join(lists, "query_id", "left")
            .select("query_id", F.coalesce(F.transform("t", lambda s: s["term"]),
                                           F.array().cast("array<string>")).alias("terms")))


def query_frequencies(queries: DataFrame, stops: DataFrame) -> DataFrame:
    """``query_id, term, qf``."""
    return (query_tokens(queries, stops).groupBy("query_id", "term")
            .agg(F.count(F.lit(1)).alias("qf")))


def query_stats(queries: DataFrame, qf: DataFrame) -> DataFrame:
    """``query_id, query_size, query_terms, query_sum_sq``; zeros for empty queries."""
    per = qf.groupBy("query_id").agg(F.sum("qf").alias("query_size"),
                                     F.count(F.lit(1)).alias("query_terms"),
                                     F.sum(F.col("qf") * F.col("qf")).alias("query_sum_sq"))
    return queries.select("query_id").join(per, "query_id", "left").select(
        "query_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("query_size", "query_terms", "query_sum_sq")])


def overlaps(tf: DataFrame, qf: DataFrame) -> DataFrame:
    """``query_id, id, shared, dot`` for every pair sharing at least one term."""
    pairs = tf.join(qf, "term")
    return pairs.groupBy("query_id", "id").agg(
        F.count(F.lit(1)).alias("shared"), F.sum(F.col("tf") * F.col("qf")).alias("dot"))


def jaccard_distance(shared: Column, bag_size: Column, query_size: Column) -> Column:
    """1 - shared / (bag_size + query_size - shared): lengths count repeats."""
    return F.lit(1.0) - shared / (bag_size + query_size - shared)


def set_jaccard_distance(shared: Column, terms: Column, query_terms: Column) -> Column:
    return F.lit(1.0) - shared / (terms + query_terms - shared)


def cosine(dot: Column, sum_sq: Column, query_sum_sq: Column) -> Column:
    """dot / (|d| |q|); null when the query has no terms."""
    return F.when(query_sum_sq > 0, dot / (F.sqrt(sum_sq) * F.sqrt(query_sum_sq)))


def scored_against_query(index: SearchIndex, qf: DataFrame, qstats: DataFrame) -> DataFrame:
    """Every bag against one query (``qstats`` has one row): overlap counts,
    Jaccard forms and cosine parts. One row per id."""
    stats = index.stats
    ov = overlaps(index.tf, qf).drop("query_id")
    qs = qstats.drop("query_id")
    row = stats.join(ov, "id", "left").select(
        "id", "bag_size", "distinct_terms", "sum_sq",
        F.coalesce("shared", F.lit(0)).alias("shared"),
        F.coalesce("dot", F.lit(0)).cast("long").alias("dot"))
    # qs holds one row: attach it once as a scalar subquery.
    q = qs.agg(F.first(F.struct(*qs.columns)).alias("q")).scalar()
    return row.select("*", *[q[c].alias(c) for c in qs.columns])


def shared_and_combined(scored: DataFrame) -> DataFrame:
    return scored.select(
        "id", F.col("shared").cast("long").alias("shared"),
        (F.col("distinct_terms") + F.col("query_terms") - F.col("shared")).cast("long")
        .alias("combined"),
        F.col("bag_size").cast("long").alias("bag_size"),
        F.col("query_size").cast("long").alias("query_size"))


def jaccard_distances(scored: DataFrame) -> DataFrame:
    return scored.select(
        "id",
        jaccard_distance(F.col("shared"), F.col("bag_size"), F.col("query_size"))
        .alias("distance"),
        set_jaccard_distance(F.col("shared"), F.col("distinct_terms"), F.col("query_terms"))
        .alias("set_distance"))


def cosine_scores(scored: DataFrame) -> DataFrame:
    return scored.select(
        "id", "dot", F.sqrt("sum_sq").alias("norm"), F.sqrt("query_sum_sq").alias("query_norm"),
        cosine(F.col("dot"), F.col("sum_sq"), F.col("query_sum_sq")).alias("cosine"))


def _positive_pairs(index: SearchIndex, qf: DataFrame, qstats: DataFrame) -> DataFrame:
    return overlaps(index.tf, qf).join(index.stats, "id").join(qstats, "query_id")


def best_jaccard_per_query(index: SearchIndex, qf: DataFrame, qstats: DataFrame) -> DataFrame:
    """``query_id, id, distance``: per query the bag of lowest bag-length
    Jaccard distance, ties to the smallest id; every query gets a row while
    any bag exists (a query sharing nothing gets the smallest id at 1.0)."""
    pos = _positive_pairs(index, qf, qstats).select(
        "query_id", "id",
        jaccard_distance(F.col("shared"), F.col("bag_size"), F.col("query_size"))
        .alias("distance"))
    order = [F.col("distance").asc(), F.col("id").asc()]
    smallest = index.stats.agg(F.min("id")).scalar()
    fallback = qstats.select("query_id", smallest.alias("id"), F.lit(1.0).alias("distance"))
    both = pos.unionByName(fallback.where(F.col("id").isNotNull()))
    return first_per_group(both, ["query_id"], order)


def top_cosine_per_query(index: SearchIndex, qf: DataFrame, qstats: DataFrame, k: int = 10
                         ) -> DataFrame:
    """``query_id, rank, id, cosine``: per query with terms, the k bags of
    highest cosine, ties to the largest id; zero scores can rank.

    Bags sharing no term score 0 and rank among themselves by id, so only the
    2k-1 largest ids overall can ever be needed as zero-score rows; the rest
    are never materialised.
    """
    with_terms = qstats.where(F.col("query_sum_sq") > 0)
    pos = _positive_pairs(index, qf, with_terms).select(
        "query_id", "id", cosine(F.col("dot"), F.col("sum_sq"), F.col("query_sum_sq"))
        .alias("cosine"))
    order = [F.col("cosine").desc(), F.col("id").desc()]
    best_pos = top_k_per_group(pos, ["query_id"], k, order, "_r").drop("_r")
    # At most 2k-1 ids (a limit-bounded list), offered to every query as a
    # subquery value.
    largest = (index.stats.select("id").orderBy(F.col("id").desc()).limit(2 * k - 1)
               .agg(F.collect_list("id")).scalar())
    zero = (with_terms.select("query_id", F.explode(largest).alias("id"))
            .join(best_pos.select("query_id", "id"), ["query_id", "id"], "left_anti")
            .withColumn("cosine", F.lit(0.0)))
    return top_k_per_group(best_pos.unionByName(zero), ["query_id"], k, order).select(
        "query_id", F.col("rank").cast("int"), "id", "cosine")



def matching_records(records: DataFrame, queries: DataFrame, stops: DataFrame, threshold: float) -> DataFrame:
    """``src_file, id, query_id, cosine`` for each record and query whose term-count
    cosine is at least ``threshold`` (above 0).

    ``records`` has ``src_file, position, id, summary``; records that share an id are
    not merged. Only records that share a term with a query are paired with it.
    """
    record = ["src_file", "position", "id"]
    tf = (paper_tokens(records, stops, keep=["src_file", "position"])
          .groupBy(*record, "term").agg(F.count(F.lit(1)).alias("tf")))
    norms = tf.groupBy(*record).agg(F.sum(F.col("tf") * F.col("tf")).alias("sum_sq"))
    qf = query_frequencies(queries, stops)
    dots = tf.join(qf, "term").groupBy(*record, "query_id").agg(F.sum(F.col("tf") * F.col("qf")).alias("dot"))
    cosine = F.col("dot") / (F.sqrt("sum_sq") * F.sqrt("query_sum_sq"))
    # Records may lack an id, so that column takes no part in the joins.
    return (dots.join(norms.drop("id"), ["src_file", "position"])
            .join(query_stats(queries, qf).select("query_id", "query_sum_sq"), "query_id")
            .select("src_file", "id", "query_id", cosine.alias("cosine")).where(F.col("cosine") >= threshold))

"""Keyword rankings over title catalogues.

A title's keywords are its whitespace-run tokens made only of ASCII letters
and digits, lower-cased, minus the stop words of every language. Every
occurrence counts. Counting is a two-phase aggregate (map-side partial counts,
then a shuffle by keyword), so a keyword that dominates the catalogue costs one
partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import is_ascii_alnum, json_string, words
from millrace.operators.ranking import top_k, top_k_per_group

MOVIE_AND_SHORT = ("movie", "short")


def titles_of_types(titles: DataFrame, types: Sequence[str] = MOVIE_AND_SHORT) -> DataFrame:
    """Titles whose type equals one of ``types`` exactly (case matters)."""
    return (titles.where(F.col("title_type").isin(list(types)))
            .select("title_id", "title_type", "primary_title"))


def keyword_tokens(titles: DataFrame, stop_words: DataFrame,
                   keep: Sequence[str] = ("title_id",)) -> DataFrame:
    """One row per keyword occurrence: ``*keep, position, keyword``.

    ``position`` is the token's 0-based index among all tokens of the title
    before filtering. ``stop_words`` has one column ``word`` (lower case).
    """
    tokens = titles.select(*keep, F.posexplode(words("primary_title")).alias("position", "token"))
    kept = (tokens.where(is_ascii_alnum("token"))
            .select(*keep, F.col("position").cast("int").alias("position"),
                    F.lower("token").alias("keyword")))
    stops = stop_words.select(F.col("word").alias("keyword"))
    return kept.join(stops, "keyword", "left_anti").select(*keep, "position", "keyword")


def keyword_counts(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``*by, keyword, count`` over keyword occurrences."""
    return tokens.groupBy(*by, "keyword").agg(F.count(F.lit(1)).alias("count"))


def ranking_order():
    return [F.col("count").desc(), F.col("keyword").asc()]


def top_keywords(counts: DataFrame, k: int) -> DataFrame:
    """``rank, keyword, count``: the k most frequent, ties by keyword ascending."""
    return top_k(counts, k, ranking_order()).select(
        F.col("rank").cast("int"), "keyword", "count")


def top_keywords_per_group(counts: DataFrame, group: str, k: int) -> DataFrame:
    """``group, rank, keyword, count``: the k most frequent within each group."""
    return top_k_per_group(counts, [group], k, ranking_order()).select(
        group, F.col("rank").cast("int"), "keyword", "count")


def distinctive_keywords(counts: DataFrame, k: int = 10) -> DataFrame:
    """``genre, rank, keyword, count, score``: what sets each genre's titles apart.

    ``counts`` holds ``genres, keyword, count`` with each title's array of genres. A
    keyword's occurrences in a genre are weighed against those in all titles outside it
    by their log-likelihood ratio; only keywords more usual in the genre are kept.
    """
    whole = counts.groupBy("keyword").agg(F.sum("count").alias("overall"))
    inside = (counts.select(F.explode("genres").alias("genre"), "keyword", "count")
              .groupBy("genre", "keyword").agg(F.sum("count").alias("a")))
    sizes = (inside.groupBy("genre").agg(F.sum("a").alias("n"))
             .crossJoin(counts.agg(F.sum("count").alias("total"))))       # one row with the total
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    n, m = F.col("n").cast("double"), F.col("m").cast("double")
    share = (a + b) / (n + m)
    score = 2 * (a * F.log(a / (n * share)) + F.when(F.col("b") == 0, 0.0).otherwise(b * F.log(b / (m * share))))
    exact = [F.col(name).cast("decimal(19,0)") for name in "ambn"]
    scored = (inside.join(whole, "keyword").join(sizes, "genre")
              .withColumn("b", F.col("overall") - F.col("a")).withColumn("m", F.col("total") - F.col("n"))
              .where(exact[0] * exact[1] > exact[2] * exact[3])
              .select("genre", "keyword", F.col("a").alias("count"), score.alias("score")))
    return top_k_per_group(scored, ["genre"], k, [F.col("score").desc(), F.col("keyword").asc()]).select(
        "genre", F.col("rank").cast("int"), "keyword", "count", "score")


def result_lines(ranked: DataFrame) -> DataFrame:
    """``rank, line`` with line = JSON keyword, tab, count."""
    return ranked.select("rank", F.concat(json_string("keyword"), F.lit("\t"),
                                          F.col("count").cast("string")).alias("line"))


def approx_distinct_keywords(tokens: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """``estimate``: HyperLogLog++ estimate of the number of distinct keywords."""
    return tokens.agg(F.approx_count_distinct("keyword", relative_error)
                      .cast("double").alias("estimate"))


def frequent_keywords(tokens: DataFrame, support: float = 0.001) -> DataFrame:
    """``keyword, estimate``: every keyword holding at least ``support`` of all
    occurrences, with its count.

    Two passes in the manner of the partition algorithm for frequent itemsets:
    a keyword frequent overall is frequent within at least one partition, so
    the first pass keeps, per partition, only keywords reaching ``support`` of
    that partition's occurrences (at most 1/support of them per partition)
    instead of shipping the whole vocabulary through a shuffle. The second
    pass counts only those candidates, together with the grand total, in one
    scan. Reported counts are exact.
    """
    def locally_frequent(batches):
        total = 0
        counts = None
        for pdf in batches:
            total += len(pdf)
            vc = pdf["keyword"].value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
        if counts is not None and total:
            hot = counts[counts >= support * total]
            yield pd.DataFrame({"keyword": hot.index.astype(str)})

    candidates = (tokens.select("keyword")
                  .mapInPandas(locally_frequent, "keyword string")
                  .distinct()
                  .withColumn("_candidate", F.lit(True)))
    flagged = tokens.select("keyword").join(candidates, "keyword", "left")
    grouped = (flagged.groupBy(F.when(F.col("_candidate"), F.col("keyword")).alias("keyword"))
               .agg(F.count(F.lit(1)).alias("n")))
    total = grouped.agg(F.sum("n")).scalar()
    return (grouped.where(F.col("keyword").isNotNull())
            .where(F.col("n") >= F.lit(support) * total)
            .select("keyword", F.col("n").cast("double").alias("estimate")))

"""Paper search queries over paper records (table ``papers``) and stored
query texts (table ``search_queries``).

The whole jobs return the paper closest to a query text by Jaccard
distance, and the paper with the highest term-count cosine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import similarity as sim
from millrace.operators.pairs import cosine_pairs, near_duplicate_pairs, similar_pairs
from millrace.operators.topics import find_topics, strongest_terms
from millrace.session import work_area
from millrace.functions.text import json_string
from millrace.sources.papers import read_papers_json
from millrace.sources.queries import read_query_files
from millrace.sources.results import write_result_lines
from millrace.sources.tables import read_table, standard_stop_words, stop_words
from millrace.streaming.upserts import upsert_paper_token_bags

ENGLISH = ("english",)


def _papers(spark, tables_dir):
    return read_table(spark, tables_dir, "papers")


def _queries(spark, tables_dir, query_id=None):
    q = read_table(spark, tables_dir, "search_queries").select("query_id", "text")
    return q if query_id is None else q.where(F.col("query_id") == query_id)


def _stops(spark, tables_dir):
    return stop_words(spark, tables_dir, ENGLISH)


def _tf(spark, tables_dir):
    return sim.term_frequencies(sim.paper_tokens(_papers(spark, tables_dir),
                                                 _stops(spark, tables_dir)))


def _index(spark, tables_dir, path=None):
    """The corpus' search index, written once below the shared folder."""
    tokens = sim.paper_tokens(_papers(spark, tables_dir), _stops(spark, tables_dir))
    return sim.write_index(sim.build_index(tokens), path or work_area(spark, "search-index"))


def _query_side(spark, tables_dir, query_id=None):
    queries = _queries(spark, tables_dir, query_id)
    qf = sim.query_frequencies(queries, _stops(spark, tables_dir))
    return qf, sim.query_stats(queries, qf)


def _scored(spark, tables_dir, query_id):
    qf, qstats = _query_side(spark, tables_dir, query_id)
    return sim.scored_against_query(_index(spark, tables_dir), qf, qstats)


def read_query_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored query's terms in text order."""
    return sim.query_term_lists(_queries(spark, tables_dir), _stops(spark, tables_dir))


def paper_token_bags(spark: SparkSession, tables_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Each paper id's sorted bag of summary tokens and its length, written as a
    table keyed by id for repeated searches and returned as read back.

    The table is hash-partitioned by id and sorted by id within each file, so
    a lookup of a few ids reads few row groups.
    """
    bags = sim.token_bags(sim.paper_tokens(_papers(spark, tables_dir), _stops(spark, tables_dir)))
    path = out_dir or work_area(spark, "token-bags")
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bags.repartition(width, "id").sortWithinPartitions("id").write.parquet(path)
    return spark.read.parquet(path)


def paper_term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw term counts of each paper id's bag."""
    return _tf(spark, tables_dir)


def pair_vocabulary(spark: SparkSession, tables_dir: str, query_id: int = 0) -> DataFrame:
    """Per paper, combined term counts of its bag and one query."""
    tf = _tf(spark, tables_dir)
    qf, _ = _query_side(spark, tables_dir, query_id)
    ids = tf.select("id").distinct()
    # Every paper carries every term of this one query (the output holds
    # papers x query terms rows); the query's term counts, one short list,
    # reach each paper as a subquery value.
    terms = qf.agg(F.collect_list(F.struct("term", F.col("qf").alias("n"))).alias("t")).scalar()
    query_part = ids.select("id", F.inline(F.coalesce(terms, F.array().cast(
        "array<struct<term:string,n:bigint>>"))))
    both = tf.select("id", "term", F.col("tf").alias("n")).unionByName(query_part)
    return both.groupBy("id", "term").agg(F.sum("n").cast("long").alias("count"))


def shared_and_combined_terms(spark: SparkSession, tables_dir: str, query_id: int = 0
                              ) -> DataFrame:
    """Per paper: distinct terms shared with a query, distinct terms together, lengths."""
    return sim.shared_and_combined(_scored(spark, tables_dir, query_id))


def paper_jaccard_distances(spark: SparkSession, tables_dir: str, query_id: int = 0
                            ) -> DataFrame:
    """Bag-length and set Jaccard distance of every paper to one query."""
    return sim.jaccard_distances(_scored(spark, tables_dir, query_id))


def paper_cosine_scores(spark: SparkSession, tables_dir: str, query_id: int = 0) -> DataFrame:
    """Term-count cosine of every paper to one query, with its parts."""
    return sim.cosine_scores(_scored(spark, tables_dir, query_id))


def run_jaccard_search(spark: SparkSession, papers: DataFrame, queries: DataFrame,
                       stops: DataFrame, out_dir: str) -> DataFrame:
    """Whole Jaccard job: ``id, distance`` of the closest paper to one query,
    written as one result line. No row when no paper has a bag."""
    index = sim.write_index(sim.build_index(sim.paper_tokens(papers, stops)), f"{out_dir}/index")
    qf = sim.query_frequencies(queries, stops)
    best = sim.best_jaccard_per_query(index, qf, sim.query_stats(queries, qf))
    best.select("id", "distance").write.parquet(f"{out_dir}/best")
    result = spark.read.parquet(f"{out_dir}/best")
    line = F.concat(json_string(F.lit("closest paper by Jaccard distance")),
                    F.lit("\t"), F.to_json(F.array(F.col("distance").cast("string"), "id")))
    write_result_lines(result.select(line.alias("line")), "line", ["line"], f"{out_dir}/lines")
    return result


def run_cosine_search(spark: SparkSession, papers: DataFrame, queries: DataFrame,
                      stops: DataFrame, out_dir: str) -> DataFrame:
    """Whole cosine job: ``id, cosine`` of the best paper for one query, written
    as one result line. No row when the query has no terms or no paper a bag."""
    index = sim.write_index(sim.build_index(sim.paper_tokens(papers, stops)), f"{out_dir}/index")
    qf = sim.query_frequencies(queries, stops)
    best = sim.top_cosine_per_query(index, qf, sim.query_stats(queries, qf), 1)
    best.select("id", "cosine").write.parquet(f"{out_dir}/best")
    result = spark.read.parquet(f"{out_dir}/best")
    line = F.concat(json_string(F.lit("closest paper by cosine")),
                    F.lit("\t"), F.to_json(F.array(F.col("cosine").cast("string"), "id")))
    write_result_lines(result.select(line.alias("line")), "line", ["line"], f"{out_dir}/lines")
    return result


def jaccard_search_from_files(spark: SparkSession, corpus: str | Sequence[str], query_file: str,
                              out_dir: str, stops: DataFrame | None = None) -> DataFrame:
    """Entry point: JSON array corpus files and one query text file; English stop
    words by default."""
    return run_jaccard_search(spark, read_papers_json(spark, corpus), read_query_files(spark, query_file),
                              standard_stop_words(spark) if stops is None else stops, out_dir)


def cosine_search_from_files(spark: SparkSession, corpus: str | Sequence[str], query_file: str,
                             out_dir: str, stops: DataFrame | None = None) -> DataFrame:
    """Entry point: JSON array corpus files and one query text file; English stop
    words by default."""
    return run_cosine_search(spark, read_papers_json(spark, corpus), read_query_files(spark, query_file),
                              standard_stop_words(spark) if stops is None else stops, out_dir)


def jaccard_search(spark: SparkSession, tables_dir: str, query_id: int = 0,
                   out_dir: str | None = None) -> DataFrame:
    """The paper closest to one stored query by bag-length Jaccard distance."""
    return run_jaccard_search(spark, _papers(spark, tables_dir),
                              _queries(spark, tables_dir, query_id), _stops(spark, tables_dir),
                              out_dir or work_area(spark, "jaccard-search"))


def cosine_search(spark: SparkSession, tables_dir: str, query_id: int = 0,
                  out_dir: str | None = None) -> DataFrame:
    """The paper with the highest term-count cosine to one stored query."""
    return run_cosine_search(spark, _papers(spark, tables_dir),
                             _queries(spark, tables_dir, query_id), _stops(spark, tables_dir),
                             out_dir or work_area(spark, "cosine-search"))


def multi_query_cosine_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored query with terms, the paper with the highest cosine."""
    qf, qstats = _query_side(spark, tables_dir)
    best = sim.top_cosine_per_query(_index(spark, tables_dir), qf, qstats, 1)
    return best.select("query_id", "id", "cosine")


def multi_query_jaccard_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored query, the paper of lowest bag-length Jaccard distance."""
    qf, qstats = _query_side(spark, tables_dir)
    return sim.best_jaccard_per_query(_index(spark, tables_dir), qf, qstats)


def top_papers_per_query_cosine(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every stored query with terms, the ten papers of highest cosine."""
    qf, qstats = _query_side(spark, tables_dir)
    return sim.top_cosine_per_query(_index(spark, tables_dir), qf, qstats, k)


# Reference SQL (DuckDB dialect) over ``papers``, ``search_queries`` and
# ``stop_words``. RE2's \s is ASCII-only, so the Unicode spaces are listed.
_WORD = r"'[^\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'"
_SEARCH_SQL = r"""
WITH stops AS (SELECT word FROM stop_words WHERE lang = 'english'),
raw AS (SELECT id, unnest(regexp_extract_all(summary, """ + _WORD + r""")) AS tok
        FROM papers WHERE summary IS NOT NULL),
tf AS (SELECT id, lower(tok) AS term, count(*) AS tf FROM raw
       WHERE tok NOT IN (SELECT word FROM stops) GROUP BY id, lower(tok)),
bags AS (SELECT id, sum(tf) AS bag_size, count(*) AS terms, sum(tf * tf) AS sq
         FROM tf GROUP BY id),
qraw AS (SELECT query_id, lower(unnest(regexp_extract_all(text, """ + _WORD + r"""))) AS term
         FROM search_queries),
qf AS (SELECT query_id, term, count(*) AS qf FROM qraw
       WHERE term NOT IN (SELECT word FROM stops) GROUP BY query_id, term),
qs AS (SELECT q.query_id, coalesce(sum(qf), 0) AS qsize, count(qf.term) AS qterms,
              coalesce(sum(qf * qf), 0) AS qsq
       FROM search_queries q LEFT JOIN qf USING (query_id) GROUP BY q.query_id),
pairs AS (SELECT qs.query_id, b.id, b.bag_size, b.terms, b.sq, qs.qsize, qs.qterms, qs.qsq,
                 coalesce(o.shared, 0) AS shared, coalesce(o.dot, 0) AS dot
          FROM qs CROSS JOIN bags b
          LEFT JOIN (SELECT query_id, id, count(*) AS shared, sum(tf * qf) AS dot
                     FROM tf JOIN qf USING (term) GROUP BY query_id, id) o
            ON o.query_id = qs.query_id AND o.id = b.id),
scores AS (SELECT *, 1 - shared / (bag_size + qsize - shared) AS distance,
                  1 - shared / (terms + qterms - shared) AS set_distance,
                  CASE WHEN qsq > 0 THEN dot / (sqrt(sq) * sqrt(qsq)) END AS cosine
           FROM pairs)
"""

PAPER_TERM_FREQUENCIES_SQL = _SEARCH_SQL + "SELECT id, term, tf FROM tf"

PAPER_JACCARD_DISTANCES_SQL = _SEARCH_SQL + r"""
SELECT id, distance, set_distance FROM scores WHERE query_id = 0
"""

PAPER_COSINE_SCORES_SQL = _SEARCH_SQL + r"""
SELECT id, CAST(dot AS BIGINT) AS dot, sqrt(sq) AS norm, sqrt(qsq) AS query_norm, cosine
FROM scores WHERE query_id = 0
"""

MULTI_QUERY_JACCARD_SEARCH_SQL = _SEARCH_SQL + r"""
SELECT query_id, arg_min(id, (distance, id)) AS id, min(distance) AS distance
FROM scores GROUP BY query_id
"""

TOP_PAPERS_PER_QUERY_COSINE_SQL = _SEARCH_SQL + r"""
SELECT query_id, rank, id, cosine FROM (
    SELECT query_id, id, cosine,
           CAST(row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, id DESC)
                AS INTEGER) AS rank
    FROM scores WHERE cosine IS NOT NULL)
WHERE rank <= 10
"""

MULTI_QUERY_COSINE_SEARCH_SQL = _SEARCH_SQL + r"""
SELECT query_id, id, cosine FROM (
    SELECT query_id, id, cosine,
           row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, id DESC) AS rank
    FROM scores WHERE cosine IS NOT NULL)
WHERE rank = 1
"""


def paper_token_bags_upsert(spark: SparkSession, tables_dir: str,
                            table_path: str | None = None) -> DataFrame:
    """Token bags kept by merging paper files one at a time into a table keyed
    by id; returns the table after the last merge."""
    table = upsert_paper_token_bags(spark, _papers(spark, tables_dir), _stops(spark, tables_dir),
                                    table_path or work_area(spark, "token-bag-table"))
    return table.read().select("id", "tokens", "size")


def all_pairs_paper_jaccard(spark: SparkSession, tables_dir: str,
                            threshold: float = 0.8) -> DataFrame:
    """All pairs of paper ids whose distinct summary terms have set Jaccard >= 0.8."""
    return similar_pairs(_tf(spark, tables_dir), threshold)


def near_duplicate_papers_approx(spark: SparkSession, tables_dir: str,
                                 threshold: float = 0.8) -> DataFrame:
    """Near-duplicate paper pairs found by MinHash banding, Jaccard verified."""
    return near_duplicate_pairs(_tf(spark, tables_dir), threshold)


def approx_top_papers_per_query_cosine(spark: SparkSession, tables_dir: str, k: int = 10
                                       ) -> DataFrame:
    """Ten best papers by cosine for every stored query, reported with exact
    cosines. The inverted-index search is exact and already avoids pairing
    every paper with every query; truncating posting lists to cut its cost
    lost too many true top-ten papers to common terms, so none is applied."""
    qf, qstats = _query_side(spark, tables_dir)
    top = sim.top_cosine_per_query(_index(spark, tables_dir), qf, qstats, k)
    return top.select("query_id", "id", "cosine")


def paper_cosine_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.9) -> DataFrame:
    """All pairs of paper ids whose term-count cosine is at least ``threshold``."""
    return cosine_pairs(_tf(spark, tables_dir), threshold)


def paper_cosine_pairs_from_files(spark: SparkSession, paths: str | Sequence[str], threshold: float = 0.9,
                                  stops: DataFrame | None = None) -> DataFrame:
    """Entry point: paper files (JSON arrays) in, pairs of similar papers out.

    Without ``stops``, Spark's English stop words are left out."""
    if stops is None:
        stops = standard_stop_words(spark, ENGLISH)
    return cosine_pairs(sim.term_frequencies(sim.paper_tokens(read_papers_json(spark, paths), stops)), threshold)


def run_paper_topics(papers: DataFrame, stops: DataFrame, out_dir: str, k: int = 20) -> DataFrame:
    """Each paper's topic and its cosine with the topic's centre.

    Writes the ten strongest terms of each topic to ``out_dir/terms``."""
    members, centres = find_topics(sim.term_frequencies(sim.paper_tokens(papers, stops)), f"{out_dir}/rounds", k)
    strongest_terms(centres).write.parquet(f"{out_dir}/terms")
    return members


def paper_topics(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All papers in twenty topics."""
    return run_paper_topics(_papers(spark, tables_dir), _stops(spark, tables_dir),
                            out_dir or work_area(spark, "paper-topics"))


def paper_topics_from_files(spark: SparkSession, paths: str | Sequence[str], out_dir: str, k: int = 20,
                            stops: DataFrame | None = None) -> DataFrame:
    """Entry point: paper files (JSON arrays) in, ``k`` topics out; English stop words by default."""
    return run_paper_topics(read_papers_json(spark, paths),
                            standard_stop_words(spark) if stops is None else stops, out_dir, k)

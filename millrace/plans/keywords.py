"""Keyword ranking queries over the title catalogue (table ``title_lines``).

The whole jobs rank the 50 most frequent keywords of movie and short titles,
and the 15 most frequent of movie titles alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import json_string
from millrace.operators import keywords as kw
from millrace.session import work_area
from millrace.sources.results import write_result_lines
from millrace.sources.tables import read_table, standard_stop_words, stop_words
from millrace.sources.titles import parse_title_lines, read_title_files

ALL_LANGUAGES = None


def read_title_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title id, type and primary title of every delivered line with three fields."""
    return parse_title_lines(read_table(spark, tables_dir, "title_lines"))


def titles_of_types(spark: SparkSession, tables_dir: str,
                    types: Sequence[str] = kw.MOVIE_AND_SHORT) -> DataFrame:
    """Titles of the given types (default movie and short)."""
    return kw.titles_of_types(read_title_lines(spark, tables_dir), types)


def _tokens(spark, tables_dir, types=kw.MOVIE_AND_SHORT, keep=("title_id",)):
    titles = read_title_lines(spark, tables_dir)
    if types is not None:
        titles = kw.titles_of_types(titles, types)
    return kw.keyword_tokens(titles, stop_words(spark, tables_dir, ALL_LANGUAGES), keep)


def title_keyword_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per keyword occurrence in movie and short titles."""
    return _tokens(spark, tables_dir)


def keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every keyword over movie and short titles."""
    return kw.keyword_counts(_tokens(spark, tables_dir, keep=()))


def keyword_counts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every keyword per exact title type, over all types."""
    tokens = _tokens(spark, tables_dir, types=None, keep=("title_type",))
    return kw.keyword_counts(tokens, by=("title_type",))


def top_keywords_per_type(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent keywords within each title type."""
    return kw.top_keywords_per_group(keyword_counts_by_type(spark, tables_dir), "title_type", k)


def run_top_keywords(spark: SparkSession, lines: DataFrame, stops: DataFrame, out_dir: str,
                     types: Sequence[str] = kw.MOVIE_AND_SHORT, k: int = 50) -> DataFrame:
    """Whole keyword job over raw catalogue lines (``src_file, line``).

    Writes the ranking as a table (``out_dir/ranking``) and as result lines
    (``out_dir/lines``), and returns the ranking: ``rank, keyword, count``.
    """
    titles = kw.titles_of_types(parse_title_lines(lines), types)
    counts = kw.keyword_counts(kw.keyword_tokens(titles, stops, keep=()))
    kw.top_keywords(counts, k).write.parquet(f"{out_dir}/ranking")
    ranked = spark.read.parquet(f"{out_dir}/ranking")
    write_result_lines(kw.result_lines(ranked), "line", ["rank"], f"{out_dir}/lines")
    return ranked


def top_keywords_from_files(spark: SparkSession, paths: str | Sequence[str], out_dir: str,
                            k: int = 50, types: Sequence[str] = kw.MOVIE_AND_SHORT,
                            stops: DataFrame | None = None) -> DataFrame:
    """Entry point: catalogue TSV files in, top-k keywords out (table and lines).

    Without ``stops``, Spark's English, French and Spanish stop words are left out."""
    if stops is None:
        stops = standard_stop_words(spark, ("english", "french", "spanish"))
    return run_top_keywords(spark, read_title_files(spark, paths), stops, out_dir, types, k)


def top_keywords_movies_shorts(spark: SparkSession, tables_dir: str, k: int = 50,
                               out_dir: str | None = None) -> DataFrame:
    """The 50 most frequent keywords of movie and short titles."""
    return run_top_keywords(spark, read_table(spark, tables_dir, "title_lines"),
                            stop_words(spark, tables_dir, ALL_LANGUAGES),
                            out_dir or work_area(spark, "top-keywords"), kw.MOVIE_AND_SHORT, k)


def top_keywords_movies(spark: SparkSession, tables_dir: str, k: int = 15,
                        out_dir: str | None = None) -> DataFrame:
    """The 15 most frequent keywords of movie titles: one list, not per genre."""
    return run_top_keywords(spark, read_table(spark, tables_dir, "title_lines"),
                            stop_words(spark, tables_dir, ALL_LANGUAGES),
                            out_dir or work_area(spark, "top-movie-keywords"), ("movie",), k)


def run_distinctive_keywords(spark: SparkSession, lines: DataFrame, stops: DataFrame, out_dir: str,
                             k: int = 10) -> DataFrame:
    """Whole genre job over raw catalogue lines: the ``k`` keywords that most set each
    genre's movie titles apart, as a table (``out_dir/ranking``) and as result lines
    keyed by genre (``out_dir/lines``)."""
    titles = parse_title_lines(lines, with_genres=True).where("title_type = 'movie'")
    kw.keyword_counts(kw.keyword_tokens(titles, stops, keep=("genres",)), by=("genres",)).write.parquet(
        f"{out_dir}/counts")
    kw.distinctive_keywords(spark.read.parquet(f"{out_dir}/counts"), k).write.parquet(f"{out_dir}/ranking")
    ranked = spark.read.parquet(f"{out_dir}/ranking")
    line = F.concat(json_string("genre"), F.lit("\t"), F.to_json(F.array("keyword", F.col("score").cast("string"))))
    write_result_lines(ranked, line, ["genre", "rank"], f"{out_dir}/lines")
    return ranked


def distinctive_keywords_from_files(spark: SparkSession, paths: str | Sequence[str], out_dir: str,
                                    k: int = 10, stops: DataFrame | None = None) -> DataFrame:
    """Entry point: catalogue TSV files in, each genre's distinctive keywords out.

    Without ``stops``, Spark's English, French and Spanish stop words are left out."""
    if stops is None:
        stops = standard_stop_words(spark, ("english", "french", "spanish"))
    return run_distinctive_keywords(spark, read_title_files(spark, paths), stops, out_dir, k)


def distinctive_keywords_per_genre(spark: SparkSession, tables_dir: str, k: int = 10,
                                   out_dir: str | None = None) -> DataFrame:
    """The ten keywords that most set each genre's movie titles apart from other movies."""
    return run_distinctive_keywords(spark, read_table(spark, tables_dir, "title_lines"),
                                    stop_words(spark, tables_dir, ALL_LANGUAGES),
                                    out_dir or work_area(spark, "distinctive-keywords"), k)


def keyword_result_lines(spark: SparkSession, tables_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """The movie-and-short ranking rendered as result lines: ``rank, line``."""
    ranked = top_keywords_movies_shorts(spark, tables_dir, out_dir=out_dir)
    return kw.result_lines(ranked)


def keyword_counts_by_start_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword occurrences of movie and short titles per start year (titles
    without a four-digit start year are left out): ``start_year, keyword, count``."""
    titles = parse_title_lines(read_table(spark, tables_dir, "title_lines"), with_start_year=True)
    dated = titles.where(F.col("title_type").isin(list(kw.MOVIE_AND_SHORT))
                         & F.col("start_year").isNotNull())
    tokens = kw.keyword_tokens(dated, stop_words(spark, tables_dir, ALL_LANGUAGES),
                               keep=("start_year",))
    return kw.keyword_counts(tokens, by=("start_year",))


def approx_distinct_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct keywords of movie and short titles."""
    return kw.approx_distinct_keywords(_tokens(spark, tables_dir, keep=()))


def approx_frequent_keywords(spark: SparkSession, tables_dir: str,
                             support: float = 0.001) -> DataFrame:
    """Keywords holding at least 0.1% of all movie and short keyword occurrences."""
    return kw.frequent_keywords(_tokens(spark, tables_dir, keep=()), support)


# Reference SQL (DuckDB dialect) over the tables ``title_lines`` and
# ``stop_words``; lists are 1-based and RE2's \s is ASCII-only, so the
# white-space class lists the Unicode spaces explicitly.
_TITLE_TOKENS_SQL = r"""
WITH parsed AS (
    SELECT regexp_extract_all(line, '[^\t]+') AS f FROM title_lines
), titles AS (
    SELECT f[1] AS title_id, f[2] AS title_type, f[3] AS primary_title
    FROM parsed WHERE len(f) >= 3
), tokens AS (
    SELECT title_type, unnest(regexp_extract_all(primary_title,
        '[^\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'
    )) AS token
    FROM titles
), keywords AS (
    SELECT title_type, lower(token) AS keyword FROM tokens
    WHERE regexp_full_match(token, '[a-zA-Z0-9]+')
      AND lower(token) NOT IN (SELECT word FROM stop_words)
)
"""

KEYWORD_COUNTS_SQL = _TITLE_TOKENS_SQL + r"""
SELECT keyword, count(*) AS count FROM keywords
WHERE title_type IN ('movie', 'short')
GROUP BY keyword
"""

KEYWORD_COUNTS_BY_TYPE_SQL = _TITLE_TOKENS_SQL + r"""
SELECT title_type, keyword, count(*) AS count FROM keywords
GROUP BY title_type, keyword
"""

TOP_KEYWORDS_MOVIES_SHORTS_SQL = _TITLE_TOKENS_SQL + r"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, keyword) AS INTEGER) AS rank,
       keyword, count(*) AS count
FROM keywords WHERE title_type IN ('movie', 'short')
GROUP BY keyword ORDER BY rank LIMIT 50
"""

TOP_KEYWORDS_MOVIES_SQL = _TITLE_TOKENS_SQL + r"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, keyword) AS INTEGER) AS rank,
       keyword, count(*) AS count
FROM keywords WHERE title_type = 'movie'
GROUP BY keyword ORDER BY rank LIMIT 15
"""

TOP_KEYWORDS_PER_TYPE_SQL = _TITLE_TOKENS_SQL + r"""
SELECT title_type, rank, keyword, count FROM (
    SELECT title_type, keyword, count(*) AS count,
           CAST(row_number() OVER (PARTITION BY title_type
                                   ORDER BY count(*) DESC, keyword) AS INTEGER) AS rank
    FROM keywords GROUP BY title_type, keyword)
WHERE rank <= 10
"""

KEYWORD_COUNTS_BY_START_YEAR_SQL = r"""
WITH parsed AS (
    SELECT regexp_extract_all(line, '[^\t]+') AS f, string_split(line, chr(9))[6] AS y FROM title_lines
), titles AS (
    SELECT f[2] AS title_type, f[3] AS primary_title,
           CASE WHEN regexp_full_match(y, '[0-9]{4}') THEN CAST(y AS INTEGER) END AS start_year
    FROM parsed WHERE len(f) >= 3
), tokens AS (
    SELECT start_year, unnest(regexp_extract_all(primary_title,
        '[^\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'
    )) AS token
    FROM titles WHERE title_type IN ('movie', 'short') AND start_year IS NOT NULL
)
SELECT start_year, lower(token) AS keyword, count(*) AS count FROM tokens
WHERE regexp_full_match(token, '[a-zA-Z0-9]+')
  AND lower(token) NOT IN (SELECT word FROM stop_words)
GROUP BY start_year, lower(token)
"""

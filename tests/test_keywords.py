"""Keyword rankings: parsing, filters, counts and top-k with ties."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from millrace.operators import keywords as kw
from millrace.plans import keywords as plans
from millrace.sources.titles import parse_title_lines
from tests.conftest import lines_frame, words_frame

# Made-up catalogue lines for the test, with a header, an empty type field,
# a short line, an upper-cased type and Unicode separators.
TITLES = [
    "id\ttype\ttitle",
    "t1\tmovie\tThe Dark Night",
    "t2\tshort\tNight of la Luna",
    "t3\ttvSeries\tNight Night",
    "t4\tmovie\tDark dark 2",
    "t5\tmovie\tNight: Amélie Spider-Man",
    "t6\t\tmovie\tLuna",
    "t7\tmovie",
    "t8\tMOVIE\tDark",
    "t9\tmovie\t  Dark　dark\x1cluna  ",
]
STOPS = ["the", "of", "la"]


def _ranking(spark, types, k):
    titles = parse_title_lines(lines_frame(spark, TITLES))
    counts = kw.keyword_counts(kw.keyword_tokens(kw.titles_of_types(titles, types),
                                                words_frame(spark, STOPS), keep=()))
    return [(r.rank, r.keyword, r["count"]) for r in kw.top_keywords(counts, k).collect()]


def test_parse_collapses_empty_fields_and_drops_short_lines(spark):
    rows = parse_title_lines(lines_frame(spark, TITLES)).collect()
    by_id = {r.title_id: r for r in rows}
    assert "t7" not in by_id
    assert by_id["t6"].title_type == "movie" and by_id["t6"].primary_title == "Luna"
    assert by_id["id"].title_type == "type"


def test_top_keywords_movies_and_shorts(spark):
    # t9 adds dark x2 and luna through an ideographic space and U+001C.
    assert _ranking(spark, ("movie", "short"), 50) == [
        (1, "dark", 5), (2, "luna", 3), (3, "night", 2), (4, "2", 1)]


def test_top_keywords_movies_only_with_limit(spark):
    assert _ranking(spark, ("movie",), 3) == [(1, "dark", 5), (2, "luna", 2), (3, "2", 1)]


def test_empty_input_gives_no_rows(spark):
    empty = lines_frame(spark, []).where(F.lit(False))
    counts = kw.keyword_counts(kw.keyword_tokens(
        kw.titles_of_types(parse_title_lines(empty)), words_frame(spark, STOPS), keep=()))
    assert kw.top_keywords(counts, 50).collect() == []


def test_token_positions_count_dropped_tokens(spark):
    titles = parse_title_lines(lines_frame(spark, ["t1\tmovie\tThe Dark: Night"]))
    toks = kw.keyword_tokens(titles, words_frame(spark, STOPS)).collect()
    assert [(r.position, r.keyword) for r in toks] == [(2, "night")]


def test_result_lines_decode_back(spark):
    import json
    ranked = spark.createDataFrame([(1, 'a"b\\c', 7)], "rank int, keyword string, count long")
    line = kw.result_lines(ranked).collect()[0].line
    key, value = line.split("\t")
    assert json.loads(key) == 'a"b\\c' and json.loads(value) == 7


def _brute_counts(root, types):
    con = duckdb.connect()
    lines = [r[0] for r in con.execute(
        f"select line from '{root}/title_lines.parquet'").fetchall()]
    stops = {r[0] for r in con.execute(f"select word from '{root}/stop_words.parquet'").fetchall()}
    counts = Counter()
    for line in lines:
        f = re.findall(r"[^\t]+", line)
        if len(f) < 3 or (types is not None and f[1] not in types):
            continue
        for tok in f[2].split():
            if re.fullmatch(r"[a-zA-Z0-9]+", tok) and tok.lower() not in stops:
                counts[(f[1], tok.lower()) if types is None else tok.lower()] += 1
    return counts


def test_keyword_counts_match_brute_force_on_odd_rows(spark, odd):
    got = {r.keyword: r["count"] for r in plans.keyword_counts(spark, odd).collect()}
    assert got == dict(_brute_counts(odd, {"movie", "short"}))


def test_counts_by_type_match_brute_force(spark, odd):
    got = {(r.title_type, r.keyword): r["count"]
           for r in plans.keyword_counts_by_type(spark, odd).collect()}
    assert got == dict(_brute_counts(odd, None))


def test_keyword_counts_match_sql(spark, sf001):
    con = duckdb.connect()
    for t in ("title_lines", "stop_words"):
        con.execute(f"create view {t} as select * from '{sf001}/{t}.parquet'")
    want = dict(con.execute(plans.KEYWORD_COUNTS_SQL).fetchall())
    got = {r.keyword: r["count"] for r in plans.keyword_counts(spark, sf001).collect()}
    assert got == want


def test_top_keywords_job_writes_lines(spark, sf001, scratch):
    ranked = plans.top_keywords_movies_shorts(spark, sf001, out_dir=scratch)
    rows = ranked.orderBy("rank").collect()
    text = [r.value for r in spark.read.text(f"{scratch}/lines").collect()]
    assert len(rows) == 50 and len(text) == 50
    assert text[0] == f'"{rows[0].keyword}"\t{rows[0]["count"]}'
    counts = [r["count"] for r in rows]
    assert counts == sorted(counts, reverse=True)


def test_frequent_keywords_are_exact_above_support(spark, odd):
    counts = _brute_counts(odd, {"movie", "short"})
    total = sum(counts.values())
    got = {r.keyword: r.estimate for r in plans.approx_frequent_keywords(spark, odd).collect()}
    for word, n in counts.items():
        if n >= 0.001 * total:
            assert got[word] == n
        if n < 0.0005 * total:
            assert word not in got


def test_approx_distinct_keywords_within_bound(spark, odd):
    exact = len(_brute_counts(odd, {"movie", "short"}))
    est = plans.approx_distinct_keywords(spark, odd).collect()[0].estimate
    assert abs(est - exact) <= 0.05 * exact


def test_no_python_udf_in_counting_plan(spark, sf001):
    plan = plans.keyword_counts(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters" in plan or "FileScan" in plan


def test_start_year_is_the_sixth_field_when_it_is_a_year(spark):
    # Made-up catalogue lines: a complete line, one whose empty type field
    # is dropped but counts for the year's place, and one with no year.
    lines = ["t1\tmovie\tDark Night\tDark Night\t0\t1999\t\\N\t90\tDrama",
             "t2\t\tNight\tNight\t0\t2001\t\\N\t80\tDrama",
             "t3\tshort\tDark\tDark\t0\t\\N\t\\N\t5\tShort"]
    titles = parse_title_lines(lines_frame(spark, lines), with_start_year=True)
    got = {r.title_id: (r.title_type, r.start_year) for r in titles.collect()}
    assert got == {"t1": ("movie", 1999), "t2": ("Night", 2001), "t3": ("short", None)}

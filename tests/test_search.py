"""Paper search: bags, Jaccard and cosine forms, tie rules, multi-query search."""

from __future__ import annotations

import math

import pytest

from millrace.operators import similarity as sim
from tests.conftest import words_frame

STOPS = ["the", "a", "of"]
# Made-up paper summaries for the test: copies, a stop-word-only summary, a null.
PAPERS = [("p1", "The graph model"), ("p2", "graph graph model"), ("p3", "graph graph model"),
          ("p4", "a tree."), ("p5", "the of"), ("p6", "The graph model"), ("p7", None)]


@pytest.fixture()
def parts(spark):
    papers = spark.createDataFrame(PAPERS, "id string, summary string")
    queries = spark.createDataFrame([(0, "The graph graph model"), (1, ""), (2, "THE of"),
                                     (3, "unrelated words")], "query_id long, text string")
    stops = words_frame(spark, STOPS)
    index = sim.build_index(sim.paper_tokens(papers, stops))
    qf = sim.query_frequencies(queries, stops)
    return index, qf, sim.query_stats(queries, qf), queries, stops


def test_bags_test_stop_words_before_lower_casing(spark, parts):
    index, *_ = parts
    got = {(r.id, r.term): r.tf for r in index.tf.collect()}
    assert got[("p1", "the")] == 1 and ("p5", "the") not in got and ("p7", "graph") not in got


def test_query_terms_keep_order_and_repeats(spark, parts):
    *_, queries, stops = parts
    got = {r.query_id: r.terms for r in sim.query_term_lists(queries, stops).collect()}
    assert got == {0: ["graph", "graph", "model"], 1: [], 2: [], 3: ["unrelated", "words"]}


def test_scores_against_one_query(spark, parts):
    tf, qf, qstats, *_ = parts
    scored = sim.scored_against_query(tf, qf.where("query_id = 0"), qstats.where("query_id = 0"))
    jd = {r.id: (r.distance, r.set_distance) for r in sim.jaccard_distances(scored).collect()}
    cs = {r.id: r.cosine for r in sim.cosine_scores(scored).collect()}
    assert set(jd) == {"p1", "p2", "p3", "p4", "p6"}
    assert jd["p1"] == pytest.approx((0.5, 1 / 3)) and jd["p2"] == pytest.approx((0.5, 0.0))
    assert jd["p4"] == (1.0, 1.0)
    assert cs["p1"] == pytest.approx(3 / math.sqrt(15)) and cs["p2"] == pytest.approx(1.0)
    assert cs["p4"] == 0.0


def test_empty_query_has_null_cosine_and_distance_one(spark, parts):
    tf, qf, qstats, *_ = parts
    scored = sim.scored_against_query(tf, qf.where("query_id = 1"), qstats.where("query_id = 1"))
    assert {r.cosine for r in sim.cosine_scores(scored).collect()} == {None}
    assert {(r.distance, r.set_distance) for r in sim.jaccard_distances(scored).collect()} == {
        (1.0, 1.0)}


def test_tie_rules_of_both_searches(spark, parts):
    tf, qf, qstats, *_ = parts
    jac = {r.query_id: (r.id, r.distance) for r in
           sim.best_jaccard_per_query(tf, qf, qstats).collect()}
    cos = {r.query_id: (r.id, r.cosine) for r in
           sim.top_cosine_per_query(tf, qf, qstats, 1).collect()}
    assert jac == {0: ("p1", 0.5), 1: ("p1", 1.0), 2: ("p1", 1.0), 3: ("p1", 1.0)}
    assert cos[0][0] == "p3" and cos[3] == ("p6", 0.0) and set(cos) == {0, 3}


def test_top_k_fills_with_zero_scores_by_largest_id(spark, parts):
    tf, qf, qstats, *_ = parts
    top = sim.top_cosine_per_query(tf, qf, qstats, 10).where("query_id = 0").orderBy("rank")
    assert [r.id for r in top.collect()] == ["p3", "p2", "p6", "p1", "p4"]


def _brute(root):
    import re
    from collections import Counter

    import duckdb
    con = duckdb.connect()
    papers = con.execute(f"select id, summary from '{root}/papers.parquet'").fetchall()
    queries = con.execute(f"select query_id, text from '{root}/search_queries.parquet'").fetchall()
    stops = {w for (w,) in con.execute(
        f"select word from '{root}/stop_words.parquet' where lang = 'english'").fetchall()}
    bags = {}
    for pid, s in papers:
        if s is not None:
            for t in re.findall(r"[^\s\x1c-\x1f]+", s):
                if t not in stops:
                    bags.setdefault(pid, Counter())[t.lower()] += 1
    best = {}
    for qid, text in queries:
        q = Counter(t for t in (x.lower() for x in re.findall(r"[^\s\x1c-\x1f]+", text))
                    if t not in stops)
        qn = math.sqrt(sum(v * v for v in q.values()))
        if qn == 0:
            continue
        scores = sorted(((sum(b[t] * q[t] for t in q) /
                          (math.sqrt(sum(v * v for v in b.values())) * qn), pid)
                         for pid, b in bags.items()), key=lambda x: (-x[0], x[1]), reverse=False)
        top = sorted(scores, key=lambda x: x[0], reverse=True)
        best[qid] = max(s for s, _ in top)
    return best


def test_multi_query_cosine_matches_brute_force_on_odd_rows(spark, odd):
    from millrace.plans import search
    want = _brute(odd)
    got = {r.query_id: r.cosine for r in search.multi_query_cosine_search(spark, odd).collect()}
    assert set(got) == set(want)
    assert all(got[q] == pytest.approx(want[q]) for q in want)


def test_scoring_plan_has_no_python_and_no_cartesian_product(spark, sf001):
    from millrace.plans import search
    plan = search.top_papers_per_query_cosine(spark, sf001)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Python" not in plan and "CartesianProduct" not in plan


def test_pair_vocabulary_matches_brute_force_on_odd_rows(spark, odd):
    import re
    from collections import Counter

    import duckdb

    from millrace.plans import search
    con = duckdb.connect()
    papers = con.execute(f"select id, summary from '{odd}/papers.parquet'").fetchall()
    text = con.execute(
        f"select text from '{odd}/search_queries.parquet' where query_id = 0").fetchone()[0]
    stops = {w for (w,) in con.execute(
        f"select word from '{odd}/stop_words.parquet' where lang = 'english'").fetchall()}
    bags = {}
    for pid, s in papers:
        if s is not None:
            for t in re.findall(r"[^\s\x1c-\x1f]+", s):
                if t not in stops:
                    bags.setdefault(pid, Counter())[t.lower()] += 1
    q = Counter(t for t in (x.lower() for x in re.findall(r"[^\s\x1c-\x1f]+", text))
                if t not in stops)
    want = {(pid, t): b[t] + q[t] for pid, b in bags.items() for t in set(b) | set(q)}
    got = {(r.id, r.term): r["count"] for r in search.pair_vocabulary(spark, odd).collect()}
    assert got == want

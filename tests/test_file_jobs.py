"""Whole jobs from delivered files: each entry point reads its files, writes
its result lines and returns its result."""

from __future__ import annotations

import json
import os
from decimal import Decimal

import pytest

from millrace.plans import keywords, matrices, retail, search
from tests.conftest import words_frame


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def _lines(spark, folder):
    return [r.value for r in spark.read.text(f"{folder}/lines").collect()]


def test_keyword_job_from_tsv_files(spark, scratch):
    # Made-up catalogue files for the test.
    a = _write(scratch, "a.tsv", "id\ttype\ttitle\nt1\tmovie\tDark Night\nt2\tshort\tDark\n")
    b = _write(scratch, "b.tsv", "id\ttype\ttitle\nt3\tmovie\tthe Night of Dark\n")
    out = os.path.join(scratch, "out")
    ranked = keywords.top_keywords_from_files(spark, [a, b], out, k=2,
                                              stops=words_frame(spark, ["the", "of"]))
    assert [(r.rank, r.keyword, r["count"]) for r in ranked.orderBy("rank").collect()] == [
        (1, "dark", 3), (2, "night", 2)]
    assert _lines(spark, out) == ['"dark"\t3', '"night"\t2']


def test_retail_jobs_from_csv_files(spark, scratch):
    # Made-up retail files for the test; the second repeats the first.
    text = ('invoice,code,desc,qty,date,price,cust,country\n'
            '1,P1,"MUG, ""RED""",2,01/02/2020 10:00:00,1.25,C1,UK\n'
            '2,P2,LAMP,1,01/03/2021 10:00:00,5,C2,UK\n')
    paths = [_write(scratch, "a.csv", text), _write(scratch, "b.csv", text)]
    top = retail.top_customers_from_files(spark, paths, os.path.join(scratch, "top"))
    got = {(r.year, r.rank): (r.customer_id, r.amount) for r in top.collect()}
    assert got == {("2020", 1): ("C1", Decimal("5")), ("2021", 1): ("C2", Decimal("10"))}
    assert '"2020"\t"Customer Id = C1 and Amount = 5.00"' in _lines(spark, os.path.join(scratch, "top"))
    best = retail.best_products_from_files(spark, paths, os.path.join(scratch, "best"))
    got = {r.metric: (r.stock_code, r.name, r.value) for r in best.collect()}
    assert got == {"revenue": ("P2", "LAMP", Decimal("10")),
                   "amount": ("P1", 'MUG "RED"', Decimal("4"))}


def test_search_jobs_from_json_and_query_files(spark, scratch):
    # Made-up paper records and query for the test.
    corpus = [{"id": "a", "title": "A", "summary": "graph model graph"},
              {"id": "b", "title": "B", "summary": "The tree model"},
              {"id": "c", "title": "C", "summary": "graph model graph"}]
    path = _write(scratch, "papers.json", json.dumps(corpus, indent=2))
    query = _write(scratch, "q.txt", "The GRAPH model\\nquery")
    stops = words_frame(spark, ["the", "a", "of"])
    jac = search.jaccard_search_from_files(spark, path, query, os.path.join(scratch, "j"), stops)
    cos = search.cosine_search_from_files(spark, path, query, os.path.join(scratch, "c"), stops)
    assert [r.id for r in jac.collect()] == ["a"]
    assert [r.id for r in cos.collect()] == ["c"]
    assert len(_lines(spark, os.path.join(scratch, "j"))) == 1


def test_matrix_job_from_text_files(spark, scratch):
    left = _write(scratch, "m.txt", "2 0\n-1 3\n0 0\n")
    right = _write(scratch, "n.txt", "5 1 4\n2 -2 0.5\n")
    cells = matrices.multiply_text_files(spark, left, right, os.path.join(scratch, "p"))
    got = {(r.i, r.j): r.v for r in cells.collect()}
    want = [[10, 2, 8], [1, -7, -2.5], [0, 0, 0]]
    assert got == {(i, j): v for i, row in enumerate(want) for j, v in enumerate(row)}
    with pytest.raises(Exception, match="shapes"):
        matrices.multiply_text_files(spark, right, right, os.path.join(scratch, "q"))


def test_jobs_bring_their_own_stop_words(spark, scratch):
    # Made-up titles and papers for the test.
    titles = _write(scratch, "t.tsv", "t1\tmovie\tThe Harbour and the Lighthouse\n")
    ranked = keywords.top_keywords_from_files(spark, titles, os.path.join(scratch, "k"))
    assert {r.keyword for r in ranked.collect()} == {"harbour", "lighthouse"}
    papers = _write(scratch, "p.json", json.dumps([
        {"id": "a", "title": "A", "summary": "the of and the"},
        {"id": "b", "title": "B", "summary": "harbour the"}]))
    query = _write(scratch, "q.txt", "the harbour")
    best = search.cosine_search_from_files(spark, papers, query, os.path.join(scratch, "s"))
    assert [(r.id, round(r.cosine, 9)) for r in best.collect()] == [("b", 1.0)]

"""Cosine pairs and alerts on papers, each against comparing all bags in Python."""

import json
import math
import os
from collections import Counter
from itertools import combinations

import pytest
from millrace.plans import search
from millrace.streaming import streams
from tests.conftest import words_frame


def cosine(one, two):
    dot = sum(n * two[term] for term, n in one.items())
    return dot / math.sqrt(sum(n * n for n in one.values()) * sum(n * n for n in two.values()))


@pytest.mark.parametrize("threshold", [0.9, 0.5])
def test_pairs_equal_brute_force(spark, odd, threshold):
    bags = {}
    for row in search.paper_term_frequencies(spark, odd).collect():
        bags.setdefault(row.id, Counter())[row.term] = row.tf
    wanted = {pair: score for pair in combinations(sorted(bags), 2)
              if (score := cosine(bags[pair[0]], bags[pair[1]])) >= threshold}
    found = search.paper_cosine_pairs(spark, odd, threshold).collect()
    assert len(found) == len(wanted) > 0
    assert {(row.id_a, row.id_b): pytest.approx(row.cosine) for row in found} == wanted


def test_each_files_alerts_appear_once_across_restarts(spark, scratch):
    landing, table = f"{scratch}/landing", f"{scratch}/table"
    os.mkdir(landing)
    queries = spark.createDataFrame([(1, "Deep the graph"), (2, ""), (3, "the")], "query_id long, text string")

    def land(name, *papers):
        with open(f"{landing}/{name}.json", "w") as file:
            json.dump([{"id": number, "summary": text} for number, text in papers], file)

    def run(checkpoint):
        streams.paper_alert_stream(spark, landing, queries, words_frame(spark, ["the"]), table,
                                   f"{scratch}/{checkpoint}").awaitTermination()
        rows = streams.alert_table(spark, table).read().collect()
        return sorted((os.path.basename(row.src_file), row.id or "", row.query_id, round(row.cosine, 6)) for row in rows)

    land("none", ("x", "nothing alike"), ("y", None))
    assert run("one") == []
    # Records of one id stay apart, and a repeated record gives repeated rows.
    land("a", ("p", "deep graph"), ("p", "other words"), ("q", "deep"), ("q", "deep"), (None, "graph deep deep"))
    first = [("a.json", "", 1, round(3 / math.sqrt(10), 6)), ("a.json", "p", 1, 1.0),
             ("a.json", "q", 1, round(1 / math.sqrt(2), 6)), ("a.json", "q", 1, round(1 / math.sqrt(2), 6))]
    assert run("one") == first
    land("b", ("r", "the deep graph"))
    assert run("one") == run("one") == run("new progress folder") == [*first, ("b.json", "r", 1, 1.0)]

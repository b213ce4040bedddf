"""Token bags and shared terms of the registered queries against plain Python."""

from collections import defaultdict

import pytest

from millrace.plans import search


@pytest.fixture(scope="module")
def plain(spark, odd):
    """English stop words, and each paper's sorted bag over the deliberately awkward tables."""
    stops = {row.word for row in spark.read.parquet(f"{odd}/stop_words.parquet").where("lang = 'english'").collect()}
    bags = defaultdict(list)
    for row in spark.read.parquet(f"{odd}/papers.parquet").select("id", "summary").collect():
        for word in (row.summary or "").split():
            if word not in stops:
                bags[row.id].append(word.lower())
    return stops, {name: sorted(bag) for name, bag in bags.items()}


@pytest.mark.parametrize("query", [search.paper_token_bags, search.paper_token_bags_upsert])
def test_bags_equal_plain_ones(spark, odd, plain, query):
    found = query(spark, odd).select("id", "tokens", "size").collect()
    assert {row.id: row.tokens for row in found} == plain[1] and len(found) == len(plain[1]) > 100
    assert all(row.size == len(row.tokens) for row in found)


def test_shared_terms_equal_plain_counts(spark, odd, plain):
    stops, bags = plain
    text = spark.read.parquet(f"{odd}/search_queries.parquet").where("query_id = 0").first().text
    query = [word for word in text.lower().split() if word not in stops]
    wanted = {(name, len({*bag} & {*query}), len({*bag} | {*query}), len(bag), len(query))
              for name, bag in bags.items()}
    found = search.shared_and_combined_terms(spark, odd).collect()
    assert {tuple(row) for row in found} == wanted and len(found) == len(wanted)
    assert any(row.shared for row in found)

"""Plan shape of the queries: no row-at-a-time Python, no cartesian or
nested-loop joins, and per-group top-k limited before its shuffle."""

from __future__ import annotations

import os

import pytest

from millrace.plans import keywords, matrices, retail, search

QUERIES = [
    keywords.title_keyword_tokens, keywords.keyword_counts, keywords.keyword_counts_by_type,
    keywords.top_keywords_per_type, keywords.keyword_counts_by_start_year,
    retail.read_invoice_lines, retail.malformed_invoice_lines, retail.customer_year_revenue,
    retail.top_customers_overall, retail.product_totals, retail.product_totals_by_code,
    retail.product_name_variants, retail.best_products_per_year, retail.best_products_per_country,
    search.read_query_text, search.paper_term_frequencies, search.pair_vocabulary,
    search.multi_query_cosine_search, search.multi_query_jaccard_search,
    search.top_papers_per_query_cosine, search.all_pairs_paper_jaccard,
    
    matrices.read_matrix_lines, matrices.matrix_partial_products, matrices.sparse_matrix_product,
    matrices.matrix_product_dense_rows,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_shape(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


@pytest.mark.parametrize("query", [keywords.top_keywords_per_type, search.top_papers_per_query_cosine])
def test_grouped_top_k_is_limited_before_the_shuffle(spark, data_root, query):
    plan = _plan(query(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan

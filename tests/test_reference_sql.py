"""Each query with reference SQL returns what that SQL returns in DuckDB."""

from __future__ import annotations

import math

import duckdb
import pytest

from millrace.plans import keywords, matrices, retail, search

TABLES = ("title_lines", "stop_words", "invoice_lines", "papers", "search_queries",
          "matrix_lines", "factor_lines")

CASES = [
    ("keyword_counts", keywords.KEYWORD_COUNTS_SQL, keywords.keyword_counts),
    ("keyword_counts_by_type", keywords.KEYWORD_COUNTS_BY_TYPE_SQL, keywords.keyword_counts_by_type),
    ("top_keywords_movies_shorts", keywords.TOP_KEYWORDS_MOVIES_SHORTS_SQL,
     keywords.top_keywords_movies_shorts),
    ("top_keywords_movies", keywords.TOP_KEYWORDS_MOVIES_SQL, keywords.top_keywords_movies),
    ("top_keywords_per_type", keywords.TOP_KEYWORDS_PER_TYPE_SQL, keywords.top_keywords_per_type),
    ("keyword_counts_by_start_year", keywords.KEYWORD_COUNTS_BY_START_YEAR_SQL,
     keywords.keyword_counts_by_start_year),
    ("customer_year_revenue", retail.CUSTOMER_YEAR_REVENUE_SQL, retail.customer_year_revenue),
    ("top_customers_per_year", retail.TOP_CUSTOMERS_PER_YEAR_SQL, retail.top_customers_per_year),
    ("product_totals", retail.PRODUCT_TOTALS_SQL, retail.product_totals),
    ("best_products", retail.BEST_PRODUCTS_SQL, retail.best_products),
    ("best_products_per_country", retail.BEST_PRODUCTS_PER_COUNTRY_SQL,
     retail.best_products_per_country),
    ("customer_returns_per_year", retail.CUSTOMER_RETURNS_PER_YEAR_SQL,
     retail.customer_returns_per_year),
    ("paper_term_frequencies", search.PAPER_TERM_FREQUENCIES_SQL, search.paper_term_frequencies),
    ("paper_jaccard_distances", search.PAPER_JACCARD_DISTANCES_SQL, search.paper_jaccard_distances),
    ("paper_cosine_scores", search.PAPER_COSINE_SCORES_SQL, search.paper_cosine_scores),
    ("multi_query_jaccard_search", search.MULTI_QUERY_JACCARD_SEARCH_SQL,
     search.multi_query_jaccard_search),
    ("multi_query_cosine_search", search.MULTI_QUERY_COSINE_SEARCH_SQL,
     search.multi_query_cosine_search),
    ("top_papers_per_query_cosine", search.TOP_PAPERS_PER_QUERY_COSINE_SQL,
     search.top_papers_per_query_cosine),
    ("read_matrix_lines", matrices.READ_MATRIX_LINES_SQL, matrices.read_matrix_lines),
    ("matrix_product", matrices.MATRIX_PRODUCT_SQL, matrices.matrix_product),
    ("sparse_matrix_product", matrices.SPARSE_MATRIX_PRODUCT_SQL, matrices.sparse_matrix_product),
    ("matrix_gram", matrices.MATRIX_GRAM_SQL, matrices.matrix_gram),
]


def _key(row):
    return tuple("" if isinstance(x, float) else str(x) for x in row)


def _same(want, got):
    if len(want) != len(got):
        return False
    for a, b in zip(want, got):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False
                elif not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,query", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_root, folder, name, sql, query):
    path = f"{data_root}/{folder}"
    want = sorted(_duck(path).execute(sql).fetchall(), key=_key)
    got = sorted((tuple(r) for r in query(spark, path).collect()), key=_key)
    assert _same(want, got), name

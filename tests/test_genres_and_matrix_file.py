"""Distinctive keywords per genre and matrix files, against plain Python versions."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from millrace.plans import keywords, matrices
from millrace.sources.matrices import read_matrix_lines
from tests.conftest import lines_frame, words_frame


def title(name, genres, kind="movie"):
    return "\t".join(["t1", kind, name, name, "0", "", "\\N", "90", genres])


def test_keywords_of_genres(spark, scratch):
    lines = [title("Blood moon", "Horror,Drama,Horror"), title("Blood", "Horror"), title("Love moon", "Drama"),
             title("Love the love", "\\N"), title("Blood", "Comedy", "short"), "t1\tmovie\tMoon"]
    found = keywords.run_distinctive_keywords(spark, lines_frame(spark, lines), words_frame(spark, ["the"]), scratch)
    total, a, n = 8, 2, 3      # all keywords; "blood" in horror titles; keywords there
    score = 2 * a * math.log(a / (n * a / total))
    rows = [tuple(row) for row in found.orderBy("genre", "rank").collect()]
    assert [row[:4] for row in rows] == [("Drama", 1, "moon", 2), ("Horror", 1, "blood", 2)]
    assert rows[1][4] == pytest.approx(score)
    assert spark.read.text(f"{scratch}/lines").first().value.startswith('"Drama"\t["moon",')


def test_keywords_of_genres_equal_plain_counts(spark, odd):
    stops = {row.word for row in spark.read.parquet(f"{odd}/stop_words.parquet").collect()}
    inside, sizes, whole = defaultdict(Counter), Counter(), Counter()
    for row in spark.read.parquet(f"{odd}/title_lines.parquet").collect():
        fields, runs = row.line.split("\t"), [x for x in row.line.split("\t") if x]
        if len(runs) < 3 or runs[1] != "movie":
            continue
        words = [word.lower() for word in runs[2].split() if word.isascii() and word.isalnum()]
        words = [word for word in words if word not in stops]
        whole.update(words)
        if len(fields) > 8 and fields[8] not in ("", "\\N"):
            for genre in set(fields[8].split(",")):
                inside[genre].update(words)
                sizes[genre] += len(words)
    total, wanted = sum(whole.values()), {}
    for genre, counts in inside.items():
        n, m, rows = sizes[genre], total - sizes[genre], []
        for word, a in counts.items():
            b = whole[word] - a
            if a * m > b * n:
                share = (a + b) / total
                rows.append((-2 * (a * math.log(a / (n * share)) + (b * math.log(b / (m * share)) if b else 0)), word, a))
        wanted |= {(genre, rank): (word, a, pytest.approx(-score))
                   for rank, (score, word, a) in enumerate(sorted(rows)[:10], 1)}
    found = {(row.genre, row["rank"]): (row.keyword, row["count"], row.score)
             for row in keywords.distinctive_keywords_per_genre(spark, odd).collect()}
    assert found == wanted and wanted


def matrix(spark, lines):
    return spark.createDataFrame([("x", n, line) for n, line in enumerate(lines)],
                                 "matrix string, row_index long, line string")


def test_matrix_file_has_plain_numbers_in_row_order(spark, scratch):
    left = matrix(spark, ["0 0", "1 0", "-0.1 0", "1e21 3", "0 -1e-7", "0.1 0.2"] + ["0 1"] * 200).repartition(5)
    found = matrices.run_matrix_file(spark, left, matrix(spark, ["1 0.5", "1 -2"]), scratch)
    lines = [row.line for row in found.orderBy("row_index").collect()]
    assert lines[:6] == ["0 0", "1 0.5", "-0.1 -0.05", "1000000000000000000000 500000000000000000000",
                         "-0.0000001 0.0000002", "0.30000000000000004 -0.35000000000000003"]
    again = read_matrix_lines(spark, f"{scratch}/matrix", "x").orderBy("row_index").collect()
    assert [row.line for row in again] == lines


def test_matrix_file_of_the_tables_equals_numpy(spark, odd):
    def held(table, name):
        rows = spark.read.parquet(f"{odd}/{table}.parquet").where(f"matrix = '{name}'").orderBy("row_index").collect()
        return np.array([[float(x) for x in row.line.split(" ")] for row in rows])

    found = matrices.sparse_product_matrix_file(spark, odd).orderBy("row_index").collect()
    assert np.allclose([[float(x) for x in row.line.split(" ")] for row in found],
                       held("matrix_lines", "w") @ held("factor_lines", "p"))


def test_shapes_must_fit(spark, scratch):
    with pytest.raises(PySparkException, match="shapes"):
        matrices.run_matrix_file(spark, matrix(spark, ["1 2 3"]), matrix(spark, ["1", "2"]), scratch)

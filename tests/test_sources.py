"""Readers and writers: round trips through fresh folders."""

from __future__ import annotations

import json
import os

import pytest

from millrace.sources.matrices import read_matrix_lines
from millrace.sources.papers import read_papers_json
from millrace.sources.staged import read_staged_corpus, write_staged_corpus
from millrace.sources.tables import spread
from millrace.sources.titles import parse_title_lines, read_title_files

COLS = ("clean_title", "clean_summary")
AWKWARD = [("a§b", "x"), ("", ""), (" lead", "trail "), ('q"uote', "cr\rhere"),
           ("tab\there", "plain"), ("x", "sym § in"), ("ok", '"starts'), ("ünï", "Ωμέγα")]


def test_staged_corpus_round_trip_is_exact(spark, scratch):
    df = spark.createDataFrame(AWKWARD, "clean_title string, clean_summary string")
    write_staged_corpus(df.repartition(3), COLS, f"{scratch}/st")
    back = read_staged_corpus(spark, f"{scratch}/st", COLS).collect()
    assert sorted((r.clean_title, r.clean_summary) for r in back) == sorted(AWKWARD)


def test_staged_line_without_separator_fails(spark, scratch):
    path = os.path.join(scratch, "bad.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("a§b\nno separator here\n")
    with pytest.raises(Exception, match="not one record"):
        read_staged_corpus(spark, path, COLS).collect()


def test_json_array_files_read_every_object(spark, scratch):
    # Made-up paper records for the test.
    a = [{"id": "1", "title": "T\n  x", "summary": "S §\ttab", "day": 3},
         {"id": "1", "title": None, "summary": "again", "author": "[{'name': 'Z'}]"}]
    b = [{"id": "2", "summary": "Ωμέγα \"q\"", "year": 2017, "month": 1}]
    for name, recs in (("a.json", a), ("b.json", b)):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            json.dump(recs, fh, indent=4, ensure_ascii=False)
    rows = read_papers_json(spark, [os.path.join(scratch, n) for n in ("a.json", "b.json")]
                            ).collect()
    got = sorted(((r.id, r.title, r.summary, r.day, r.year, r.author) for r in rows), key=repr)
    assert got == sorted([("1", None, "again", None, None, "[{'name': 'Z'}]"),
                   ("1", "T\n  x", "S §\ttab", 3, None, None),
                   ("2", None, 'Ωμέγα "q"', None, 2017, None)], key=repr)


def test_json_file_that_is_not_an_array_fails(spark, scratch):
    path = os.path.join(scratch, "obj.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump({"id": "1"}, fh)
    with pytest.raises(Exception, match="not a JSON array"):
        read_papers_json(spark, path).collect()


def test_matrix_text_lines_keep_their_order_across_splits(spark, scratch):
    path = os.path.join(scratch, "m.txt")
    lines = [" ".join(str((i * 7 + j) % 13 - 3) for j in range(40)) for i in range(3000)]
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = read_matrix_lines(spark, path, "m").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted((r.row_index, r.line) for r in got) == list(enumerate(lines))


def test_title_files_parse(spark, scratch):
    path = os.path.join(scratch, "t.tsv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("id\ttype\ttitle\nt1\tmovie\tA b\nt2\tshort\n")
    rows = parse_title_lines(read_title_files(spark, path)).collect()
    assert [(r.title_id, r.title_type, r.primary_title) for r in rows] == [
        ("id", "type", "title"), ("t1", "movie", "A b")]


def test_json_stream_parse_reads_the_same_records(spark, scratch):
    # Made-up paper records for the test.
    recs = [{"id": str(n), "summary": f"text {n}\nline", "year": 2000 + n} for n in range(5)]
    path = os.path.join(scratch, "p.json")
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(recs, fh, indent=2)
    strict = sorted(tuple(r) for r in read_papers_json(spark, path).collect())
    loose = sorted(tuple(r) for r in read_papers_json(spark, path, strict=False).collect())
    assert strict == loose and len(strict) == 5


def test_tasks_grow_with_the_rows(spark):
    one = spark.range(1000, numPartitions=1)
    assert spread(one, rows_per_task=20).rdd.getNumPartitions() == 50
    assert spread(one, rows_per_task=20).count() == 1000

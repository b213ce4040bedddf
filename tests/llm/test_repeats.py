"""Removal of repeated strings against a table of every string."""

import random

import pytest

from millrace.llm.repeats import remove_repeats


def brute_force(texts, length):
    raw = {name: (text or "").encode() for name, text in texts.items()}
    first = {}
    for name in sorted(raw):
        for place in range(len(raw[name]) - length + 1):
            first.setdefault(raw[name][place:place + length], name)
    found = {}
    for name, text in raw.items():
        gone = [False] * len(text)
        for place in range(len(text) - length + 1):
            if first[text[place:place + length]] < name:
                gone[place:place + length] = [True] * length
        spans = sum(now and not (place and gone[place - 1]) for place, now in enumerate(gone))
        found[name] = (len(text), sum(gone), spans,
                       bytes(byte for byte, out in zip(text, gone, strict=True) if not out))
    return found


@pytest.mark.parametrize("length", [50, 17])
def test_equals_brute_force(spark, length):
    # Text made up for the test: passages shared in part, runs of one letter, copies.
    draw = random.Random(length)
    passages = ["".join(draw.choices("abcdé ", k=draw.randint(30, 200))) for _ in range(12)]
    texts = {n: "".join(passage[draw.randint(0, 20):draw.randint(40, 200)] + "".join(
        draw.choices("xyz ", k=draw.randint(0, 30))) for passage in draw.sample(passages, 3))
        for n in draw.sample(range(1000), 60)}
    texts |= {2000: None, 2001: "", 2002: "short", 2003: "a" * 130, 2004: "a" * 300, 2005: "ab" * 90,
              2006: "ba" * 90, 2007: texts[min(texts)], 2008: texts[min(texts)], 2009: "x" + "a" * length}
    df = spark.createDataFrame([(n, t, 1) for n, t in texts.items()], "doc_id long, text string, kept int")
    found = {row.doc_id: (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept))
             for row in remove_repeats(df.repartition(5), length).collect()}
    assert found == brute_force(texts, length)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_text_without_id_is_kept_whole(spark):
    text = "a passage made up for the test, longer than fifty bytes in all"
    df = spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id int, text string")
    found = {row.doc_id: bytes(row.kept).decode() for row in remove_repeats(df).collect()}
    assert found == {None: text, 1: text, 2: ""}

"""Shingle groups against all pairs compared one by one."""

import random
import re

import numpy as np
import pytest

from millrace.llm import jaccard
from millrace.llm.components import connected_components, merged_components
from millrace.llm.jaccard import shingle_groups
from millrace.llm.rough_counts import PLACE_BITS
from millrace.llm.shingles import shingle_sets
from millrace.llm.sketches import sketches, tie_alike


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[n:n + size]) for n in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(texts, size, percent):
    sets = {name: shingles(text, size) for name, text in texts.items()}
    root, links = {name: name for name in sets}, dict.fromkeys(sets, 0)
    names = sorted(sets)

    def top(name):
        while root[name] != name:
            name = root[name]
        return name

    for place, one in enumerate(names):
        for two in names[place + 1:]:
            both = len(sets[one] & sets[two])
            if both and 100 * both >= percent * len(sets[one] | sets[two]):
                links[one] += 1
                links[two] += 1
                root[max(top(one), top(two))] = min(top(one), top(two))
    return {name: (len(sets[name]), top(name), links[name]) for name in names}


@pytest.fixture(scope="module")
def texts():
    # Words made up for the test: drifting copies, so that links form chains.
    draw = random.Random(3)
    made, number = {}, 100
    for length in (2, 5, 9, 14, 25, 60, 150, 400):
        for _ in range(4):
            words = [draw.choice("abcdefghij") + str(draw.randint(0, 40)) for _ in range(length)]
            for _ in range(7):
                made[number] = " ".join(words)
                number += draw.randint(1, 3)
                for _ in range(draw.randint(0, max(1, length // 40))):
                    words[draw.randrange(length)] = str(draw.randint(0, 99))
    return made | {1: None, 2: "", 3: " \n\t", 4: "One", 5: "one", 6: "É one", 7: "é one",
                   8: made[100], 9: made[100].upper()}


@pytest.mark.parametrize(("size", "percent", "block"), [(3, 90, 2000), (5, 80, 2000), (3, 80, 3)])
def test_equals_brute_force(spark, texts, monkeypatch, size, percent, block):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", block)
    df = spark.createDataFrame([(n, t, 1) for n, t in texts.items()], "doc_id long, text string, set int")
    found = {row.doc_id: (row.n_shingles, row.component_id, row.n_links)
             for row in shingle_groups(df.repartition(4), size, percent).collect()}
    assert found == brute_force(texts, size, percent)


def test_empty_table(spark):
    assert shingle_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_common_phrases_tie_no_texts_together():
    """Made-up texts that all use the same phrases, but none as a copy of another."""
    draw = random.Random(5)
    phrases = [" ".join(f"w{draw.randrange(900)}" for _ in range(6)) for _ in range(300)]
    made = [" ".join(draw.choices(phrases, k=60)).encode() for _ in range(400)]
    codes, sizes = shingle_sets(made, 3)
    full = np.full(1 << PLACE_BITS, 3, np.uint8)        # a table in which nothing looks rare
    marks, rows = jaccard.rare_marks(codes, sizes, 90, full)
    tied, _, _ = jaccard.stars(marks, rows)
    assert len(set(tied.tolist())) < 200


def test_components_of_a_chain_and_a_star(spark):
    edges = [(n, n + 1) for n in range(0, 40)] + [(100, n) for n in range(101, 130)] + [(5, 5), (7, 6)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(row) for row in found.collect()} == (
        {(n, 0) for n in range(1, 41)} | {(n, 100) for n in range(101, 130)})


def test_stars_need_no_further_round(spark, monkeypatch):
    monkeypatch.delattr("millrace.llm.components._hook")
    found = connected_components(spark.createDataFrame([(1, 2), (3, 1), (7, 8)], "a long, b long"))
    assert {tuple(row) for row in found.collect()} == {(2, 1), (3, 1), (8, 7)}


def test_only_groups_searched_in_parts_are_joined_further(spark):
    rows = [(2, 1, True), (3, 1, True), (5, 4, False), (6, 5, False)]
    found = merged_components(spark.createDataFrame(rows, "a long, b long, whole boolean"))
    assert {tuple(row) for row in found.collect()} == {(2, 1), (3, 1), (5, 4), (6, 4)}


@pytest.mark.parametrize("size", [300, 2000])
def test_sketches_split_a_group_into_those_that_may_be_linked(size):
    """Made-up sets: ten near copies of each of 30 unrelated sets, all in one group."""
    draw, sets = np.random.default_rng(5), []
    for _ in range(30):
        whole = draw.integers(1, 2**63, size, dtype=np.uint64)
        for _ in range(10):
            own = whole.copy()
            own[:size // 20] = draw.integers(1, 2**63, size // 20, dtype=np.uint64)
            sets.append(own)
    sizes = np.full(300, size)
    labels = tie_alike(sketches(np.concatenate(sets), sizes), sizes, np.full(300, 2), 80)
    assert labels.tolist() == [row // 10 * 10 for row in range(300)]


def test_groups_compared_by_sketches_in_several_blocks(spark, texts, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 3)
    monkeypatch.setattr("millrace.llm.sketches.BLOCK_SKETCHES", 4)
    found = {row.doc_id: (row.n_shingles, row.component_id, row.n_links) for row in shingle_groups(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 5, 80).collect()}
    assert found == brute_force(texts, 5, 80)

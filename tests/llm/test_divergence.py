"""Source audits against counts and shares worked out term by term."""

import random
import re
from collections import Counter, defaultdict

from millrace.llm import divergence
from millrace.llm.divergence import audit_sources

LOWER = str.maketrans({chr(code): chr(code + 32) for code in range(65, 91)})


def brute_force(rows, least, top=50):
    held, used = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        words = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(LOWER))
        held[lang].update(set(words))
        used[lang, source].update(words)
    found = set()
    for lang in held:
        terms = sorted((word for word, n in held[lang].items() if n >= least), key=str.encode)

        def shares(made, terms=terms):
            total = sum(made[term] for term in terms) + 5 * len(terms)
            return {term: 1 + 10**9 * (made[term] + 5) // total for term in terms}

        own = {source: shares(made) for (name, source), made in used.items() if name == lang}
        usual = shares(sum((used[lang, source] for source in own), Counter()))
        for source, mine in own.items():
            pairs = sorted((-sum(abs(mine[term] - other[term]) for term in terms), item)
                           for item, other in own.items() if item != source)
            more = sorted((usual[term] - mine[term], term.encode()) for term in terms
                          if used[lang, source][term] and mine[term] > usual[term])[:top]
            found |= {(lang, source, "pair", item, -value, rank) for rank, (value, item) in enumerate(pairs, 1)}
            found |= {(lang, source, "term", term.decode(), -value, rank)
                      for rank, (value, term) in enumerate(more, 1)}
    return found


def made_rows():
    # Words made up for the test; sources favour different ones.
    draw = random.Random(5)
    words = [*"abcdefgh", "été", "etc", "et", "naïve", "übermut", "ΑΒΓ", "İx"] + [f"w{'xyz'[n % 3] * n}" for n in range(40)]
    rows = []
    for number in range(400):
        lang, source = draw.choice(["en", "fr", None]), draw.choice(["one", "two", "three", None])
        chosen = draw.choices(words[::2] if source == "one" else words, k=draw.randint(0, 30))
        rows.append((lang, source, draw.choice([" ", "-", "1", "\n"]).join(chosen).title()))
    return rows + [("en", "silent", None), ("en", "silent", ""), ("it", "only", "ciao"), ("it", "other", None),
                   ("en", "two", "Long" * 50_000)] + rows[:50]


def audited(spark, rows, **how):
    df = spark.createDataFrame([(*row, 1) for row in rows],
                               "lang string, source string, text string, number int")
    return [tuple(row) for row in audit_sources(df.repartition(3), **how).collect()]


def test_equals_brute_force(spark):
    rows = made_rows()
    found = audited(spark, rows, least_documents=30)
    assert len(found) == len(set(found))
    assert set(found) == brute_force(rows, 30)


def test_many_small_transducers_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(divergence, "SHARDS_AT_ONCE", 2)
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 7)
    rows = made_rows()
    assert set(audited(spark, rows, least_documents=10, top=3)) == brute_force(rows, 10, 3)


def test_empty_table(spark):
    assert audited(spark, []) == []

"""Credential and quality scans against plain Python versions and hand-worked cases."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.llm.credentials import redact, scan_credentials
from millrace.llm.licences import scan_licences
from millrace.llm.quality import judge_quality

PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
# Credentials made up for the test.
KEY, HEX = "AKIA" + "Z7" * 8, "0123456789abcdef" * 2
SECRETS = [
    None, "", "nothing here", f"password = '{HEX}'", f"🙂 key {KEY}{KEY} and {HEX}",
    "Token:short", "api_key=abcdefghijkl apikey: ABCDEFGHIJKLM", f"{HEX}g{HEX}", f"x{KEY}",
    "secret=secret=secretsecret", "PASSWD \t= abcdefghijklmnop", "line\n" * 500 + f"token={HEX}",
]


def plain_spans(text):
    found = []
    for place, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(match.start(), place, f"{kind}:{match.start()}:{match.end()}")
                  for match in re.finditer(pattern, text or "") if len(match[group]) >= least]
    return [name for *_, name in sorted(found)]


@pytest.fixture(scope="module")
def secrets(spark):
    rows = [(number, text, f"owner{number}", 7) for number, text in enumerate(SECRETS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, found int")


def test_candidates_equal_a_plain_search(secrets):
    rows = scan_credentials(secrets).collect()
    assert len(rows) == len(SECRETS)
    for row in rows:
        expected = plain_spans(SECRETS[row.doc_id])
        assert row.base == ",".join(expected)
        counts = Counter(name.split(":")[0] for name in expected)
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(counts[kind] for kind in PATTERNS)
        assert set(expected) <= set(row.spans.split(",") if row.spans else [])


def test_only_values_of_few_owners_are_owned(spark):
    shared, own = "a1" * 10, "b2" * 10          # made up for the test
    rows = [(n, f"token={shared}", f"owner{n}") for n in range(5)] + [(9, f"token={own}", "owner9")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {row.doc_id: row for row in scan_credentials(df).collect()}
    assert [found[n].n_owned for n in range(5)] == [0] * 5
    assert found[9].n_owned == 1 and "owned:6:26" in found[9].spans.split(",")
    assert found[0].most_repositories == 5


def test_repositories_are_counted_exactly_and_owners_decide(spark):
    value = "c3" * 10                           # made up for the test
    df = spark.range(3000).selectExpr("id % 1500 AS doc_id", f"'token={value}' AS text", "'one' AS source")
    found = scan_credentials(df).select("most_repositories", "n_owned").distinct().collect()
    assert [tuple(row) for row in found] == [(1500, 1)]


def test_masking_leaves_no_value_and_keeps_the_rest(secrets):
    found = {row.doc_id: row.text for row in redact(secrets.drop("found")).collect()}
    assert found[0] is None and found[2] == SECRETS[2]
    assert found[3] == "password = '[secret]'"
    assert not any(HEX in (text or "") or KEY in (text or "") for text in found.values())


def test_scans_of_empty_tables(spark):
    df = spark.createDataFrame([], "doc_id long, text string, source string")
    assert scan_credentials(df).count() == 0
    assert scan_licences(df).count() == 0
    assert judge_quality(df, df).count() == 0


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[n:n + 3]) for n in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {n + k for n, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_and_verdict(spark):
    good = " ".join(f"river{n} flows past hill{n}" for n in range(40))
    bad = " ".join(f"click{n} $$$ win{n} <b>" for n in range(40))
    texts = [None, "", " \n\t", "one", "a b c a b c", "a a a a a", "x y\nx y\n\n \nx y # 🙂", good, bad,
             "same words again " * 40, *[good.replace("past", f"by{n}") for n in range(3)],
             *[bad.replace("<b>", f"now{n}") for n in range(9)]]
    df = spark.createDataFrame([(n, text, 0.5) for n, text in enumerate(texts)],
                               "doc_id long, text string, score double")
    trusted = spark.createDataFrame([(7,), (10,), (11,), (None,)], "doc_id long")
    rows = judge_quality(df.repartition(3), trusted).where(F.col("doc_id").isNotNull()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines,
                row.n_repeat_words) == plain_counts(texts[row.doc_id])
        assert row.base_failed == (row.n_words < 50 or 2 * row.n_repeat_words > row.n_words)
        assert row.kept is not None and not (row.kept and row.base_failed)
    # With so few trusted words the scores lie close to zero, but in the right order.
    scores = {row.doc_id: row.score for row in rows}
    assert min(scores[n] for n in (7, 10, 11, 12)) > max(scores[n] for n in (8, *range(13, 22)))

"""Quality rules: plain counts of a text, and how much it reads like trusted text.

The verdict is a likelihood ratio. Words and pairs of neighbouring words are hashed
into buckets; one multinomial is counted over texts that are trusted, one over the
whole corpus, and a text's score is its mean log ratio of the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import computed_once

BUCKETS = 1 << 16
#: The trusted multinomial is counted over at most so many texts, chosen by a hash of
#: their id; the corpus's is counted over all.
TRUSTED_ROWS = 10_000
#: Texts whose mean log ratio falls below this are not kept.
LEAST_SCORE = -0.1
BLANK = r"[\x20\x09-\x0D]+"


def count_letters(text: Column, letters: str) -> Column:
    """How many letters of ``text`` match a one-letter pattern."""
    return (F.size(F.split(text, letters, -1)) - 1).cast("long")


def word_hashes(text: Column) -> Column:
    return F.transform(F.filter(F.split(text, BLANK), lambda word: word != ""),
                       lambda word: F.xxhash64(word))


def next_hashes(codes: Column) -> Column:
    """A hash of each word and the one after it; the last word stands alone."""
    return F.zip_with(codes, F.slice(codes, 2, F.greatest(F.size(codes), F.lit(1))),
                      lambda one, two: F.xxhash64(one, two))


def bucket(code: Column) -> Column:
    return F.pmod(code, F.lit(BUCKETS)).cast("int")


def with_repeated_words(df: DataFrame, kept: list[str]) -> DataFrame:
    """``kept`` and ``n_repeat_words``: words in a three-word window that ``windows``,
    the windows' hashes in text order, has twice or more."""
    size = F.size("windows")
    # One sorted number holds a window's hash and, as its rest, the window's place.
    df = computed_once(df, [*kept, "windows"], "places", F.transform(
        F.sort_array(F.transform("windows", lambda code, place: code - code % size + place)),
        lambda number: (number % size).cast("int")))
    df = computed_once(df, kept, "twins", F.array_sort(F.array_distinct(F.flatten(F.zip_with(
        F.slice("places", 1, F.greatest(size - 1, F.lit(0))),
        F.slice("places", 2, F.greatest(size, F.lit(1))),
        lambda one, two: F.when(F.get("windows", one) == F.get("windows", two), F.array(one, two))
        .otherwise(F.array().cast("array<int>")))))))
    # Each window covers three words, less those that the next one covers too.
    covered = F.aggregate("twins", F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last")),
                          lambda seen, place: F.struct(
                              (seen["words"] + F.least(place - seen["last"], F.lit(3))).alias("words"),
                              place.alias("last")), lambda seen: seen["words"])
    return df.select(*kept, covered.cast("long").alias("n_repeat_words"))


def bucket_weights(documents_df: DataFrame, trusted_df: DataFrame,
                   rows: int = TRUSTED_ROWS) -> DataFrame:
    """One row: ``weights``, each bucket's log ratio of trusted to corpus frequency,
    in bucket order and joined by commas.

    ``trusted_df`` holds the doc_id of trusted texts. Trusted counts are smoothed with
    the corpus's frequencies, so a bucket that they lack weighs little.
    """
    chosen_df = (trusted_df.where("doc_id is not null").select("doc_id").distinct()
                 .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
                 .select("doc_id", F.lit(1).alias("trusted")))
    codes_df = computed_once(
        documents_df.select("doc_id", "text").join(F.broadcast(chosen_df), "doc_id", "left"),
        ["trusted"], "codes", word_hashes(F.col("text")))
    counts_df = (codes_df.select("trusted", F.explode(F.concat("codes", next_hashes(F.col("codes"))))
                                 .alias("code"))
                 .groupBy(bucket(F.col("code")).alias("bucket"))
                 .agg(F.count("*").alias("all"), F.count("trusted").alias("good")))
    every_df = documents_df.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
    rows_df = every_df.join(counts_df, "bucket", "left").agg(
        F.sort_array(F.collect_list(F.struct("bucket", "all", "good"))).alias("buckets"),
        F.sum("all").alias("all"), F.sum("good").alias("good"))

    def weight(bucket: Column) -> Column:
        share = bucket["all"] / F.col("all")
        return F.coalesce(F.log((bucket["good"] + BUCKETS * share)
                                / (F.col("good") + BUCKETS) / share), F.lit(0.0))

    return rows_df.select(F.array_join(F.transform("buckets", lambda bucket: F.round(
        weight(bucket), 4).cast("string")), ",").alias("weights"))


def judge_quality(documents_df: DataFrame, trusted_df: DataFrame) -> DataFrame:
    """``documents_df`` without ``text``, with its counts and whether to keep it.

    Columns: n_words; word_chars (letters in words); n_symbols (of ``#*$%&|<>``);
    n_dup_lines (lines with a word that equal an earlier line); n_repeat_words (words
    in three-word windows found twice or more); base_failed (under 50 words, or more
    than half of them repeated); score (the mean log ratio, null without words); and
    kept. Words lie between ASCII white space. Null and empty texts have no words and
    are not kept. Repeated rows are judged each; columns already named so are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    # A constant array, as large as the number of buckets: lambdas can look it up.
    weights = F.split(F.lit(bucket_weights(documents_df, trusted_df).first().weights),
                      ",").cast("array<double>")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    made = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            "score", "kept"]
    kept = [name for name in documents_df.columns if name not in [*made, "text"]]
    df = computed_once(documents_df, [*kept, "text"], "lines", lines)
    df = computed_once(df.select(
        *kept, "text", (F.length(text) - count_letters(text, r"[\x20\x09-\x0D]")).alias("word_chars"),
        count_letters(text, "[#*$%&|<>]").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines")),
        [*kept, "word_chars", "n_symbols", "n_dup_lines"], "codes", word_hashes(text))

    def total(codes: Column) -> Column:
        return F.aggregate(codes, F.lit(0.0), lambda total, code: total + F.get(weights, bucket(code)))

    codes = F.col("codes")
    tails = next_hashes(codes)
    windows = F.zip_with(F.slice(tails, 1, F.greatest(F.size(codes) - 2, F.lit(0))),
                         F.slice(codes, 3, F.greatest(F.size(codes), F.lit(1))),
                         lambda pair, last: F.shiftrightunsigned(F.xxhash64(pair, last), 2))
    counted = [*kept, "word_chars", "n_symbols", "n_dup_lines", "n_words", "score"]
    df = computed_once(df.select(
        "*", F.size(codes).cast("long").alias("n_words"),
        ((total(codes) + total(tails)) / F.nullif(2 * F.size(codes), F.lit(0))).alias("score")),
        counted, "windows", windows)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (with_repeated_words(df, counted).withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= LEAST_SCORE))
            .select(*kept, *made))

"""Credential scan: what looks like a secret, and whose it is.

Patterns find candidates in each text. How many owners and repositories hold the
same value tells a copied example, which many share, from a credential that only
one owner has and that may be live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, group that holds the value, and least letters of that value.
PATTERNS = (
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    ("access", r"AKIA[A-Z0-9]{14,}", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
#: Kinds in the order in which spans with the same start are listed.
OWNED = "owned"
KINDS = [kind for kind, *_ in PATTERNS] + [OWNED]
#: A value that at least so many owners hold is a copied example.
EXAMPLE_OWNERS = 3
SPAN = "array<struct<start:int,kind:int,end:int,value:bigint,value_start:int>>"


def spans(text: Column, kind: int) -> Column:
    """Matches of one pattern with their places in letters, end exclusive."""
    _, pattern, group, least = PATTERNS[kind]
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def add(seen: Column, part: Column) -> Column:
        start = seen["place"] + F.length(part["gap"])
        end = start + F.length(part["match"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"),
                        F.xxhash64(part["value"]).alias("value"),
                        (end - F.length(part["value"])).alias("value_start"))
        long = F.length(part["value"]) >= least         # null after the last match
        return F.struct(F.coalesce(end, start).alias("place"), F.when(
            long, F.concat(seen["spans"], F.array(span))).otherwise(seen["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("place"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(found, start, add, lambda seen: seen["spans"])


def listed(found: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda span: F.concat_ws(
        ":", F.get(names, span["kind"]), span["start"].cast("string"),
        span["end"].cast("string"))), ",")


def find_credentials(documents_df: DataFrame) -> DataFrame:
    """``documents_df`` with ``found``: its candidate spans by start, then kind.

    Null and empty texts have none.
    """
    text = F.coalesce("text", F.lit(""))
    return documents_df.withColumn("found", F.sort_array(F.concat(
        *(spans(text, kind) for kind in range(len(PATTERNS))))))


def count_holders(found_df: DataFrame) -> DataFrame:
    """``value`` with the number of its ``owners`` and ``repositories``, for all of ``found``."""
    values_df = found_df.select("owner", "repository", F.explode("found").alias("span")).select(
        "owner", "repository", F.col("span.value").alias("value"))
    # Step by step: a value that a third of all texts hold becomes one row per owner first.
    return (values_df.distinct()
            .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("value").agg(F.count("*").alias("owners"),
                                  F.sum("repositories").alias("repositories")))


def scan_credentials(documents_df: DataFrame, owner: str = "source",
                     repository: str = "doc_id") -> DataFrame:
    """Per document its candidates, and those whose value only few owners hold.

    ``owner`` and ``repository`` name the columns that tell whose a text is; texts of
    unknown owner count as one more. Columns: doc_id; n_assign, n_access and n_hex;
    base (the candidates, as ``kind:start:end`` joined by commas); spans (the same
    with an ``owned`` span around each value of fewer than ``EXAMPLE_OWNERS`` owners);
    n_owned; and most_repositories, the most that hold one of the document's values.
    Owners alone decide: a credential that its only owner repeats in many repositories
    may be as live as one in a single place.
    Rows that share a doc_id are told apart by their candidates.
    """
    found_df = find_credentials(documents_df.select(
        "doc_id", "text", F.col(owner).alias("owner"), F.col(repository).alias("repository"))
    ).drop("text").checkpoint()
    holders_df = count_holders(found_df)
    owned = F.col("owners") < EXAMPLE_OWNERS
    extra_df = (found_df.select("doc_id", "found", F.explode("found").alias("span"))
                .withColumn("value", F.col("span.value")).join(holders_df, "value")
                .groupBy("doc_id", "found").agg(
                    F.collect_set(F.when(owned, F.struct(
                        F.col("span.value_start").alias("start"),
                        F.lit(KINDS.index(OWNED)).alias("kind"), F.col("span.end").alias("end"),
                        F.col("value"), F.col("span.value_start").alias("value_start")))).alias("own"),
                    F.max("repositories").alias("most_repositories")))
    none = F.array().cast(SPAN)
    bare_df = found_df.where(F.size("found") == 0).select(
        "doc_id", "found", none.alias("own"), F.lit(0).cast("long").alias("most_repositories"))
    kinds = F.transform("found", lambda span: span["kind"])
    counts = [(F.size("found") - F.size(F.array_remove(kinds, kind))).cast("long")
              .alias(f"n_{name}") for kind, (name, *_) in enumerate(PATTERNS)]
    return extra_df.unionByName(bare_df).select(
        "doc_id", *counts, listed(F.col("found")).alias("base"),
        listed(F.sort_array(F.concat("found", "own"))).alias("spans"),
        F.size("own").cast("long").alias("n_owned"), "most_repositories")


def drop_examples(found_df: DataFrame, owner: str, repository: str) -> DataFrame:
    """``found_df`` with only those spans in ``found`` whose value few owners hold."""
    values = F.transform("found", lambda span: span["value"])
    held_df = found_df.where(F.size("found") > 0)
    spans_df = held_df.select(F.col(owner).alias("owner"), F.col(repository).alias("repository"),
                              "found").checkpoint()
    examples_df = count_holders(spans_df).where(F.col("owners") >= EXAMPLE_OWNERS)
    # Texts with the same values have the same examples, so each list is looked up once.
    lists_df = (spans_df.select(values.alias("found_values")).distinct()
                .select("found_values", F.explode("found_values").alias("value"))
                .join(examples_df, "value")
                .groupBy("found_values").agg(F.collect_set("value").alias("found_examples")))
    owned = F.filter("found", lambda span: ~F.coalesce(
        F.array_contains("found_examples", span["value"]), F.lit(False)))
    owned_df = (held_df.join(lists_df, values == F.col("found_values"), "left")
                .withColumn("found", owned).select(*found_df.columns))
    # Texts without candidates, most of them, need no join.
    return owned_df.union(found_df.where(F.size("found") == 0))


def redact(documents_df: DataFrame, mark: str = "[secret]", owner: str | None = None,
           repository: str = "doc_id") -> DataFrame:
    """``documents_df`` with each candidate's value replaced by ``mark`` in its text.

    If ``owner`` names the column that tells whose a text is, values that at least
    ``EXAMPLE_OWNERS`` owners hold are copied examples and stay.
    """
    def cut(seen: Column, span: Column) -> Column:
        fresh = span["value_start"] >= seen["place"]
        return F.struct(
            F.when(fresh, F.concat(seen["text"], F.substring(
                "text", seen["place"] + 1, span["value_start"] - seen["place"]), F.lit(mark)))
            .otherwise(seen["text"]).alias("text"),
            F.greatest(seen["place"], span["end"]).alias("place"))

    whole = F.aggregate(
        F.sort_array(F.transform("found", lambda span: F.struct(
            span["value_start"].alias("value_start"), span["end"].alias("end")))),
        F.struct(F.lit("").alias("text"), F.lit(0).alias("place")), cut,
        lambda seen: F.concat(seen["text"], F.substring("text", seen["place"] + 1, F.length("text"))))
    found_df = find_credentials(documents_df)
    if owner is not None:
        found_df = drop_examples(found_df, owner, repository)
    return found_df.withColumn(
        "text", F.when(F.size("found") > 0, whole).otherwise(F.col("text"))).drop("found")

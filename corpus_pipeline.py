"""Makes packed training sequences from a table of documents.

Five stages, each working on all that the one before it kept: toxic documents go,
one document of each near-duplicate group stays, strings that an earlier document
has are cut out, secrets are masked, and the rest is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.credentials import redact
from millrace.llm.jaccard import shingle_groups
from millrace.llm.packing import pack_documents
from millrace.llm.queries import is_held_out
from millrace.llm.repeats import remove_repeats
from millrace.llm.toxicity import score_toxicity, train
from millrace.session import work_area
from millrace.sources.tables import read_table

TOXIC_SCORE = 0.7


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """``docs`` with a new text and, where there is one, its new length in letters."""
    docs = docs.withColumn("text", text)
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text"))
                               .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents whose text is more likely toxic than ``TOXIC_SCORE``."""
    labels_df = read_table(spark, sf_dir, "labels").where(~is_held_out(F.col("doc_id")))
    return (score_toxicity(docs, train(docs, labels_df)).where(F.col("score") < TOXIC_SCORE)
            .select(*docs.columns))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``row_number``: one for each row, in the order of doc_id.

    Rows that repeat both doc_id and text become one; those without doc_id come last.
    """
    unclear_df = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
    if unclear_df.isEmpty():
        return docs.withColumn("row_number", F.col("doc_id"))
    return (docs.where("doc_id is not null").dropDuplicates(["doc_id", "text"])
            .union(docs.where("doc_id is null"))
            .orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
            .withColumn("row_number", F.monotonically_increasing_id()).checkpoint())


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group linked by shared shingles.

    Rows without doc_id are documents of their own, after all others. Of rows that
    repeat a doc_id and its text one stays; different texts of one doc_id are compared
    like those of different documents.
    """
    rows_df = _numbered(docs)
    first_df = (shingle_groups(rows_df.select(F.col("row_number").alias("doc_id"), "text"))
                .where("doc_id = component_id").select(F.col("doc_id").alias("row_number")))
    return rows_df.join(first_df, "row_number", "left_semi").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts strings of 50 bytes that an earlier document has out of the texts.

    Documents are in the order of doc_id, those without one last. Letters stay whole,
    null texts stay null, and different texts of one doc_id are documents of their own;
    rows that repeat a doc_id and its text become one.
    """
    rows_df = (_numbered(docs).withColumn("given_id", F.col("doc_id")).withColumn("doc_id", F.col("row_number"))
               .withColumn("missing", F.col("text").isNull()))
    cut_df = remove_repeats(rows_df, letters=True).withColumn("doc_id", F.col("given_id"))
    text = F.when(~F.col("missing"), F.col("kept").cast("string"))
    return _with_text(cut_df, text, docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts a mark in the place of each credential that only few sources hold."""
    return _with_text(redact(docs, owner="source"), F.col("text"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs all documents into sequences of at most 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated strings", cut_repeats),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_area(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

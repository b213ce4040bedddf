"""Named queries over a folder of corpus tables, one for each operator.

Each takes ``(spark, tables_dir)``, applies its operator to the whole table and
returns the full result. Tokenizer files lie in the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import languages
from millrace.llm.alignment import align_tokens, weigh_links
from millrace.llm.credentials import scan_credentials
from millrace.llm.divergence import audit_sources
from millrace.llm.jaccard import shingle_groups
from millrace.llm.lexicon import decode_ids, encode_texts
from millrace.llm.licences import scan_licences
from millrace.llm.neighbours import nearest_vectors
from millrace.llm.packing import pack_documents
from millrace.llm.quality import judge_quality
from millrace.llm.token_counts import count_tokens
from millrace.llm.repeats import remove_repeats
from millrace.llm.toxicity import score_toxicity, train
from millrace.sources.tables import read_table

CONTEXT_TOKENS = 1024


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring and never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens and bytes of each document, and whether it exceeds the context length."""
    documents_df = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (count_tokens(documents_df, _tokenizer("byte_bpe_50k.json"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens: a row per piece."""
    return pack_documents(read_table(spark, tables_dir, "documents"),
                          _tokenizer("word_bpe_49k.json"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of each document's ids and of the text they decode to."""
    path = _tokenizer("byte_bpe_50k.json")
    ids_df = encode_texts(read_table(spark, tables_dir, "documents"), path)
    return decode_ids(ids_df, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors_df = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors_df, vectors_df.where("vec_id % 20 = 0"), k=20)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score; a third of the labels is held out of learning."""
    documents_df = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = is_held_out(F.col("doc_id"))
    model = train(documents_df, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_toxicity(documents_df, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences named in each document, and the licence sentences found."""
    return scan_licences(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's plain counts and whether it reads like the trusted ones."""
    trusted_df = read_table(spark, tables_dir, "labels").where("quality = 1")
    judged_df = judge_quality(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                              trusted_df)
    return judged_df.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                            "n_repeat_words", "base_failed", "kept", "score")


def document_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's secrets, and which of them a single owner holds."""
    return scan_credentials(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base", 256).alias("base_sha256"),
        "spans", "n_owned", "most_repositories")


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return shingle_groups(read_table(spark, tables_dir, "documents"), size=3, percent=90)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses when strings of 50 bytes from earlier ones are cut."""
    documents_df = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeats(documents_df, length=50).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document; a third of them is held out of learning."""
    documents_df = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = is_held_out(F.col("doc_id"))
    model = languages.train(documents_df.where(~held_out))
    return languages.predict_languages(documents_df, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart the word shares of each language's sources lie, and the words
    that each source uses more than its language does."""
    return audit_sources(read_table(spark, tables_dir, "documents"))


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where two tokenizers' tokens end together in each document, and how usual the
    id pairs are that do."""
    aligned_df = align_tokens(read_table(spark, tables_dir, "documents"),
                              _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return weigh_links(aligned_df.select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        digest.alias("groups_sha256"), "links")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

"""Access to the input tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of raw lines or records that grow with the data; the others (stop
# words, stored queries, factor matrices) are small and fixed.
GROWING_TABLES = frozenset({"invoice_lines", "title_lines", "papers", "matrix_lines"})


#: Papers that one task takes: each yields hundreds of terms, which are counted in memory.
PAPERS_PER_TASK = 20_000


def spread(df: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Round-robin the rows over the session's parallelism when the scan yields
    fewer partitions (a file holding a single row group is read by one task).

    Large inputs already split into at least that many tasks and pass through
    untouched, so no shuffle is added where parallelism is already there. With
    ``rows_per_task`` the number of tasks grows with the rows.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) read the scan as planned.
        return df
    if rows_per_task:
        target = max(target, -(-df.count() // rows_per_task))
    return df.repartition(target) if partitions < target else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``tables_dir``; growing tables are spread."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    if name not in GROWING_TABLES:
        return df
    return spread(df, PAPERS_PER_TASK if name == "papers" else None)


def standard_stop_words(spark: SparkSession, languages: tuple[str, ...] = ("english",)) -> DataFrame:
    """Spark's own stop words (column ``word``) of the given languages."""
    words = {word for name in languages for word in StopWordsRemover.loadDefaultStopWords(name)}
    return spark.createDataFrame([(word,) for word in sorted(words)], "word string")


def stop_words(spark: SparkSession, tables_dir: str,
               languages: tuple[str, ...] | None = None) -> DataFrame:
    """Stop words (column ``word``) of the given languages, or of all.

    A word listed under several languages appears once per language; the
    list only feeds anti-joins and sets, where repeats change nothing, so no
    shuffle is spent on removing them.
    """
    words = read_table(spark, tables_dir, "stop_words")
    if languages is not None:
        words = words.where(F.col("lang").isin(list(languages)))
    return words.select("word").where(F.col("word").isNotNull())

"""File streams: catalogue and retail files arrive in a landing folder and
keyed tables stay current.

Each stream reads text files with Structured Streaming (oldest file first, up to
``BATCH_BYTES`` per micro-batch, or ``files_per_batch`` files where that is given: files
are often small, and each micro-batch has its own fixed cost) and merges every micro-batch into
a ``KeyedTable`` inside ``foreachBatch``. Totals live in the keyed table, not
in streaming state, and the table's ledger names the files it has merged: a
micro-batch merges those of its files that the ledger lacks, so every file
counts exactly once, whether Spark replays a batch after a restart, another
job has written to the table, or the stream starts anew. No watermark is set, so late lines are never dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators import keywords as kw
from millrace.operators import retail as rt
from millrace.operators import similarity as sim
from millrace.sources.papers import parse_paper_files
from millrace.sources.titles import parse_title_lines
from millrace.streaming.keyed_table import KeyedTable, sum_by
from millrace.streaming.upserts import CUSTOMER_YEAR_KEYS, CUSTOMER_YEAR_SCHEMA


#: Size of the files that one micro-batch takes.
BATCH_BYTES = 512 << 20
#: Spark's setting for the most tasks that look up files.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _limit(files_per_batch: int | None) -> dict[str, str]:
    """The file source's option that limits a micro-batch."""
    return ({"maxFilesPerTrigger": str(files_per_batch)} if files_per_batch
            else {"maxBytesPerTrigger": str(BATCH_BYTES)})


def keyword_count_table(spark: SparkSession, path: str) -> KeyedTable:
    """The table that ``keyword_count_stream`` keeps."""
    return KeyedTable(spark, path, ["keyword"], sum_by(["keyword"], ["count"]), "keyword string, count long")


def customer_revenue_table(spark: SparkSession, path: str) -> KeyedTable:
    """The table of totals that ``customer_revenue_stream`` keeps."""
    return KeyedTable(spark, path, CUSTOMER_YEAR_KEYS, sum_by(CUSTOMER_YEAR_KEYS, ["amount"]),
                      CUSTOMER_YEAR_SCHEMA)


def top_customer_table(spark: SparkSession, path: str) -> KeyedTable:
    """The table of each year's best customers that ``customer_revenue_stream`` keeps."""
    return KeyedTable(spark, path, ["year", "rank"],
                      schema="year string, rank int, customer_id string, amount decimal(38,6)")


def _look_up_together(spark: SparkSession) -> None:
    """Lets each task look up many files of a micro-batch; by default Spark starts one for each.

    The setting stays, as a running stream reads it from its session."""
    tasks = 2 * spark.sparkContext.defaultParallelism
    spark.conf.set(LISTING_TASKS, str(min(int(spark.conf.get(LISTING_TASKS)), tasks)))


def _file_stream(spark: SparkSession, landing: str, files_per_batch: int | None) -> DataFrame:
    _look_up_together(spark)
    return (spark.readStream.format("text").option("lineSep", "\n")
            .options(**_limit(files_per_batch))
            .load(landing)
            .select(F.col("_metadata.file_path").alias("src_file"),
                    F.col("_metadata.file_modification_time").cast("timestamp_ntz")
                    .alias("loaded_at"),
                    F.regexp_replace("value", r"\r\z", "").alias("line")))


def _run(stream: DataFrame, handler, checkpoint: str, once: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _files(batch: DataFrame) -> list[str]:
    """The names of the files in a micro-batch (a short list)."""
    return [r.src_file for r in batch.select("src_file").distinct().collect()]


def keyword_count_stream(spark: SparkSession, landing: str, stops: DataFrame, table_path: str,
                         checkpoint: str, types=kw.MOVIE_AND_SHORT, files_per_batch: int | None = None,
                         once: bool = True) -> StreamingQuery:
    """Keeps ``keyword, count`` over movie and short titles current in ``table_path``."""
    table = keyword_count_table(spark, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = table.pending_files(batch)
        files = _files(batch)
        if not files:
            return
        titles = kw.titles_of_types(parse_title_lines(batch), types)
        counts = kw.keyword_counts(kw.keyword_tokens(titles, stops, keep=()))
        table.merge(counts, files)

    return _run(_file_stream(spark, landing, files_per_batch), merge, checkpoint, once)


def customer_revenue_stream(spark: SparkSession, landing: str, table_path: str,
                            quarantine_path: str, checkpoint: str, top_path: str | None = None,
                            k: int = 10, files_per_batch: int | None = None, once: bool = True
                            ) -> StreamingQuery:
    """Keeps ``year, customer_id, amount`` current in ``table_path``; rejected
    lines go below ``quarantine_path`` as they arrive (the table's
    ``attached("quarantine")`` reads them), and with ``top_path`` the top
    ``k`` customers of each year are rewritten after every micro-batch."""
    table = customer_revenue_table(spark, table_path)
    top = top_customer_table(spark, top_path) if top_path else None

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Spark reads the lines for their files' names too, so that is done once.
        names = batch.sparkSession.createDataFrame([(name,) for name in _files(batch)], "src_file string")
        files = _files(table.pending_files(names))
        if files:
            checked = rt.checked_lines(table.pending_files(batch)).persist()
            try:
                # Rejected lines go to a fresh folder that the version's
                # commit names, so a replayed batch never duplicates them.
                rejected = f"{quarantine_path}/{uuid.uuid4().hex}"
                rt.rejected_lines(checked).write.parquet(rejected)
                totals = rt.customer_year_revenue(rt.valid_lines(checked))
                table.merge(totals, files, attach={"quarantine": rejected})
            finally:
                checked.unpersist()
        unranked = _files(top.pending_files(names)) if top is not None else []
        if unranked:
            ranked = rt.top_customers_per_year(table.read(), k).drop("report")
            top.replace(ranked, unranked)

    return _run(_file_stream(spark, landing, files_per_batch), merge, checkpoint, once)


def alert_table(spark: SparkSession, path: str) -> KeyedTable:
    """The table that ``paper_alert_stream`` appends to."""
    return KeyedTable(spark, path, ["src_file"], lambda rows: rows,
                      "src_file string, id string, query_id long, cosine double")


def paper_alert_stream(spark: SparkSession, landing: str, queries: DataFrame, stops: DataFrame,
                       table_path: str, checkpoint: str, threshold: float = 0.6, files_per_batch: int | None = None,
                       once: bool = True) -> StreamingQuery:
    """Appends ``src_file, id, query_id, cosine`` for each new paper record that matches a
    stored query (``query_id, text``).

    Papers arrive as files that each hold a JSON array. The table's ledger names the
    files whose alerts it holds, so each file's appear once, also after a restart."""
    table = alert_table(spark, table_path)
    files = (spark.readStream.format("text").option("wholetext", True)
             .options(**_limit(files_per_batch)).load(landing)
             .select(F.col("_metadata.file_path").alias("src_file"), "value"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        fresh = table.pending_files(batch)
        names = _files(fresh)
        if names:
            table.merge(sim.matching_records(parse_paper_files(fresh), queries, stops, threshold), names)

    return _run(files, merge, checkpoint, once)

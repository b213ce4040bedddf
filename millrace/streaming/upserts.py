"""Batch upserts: newly landed files merged into keyed tables, idempotently.

A run merges every pending batch in order and commits one table version per
batch. Files already recorded in the table's ledger are skipped, so rerunning
a merged batch changes nothing and a run after a stop resumes at the first
unmerged batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import retail as rt
from millrace.operators import similarity as sim
from millrace.streaming.keyed_table import KeyedTable, sum_by

CUSTOMER_YEAR_KEYS = ["year", "customer_id"]
CUSTOMER_YEAR_SCHEMA = "year string, customer_id string, amount decimal(38,6)"


def _pending_batches(table: KeyedTable, files: DataFrame) -> list[list[str]]:
    """Pending files grouped into batches, in batch order. ``files`` has
    ``batch, src_file``; only this file list is collected."""
    pending = table.pending_files(files.select("batch", "src_file").distinct())
    batches: dict = {}
    for row in pending.orderBy("batch", "src_file").collect():
        batches.setdefault(row.batch, []).append(row.src_file)
    return [batches[b] for b in sorted(batches)]


def _versions(spark: SparkSession, table: KeyedTable, batches: list[list[str]]
              ) -> tuple[DataFrame, dict[int, list[str]]]:
    """Version numbers for the pending batches, as a ``src_file, version``
    table (one row per pending file) and as a dict for the commits."""
    start = table.version() + 1
    files = {start + n: batch for n, batch in enumerate(batches)}
    rows = [(f, v) for v, batch in files.items() for f in batch]
    return spark.createDataFrame(rows, "src_file string, version int"), files


def merge_bags(rows: DataFrame) -> DataFrame:
    """Combine for token bags: an id's bags are concatenated and re-sorted."""
    return rows.groupBy("id").agg(F.sort_array(F.flatten(F.collect_list("tokens"))).alias("tokens"),
                                  F.sum("size").cast("long").alias("size"))


def upsert_customer_year_revenue(spark: SparkSession, lines: DataFrame, table_path: str,
                                 max_batches: int | None = None) -> KeyedTable:
    """Merges retail lines (``src_file, loaded_at, line``) into a
    ``year, customer_id, amount`` table, one version per landing date.

    The pending dates are merged with one pass over their lines: each line's
    file names its version, totals are grouped by version, and the versions
    are committed in date order.
    """
    table = KeyedTable(spark, table_path, CUSTOMER_YEAR_KEYS,
                       sum_by(CUSTOMER_YEAR_KEYS, ["amount"]), CUSTOMER_YEAR_SCHEMA)
    files = lines.select(F.to_date("loaded_at").alias("batch"), "src_file")
    batches = _pending_batches(table, files)[:max_batches]
    if not batches:
        return table
    assignment, commits = _versions(spark, table, batches)
    pending = lines.join(assignment, "src_file")
    valid = rt.valid_lines(rt.checked_lines(pending)).join(assignment, "src_file")
    table.merge_many(rt.customer_year_revenue(valid, by=["version"]), commits)
    return table


def upsert_paper_token_bags(spark: SparkSession, papers: DataFrame, stops: DataFrame,
                            table_path: str, max_batches: int | None = None) -> KeyedTable:
    """Merges paper records (with ``src_file``) into an ``id, tokens, size``
    table one file per version in file order, appending tokens to existing
    ids; pending files are merged with one pass over their records."""
    table = KeyedTable(spark, table_path, ["id"], merge_bags,
                       "id string, tokens array<string>, size long")
    files = papers.select(F.col("src_file").alias("batch"), "src_file")
    batches = _pending_batches(table, files)[:max_batches]
    if not batches:
        return table
    assignment, commits = _versions(spark, table, batches)
    pending = papers.join(assignment, "src_file")
    bags = sim.token_bags(sim.paper_tokens(pending, stops, keep=["version"]), by=["version"])
    table.merge_many(bags, commits)
    return table

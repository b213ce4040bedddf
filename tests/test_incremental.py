"""Upserts and file streams: exactly-once merges across stops and reruns."""

from __future__ import annotations

import datetime
import json
import os
import time
from decimal import Decimal

from millrace.functions.text import json_string
from millrace.sources.invoices import read_invoice_files
from millrace.streaming import streams, upserts
from millrace.streaming.keyed_table import KeyedTable, sum_by
from millrace.streaming.upserts import upsert_customer_year_revenue
from tests.conftest import lines_frame, words_frame

# Made-up retail files for the test.
FILES = {
    "a.csv": ["1,P1,MUG,2,01/05/2020 10:00:00,1.50,C1,UK", "broken"],
    "b.csv": ["2,P1,MUG,1,01/06/2020 10:00:00,1.50,C2,UK",
              "3,P2,LAMP,1,02/05/2019 10:00:00,10,C1,UK"],
    "c.csv": ["4,P1,MUG,-2,01/07/2020 10:00:00,1.50,C1,UK"],
}


def _land(folder, name, lines, when):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    os.utime(path, (when, when))


def _totals(table):
    return {(r.year, r.customer_id): r.amount for r in table.read().collect()}


WANT = {("2020", "C1"): Decimal("0"), ("2020", "C2"): Decimal("1.5"), ("2019", "C1"): Decimal("10")}


def test_stream_counts_each_file_once_across_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    now = time.time() - 1000
    _land(landing, "a.csv", FILES["a.csv"], now)
    _land(landing, "b.csv", FILES["b.csv"], now + 1)
    paths = [os.path.join(scratch, p) for p in ("table", "quarantine", "ckpt")]
    streams.customer_revenue_stream(spark, landing, *paths, files_per_batch=1).awaitTermination()
    # Restart with nothing new: no change.
    streams.customer_revenue_stream(spark, landing, *paths, files_per_batch=1).awaitTermination()
    _land(landing, "c.csv", FILES["c.csv"], now + 2)
    streams.customer_revenue_stream(spark, landing, *paths, files_per_batch=1).awaitTermination()
    table = KeyedTable(spark, paths[0], ["year", "customer_id"],
                       sum_by(["year", "customer_id"], ["amount"]))
    assert _totals(table) == WANT
    rejected = table.attached("quarantine").collect()
    assert [r.line for r in rejected] == ["broken"]


def test_replayed_micro_batch_is_skipped(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land(landing, "a.csv", FILES["a.csv"] + FILES["b.csv"] + FILES["c.csv"], time.time() - 10)
    table_path, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    streams.customer_revenue_stream(spark, landing, table_path, os.path.join(scratch, "q"),
                                    ckpt).awaitTermination()
    # Losing the stream's progress replays batch 0; the committed version stands.
    import shutil
    shutil.rmtree(ckpt)
    streams.customer_revenue_stream(spark, landing, table_path, os.path.join(scratch, "q"),
                                    ckpt).awaitTermination()
    table = KeyedTable(spark, table_path, ["year", "customer_id"],
                       sum_by(["year", "customer_id"], ["amount"]))
    assert table.versions() == [1] and _totals(table) == WANT


def test_keyword_stream(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land(landing, "t1.tsv", ["id\ttype\ttitle", "t1\tmovie\tDark Night"], time.time() - 20)
    _land(landing, "t2.tsv", ["t2\tshort\tnight of night"], time.time() - 10)
    streams.keyword_count_stream(spark, landing, words_frame(spark, ["of"]),
                                 os.path.join(scratch, "t"), os.path.join(scratch, "c"),
                                 files_per_batch=1).awaitTermination()
    table = KeyedTable(spark, os.path.join(scratch, "t"), ["keyword"],
                       sum_by(["keyword"], ["count"]))
    assert {r.keyword: r["count"] for r in table.read().collect()} == {"dark": 1, "night": 3}


def test_upsert_resumes_and_ignores_merged_files(spark, scratch):
    import datetime
    rows = []
    for day, (name, lines) in enumerate(FILES.items(), start=1):
        rows += [(name, datetime.datetime(2021, 1, day), ln) for ln in lines]
    lines = spark.createDataFrame(rows, "src_file string, loaded_at timestamp_ntz, line string")
    path = os.path.join(scratch, "cy")
    table = upsert_customer_year_revenue(spark, lines, path, max_batches=2)
    assert table.version() == 2
    table = upsert_customer_year_revenue(spark, lines, path)
    assert table.version() == 3 and _totals(table) == WANT
    table = upsert_customer_year_revenue(spark, lines, path)
    assert table.version() == 3 and _totals(table) == WANT


def test_compaction_keeps_table_and_ledger(spark, scratch):
    path = os.path.join(scratch, "kt")
    table = KeyedTable(spark, path, ["k"], sum_by(["k"], ["v"]), compact_every=3)
    for n in range(1, 8):
        delta = spark.createDataFrame([("a", 1), (f"k{n}", n)], "k string, v long")
        table.merge(delta, [f"f{n}"])
    got = {r.k: r.v for r in table.read().collect()}
    assert got == {"a": 7, **{f"k{n}": n for n in range(1, 8)}}
    assert sorted(r.src_file for r in table.ledger().collect()) == [f"f{n}" for n in range(1, 8)]
    pending = table.pending_files(spark.createDataFrame([("f3",), ("f9",)], "src_file string"))
    assert [r.src_file for r in pending.collect()] == ["f9"]


def test_stream_keeps_files_that_land_after_an_upsert(spark, scratch):
    """An upsert, a stream and a stream with a new checkpoint share one table."""
    landing, table = f"{scratch}/landing", f"{scratch}/table"
    os.makedirs(landing)

    def land(customer):
        with open(f"{landing}/{customer}.csv", "w", encoding="utf-8") as file:
            file.write(f"1,A,thing,2,01/02/2019 10:00:00,1.5,{customer},UK\n")

    def stream(checkpoint):
        streams.customer_revenue_stream(spark, landing, table, f"{scratch}/bad",
                                        f"{scratch}/{checkpoint}").awaitTermination()

    land("c1")
    upserts.upsert_customer_year_revenue(spark, read_invoice_files(spark, landing), table)
    land("c2")
    stream("first")
    land("c3")
    stream("second")
    totals = upserts.upsert_customer_year_revenue(
        spark, read_invoice_files(spark, landing), table).read()
    assert {(r.customer_id, float(r.amount)) for r in totals.collect()} == {
        ("c1", 3.0), ("c2", 3.0), ("c3", 3.0)}


def test_upsert_survives_a_date_with_rejected_lines_only(spark, scratch):
    good = "1,A,thing,2,01/02/2019 10:00:00,1.5,c1,UK"
    rows = [("a.csv", datetime.datetime(2020, 1, 1), "broken"),
            ("b.csv", datetime.datetime(2020, 1, 2), good)]
    lines = spark.createDataFrame(rows, "src_file string, loaded_at timestamp_ntz, line string")
    table = upserts.upsert_customer_year_revenue(spark, lines, f"{scratch}/t")
    assert [r.customer_id for r in table.read().collect()] == ["c1"]


def test_json_string_keeps_line_separators(spark):
    df = spark.createDataFrame([("a\u2028b\u0085c",)], "t string")
    assert json.loads(df.select(json_string("t")).first()[0]) == "a\u2028b\u0085c"


def test_empty_input_gives_empty_tables(spark, scratch):
    lines = lines_frame(spark, []).limit(0)
    assert upserts.upsert_customer_year_revenue(spark, lines, f"{scratch}/one").read().count() == 0
    rejected = lines_frame(spark, ["broken"])
    assert upserts.upsert_customer_year_revenue(spark, rejected, f"{scratch}/two").read().count() == 0
    papers = spark.createDataFrame([], "src_file string, id string, summary string")
    bags = upserts.upsert_paper_token_bags(spark, papers, words_frame(spark, ["the"]), f"{scratch}/three").read()
    assert bags.columns == ["id", "tokens", "size"] and bags.count() == 0
    for table in (streams.keyword_count_table, streams.customer_revenue_table, streams.top_customer_table):
        assert table(spark, f"{scratch}/four").read().count() == 0


def test_small_files_share_a_micro_batch(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for n in range(40):
        _land(landing, f"{n}.tsv", [f"t{n}\tmovie\tDark Night"], time.time() - 100 + n)
    streams.keyword_count_stream(spark, landing, words_frame(spark, ["of"]), f"{scratch}/t",
                                 f"{scratch}/c").awaitTermination()
    table = streams.keyword_count_table(spark, f"{scratch}/t")
    assert table.versions() == [1] and {r["count"] for r in table.read().collect()} == {40}


def test_many_versions_are_compacted_once(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", ["k"], sum_by(["k"], ["v"]), compact_every=3)
    rows = [(n, key, 1) for n in range(1, 11) for key in ("all", f"k{n}")]
    table.merge_many(spark.createDataFrame(rows, "version int, k string, v long"), {n: [f"f{n}"] for n in range(1, 11)})
    assert len(os.listdir(f"{scratch}/t/snapshots")) == 1
    assert {r.k: r.v for r in table.read().collect()} == {"all": 10, **{f"k{n}": 1 for n in range(1, 11)}}
    assert table.ledger().distinct().count() == 10


def test_many_small_files_are_looked_up_by_few_tasks(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for number in range(60):
        _land(landing, f"{number}.csv", FILES["c.csv"], time.time() - 1000)
    query = streams.customer_revenue_stream(
        spark, landing, *(os.path.join(scratch, name) for name in ("table", "quarantine", "ckpt")))
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(str(query.runId))
              for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages if stage) < 60

"""Property tests: the delimited codecs round-trip arbitrary fields, and
results do not depend on how input rows are spread over tasks."""

from __future__ import annotations

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from millrace.operators import retail as rt
from millrace.sources.delimited import decode_fields, encode_record
from millrace.sources.invoices import decoded_fields

# Field text: anything but line breaks, with the awkward characters made likely.
FIELD = st.text(alphabet=st.one_of(st.sampled_from(list(',"§ \r\tAé"')),
                                   st.characters(blacklist_categories=("Cs",),
                                                 blacklist_characters="\n")),
                max_size=12)
RECORDS = st.lists(st.lists(FIELD, min_size=8, max_size=8), min_size=1, max_size=20)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture,
                                           HealthCheck.too_slow])


def _csv_line(fields):
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    return buf.getvalue()


@SETTINGS
@given(records=RECORDS)
def test_csv_lines_written_by_python_decode_exactly(spark, records):
    lines = [(_csv_line(r),) for r in records]
    df = spark.createDataFrame(lines, "line string")
    got = [r.f for r in df.select(decoded_fields(F.col("line")).alias("f")).collect()]
    want = [list(next(csv.reader([ln]))) for (ln,) in lines]
    assert got == want


@SETTINGS
@given(records=RECORDS)
def test_staged_encoding_round_trips(spark, records):
    df = spark.createDataFrame([tuple(r) for r in records], ", ".join(f"c{i} string" for i in range(8)))
    encoded = df.select(encode_record([F.col(f"c{i}") for i in range(8)], "§").alias("line"))
    back = [r.f for r in encoded.select(decode_fields(F.col("line"), "§", 8).alias("f")).collect()]
    assert back == [list(r) for r in records]


def test_totals_do_not_depend_on_partitioning(spark, odd):
    lines = spark.read.parquet(f"{odd}/invoice_lines.parquet")
    one = sorted(rt.customer_year_revenue(rt.valid_lines(rt.checked_lines(lines.coalesce(1))))
                 .collect())
    many = sorted(rt.customer_year_revenue(rt.valid_lines(rt.checked_lines(
        lines.repartition(13, "line")))).collect())
    assert one == many


def test_scores_stay_in_range(spark, sf001):
    from millrace.plans import search
    for qid in (0, 7, 11, 19):
        for r in search.paper_jaccard_distances(spark, sf001, qid).collect():
            assert 0.0 <= r.distance <= 1.0 and 0.0 <= r.set_distance <= 1.0
        for r in search.paper_cosine_scores(spark, sf001, qid).collect():
            assert r.cosine is None or -1e-12 <= r.cosine <= 1.0 + 1e-12

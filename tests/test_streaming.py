"""Streaming jobs: late rows update old months, and restarts neither lose nor repeat rows."""

from __future__ import annotations

from decimal import Decimal

from caredq.operators import claims as ops
from caredq.operators import checks as chk
from caredq.streaming import jobs

SCHEMA = "billing_id string, claim_id string, claim_billing_date string, billed_amount decimal(18,2), " \
         "paid_amount decimal(18,2), claim_status string"


def _frame(spark, rows):
    return spark.createDataFrame([(b, c, d, Decimal(x), Decimal(y), s) for b, c, d, x, y, s in rows], SCHEMA)


def _wave(spark, rows, folder):
    _frame(spark, rows).write.mode("append").parquet(folder)


def test_trend_and_quarantine_across_restarts(spark, scratch):
    src, ck1, ck2, table, quarantine = (f"{scratch}/{n}" for n in ("src", "ck1", "ck2", "table", "q"))
    # Made-up claims arriving in three waves; the last wave is late for January.
    waves = [
        [("B1", "C1", "05-01-2024 10:00", 100, 120, "Denied"), ("B2", "C2", "2024-02-03", 50, 10, "Paid")],
        [("B3", "C3", "07-02-2024", 10, 10, "Denied"), ("B4", "C4", "junk", 5, 9, "Paid")],
        [("B5", "C5", "31-01-2024 23:59", 70, 80, "Paid"), ("B1", "C1", "05-01-2024 10:00", 100, 120, "Denied")],
    ]
    everything = []
    for rows in waves:
        _wave(spark, rows, src)
        everything += rows
        jobs.start_denial_trend(spark, src, spark.createDataFrame([], SCHEMA).schema, ck1, table).awaitTermination()
        jobs.start_overpaid_quarantine(spark, src, spark.createDataFrame([], SCHEMA).schema, ck2,
                                       quarantine).awaitTermination()
    # A rerun with nothing new changes nothing.
    jobs.start_denial_trend(spark, src, spark.createDataFrame([], SCHEMA).schema, ck1, table).awaitTermination()
    jobs.start_overpaid_quarantine(spark, src, spark.createDataFrame([], SCHEMA).schema, ck2, quarantine).awaitTermination()
    batch = _frame(spark, everything)
    assert jobs.read_denial_trend(spark, table).collect() == ops.denial_trend(batch).collect()
    expected = chk.row_check("overpaid_claims").flagged(batch)
    assert sorted(jobs.read_quarantine(spark, quarantine).collect()) == sorted(expected.collect())
    trend = {r.month: r for r in jobs.read_denial_trend(spark, table).collect()}
    assert trend["2024-01"].total_claims == 3 and trend["2024-01"].denied_claims == 2


def test_quarantine_can_be_read_before_the_first_row(spark, scratch):
    # Made-up claims, none of them overpaid.
    schema = spark.createDataFrame([], SCHEMA).schema
    _wave(spark, [("B1", "C1", "2024-01-05", 100, 20, "Paid")], f"{scratch}/src")
    jobs.start_overpaid_quarantine(spark, f"{scratch}/src", schema, f"{scratch}/ck", f"{scratch}/q").awaitTermination()
    assert jobs.read_quarantine(spark, f"{scratch}/q", schema).collect() == []

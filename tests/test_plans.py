"""Plan shapes that matter at scale: no Python in hot paths, no nested-loop joins,
no single-task windows, pushed-down scans, and results independent of partitioning."""

from __future__ import annotations

import pytest

from caredq.operators.sequence import number_rows
from caredq.plans import claims as pc
from caredq.plans import quality as pq
from caredq.plans import runlog as pr
from pyspark.sql import functions as F


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [pq.dq_scorecard, pq.orphan_encounters, pc.provider_efficiency, pc.denial_trend,
                                 pq.broken_references, pr.log_agent_latency, pc.denial_claim_chain])
def test_no_python_or_nested_loops(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "BroadcastNestedLoopJoin" not in text and "CartesianProduct" not in text


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = pq.overpaid_claims(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(paid_amount), IsNotNull(billed_amount)" in text
    assert "claim_billing_date" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_numbering_independent_of_partitions(spark, sf001):
    runs = spark.read.parquet(f"{sf001}/agent_runs.parquet").select("run_id", F.col("total_latency_s"))
    order = [F.col("total_latency_s").asc_nulls_last(), F.col("run_id")]
    a = number_rows(runs, order, partitions=1).orderBy("seq").collect()
    b = number_rows(runs.repartition(7), order, partitions=13).orderBy("seq").collect()
    assert [r.seq for r in a] == list(range(1, len(a) + 1))
    assert [(r.seq, r.run_id) for r in a] == [(r.seq, r.run_id) for r in b]


def test_scores_independent_of_partitioning(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(pq.dq_scorecard(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == sorted(pq.dq_scorecard(spark, sf001).collect())


def test_orphan_listing_does_not_shuffle_encounters(spark, sf001):
    text = plan_text(pq.orphan_encounters(spark, sf001))
    assert "BroadcastHashJoin" in text
    shuffles = [line for line in text.splitlines() if "Exchange" in line and "BroadcastExchange" not in line]
    assert not shuffles


def test_trend_reads_only_two_columns(spark, sf001):
    text = plan_text(pc.denial_trend(spark, sf001))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert schema.startswith("struct<claim_billing_date:string,claim_status:string>")


def test_scorecard_scans_each_table_for_stats_once(spark, sf001):
    text = plan_text(pq.dq_scorecard(spark, sf001))
    full_scans = [line for line in text.splitlines() if "FileScan parquet" in line and "registration_date" in line]
    assert len(full_scans) == 1  # patients, all columns, once


def test_context_window_is_bucketed(spark, sf001):
    from caredq.plans import audit as pa
    text = pa.conversation_context(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    window_lines = [line for line in text.splitlines() if "Window [" in line]
    history = [line for line in window_lines if "collect_list" in line]
    assert history and all("windowspecdefinition(_bucket" in line for line in history)
    # The only other window runs over one row per partition (the numbering offsets).
    assert all("_part" in line for line in window_lines if line not in history)


def test_joins_broadcast_only_measured_sides(spark, sf001):
    """The static plan shuffles both sides; adaptive execution turns a join into a
    broadcast only after measuring the smaller side's shuffle output."""
    df = pc.department_costs(spark, sf001)
    assert "BroadcastExchange" not in plan_text(df)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in final
    assert "BroadcastHashJoin" in final


def test_trend_parses_each_date_once(spark, sf001):
    from caredq.functions.dates import DATE_TEXT_SHAPES
    text = plan_text(pc.denial_trend(spark, sf001))
    assert text.count("RLIKE") == len(DATE_TEXT_SHAPES)

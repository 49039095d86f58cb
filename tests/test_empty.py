"""Every job runs on an empty warehouse (same schemas, no rows) and gives the stated empty results."""

from __future__ import annotations

import pytest

from caredq.__main__ import jobs
from conftest import PROJECT_TABLES


@pytest.fixture(scope="module")
def empty_dir(spark, sf0001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty-warehouse"))
    for t in PROJECT_TABLES:
        spark.read.parquet(f"{sf0001}/{t}.parquet").limit(0).write.parquet(f"{folder}/{t}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(jobs()))
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    jobs()[name](spark, empty_dir).collect()


def test_empty_results(spark, empty_dir):
    all_jobs = jobs()
    card = {r.table: r for r in all_jobs["dq_scorecard"](spark, empty_dir).collect()}
    assert all(r.completeness_score == 0.0 and r.anomaly_score == 100.0 and r.dqi_score == 30.0
               for r in card.values())
    capped = all_jobs["dqi_scorecard_capped"](spark, empty_dir).collect()
    assert all(r.completeness_score == 100.0 and r.dqi_score == 100.0 for r in capped)
    overall = all_jobs["dq_overall"](spark, empty_dir).first()
    assert overall.overall_score == 30.0 and overall.total_rows == 0 and overall.tables == 4
    assert all_jobs["billing_histogram"](spark, empty_dir).count() == 0
    assert all_jobs["billed_amount_quantiles_approx"](spark, empty_dir).count() == 0
    kpi = all_jobs["claims_kpi"](spark, empty_dir).first()
    assert (kpi.total_billed, kpi.total_paid, kpi.denial_rate) == (0.0, 0.0, 0.0)
    summary = all_jobs["log_summary"](spark, empty_dir).first()
    assert (summary.runs, summary.success_pct, summary.avg_latency_s, summary.tokens_in_total) == (0, 0.0, 0.0, 0)
    stats = all_jobs["log_token_stats"](spark, empty_dir).first()
    assert stats.rows == 0 and stats.in_out_ratio is None
    nulls = all_jobs["profile_nulls"](spark, empty_dir).collect()
    assert nulls and all(r.row_count == 0 and r.null_count == 0 for r in nulls)


def test_landing_empty_input_counts_zero(spark, scratch):
    from caredq.sources.ingest import land_table
    no_rows = spark.createDataFrame([], "a string, b int")
    no_partitions = spark.createDataFrame(spark.sparkContext.emptyRDD(), "a string, b int")
    for i, df in enumerate((no_rows, no_partitions)):
        path, rows = land_table(df, f"{scratch}/t{i}")
        assert rows == 0 and spark.read.parquet(path).count() == 0

"""Run-log and claims statistics on a few rows whose results are worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from caredq.operators import claims as cl
from caredq.operators import relations as rel
from caredq.operators import runlog as rl
from caredq.streaming import jobs


def _event(kind, name, latency, status, ts, tokens=(None, None), cost=None):
    agent, tool = (name, None) if kind == rl.LLM_CALL else (None, name)
    return kind, agent, tool, latency, None, *tokens, cost, status, None, ts


# Made-up runs: one without a provider or latency, one with an empty provider and no events.
RUNS = [
    ("r1", None, "a", "m1", 2.0, 1, 1, 100, 50, None, [
        _event(rl.LLM_CALL, "planner", 0.5, "ok", 1000.0, (100, 50), 0.25),
        _event(rl.TOOL_CALL, "sql", 0.25, "error", 1001.0)]),
    ("r2", None, None, None, None, None, None, None, None, None, []),
    ("r3", "v2", "a", None, 5.0, 2, 0, 300, 50, None, [
        _event(rl.LLM_CALL, "planner", 1.5, "error", 0.0),
        _event(rl.LLM_CALL, "writer", 0.1236, None, 500.0, (0, 0))]),
    ("r4", None, "", None, 1.0, 0, 0, 10, None, None, None),
    ("r5", None, "a", None, 1.0, 0, 0, None, None, None, []),
]
PROVIDERS = [("", 1, 1.0, 1.0, 1.0, 0, 100.0), ("a", 3, 2.67, 1.0, 5.0, 2, 33.3), ("unknown", 1, 0.0, 0.0, 0.0, 0, 100.0)]


@pytest.fixture(scope="module")
def runs(spark):
    return rl.runs(spark.createDataFrame(RUNS, rl.RUN_SCHEMA))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_summary_and_facets(runs):
    assert _rows(rl.summary(runs)) == [(5, 2, 60.0, 1.8, 410, 100)]
    assert _rows(rl.facets(runs)) == [("model", "m1"), ("model", "unknown"), ("provider", ""), ("provider", "a"),
                                      ("provider", "unknown")]


def test_series_follow_the_first_event_time(runs):
    # r3's first event has the time 0, so its second one counts; runs without a time come last.
    assert _rows(rl.latency_series(runs).select("seq", "run_id", "total_latency_s").orderBy("seq")) == [
        (1, "r3", 5.0), (2, "r1", 2.0), (3, "r2", 0.0), (4, "r4", 1.0), (5, "r5", 1.0)]
    assert _rows(rl.token_series(runs).select("seq", "run_id", "tokens_in").orderBy("seq")) == [(1, "r3", 300), (2, "r1", 100)]
    assert _rows(rl.token_stats(runs)) == [(200.0, 50.0, 4.0, 2)]


def test_agents_tools_and_providers(runs):
    events = rl.events(runs)
    assert _rows(rl.agent_latency(events)) == [("planner", 1.0, 0.5, 1.5, 2), ("writer", 0.124, 0.124, 0.124, 1)]
    assert _rows(rl.agent_errors(events)) == [("planner", 2, 1, 50.0), ("writer", 1, 0, 0.0)]
    assert _rows(rl.tool_stats(events)) == [("sql", 1, 0.25, 1)]
    assert _rows(rl.provider_stats(runs)) == PROVIDERS


def test_filters_and_rollup(spark, runs):
    failed = rl.RunFilter(provider="a", errors_only=True)
    assert sorted(r.run_id for r in rl.run_listing(runs, failed).collect()) == ["r1", "r3"]
    assert sorted((r.run_id, r.event_index, r.agent, r.status) for r in rl.filtered_events(runs, failed).collect()) == [
        ("r1", 0, "planner", "ok"), ("r1", 1, "sql", "error"), ("r3", 0, "planner", "error"), ("r3", 1, "writer", "ok")]
    assert sorted(_rows(rl.rollup(spark.createDataFrame(RUNS, rl.RUN_SCHEMA)))) == [
        ("r1", 1, 1, 100, 50, 0.25), ("r2", 0, 0, None, None, None), ("r3", 2, 0, None, None, None),
        ("r4", 0, 0, None, None, None), ("r5", 0, 0, None, None, None)]


def test_provider_stream_goes_on_after_a_restart(spark, scratch):
    source, checkpoint, table = (f"{scratch}/{n}" for n in ("runs", "checkpoint", "table"))
    schema = spark.createDataFrame([], rl.RUN_SCHEMA).schema
    for wave in (RUNS[:2], RUNS[2:], []):
        if wave:
            spark.createDataFrame(wave, schema).write.mode("append").parquet(source)
        jobs.start_provider_stats(spark, source, schema, checkpoint, table).awaitTermination()
    assert _rows(jobs.read_provider_stats(spark, table)) == PROVIDERS


@pytest.fixture(scope="module")
def claims(spark):
    # Made-up claims; the last two break the claim contract.
    rows = [("B1", "P1", "E1", "Plan A", "Paid", 100, 80), ("B2", "P1", "E1", "Plan A", "Denied", 50, 0),
            ("B3", "P2", "E2", None, "Denied", 30, None), ("B4", "P2", None, "Plan A", None, None, -5)]
    rows = [(*r[:5], *(None if x is None else Decimal(x) for x in r[5:])) for r in rows]
    return spark.createDataFrame(rows, "billing_id string, patient_id string, encounter_id string, insurance_provider string, "
                                       "claim_status string, billed_amount decimal(18,2), paid_amount decimal(18,2)")


@pytest.fixture(scope="module")
def encounters(spark):
    # Made-up encounters; E1 was delivered twice.
    rows = [("E1", "D1", "P1", "Cardiology"), ("E1", "D1", "P1", "Cardiology"), ("E2", "D1", "P2", "Cardiology"),
            ("E3", "D2", "P1", "Neurology"), ("E4", None, None, None)]
    return spark.createDataFrame(rows, "encounter_id string, provider_id string, patient_id string, department string")


def test_sources_side_by_side(claims):
    found = rel.source_reconcile({"warehouse": claims, "live": claims.where("billing_id = 'B1'")})
    assert sorted(_rows(found)) == [("live", 1, 100.0, 100.0, 100.0, 1, 0), ("warehouse", 4, 30.0, 100.0, 60.0, 2, 2)]


def test_claim_totals(claims):
    assert _rows(cl.claims_kpi(claims).drop("period_label")) == [(180.0, 75.0, 0.5)]
    assert _rows(cl.claim_status_counts(claims)) == [("Denied", 2), ("Paid", 1), (None, 1)]
    assert {r[0]: r[1:] for r in _rows(cl.cost_per_encounter(claims))} == {"E1": (150, 80), "E2": (30, None), None: (None, -5)}


def test_departments_and_providers(claims, encounters):
    # Encounter rows count as delivered: (150 + 150 + 30) / 3.
    assert _rows(rel.department_costs(encounters, claims)) == [("Cardiology", 3, 110.0)]
    found = {r[0]: tuple(map(round, r[1:])) for r in _rows(rel.provider_distinct_counts_approx(encounters, claims))}
    assert found == {"D1": (2, 3, 2), "D2": (1, 0, 1), None: (1, 0, 0)}

"""Every job that states its result as reference SQL matches it on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import pytest

from caredq.plans import audit, care, claims, delivery, quality, revenue, runlog, warehouse
from conftest import duck_for
from frames import assert_same

MODULES = (claims, quality, runlog, audit, warehouse, care, revenue, delivery)


def _pairs():
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                yield pytest.param(mod, attr[:-4].lower(), id=f"{mod.__name__.split('.')[-1]}.{attr[:-4].lower()}")


@pytest.mark.parametrize("mod,name", list(_pairs()))
def test_matches_reference_sql(spark, sf001, duck001, mod, name):
    got = getattr(mod, name)(spark, sf001).toPandas()
    expected = duck001.sql(getattr(mod, name.upper() + "_SQL")).df()
    assert_same(got, expected)


ODD_CASES = ("denial_trend", "billing_histogram", "los_histogram", "cost_per_encounter", "provider_efficiency",
             "department_costs", "denial_claim_chain", "dq_scorecard", "dq_overall", "orphan_encounters",
             "age_dob_mismatch", "broken_references", "dq_scorecard_all_tables", "log_latency_series",
             "log_provider_stats", "answer_confidence", "conversation_context", "prompt_fingerprint_counts",
             "claims_ingest", "run_log_rollup", "check_summary", "sql_table_refs", "sql_column_refs",
             "request_routing", "sql_answer_audit", "claim_contract_violations", "claim_contract_summary",
             "profile_nulls", "profile_numeric", "reply_json_extract", "stay_readmission_audit",
             "patient_identity_map", "warehouse_quality_gate", "claims_wide", "assistant_quality_report",
             "denial_recovery", "unbilled_care", "defect_sources")


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables_match_reference_sql(spark, odd_dir, name):
    mod = next(m for m in MODULES if hasattr(m, name.upper() + "_SQL"))
    got = getattr(mod, name)(spark, odd_dir).toPandas()
    expected = duck_for(odd_dir).sql(getattr(mod, name.upper() + "_SQL")).df()
    assert_same(got, expected)

"""Comparing deliveries, tracing defects, finding keys, releasing and predicting, on small tables.

All rows here are made up for the tests.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from caredq.operators import changes, keys, release, risk
from caredq.sources.ingest import may_hold_line_breaks, read_csv_text
from caredq.sources.warehouse import read_tables


@pytest.mark.parametrize("limit", [0, 10**6])
def test_changes_between_deliveries(spark, limit):
    schema = "id string, a string, b int"
    old = spark.createDataFrame([("1", "x", 1), ("1", "x", 1), ("2", None, 2), ("3", "y", None), ("4", "z", 4)], schema)
    new = spark.createDataFrame([("1", "x", 1), ("2", " ", 2), ("3", None, 3), ("5", "z", 4), ("5", "z", 4)], schema)
    tell = lambda a, b: sorted(tuple(r) for r in changes.table_changes(a, b, "id", limit).collect())
    assert tell(old, new) == [("2", "changed", ["a"]), ("3", "changed", ["a", "b"]), ("4", "removed", []), ("5", "added", [])]
    assert tell(new, old) == [("2", "changed", ["a"]), ("3", "changed", ["a", "b"]), ("4", "added", []), ("5", "removed", [])]
    assert tell(old, old) == []


def test_keys_are_found_by_values_alone(spark):
    people = spark.createDataFrame([("p1", "Ann", "x"), ("p2", "Bo", "x"), ("p2", "Bo", "x"), ("p3", None, "x")], "k string, n string, c string")
    visits = spark.createDataFrame([(f"v{i}", f"p{i % 2 + 1}" if i else "P1", "x", i) for i in range(12)], "v string, who string, c string, i int")
    found = {tuple(r)[:6] for r in keys.join_keys({"people": people, "visits": visits}).collect()}
    assert found == {("visits", "who", "people", "k", 12, 11)}
    assert keys.join_keys({"people": people, "visits": visits}, min_share=0.95).count() == 0


def test_declared_keys_are_found_in_the_warehouse(spark, sf001):
    found = {(r.child_table, r.child_column, r.parent_table, r.parent_column): r.declared
             for r in keys.join_keys(read_tables(spark, sf001), min_share=0.9).collect()}
    # Claim ids come several times where a claim was billed twice, so they are no parent.
    assert found[("encounters", "patient_id", "patients", "patient_id")] and found[("lab_tests", "encounter_id", "encounters", "encounter_id")]
    assert not found[("claims_and_billing", "patient_id", "patients", "patient_id")]


def test_released_traits_are_shared_by_k_patients(spark, sf001):
    t = read_tables(spark, sf001, ("encounters", "patients"))
    for k in (5, 40):
        out = release.research_release(t["encounters"], t["patients"], k, "made-up secret")
        fewest = out.groupBy(*release.TRAITS).agg(F.count_distinct("patient_key").alias("n")).agg(F.min("n")).first()[0]
        assert fewest >= k
    ids = t["patients"].select("patient_id", *[release.pseudonym("patient_id", s).alias(s) for s in ("a", "b")]).collect()
    assert len({r.a for r in ids} | {r.b for r in ids}) == 2 * len(ids)


def test_rare_traits_lose_the_state_first_and_the_visit_last(spark):
    people = [(f"P{i}", f"0{i % 8 + 1}-01-1987", " Male", "ny ") for i in range(5)]
    people += [(f"Q{i}", "01-01-1982", "MALE", state) for i, state in enumerate(["ca", "ca", "tx", "wa", None])]
    people += [("R1", "01-01-1950", "female", "ny"), ("R2", None, None, None), ("S1", "01-01-1987", "male", "NY")]
    patients = spark.createDataFrame(people, "patient_id string, dob string, gender string, state string")
    visits = [(f"E{p[0]}{i}", p[0], "01-02-2024", "ER", "I10", 1) for p in people if p[0] != "S1" for i in range(2)]
    enc = spark.createDataFrame(visits + visits[:3] + [("E0", "nobody", "01-02-2024", "ER", "I10", 1)],
                                "encounter_id string, patient_id string, visit_date string, department string, diagnosis_code string, length_of_stay int")
    got = release.research_release(enc, patients, 5).groupBy(*release.TRAITS, "visit_year").count().collect()
    assert sorted(map(str, map(tuple, got))) == ["(1980, 'male', 'NY', 2024, 10)", "(1980, 'male', None, 2024, 10)"]


def risk_tables(spark, changed=False):
    """Claims of which one insurer refuses most and the other few."""
    rng = random.Random(3)
    rows = []
    for i in range(3000):
        insurer = rng.choice(["Strict", "Kind "])
        refused = rng.random() < (0.8 if insurer == "Strict" else 0.1)
        status = "pending" if i % 7 == 0 else " Denied" if refused else rng.choice(["Paid", "partially paid "])
        own = changed and (i % 7 == 0 or i % 10 == 0)
        rows.append((f"B{i}", f"E{i % 900}", insurer, "card", "01-02-2024", 100.0, 7.0 if own else 1.0, status, "late" if own else None))
    claims = spark.createDataFrame(rows, "billing_id string, encounter_id string, insurance_provider string, payment_method string, "
                                         "claim_billing_date string, billed_amount double, paid_amount double, claim_status string, denial_reason string")
    empty = {name: spark.createDataFrame([], ", ".join(f"{c} {'int' if c == 'age' else 'boolean' if c == 'inhouse' else 'string'}" for c in columns))
             for name, columns in risk.KNOWN.items()}
    child = {name: spark.createDataFrame([("X1", "E1")], "id string, encounter_id string") for name in ("diagnoses", "procedures")}
    return {"claims_and_billing": claims, **empty, **child}


def test_risk_is_learned_without_the_outcome(spark):
    # A session that has observed a query can't be sent to executors.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    tables = risk_tables(spark)
    got = {r.billing_id: r for r in risk.denial_risk(tables).collect()}
    truth = {r.billing_id: "denied" in r.claim_status.lower() for r in tables["claims_and_billing"].collect()}
    assert len(got) == sum(i % 7 == 0 or i % 10 == 0 for i in range(3000))
    held = [r for r in got.values() if r.held_out]
    loss = lambda p: -sum(math.log(p(r) if truth[r.billing_id] else 1 - p(r)) for r in held) / len(held)
    share = sum(truth[r.billing_id] for r in held) / len(held)
    assert loss(lambda r: r.denial_probability) < 0.8 * loss(lambda r: share)
    again = {r.billing_id: r for r in risk.denial_risk(risk_tables(spark, changed=True)).collect()}
    assert all(math.isclose(got[b].denial_probability, again[b].denial_probability, abs_tol=1e-9) for b in got)


def test_risk_without_both_outcomes_is_the_share(spark):
    tables = risk_tables(spark)
    claims = tables["claims_and_billing"]
    paid = risk.denial_risk(tables | {"claims_and_billing": claims.where("lower(claim_status) not like '%denied%'")})
    assert {r[0] for r in paid.select("denial_probability").distinct().collect()} == {0.0}
    waiting = risk.denial_risk(tables | {"claims_and_billing": claims.where("claim_status = 'pending'")})
    assert {r[0] for r in waiting.select("denial_probability").distinct().collect()} == {0.5}


def test_large_csv_files_are_split_unless_values_hold_line_breaks(spark, scratch):
    plain, broken = f"{scratch}/plain.csv", f"{scratch}/broken.csv"
    with open(plain, "w") as f:
        f.write("a,b\n" + '"x, ""y""",1\n' * 200_000)
    with open(broken, "w") as f:
        f.write('a,b\n"x\ny",1\nz,2\n')
    assert not may_hold_line_breaks(spark, plain) and may_hold_line_breaks(spark, broken)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500000")
    try:
        rows = read_csv_text(spark, plain)
        assert rows.rdd.getNumPartitions() > 3 and rows.where("a = 'x, \"y\"'").count() == 200_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [tuple(r) for r in read_csv_text(spark, broken).collect()] == [("x\ny", "1"), ("z", "2")]

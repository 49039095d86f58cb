"""Jobs on whole deliveries, money and patients, on small tables with stated results.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caredq.operators import gate, identity, revenue, stays, wide
from caredq.operators.assistant import quality_report
from caredq.operators.relations import InvalidJoin
from caredq.plans import delivery
from caredq.sources.uploads import import_uploads
from caredq.sources.warehouse import EDGES, read_tables


def test_readmissions_look_back_thirty_days_at_the_same_patient(spark):
    rows = [
        ("E1", "P1", "01-01-2024", "05-01-2024", 4, False),
        ("E2", "P1", "04-02-2024", "04-02-2024", 1, False),   # 30 days later, recorded as no readmission
        ("E3", "P1", "06-03-2024", None, None, False),        # 31 days after that
        ("E4", "P1", "05-01-2024", "01-01-2024", 3, True),    # leaves before it begins; its discharge is ignored
        ("E5", "P2", "02-02-2024", "03-02-2024", 1, None),
        ("E6", None, "03-02-2024", "03-02-2024", 0, True),
        ("E7", "P2", "pending", "10-02-2024", 2, True),
        ("E8", "P2", "2024-02-11", "12-02-2024", 1, True),    # a discharge without a visit date counts
        ("E8", "P2", "2024-02-11", "12-02-2024", 1, True),
        ("E9", "p1", "06-01-2024", None, None, None),         # another patient: case counts
    ]
    enc = spark.createDataFrame(rows, "encounter_id string, patient_id string, visit_date string, discharge_date string, "
                                      "length_of_stay int, readmitted_flag boolean")
    got = {r[0]: tuple(r)[1:] for r in stays.stay_readmission_audit(enc).collect()}
    assert got == {
        "E1": (4, True, None, False, True), "E2": (0, False, 30, True, False), "E3": (None, None, None, False, True),
        "E4": (None, None, None, False, False), "E5": (1, True, None, False, None), "E6": (0, True, None, None, None),
        "E7": (None, None, None, None, None), "E8": (1, True, 1, True, True), "E9": (None, None, None, False, None)}


def test_a_patient_has_one_row_a_day_before_looking_back(spark):
    day = dt.date(2024, 1, 1)
    rows = [("P_HOT", day + dt.timedelta(i % 40), day + dt.timedelta(i % 40)) for i in range(4000)]
    found = stays.days_since_discharge(spark.createDataFrame(rows, "patient_id string, visit date, discharge date"))
    assert sorted((r.visit, r.days) for r in found.collect()) == [(day + dt.timedelta(i), 1) for i in range(1, 40)]


def test_people_match_on_cleaned_names_and_dates(spark):
    rows = [("P3", "Ann", "Lee", "05-03-1980"), ("P1", " ANN ", "lee ", "1980-03-05"), ("P2", "Ann", "Lée", "05-03-1980"),
            ("P4", " ", "Lee", "05-03-1980"), ("P5", " ", "Lee", "05-03-1980"), ("P6", "Bo", "Ek", "31-02-1980"),
            ("P7", "Bo", "Ek", None), ("P8", None, None, "01-01-1990"), ("P9", "Ann", "Lee", "5-3-1980 10:30")]
    got = {r[0]: tuple(r)[1:] for r in identity.identity_map(
        spark.createDataFrame(rows, "patient_id string, first_name string, last_name string, dob string")).collect()}
    assert got == {p: ("P1", 3) for p in ("P1", "P3", "P9")} | {p: (p, 1) for p in ("P2", "P4", "P5", "P6", "P7", "P8")}


def test_costs_and_bills_of_an_encounter_do_not_multiply(spark):
    enc = spark.createDataFrame([("E1", "ER"), ("E1", "ER"), ("E2", None), ("E3", "ER")], "encounter_id string, department string")
    money = "encounter_id string, {} string, {} decimal(18,2)"
    D = Decimal
    pro = spark.createDataFrame([("E1", "X1", D(10)), ("E1", "X2", D(5)), ("E1", "X2", D(5)), ("E3", "X3", D(7)), (None, "X4", D(9))],
                                money.format("procedure_id", "procedure_cost"))
    med = spark.createDataFrame([("E1", "M1", D(2)), ("E2", "M2", D(3)), ("E2", "M3", None), ("E9", "M4", D(3))],
                                money.format("medication_id", "cost"))
    cl = spark.createDataFrame([("E1", "B1", D(4)), ("E1", "B2", D(4)), ("E1", "B2", D(4)), ("E1", "B3", None), ("E3", "B4", D(7))],
                               money.format("billing_id", "billed_amount"))
    got = sorted(tuple(r) for r in revenue.unbilled_care(enc, pro, med, cl).collect())
    assert got == [("E1", "ER", D(17), D(8), D(9), 3), ("E2", None, D(3), D(0), D(3), 0)]


def test_denials_take_one_insurer_each(spark):
    schema = ("claim_id string, denial_id string, denial_reason_code string, denied_amount decimal(18,2), denial_date string, "
              "appeal_filed boolean, appeal_status string, appeal_resolution_date string, final_outcome string")
    D = Decimal
    rows = [("C1", "D1", "CO-1", D(10), "01-01-2024", True, " Won", "11-01-2024", "Paid"),
            ("C1", "D1", "CO-1", D(10), "01-01-2024", True, " Won", "11-01-2024", "Paid"),
            ("C1", "D2", "CO-1", D(5), "01-01-2024", True, "lost", "2024-01-21", "Written Off"),
            ("C9", "D3", None, None, "x", False, None, "11-01-2024", " paid ")]
    claims = spark.createDataFrame([("C1", "B2", "Acme"), ("C1", "B1", None), ("C2", "B3", "Acme")],
                                   "claim_id string, billing_id string, insurance_provider string")
    got = {r[1]: tuple(r) for r in revenue.denial_recovery(spark.createDataFrame(rows, schema), claims).collect()}
    assert got == {"CO-1": (None, "CO-1", 2, D(15), 2, 1, 1, D(10), 15.0), None: (None, None, 1, D(0), 0, 0, 0, D(0), None)}


def test_wide_join_keeps_every_claim_and_refuses_other_paths(spark, odd_dir):
    tables = read_tables(spark, odd_dir)
    claims = tables["claims_and_billing"]
    assert wide.claims_wide(tables).count() == claims.select("billing_id").distinct().count()
    for parents in ({"providers": {}}, {"denials": {}}, {"encounters": {"denials": {}}}):
        with pytest.raises(InvalidJoin, match="INVALID_JOIN"):
            wide.with_parents(claims, "claims_and_billing", tables, parents)


@pytest.mark.parametrize("limit", [0, 10**6])
def test_trusted_and_quarantined_records_are_the_distinct_rows(spark, odd_dir, scratch, monkeypatch, limit):
    monkeypatch.setattr(gate.unmatched_keys, "__defaults__", (EDGES, limit))
    report = {r.table_name: tuple(r)[1:] for r in delivery.split_warehouse(spark, odd_dir, scratch).collect()}
    for name, rows in read_tables(spark, odd_dir).items():
        trusted, held = delivery.read_trusted(spark, scratch, name), delivery.read_quarantined(spark, scratch, name)
        assert report[name] == (rows.distinct().count(), trusted.count(), held.count())
        assert trusted.columns == rows.columns and held.columns == [*rows.columns, "reasons"]
        assert trusted.unionByName(held.drop("reasons")).exceptAll(rows.distinct()).isEmpty()
        assert held.where(F.size("reasons") == 0).isEmpty()


def test_uploads_are_accepted_one_by_one(spark, scratch):
    folder = f"{scratch}/in"
    head = "billing_id,{},paid_amount,claim_status,denial_reason,note\n"
    files = {
        "good one.csv": head.format("billed_amount") + 'B1,10.50,n/a," DENIED","a, ""b""\nc ",x\nB1,10.50,n/a," DENIED",,x\n',
        "Upper.csv": head.format("billed_amount").upper() + "B2,1e3,12x,Paid,  spaced ,\n",
        "lacks.csv": head.format("amount") + "B3,1,1,Paid,,\n",
        "header_only.csv": head.format("billed_amount"),
        "nothing.csv": "",
    }
    import os
    os.makedirs(folder)
    for name, text in files.items():
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
    got = {r[0]: tuple(r)[1:] for r in import_uploads(spark, folder, f"{scratch}/out").collect()}
    nothing = (None,) * 4
    assert got == {"good one.csv": ("accepted", [], 2, 21.0, 0.0, 1.0), "Upper.csv": ("accepted", [], 1, 1000.0, 0.0, 0.0),
                   "lacks.csv": ("missing_columns", ["billed_amount"], *nothing),
                   "header_only.csv": ("empty", [], *nothing), "nothing.csv": ("empty", [], *nothing)}
    from caredq.sources.warehouse import read_table
    table = read_table(spark, f"{scratch}/out", "claims_and_billing")
    assert dict(table.dtypes)["billed_amount"] == "decimal(18,2)"
    assert sorted((r.file_name, r.claim_status, r.denial_reason) for r in table.where("denial_reason is not null").collect()) == [
        ("Upper.csv", "Paid", "  spaced "), ("good one.csv", " DENIED", 'a, "b"\nc ')]


def test_runs_count_once_however_many_answers_they_have(spark, sf0001):
    log = spark.read.parquet(f"{sf0001}/agent_runs.parquet")
    answers = spark.read.parquet(f"{sf0001}/sql_answers.parquet")
    some = log.select("run_id").distinct().limit(3)
    more = answers.limit(40).drop("run_id").crossJoin(some)
    once = quality_report(log, answers.limit(0), {"patients": ["patient_id"]})
    often = quality_report(log.unionByName(log), more, {"patients": ["patient_id"]})
    keep = ["provider", "model", "prompt_version", "runs", "error_runs", "avg_latency_s", "cost_usd"]
    rounded = lambda df: sorted((*r[:5], round(r[5], 6), round(r[6], 6)) for r in df.select(*keep).collect())
    assert rounded(once) == rounded(often)
    assert often.agg(F.sum("answers")).first()[0] == 120 and once.where("avg_confidence is not null").isEmpty()

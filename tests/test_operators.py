"""Operators used by the jobs but reachable on their own: joins, uploads, KPI comparison, rules."""

from __future__ import annotations

from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from caredq.operators import claims as ops
from caredq.operators import contracts as con
from caredq.operators import relations as rel
from caredq.operators.checks import row_check
from caredq.sources.ingest import read_csv_text
from caredq.sources.warehouse import read_tables


def test_related_join_follows_declared_edges(spark, sf0001):
    t = read_tables(spark, sf0001)
    chain = rel.related_join(t, ["denials", "claims_and_billing", "encounters"],
                             columns={"denials": ["denial_id", "claim_id"],
                                      "claims_and_billing": ["claim_id", "billing_id", "encounter_id"],
                                      "encounters": ["encounter_id", "department"]})
    expected = rel.denial_claim_chain(t["denials"], t["claims_and_billing"], t["encounters"], t["patients"])
    assert chain.count() == expected.count()
    with pytest.raises(rel.InvalidJoin):
        rel.related_join(t, ["denials", "encounters"])


def test_related_join_of_whole_tables(spark, sf0001):
    t = read_tables(spark, sf0001)
    chain = rel.related_join(t, ["denials", "claims_and_billing", "encounters", "patients"])
    assert len(set(chain.columns)) == len(chain.columns)
    patient = "encounters_patient_id" if "encounters_patient_id" in chain.columns else "patient_id"
    got = chain.select("denial_id", "claim_id", "billing_id", "department", F.col(patient).alias("p"), "gender")
    wanted = rel.denial_claim_chain(t["denials"], t["claims_and_billing"], t["encounters"], t["patients"])
    wanted = wanted.select("denial_id", "claim_id", "billing_id", "department", F.col("patient_id").alias("p"), "gender")
    # The chain keeps the encounter's patient id, the direct query only one that a patient has.
    assert got.count() == wanted.count()
    assert got.drop("p").exceptAll(wanted.drop("p")).isEmpty()
    assert wanted.where("p IS NOT NULL").exceptAll(got).isEmpty()


def test_upload_from_a_file(spark, scratch):
    # A made-up upload with untidy amounts and statuses.
    with open(f"{scratch}/upload.csv", "w") as f:
        f.write("BILLED_AMOUNT,Paid_Amount,Claim_Status\n1e30,12d, DENIED \n10.25,0x1p3,paid\n0.75,n/a,denied\n.5,1e999,\n")
    row = ops.upload_snapshot(read_csv_text(spark, f"{scratch}/upload.csv")).first()
    assert (row.total_billed, row.total_paid, row.denial_rate, row.rows) == (1e30 + 11.5, 0.0, 0.5, 4)


def test_upload_rejections(spark):
    # Made-up uploads.
    ok = spark.createDataFrame([("10.5", "n/a", " DENIED ")], "Billed_Amount string, PAID_AMOUNT string, claim_status string")
    row = ops.upload_snapshot(ok).first()
    assert (row.total_billed, row.total_paid, row.denial_rate, row.rows) == (10.5, 0.0, 1.0, 1)
    with pytest.raises(ValueError):
        ops.upload_snapshot(ok.drop("claim_status"))
    with pytest.raises(ValueError):
        ops.upload_snapshot(ok.where("false"))


def test_lenient_amounts(spark):
    df = spark.createDataFrame([("1e2", "NaN", "paid"), ("abc", "inf", "Denied\t"), (None, "-3.25", None),
                                ("  7 ", "", "denied")],
                               "billed_amount string, paid_amount string, claim_status string")
    row = ops.upload_kpi(df).first()
    assert row.total_billed == pytest.approx(107.0)
    assert row.total_paid == pytest.approx(-3.25)
    assert row.denial_rate == pytest.approx(0.5)


def test_kpi_compare_rejects_out_of_range(spark):
    good = spark.createDataFrame([("a", 10.0, 5.0, 0.5)], "period_label string, total_billed double, total_paid double, denial_rate double")
    bad = spark.createDataFrame([("b", 10.0, -1.0, 0.5)], good.schema)
    row = ops.kpi_compare(good, good).first()
    assert (row.delta_billed, row.delta_paid, row.delta_denial_rate) == (0.0, 0.0, 0.0)
    with pytest.raises((PySparkException, Py4JJavaError)):
        ops.kpi_compare(good, bad).collect()
    with pytest.raises((PySparkException, Py4JJavaError)):
        ops.kpi_compare(bad, good).collect()
    stacked = ops.kpi_compare_stacked(ops.kpi_compare(good, good)).collect()
    assert [r.snapshot for r in stacked] == ["baseline", "user"] and stacked[0].denial_rate_pct == 50.0


def test_rule_suite_rejects_unknown_names(spark, sf0001):
    t = read_tables(spark, sf0001, ["claims_and_billing"])
    with pytest.raises(ValueError):
        con.rule_suite_counts(t, [{"name": "x", "table": "nope", "kind": "missing_values", "columns": ["a"]}])
    with pytest.raises(ValueError):
        con.rule_suite_counts(t, [{"name": "x", "table": "claims_and_billing", "kind": "missing_values",
                                   "columns": ["no_such_column"]}])


def test_checks_on_odd_values(spark):
    # Made-up rows covering each rule's edge cases.
    pats = spark.createDataFrame(
        [("P1", "Male", "01-01-2000", 25), ("P2", " female", "2000-01-01", 28), ("P3", None, "31-02-1980", 99),
         ("P4", "x", None, 1), ("P5", "UNKNOWN", "2000-12-31", 23), ("P6", "other", "bad", None)],
        "patient_id string, gender string, dob string, age int") \
        .withColumn("first_name", F.lit("f")).withColumn("last_name", F.lit("l"))
    assert sorted(r.patient_id for r in row_check("invalid_gender").flagged(pats).collect()) == ["P2", "P3", "P4"]
    assert [r.patient_id for r in row_check("age_dob_mismatch").flagged(pats).collect()] == ["P2"]
    codes = spark.createDataFrame([("1", "E11.9"), ("2", "U07.1"), ("3", "e11.9"), ("4", "E11."), ("5", "I10 "),
                                   ("6", ""), ("7", None), ("8", "C4A.0"), ("9", "I10\n"), ("10", "J45.909")],
                                  "diagnosis_id string, diagnosis_code string").withColumn("encounter_id", F.lit("E"))
    flagged = sorted(int(r.diagnosis_id) for r in row_check("invalid_icd10").flagged(codes).collect())
    assert flagged == [2, 3, 4, 5, 6, 7, 9]
    cpt = spark.createDataFrame([("1", "99213"), ("2", "00100"), ("3", "1234"), ("4", "123"), ("5", "123456"),
                                 ("6", "0001F"), ("7", " 99213"), ("8", ""), ("9", None)],
                                "procedure_id string, procedure_code string").withColumn("encounter_id", F.lit("E"))
    assert sorted(int(r.procedure_id) for r in row_check("invalid_cpt").flagged(cpt).collect()) == [4, 5, 6, 7, 8, 9]
    ins = spark.createDataFrame([("1", None), ("2", " "), ("3", "UNKNOWN"), ("4", "N/A"), ("5", "na"),
                                 ("6", "  none"), ("7", " unknown"), ("8", "Payer")],
                                "billing_id string, insurance_provider string") \
        .withColumn("patient_id", F.lit("P")).withColumn("encounter_id", F.lit("E"))
    assert sorted(int(r.billing_id) for r in row_check("invalid_insurer").flagged(ins).collect()) == [1, 2, 3, 4, 5]
    money = spark.createDataFrame([("1", Decimal("10"), Decimal("11")), ("2", None, Decimal("5")),
                                   ("3", Decimal("10"), Decimal("10"))],
                                  "billing_id string, billed_amount decimal(18,2), paid_amount decimal(18,2)") \
        .withColumn("claim_id", F.lit("C")).withColumn("claim_status", F.lit("Paid"))
    assert [r.billing_id for r in row_check("overpaid_claims").flagged(money).collect()] == ["1"]


def test_histogram_constant_and_empty(spark):
    const = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    rows = ops.equal_width_histogram(const, "v").collect()
    assert len(rows) == 10 and sum(r.cnt for r in rows) == 2
    assert rows[0].lower == pytest.approx(4.995) and rows[-1].upper == pytest.approx(5.005)
    zero = ops.equal_width_histogram(spark.createDataFrame([(0.0,)], "v double"), "v").collect()
    assert zero[0].lower == pytest.approx(-0.001) and zero[-1].upper == pytest.approx(0.001)
    assert ops.equal_width_histogram(spark.createDataFrame([(None,)], "v double"), "v").count() == 0
    edge = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "v double")
    cnt = {r.bucket: r.cnt for r in ops.equal_width_histogram(edge, "v").collect()}
    assert cnt[1] == 2 and cnt[10] == 1


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_quality_report_matches_separate_results(spark, request, folder):
    from caredq.operators import checks as chk
    from caredq.operators import profile as prof
    from caredq.operators import scoring as sc
    from caredq.sources.warehouse import CORE_TABLES
    tables = read_tables(spark, request.getfixturevalue(folder),
                         ("patients", "encounters", "claims_and_billing", "denials", "diagnoses", "procedures"))
    card = sc.dqi_scorecard(tables, CORE_TABLES)
    separate = {"scan": prof.table_scan(tables, CORE_TABLES), "checks": chk.check_counts(tables),
                "dqi": card, "overall": sc.dqi_overall(card)}
    shared = sc.quality_report(tables, CORE_TABLES)
    assert set(shared) == set(separate)
    for name, df in separate.items():
        assert [(f.name, f.dataType) for f in shared[name].schema] == [(f.name, f.dataType) for f in df.schema], name
        assert sorted(shared[name].collect()) == sorted(df.collect()), name
    assert [r.check_name for r in shared["checks"].collect()] == [c for c, _ in chk.CHECK_TABLES]

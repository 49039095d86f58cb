"""Hot keys: one key holding a third of the rows must not change any result.

All rows here are made up for the test.
"""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from caredq.operators import checks as chk
from caredq.operators import relations as rel
from caredq.operators.sequence import number_rows


def test_numbering_with_a_hot_value(spark):
    rows = [(f"r{i:05d}", 7 if i % 3 == 0 else i) for i in range(3000)]
    df = spark.createDataFrame(rows, "run_id string, t long")
    got = [(r.seq, r.run_id) for r in number_rows(df, [F.col("t"), F.col("run_id")], partitions=9)
           .orderBy("seq").collect()]
    expected = sorted(rows, key=lambda r: (r[1], r[0]))
    assert got == [(i + 1, r[0]) for i, r in enumerate(expected)]


def test_orphans_with_hot_keys_both_join_paths(spark):
    enc = [(f"E{i}", "P_HOT" if i % 3 == 0 else ("P_GONE" if i % 7 == 0 else (None if i % 11 == 0 else f"P{i % 50}")),
            "01-01-2024", "Cardiology") for i in range(3000)]
    encounters = spark.createDataFrame(enc, "encounter_id string, patient_id string, visit_date string, department string")
    patients = spark.createDataFrame([("P_HOT",), (None,)] + [(f"P{i}",) for i in range(40)], "patient_id string")
    known = {"P_HOT"} | {f"P{i}" for i in range(40)}
    expected = sorted(e[0] for e in enc if e[1] is None or e[1] not in known)
    for limit in (0, 10 ** 6):
        got = sorted(r.encounter_id for r in chk.orphan_encounters(encounters, patients, broadcast_limit=limit).collect())
        assert got == expected
    counts = chk.orphan_count(encounters, patients, "patient_id", "patient_id").first()
    assert counts.null_keys + counts.orphan_rows == len(expected) and counts.child_rows == len(enc)


def test_provider_efficiency_with_hot_provider_and_copies(spark):
    enc = [(f"E{i}", "D_HOT" if i % 3 == 0 else f"D{i % 5}") for i in range(600)]
    enc += enc[:30]  # repeated encounter rows
    cl = [(f"B{i}", f"E{i % 650}", 10.0 + i, 5.0, "Denied" if i % 4 == 0 else "Paid") for i in range(2000)]
    cl += cl[:50]
    encounters = spark.createDataFrame(enc, "encounter_id string, provider_id string")
    claims = spark.createDataFrame(cl, "billing_id string, encounter_id string, billed_amount double, "
                                       "paid_amount double, claim_status string") \
        .withColumn("billed_amount", F.col("billed_amount").cast("decimal(18,2)")) \
        .withColumn("paid_amount", F.col("paid_amount").cast("decimal(18,2)"))
    got = {r.provider_id: r for r in rel.provider_efficiency(encounters, claims, top_n=None).collect()}
    e = pd.DataFrame(enc, columns=["encounter_id", "provider_id"])
    c = pd.DataFrame(cl, columns=["billing_id", "encounter_id", "billed", "paid", "status"])
    j = e.merge(c, on="encounter_id", how="left")
    for prov, g in j.groupby("provider_id"):
        r = got[prov]
        assert r.encounters == g.encounter_id.nunique() and r.claims == g.billing_id.nunique()
        assert float(r.total_billed) == round(g.billed.sum(), 2)
        assert r.denied_claims == int((g.status == "Denied").sum())


def _messages_shuffled_raw(plan: str) -> bool:
    """Whether the message scan reaches an exchange without a partial aggregate first."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Scan" in line and "conv_id" in line:
            for above in reversed(lines[:i]):
                if "Aggregate" in above:
                    break
                if "Exchange" in above:
                    return True
    return False

"""Where bad data comes from: quality checks by the provider who recorded the data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caredq.operators.checks import row_checks
from caredq.operators.gate import judged, record_id, unmatched_keys
from caredq.operators.profile import _union_all
from caredq.operators.relations import find_edge

# The checks on records that belong to an encounter, by table.
TRACED = {"encounters": ("orphan_encounters", "discharge_before_visit"), "claims_and_billing": ("overpaid_claims", "invalid_insurer"),
          "diagnoses": ("invalid_icd10",), "procedures": ("invalid_cpt",)}


def defect_sources(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per check and provider: records, flagged records, their share, and its ratio to the share in the whole hospital.

    A record belongs to the provider of its encounter, and to none (null) where that is unknown.
    Repeated rows are one record.  Records are counted per encounter before they are led back to
    its provider, so only one row an encounter takes part in that join.
    """
    flags = {c.name: c for c in row_checks()}

    def flagged(checks: Mapping[str, Column]) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(c).alias("check_name"), bad.alias("flagged")) for c, bad in checks.items()]))

    encounters = judged(tables, "encounters", unmatched_keys(tables, [find_edge("encounters", "patients")]))
    found = {c: F.array_contains("reasons", c) for c in TRACED["encounters"]}
    parts = [encounters.select("provider_id", flagged(found)).groupBy("provider_id", "check_name").agg(
        F.count("*").alias("records"), F.count_if("flagged").alias("flagged_records"))]
    children = []
    for name in ("claims_and_billing", "diagnoses", "procedures"):
        rows = tables[name]
        found = {c: flags[c].flag(rows) for c in TRACED[name]}
        children.append(rows.select(F.col(record_id(name, rows)).alias("id"), "encounter_id", flagged(found)).distinct()
                        .groupBy("encounter_id", "check_name").agg(F.count("*").alias("n"), F.count_if("flagged").alias("bad")))
    providers = tables["encounters"].select("encounter_id", "provider_id").distinct()
    parts.append(_union_all(children).join(providers, "encounter_id", "left").groupBy("provider_id", "check_name").agg(
        F.sum("n").alias("records"), F.sum("bad").alias("flagged_records")))

    found = _union_all(parts)
    # One row a check.
    whole = found.groupBy("check_name").agg((F.sum("flagged_records") / F.sum("records")).alias("whole"))
    share = F.col("flagged_records") / F.col("records")
    return found.join(F.broadcast(whole), "check_name").select(
        "check_name", "provider_id", "records", "flagged_records", share.alias("flagged_share"),
        F.try_divide(share, F.col("whole")).alias("lift"))

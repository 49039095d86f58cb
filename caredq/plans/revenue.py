"""Jobs about money that was never billed or never paid.

Each job takes a session and the folder holding the Parquet tables and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over views named like the
tables; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caredq.operators import revenue, risk
from caredq.plans.quality import _d
from caredq.sources.warehouse import read_table, read_tables


def unbilled_care(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters whose procedures and medications cost more than was ever billed for them."""
    return revenue.unbilled_care(*(read_table(spark, folder, t) for t in (
        "encounters", "procedures", "medications", "claims_and_billing")))


UNBILLED_CARE_SQL = """
WITH p AS (SELECT encounter_id, sum(procedure_cost) AS cost FROM (SELECT DISTINCT * FROM procedures) GROUP BY 1),
m AS (SELECT encounter_id, sum(cost) AS cost FROM (SELECT DISTINCT * FROM medications) GROUP BY 1),
b AS (SELECT encounter_id, sum(billed_amount) AS billed, count(*) AS claims
      FROM (SELECT DISTINCT * FROM claims_and_billing) GROUP BY 1),
s AS (SELECT e.encounter_id, e.department, coalesce(p.cost, 0) + coalesce(m.cost, 0) AS care,
             coalesce(b.billed, 0) AS billed, coalesce(b.claims, 0) AS claims
      FROM (SELECT DISTINCT * FROM encounters) e LEFT JOIN p USING (encounter_id) LEFT JOIN m USING (encounter_id)
      LEFT JOIN b USING (encounter_id))
SELECT encounter_id, department, care::DECIMAL(18,2) AS care_cost, billed::DECIMAL(18,2) AS billed_total,
       (care - billed)::DECIMAL(18,2) AS shortfall, claims FROM s WHERE care > billed
"""


def denial_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """What denials cost and what appeals win back, per insurer and denial reason."""
    return revenue.denial_recovery(read_table(spark, folder, "denials"), read_table(spark, folder, "claims_and_billing"))


DENIAL_RECOVERY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM denials),
c AS (SELECT claim_id, insurance_provider FROM claims_and_billing WHERE claim_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY billing_id) = 1)
SELECT insurance_provider, denial_reason_code, count(*) AS denials,
       coalesce(sum(denied_amount), 0)::DECIMAL(18,2) AS denied_total, count(*) FILTER (WHERE appeal_filed) AS appealed,
       count(*) FILTER (WHERE lower(trim(appeal_status)) = 'won') AS won,
       count(*) FILTER (WHERE lower(trim(appeal_status)) = 'lost') AS lost,
       coalesce(sum(denied_amount) FILTER (WHERE lower(trim(final_outcome)) = 'paid'), 0)::DECIMAL(18,2) AS recovered_total,
       avg({_d('appeal_resolution_date')} - {_d('denial_date')}) AS avg_days_to_decision
FROM d LEFT JOIN c USING (claim_id) GROUP BY ALL
"""


def denial_risk(spark: SparkSession, folder: str) -> DataFrame:
    """How likely the insurer is to refuse each pending claim."""
    return risk.denial_risk(read_tables(spark, folder, (
        "claims_and_billing", "encounters", "patients", "providers", "diagnoses", "procedures")))

"""Claims analytics jobs over a warehouse folder.

Each job takes a session and the folder holding the Parquet tables and returns a
lazy DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
views named like the tables; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caredq.operators import claims as ops
from caredq.operators import relations as rel
from caredq.sources.warehouse import read_table

# Date text rule shared by the SQL below: trimmed, day-first or ISO, optional time.
DATE_TEXT_SQL = ("try_strptime(trim({c}), ['%d-%m-%Y %H:%M:%S', '%d-%m-%Y %H:%M', '%d-%m-%Y', "
                 "'%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])")


def denial_trend(spark: SparkSession, warehouse: str) -> DataFrame:
    """Monthly claims, denied claims and denial rate by billing month."""
    return ops.denial_trend(read_table(spark, warehouse, "claims_and_billing"))


DENIAL_TREND_SQL = f"""
SELECT strftime(ts, '%Y-%m') AS month, count(*) AS total_claims,
       count(*) FILTER (WHERE claim_status = 'Denied') AS denied_claims,
       (count(*) FILTER (WHERE claim_status = 'Denied'))::DOUBLE / count(*) AS denial_rate
FROM (SELECT {DATE_TEXT_SQL.format(c='claim_billing_date')} AS ts, claim_status FROM claims_and_billing)
WHERE ts IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def billing_histogram(spark: SparkSession, warehouse: str, sample_size: int | None = None) -> DataFrame:
    """Ten equal-width bins of billed amounts (of a repeatable sample when ``sample_size`` is given)."""
    claims = read_table(spark, warehouse, "claims_and_billing")
    if sample_size is not None:
        claims = ops.billed_sample(claims, n=sample_size)
    return ops.equal_width_histogram(claims, "billed_amount")


def _histogram_sql(table: str, column: str) -> str:
    return f"""
WITH v AS (SELECT {column}::DOUBLE AS v FROM {table} WHERE {column} IS NOT NULL),
s AS (SELECT min(v) AS lo0, max(v) AS hi0, count(*) AS n FROM v),
b AS (SELECT n, lo0, hi0,
        CASE WHEN hi0 > lo0 THEN lo0 WHEN lo0 = 0 THEN -0.001 ELSE lo0 - 0.001 * abs(lo0) END AS lo,
        CASE WHEN hi0 > lo0 THEN hi0 WHEN hi0 = 0 THEN 0.001 ELSE hi0 + 0.001 * abs(hi0) END AS hi
      FROM s WHERE n > 0),
e AS (SELECT k, CASE WHEN k = 0 THEN lo - (CASE WHEN hi0 > lo0 THEN (hi0 - lo0) * 0.001 ELSE 0.0 END)
                     WHEN k = 10 THEN hi ELSE lo + k::DOUBLE * ((hi - lo) / 10.0) END AS edge
      FROM b, range(0, 11) t(k)),
c AS (SELECT 1 + (SELECT count(*) FROM e WHERE e.k BETWEEN 1 AND 9 AND e.edge < v.v) AS bucket FROM v)
SELECT lo_e.k + 1 AS bucket, lo_e.edge AS lower, hi_e.edge AS upper,
       printf('(%.3f, %.3f]', lo_e.edge, hi_e.edge) AS bucket_label,
       (SELECT count(*) FROM c WHERE c.bucket = lo_e.k + 1) AS cnt
FROM e lo_e JOIN e hi_e ON hi_e.k = lo_e.k + 1
ORDER BY bucket
"""


BILLING_HISTOGRAM_SQL = _histogram_sql("claims_and_billing", "billed_amount")


def los_histogram(spark: SparkSession, warehouse: str) -> DataFrame:
    """Ten equal-width bins of length of stay."""
    return ops.equal_width_histogram(read_table(spark, warehouse, "encounters"), "length_of_stay")


LOS_HISTOGRAM_SQL = _histogram_sql("encounters", "length_of_stay")


def cost_per_encounter(spark: SparkSession, warehouse: str) -> DataFrame:
    """Total billed and paid per encounter id."""
    return ops.cost_per_encounter(read_table(spark, warehouse, "claims_and_billing"))


COST_PER_ENCOUNTER_SQL = """
SELECT encounter_id, sum(billed_amount)::DECIMAL(18,2) AS total_billed,
       sum(paid_amount)::DECIMAL(18,2) AS total_paid
FROM claims_and_billing GROUP BY encounter_id
"""


def claim_status_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Claims per status as given, largest first."""
    return ops.claim_status_counts(read_table(spark, warehouse, "claims_and_billing"))


CLAIM_STATUS_COUNTS_SQL = """
SELECT claim_status, count(*) AS cnt FROM claims_and_billing GROUP BY claim_status
ORDER BY cnt DESC, claim_status NULLS LAST
"""


def billed_sample(spark: SparkSession, warehouse: str) -> DataFrame:
    """A repeatable sample of 3000 billed amounts (seed 42), sorted ascending."""
    return ops.billed_sample(read_table(spark, warehouse, "claims_and_billing"), n=3000, seed=42)


def claims_kpi(spark: SparkSession, warehouse: str) -> DataFrame:
    """Headline KPI snapshot over all claims."""
    return ops.claims_kpi(read_table(spark, warehouse, "claims_and_billing"))


CLAIMS_KPI_SQL = """
SELECT 'Sample CA Q1-2025' AS period_label,
       coalesce(sum(billed_amount)::DOUBLE, 0.0) AS total_billed,
       coalesce(sum(paid_amount)::DOUBLE, 0.0) AS total_paid,
       coalesce(avg(CASE WHEN claim_status = 'Denied' THEN 1.0 ELSE 0.0 END)::DOUBLE, 0.0) AS denial_rate
FROM claims_and_billing
"""


def billed_amount_quantiles_approx(spark: SparkSession, warehouse: str) -> DataFrame:
    """Approximate quantiles of billed amounts."""
    return ops.quantiles(read_table(spark, warehouse, "claims_and_billing"), "billed_amount")


def provider_efficiency(spark: SparkSession, warehouse: str) -> DataFrame:
    """Top 10 providers by billed amount with counts, payments and denial rate."""
    return rel.provider_efficiency(read_table(spark, warehouse, "encounters"),
                                   read_table(spark, warehouse, "claims_and_billing"), top_n=10)


PROVIDER_EFFICIENCY_SQL = """
SELECT e.provider_id, count(DISTINCT e.encounter_id) AS encounters, count(DISTINCT c.billing_id) AS claims,
       sum(c.billed_amount)::DECIMAL(18,2) AS total_billed, sum(c.paid_amount)::DECIMAL(18,2) AS total_paid,
       count(*) FILTER (WHERE c.claim_status = 'Denied') AS denied_claims,
       CASE WHEN count(DISTINCT c.billing_id) > 0
            THEN (count(*) FILTER (WHERE c.claim_status = 'Denied'))::DOUBLE / count(DISTINCT c.billing_id)
            ELSE 0.0 END AS denial_rate
FROM encounters e LEFT JOIN claims_and_billing c ON e.encounter_id = c.encounter_id
GROUP BY e.provider_id
ORDER BY total_billed DESC NULLS LAST, e.provider_id NULLS FIRST
LIMIT 10
"""


def department_costs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Encounters and mean billed per encounter for each department."""
    return rel.department_costs(read_table(spark, warehouse, "encounters"),
                                read_table(spark, warehouse, "claims_and_billing"))


DEPARTMENT_COSTS_SQL = """
WITH per_enc AS (SELECT encounter_id, sum(billed_amount) AS billed FROM claims_and_billing GROUP BY encounter_id)
SELECT e.department, count(*) AS encounters, sum(p.billed)::DOUBLE / count(p.billed) AS avg_billed_per_encounter
FROM encounters e JOIN per_enc p ON e.encounter_id = p.encounter_id
WHERE e.department IS NOT NULL
GROUP BY e.department ORDER BY avg_billed_per_encounter DESC NULLS LAST, e.department
"""


def denial_claim_chain(spark: SparkSession, warehouse: str) -> DataFrame:
    """Denials with their claim, encounter and patient, along the declared relationships."""
    t = {n: read_table(spark, warehouse, n) for n in ("denials", "claims_and_billing", "encounters", "patients")}
    return rel.denial_claim_chain(t["denials"], t["claims_and_billing"], t["encounters"], t["patients"])


DENIAL_CLAIM_CHAIN_SQL = """
SELECT d.denial_id, d.claim_id, d.denied_amount, c.billing_id, c.billed_amount,
       e.encounter_id, e.provider_id, e.department, p.patient_id, p.gender
FROM denials d
LEFT JOIN claims_and_billing c ON d.claim_id = c.claim_id
LEFT JOIN encounters e ON c.encounter_id = e.encounter_id
LEFT JOIN patients p ON e.patient_id = p.patient_id
"""


def provider_distinct_counts_approx(spark: SparkSession, warehouse: str) -> DataFrame:
    """Approximate distinct encounters, claims and patients per provider."""
    return rel.provider_distinct_counts_approx(read_table(spark, warehouse, "encounters"),
                                               read_table(spark, warehouse, "claims_and_billing"))


def duplicate_claims(spark: SparkSession, warehouse: str) -> DataFrame:
    """Billing ids delivered more than once, with their number of copies."""
    from caredq.operators.dedup import duplicate_keys
    return duplicate_keys(read_table(spark, warehouse, "claims_and_billing"), "billing_id")


DUPLICATE_CLAIMS_SQL = """
SELECT billing_id, count(*) AS copies FROM claims_and_billing GROUP BY billing_id HAVING count(*) > 1
"""

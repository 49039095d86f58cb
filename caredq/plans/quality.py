"""Data-quality jobs over a warehouse folder: checks, profiles and scores.

Each job takes a session and the folder holding the Parquet tables and returns a
lazy DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
views named like the tables; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caredq.operators import checks as chk
from caredq.operators import contracts as con
from caredq.operators import profile as prof
from caredq.operators import relations as rel
from caredq.operators import scoring as sc
from caredq.sources.warehouse import (CORE_TABLES, EDGES, HOSPITAL_COLUMNS, HOSPITAL_TABLES, read_if_there, read_table,
                                      read_tables)

DATE_TEXT_SQL = ("try_strptime(trim({c}), ['%d-%m-%Y %H:%M:%S', '%d-%m-%Y %H:%M', '%d-%m-%Y', "
                 "'%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])")


def _d(c: str) -> str:
    return f"CAST({DATE_TEXT_SQL.format(c=c)} AS DATE)"


# ---- row-level checks ---------------------------------------------------------

def orphan_encounters(spark: SparkSession, warehouse: str) -> DataFrame:
    """Encounters whose patient is missing or not registered."""
    return chk.orphan_encounters(read_table(spark, warehouse, "encounters"),
                                 read_table(spark, warehouse, "patients"))


ORPHAN_ENCOUNTERS_SQL = """
SELECT e.encounter_id, e.patient_id, e.visit_date, e.department FROM encounters e
WHERE e.patient_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = e.patient_id)
"""


def _check_job(name: str):
    def job(spark: SparkSession, warehouse: str) -> DataFrame:
        check = chk.row_check(name)
        return check.flagged(read_table(spark, warehouse, check.table))
    job.__name__ = name
    job.__doc__ = f"Rows flagged by the {name.replace('_', ' ')} check."
    return job


overpaid_claims = _check_job("overpaid_claims")
discharge_before_visit = _check_job("discharge_before_visit")
invalid_gender = _check_job("invalid_gender")
age_dob_mismatch = _check_job("age_dob_mismatch")
invalid_icd10 = _check_job("invalid_icd10")
invalid_cpt = _check_job("invalid_cpt")
invalid_insurer = _check_job("invalid_insurer")

OVERPAID_CLAIMS_SQL = """
SELECT billing_id, claim_id, billed_amount, paid_amount, claim_status FROM claims_and_billing
WHERE paid_amount IS NOT NULL AND billed_amount IS NOT NULL AND paid_amount > billed_amount
"""

DISCHARGE_BEFORE_VISIT_SQL = f"""
SELECT encounter_id, visit_date, discharge_date, department FROM (
  SELECT encounter_id, {_d('visit_date')} AS visit_date, {_d('discharge_date')} AS discharge_date, department
  FROM encounters)
WHERE visit_date IS NOT NULL AND discharge_date IS NOT NULL AND discharge_date < visit_date
"""

INVALID_GENDER_SQL = """
SELECT patient_id, first_name, last_name, gender FROM patients
WHERE gender IS NULL OR lower(gender) NOT IN ('male', 'female', 'other', 'unknown')
"""

AGE_DOB_MISMATCH_SQL = f"""
SELECT patient_id, first_name, last_name, dob, age, calc_age FROM (
  SELECT patient_id, first_name, last_name, {_d('dob')} AS dob, age,
         CAST(2025 - year({_d('dob')}) AS INTEGER) AS calc_age FROM patients)
WHERE dob IS NOT NULL AND age IS NOT NULL AND abs(calc_age - age) > 2
"""

INVALID_ICD10_SQL = """
SELECT diagnosis_id, encounter_id, diagnosis_code FROM diagnoses
WHERE diagnosis_code IS NULL
   OR NOT regexp_full_match(diagnosis_code, '[A-TV-Z][0-9][0-9AB](\\.[0-9A-TV-Z]{1,4})?')
"""

INVALID_CPT_SQL = """
SELECT procedure_id, encounter_id, procedure_code FROM procedures
WHERE procedure_code IS NULL OR NOT regexp_full_match(procedure_code, '[0-9]{4,5}')
"""

INVALID_INSURER_SQL = """
SELECT billing_id, patient_id, encounter_id, insurance_provider FROM claims_and_billing
WHERE insurance_provider IS NULL OR trim(insurance_provider) = ''
   OR lower(insurance_provider) IN ('unknown', 'n/a', 'na')
"""


def claim_contract_violations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Claims rows breaking the row contract, with every reason."""
    return con.claim_contract_violations(read_table(spark, warehouse, "claims_and_billing"))


def claim_contract_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rows passing and failing the claim row contract, with five examples."""
    return con.claim_contract_summary(read_table(spark, warehouse, "claims_and_billing"))


# The rule list the rule-suite job evaluates.
DEFAULT_RULES = (
    {"name": "missing_ids", "table": "claims_and_billing", "kind": "missing_values",
     "columns": ["patient_id", "encounter_id"]},
    {"name": "negative_amounts", "table": "claims_and_billing", "kind": "negative_amounts",
     "columns": ["billed_amount", "paid_amount"]},
    {"name": "missing_visit", "table": "encounters", "kind": "missing_values",
     "columns": ["visit_date", "provider_id"]},
)


def check_rule_suite(spark: SparkSession, warehouse: str, rules=DEFAULT_RULES) -> DataFrame:
    """Violation counts for a list of declared rules."""
    names = sorted({r["table"] for r in rules})
    return con.rule_suite_counts(read_tables(spark, warehouse, names), rules)


CHECK_RULE_SUITE_SQL = """
SELECT 'missing_ids' AS rule_name, 'claims_and_billing' AS table_name,
       count(*) FILTER (WHERE patient_id IS NULL OR encounter_id IS NULL) AS violations FROM claims_and_billing
UNION ALL
SELECT 'negative_amounts', 'claims_and_billing',
       count(*) FILTER (WHERE billed_amount < 0 OR paid_amount < 0) FROM claims_and_billing
UNION ALL
SELECT 'missing_visit', 'encounters',
       count(*) FILTER (WHERE visit_date IS NULL OR provider_id IS NULL) FROM encounters
"""


def broken_references(spark: SparkSession, warehouse: str) -> DataFrame:
    """Null and dangling keys along each declared relationship."""
    return rel.broken_references(read_tables(spark, warehouse))


def _broken_refs_sql() -> str:
    parts = []
    for e in EDGES:
        parts.append(f"""SELECT '{e.child_table}' AS child_table, '{e.child_column}' AS child_column,
       '{e.parent_table}' AS parent_table, '{e.parent_column}' AS parent_column, count(*) AS child_rows,
       count(*) FILTER (WHERE c.{e.child_column} IS NULL) AS null_keys,
       count(*) FILTER (WHERE c.{e.child_column} IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM {e.parent_table} p WHERE p.{e.parent_column} = c.{e.child_column})) AS orphan_rows
FROM {e.child_table} c""")
    return "\nUNION ALL\n".join(parts)


BROKEN_REFERENCES_SQL = _broken_refs_sql()


# ---- profiles -------------------------------------------------------------------

def table_scan(spark: SparkSession, warehouse: str) -> DataFrame:
    """Row and column counts of the core tables."""
    return prof.table_scan(read_tables(spark, warehouse, CORE_TABLES))


TABLE_SCAN_SQL = """
SELECT 'patients' AS "table", count(*) AS row_count, 16 AS column_count FROM patients
UNION ALL SELECT 'encounters', count(*), 13 FROM encounters
UNION ALL SELECT 'claims_and_billing', count(*), 11 FROM claims_and_billing
UNION ALL SELECT 'denials', count(*), 10 FROM denials
"""


def profile_nulls(spark: SparkSession, warehouse: str) -> DataFrame:
    """Null count of every column of every hospital table."""
    return prof.profile_nulls(read_tables(spark, warehouse))


def profile_numeric(spark: SparkSession, warehouse: str) -> DataFrame:
    """Min, max and mean of every numeric column of every hospital table."""
    return prof.profile_numeric(read_tables(spark, warehouse))


def profile_annotated(spark: SparkSession, warehouse: str) -> DataFrame:
    """Profile of every table with each column's type, nullability and description."""
    from caredq.operators.dictionary import annotated_profile
    return annotated_profile(read_tables(spark, warehouse), read_if_there(
        spark, warehouse, "field_dictionary", "field string, description string"))


# ---- scores ------------------------------------------------------------------------

def dq_scorecard(spark: SparkSession, warehouse: str) -> DataFrame:
    """Quality index of the four core tables, rounded, with a colour band."""
    return sc.dqi_scorecard(read_tables(spark, warehouse, CORE_TABLES))


def dq_scorecard_all_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """Quality index of all nine hospital tables."""
    return sc.dqi_scorecard(read_tables(spark, warehouse), HOSPITAL_TABLES)


def dqi_scorecard_capped(spark: SparkSession, warehouse: str) -> DataFrame:
    """Unrounded scores with each check's count capped at 500 rows."""
    return sc.dqi_scorecard_capped(read_tables(spark, warehouse, CORE_TABLES), CORE_TABLES, cap=500)


def dq_overall(spark: SparkSession, warehouse: str) -> DataFrame:
    """One overall index: the row-weighted mean of the core tables' scores."""
    return sc.dqi_overall(dq_scorecard(spark, warehouse))


def table_completeness(spark: SparkSession, warehouse: str) -> DataFrame:
    """Completeness score of each hospital table."""
    return sc.table_completeness(read_tables(spark, warehouse))


def table_anomaly_score(spark: SparkSession, warehouse: str) -> DataFrame:
    """Anomaly score of each core table."""
    return sc.table_anomaly_score(read_tables(spark, warehouse, CORE_TABLES))


def check_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Flagged-row count of each of the eight row checks."""
    tables = read_tables(spark, warehouse, ("patients", "encounters", "claims_and_billing",
                                            "diagnoses", "procedures"))
    return chk.check_counts(tables)


def _null_cells_sql(table: str) -> str:
    return " + ".join(f"(count(*) - count({c}))" for c in HOSPITAL_COLUMNS[table])


def _scorecard_sql(tables) -> str:
    anomaly = {
        "encounters": f"""(SELECT count(*) FROM encounters e WHERE e.patient_id IS NULL
            OR NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = e.patient_id))
          + (SELECT count(*) FROM encounters WHERE {_d('discharge_date')} < {_d('visit_date')})""",
        "claims_and_billing": "(SELECT count(*) FROM claims_and_billing WHERE paid_amount > billed_amount)",
    }
    stats = "\n  UNION ALL\n  ".join(
        f"""SELECT '{t}' AS "table", count(*) AS row_count, {len(HOSPITAL_COLUMNS[t])} AS column_count,
         {_null_cells_sql(t)} AS null_cells, {anomaly.get(t, '0')} AS anomaly_rows FROM {t}"""
        for t in tables)
    return f"""
WITH s AS (
  {stats}
), r AS (
  SELECT *,
    CASE WHEN row_count * column_count = 0 THEN 0.0
         ELSE greatest(100.0 * (1.0 - null_cells::DOUBLE / (row_count::DOUBLE * column_count::DOUBLE)), 0.0) END AS comp,
    CASE WHEN row_count = 0 THEN 100.0
         ELSE 100.0 * (1.0 - least(anomaly_rows::DOUBLE / row_count::DOUBLE, 1.0)) END AS anom
  FROM s
)
SELECT "table", row_count, column_count::INTEGER AS column_count, null_cells::BIGINT AS null_cells,
       floor(comp * 10 + 0.5) / 10 AS completeness_score, anomaly_rows::BIGINT AS anomaly_rows,
       floor(anom * 10 + 0.5) / 10 AS anomaly_score,
       floor((0.7 * comp + 0.3 * anom) * 10 + 0.5) / 10 AS dqi_score,
       CASE WHEN 0.7 * comp + 0.3 * anom >= 90 THEN 'green' WHEN 0.7 * comp + 0.3 * anom >= 75 THEN 'gold'
            WHEN 0.7 * comp + 0.3 * anom >= 60 THEN 'orange' ELSE 'red' END AS dqi_band
FROM r
"""


DQ_SCORECARD_SQL = _scorecard_sql(CORE_TABLES)
DQ_SCORECARD_ALL_TABLES_SQL = _scorecard_sql(HOSPITAL_TABLES)

DQ_OVERALL_SQL = f"""
WITH card AS ({DQ_SCORECARD_SQL}),
a AS (SELECT sum(row_count) AS total_rows, sum(row_count::DOUBLE * dqi_score) AS w, avg(dqi_score) AS plain,
             count(*) AS tables FROM card),
o AS (SELECT floor(CASE WHEN total_rows > 0 THEN w / total_rows::DOUBLE ELSE plain END * 10 + 0.5) / 10 AS overall_score,
             total_rows, tables FROM a)
SELECT overall_score,
       CASE WHEN overall_score >= 90 THEN 'Excellent' WHEN overall_score >= 75 THEN 'Good'
            WHEN overall_score >= 60 THEN 'Fair' ELSE 'Needs Attention' END AS overall_label,
       total_rows::BIGINT AS total_rows, tables::INTEGER AS tables
FROM o
"""

TABLE_COMPLETENESS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS "table", count(*) AS row_count, {n} AS column_count, {_null_cells_sql(t)} AS null_cells,
       CASE WHEN count(*) * {n} = 0 THEN 0.0
            ELSE greatest(100.0 * (1.0 - ({_null_cells_sql(t)})::DOUBLE / (count(*)::DOUBLE * {n}.0)), 0.0) END AS completeness
FROM {t}""" for t, n in ((t, len(HOSPITAL_COLUMNS[t])) for t in HOSPITAL_TABLES))

TABLE_ANOMALY_SCORE_SQL = f"""
WITH s AS (
  SELECT 'patients' AS "table", (SELECT count(*) FROM patients) AS row_count, 0 AS anomaly_rows
  UNION ALL
  SELECT 'encounters', (SELECT count(*) FROM encounters),
    (SELECT count(*) FROM encounters e WHERE e.patient_id IS NULL
       OR NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = e.patient_id))
    + (SELECT count(*) FROM encounters WHERE {_d('discharge_date')} < {_d('visit_date')})
  UNION ALL
  SELECT 'claims_and_billing', (SELECT count(*) FROM claims_and_billing),
    (SELECT count(*) FROM claims_and_billing WHERE paid_amount > billed_amount)
  UNION ALL
  SELECT 'denials', (SELECT count(*) FROM denials), 0
)
SELECT "table", row_count, anomaly_rows::BIGINT AS anomaly_rows,
       CASE WHEN row_count = 0 THEN 100.0
            ELSE 100.0 * (1.0 - least(anomaly_rows::DOUBLE / row_count::DOUBLE, 1.0)) END AS anomaly
FROM s
"""

DQI_SCORECARD_CAPPED_SQL = f"""
WITH s AS (
  SELECT 'patients' AS "table", count(*) AS row_count, 16 AS column_count, {_null_cells_sql('patients')} AS null_cells,
         0 AS anomaly_rows FROM patients
  UNION ALL
  SELECT 'encounters', count(*), 13, {_null_cells_sql('encounters')},
    least((SELECT count(*) FROM encounters e WHERE e.patient_id IS NULL
       OR NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = e.patient_id)), 500)
    + least((SELECT count(*) FROM encounters WHERE {_d('discharge_date')} < {_d('visit_date')}), 500) FROM encounters
  UNION ALL
  SELECT 'claims_and_billing', count(*), 11, {_null_cells_sql('claims_and_billing')},
    least((SELECT count(*) FROM claims_and_billing WHERE paid_amount > billed_amount), 500) FROM claims_and_billing
  UNION ALL
  SELECT 'denials', count(*), 10, {_null_cells_sql('denials')}, 0 FROM denials
), r AS (
  SELECT *,
    CASE WHEN row_count * column_count = 0 THEN 100.0
         ELSE greatest(100.0 * (1.0 - null_cells::DOUBLE / (row_count::DOUBLE * column_count::DOUBLE)), 0.0) END AS comp,
    CASE WHEN row_count = 0 THEN 100.0
         ELSE 100.0 * (1.0 - least(anomaly_rows::DOUBLE / row_count::DOUBLE, 1.0)) END AS anom
  FROM s
)
SELECT "table", row_count, column_count::INTEGER AS column_count, comp AS completeness_score,
       anom AS anomaly_score, 0.7 * comp + 0.3 * anom AS dqi_score
FROM r
"""

CHECK_SUMMARY_SQL = f"""
SELECT 'orphan_encounters' AS check_name, 'encounters' AS table_name, count(*) AS flagged_rows
FROM ({ORPHAN_ENCOUNTERS_SQL})
UNION ALL SELECT 'overpaid_claims', 'claims_and_billing', count(*) FROM ({OVERPAID_CLAIMS_SQL})
UNION ALL SELECT 'discharge_before_visit', 'encounters', count(*) FROM ({DISCHARGE_BEFORE_VISIT_SQL})
UNION ALL SELECT 'invalid_gender', 'patients', count(*) FROM ({INVALID_GENDER_SQL})
UNION ALL SELECT 'age_dob_mismatch', 'patients', count(*) FROM ({AGE_DOB_MISMATCH_SQL})
UNION ALL SELECT 'invalid_icd10', 'diagnoses', count(*) FROM ({INVALID_ICD10_SQL})
UNION ALL SELECT 'invalid_cpt', 'procedures', count(*) FROM ({INVALID_CPT_SQL})
UNION ALL SELECT 'invalid_insurer', 'claims_and_billing', count(*) FROM ({INVALID_INSURER_SQL})
"""
DQ_FLAGGED_EXPORT_SQL = CHECK_SUMMARY_SQL


PROFILE_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {i + 1} AS position, count(*) AS row_count, "
    f"count(*) - count({c}) AS null_count FROM {t}"
    for t in HOSPITAL_TABLES for i, c in enumerate(HOSPITAL_COLUMNS[t]))

# Integer and decimal columns of the hospital tables as landed (no floating columns).
NUMERIC_COLUMNS = {
    "patients": ("age",), "providers": ("years_experience",), "encounters": ("length_of_stay",),
    "claims_and_billing": ("billed_amount", "paid_amount"), "denials": ("denied_amount",),
    "procedures": ("procedure_cost",), "medications": ("cost",),
}

PROFILE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, min({c})::DOUBLE AS min_value, "
    f"max({c})::DOUBLE AS max_value, sum({c})::DOUBLE / count({c}) AS mean_value FROM {t}"
    for t, cols in NUMERIC_COLUMNS.items() for c in cols)

_CONTRACT_ERRORS = """list_filter([
    CASE WHEN billing_id IS NULL THEN 'billing_id: missing' END,
    CASE WHEN patient_id IS NULL THEN 'patient_id: missing' END,
    CASE WHEN encounter_id IS NULL THEN 'encounter_id: missing' END,
    CASE WHEN insurance_provider IS NULL THEN 'insurance_provider: missing' END,
    CASE WHEN claim_status IS NULL THEN 'claim_status: missing' END,
    CASE WHEN billed_amount IS NULL THEN 'billed_amount: missing' WHEN billed_amount < 0 THEN 'billed_amount: negative' END,
    CASE WHEN paid_amount IS NULL THEN 'paid_amount: missing' WHEN paid_amount < 0 THEN 'paid_amount: negative' END
  ], lambda x: x IS NOT NULL)"""

CLAIM_CONTRACT_VIOLATIONS_SQL = f"""
SELECT billing_id, errors FROM (SELECT billing_id, {_CONTRACT_ERRORS} AS errors FROM claims_and_billing)
WHERE len(errors) > 0
"""

CLAIM_CONTRACT_SUMMARY_SQL = f"""
WITH e AS (SELECT billing_id, {_CONTRACT_ERRORS} AS errors FROM claims_and_billing),
top5 AS (SELECT billing_id, coalesce(billing_id, 'None') || ': ' || array_to_string(errors, '; ') AS msg
         FROM e WHERE len(errors) > 0 ORDER BY billing_id NULLS LAST LIMIT 5)
SELECT count(*) FILTER (WHERE len(errors) = 0) AS rows_ok, count(*) FILTER (WHERE len(errors) > 0) AS rows_failed,
       (SELECT coalesce(list(msg ORDER BY billing_id, msg), []) FROM top5) AS examples
FROM e
"""

"""Jobs about patients and their stays.

Each job takes a session and the folder holding the Parquet tables and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over views named like the
tables; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caredq.operators import identity, release, stays
from caredq.plans.quality import _d
from caredq.session import work_dir
from caredq.sources.tables import write_parquet_version
from caredq.sources.warehouse import read_table


def stay_readmission_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded lengths of stay and readmissions against those that the dates give."""
    return stays.stay_readmission_audit(read_table(spark, folder, "encounters"))


STAY_READMISSION_AUDIT_SQL = f"""
WITH e AS (SELECT DISTINCT encounter_id, patient_id, {_d('visit_date')} AS v, {_d('discharge_date')} AS d,
                  length_of_stay AS los, readmitted_flag AS flag FROM encounters),
l AS (SELECT DISTINCT patient_id, d FROM e WHERE d IS NOT NULL AND (v IS NULL OR d >= v)),
r AS (SELECT e.patient_id, e.v, min(e.v - l.d) AS days FROM (SELECT DISTINCT patient_id, v FROM e) e
      JOIN l ON l.patient_id = e.patient_id AND l.d BETWEEN e.v - 30 AND e.v - 1 GROUP BY ALL),
s AS (SELECT encounter_id, CASE WHEN e.d >= e.v THEN e.d - e.v END AS stay, los, days, flag,
             CASE WHEN e.v IS NOT NULL AND e.patient_id IS NOT NULL THEN days IS NOT NULL END AS back
      FROM e LEFT JOIN r ON r.patient_id = e.patient_id AND r.v = e.v)
SELECT encounter_id, stay::INTEGER AS actual_stay, stay = los AS stay_ok, days::INTEGER AS days_since_discharge,
       back AS readmitted, back = flag AS readmission_ok FROM s
"""


def patient_identity_map(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every patient id mapped to the one that survives, written as a table for later loads."""
    found = identity.identity_map(read_table(spark, folder, "patients"))
    return spark.read.parquet(write_parquet_version(found, out_dir or work_dir(spark, "patient-identity")))


_WHITE = r"[\t-\r\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _name(c: str) -> str:
    return f"lower(regexp_replace({c}, '^{_WHITE}+|{_WHITE}+$', '', 'g'))"


PATIENT_IDENTITY_MAP_SQL = f"""
WITH p AS (SELECT patient_id, {_name('first_name')} AS f, {_name('last_name')} AS l, {_d('dob')} AS b FROM patients),
k AS (SELECT *, f <> '' AND l <> '' AND b IS NOT NULL AS known FROM p)
SELECT patient_id, CASE WHEN known THEN min(patient_id) OVER w ELSE patient_id END AS surviving_id,
       CASE WHEN known THEN count(*) OVER w ELSE 1 END AS registrations
FROM k WINDOW w AS (PARTITION BY f, l, b)
"""


def research_release(spark: SparkSession, folder: str, k: int = 5, secret: str | None = None) -> DataFrame:
    """Visits for researchers, in which no patient can be recognised."""
    return release.research_release(read_table(spark, folder, "encounters"), read_table(spark, folder, "patients"), k, secret)

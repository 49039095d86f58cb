"""Jobs on a delivery of the whole warehouse: what may be trusted, and what the tables lack.

Each job takes a session and the folder holding the Parquet tables.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caredq.operators import gate, keys, sources, wide
from caredq.operators.checks import CHECK_TABLES
from caredq.plans import quality
from caredq.session import work_dir
from caredq.sources.tables import write_parquet_version, write_version
from caredq.sources.warehouse import EDGES, HOSPITAL_COLUMNS, HOSPITAL_TABLES, read_table, read_tables, table_path

log = logging.getLogger(__name__)

GATE_REPORT = "table_name string, records bigint, trusted bigint, quarantined bigint"


def split_warehouse(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write every hospital table to ``out_dir``, its trusted records apart from its quarantined ones.

    Both parts of a table come from one write and one reading of the table, and become current
    together.  ``read_trusted`` and ``read_quarantined`` give them back.  Returns the report
    ``(table_name, records, trusted, quarantined)``, also written as table ``gate_report``;
    repeated rows are one record.
    """
    tables = read_tables(spark, folder)
    unmatched = gate.unmatched_keys(tables)

    def split(name: str) -> tuple:
        counts = Observation()
        rows = gate.judged(tables, name, unmatched).withColumn("trusted", gate.is_sound())
        rows = rows.observe(counts, F.count(F.lit(1)).alias("records"), F.count_if("trusted").alias("trusted"))
        # Without rows there would be no folder to tell a table's columns from.
        parts = [] if tables[name].isEmpty() else ["trusted"]
        write_version(rows, table_path(out_dir, name), lambda w, p: w.partitionBy(*parts).parquet(p))
        records, trusted = counts.get["records"], counts.get["trusted"]
        log.info("%s: %d records, %d of them trusted", name, records, trusted)
        return name, records, trusted, records - trusted

    # The tables are independent, so their Spark jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        report = spark.createDataFrame(list(pool.map(split, tables)), GATE_REPORT).coalesce(1)
    return spark.read.parquet(write_parquet_version(report, table_path(out_dir, "gate_report")))


def read_trusted(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The trusted records of a table that ``split_warehouse`` wrote, with the columns of the table."""
    return read_table(spark, out_dir, name).where(F.col("trusted").cast("boolean")).drop("trusted", "reasons")


def read_quarantined(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The quarantined records of a table that ``split_warehouse`` wrote, whole, with their ``reasons``."""
    return read_table(spark, out_dir, name).where(~F.col("trusted").cast("boolean")).drop("trusted")


def warehouse_quality_gate(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every record that fails a check or refers to nothing, with all reasons; both kinds are written apart."""
    target = out_dir or work_dir(spark, "gated")
    split_warehouse(spark, folder, target)
    found = None
    for name in HOSPITAL_TABLES:
        rows = read_quarantined(spark, target, name)
        part = rows.select(F.lit(name).alias("table_name"), F.col(gate.record_id(name, rows)).alias("record_id"), "reasons")
        found = part if found is None else found.unionByName(part)
    return found


def claims_wide(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each billing record with its encounter, patient, provider and denials, written as one table."""
    tables = read_tables(spark, folder, ("claims_and_billing", "encounters", "patients", "providers", "denials"))
    return spark.read.parquet(write_parquet_version(wide.claims_wide(tables), out_dir or work_dir(spark, "claims-wide")))


def defect_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often each provider's records fail each check, compared with the whole hospital."""
    return sources.defect_sources(read_tables(spark, folder, (
        "encounters", "patients", "claims_and_billing", "diagnoses", "procedures")))


def join_key_discovery(spark: SparkSession, folder: str, min_share: float = 0.9) -> DataFrame:
    """Columns whose values nearly all occur in a unique column of another table."""
    return keys.join_keys(read_tables(spark, folder), min_share)


# ---- reference SQL ------------------------------------------------------------------

def _quarantined_sql(table: str) -> str:
    """The quarantined records of one table, from the SQL of each check."""
    key = gate.RECORD_IDS.get(table, HOSPITAL_COLUMNS[table][0])
    found = [f"SELECT {key} AS id, '{check}' AS reason FROM ({getattr(quality, check.upper() + '_SQL')})"
             for check, source in CHECK_TABLES if source == table]
    found += [f"""SELECT {key} AS id, 'unmatched {e.child_column}' AS reason FROM {table} c WHERE c.{e.child_column} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {e.parent_table} p WHERE p.{e.parent_column} = c.{e.child_column})"""
              for e in EDGES if e.child_table == table]
    if not found:
        return f"SELECT '{table}' AS table_name, {key} AS record_id, NULL::VARCHAR[] AS reasons FROM {table} WHERE false"
    return (f"SELECT '{table}' AS table_name, id AS record_id, list_sort(list(DISTINCT reason)) AS reasons FROM (\n"
            + "\nUNION ALL ".join(found) + "\n) GROUP BY id")


WAREHOUSE_QUALITY_GATE_SQL = "\nUNION ALL\n".join(_quarantined_sql(t) for t in HOSPITAL_TABLES)


def _claims_wide_sql() -> str:
    looked_up = ", ".join(f"{t}.{c} AS {t}_{c}" for t in ("encounters", "patients", "providers") for c in HOSPITAL_COLUMNS[t])
    return f"""
WITH e AS (SELECT DISTINCT * FROM encounters),
d AS (SELECT claim_id, count(*) AS n, sum(denied_amount)::DECIMAL(18,2) AS total
      FROM (SELECT DISTINCT * FROM denials) GROUP BY claim_id)
SELECT c.*, {looked_up}, coalesce(d.n, 0) AS denial_count, d.total AS denied_total
FROM (SELECT DISTINCT * FROM claims_and_billing) c LEFT JOIN e AS encounters ON encounters.encounter_id = c.encounter_id
LEFT JOIN patients ON patients.patient_id = encounters.patient_id
LEFT JOIN providers ON providers.provider_id = encounters.provider_id LEFT JOIN d ON d.claim_id = c.claim_id
"""


CLAIMS_WIDE_SQL = _claims_wide_sql()


def _defect_sources_sql() -> str:
    ids = {t: f"{gate.RECORD_IDS.get(t, HOSPITAL_COLUMNS[t][0])}" for t in HOSPITAL_TABLES}
    parts = []
    for table, checks in sources.TRACED.items():
        for check in checks:
            provider = "r.provider_id" if table == "encounters" else "e.provider_id"
            parts.append(f"""SELECT '{check}' AS check_name, {provider} AS provider_id, count(*) AS records,
       count(*) FILTER (WHERE r.{ids[table]} IN (SELECT {ids[table]} FROM ({getattr(quality, check.upper() + '_SQL')}))) AS flagged_records
FROM (SELECT DISTINCT * FROM {table}) r LEFT JOIN (SELECT DISTINCT encounter_id, provider_id FROM encounters) e
  ON e.encounter_id = r.encounter_id GROUP BY ALL""")
    return f"""
WITH c AS ({" UNION ALL ".join(parts)}),
w AS (SELECT check_name, sum(flagged_records)::DOUBLE / sum(records) AS whole FROM c GROUP BY check_name)
SELECT check_name, provider_id, records, flagged_records, flagged_records::DOUBLE / records AS flagged_share,
       CASE WHEN whole > 0 THEN flagged_records::DOUBLE / records / whole END AS lift FROM c JOIN w USING (check_name)
"""


DEFECT_SOURCES_SQL = _defect_sources_sql()

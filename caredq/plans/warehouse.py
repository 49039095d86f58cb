"""Warehouse jobs: ingest, rebuild, deduplication, exports and read-only SQL.

Jobs that write take an output folder; when none is given they write to a new
folder under the session's checkpoint folder, which a cluster shares.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from caredq.operators import checks as chk
from caredq.operators import dedup
from caredq.operators import readonly
from caredq.operators import scoring as sc
from caredq.session import work_dir
from caredq.sources import exports
from caredq.sources.ingest import ingest, land_table, rebuild_warehouse
from caredq.sources.tables import write_version
from caredq.sources.warehouse import CORE_TABLES, HOSPITAL_TABLES, read_if_there, read_table, read_tables, table_path

log = logging.getLogger(__name__)


def _land(spark: SparkSession, folder: str, name: str, out_dir: str | None) -> DataFrame:
    target = out_dir or work_dir(spark, f"{name}-typed")
    path, rows = land_table(ingest(read_table(spark, folder, name)), target)
    log.info("landed %s: %d rows written to %s", name, rows, path)
    return spark.read.parquet(path)


def claims_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The raw claims extract landed as a typed table."""
    return _land(spark, folder, "claims_and_billing", out_dir)


def encounters_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The raw encounters extract landed as a typed table."""
    return _land(spark, folder, "encounters", out_dir)


def warehouse_rebuild(spark: SparkSession, folder: str, target_dir: str | None = None) -> DataFrame:
    """All nine hospital tables re-landed from the extracts in ``folder``; rows loaded per table."""
    manifest = {name: table_path(folder, name) for name in HOSPITAL_TABLES}
    return rebuild_warehouse(spark, manifest, target_dir or work_dir(spark, "warehouse"), source_root=folder)


def claims_dedup(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Claims with repeated deliveries removed, written as a table."""
    target = out_dir or work_dir(spark, "claims-dedup")
    path, _ = land_table(dedup.deduplicate(read_table(spark, folder, "claims_and_billing")), target)
    return spark.read.parquet(path)


def dq_flagged_export(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Each check's flagged rows written as a CSV folder, and the flagged-row counts.

    Each export counts its rows on their way into the writer (an observed metric of
    the same job), so the counts cost no second pass over the tables.
    """
    target = (out_dir or work_dir(spark, "dq-flagged")).rstrip("/")
    tables = read_tables(spark, folder, ("patients", "encounters", "claims_and_billing", "diagnoses", "procedures"))

    def export(name: str) -> int:
        written = Observation()
        flagged = chk.flagged_rows(tables, name).observe(written, F.count(F.lit(1)).alias("rows"))
        exports.write_csv(flagged, f"{target}/{name}")
        return int(written.get["rows"])

    # The eight writes are independent Spark jobs; submit them side by side.
    names = [name for name, _ in chk.CHECK_TABLES]
    with ThreadPoolExecutor(max_workers=4) as pool:
        flagged_rows = dict(zip(names, pool.map(export, names)))
    counts = spark.createDataFrame([(name, table, flagged_rows[name]) for name, table in chk.CHECK_TABLES],
                                   CHECK_COUNTS_SCHEMA).coalesce(1)
    exports.write_csv(counts, f"{target}/_counts")
    return exports.read_csv(spark, f"{target}/_counts", schema=CHECK_COUNTS_SCHEMA)


CHECK_COUNTS_SCHEMA = StructType([StructField("check_name", StringType(), False),
                                  StructField("table_name", StringType(), False),
                                  StructField("flagged_rows", LongType(), False)])


def dq_report_json(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Scan, check counts, scorecard and overall index published as JSON records."""
    tables = read_tables(spark, folder, ("patients", "encounters", "claims_and_billing", "denials",
                                         "diagnoses", "procedures"))
    records = exports.json_records(sc.quality_report(tables, CORE_TABLES))
    target = out_dir or work_dir(spark, "dq-report")
    path = write_version(records, target, lambda w, p: w.partitionBy("report").json(p))
    return spark.read.schema("record string, report string").json(path).select("report", "record")


def query_session(spark: SparkSession, folder: str) -> SparkSession:
    """A session of its own whose views are the nine hospital tables, and which can't read files by their path."""
    session = spark.newSession()
    session.conf.set("spark.sql.runSQLOnFiles", "false")
    for name in HOSPITAL_TABLES:
        read_table(session, folder, name).createOrReplaceTempView(name)
    return session


def readonly_sql(spark: SparkSession, folder: str, preview_rows: int = 5) -> DataFrame:
    """Run each statement of ``sql_requests`` under the read-only guard: row count and preview, or a typed error.

    One row per request.  People hand in a few statements at a time; each of them is a Spark job
    over whole tables, submitted beside the others, and one handed in twice runs once.
    """
    requests = read_if_there(spark, folder, "sql_requests", "request_id bigint, sql string").orderBy("request_id").collect()
    statements = list(dict.fromkeys(r.sql or "" for r in requests))
    session = query_session(spark, folder)
    checks = readonly.check_statements(session, statements)

    def run(item: tuple) -> readonly.SqlOutcome:
        statement, checked = item
        return readonly.run_readonly_sql(session, statement, preview_rows, checked=checked)

    with ThreadPoolExecutor(max_workers=4) as pool:
        outcomes = dict(zip(statements, pool.map(run, zip(statements, checks))))
    rows = [(r.request_id, *readonly.outcome_row(r.sql, outcomes[r.sql or ""], preview_rows)) for r in requests]
    return spark.createDataFrame(rows, f"request_id bigint, {readonly.OUTCOME_SCHEMA}")


def claims_upsert(spark: SparkSession, stored_root: str, batch: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Merge a batch into the claims snapshot table at ``stored_root`` and return the merged table."""
    dedup.merge_into_snapshot_table(spark, stored_root, batch, "billing_id", batch_id)
    return dedup.read_snapshot_table(spark, stored_root)


def start_claims_table(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Start a claims snapshot table at ``root`` from the deduplicated claims."""
    dedup.write_snapshot_table(dedup.deduplicate(read_table(spark, folder, "claims_and_billing")), root)
    return dedup.read_snapshot_table(spark, root)


__all__ = ["claims_ingest", "encounters_ingest", "warehouse_rebuild", "claims_dedup", "dq_flagged_export",
           "dq_report_json", "readonly_sql", "claims_upsert", "start_claims_table"]


# ---- reference SQL ------------------------------------------------------------------

_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '<NA>', '#N/A')"
_DATE_TEXT = ("try_strptime(trim({c}), ['%d-%m-%Y %H:%M:%S', '%d-%m-%Y %H:%M', '%d-%m-%Y', "
              "'%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d'])")


def _ingest_sql(table: str, columns: dict[str, str]) -> str:
    """columns: name -> 'text', 'date', 'timestamp' or 'keep'."""
    parts = []
    for name, kind in columns.items():
        cleared = f"CASE WHEN {name} IN {_TOKENS} THEN NULL ELSE {name} END"
        if kind == "text":
            parts.append(f"{cleared} AS {name}")
        elif kind == "date":
            parts.append(f"CAST({_DATE_TEXT.format(c=cleared)} AS DATE) AS {name}")
        elif kind == "timestamp":
            parts.append(f"{_DATE_TEXT.format(c=cleared)} AS {name}")
        else:
            parts.append(name)
    parts.append("TIMESTAMP '2025-06-30 00:00:00' AS _etl_loaded_at")
    return f"SELECT {', '.join(parts)} FROM {table}"


CLAIMS_INGEST_SQL = _ingest_sql("claims_and_billing", {
    "billing_id": "text", "patient_id": "text", "encounter_id": "text", "insurance_provider": "text",
    "payment_method": "text", "claim_id": "text", "claim_billing_date": "timestamp", "billed_amount": "keep",
    "paid_amount": "keep", "claim_status": "text", "denial_reason": "text"})

ENCOUNTERS_INGEST_SQL = _ingest_sql("encounters", {
    "encounter_id": "text", "patient_id": "text", "provider_id": "text", "visit_date": "date",
    "visit_type": "text", "department": "text", "reason_for_visit": "text", "diagnosis_code": "text",
    "admission_type": "text", "discharge_date": "date", "length_of_stay": "keep", "status": "text",
    "readmitted_flag": "keep"})

CLAIMS_DEDUP_SQL = "SELECT DISTINCT * FROM claims_and_billing"

WAREHOUSE_REBUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'loaded' AS status, count(*) AS row_count FROM {t}" for t in HOSPITAL_TABLES)

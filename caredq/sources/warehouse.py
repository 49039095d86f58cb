"""The hospital warehouse: table names, relationships and folder layout.

A warehouse folder holds one Parquet table per name, ``<folder>/<name>.parquet``
(a file or a folder of part files).  Readers return lazy DataFrames, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from caredq.session import path_exists

HOSPITAL_TABLES = (
    "patients", "providers", "encounters", "claims_and_billing", "denials",
    "diagnoses", "procedures", "medications", "lab_tests",
)

# The four tables the quality index scores.
CORE_TABLES = ("patients", "encounters", "claims_and_billing", "denials")

LOAD_TIME_COLUMN = "_etl_loaded_at"


@dataclass(frozen=True)
class Edge:
    """A declared child-to-parent key relationship."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


# The declared relationships; denials reach encounters only through claims.
EDGES = (
    Edge("encounters", "patient_id", "patients", "patient_id"),
    Edge("claims_and_billing", "encounter_id", "encounters", "encounter_id"),
    Edge("lab_tests", "encounter_id", "encounters", "encounter_id"),
    Edge("diagnoses", "encounter_id", "encounters", "encounter_id"),
    Edge("procedures", "encounter_id", "encounters", "encounter_id"),
    Edge("medications", "encounter_id", "encounters", "encounter_id"),
    Edge("denials", "claim_id", "claims_and_billing", "claim_id"),
    Edge("encounters", "provider_id", "providers", "provider_id"),
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One warehouse table as a lazy DataFrame.

    A table written by caredq is a folder of versions; its newest complete version
    is read.  Any other Parquet file or folder is read as it is.
    """
    from caredq.sources.tables import find_latest, read_latest
    path = table_path(folder, name)
    if find_latest(spark, path):
        return read_latest(spark, path)
    return spark.read.parquet(path)


def read_if_there(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """A table that a warehouse may lack; without it, no rows of ``schema``."""
    return read_table(spark, folder, name) if path_exists(spark, table_path(folder, name)) else spark.createDataFrame([], schema)


def read_tables(spark: SparkSession, folder: str, names=HOSPITAL_TABLES) -> dict[str, DataFrame]:
    """Several tables by name, in the order given."""
    return {name: read_table(spark, folder, name) for name in names}


def catalog_columns(tables: dict[str, DataFrame], with_load_time: bool = True) -> dict[str, list[str]]:
    """Lower-cased column names per table, from the schemas alone (no data is read)."""
    out = {}
    for name, df in tables.items():
        cols = [c.lower() for c in df.columns]
        if with_load_time and LOAD_TIME_COLUMN not in cols:
            cols.append(LOAD_TIME_COLUMN)
        out[name.lower()] = cols
    return out


# Documented column order of each hospital table, as landed before ingest.
HOSPITAL_COLUMNS = {
    "patients": ("patient_id", "first_name", "last_name", "dob", "age", "gender", "ethnicity",
                 "insurance_type", "marital_status", "address", "city", "state", "zip", "phone",
                 "email", "registration_date"),
    "providers": ("provider_id", "name", "department", "specialty", "npi", "inhouse", "location",
                  "years_experience", "contact_info", "email"),
    "encounters": ("encounter_id", "patient_id", "provider_id", "visit_date", "visit_type", "department",
                   "reason_for_visit", "diagnosis_code", "admission_type", "discharge_date",
                   "length_of_stay", "status", "readmitted_flag"),
    "claims_and_billing": ("billing_id", "patient_id", "encounter_id", "insurance_provider",
                           "payment_method", "claim_id", "claim_billing_date", "billed_amount",
                           "paid_amount", "claim_status", "denial_reason"),
    "denials": ("claim_id", "denial_id", "denial_reason_code", "denial_reason_description",
                "denied_amount", "denial_date", "appeal_filed", "appeal_status",
                "appeal_resolution_date", "final_outcome"),
    "diagnoses": ("diagnosis_id", "encounter_id", "diagnosis_code", "diagnosis_description",
                  "primary_flag", "chronic_flag"),
    "procedures": ("procedure_id", "encounter_id", "procedure_code", "procedure_description",
                   "procedure_date", "provider_id", "procedure_cost"),
    "medications": ("medication_id", "encounter_id", "drug_name", "dosage", "route", "frequency",
                    "duration", "prescribed_date", "prescriber_id", "cost"),
    "lab_tests": ("lab_id", "encounter_id", "test_name", "test_code", "specimen_type", "test_result",
                  "units", "normal_range", "test_date", "status"),
}

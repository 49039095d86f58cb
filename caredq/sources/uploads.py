"""Importing a folder of uploaded claims files.

Uploads come from many hands: column names differ in case, amounts hold text, and some
files lack what is needed.  Each file is accepted or rejected by itself.  An upload is a
CSV file with a header, or a folder of part files that was written as one.

Files are read by their header: those that share one are read together, so the number of
passes over the data doesn't grow with the number of files.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caredq.functions.dates import parse_timestamp_text
from caredq.operators.claims import UPLOAD_COLUMNS, lenient_total, strip_text
from caredq.session import list_folder
from caredq.sources.ingest import read_csv_text
from caredq.sources.tables import write_parquet_version
from caredq.sources.warehouse import HOSPITAL_COLUMNS, table_path

log = logging.getLogger(__name__)

CLAIM_COLUMNS = HOSPITAL_COLUMNS["claims_and_billing"]
AMOUNTS = ("billed_amount", "paid_amount")


def _upload_name(folder_depth: int) -> Column:
    """The name of the upload that a row comes from: the part of its path below the folder."""
    path = F.regexp_replace("_metadata.file_path", r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    return F.url_decode(F.replace(F.get(F.split(path, "/"), folder_depth), F.lit("+"), F.lit("%2B")))


def read_uploads(spark: SparkSession, paths: Sequence[str], header: Sequence[str]) -> DataFrame:
    """The rows of uploads that share one header: ``file_name`` and the claims columns as text.

    Columns are found ignoring case; those that the header lacks are null, others are left out.
    """
    held: dict[str, str] = {}
    for c in header:
        held.setdefault(c.lower(), c)
    parent = spark._jvm.org.apache.hadoop.fs.Path(paths[0]).getParent().toUri().getPath().rstrip("/")
    return read_csv_text(spark, list(paths)).select(_upload_name(parent.count("/") + 1).alias("file_name"), *[
        (F.col(f"`{held[c]}`") if c in held else F.lit(None).cast("string")).alias(c) for c in CLAIM_COLUMNS])


def typed_claims(rows: DataFrame) -> DataFrame:
    """Uploaded rows with decimal amounts and a billing time; text stays as it is, spaces and all."""
    typed = {c: F.trim(c).try_cast("decimal(18,2)") for c in AMOUNTS}
    typed["claim_billing_date"] = parse_timestamp_text("claim_billing_date")
    return rows.select(*[typed.get(c, F.col(c)).alias(c) for c in rows.columns])


def import_uploads(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Import every usable upload in ``folder`` and report on each one.

    The rows of accepted files go to one typed table ``claims_and_billing`` under ``out_dir``,
    with their ``file_name``.  The report, written there as ``upload_report``, has one row per
    file: ``file_name``, ``status`` (``empty`` without rows, else ``missing_columns`` when a KPI
    column is absent, else ``accepted``), ``missing_columns``, and for accepted files
    ``row_count``, ``total_billed``, ``total_paid`` and ``denial_rate``.
    """
    paths = list_folder(spark, folder)
    with ThreadPoolExecutor(max_workers=8) as pool:
        headers = list(pool.map(lambda path: tuple(read_csv_text(spark, path, multi_line=True).columns), paths))
    groups: dict[tuple[str, ...], list[str]] = {}
    listed = []
    for path, header in zip(paths, headers):
        lacking = [c for c in UPLOAD_COLUMNS if c not in {h.lower() for h in header}]
        listed.append((path.rsplit("/", 1)[-1], lacking))
        if header:
            groups.setdefault(header, []).append(path)

    usable, sums = [], []
    for header, members in groups.items():
        rows = read_uploads(spark, members, header)
        if all(c in {h.lower() for h in header} for c in UPLOAD_COLUMNS):
            usable.append(rows)
        sums.append(rows.groupBy("file_name").agg(
            F.count(F.lit(1)).alias("row_count"), lenient_total(F.col("billed_amount")).alias("total_billed"),
            lenient_total(F.col("paid_amount")).alias("total_paid"),
            F.count_if(F.lower(strip_text(F.col("claim_status"))) == "denied").alias("denied")))
    if usable:
        write_parquet_version(typed_claims(reduce(DataFrame.unionByName, usable)), table_path(out_dir, "claims_and_billing"))

    report = spark.createDataFrame(listed, "file_name string, lacking array<string>")
    if sums:
        report = report.join(reduce(DataFrame.unionByName, sums), "file_name", "left")
    else:
        report = report.selectExpr("*", "0L AS row_count", "0D AS total_billed", "0D AS total_paid", "0L AS denied")
    filled = F.coalesce(F.col("row_count") > 0, F.lit(False))
    accepted = filled & (F.size("lacking") == 0)
    report = report.select(
        "file_name", F.when(~filled, "empty").when(~accepted, "missing_columns").otherwise("accepted").alias("status"),
        F.when(filled, F.col("lacking")).otherwise(F.array().cast("array<string>")).alias("missing_columns"),
        *[F.when(accepted, F.col(c)).alias(c) for c in ("row_count", "total_billed", "total_paid")],
        F.when(accepted, F.col("denied") / F.col("row_count")).alias("denial_rate"))
    return spark.read.parquet(write_parquet_version(report, table_path(out_dir, "upload_report")))

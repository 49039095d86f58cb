"""Reading a claims table from a second database over JDBC, in parallel slices.

Spark opens one connection per slice; each slice selects a range of a numeric
column (or an explicit predicate), so the read scales with the number of executors
instead of funnelling through one connection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

# Claim columns the live copy is compared on.
LIVE_CLAIM_COLUMNS = ("billing_id", "patient_id", "encounter_id", "insurance_provider", "payment_method",
                      "claim_id", "billed_amount", "paid_amount", "claim_status", "denial_reason")


def read_jdbc_slices(spark: SparkSession, url: str, table: str, slice_column: str, lower: int, upper: int,
                     slices: int, properties: Mapping[str, str] | None = None,
                     columns: Sequence[str] = LIVE_CLAIM_COLUMNS, limit: int | None = None) -> DataFrame:
    """``table`` read in ``slices`` ranges of ``slice_column`` between ``lower`` and ``upper``.

    ``limit`` keeps only the first rows in ``slice_column`` order (pushed to the
    database where the dialect allows); by default the whole table is read.
    """
    df = spark.read.jdbc(url, table, column=slice_column, lowerBound=lower, upperBound=upper,
                         numPartitions=slices, properties=dict(properties or {}))
    out = df.select(*columns)
    return out.orderBy(slice_column).limit(limit) if limit is not None else out


def read_jdbc_predicates(spark: SparkSession, url: str, table: str, predicates: Sequence[str],
                         properties: Mapping[str, str] | None = None,
                         columns: Sequence[str] = LIVE_CLAIM_COLUMNS) -> DataFrame:
    """``table`` read with one slice per WHERE predicate (e.g. ranges of a hashed key)."""
    df = spark.read.jdbc(url, table, predicates=list(predicates), properties=dict(properties or {}))
    return df.select(*columns)

"""Duplicate detection, deduplication and keyed merges of claims tables.

Stored tables that take merges are versioned tables (``caredq.sources.tables``): a
merge reads the newest complete version and writes the next one, so a merge
stopped half way leaves the previous table intact and a rerun produces the same
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caredq.session import path_exists
from caredq.sources import tables


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """``(key, copies)`` for key values held by more than one row."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def deduplicate(df: DataFrame) -> DataFrame:
    """One row per distinct row (repeated deliveries are identical rows)."""
    return df.distinct()


def write_snapshot_table(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root``."""
    return tables.write_parquet_version(df, root)


def read_snapshot_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete version of the table at ``root``."""
    return tables.read_latest(spark, root)


def upsert(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """``stored`` with batch rows replacing rows of the same key and new keys added.

    Repeated deliveries of a batch row (identical copies) count once; distinct rows
    sharing a key are the caller's error.  Stored rows whose key the batch holds are
    removed by an anti join against the batch keys, which adaptive execution
    broadcasts once it has measured them small, so the stored table is not shuffled.
    """
    cols = stored.columns
    b = batch.select(*cols).distinct()
    kept = stored.join(b.select(key), key, "left_anti")
    return kept.unionByName(b)


# Beside a table's versions: which version each batch was written as.
BATCHES = "applied-batches"


def _batches(spark: SparkSession, root: str) -> DataFrame:
    """``(batch_id, version)`` of every merge begun on the table at ``root``."""
    path = f"{root.rstrip('/')}/{BATCHES}"
    schema = "batch_id string, version int"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def merge_into_snapshot_table(spark: SparkSession, root: str, batch: DataFrame, key: str,
                              batch_id: str | None = None) -> str:
    """Merge ``batch`` into the versioned table at ``root``; returns the path of the current version.

    The merged table is written as the next version beside the current one, so a
    merge stopped half way leaves the current version in place.  With ``batch_id``, a
    batch that was ever applied is skipped, also after later ones: before the merge its
    id is appended to a list of batches with the number of the version it is about to
    become, and it counts as applied once that version is complete.  There is thus no
    moment at which a merge has happened without being known.  One merge runs at a time.
    """
    _, current = tables.latest_version(spark, root)
    begun = _batches(spark, root)
    if batch_id is not None:
        for row in begun.where(F.col("batch_id") == batch_id).collect():
            if path_exists(spark, tables.version_path(root, row.version) + "/_SUCCESS"):
                return current
    # A number once given to a batch is never given to another.
    last = max(begun.agg(F.max("version")).first()[0] or 0, tables.list_versions(spark, root)[0][0])
    target = tables.version_path(root, last + 1)
    if batch_id is not None:
        spark.createDataFrame([(batch_id, last + 1)], begun.schema).coalesce(1).write.mode("append").parquet(
            f"{root.rstrip('/')}/{BATCHES}")
    upsert(spark.read.parquet(current), batch, key).write.mode("errorifexists").parquet(target)
    return target

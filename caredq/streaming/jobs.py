"""Incremental jobs over folders that receive new Parquet files.

Each job is a Structured Streaming query with a checkpoint folder, so a restart
after a stop resumes from the last committed batch: no file is read twice and none
is skipped.

* ``denial_trend`` keeps per-month totals in the state store (one entry per month,
  so state stays small) and, in complete mode, rewrites the whole trend after each
  batch, which lets a late claim update an old month.
* ``overpaid_quarantine`` is stateless: flagged rows are appended to a Parquet
  folder through the file sink, whose commit log makes each batch land once.
* ``provider_stats`` keeps additive per-provider parts (count, latency sum, min,
  max, errors) and publishes the finished statistics.

Complete results are written by ``foreachBatch`` as new versions of a versioned
table (``caredq.sources.tables``); readers take the newest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from caredq.functions.dates import timestamp_column
from caredq.operators import checks as chk
from caredq.operators import runlog as rl
from caredq.sources.tables import read_latest, write_parquet_version


def _source(spark: SparkSession, folder: str, schema: StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _snapshot_writer(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Each batch's complete result becomes the table's next version; a replayed
        # batch writes the same result once more.
        write_parquet_version(batch, table_dir)
    return write


def _run(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


# ---- denial trend ------------------------------------------------------------------

def denial_trend_parts(claims: DataFrame) -> DataFrame:
    """Per billing month: total and denied claims (works on batch and streaming frames).

    Claims without a parseable billing date form one group without a month, dropped
    after aggregating, so each date is parsed once.
    """
    ts = timestamp_column(claims, "claim_billing_date")
    return (claims.select(F.date_format(ts, "yyyy-MM").alias("month"),
                          (F.col("claim_status") == F.lit("Denied")).alias("_denied"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("total_claims"), F.count_if("_denied").alias("denied_claims"),
                 F.count("month").alias("_dated"))
            .where(F.col("_dated") > 0)
            .drop("_dated"))


def start_denial_trend(spark: SparkSession, source_dir: str, schema: StructType, checkpoint: str,
                       table_dir: str, available_now: bool = True, processing_time: str | None = None,
                       max_files: int | None = None) -> StreamingQuery:
    """Keep the monthly denial trend of claims arriving in ``source_dir`` current."""
    parts = denial_trend_parts(_source(spark, source_dir, schema, max_files))
    writer = parts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(table_dir))
    return _run(writer, checkpoint, available_now, processing_time)


def read_denial_trend(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current trend with its denial rate, in month order."""
    parts = read_latest(spark, table_dir)
    return parts.select("month", "total_claims", "denied_claims",
                        (F.col("denied_claims") / F.col("total_claims")).alias("denial_rate")).orderBy("month")


# ---- overpaid quarantine --------------------------------------------------------------

def start_overpaid_quarantine(spark: SparkSession, source_dir: str, schema: StructType, checkpoint: str,
                              quarantine_dir: str, available_now: bool = True,
                              processing_time: str | None = None,
                              max_files: int | None = None) -> StreamingQuery:
    """Append overpaid claims arriving in ``source_dir`` to ``quarantine_dir``."""
    claims = _source(spark, source_dir, schema, max_files)
    flagged = chk.row_check("overpaid_claims").flagged(claims)
    writer = flagged.writeStream.outputMode("append").format("parquet").option("path", quarantine_dir)
    return _run(writer, checkpoint, available_now, processing_time)


def read_quarantine(spark: SparkSession, quarantine_dir: str, schema: StructType | None = None) -> DataFrame:
    """Rows committed to the quarantine folder (uncommitted files are ignored).

    With ``schema``, that of the claims, it can be read before the first row arrives.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(quarantine_dir)


# ---- provider statistics ------------------------------------------------------------------

def start_provider_stats(spark: SparkSession, source_dir: str, schema: StructType, checkpoint: str,
                         table_dir: str, available_now: bool = True, processing_time: str | None = None,
                         max_files: int | None = None) -> StreamingQuery:
    """Keep per-provider run statistics of run records arriving in ``source_dir`` current."""
    runs = rl.runs(_source(spark, source_dir, schema, max_files))
    parts = rl.provider_stats_parts(runs)
    writer = parts.writeStream.outputMode("complete").foreachBatch(_snapshot_writer(table_dir))
    return _run(writer, checkpoint, available_now, processing_time)


def read_provider_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    return rl.provider_stats_finish(read_latest(spark, table_dir)).orderBy("provider")

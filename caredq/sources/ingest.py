"""Landing raw hospital extracts as typed tables.

Raw extracts arrive as CSV or Parquet with every value as text.  Ingest clears
null tokens in string columns, parses the known date columns by name, and stamps
one load time on every row.  All of it is per-row column work, so ingest is a
single map-only pass that writes in parallel.
"""

from __future__ import annotations

import datetime as _dt
import logging
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from caredq.functions.dates import DATE_COLUMNS, TIMESTAMP_COLUMNS, as_date, as_timestamp
from caredq.session import path_exists
from caredq.sources.tables import write_parquet_version
from caredq.sources.warehouse import LOAD_TIME_COLUMN

log = logging.getLogger(__name__)

# Values that mean "no value" in extracts; matched exactly (case and spaces count).
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>", "#N/A")

LOAD_TIME_DEFAULT = _dt.datetime(2025, 6, 30, 0, 0, 0)


def clear_null_tokens(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Every string column with the null tokens turned into nulls; other columns untouched."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, StringType):
            c = F.when(c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def parse_date_columns(df: DataFrame, date_columns: Sequence[str] = DATE_COLUMNS,
                       timestamp_columns: Sequence[str] = TIMESTAMP_COLUMNS) -> DataFrame:
    """Known date columns parsed in place: timestamps for ``timestamp_columns``, dates for the rest."""
    cols = []
    for f in df.schema.fields:
        if f.name in timestamp_columns:
            cols.append(as_timestamp(f.name, f.dataType).alias(f.name))
        elif f.name in date_columns:
            cols.append(as_date(f.name, f.dataType).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def load_time_literal(load_time: _dt.datetime) -> F.Column:
    """A UTC load time as a timestamp literal that does not depend on the session zone."""
    if load_time.tzinfo is not None:
        load_time = load_time.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    micros = int((load_time - _dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def ingest(df: DataFrame, load_time: _dt.datetime = LOAD_TIME_DEFAULT,
           tokens: Sequence[str] = NULL_TOKENS, date_columns: Sequence[str] = DATE_COLUMNS,
           timestamp_columns: Sequence[str] = TIMESTAMP_COLUMNS) -> DataFrame:
    """Null tokens cleared, date columns parsed, ``_etl_loaded_at`` added; rows and order kept."""
    typed = parse_date_columns(clear_null_tokens(df, tokens), date_columns, timestamp_columns)
    return typed.withColumn(LOAD_TIME_COLUMN, load_time_literal(load_time))


def may_hold_line_breaks(spark: SparkSession, path: str | list[str]) -> bool:
    """Whether a value in the CSV files may go on in the next line.

    Such a value is quoted, so its first line has an odd number of quotes.  The lines are
    counted in parallel, however large a file is.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_text(spark: SparkSession, path: str | list[str], multi_line: bool | None = None) -> DataFrame:
    """CSV files or folders with one header, every column as text with its spaces kept.

    Files whose values hold line breaks take one task each; all others are split among tasks.
    Which of the two it is gets found out from the files, unless ``multi_line`` says so.
    """
    if multi_line is None:
        multi_line = may_hold_line_breaks(spark, path)
    keep = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return spark.read.options(**keep, multiLine=str(multi_line).lower()).csv(path)


def read_extract(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """A raw extract: CSV (header, all columns as text) or Parquet, by file extension."""
    return read_csv_text(spark, path, multi_line) if path.lower().endswith(".csv") else spark.read.parquet(path)


def land_table(df: DataFrame, root: str) -> tuple[str, int]:
    """Write ``df`` as the next version of the table at ``root``; return its path and rows written.

    The new version replaces earlier ones for readers once it is complete; nothing is
    deleted.  Rows are counted on their way into the writer by an observed metric of
    the same job (counted once per partition even when tasks are retried), so
    neither the source nor the written files are read again.
    """
    rows = Observation()
    path = write_parquet_version(df.observe(rows, F.count(F.lit(1)).alias("rows")), root)
    return path, int(rows.get["rows"])


REBUILD_SCHEMA = StructType([StructField("table_name", StringType(), False),
                             StructField("status", StringType(), False),
                             StructField("row_count", LongType(), True)])


def rebuild_warehouse(spark: SparkSession, manifest: Mapping[str, str], target_dir: str,
                      source_root: str | None = None,
                      load_time: _dt.datetime = LOAD_TIME_DEFAULT, parallel_tables: int = 9,
                      multi_line: bool | None = None) -> DataFrame:
    """Ingest every manifest entry into ``<target_dir>/<table>.parquet`` as a new version.

    A missing source is skipped with a warning (status ``missing``, no count); a
    missing ``source_root`` is an error.  Each table is written in parallel by
    Spark and counted from what was written, so a rerun after a stop rewrites every
    table and gives the same result.  ``multi_line`` is that of ``read_csv_text``.
    """
    if source_root is not None and not path_exists(spark, source_root):
        raise FileNotFoundError(f"source folder {source_root} does not exist")
    def load(item):
        name, source = item
        if not path_exists(spark, source):
            log.warning("source for %s not found at %s; skipped", name, source)
            return name, "missing", None
        typed = ingest(read_extract(spark, source, multi_line), load_time)
        _, rows = land_table(typed, f"{target_dir.rstrip('/')}/{name}.parquet")
        return name, "loaded", rows

    # Tables are independent, so their Spark jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel_tables, len(manifest)))) as pool:
        rows = list(pool.map(load, manifest.items()))
    return spark.createDataFrame(rows, REBUILD_SCHEMA)

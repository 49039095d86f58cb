"""Versioned output folders: replace a table without deleting anything.

Every write goes to a new numbered folder under the table's root
(``<root>/snapshot=000000``, ``snapshot=000001`` ...), and readers take the newest
folder that Spark finished (it holds a ``_SUCCESS`` marker).  Replacing a table is
therefore writing its next version: a write stopped half way is never read, the
previous version stays intact until the new one is complete, and no path handed
to the library is ever removed.

Read a versioned table with ``read_latest`` (reading the root itself would see the
version folders as a partition column).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

SNAPSHOT_PREFIX = "snapshot="


def _fs(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def list_versions(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """``(number, path)`` of each version folder under ``root``, complete or not, newest first."""
    fs, hroot = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    out = []
    for status in fs.listStatus(hroot):
        number = status.getPath().getName().removeprefix(SNAPSHOT_PREFIX)
        if status.isDirectory() and number.isdecimal():
            out.append((int(number), status.getPath().toString()))
    return sorted(out, reverse=True)


def version_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/{SNAPSHOT_PREFIX}{number:06d}"


def find_latest(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Number and path of the newest complete version, if any; older ones aren't looked at."""
    for number, path in list_versions(spark, root):
        fs, marker = _fs(spark, path + "/_SUCCESS")
        if fs.exists(marker):
            return number, path
    return None


def latest_version(spark: SparkSession, root: str) -> tuple[int, str]:
    """Number and path of the newest complete version."""
    found = find_latest(spark, root)
    if found is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return found


def next_version_path(spark: SparkSession, root: str) -> str:
    """A folder past every existing version, complete or not."""
    existing = list_versions(spark, root)
    return version_path(root, existing[0][0] + 1 if existing else 0)


def write_version(df: DataFrame, root: str, save: Callable[[DataFrameWriter, str], None]) -> str:
    """Write ``df`` as the next version of ``root`` with ``save(writer, path)``; return its path."""
    path = next_version_path(df.sparkSession, root)
    save(df.write.mode("errorifexists"), path)
    return path


def write_parquet_version(df: DataFrame, root: str) -> str:
    return write_version(df, root, lambda w, p: w.parquet(p))


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """The newest complete version of a versioned table."""
    _, path = latest_version(spark, root)
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)

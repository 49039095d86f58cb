"""Writing results for people and other systems: CSV folders and JSON records.

CSV output has a header and quotes any field holding a comma, quote or line break,
doubling embedded quotes (the common spreadsheet convention, rather than Spark's
default backslash escape).  JSON output is one object per line.  Each write is a new
version of the output folder (``caredq.sources.tables``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caredq.sources.tables import find_latest, write_version

# Spaces at either end of a value are part of it.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of a CSV folder with a header; return its path."""
    return write_version(df, root, lambda w, p: w.options(**CSV_OPTIONS).option("nullValue", "").csv(p))


def read_csv(spark, root: str, schema=None) -> DataFrame:
    """Read the newest version of a CSV folder written by ``write_csv`` (or a plain CSV folder)."""
    found = find_latest(spark, root)
    path = found[1] if found else root
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_json(df: DataFrame, root: str, write_nulls: bool = True) -> str:
    """Write ``df`` as the next version of a JSON-lines folder; null fields are kept unless
    ``write_nulls`` is false.  Returns the version's path."""
    return write_version(df, root, lambda w, p: w.option("ignoreNullFields", str(not write_nulls).lower()).json(p))


def json_records(sections: Mapping[str, DataFrame]) -> DataFrame:
    """``(report, record)`` rows: each section's rows as JSON objects, tagged with the section."""
    parts = [df.select(F.lit(name).alias("report"),
                       F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]),
                                 {"ignoreNullFields": "false"}).alias("record"))
             for name, df in sections.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

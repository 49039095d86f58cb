"""Reading and appending the run log (one JSON object per line).

Each line is parsed as a whole and each field read on its own, so a number written as
text, or a whole number with a decimal point, keeps its run.  Fields that can't be read
are null.  Blank lines and lines that aren't one JSON object are skipped.  A log path
that does not exist reads as an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from caredq.operators.runlog import RUN_SCHEMA
from caredq.session import path_exists


def _read(value: Column, path: str, kind: DataType) -> Column:
    """The part of a variant at ``path``, as ``kind``, field by field."""
    if isinstance(kind, ArrayType):
        return F.transform(F.try_variant_get(value, path, "array<variant>"), lambda x: _read(x, "$", kind.elementType))
    if isinstance(kind, StructType):
        return F.struct(*(_read(value, f"$.{f.name}", f.dataType).alias(f.name) for f in kind.fields))
    return F.try_variant_get(value, path, kind.simpleString())


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """Run records from JSON lines at ``path`` (a file, folder or glob)."""
    schema = spark.createDataFrame([], RUN_SCHEMA).schema
    if not path_exists(spark, path) and not any(ch in path for ch in "*?["):
        return spark.createDataFrame([], schema)
    # Between brackets, so that a line with two objects is malformed instead of read as the first.
    held = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))), "$", "array<variant>")
    lines = spark.read.text(path).select(held.alias("held")).where(F.size("held") == 1).select(F.col("held")[0].alias("run"))
    lines = lines.where(F.try_variant_get("run", "$", "map<string,variant>").isNotNull())
    return lines.select(*(_read(F.col("run"), f"$.{f.name}", f.dataType).alias(f.name) for f in schema.fields))


def append_run_log(df: DataFrame, path: str) -> None:
    """Append one JSON line per row to the log folder, writing null fields too."""
    df.write.mode("append").option("ignoreNullFields", "false").json(path)

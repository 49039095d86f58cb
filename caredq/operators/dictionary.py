"""The annotated profile: statistics of every column beside what it means.

Meanings come from a field dictionary, a table of ``field`` (``table.column``) and
``description``.  A column without an entry of its own has no description.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caredq.operators.profile import profile


def annotated_profile(tables: Mapping[str, DataFrame], dictionary: DataFrame) -> DataFrame:
    """The profile of every table with position, type, nullability and description."""
    meanings = dictionary.groupBy(F.lower("field").alias("field")).agg(F.min("description").alias("description"))
    field = F.lower(F.concat_ws(".", "table_name", "column_name"))
    return (profile(tables).withColumn("field", field).join(meanings, "field", "left")
            .select("table_name", "column_name", "position", "data_type", "nullable", "row_count",
                    "null_count", "min_value", "max_value", "mean_value", "description")
            .orderBy("table_name", "position"))

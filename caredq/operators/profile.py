"""Table profiles: row and column counts, null counts and numeric ranges.

Every statistic of a table comes from one aggregate over that table, so a profile
costs one scan per table however many columns it has; the wide result row is then
turned into one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, NumericType, StructField

from caredq.sources.warehouse import CORE_TABLES


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def is_null_cell(field: StructField) -> Column:
    """Null test for one column; a floating NaN counts as null."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def null_cells_expr(df: DataFrame) -> Column:
    """Aggregate expression: the number of null cells over all columns."""
    fields = df.schema.fields
    if not fields:
        return F.lit(0).cast("long")
    total = None
    for f in fields:
        term = F.count_if(is_null_cell(f))
        total = term if total is None else total + term
    return total.cast("long")


def table_scan(tables: Mapping[str, DataFrame], names: Sequence[str] = CORE_TABLES) -> DataFrame:
    """``(table, row_count, column_count)`` per table."""
    parts = [tables[n].agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table"), "row_count",
                     F.lit(len(tables[n].columns)).cast("int").alias("column_count"))
             for n in names]
    return _union_all(parts)


def profile_nulls(tables: Mapping[str, DataFrame], names: Sequence[str] | None = None) -> DataFrame:
    """``(table_name, column_name, position, row_count, null_count)``, one row per column."""
    parts = []
    for n in (names or list(tables)):
        df = tables[n]
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")] + [
            F.count_if(is_null_cell(f)).alias(f"_n{i}") for i, f in enumerate(fields)]
        wide = df.agg(*aggs)
        rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                  F.lit(i + 1).alias("position"),
                                  F.col(f"_n{i}").alias("null_count"))
                         for i, f in enumerate(fields)])
        parts.append(wide.select(F.lit(n).alias("table_name"), F.col("_rows").alias("row_count"),
                                 F.inline(rows))
                     .select("table_name", "column_name", "position", "row_count", "null_count"))
    return _union_all(parts)


def numeric_fields(df: DataFrame) -> list[tuple[int, StructField]]:
    """Numeric columns (integer, decimal or floating) with their 1-based position."""
    return [(i + 1, f) for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, NumericType)]


def _mean(f: StructField) -> Column:
    """Mean of non-null values as a double; exact sums for integers and decimals."""
    c = F.col(f"`{f.name}`")
    if isinstance(f.dataType, (FloatType, DoubleType)):
        return F.avg(c)
    if isinstance(f.dataType, DecimalType):
        total = F.sum(c.cast(DecimalType(38, f.dataType.scale)))
    else:
        total = F.sum(c.cast("long"))
    return F.try_divide(total.cast("double"), F.count(c).cast("double"))


def profile_numeric(tables: Mapping[str, DataFrame], names: Sequence[str] | None = None) -> DataFrame:
    """``(table_name, column_name, min_value, max_value, mean_value)`` per numeric column."""
    parts = []
    for n in (names or list(tables)):
        df = tables[n]
        fields = numeric_fields(df)
        if not fields:
            continue
        aggs = []
        for i, (_, f) in enumerate(fields):
            c = F.col(f"`{f.name}`")
            aggs += [F.min(c).cast("double").alias(f"_min{i}"), F.max(c).cast("double").alias(f"_max{i}"),
                     _mean(f).alias(f"_avg{i}")]
        wide = df.agg(*aggs)
        rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                  F.col(f"_min{i}").alias("min_value"),
                                  F.col(f"_max{i}").alias("max_value"),
                                  F.col(f"_avg{i}").alias("mean_value"))
                         for i, (_, f) in enumerate(fields)])
        parts.append(wide.select(F.lit(n).alias("table_name"), F.inline(rows)))
    if not parts:
        raise ValueError("no numeric columns in the given tables")
    return _union_all(parts)


def profile(tables: Mapping[str, DataFrame], names: Sequence[str] | None = None) -> DataFrame:
    """Null and numeric profile in one scan per table.

    ``(table_name, column_name, position, data_type, nullable, row_count, null_count,
    min_value, max_value, mean_value)``; the numeric fields are null for other types.
    """
    parts = []
    for n in (names or list(tables)):
        df = tables[n]
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")]
        structs = []
        for i, f in enumerate(fields):
            aggs.append(F.count_if(is_null_cell(f)).alias(f"_n{i}"))
            numeric = isinstance(f.dataType, NumericType)
            if numeric:
                c = F.col(f"`{f.name}`")
                aggs += [F.min(c).cast("double").alias(f"_min{i}"), F.max(c).cast("double").alias(f"_max{i}"),
                         _mean(f).alias(f"_avg{i}")]
            none = F.lit(None).cast("double")
            structs.append(F.struct(
                F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"), F.lit(f.nullable).alias("nullable"),
                F.col(f"_n{i}").alias("null_count"),
                (F.col(f"_min{i}") if numeric else none).alias("min_value"),
                (F.col(f"_max{i}") if numeric else none).alias("max_value"),
                (F.col(f"_avg{i}") if numeric else none).alias("mean_value")))
        wide = df.agg(*aggs)
        parts.append(wide.select(F.lit(n).alias("table_name"), F.col("_rows").alias("row_count"),
                                 F.inline(F.array(*structs)))
                     .select("table_name", "column_name", "position", "data_type", "nullable",
                             "row_count", "null_count", "min_value", "max_value", "mean_value"))
    return _union_all(parts)

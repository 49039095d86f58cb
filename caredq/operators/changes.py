"""What a new delivery of a table changes, before it replaces the stored one."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caredq.operators.checks import BROADCAST_KEY_LIMIT, sized_for_join
from caredq.operators.gate import record_id
from caredq.operators.profile import _union_all


def table_changes(stored: DataFrame, delivered: DataFrame, key: str, broadcast_limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """``(record_id, change, changed_columns)`` for each record that differs between two deliveries.

    ``change`` is ``added``, ``removed`` or ``changed``; changed columns are listed in table order,
    and two nulls are equal.  Repeated rows are one record.

    Only ids and 64-bit fingerprints of the rows are shuffled to find what differs.  The columns
    are then compared for changed records alone.
    """
    columns = stored.columns
    prints = [df.select(F.col(key).alias("record_id"), F.xxhash64(*columns).alias(name))
              for df, name in ((stored, "old"), (delivered, "new"))]
    sides = prints[0].unionByName(prints[1], allowMissingColumns=True).groupBy("record_id").agg(
        F.max("old").alias("old"), F.max("new").alias("new")).where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    found = sized_for_join(sides.select("record_id", change.alias("change")), broadcast_limit)
    ids = found.where("change = 'changed'").select(F.col("record_id").alias("_id"))

    def changed(df: DataFrame, name: str) -> DataFrame:
        rows = df.select(*columns).join(ids, df[key] == ids["_id"], "left_semi").distinct()
        return rows.select(F.col(key).alias("record_id"), F.struct(*columns).alias(name))

    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]
    both = changed(stored, "old").join(changed(delivered, "new"), "record_id")
    none = F.array().cast("array<string>")
    return both.select("record_id", F.lit("changed").alias("change"), F.array_compact(F.array(*differs)).alias("changed_columns")
                       ).unionByName(found.where("change <> 'changed'").select("record_id", "change", none.alias("changed_columns")))


def warehouse_changes(stored: Mapping[str, DataFrame], delivered: Mapping[str, DataFrame]) -> DataFrame:
    """``table_changes`` of every stored table, with its ``table_name``."""
    def compare(name: str) -> DataFrame:
        rows = stored[name]
        return table_changes(rows, delivered[name], record_id(name, rows)).select(F.lit(name).alias("table_name"), "*")

    # The tables are independent, so their Spark jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        return _union_all(list(pool.map(compare, stored)))

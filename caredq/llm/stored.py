"""Intermediate results kept in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caredq.session import work_dir

#: What a side of a join may hold, measured, to be sent to every executor.
BROADCAST_BYTES = 8 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder, and read from there.

    Later uses read the files instead of computing the rows again, also after the loss
    of executors.  The files stay until the checkpoint folder is cleaned.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def attach(rows: DataFrame, found: DataFrame, key: str, values: str) -> DataFrame:
    """``rows`` with the column ``values`` of ``found``, which has one row a key; null without one.

    Both sides are shuffled by the key at every size, and ``found`` becomes the hash table, so
    that the rows with their texts need no sort.
    """
    found = found.select(F.col(key).alias("_key"), F.col(values).alias("_values")).hint("shuffle_hash")
    rows = rows.drop(values)
    return rows.join(found, rows[key] == found["_key"], "left").drop("_key").withColumnRenamed("_values", values)


def without(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """``rows`` but for those whose ``key`` is among the stored ``ids``, which are broadcast only if few."""
    ids = ids.select(F.col(ids.columns[0]).alias("_key"))
    ids = F.broadcast(ids) if ids.count() * 16 <= BROADCAST_BYTES else ids.hint("shuffle_hash")
    return rows.join(ids, rows[key] == ids["_key"], "left_anti")

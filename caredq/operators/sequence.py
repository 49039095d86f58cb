"""Consecutive numbering of rows in a global order, without a single-task window.

``row_number()`` over an unpartitioned window sends every row to one task.
Instead the rows are range-partitioned and sorted on the order keys (Spark samples
the keys to pick balanced ranges), saved with ``checkpoint`` so partition contents
are fixed, numbered inside each partition with ``monotonically_increasing_id``,
and shifted by the row counts of earlier partitions.  The table of per-partition
counts has one row per partition, so broadcasting it is bounded by the partition
count, not the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caredq.session import checkpoint_dir


def number_rows(df: DataFrame, order: Sequence[Column], seq_col: str = "seq",
                partitions: int | None = None) -> DataFrame:
    """``df`` with ``seq_col`` numbering rows 1, 2, ... in ``order``.

    ``order`` should be a total order (end with a unique key); rows that tie
    completely get consecutive numbers in an unspecified order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    fixed = sorted_df.checkpoint(eager=True)
    with_id = fixed.withColumn("_mid", F.monotonically_increasing_id())
    # The partition index sits in the upper 31 bits of the generated id.
    with_id = with_id.withColumn("_part", F.shiftright(F.col("_mid"), 33)) \
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), 33))
    counts = with_id.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select("_part", (F.sum("_cnt").over(Window.orderBy("_part")) - F.col("_cnt")).alias("_off"))
    out = with_id.join(F.broadcast(offsets), "_part", "inner")
    return out.withColumn(seq_col, (F.col("_off") + F.col("_local") + 1).cast("long")) \
        .drop("_mid", "_part", "_local", "_off")

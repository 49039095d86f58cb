"""Finding from the data alone which columns refer to which others."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caredq.operators.profile import _union_all
from caredq.session import checkpoint_dir
from caredq.sources.warehouse import EDGES, Edge

FOUND = ("child_table string, child_column string, parent_table string, parent_column string, child_rows bigint, "
         "matched_rows bigint, matched_share double, declared boolean")


def join_keys(tables: Mapping[str, DataFrame], min_share: float = 0.9, edges: Sequence[Edge] = EDGES) -> DataFrame:
    """Pairs of string columns where at least ``min_share`` of the child's values occur in the parent.

    A parent column has values, and none of them in two records.  Parent and child are columns of
    different tables; names play no part.  Repeated rows count once.

    Every column is reduced to its distinct values with their counts.  Columns then meet at the
    values they share, each as one entry, so a value that fills half a table weighs no more than
    any other; only values of a possible parent lead to pairs.
    """
    columns = [(name, f.name) for name, df in tables.items() for f in df.schema if isinstance(f.dataType, StringType)]
    number = {c: i for i, c in enumerate(columns)}
    cells = _union_all([df.distinct().select(F.inline(F.array(*[
        F.struct(F.lit(number[name, c]).alias("column"), F.col(c).alias("value")) for c in df.columns if (name, c) in number])))
        for name, df in tables.items() if any(name == t for t, _ in columns)])
    spark = cells.sparkSession
    checkpoint_dir(spark)
    values = cells.where("value IS NOT NULL").groupBy("column", "value").agg(F.count("*").alias("n")).checkpoint()
    # One row a column.
    sizes = {r["column"]: (r["cells"], r["most"]) for r in values.groupBy("column").agg(
        F.sum("n").alias("cells"), F.max("n").alias("most")).collect()}
    parents = [c for c, (_, most) in sizes.items() if most == 1]
    table = F.array(*[F.lit(list(tables).index(t)) for t, _ in columns])
    holders = values.groupBy("value").agg(F.collect_list(F.struct("column", "n")).alias("held"))
    met = holders.select("held", F.explode(F.filter("held", lambda x: x["column"].isin(parents))).alias("parent")).select(
        F.col("parent.column").alias("parent"), F.inline("held"))
    matched = met.where(F.get(table, F.col("parent")) != F.get(table, F.col("column"))).groupBy("parent", "column").agg(F.sum("n").alias("n"))
    declared = {((e.child_table, e.child_column), (e.parent_table, e.parent_column)) for e in edges}
    rows = []
    for r in matched.collect():
        child, parent, total = columns[r["column"]], columns[r["parent"]], sizes[r["column"]][0]
        if r["n"] / total >= min_share:
            rows.append((*child, *parent, total, r["n"], r["n"] / total, (child, parent) in declared))
    return spark.createDataFrame(rows, FOUND)

"""Judging every record of the warehouse: which quality checks and references does it fail?

A record fails for each row check that flags it and for each declared relationship in which
its key matches no parent.  Parents count as given, whether they pass or not, so one bad
record doesn't spread to everything that refers to it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caredq.operators.checks import BROADCAST_KEY_LIMIT, row_checks
from caredq.session import checkpoint_dir
from caredq.sources.warehouse import EDGES, Edge

# Records are known by their first column, except where another one is unique.
RECORD_IDS = {"denials": "denial_id"}


def record_id(table: str, df: DataFrame) -> str:
    """The column that identifies a record of ``table``."""
    return RECORD_IDS.get(table, df.columns[0])


def unmatched_keys(tables: Mapping[str, DataFrame], edges: Sequence[Edge] = EDGES,
                   broadcast_limit: int = BROADCAST_KEY_LIMIT) -> dict[Edge, DataFrame]:
    """For each edge, the distinct non-null keys ``_key`` of its child table that no parent row has.

    Only key columns are read, and children of one parent meet it together.  The keys are few in
    a sound warehouse: they are kept in the checkpoint folder, and those of an edge are marked
    for broadcast when there are at most ``broadcast_limit``.
    """
    lost = []
    for parent, column in dict.fromkeys((e.parent_table, e.parent_column) for e in edges):
        keys = reduce(DataFrame.unionByName, [
            tables[e.child_table].select(F.lit(i).alias("_edge"), F.col(e.child_column).alias("_key")).where("_key IS NOT NULL")
            for i, e in enumerate(edges) if (e.parent_table, e.parent_column) == (parent, column)])
        lost.append(keys.distinct().join(tables[parent].select(F.col(column).alias("_key")).distinct(), "_key", "left_anti"))
    found = reduce(DataFrame.unionByName, lost)
    checkpoint_dir(found.sparkSession)
    found = found.checkpoint()
    sizes = dict(found.groupBy("_edge").count().collect())
    out = {}
    for i, edge in enumerate(edges):
        keys = found.where(F.col("_edge") == i).select("_key")
        out[edge] = F.broadcast(keys) if sizes.get(i, 0) <= broadcast_limit else keys
    return out


def judged(tables: Mapping[str, DataFrame], name: str, unmatched: Mapping[Edge, DataFrame], **settings) -> DataFrame:
    """The distinct rows of table ``name`` with ``reasons``, the sorted names of everything wrong with them.

    Reasons are names of row checks and ``unmatched <column>``; a sound row has none.  The table
    is read once.  ``unmatched`` comes from ``unmatched_keys`` and ``settings`` are those of
    ``row_checks``.
    """
    rows = tables[name].distinct()
    columns = rows.columns
    checks = [F.when(c.flag(rows), F.lit(c.name)) for c in row_checks(**settings) if c.table == name]
    for i, (edge, keys) in enumerate((e, keys) for e, keys in unmatched.items() if e.child_table == name):
        lost = F.col(f"_lost{i}").isNotNull()
        rows = rows.join(keys.withColumnRenamed("_key", f"_lost{i}"), F.col(edge.child_column) == F.col(f"_lost{i}"), "left")
        checks.append(F.when(lost, F.lit(f"unmatched {edge.child_column}")))
        if (edge.child_table, edge.parent_table) == ("encounters", "patients"):
            checks.append(F.when(lost | F.col(edge.child_column).isNull(), F.lit("orphan_encounters")))
    reasons = F.array_sort(F.array_compact(F.array(*checks))) if checks else F.array().cast("array<string>")
    return rows.select(*columns, reasons.alias("reasons"))


def is_sound() -> Column:
    return F.size("reasons") == 0

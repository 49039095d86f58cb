"""One wide table for analysts: records beside everything their relationships lead to."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caredq.operators.relations import InvalidJoin, find_edge
from caredq.sources.warehouse import EDGES, Edge


def with_parents(rows: DataFrame, name: str, tables: Mapping[str, DataFrame], parents: Mapping[str, Mapping],
                 edges: Sequence[Edge] = EDGES) -> DataFrame:
    """``rows`` of table ``name``, each with the columns of the rows that it refers to.

    ``parents`` names the tables to look up, and for each of them the tables that it refers to
    itself: ``{"encounters": {"patients": {}}}`` gives a claim its encounter, and the encounter's
    patient.  Looked-up columns are called ``<table>_<column>`` and are null where a key is null
    or unknown.  Parents are put together first, so ``rows`` are shuffled once for each table
    directly named, and a patient with very many encounters meets none but those.

    A lookup must follow a declared relationship from child to parent; anything else, which might
    repeat rows, is an ``InvalidJoin``.  Repeated rows of a looked-up table count once.
    """
    for parent, further in parents.items():
        edge = find_edge(name, parent, edges)
        if edge.child_table != name:
            raise InvalidJoin(f"INVALID_JOIN: {name} may have several rows in {parent}; sum them up instead")
        own = tables[parent].columns
        found = with_parents(tables[parent].distinct(), parent, tables, further, edges)
        found = found.select(*[F.col(c).alias(f"{parent}_{c}" if c in own else c) for c in found.columns])
        rows = rows.join(found, rows[edge.child_column] == found[f"{parent}_{edge.parent_column}"], "left")
    return rows


def claims_wide(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Each billing record with its encounter, that encounter's patient and provider, and its denials.

    Repeated rows count once.  Denials are summed per claim before they are attached, so a claim
    with several is one row still: ``denial_count`` is 0 and ``denied_total`` null without any.
    """
    edge = find_edge("denials", "claims_and_billing")
    sums = (tables["denials"].distinct().where(F.col(edge.child_column).isNotNull())
            .groupBy(F.col(edge.child_column).alias("_denied"))
            .agg(F.count(F.lit(1)).alias("denial_count"), F.sum("denied_amount").cast("decimal(18,2)").alias("denied_total")))
    claims = tables["claims_and_billing"].distinct()
    claims = claims.join(sums, claims[edge.parent_column] == sums["_denied"], "left").drop("_denied")
    wide = with_parents(claims, "claims_and_billing", tables, {"encounters": {"patients": {}, "providers": {}}})
    last = {"denial_count": F.coalesce("denial_count", F.lit(0)).cast("long").alias("denial_count"),
            "denied_total": F.col("denied_total")}
    return wide.select(*[c for c in wide.columns if c not in last], *last.values())

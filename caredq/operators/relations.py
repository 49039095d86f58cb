"""Joins along the declared relationships, and the analytics built on them.

Join strategy is left to Catalyst and adaptive execution: small parents are
broadcast when their size is known at run time, large ones sort-merge, and a
skewed key (such as a placeholder patient holding a tenth of all encounters) is
split by adaptive skew handling.  Where only totals are needed, the child side is
aggregated per join key first so the shuffle carries one row per key, not per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caredq.operators.profile import _union_all
from caredq.sources.warehouse import EDGES, Edge

DENIED = "Denied"


class InvalidJoin(ValueError):
    """A join path that does not follow the declared relationships."""


def find_edge(child: str, parent: str, edges: Sequence[Edge] = EDGES) -> Edge:
    for e in edges:
        if (e.child_table, e.parent_table) == (child, parent):
            return e
    for e in edges:
        if (e.child_table, e.parent_table) == (parent, child):
            return e
    raise InvalidJoin(f"INVALID_JOIN: no declared relationship between {child} and {parent}")


def related_join(tables: Mapping[str, DataFrame], path: Sequence[str],
                 columns: Mapping[str, Sequence[str]] | None = None, how: str = "left",
                 edges: Sequence[Edge] = EDGES) -> DataFrame:
    """Join ``path[0]`` to each following table along a declared edge.

    Every step must link the new table to a table already in the chain.  ``columns``
    picks the columns kept from each table (all by default).  A joined table's key
    column is left out, as it equals the key it was joined on; its other columns whose
    names are taken are called ``<table>_<column>``.
    """
    if not path:
        raise ValueError("empty join path")

    def pick(name: str) -> DataFrame:
        return tables[name].select(*columns[name]) if columns and name in columns else tables[name]

    out = pick(path[0])
    # What each table's columns are called in the result.
    names = {path[0]: {c: c for c in out.columns}}
    for name in path[1:]:
        for prev in reversed(names):
            try:
                edge = find_edge(prev, name, edges)
                break
            except InvalidJoin:
                continue
        else:
            raise InvalidJoin(f"INVALID_JOIN: {name} has no declared relationship with {list(names)}")
        left_key, right_key = edge.child_column, edge.parent_column
        if edge.child_table == name:
            left_key, right_key = right_key, left_key
        if left_key not in names[prev]:
            raise InvalidJoin(f"INVALID_JOIN: key {left_key} was not kept for {name}")
        right, key = pick(name), f"_key_{name}"
        called = {c: f"{name}_{c}" if c in out.columns else c for c in right.columns if c != right_key}
        right = right.select(F.col(right_key).alias(key), *[F.col(c).alias(n) for c, n in called.items()])
        out = out.join(right, out[names[prev][left_key]] == right[key], how).drop(key)
        names[name] = called | {right_key: names[prev][left_key]}
    return out


def broken_references(tables: Mapping[str, DataFrame], edges: Sequence[Edge] = EDGES) -> DataFrame:
    """Per edge: child rows, rows with a null key, and rows whose key no parent has.

    Each child table is counted per key (a hot key collapses map-side).  Edges that
    point at the same parent column share one join with that parent's distinct keys,
    so a parent referenced by five tables is deduplicated and joined once.
    """
    spark = next(iter(tables.values())).sparkSession
    by_parent: dict[tuple[str, str], list[tuple[int, Edge]]] = {}
    for i, e in enumerate(edges):
        by_parent.setdefault((e.parent_table, e.parent_column), []).append((i, e))
    parts = []
    for (parent_table, parent_column), group in by_parent.items():
        per_key = _union_all([
            tables[e.child_table].groupBy(F.col(e.child_column).cast("string").alias("_k"))
            .agg(F.count(F.lit(1)).alias("_n")).withColumn("_edge", F.lit(i))
            for i, e in group])
        parents = (tables[parent_table].select(F.col(parent_column).cast("string").alias("_k"))
                   .where(F.col("_k").isNotNull()).distinct().withColumn("_found", F.lit(True)))
        joined = per_key.join(parents, "_k", "left")
        parts.append(joined.groupBy("_edge").agg(
            F.sum("_n").alias("child_rows"),
            F.sum(F.when(F.col("_k").isNull(), F.col("_n"))).alias("null_keys"),
            F.sum(F.when(F.col("_k").isNotNull() & F.col("_found").isNull(), F.col("_n"))).alias("orphan_rows")))
    counts = _union_all(parts)

    def name(field: str) -> Column:
        return F.element_at(F.array(*[F.lit(getattr(e, field)) for e in edges]), F.col("_edge") + 1)

    zero = F.lit(0).cast("long")
    every_edge = spark.range(len(edges)).select(F.col("id").cast("int").alias("_edge"))
    return (every_edge.join(counts, "_edge", "left")
            .select(name("child_table").alias("child_table"), name("child_column").alias("child_column"),
                    name("parent_table").alias("parent_table"), name("parent_column").alias("parent_column"),
                    F.coalesce(F.col("child_rows"), zero).cast("long").alias("child_rows"),
                    F.coalesce(F.col("null_keys"), zero).cast("long").alias("null_keys"),
                    F.coalesce(F.col("orphan_rows"), zero).cast("long").alias("orphan_rows"))
            .orderBy("_edge"))


# Prefix of the stand-in keys given to null join keys; no real key starts with it.
NULL_KEY_PREFIX = "\u0000null:"


def spread_null_key(key: Column, row_id: Column) -> Column:
    """``key``, or for a null key a unique stand-in that matches nothing.

    A null key never matches in an equi-join, but a shuffle still sends every null
    to the same partition; a per-row stand-in spreads those rows evenly.
    """
    return F.coalesce(key.cast("string"), F.concat(F.lit(NULL_KEY_PREFIX), row_id.cast("string")))


def denial_claim_chain(denials: DataFrame, claims: DataFrame, encounters: DataFrame,
                       patients: DataFrame) -> DataFrame:
    """Denials left-joined to claims, then encounters, then patients.

    Denials reach encounters only through their claim.  Null keys match nothing and
    are spread across partitions; a hot non-null key (a placeholder patient) is left
    to adaptive skew-join splitting.
    """
    d = denials.select("denial_id", "claim_id", "denied_amount")
    c = claims.select(F.col("claim_id").alias("_c_claim"), "billing_id", "billed_amount",
                      F.col("encounter_id").alias("_c_enc"))
    e = encounters.select(F.col("encounter_id").alias("encounter_id"), "provider_id", "department",
                          F.col("patient_id").alias("_e_pat"))
    p = patients.select(F.col("patient_id").alias("patient_id"), "gender")
    step1 = d.join(c, spread_null_key(d["claim_id"], d["denial_id"]) == c["_c_claim"], "left")
    step2 = step1.join(e, spread_null_key(F.col("_c_enc"), F.col("denial_id")) == e["encounter_id"], "left")
    step3 = step2.join(p, spread_null_key(F.col("_e_pat"), F.col("denial_id")) == p["patient_id"], "left")
    return step3.select("denial_id", "claim_id", "denied_amount", "billing_id", "billed_amount",
                        "encounter_id", "provider_id", "department", "patient_id", "gender")


def _claims_per_encounter(claims: DataFrame, denied: str = DENIED) -> DataFrame:
    """Claims aggregated per encounter: one row per encounter id."""
    return claims.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(
        F.sum("billed_amount").alias("_billed"), F.sum("paid_amount").alias("_paid"),
        F.count_if(F.col("claim_status") == F.lit(denied)).alias("_denied"),
        F.countDistinct("billing_id").alias("_claims"))


def provider_efficiency(encounters: DataFrame, claims: DataFrame, top_n: int | None = 10,
                        denied: str = DENIED) -> DataFrame:
    """Per provider: encounters, claims, billed, paid, denied claims and denial rate.

    The result equals grouping ``encounters LEFT JOIN claims`` by provider, where a
    repeated encounter row counts its claims once more in sums.  Claims are first
    aggregated per encounter, and encounter copies are counted per encounter, so
    the join carries one row per encounter rather than one per claim.  Repeated
    encounter rows are identical, so each encounter id has one provider.  Top
    ``top_n`` by billed amount, nulls last, ties by provider id.
    """
    enc = encounters.groupBy("encounter_id", "provider_id").agg(F.count(F.lit(1)).alias("_copies"))
    per_enc = _claims_per_encounter(claims, denied)
    joined = enc.join(per_enc, "encounter_id", "left")
    agg = joined.groupBy("provider_id").agg(
        F.count(F.col("encounter_id")).alias("encounters"),
        F.coalesce(F.sum("_claims"), F.lit(0)).cast("long").alias("claims"),
        F.sum(F.col("_billed") * F.col("_copies")).cast("decimal(18,2)").alias("total_billed"),
        F.sum(F.col("_paid") * F.col("_copies")).cast("decimal(18,2)").alias("total_paid"),
        F.coalesce(F.sum(F.col("_denied") * F.col("_copies")), F.lit(0)).cast("long").alias("denied_claims"))
    out = agg.select("provider_id", "encounters", "claims", "total_billed", "total_paid", "denied_claims",
                     F.when(F.col("claims") > 0, F.col("denied_claims") / F.col("claims"))
                     .otherwise(F.lit(0.0)).alias("denial_rate"))
    ordered = out.orderBy(F.col("total_billed").desc_nulls_last(), F.col("provider_id").asc_nulls_first())
    return ordered.limit(top_n) if top_n is not None else ordered


def department_costs(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Per department: joined encounter rows and the mean billed sum per encounter.

    Billed amounts are summed per encounter first and inner-joined to encounters,
    so encounters without claims drop out; highest mean first.
    """
    per_enc = claims.groupBy("encounter_id").agg(F.sum("billed_amount").alias("_billed"))
    joined = encounters.select("encounter_id", "department").where(F.col("department").isNotNull()) \
        .join(per_enc, "encounter_id", "inner")
    return (joined.groupBy("department").agg(
        F.count(F.lit(1)).alias("encounters"),
        F.try_divide(F.sum("_billed").cast("double"), F.count("_billed").cast("double"))
        .alias("avg_billed_per_encounter"))
        .orderBy(F.col("avg_billed_per_encounter").desc_nulls_last(), F.col("department")))


def provider_distinct_counts_approx(encounters: DataFrame, claims: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct encounters, claims and patients per provider (HyperLogLog sketches).

    Every sketch belongs to a provider: encounters and patients are counted without a
    join, and claims look up their encounter's provider, from the left side, which
    adaptive execution can split where one encounter has many claims.  With ``lg_k``
    14 the relative standard error is under 1%.
    """
    seen = encounters.groupBy("provider_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("encounter_id", lg_k)).alias("_e"),
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", lg_k)).alias("_p"))
    providers = (encounters.where(F.col("encounter_id").isNotNull())
                 .select("encounter_id", F.col("provider_id").alias("_provider")).distinct())
    billed = (claims.select("encounter_id", "billing_id").join(providers, "encounter_id")
              .groupBy("_provider").agg(F.hll_sketch_estimate(F.hll_sketch_agg("billing_id", lg_k)).alias("_c")))
    joined = seen.join(billed, F.col("provider_id").eqNullSafe(F.col("_provider")), "left")
    return joined.select(
        "provider_id", F.col("_e").cast("double").alias("encounters_approx"),
        F.coalesce("_c", F.lit(0)).cast("double").alias("claims_approx"),
        F.col("_p").cast("double").alias("patients_approx"))


def source_reconcile(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Per source: row count, billed min, max and mean, and claim-contract pass and fail counts.

    Rows are not matched by key; each source is profiled in one aggregate.
    """
    from caredq.operators.contracts import claim_contract_counts
    parts = []
    for name, df in sources.items():
        ok, failed = claim_contract_counts(df)
        billed = F.col("billed_amount")
        parts.append(df.agg(
            F.count(F.lit(1)).alias("row_count"), F.min(billed).cast("double").alias("min_billed"),
            F.max(billed).cast("double").alias("max_billed"),
            F.try_divide(F.sum(billed).cast("double"), F.count(billed).cast("double")).alias("mean_billed"),
            ok, failed).select(F.lit(name).alias("source"), "row_count", "min_billed", "max_billed",
                               "mean_billed", "contract_ok", "contract_failed"))
    return _union_all(parts)

"""Row-level quality checks.

Each check is written once as a predicate over its table's columns and feeds three
uses: listing the flagged rows, counting them in a per-table aggregate, and the
anomaly part of the quality index.  Checks read tables as given; dates stored as
text are parsed on the fly.

The orphan check needs a second table.  Listing orphans is a ``left_anti`` join
(a null patient id never matches, so it is kept); counting them pre-aggregates
the child keys first, so a patient id that holds a large share of encounters
collapses to one row before the join shuffle.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caredq.functions.dates import date_column
from caredq.session import checkpoint_dir

AS_OF_DEFAULT = _dt.date(2025, 6, 30)

GENDER_CODES = ("male", "female", "other", "unknown")
INSURER_PLACEHOLDERS = ("unknown", "n/a", "na")

# ICD-10-CM shape: letter (not U), digit, digit or A/B, then optionally a dot and
# 1-4 digits or capitals other than U.  Anchored with \A and \z (Java's $ would
# accept a trailing newline).
ICD10_PATTERN = r"\A[A-TV-Z][0-9][0-9AB](\.[0-9A-TV-Z]{1,4})?\z"
# CPT: exactly four or five ASCII digits.
CPT_PATTERN = r"\A[0-9]{4,5}\z"


@dataclass(frozen=True)
class RowCheck:
    """A check that looks at one row of one table at a time.

    ``predicate`` maps the table to a boolean Column that is true for flagged rows
    (never null).  ``columns`` are the output columns; ``extra`` derives more.
    """

    name: str
    table: str
    predicate: Callable[[DataFrame], Column]
    columns: tuple[str, ...]
    extra: Callable[[DataFrame], dict[str, Column]] = field(default=lambda df: {})
    order_key: str | None = None

    def flag(self, df: DataFrame) -> Column:
        return F.coalesce(self.predicate(df), F.lit(False))

    def flagged(self, df: DataFrame, max_rows: int | None = None) -> DataFrame:
        extra = self.extra(df)
        cols = [F.col(c) if c not in extra else extra[c].alias(c) for c in self.columns]
        # The bare predicate (a null drops the row anyway) lets Catalyst push it into the scan.
        out = df.filter(self.predicate(df)).select(*cols)
        if max_rows is not None:
            key = self.order_key or self.columns[0]
            out = out.orderBy(F.col(key).asc_nulls_last()).limit(max_rows)
        return out


def _require(df: DataFrame, *cols: str) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing column(s) {missing}; table has {df.columns}")


# ---- predicates -------------------------------------------------------------

def overpaid_predicate(df: DataFrame) -> Column:
    _require(df, "paid_amount", "billed_amount")
    return F.col("paid_amount").isNotNull() & F.col("billed_amount").isNotNull() & (
        F.col("paid_amount") > F.col("billed_amount"))


def date_order_predicate(df: DataFrame) -> Column:
    _require(df, "visit_date", "discharge_date")
    visit, discharge = date_column(df, "visit_date"), date_column(df, "discharge_date")
    # The comparison is null when either date is missing; each date is parsed once.
    return F.coalesce(discharge < visit, F.lit(False))


def gender_predicate(df: DataFrame, codes: Sequence[str] = GENDER_CODES) -> Column:
    _require(df, "gender")
    return F.col("gender").isNull() | ~F.lower(F.col("gender")).isin(*codes)


def calc_age(df: DataFrame, as_of: _dt.date = AS_OF_DEFAULT) -> Column:
    """Whole calendar years between the birth year and the ``as_of`` year."""
    return (F.lit(as_of.year) - F.year(date_column(df, "dob"))).cast("int")


def age_predicate(df: DataFrame, as_of: _dt.date = AS_OF_DEFAULT, tolerance: int = 2) -> Column:
    _require(df, "dob", "age")
    c = calc_age(df, as_of)
    # Null when either the birth date or the age is missing; the birth date is parsed once.
    return F.coalesce(F.abs(c - F.col("age")) > tolerance, F.lit(False))


def code_pattern_predicate(column: str, pattern: str) -> Callable[[DataFrame], Column]:
    def predicate(df: DataFrame) -> Column:
        _require(df, column)
        code = F.col(column).cast("string")
        return code.isNull() | ~code.rlike(pattern)
    return predicate


def insurer_predicate(df: DataFrame, placeholders: Sequence[str] = INSURER_PLACEHOLDERS) -> Column:
    _require(df, "insurance_provider")
    ins = F.col("insurance_provider")
    return ins.isNull() | (F.trim(ins) == "") | F.lower(ins).isin(*placeholders)


# ---- the registered checks ----------------------------------------------------

def row_checks(as_of: _dt.date = AS_OF_DEFAULT, icd10_pattern: str = ICD10_PATTERN,
               cpt_pattern: str = CPT_PATTERN) -> list[RowCheck]:
    """The single-table checks, in report order."""
    return [
        RowCheck("overpaid_claims", "claims_and_billing", overpaid_predicate,
                 ("billing_id", "claim_id", "billed_amount", "paid_amount", "claim_status")),
        RowCheck("discharge_before_visit", "encounters", date_order_predicate,
                 ("encounter_id", "visit_date", "discharge_date", "department"),
                 extra=lambda df: {"visit_date": date_column(df, "visit_date"),
                                   "discharge_date": date_column(df, "discharge_date")}),
        RowCheck("invalid_gender", "patients", gender_predicate,
                 ("patient_id", "first_name", "last_name", "gender")),
        RowCheck("age_dob_mismatch", "patients", lambda df: age_predicate(df, as_of),
                 ("patient_id", "first_name", "last_name", "dob", "age", "calc_age"),
                 extra=lambda df: {"dob": date_column(df, "dob"), "calc_age": calc_age(df, as_of)}),
        RowCheck("invalid_icd10", "diagnoses", code_pattern_predicate("diagnosis_code", icd10_pattern),
                 ("diagnosis_id", "encounter_id", "diagnosis_code")),
        RowCheck("invalid_cpt", "procedures", code_pattern_predicate("procedure_code", cpt_pattern),
                 ("procedure_id", "encounter_id", "procedure_code")),
        RowCheck("invalid_insurer", "claims_and_billing", insurer_predicate,
                 ("billing_id", "patient_id", "encounter_id", "insurance_provider")),
    ]


def row_check(name: str, **kwargs) -> RowCheck:
    for check in row_checks(**kwargs):
        if check.name == name:
            return check
    raise KeyError(name)


# Check name and the table its rows come from, in report order.
CHECK_TABLES = (
    ("orphan_encounters", "encounters"),
    ("overpaid_claims", "claims_and_billing"),
    ("discharge_before_visit", "encounters"),
    ("invalid_gender", "patients"),
    ("age_dob_mismatch", "patients"),
    ("invalid_icd10", "diagnoses"),
    ("invalid_cpt", "procedures"),
    ("invalid_insurer", "claims_and_billing"),
)

ORPHAN_COLUMNS = ("encounter_id", "patient_id", "visit_date", "department")


# Largest key set joined by broadcast; above it the join shuffles both sides.
BROADCAST_KEY_LIMIT = 2_000_000


def missing_keys(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """Distinct non-null child keys that no parent row has (both sides reduced to distinct keys first)."""
    keys = child.select(F.col(child_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    parents = parent.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return keys.join(parents, "_k", "left_anti")


def sized_for_join(keys: DataFrame, limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """``keys`` saved to the checkpoint folder and marked for broadcast when its row count is
    at most ``limit``; a larger key set is joined with a shuffle instead."""
    checkpoint_dir(keys.sparkSession)
    saved = keys.checkpoint(eager=True)
    return F.broadcast(saved) if saved.count() <= limit else saved


def orphan_encounters(encounters: DataFrame, patients: DataFrame, max_rows: int | None = None,
                      key: str = "patient_id", broadcast_limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Encounters whose patient id is null or matches no patient (nulls in patients hide nothing).

    The orphan ids are found from distinct ids alone, then joined back: by broadcast
    when their number is within ``broadcast_limit`` (the encounters are not
    shuffled at all), by a shuffle join otherwise.
    """
    orphan_ids = sized_for_join(missing_keys(encounters, patients, key, key).withColumn("_orphan", F.lit(True)),
                                broadcast_limit)
    out = (encounters.join(orphan_ids, encounters[key] == orphan_ids["_k"], "left")
           .where(F.col(key).isNull() | F.col("_orphan").isNotNull())
           .select(*ORPHAN_COLUMNS))
    if max_rows is not None:
        out = out.orderBy(F.col("encounter_id").asc_nulls_last()).limit(max_rows)
    return out


def orphan_count(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    """One row ``(child_rows, null_keys, orphan_rows)`` for a child-to-parent key edge.

    Child keys are counted per key first, so repeated keys (and a hot key) shrink
    map-side before the join; parents contribute distinct non-null keys only.  The
    per-key counts are left-joined to the parent keys and summed in one aggregate.
    """
    per_key = child.groupBy(F.col(child_key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parents = (parent.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
               .withColumn("_found", F.lit(True)))
    joined = per_key.join(parents, "_k", "left")
    zero = F.lit(0).cast("long")
    return joined.agg(
        F.coalesce(F.sum("_n"), zero).cast("long").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), zero).cast("long").alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col("_k").isNotNull() & F.col("_found").isNull(), F.col("_n"))), zero)
        .cast("long").alias("orphan_rows"))


def flagged_rows(tables: dict[str, DataFrame], name: str, max_rows: int | None = None,
                 **kwargs) -> DataFrame:
    """The rows one named check flags."""
    if name == "orphan_encounters":
        return orphan_encounters(tables["encounters"], tables["patients"], max_rows)
    check = row_check(name, **kwargs)
    return check.flagged(tables[check.table], max_rows)


def check_counts(tables: dict[str, DataFrame], **kwargs) -> DataFrame:
    """``(check_name, table_name, flagged_rows)`` for all eight checks.

    One aggregate per table evaluates every row check of that table in a single
    scan; the orphan count uses the pre-aggregated key join.
    """
    by_table: dict[str, list[RowCheck]] = {}
    for check in row_checks(**kwargs):
        by_table.setdefault(check.table, []).append(check)
    parts = []
    for table, checks in by_table.items():
        df = tables[table]
        agg = df.agg(*[F.count_if(c.flag(df)).alias(c.name) for c in checks])
        parts.append(agg.select(F.inline(F.array(*[
            F.struct(F.lit(c.name).alias("check_name"), F.col(c.name).alias("flagged_rows"))
            for c in checks]))).withColumn("table_name", F.lit(table)))
    orphans = orphan_count(tables["encounters"], tables["patients"], "patient_id", "patient_id")
    parts.append(orphans.select(F.lit("orphan_encounters").alias("check_name"),
                                (F.col("null_keys") + F.col("orphan_rows")).alias("flagged_rows"),
                                F.lit("encounters").alias("table_name")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    order = F.create_map(*[x for i, (n, _) in enumerate(CHECK_TABLES) for x in (F.lit(n), F.lit(i))])
    return (out.select("check_name", "table_name", F.col("flagged_rows").cast("long"))
            .orderBy(order[F.col("check_name")]))

"""Row contracts and declarative rule suites.

The claim row contract lists, per row, every reason the row breaks it.  A rule
suite is a list of small declarations (name, table, kind, columns) that become
boolean Columns, so many rules over one table cost one scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Required text fields, then required non-negative amounts; the rest are optional.
CLAIM_REQUIRED_TEXT = ("billing_id", "patient_id", "encounter_id", "insurance_provider", "claim_status")
CLAIM_REQUIRED_AMOUNTS = ("billed_amount", "paid_amount")
CLAIM_OPTIONAL = ("payment_method", "claim_id", "denial_reason")


def _missing_number(c: Column) -> Column:
    d = c.cast("double")
    return c.isNull() | F.isnan(d)


def claim_contract_errors(df: DataFrame,
                          required_text: Sequence[str] = CLAIM_REQUIRED_TEXT,
                          required_amounts: Sequence[str] = CLAIM_REQUIRED_AMOUNTS) -> Column:
    """``array<string>`` of the row's violations, in field order (empty when it passes).

    An empty string passes a required text field; an amount fails when null, NaN
    or below zero.
    """
    missing = [c for c in (*required_text, *required_amounts) if c not in df.columns]
    if missing:
        raise ValueError(f"claims table lacks {missing}")
    parts = [F.when(F.col(c).isNull(), F.lit(f"{c}: missing")) for c in required_text]
    for c in required_amounts:
        col = F.col(c)
        parts.append(F.when(_missing_number(col), F.lit(f"{c}: missing"))
                     .when(col.cast("double") < 0, F.lit(f"{c}: negative")))
    return F.array_compact(F.array(*parts))


def claim_contract_violations(claims: DataFrame) -> DataFrame:
    """One row per failing claims row: ``billing_id, errors``."""
    errors = claim_contract_errors(claims)
    return (claims.select("billing_id", errors.alias("errors"))
            .where(F.size("errors") > 0))


def claim_contract_summary(claims: DataFrame, examples: int = 5) -> DataFrame:
    """One row: ``rows_ok, rows_failed, examples``.

    Examples are the failing rows with the smallest billing ids, as
    ``'<billing_id>: <error>; <error>'``; they come from a bounded top-k, so no
    group of rows is gathered in one place.
    """
    flagged = claims.select("billing_id", claim_contract_errors(claims).alias("errors"))
    counts = flagged.agg(
        F.count_if(F.size("errors") == 0).alias("rows_ok"),
        F.count_if(F.size("errors") > 0).alias("rows_failed"))
    failing = flagged.where(F.size("errors") > 0)
    top = (failing.orderBy(F.col("billing_id").asc_nulls_last()).limit(examples)
           .select(F.col("billing_id"),
                   F.concat(F.coalesce(F.col("billing_id"), F.lit("None")), F.lit(": "),
                            F.array_join("errors", "; ")).alias("msg")))
    sample = top.agg(F.transform(
        F.array_sort(F.collect_list(F.struct("billing_id", "msg"))),
        lambda s: s["msg"]).alias("examples"))
    return counts.select("rows_ok", "rows_failed", sample.scalar().alias("examples"))


def claim_contract_counts(claims: DataFrame) -> tuple[Column, Column]:
    """Aggregate expressions counting rows that pass and fail the claim contract."""
    errors = claim_contract_errors(claims)
    return (F.count_if(F.size(errors) == 0).alias("contract_ok"),
            F.count_if(F.size(errors) > 0).alias("contract_failed"))


@dataclass(frozen=True)
class Rule:
    """A declared rule: ``kind`` is ``missing_values`` or ``negative_amounts``."""

    name: str
    table: str
    kind: str
    columns: tuple[str, ...]

    @staticmethod
    def from_mapping(m: Mapping) -> "Rule":
        return Rule(str(m["name"]), str(m["table"]), str(m["kind"]), tuple(m["columns"]))

    def violation(self, df: DataFrame) -> Column:
        missing = [c for c in self.columns if c not in df.columns]
        if missing:
            raise ValueError(f"rule {self.name}: table {self.table} has no column(s) {missing}")
        if not self.columns:
            raise ValueError(f"rule {self.name}: no columns")
        if self.kind == "missing_values":
            conds = [F.col(c).isNull() for c in self.columns]
        elif self.kind == "negative_amounts":
            conds = [F.coalesce(F.col(c) < 0, F.lit(False)) for c in self.columns]
        else:
            raise ValueError(f"rule {self.name}: unknown kind {self.kind!r}")
        out = conds[0]
        for c in conds[1:]:
            out = out | c
        return out


def rule_suite_counts(tables: Mapping[str, DataFrame], rules: Iterable[Rule | Mapping]) -> DataFrame:
    """``(rule_name, table_name, violations)`` per rule, one scan per table.

    An unknown table or column raises before any job runs.
    """
    parsed = [r if isinstance(r, Rule) else Rule.from_mapping(r) for r in rules]
    if not parsed:
        raise ValueError("no rules given")
    by_table: dict[str, list[Rule]] = {}
    for r in parsed:
        if r.table not in tables:
            raise ValueError(f"rule {r.name}: unknown table {r.table!r}")
        by_table.setdefault(r.table, []).append(r)
    parts = []
    for table, rules_here in by_table.items():
        df = tables[table]
        agg = df.agg(*[F.count_if(r.violation(df)).alias(f"_r{i}") for i, r in enumerate(rules_here)])
        parts.append(agg.select(F.inline(F.array(*[
            F.struct(F.lit(r.name).alias("rule_name"), F.lit(r.table).alias("table_name"),
                     F.col(f"_r{i}").alias("violations"))
            for i, r in enumerate(rules_here)]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("rule_name", "table_name", F.col("violations").cast("long"))

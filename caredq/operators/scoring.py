"""The 0-100 Data Quality Index.

completeness = 100 * (1 - null_cells / (rows * columns)), at least 0
anomaly      = 100 * (1 - min(anomaly_rows / rows, 1))
dqi          = 0.7 * completeness + 0.3 * anomaly

Anomaly rows come from the checks: orphans plus discharge-before-visit for
encounters, overpaid rows for claims, none for other tables (a row failing two
checks counts twice).  Each table is scored from one aggregate over it, plus the
pre-aggregated orphan join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caredq.functions.numeric import round_half_up
from caredq.operators import checks as chk
from caredq.operators.profile import _union_all, null_cells_expr
from caredq.sources.warehouse import CORE_TABLES

COMPLETENESS_WEIGHT = 0.7
ANOMALY_WEIGHT = 0.3

# Index bands on the unrounded score: (lower bound, band), highest first.
DQI_BANDS = ((90.0, "green"), (75.0, "gold"), (60.0, "orange"))
DQI_BAND_DEFAULT = "red"
OVERALL_LABELS = ((90.0, "Excellent"), (75.0, "Good"), (60.0, "Fair"))
OVERALL_LABEL_DEFAULT = "Needs Attention"


def completeness_score(null_cells: Column, rows: Column, columns: Column,
                       empty_value: float = 0.0) -> Column:
    cells = rows.cast("double") * columns.cast("double")
    raw = F.lit(100.0) * (F.lit(1.0) - null_cells.cast("double") / cells)
    return F.when(cells == 0, F.lit(empty_value)).otherwise(F.greatest(raw, F.lit(0.0)))


def anomaly_score(anomaly_rows: Column, rows: Column) -> Column:
    ratio = F.least(anomaly_rows.cast("double") / rows.cast("double"), F.lit(1.0))
    return F.when(rows == 0, F.lit(100.0)).otherwise(F.lit(100.0) * (F.lit(1.0) - ratio))


def dqi_score(completeness: Column, anomaly: Column) -> Column:
    return F.lit(COMPLETENESS_WEIGHT) * completeness + F.lit(ANOMALY_WEIGHT) * anomaly


def band(score: Column, bands=DQI_BANDS, default: str = DQI_BAND_DEFAULT) -> Column:
    out = None
    for bound, label in bands:
        out = (F.when(score >= bound, F.lit(label)) if out is None
               else out.when(score >= bound, F.lit(label)))
    return out.otherwise(F.lit(default))


# Which checks count toward a table's anomaly rows.
ANOMALY_CHECKS = {
    "encounters": ("orphan_encounters", "discharge_before_visit"),
    "claims_and_billing": ("overpaid_claims",),
}


def table_quality_stats(tables: Mapping[str, DataFrame], names: Sequence[str] = CORE_TABLES,
                        anomaly_cap: int | None = None) -> DataFrame:
    """``(table, row_count, column_count, null_cells, anomaly_rows)`` per table.

    ``anomaly_cap`` caps each check's count before summing (the service variant).
    """
    parts = []
    for n in names:
        df = tables[n]
        counted = ANOMALY_CHECKS.get(n, ())
        row_level = [chk.row_check(c) for c in counted if c != "orphan_encounters"]
        aggs = [F.count(F.lit(1)).alias("row_count"), null_cells_expr(df).alias("null_cells")]
        aggs += [F.count_if(c.flag(df)).alias(c.name) for c in row_level]
        stats = df.agg(*aggs)
        terms = [F.col(c.name) for c in row_level]
        if "orphan_encounters" in counted:
            orphans = chk.orphan_count(df, tables["patients"], "patient_id", "patient_id")
            orphan_total = orphans.select((F.col("null_keys") + F.col("orphan_rows")).alias("o")).scalar()
            terms.append(orphan_total)
        if anomaly_cap is not None:
            terms = [F.least(t, F.lit(anomaly_cap)) for t in terms]
        total = F.lit(0)
        for t in terms:
            total = total + t
        parts.append(stats.select(F.lit(n).alias("table"), "row_count",
                                  F.lit(len(df.columns)).cast("int").alias("column_count"),
                                  "null_cells", total.cast("long").alias("anomaly_rows")))
    return _union_all(parts)


def score_rows(stats: DataFrame, digits: int | None = 1, empty_completeness: float = 0.0) -> DataFrame:
    """Scores for stats rows; ``digits=None`` leaves them unrounded."""
    comp = completeness_score(F.col("null_cells"), F.col("row_count"), F.col("column_count"),
                              empty_completeness)
    anom = anomaly_score(F.col("anomaly_rows"), F.col("row_count"))
    dqi = dqi_score(comp, anom)
    rnd = (lambda c: round_half_up(c, digits)) if digits is not None else (lambda c: c)
    return stats.select(
        "table", "row_count", "column_count", "null_cells", rnd(comp).alias("completeness_score"),
        "anomaly_rows", rnd(anom).alias("anomaly_score"), rnd(dqi).alias("dqi_score"),
        band(dqi).alias("dqi_band"))


def dqi_scorecard(tables: Mapping[str, DataFrame], names: Sequence[str] = CORE_TABLES) -> DataFrame:
    """The rounded scorecard with a colour band, one row per table."""
    return score_rows(table_quality_stats(tables, names))


def dqi_scorecard_capped(tables: Mapping[str, DataFrame], names: Sequence[str] = CORE_TABLES,
                         cap: int = 500) -> DataFrame:
    """Unrounded scores with each check's count capped; an empty table is 100% complete."""
    stats = table_quality_stats(tables, names, anomaly_cap=cap)
    return score_rows(stats, digits=None, empty_completeness=100.0).select(
        "table", "row_count", "column_count", "completeness_score", "anomaly_score", "dqi_score")


def table_completeness(tables: Mapping[str, DataFrame], names: Sequence[str] | None = None) -> DataFrame:
    """``(table, row_count, column_count, null_cells, completeness)``, unrounded."""
    parts = []
    for n in (names or list(tables)):
        df = tables[n]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), null_cells_expr(df).alias("null_cells"))
                     .select(F.lit(n).alias("table"), "row_count",
                             F.lit(len(df.columns)).cast("int").alias("column_count"), "null_cells"))
    stats = _union_all(parts)
    return stats.select("table", "row_count", "column_count", "null_cells",
                        completeness_score(F.col("null_cells"), F.col("row_count"),
                                           F.col("column_count")).alias("completeness"))


def table_anomaly_score(tables: Mapping[str, DataFrame], names: Sequence[str] = CORE_TABLES) -> DataFrame:
    """``(table, row_count, anomaly_rows, anomaly)``, unrounded."""
    parts = []
    for n in names:
        df = tables[n]
        counted = ANOMALY_CHECKS.get(n, ())
        row_level = [chk.row_check(c) for c in counted if c != "orphan_encounters"]
        stats = df.agg(F.count(F.lit(1)).alias("row_count"),
                       *[F.count_if(c.flag(df)).alias(c.name) for c in row_level])
        total = F.lit(0)
        for c in row_level:
            total = total + F.col(c.name)
        if "orphan_encounters" in counted:
            orphans = chk.orphan_count(df, tables["patients"], "patient_id", "patient_id")
            total = total + orphans.select((F.col("null_keys") + F.col("orphan_rows")).alias("o")).scalar()
        parts.append(stats.select(F.lit(n).alias("table"), "row_count", total.cast("long").alias("anomaly_rows")))
    stats = _union_all(parts)
    return stats.select("table", "row_count", "anomaly_rows",
                        anomaly_score(F.col("anomaly_rows"), F.col("row_count")).alias("anomaly"))


def dqi_overall(scorecard: DataFrame) -> DataFrame:
    """Row-weighted mean of the rounded scores, to one place, with a label.

    When every table is empty the plain mean is used.
    """
    agg = scorecard.agg(
        F.sum(F.col("row_count")).cast("long").alias("total_rows"),
        F.sum(F.col("row_count").cast("double") * F.col("dqi_score")).alias("_weighted"),
        F.avg("dqi_score").alias("_plain"),
        F.count(F.lit(1)).cast("int").alias("tables"))
    raw = F.when(F.col("total_rows") > 0, F.col("_weighted") / F.col("total_rows").cast("double")) \
        .otherwise(F.col("_plain"))
    score = round_half_up(raw, 1)
    return agg.select(score.alias("overall_score"),
                      band(score, OVERALL_LABELS, OVERALL_LABEL_DEFAULT).alias("overall_label"),
                      "total_rows", "tables")


def table_check_stats(tables: Mapping[str, DataFrame], names: Sequence[str] = CORE_TABLES,
                      **check_options) -> DataFrame:
    """``(table, row_count, column_count, null_cells, flagged)`` for ``names`` and every
    table a check reads; ``flagged`` maps each check of the table to its flagged rows.

    Each table is read by one aggregate that counts its rows, its null cells and the
    rows every row check flags; the orphan count adds one pre-aggregated key join.
    """
    checks_of: dict[str, list[chk.RowCheck]] = {}
    for c in chk.row_checks(**check_options):
        checks_of.setdefault(c.table, []).append(c)
    order = list(names) + [t for t in dict.fromkeys(t for _, t in chk.CHECK_TABLES) if t not in names]
    orphans = chk.orphan_count(tables["encounters"], tables["patients"], "patient_id", "patient_id") \
        .select((F.col("null_keys") + F.col("orphan_rows")).alias("o")).scalar()
    parts = []
    for n in order:
        df = tables[n]
        row_level = checks_of.get(n, [])
        stats = df.agg(F.count(F.lit(1)).alias("row_count"), null_cells_expr(df).alias("null_cells"),
                       *[F.count_if(c.flag(df)).alias(c.name) for c in row_level])
        entries = [(F.lit(c.name), F.col(c.name).cast("long")) for c in row_level]
        if n == "encounters":
            entries.append((F.lit("orphan_encounters"), orphans.cast("long")))
        flagged = (F.map_from_arrays(F.array(*[k for k, _ in entries]), F.array(*[v for _, v in entries]))
                   if entries else F.create_map().cast("map<string,bigint>"))
        parts.append(stats.select(F.lit(n).alias("table"), "row_count",
                                  F.lit(len(df.columns)).cast("int").alias("column_count"),
                                  "null_cells", flagged.alias("flagged")))
    return _union_all(parts)


def quality_report(tables: Mapping[str, DataFrame], names: Sequence[str] = CORE_TABLES) -> dict[str, DataFrame]:
    """Scan, check counts, scorecard and overall index from one read of each table.

    The per-table statistics (a few rows) are checkpointed to the shared checkpoint
    folder, so the four results below derive from them without reading the tables
    again.  Returns ``{"scan", "checks", "dqi", "overall"}`` with the columns of
    ``table_scan``, ``checks.check_counts``, ``dqi_scorecard`` and ``dqi_overall``.
    """
    from caredq.session import checkpoint_dir
    spark = next(iter(tables.values())).sparkSession
    checkpoint_dir(spark)
    stats = table_check_stats(tables, names).checkpoint(eager=True)
    core = stats.where(F.col("table").isin(*names))
    scan = core.select("table", "row_count", "column_count")
    check_rank = F.create_map(*[x for i, (c, _) in enumerate(chk.CHECK_TABLES) for x in (F.lit(c), F.lit(i))])
    checks = (stats.select(F.col("table").alias("table_name"), F.explode("flagged").alias("check_name", "flagged_rows"))
              .where(check_rank[F.col("check_name")].isNotNull())
              .select("check_name", "table_name",
                      F.coalesce(F.col("flagged_rows"), F.lit(0).cast("long")).alias("flagged_rows"))
              .orderBy(check_rank[F.col("check_name")]))
    anomaly = F.lit(0).cast("long")
    for table, counted in ANOMALY_CHECKS.items():
        total = F.lit(0).cast("long")
        for c in counted:
            total = total + F.coalesce(F.col("flagged")[c], F.lit(0).cast("long"))
        anomaly = F.when(F.col("table") == table, total).otherwise(anomaly)
    card = score_rows(core.select("table", "row_count", "column_count", "null_cells",
                                  anomaly.cast("long").alias("anomaly_rows")))
    return {"scan": scan, "checks": checks, "dqi": card, "overall": dqi_overall(card)}

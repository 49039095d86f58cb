"""Claims analytics: denial trend, distributions, KPIs and a repeatable sample.

Grouped results are plain ``groupBy`` aggregates, which Spark computes partially
on each partition before the shuffle, so a status or month holding most rows
never concentrates raw rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caredq.functions.dates import timestamp_column
from caredq.session import checkpoint_dir

DENIED = "Denied"
KPI_LABEL = "Sample CA Q1-2025"
UPLOAD_LABEL = "Uploaded Dataset"
UPLOAD_COLUMNS = ("billed_amount", "paid_amount", "claim_status")
# Largest sample taken with a per-task top-k; larger samples use distributed numbering.
TOP_K_MAX = 100_000
# Copies of one row that a sample numbers in one go.
COPY_BLOCK = 1 << 16


def denial_trend(claims: DataFrame, date_col: str = "claim_billing_date",
                 status_col: str = "claim_status", denied: str = DENIED) -> DataFrame:
    """``(month, total_claims, denied_claims, denial_rate)`` per billing month, in month order.

    Rows whose billing date is missing or unparseable are left out: they form one
    group without a month, dropped after aggregating.  (A filter on the month before
    aggregating would be pushed below the projection and parse every date twice.)
    """
    ts = timestamp_column(claims, date_col)
    monthly = (claims.select(F.date_format(ts, "yyyy-MM").alias("month"),
                             (F.col(status_col) == F.lit(denied)).alias("_denied"))
               .groupBy("month")
               .agg(F.count(F.lit(1)).alias("total_claims"), F.count_if("_denied").alias("denied_claims"),
                    F.count("month").alias("_dated"))
               .where(F.col("_dated") > 0))
    return (monthly.select("month", "total_claims", "denied_claims",
                           (F.col("denied_claims") / F.col("total_claims")).alias("denial_rate"))
            .orderBy("month"))


def equal_width_histogram(values: DataFrame, value_col: str, bins: int = 10) -> DataFrame:
    """Equal-width, right-closed bins over all non-null values.

    ``(bucket, lower, upper, bucket_label, cnt)`` for buckets 1..bins, empty ones
    included; no values give no rows.  The lowest edge is lowered by 0.1% of the
    range so the minimum falls in bucket 1; a constant column is widened by 0.1%
    on each side (0.001 at zero).  A value's bucket is 1 plus the number of inner
    edges strictly below it.  The min and max are a scalar subquery, so the binning
    pass streams without a join.
    """
    spark = values.sparkSession
    v = values.select(F.col(value_col).cast("double").alias("v")).where(F.col("v").isNotNull())
    stats = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count(F.lit(1)).alias("n"))
    lo0, hi0 = F.col("lo"), F.col("hi")
    lo = F.when(hi0 > lo0, lo0).otherwise(
        F.when(lo0 == 0, F.lit(-0.001)).otherwise(lo0 - F.lit(0.001) * F.abs(lo0)))
    hi = F.when(hi0 > lo0, hi0).otherwise(
        F.when(hi0 == 0, F.lit(0.001)).otherwise(hi0 + F.lit(0.001) * F.abs(hi0)))
    step = (hi - lo) / F.lit(float(bins))
    adjust = F.when(hi0 > lo0, (hi0 - lo0) * F.lit(0.001)).otherwise(F.lit(0.0))
    # Edge k is lo + k*step; the last edge is hi exactly and the first is lowered.
    edges = F.transform(F.sequence(F.lit(0), F.lit(bins)), lambda k: F.when(k == 0, lo - adjust)
                        .when(k == bins, hi).otherwise(lo + k.cast("double") * step))
    info = stats.select(F.struct(edges.alias("edges"), F.col("n").alias("n")).alias("s")).scalar()
    # The scalar is bound to a column once per branch and read from there.
    with_edges = v.withColumn("_edges", info["edges"])
    bucket = F.lit(1)
    for k in range(2, bins + 1):  # inner edges are elements 2..bins (1-based)
        bucket = bucket + F.when(F.element_at(F.col("_edges"), k) < F.col("v"), 1).otherwise(0)
    counts = with_edges.select(bucket.alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("cnt"))
    frame = (spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bucket"))
             .withColumn("_info", info).where(F.col("_info.n") > 0))
    lower = F.element_at(F.col("_info.edges"), F.col("bucket"))
    upper = F.element_at(F.col("_info.edges"), F.col("bucket") + 1)
    return (frame.join(counts, "bucket", "left")
            .select("bucket", lower.alias("lower"), upper.alias("upper"),
                    F.format_string("(%.3f, %.3f]", lower, upper).alias("bucket_label"),
                    F.coalesce(F.col("cnt"), F.lit(0)).cast("long").alias("cnt"))
            .orderBy("bucket"))


def cost_per_encounter(claims: DataFrame) -> DataFrame:
    """``(encounter_id, total_billed, total_paid)``; null is a group, sums null when all null."""
    return claims.groupBy("encounter_id").agg(
        F.sum("billed_amount").cast("decimal(18,2)").alias("total_billed"),
        F.sum("paid_amount").cast("decimal(18,2)").alias("total_paid"))


def claim_status_counts(claims: DataFrame, status_col: str = "claim_status") -> DataFrame:
    """``(claim_status, cnt)``, largest first; null is a group and case and spaces count."""
    return (claims.groupBy(status_col).agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.col("cnt").desc(), F.col(status_col).asc_nulls_last()))


def billed_sample(claims: DataFrame, n: int = 3000, seed: int = 42,
                  value_col: str = "billed_amount") -> DataFrame:
    """A repeatable uniform sample of ``min(n, m)`` non-null amounts, sorted ascending.

    Each row gets a 64-bit hash as its random key, and the ``n`` smallest keys win: exact
    size and no dependence on partitioning.  Identical rows are counted first and then
    numbered, and the key is taken from the seed, the row and its number, so each copy is
    as likely to be taken as any other row.  One aggregate counts all rows and the rows
    below each threshold of a halving ladder over the key range; the tightest threshold
    that still holds ``n`` rows then drops all others before the final top-``n`` merge.
    Because the keys are uniform, that keeps at most about ``2n`` rows however large the
    table is, and the choice is exact (every one of the ``n`` smallest keys lies below it).
    """
    cols = [F.col(f"`{c}`") for c in claims.columns]
    checkpoint_dir(claims.sparkSession)
    # Kept, as both the thresholds and the sample are taken from it.
    counted = (claims.where(F.col(value_col).isNotNull())
               .select(F.col(value_col).cast("double").alias(value_col), F.xxhash64(*cols).alias("_row"))
               .groupBy(value_col, "_row").agg(F.count(F.lit(1)).alias("_copies")).checkpoint())
    # Copies are numbered in blocks; those of a row with many copies are dealt out to all tasks.
    last = F.floor((F.col("_copies") - 1) / COPY_BLOCK)
    many = (counted.where(F.col("_copies") > COPY_BLOCK)
            .withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), last))).repartition("_row", "_block"))
    blocks = counted.where(F.col("_copies") <= COPY_BLOCK).withColumn("_block", F.lit(0).cast("long")).unionByName(many)
    start = F.col("_block") * COPY_BLOCK
    keyed = (blocks.select(value_col, "_row", F.explode(
        F.sequence(start, F.least(start + COPY_BLOCK, F.col("_copies")) - 1)).alias("_copy"))
        .select(value_col, F.xxhash64(F.lit(seed), "_row", "_copy").alias("_k")))
    # Threshold j keeps keys below -2^63 + 2^(64 - j), a 2^-j share of the key range.
    ladder = [-(2 ** 63) + 2 ** (64 - j) for j in range(1, 64)]
    stats = keyed.agg(F.count(F.lit(1)).alias("m"),
                      *[F.count_if(F.col("_k") < F.lit(t)).alias(f"below{j}") for j, t in enumerate(ladder)]).first()
    want = min(n, stats["m"])
    survivors = keyed
    for j in reversed(range(len(ladder))):
        if stats[f"below{j}"] >= want:
            survivors = keyed.where(F.col("_k") < F.lit(ladder[j]))
            break
    if n <= TOP_K_MAX:
        picked = survivors.orderBy("_k", value_col).limit(n)
    else:
        # Too many rows to hold per task: number the rows in key order across
        # range partitions and keep the first n.
        from caredq.operators.sequence import number_rows
        picked = number_rows(survivors, [F.col("_k"), F.col(value_col)], "_seq").where(F.col("_seq") <= n)
    return picked.select(value_col).orderBy(value_col)


def claims_kpi(claims: DataFrame, label: str = KPI_LABEL, denied: str = DENIED) -> DataFrame:
    """One row: ``period_label, total_billed, total_paid, denial_rate``.

    Sums cover non-null amounts (0 when none); a null status is not denied.
    """
    return claims.agg(
        F.coalesce(F.sum("billed_amount").cast("double"), F.lit(0.0)).alias("total_billed"),
        F.coalesce(F.sum("paid_amount").cast("double"), F.lit(0.0)).alias("total_paid"),
        F.coalesce(F.avg(F.when(F.col("claim_status") == F.lit(denied), 1.0).otherwise(0.0)),
                   F.lit(0.0)).alias("denial_rate"),
    ).select(F.lit(label).alias("period_label"), "total_billed", "total_paid", "denial_rate")


def find_columns(df: DataFrame, wanted: Sequence[str] = UPLOAD_COLUMNS) -> dict[str, str]:
    """Map each wanted name to the frame's column with that name in any letter case."""
    lowered = {}
    for c in df.columns:
        lowered.setdefault(c.lower(), c)
    missing = [w for w in wanted if w.lower() not in lowered]
    if missing:
        raise ValueError(f"upload lacks column(s) {missing}; found {df.columns}")
    return {w: lowered[w.lower()] for w in wanted}


NUMBER = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# Amounts below this are added up exactly, larger ones as doubles.
EXACT_BELOW = 1e18


def lenient_total(c: Column) -> Column:
    """The sum of text or numbers; what isn't a finite decimal number (``n/a``, ``12d``, ``0x10``) counts 0."""
    text = c.cast("string")
    number = F.when(text.rlike(NUMBER), F.trim(text).try_cast("double"))
    finite = F.abs(number) < F.lit(float("inf"))
    small = F.abs(number) < F.lit(EXACT_BELOW)
    exact = F.coalesce(F.trim(text).try_cast("decimal(38,10)"), number.try_cast("decimal(38,10)"))
    return (F.coalesce(F.sum(F.when(small, exact)).cast("double"), F.lit(0.0))
            + F.coalesce(F.sum(F.when(finite & ~small, number)), F.lit(0.0)))


# White space as Python's str.strip() sees it.
PY_WHITESPACE = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def strip_text(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(c, rf"\A{PY_WHITESPACE}+|{PY_WHITESPACE}+\z", "")


def validate_upload(df: DataFrame) -> dict[str, str]:
    """Reject an upload that lacks a column or has no rows; return the column mapping."""
    mapping = find_columns(df)
    if df.isEmpty():
        raise ValueError("upload has no rows")
    return mapping


def upload_kpi(df: DataFrame, label: str = UPLOAD_LABEL, validate: bool = True) -> DataFrame:
    """KPI snapshot of an untidy claims file.

    Column names match in any case; amounts that are not finite numbers count 0;
    status is stripped and lower-cased before comparing with ``denied``.  Returns
    ``period_label, total_billed, total_paid, denial_rate, rows``.
    """
    mapping = validate_upload(df) if validate else find_columns(df)
    billed, paid, status = (F.col(f"`{mapping[c]}`") for c in UPLOAD_COLUMNS)
    is_denied = F.lower(strip_text(status.cast("string"))) == F.lit("denied")
    agg = df.agg(
        lenient_total(billed).alias("total_billed"), lenient_total(paid).alias("total_paid"),
        F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(is_denied, F.lit(False))).alias("_d"))
    return agg.select(
        F.lit(label).alias("period_label"),
        "total_billed", "total_paid",
        F.when(F.col("rows") > 0, F.col("_d") / F.col("rows")).otherwise(F.lit(0.0)).alias("denial_rate"),
        "rows")


def upload_preview(df: DataFrame, rows: int = 200) -> DataFrame:
    """The first rows of an upload with the three KPI columns under their canonical names."""
    mapping = find_columns(df)
    return df.select(*[F.col(f"`{mapping[c]}`").alias(c) for c in UPLOAD_COLUMNS]).limit(rows)


def checked_snapshot(kpi: DataFrame, prefix: str) -> DataFrame:
    """Fail the job when a KPI snapshot is out of range (negative sums, rate outside [0, 1])."""
    bad = ((F.col("total_billed") < 0) | (F.col("total_paid") < 0) |
           (F.col("denial_rate") < 0) | (F.col("denial_rate") > 1))
    guard = F.when(bad, F.raise_error(F.concat(F.lit(f"{prefix} snapshot out of range: "),
                                               F.to_json(F.struct("*")))))
    return kpi.select(F.col("period_label").alias(f"{prefix}_label"),
                      F.coalesce(guard.cast("double"), F.col("total_billed")).alias(f"{prefix}_billed"),
                      F.col("total_paid").alias(f"{prefix}_paid"),
                      F.col("denial_rate").alias(f"{prefix}_denial_rate"))


def kpi_compare(baseline: DataFrame, user: DataFrame) -> DataFrame:
    """Both snapshots side by side with user-minus-baseline deltas (one row each in, one out)."""
    b = checked_snapshot(baseline, "baseline")
    u = checked_snapshot(user, "user")
    b = b.withColumn("_u", u.select(F.struct(*u.columns).alias("u")).scalar())
    uv = F.col("_u")
    return b.select(
        "baseline_label", "baseline_billed", "baseline_paid", "baseline_denial_rate",
        uv["user_label"].alias("user_label"), uv["user_billed"].alias("user_billed"),
        uv["user_paid"].alias("user_paid"), uv["user_denial_rate"].alias("user_denial_rate"),
        (uv["user_billed"] - F.col("baseline_billed")).alias("delta_billed"),
        (uv["user_paid"] - F.col("baseline_paid")).alias("delta_paid"),
        (uv["user_denial_rate"] - F.col("baseline_denial_rate")).alias("delta_denial_rate"))


def kpi_compare_stacked(comparison: DataFrame) -> DataFrame:
    """The comparison as two rows, with the denial rate as a percentage to 2 places."""
    from caredq.functions.numeric import round_half_up
    rows = F.array(
        F.struct(F.lit("baseline").alias("snapshot"), F.col("baseline_label").alias("period_label"),
                 F.col("baseline_billed").alias("total_billed"), F.col("baseline_paid").alias("total_paid"),
                 round_half_up(F.col("baseline_denial_rate") * 100, 2).alias("denial_rate_pct")),
        F.struct(F.lit("user").alias("snapshot"), F.col("user_label").alias("period_label"),
                 F.col("user_billed").alias("total_billed"), F.col("user_paid").alias("total_paid"),
                 round_half_up(F.col("user_denial_rate") * 100, 2).alias("denial_rate_pct")))
    return comparison.select(F.inline(rows))


def quantiles(df: DataFrame, value_col: str, probabilities: Sequence[float] = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99),
              accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles ``(q, value)``; each value is a data value within 1/accuracy of its rank.

    Each partition builds a bounded sketch that is merged at the end, so cost does not
    grow with a hot value.  No values give no rows.
    """
    probs = [float(p) for p in probabilities]
    agg = df.agg(F.percentile_approx(F.col(value_col).cast("double"), probs, accuracy).alias("vals"),
                 F.count(F.col(value_col)).alias("n"))
    return (agg.where(F.col("n") > 0)
            .select(F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"),
                                          F.col("vals").alias("value"))))
            .select(F.col("q").cast("double"), F.col("value").cast("double")))


def upload_snapshot(df: DataFrame, label: str = UPLOAD_LABEL, preview_dir: str | None = None,
                    preview_rows: int = 200) -> DataFrame:
    """Validate an uploaded claims file, keep a preview of its first rows, and return its KPI row.

    An upload with no rows or without one of the three KPI columns is rejected.
    """
    validate_upload(df)
    if preview_dir is not None:
        from caredq.sources.exports import write_csv
        write_csv(upload_preview(df, preview_rows), preview_dir)
    return upload_kpi(df, label, validate=False)

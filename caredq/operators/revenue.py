"""Where money is lost: care that was never billed, and bills that were refused.

Each table is summed per key before it meets another one, so rows of different tables never
multiply each other, and a key that holds many rows shrinks within the tasks that read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caredq.functions.dates import date_column

MONEY = "decimal(18,2)"


def _money(c: Column | str) -> Column:
    """The sum of the non-null amounts, 0 when there is none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def unbilled_care(encounters: DataFrame, procedures: DataFrame, medications: DataFrame,
                  claims: DataFrame) -> DataFrame:
    """Encounters whose procedures and medications cost more than was billed for them.

    ``(encounter_id, department, care_cost, billed_total, shortfall, claims)``.  Repeated rows
    count once.  The three tables are read into one list of costs and bills, each with its own
    id, and summed per encounter; amounts of unknown encounters drop out.
    """
    def lines(df: DataFrame, row_id: str, amount: str, kind: str) -> DataFrame:
        return df.where(F.col("encounter_id").isNotNull()).select(
            "encounter_id", F.lit(kind).alias("kind"), F.col(row_id).alias("id"), F.col(amount).alias("amount"))

    listed = (lines(procedures, "procedure_id", "procedure_cost", "procedure")
              .unionByName(lines(medications, "medication_id", "cost", "medication"))
              .unionByName(lines(claims, "billing_id", "billed_amount", "claim")).distinct())
    billed = F.col("kind") == "claim"
    sums = listed.groupBy("encounter_id").agg(
        _money(F.when(~billed, F.col("amount"))).alias("care_cost"),
        _money(F.when(billed, F.col("amount"))).alias("billed_total"), F.count_if(billed).alias("claims"))
    short = sums.where(F.col("care_cost") > F.col("billed_total"))
    return (encounters.select("encounter_id", "department").distinct().join(short, "encounter_id")
            .select("encounter_id", "department", "care_cost", "billed_total",
                    (F.col("care_cost") - F.col("billed_total")).cast(MONEY).alias("shortfall"), "claims"))


def denial_recovery(denials: DataFrame, claims: DataFrame) -> DataFrame:
    """What denials cost and what appeals win back, per insurer and denial reason.

    A denial takes the insurer of its claim; of several claims with the same ``claim_id``, the
    one with the smallest ``billing_id`` counts.  One is chosen before the join, so no denial is
    counted twice, and only claims with a denial are looked at.  Repeated rows count once.
    """
    denials = denials.select(
        "denial_id", "claim_id", "denial_reason_code", "denied_amount", "appeal_filed",
        F.lower(F.trim("appeal_status")).alias("appeal"), F.lower(F.trim("final_outcome")).alias("outcome"),
        F.datediff(date_column(denials, "appeal_resolution_date"), date_column(denials, "denial_date")).alias("days")).distinct()
    insurers = (claims.select("claim_id", "billing_id", "insurance_provider")
                .join(denials.select("claim_id").distinct(), "claim_id", "left_semi")
                .groupBy("claim_id").agg(F.min(F.struct("billing_id", "insurance_provider"))["insurance_provider"]
                                         .alias("insurance_provider")))
    amount = F.col("denied_amount")
    return denials.join(insurers, "claim_id", "left").groupBy("insurance_provider", "denial_reason_code").agg(
        F.count(F.lit(1)).alias("denials"), _money(amount).alias("denied_total"),
        F.count_if("appeal_filed").alias("appealed"), F.count_if(F.col("appeal") == "won").alias("won"),
        F.count_if(F.col("appeal") == "lost").alias("lost"),
        _money(F.when(F.col("outcome") == "paid", amount)).alias("recovered_total"),
        F.avg("days").alias("avg_days_to_decision"))

"""Lengths of stay and readmissions recomputed from the dates of the encounters.

Whether a visit is a readmission depends on the patient's other encounters.  These are
first reduced to one row per patient and day, so a patient has at most as many rows as
there are days, however many encounters they have; each visit day then looks back over the
days before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caredq.functions.dates import date_column

# A visit counts as a readmission up to this many days after a discharge.
READMISSION_DAYS = 30


def days_since_discharge(stays: DataFrame, within: int = READMISSION_DAYS) -> DataFrame:
    """``(patient_id, visit, days)``: for each patient's visit days, the days since the latest discharge.

    ``stays`` has ``patient_id``, ``visit`` and ``discharge`` dates.  Days without a discharge
    1 to ``within`` days earlier are left out.  A discharge before its own visit is ignored.
    """
    left = F.when(~F.coalesce(F.col("discharge") < F.col("visit"), F.lit(False)), F.col("discharge"))
    day = F.struct(F.col("visit").alias("day"), F.lit(True).alias("visited"), F.lit(False).alias("left"))
    out = F.struct(left.alias("day"), F.lit(False).alias("visited"), F.lit(True).alias("left"))
    days = (stays.where(F.col("patient_id").isNotNull()).select("patient_id", F.inline(F.array(day, out)))
            .where(F.col("day").isNotNull()).groupBy("patient_id", "day")
            .agg(F.max("visited").alias("visited"), F.max("left").alias("left"))
            .withColumn("number", F.unix_date("day")))
    before = Window.partitionBy("patient_id").orderBy("number").rangeBetween(-within, -1)
    since = F.col("number") - F.max(F.when(F.col("left"), F.col("number"))).over(before)
    return (days.withColumn("days", since).where(F.col("visited") & F.col("days").isNotNull())
            .select("patient_id", F.col("day").alias("visit"), "days"))


def stay_readmission_audit(encounters: DataFrame, within: int = READMISSION_DAYS) -> DataFrame:
    """Per encounter, the stay and readmission that its dates give, and whether the recorded values agree.

    Repeated rows count once.  ``actual_stay`` is null without both dates or when negative;
    ``readmitted`` is null without a visit date or patient.  A comparison with a null is null.
    """
    stays = encounters.select(
        "encounter_id", "patient_id", date_column(encounters, "visit_date").alias("visit"),
        date_column(encounters, "discharge_date").alias("discharge"), "length_of_stay", "readmitted_flag").distinct()
    found = days_since_discharge(stays, within)
    stay = F.datediff("discharge", "visit")
    audited = stays.join(found, ["patient_id", "visit"], "left").select(
        "encounter_id", F.when(stay >= 0, stay).alias("actual_stay"), "length_of_stay",
        F.col("days").alias("days_since_discharge"),
        F.when(F.col("visit").isNotNull() & F.col("patient_id").isNotNull(), F.col("days").isNotNull()).alias("readmitted"),
        "readmitted_flag")
    return audited.select(
        "encounter_id", "actual_stay", (F.col("actual_stay") == F.col("length_of_stay")).alias("stay_ok"),
        "days_since_discharge", "readmitted", (F.col("readmitted") == F.col("readmitted_flag")).alias("readmission_ok"))

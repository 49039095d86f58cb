"""Releasing visits to researchers without letting them recognise a patient.

What is released about a patient is coarse, and each combination of it is shared by at least
``k`` patients.  Where it isn't, the state is left out, and if that isn't enough, the visit.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caredq.functions.dates import date_column

TRAITS = ("birth_decade", "gender", "state")


def pseudonym(patient_id: Column | str, secret: str) -> Column:
    """A key that stands for a patient and can't be worked out from the id without the secret."""
    inner = F.sha2(F.concat(F.lit(f"{secret}:"), F.col(patient_id)), 256)
    return F.sha2(F.concat(F.lit(f"{secret}|"), inner), 256)


def _sharing(patients: DataFrame) -> DataFrame:
    """``patients`` with ``sharing``, how many of them have the same traits; nulls are equal."""
    groups = patients.groupBy(*[F.col(t).alias(f"_{t}") for t in TRAITS]).agg(F.count("*").alias("sharing"))
    same = [F.col(t).eqNullSafe(F.col(f"_{t}")) for t in TRAITS]
    return patients.join(groups, same).select(*patients.columns, "sharing")


def research_release(encounters: DataFrame, patients: DataFrame, k: int = 5, secret: str | None = None) -> DataFrame:
    """Visits with a pseudonym and the coarse traits of their patient.

    Patients are counted among those with a visit.  Without a ``secret`` a new one is drawn and
    forgotten, so that nobody can link the release to the ids or to another release.
    """
    visits = encounters.select("encounter_id", "patient_id", F.year(date_column(encounters, "visit_date")).alias("visit_year"),
                               "department", "diagnosis_code", "length_of_stay").distinct()
    born = F.year(date_column(patients, "dob"))
    people = patients.select("patient_id", (born - born % 10).alias("birth_decade"), F.lower(F.trim("gender")).alias("gender"),
                             F.upper(F.trim("state")).alias("state")).distinct()
    people = people.join(visits.select("patient_id").distinct(), "patient_id", "left_semi")
    people = _sharing(people).withColumn("state", F.when(F.col("sharing") >= k, F.col("state"))).drop("sharing")
    people = _sharing(people).where(F.col("sharing") >= k).drop("sharing")
    key = pseudonym("patient_id", secret or secrets.token_hex(32))
    return visits.join(people, "patient_id").select(
        key.alias("patient_key"), *TRAITS, "visit_year", "department", "diagnosis_code", "length_of_stay")

"""Finding people who are registered more than once.

Two registrations are the same person when their cleaned names and their dates of birth
agree.  A registration without a name or a date of birth could be anybody, so it stands for
a person of its own; as each of them has its own key, they are spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caredq.functions.dates import date_column


def clean_name(c: Column | str) -> Column:
    """A name without white space of any kind around it, in lower case."""
    return F.lower(F.regexp_replace(c, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", ""))


def identity_map(patients: DataFrame) -> DataFrame:
    """``(patient_id, surviving_id, registrations)``, one row per patient.

    ``surviving_id`` is the smallest id of the same person and ``registrations`` the number of
    ids that the person has.  Only people with several ids take part in the join.
    """
    first, last, born = clean_name("first_name"), clean_name("last_name"), date_column(patients, "dob")
    named = patients.select("patient_id", first.alias("first"), last.alias("last"), born.alias("born"))
    known = (F.col("first") != "") & (F.col("last") != "") & F.col("born").isNotNull()
    own = F.when(~F.coalesce(known, F.lit(False)), F.col("patient_id"))
    people = named.select("patient_id", F.struct("first", "last", "born", own.alias("own")).alias("person"))
    several = (people.groupBy("person").agg(F.min("patient_id").alias("least"), F.count_distinct("patient_id").alias("ids"))
               .where(F.col("ids") > 1))
    return people.join(several, "person", "left").select(
        "patient_id", F.coalesce("least", "patient_id").alias("surviving_id"),
        F.coalesce("ids", F.lit(1)).cast("long").alias("registrations"))

"""Predicting which claims the insurer will refuse, from what is known when the bill is sent."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caredq.functions.dates import date_column
from caredq.operators.wide import with_parents
from caredq.session import checkpoint_dir, work_dir

REFUSED, ACCEPTED, UNDECIDED = ("denied",), ("paid", "partially paid"), ("pending",)

# What is looked at in the tables a claim leads to.
KNOWN = {
    "encounters": ("encounter_id", "patient_id", "provider_id", "visit_date", "visit_type", "department", "diagnosis_code",
                   "admission_type"),
    "patients": ("patient_id", "insurance_type", "age"),
    "providers": ("provider_id", "specialty", "inhouse"),
}
FEATURES = ("insurer", "payment_method", "amount", "delay", "visit_type", "department", "diagnosis", "admission", "provider",
            "cover", "age", "specialty", "inhouse", "diagnoses", "procedures")


def _clean(c: str) -> Column:
    return F.lower(F.trim(c))


def _size(c: Column) -> Column:
    """A number as one of a few sizes, each twice the one before."""
    return F.when(c > 0, F.floor(F.log2(c.cast("double"))).cast("string")).otherwise("none")


def claim_features(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``billing_id``, ``refused`` (null if undecided) and ``FEATURES`` of each decided or undecided claim.

    All features are categories.  The claim's own status, payment, denial reason and denials are
    not among them.  Repeated rows count once.
    """
    claims = tables["claims_and_billing"]
    status = _clean("claim_status")
    claims = claims.where(status.isin(*REFUSED, *ACCEPTED, *UNDECIDED)).select(
        "billing_id", "encounter_id", _clean("insurance_provider").alias("insurer"), _clean("payment_method").alias("payment_method"),
        _size(F.col("billed_amount")).alias("amount"), date_column(claims, "claim_billing_date").alias("billed"),
        F.when(~status.isin(*UNDECIDED), status.isin(*REFUSED).cast("double")).alias("refused")).distinct()
    known = {name: tables[name].select(*columns) for name, columns in KNOWN.items()}
    wide = with_parents(claims, "claims_and_billing", known, {"encounters": {"patients": {}, "providers": {}}})
    for name in ("diagnoses", "procedures"):
        rows = tables[name]
        counted = rows.groupBy(F.col("encounter_id").alias("_of")).agg(F.count_distinct(rows.columns[0]).alias(name))
        wide = wide.join(counted, wide["encounter_id"] == counted["_of"], "left").drop("_of")
    visit = date_column(wide, "encounters_visit_date")
    found = {
        "delay": _size(F.datediff("billed", visit)), "visit_type": _clean("encounters_visit_type"),
        "department": _clean("encounters_department"), "diagnosis": F.upper(F.substring(F.trim("encounters_diagnosis_code"), 1, 3)),
        "admission": _clean("encounters_admission_type"), "provider": F.upper("encounters_provider_id"),
        "cover": _clean("patients_insurance_type"), "age": F.floor(F.col("patients_age") / 10).cast("string"),
        "specialty": _clean("providers_specialty"), "inhouse": F.col("providers_inhouse").cast("string"),
        "diagnoses": _size(F.col("diagnoses")), "procedures": _size(F.col("procedures")),
    }
    return wide.select("billing_id", "refused", *[F.coalesce(found.get(c, F.col(c)), F.lit("")).alias(c) for c in FEATURES])


def _log_loss(predicted: DataFrame) -> float:
    """The mean log loss of ``denial_probability`` against ``refused``."""
    right = F.when(F.col("refused") == 1, F.col("denial_probability")).otherwise(1 - F.col("denial_probability"))
    return predicted.agg(F.avg(-F.log(F.greatest(right, F.lit(1e-15))))).first()[0]


def denial_risk(tables: Mapping[str, DataFrame], held_out: str = "0", tried_on: str = "1",
                strengths: Sequence[float] = (0.03, 0.3, 3.0)) -> DataFrame:
    """``(billing_id, held_out, denial_probability)`` of every claim that is undecided or held out.

    A logistic regression learns from all decided claims but those whose id ends in ``held_out``.
    How strongly it is held back from telling claims apart is tried out first, on the learned
    claims whose id ends in ``tried_on``: where the features say little about refusals, the
    result stays near the share of refused claims.  Where only one outcome is known, every
    claim gets that share, or a half without any outcome.
    """
    claims = claim_features(tables)
    checkpoint_dir(claims.sparkSession)
    hashed = FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=1 << 16)
    apart = F.col("refused").isNotNull() & F.col("billing_id").endswith(held_out)
    rows = hashed.transform(claims).select("billing_id", "refused", "features", apart.alias("held_out")).checkpoint()
    learned = rows.where(F.col("refused").isNotNull() & ~F.col("held_out"))
    trial = F.col("billing_id").endswith(tried_on)
    share, kinds, first_kinds, tried = learned.agg(
        F.avg("refused"), F.count_distinct("refused"), F.count_distinct(F.when(~trial, F.col("refused"))), F.count_if(trial)).first()
    wanted = rows.where(F.col("refused").isNull() | F.col("held_out"))
    if kinds < 2:
        return wanted.select("billing_id", "held_out", F.lit(0.5 if share is None else share).alias("denial_probability"))

    def predicted(known: DataFrame, strength: float, unknown: DataFrame) -> DataFrame:
        # A model just fitted holds on to its session, which can't always be sent to executors; a stored one doesn't.
        path = work_dir(known.sparkSession, "refusal-model")
        LogisticRegression(labelCol="refused", regParam=strength, maxIter=50).fit(known).save(path)
        model = LogisticRegressionModel.load(path)
        return model.transform(unknown).withColumn("denial_probability", vector_to_array("probability")[1])

    strength = max(strengths)
    if first_kinds == 2 and tried:
        strength = min(strengths, key=lambda x: _log_loss(predicted(learned.where(~trial), x, learned.where(trial))))
    return predicted(learned, strength, wanted).select("billing_id", "held_out", "denial_probability")

"""Comparing the assistant's models and prompt versions by what their answers were worth."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caredq.operators.runlog import runs
from caredq.operators.sql_audit import answer_audit


def quality_report(log: DataFrame, answers: DataFrame, catalog: Mapping[str, Sequence[str]]) -> DataFrame:
    """Per provider, model and prompt version: runs, errors, latency, cost, and the worth of the answers.

    ``log`` holds run records and ``answers`` the SQL answers, audited against ``catalog`` (table
    name to columns).  Repeated run records count once.  Answers are summed per run before they
    meet the runs, so a run with several of them is one run with one latency and one cost.
    Answers of unknown runs are left out.
    """
    logged = runs(log).select("run_id", "provider", "model", "prompt_version", "total_latency_s", "has_error",
                              "cost_usd_est").distinct()
    per_run = answer_audit(answers, catalog, keep=["run_id"]).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("answers"), F.count_if("valid").alias("valid"), F.sum("confidence").alias("confidence"))
    cost, valid = F.coalesce(F.sum("cost_usd_est"), F.lit(0.0)), F.coalesce(F.sum("valid"), F.lit(0))
    n = F.coalesce(F.sum("answers"), F.lit(0))
    return logged.join(per_run, "run_id", "left").groupBy("provider", "model", "prompt_version").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("has_error").alias("error_runs"),
        F.avg("total_latency_s").alias("avg_latency_s"), cost.alias("cost_usd"), n.cast("long").alias("answers"),
        valid.cast("long").alias("valid_answers"), F.try_divide(F.sum("confidence"), n).alias("avg_confidence"),
        F.try_divide(cost, valid).alias("cost_per_valid_answer"))

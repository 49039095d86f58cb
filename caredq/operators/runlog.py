"""Analytics over the assistant's run log.

A run record holds summary fields and an array of events; an event is an LLM call
(named by ``agent``) or a tool call (named by ``tool``).  Per-run facts such as
``has_error`` and the start time are computed with array functions inside the
record, so they need no shuffle; events are flattened with ``posexplode``.

Defaults: a missing or null provider or model reads ``unknown``, prompt version
``v1``, latency and call counts 0; tokens and cost stay null.  The empty provider
is a value of its own.  On events, a null status reads ``ok`` and a null latency 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caredq.functions.numeric import round_half_up
from caredq.operators.sequence import number_rows

LLM_CALL = "llm_call"
TOOL_CALL = "tool_call"

EVENT_SCHEMA = ("struct<type:string,agent:string,tool:string,latency_s:double,prompt_hash:string,"
                "tokens_in:bigint,tokens_out:bigint,cost_usd_est:double,status:string,error:string,ts:double>")
RUN_SCHEMA = ("run_id string, prompt_version string, provider string, model string, total_latency_s double, "
              f"llm_calls bigint, tool_calls bigint, tokens_in bigint, tokens_out bigint, cost_usd_est double, "
              f"events array<{EVENT_SCHEMA}>")


def _is_error(e: Column) -> Column:
    return F.coalesce(e["status"] == F.lit("error"), F.lit(False))


def epoch_to_timestamp(c: Column) -> Column:
    return F.timestamp_seconds(c)


def runs(log: DataFrame) -> DataFrame:
    """One typed row per run record with defaults, ``has_error``, ``ts`` and ``dt``.

    ``ts`` is the first event time in array order that is neither null nor 0 (not the
    minimum); ``dt`` is that instant as a timestamp.
    """
    events = F.col("events")
    first_ts = F.get(F.filter(events, lambda e: e["ts"].isNotNull() & (e["ts"] != 0)), 0)["ts"]
    return log.select(
        "run_id",
        F.coalesce(F.col("prompt_version"), F.lit("v1")).alias("prompt_version"),
        F.coalesce(F.col("provider"), F.lit("unknown")).alias("provider"),
        F.coalesce(F.col("model"), F.lit("unknown")).alias("model"),
        F.coalesce(F.col("total_latency_s").cast("double"), F.lit(0.0)).alias("total_latency_s"),
        F.coalesce(F.col("llm_calls").cast("long"), F.lit(0).cast("long")).alias("llm_calls"),
        F.coalesce(F.col("tool_calls").cast("long"), F.lit(0).cast("long")).alias("tool_calls"),
        F.col("tokens_in").cast("long").alias("tokens_in"),
        F.col("tokens_out").cast("long").alias("tokens_out"),
        F.col("cost_usd_est").cast("double").alias("cost_usd_est"),
        first_ts.alias("ts"),
        epoch_to_timestamp(first_ts).alias("dt"),
        F.coalesce(F.exists(events, _is_error), F.lit(False)).alias("has_error"),
        "events")


RUN_COLUMNS = ("run_id", "prompt_version", "provider", "model", "total_latency_s", "llm_calls",
               "tool_calls", "tokens_in", "tokens_out", "cost_usd_est", "ts", "dt", "has_error")


def events(run_rows: DataFrame) -> DataFrame:
    """One row per event of the given runs (output of ``runs``), in array order."""
    exploded = run_rows.select("run_id", "provider", "model",
                               F.posexplode("events").alias("event_index", "e"))
    e = F.col("e")
    return exploded.select(
        "run_id", F.col("event_index").cast("int").alias("event_index"), "provider", "model",
        F.coalesce(e["type"], F.lit("")).alias("event_type"),
        F.coalesce(e["agent"], e["tool"], F.lit("")).alias("agent"),
        F.coalesce(e["latency_s"], F.lit(0.0)).alias("latency_s"),
        e["tokens_in"].alias("tokens_in"), e["tokens_out"].alias("tokens_out"),
        F.coalesce(e["status"], F.lit("ok")).alias("status"),
        e["error"].alias("error"), e["ts"].alias("ts"),
        epoch_to_timestamp(e["ts"]).alias("dt"))


@dataclass(frozen=True)
class RunFilter:
    """Provider and model are ``All`` or an exact value; ``errors_only`` keeps failed runs."""

    provider: str = "All"
    model: str = "All"
    errors_only: bool = False

    def apply(self, run_rows: DataFrame) -> DataFrame:
        out = run_rows
        if self.provider != "All":
            out = out.where(F.col("provider") == F.lit(self.provider))
        if self.model != "All":
            out = out.where(F.col("model") == F.lit(self.model))
        if self.errors_only:
            out = out.where(F.col("has_error"))
        return out


LISTING_COLUMNS = ("run_id", "provider", "model", "total_latency_s", "llm_calls", "tool_calls",
                   "tokens_in", "tokens_out", "has_error", "prompt_version", "dt")


def run_listing(run_rows: DataFrame, flt: RunFilter = RunFilter()) -> DataFrame:
    """Runs that pass the filter, in the eleven-column listing."""
    return flt.apply(run_rows).select(*LISTING_COLUMNS)


def filtered_events(run_rows: DataFrame, flt: RunFilter = RunFilter()) -> DataFrame:
    """Events of the runs that pass the filter.

    Runs and their events live in the same record, so filtering runs before
    flattening replaces a semi join.
    """
    return events(flt.apply(run_rows))


def facets(run_rows: DataFrame) -> DataFrame:
    """Distinct ``(facet, value)`` for providers and models."""
    pairs = run_rows.select(F.inline(F.array(
        F.struct(F.lit("provider").alias("facet"), F.col("provider").alias("value")),
        F.struct(F.lit("model").alias("facet"), F.col("model").alias("value")))))
    return pairs.distinct().orderBy("facet", "value")


def summary(run_rows: DataFrame) -> DataFrame:
    """Runs, error runs, success percentage, mean latency and token totals (one row)."""
    agg = run_rows.agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("has_error").alias("error_runs"),
        F.avg("total_latency_s").alias("_lat"),
        F.coalesce(F.sum("tokens_in"), F.lit(0)).cast("long").alias("tokens_in_total"),
        F.coalesce(F.sum("tokens_out"), F.lit(0)).cast("long").alias("tokens_out_total"))
    return agg.select(
        "runs", "error_runs",
        F.when(F.col("runs") > 0, F.lit(100.0) * (F.col("runs") - F.col("error_runs")) / F.col("runs"))
        .otherwise(F.lit(0.0)).alias("success_pct"),
        F.coalesce(F.col("_lat"), F.lit(0.0)).alias("avg_latency_s"),
        "tokens_in_total", "tokens_out_total")


def _run_order() -> list[Column]:
    return [F.col("dt").asc_nulls_last(), F.col("run_id").asc_nulls_last()]


def latency_series(run_rows: DataFrame) -> DataFrame:
    """Runs with a latency, in time order (nulls last, then run id), numbered from 1."""
    base = run_rows.where(F.col("total_latency_s").isNotNull()) \
        .select("run_id", "dt", "total_latency_s", "provider", "model")
    return number_rows(base, _run_order()).select("seq", "run_id", "dt", "total_latency_s",
                                                  "provider", "model")


def token_series(run_rows: DataFrame) -> DataFrame:
    """Runs reporting both token counts, in time order, numbered from 1."""
    base = run_rows.where(F.col("tokens_in").isNotNull() & F.col("tokens_out").isNotNull()) \
        .select("run_id", "dt", "tokens_in", "tokens_out")
    return number_rows(base, _run_order()).select("seq", "run_id", "dt", "tokens_in", "tokens_out")


def token_stats(run_rows: DataFrame) -> DataFrame:
    """Mean tokens in and out over runs reporting both, and their ratio (one row)."""
    both = run_rows.where(F.col("tokens_in").isNotNull() & F.col("tokens_out").isNotNull())
    agg = both.agg(
        F.try_divide(F.sum("tokens_in").cast("double"), F.count(F.lit(1)).cast("double")).alias("avg_tokens_in"),
        F.try_divide(F.sum("tokens_out").cast("double"), F.count(F.lit(1)).cast("double")).alias("avg_tokens_out"),
        F.count(F.lit(1)).alias("rows"))
    ratio = F.when(F.col("avg_tokens_out") != 0, F.col("avg_tokens_in") / F.col("avg_tokens_out"))
    return agg.select("avg_tokens_in", "avg_tokens_out", ratio.alias("in_out_ratio"), "rows")


def agent_latency(event_rows: DataFrame) -> DataFrame:
    """Per agent over LLM calls: mean, min and max latency (3 places) and calls; slowest first."""
    llm = event_rows.where(F.col("event_type") == F.lit(LLM_CALL))
    agg = llm.groupBy("agent").agg(F.avg("latency_s").alias("_avg"), F.min("latency_s").alias("_min"),
                                   F.max("latency_s").alias("_max"), F.count(F.lit(1)).alias("calls"))
    return (agg.select("agent", round_half_up("_avg", 3).alias("avg_latency_s"),
                       round_half_up("_min", 3).alias("min_latency_s"),
                       round_half_up("_max", 3).alias("max_latency_s"), "calls")
            .orderBy(F.col("avg_latency_s").desc(), "agent"))


def agent_errors(event_rows: DataFrame) -> DataFrame:
    """Per agent over LLM calls: calls, error calls and error percentage (1 place); worst first."""
    llm = event_rows.where(F.col("event_type") == F.lit(LLM_CALL))
    agg = llm.groupBy("agent").agg(F.count(F.lit(1)).alias("total_calls"),
                                   F.count_if(F.col("status") == F.lit("error")).alias("error_calls"))
    return (agg.select("agent", "total_calls", "error_calls",
                       round_half_up(F.lit(100.0) * F.col("error_calls") / F.col("total_calls"), 1).alias("error_pct"))
            .orderBy(F.col("error_pct").desc(), "agent"))


def tool_stats(event_rows: DataFrame) -> DataFrame:
    """Per tool over tool calls: calls, mean latency (4 places) and error calls; most used first."""
    tools = event_rows.where(F.col("event_type") == F.lit(TOOL_CALL))
    agg = tools.groupBy(F.col("agent").alias("tool")).agg(
        F.count(F.lit(1)).alias("total_calls"), F.avg("latency_s").alias("_avg"),
        F.count_if(F.col("status") == F.lit("error")).alias("error_calls"))
    return (agg.select("tool", "total_calls", round_half_up("_avg", 4).alias("avg_latency_s"), "error_calls")
            .orderBy(F.col("total_calls").desc(), "tool"))


def provider_stats_parts(run_rows: DataFrame) -> DataFrame:
    """Per provider: additive parts (count, latency sum, min, max, errors) that can be merged."""
    return run_rows.groupBy("provider").agg(
        F.count(F.lit(1)).alias("runs"), F.sum("total_latency_s").alias("latency_sum"),
        F.min("total_latency_s").alias("min_latency_s"), F.max("total_latency_s").alias("max_latency_s"),
        F.count_if("has_error").alias("error_runs"))


def provider_stats_finish(parts: DataFrame) -> DataFrame:
    """Turn the additive parts into the published statistics."""
    return parts.select(
        "provider", "runs", round_half_up(F.col("latency_sum") / F.col("runs"), 2).alias("avg_latency_s"),
        "min_latency_s", "max_latency_s", "error_runs",
        round_half_up(F.lit(100.0) * (F.col("runs") - F.col("error_runs")) / F.col("runs"), 1).alias("success_pct"))


def provider_stats(run_rows: DataFrame) -> DataFrame:
    """Per provider over all runs: runs, mean/min/max latency, error runs and success percentage."""
    return provider_stats_finish(provider_stats_parts(run_rows)).orderBy("provider")


def rollup(log: DataFrame) -> DataFrame:
    """Recompute each record's summary from its events (no shuffle: arrays are per record).

    Counts by event type; tokens and cost are sums over LLM calls of non-null values,
    where a sum of 0 becomes null; cost is rounded to 6 places.
    """
    ev = F.coalesce(F.col("events"), F.array().cast(f"array<{EVENT_SCHEMA}>"))
    llm = F.filter(ev, lambda e: F.coalesce(e["type"] == F.lit(LLM_CALL), F.lit(False)))
    tool = F.filter(ev, lambda e: F.coalesce(e["type"] == F.lit(TOOL_CALL), F.lit(False)))

    def total(field: str, zero: Column) -> Column:
        return F.aggregate(llm, zero, lambda acc, e: acc + F.coalesce(e[field], zero))

    tokens_in = total("tokens_in", F.lit(0).cast("long"))
    tokens_out = total("tokens_out", F.lit(0).cast("long"))
    cost = total("cost_usd_est", F.lit(0.0))
    return log.select(
        "run_id", F.size(llm).cast("long").alias("llm_calls"), F.size(tool).cast("long").alias("tool_calls"),
        F.nullif(tokens_in, F.lit(0).cast("long")).alias("tokens_in"),
        F.nullif(tokens_out, F.lit(0).cast("long")).alias("tokens_out"),
        round_half_up(F.nullif(cost, F.lit(0.0)), 6).alias("cost_usd_est"))

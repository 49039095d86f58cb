"""Run-log jobs: the assistant's runs and their LLM and tool calls.

Each job takes a session and the folder holding the ``agent_runs`` table.  The
``*_SQL`` constants state the same results in plain SQL over a view named
``agent_runs``; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caredq.operators import runlog as rl
from caredq.sources.exports import write_csv
from caredq.sources.runlog import append_run_log
from caredq.sources.warehouse import read_table
from caredq.session import work_dir

# The run filter the filtered listing and its events use.
LISTING_FILTER = rl.RunFilter(provider="hosted_a", model="All", errors_only=True)


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return rl.runs(read_table(spark, folder, "agent_runs"))


def run_log_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per LLM or tool call."""
    return rl.events(_runs(spark, folder))


def run_log_rollup(spark: SparkSession, folder: str, log_dir: str | None = None) -> DataFrame:
    """Each record's summary recomputed from its events, appended to a log folder."""
    log = read_table(spark, folder, "agent_runs").select("run_id", "events")
    summary = rl.rollup(log)
    append_run_log(summary, log_dir or work_dir(spark, "run-log-rollup"))
    return summary


def log_facets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct providers and models."""
    return rl.facets(_runs(spark, folder))


def log_filter_runs(spark: SparkSession, folder: str, flt: rl.RunFilter = LISTING_FILTER,
                    csv_dir: str | None = None) -> DataFrame:
    """The filtered eleven-column run listing, also written as CSV with a header."""
    listing = rl.run_listing(_runs(spark, folder), flt)
    write_csv(listing, csv_dir or work_dir(spark, "run-listing"))
    return listing


def log_filter_events(spark: SparkSession, folder: str, flt: rl.RunFilter = LISTING_FILTER) -> DataFrame:
    """Events of the runs that pass the filter."""
    return rl.filtered_events(_runs(spark, folder), flt)


def log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Runs, error runs, success rate, mean latency and token totals."""
    return rl.summary(_runs(spark, folder))


def log_latency_series(spark: SparkSession, folder: str) -> DataFrame:
    """Runs in time order with their latency, numbered from 1."""
    return rl.latency_series(_runs(spark, folder))


def log_token_series(spark: SparkSession, folder: str) -> DataFrame:
    """Runs reporting both token counts in time order, numbered from 1."""
    return rl.token_series(_runs(spark, folder))


def log_token_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean tokens in and out and their ratio."""
    return rl.token_stats(_runs(spark, folder))


def log_agent_latency(spark: SparkSession, folder: str) -> DataFrame:
    """LLM-call latency per agent."""
    return rl.agent_latency(rl.events(_runs(spark, folder)))


def log_agent_errors(spark: SparkSession, folder: str) -> DataFrame:
    """LLM-call error rate per agent."""
    return rl.agent_errors(rl.events(_runs(spark, folder)))


def log_provider_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Latency and success per provider over the whole log."""
    return rl.provider_stats(_runs(spark, folder))


def log_tool_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, mean latency and errors per tool."""
    return rl.tool_stats(rl.events(_runs(spark, folder)))


# ---- reference SQL ------------------------------------------------------------------

RUNS_SQL = """
SELECT run_id, coalesce(prompt_version, 'v1') AS prompt_version, coalesce(provider, 'unknown') AS provider,
       coalesce(model, 'unknown') AS model, coalesce(total_latency_s, 0.0) AS total_latency_s,
       coalesce(llm_calls, 0) AS llm_calls, coalesce(tool_calls, 0) AS tool_calls,
       tokens_in, tokens_out, cost_usd_est,
       list_filter(events, lambda e: e.ts IS NOT NULL AND e.ts <> 0)[1].ts AS ts,
       make_timestamp(trunc(list_filter(events, lambda e: e.ts IS NOT NULL AND e.ts <> 0)[1].ts * 1000000)::BIGINT) AS dt,
       coalesce(list_bool_or(list_transform(events, lambda e: coalesce(e.status = 'error', false))), false) AS has_error,
       events
FROM agent_runs
"""

EVENTS_SQL = f"""
WITH r AS ({RUNS_SQL}),
x AS (SELECT run_id, provider, model, unnest(range(len(events)))::INTEGER AS event_index,
             unnest(events) AS e FROM r)
SELECT run_id, event_index, provider, model, coalesce(e.type, '') AS event_type,
       coalesce(e.agent, e.tool, '') AS agent, coalesce(e.latency_s, 0.0) AS latency_s,
       e.tokens_in AS tokens_in, e.tokens_out AS tokens_out, coalesce(e.status, 'ok') AS status,
       e.error AS error, e.ts AS ts, make_timestamp(trunc(e.ts * 1000000)::BIGINT) AS dt
FROM x
"""

RUN_LOG_EVENTS_SQL = EVENTS_SQL

RUN_LOG_ROLLUP_SQL = """
WITH l AS (SELECT run_id, list_filter(coalesce(events, []), lambda e: coalesce(e.type = 'llm_call', false)) AS llm,
                  list_filter(coalesce(events, []), lambda e: coalesce(e.type = 'tool_call', false)) AS tool
           FROM agent_runs)
SELECT run_id, len(llm)::BIGINT AS llm_calls, len(tool)::BIGINT AS tool_calls,
       nullif(list_reduce(list_prepend(0::BIGINT, list_transform(llm, lambda e: coalesce(e.tokens_in, 0))), lambda a, b: a + b), 0) AS tokens_in,
       nullif(list_reduce(list_prepend(0::BIGINT, list_transform(llm, lambda e: coalesce(e.tokens_out, 0))), lambda a, b: a + b), 0) AS tokens_out,
       floor(nullif(list_reduce(list_prepend(0.0::DOUBLE, list_transform(llm, lambda e: coalesce(e.cost_usd_est, 0.0))), lambda a, b: a + b), 0.0) * 1000000 + 0.5) / 1000000 AS cost_usd_est
FROM l
"""

LOG_FACETS_SQL = f"""
WITH r AS ({RUNS_SQL})
SELECT DISTINCT 'provider' AS facet, provider AS value FROM r
UNION SELECT DISTINCT 'model', model FROM r
"""

LOG_FILTER_RUNS_SQL = f"""
WITH r AS ({RUNS_SQL})
SELECT run_id, provider, model, total_latency_s, llm_calls, tool_calls, tokens_in, tokens_out, has_error,
       prompt_version, dt
FROM r WHERE provider = 'hosted_a' AND has_error
"""

LOG_FILTER_EVENTS_SQL = f"""
WITH ev AS ({EVENTS_SQL})
SELECT * FROM ev WHERE run_id IN (
  SELECT run_id FROM ({RUNS_SQL}) WHERE provider = 'hosted_a' AND has_error)
"""

LOG_SUMMARY_SQL = f"""
WITH r AS ({RUNS_SQL})
SELECT count(*) AS runs, count(*) FILTER (WHERE has_error) AS error_runs,
       CASE WHEN count(*) > 0 THEN 100.0 * (count(*) - count(*) FILTER (WHERE has_error)) / count(*) ELSE 0.0 END AS success_pct,
       coalesce(avg(total_latency_s), 0.0) AS avg_latency_s,
       coalesce(sum(tokens_in), 0)::BIGINT AS tokens_in_total, coalesce(sum(tokens_out), 0)::BIGINT AS tokens_out_total
FROM r
"""

LOG_LATENCY_SERIES_SQL = f"""
WITH r AS ({RUNS_SQL})
SELECT row_number() OVER (ORDER BY dt ASC NULLS LAST, run_id) AS seq, run_id, dt, total_latency_s, provider, model
FROM r WHERE total_latency_s IS NOT NULL
"""

LOG_TOKEN_SERIES_SQL = f"""
WITH r AS ({RUNS_SQL})
SELECT row_number() OVER (ORDER BY dt ASC NULLS LAST, run_id) AS seq, run_id, dt, tokens_in, tokens_out
FROM r WHERE tokens_in IS NOT NULL AND tokens_out IS NOT NULL
"""

LOG_TOKEN_STATS_SQL = f"""
WITH r AS ({RUNS_SQL}), b AS (SELECT * FROM r WHERE tokens_in IS NOT NULL AND tokens_out IS NOT NULL)
SELECT sum(tokens_in)::DOUBLE / count(*) AS avg_tokens_in, sum(tokens_out)::DOUBLE / count(*) AS avg_tokens_out,
       CASE WHEN sum(tokens_out) <> 0 THEN (sum(tokens_in)::DOUBLE / count(*)) / (sum(tokens_out)::DOUBLE / count(*)) END AS in_out_ratio,
       count(*) AS rows
FROM b
"""

LOG_AGENT_LATENCY_SQL = f"""
WITH ev AS ({EVENTS_SQL})
SELECT agent, floor(avg(latency_s) * 1000 + 0.5) / 1000 AS avg_latency_s,
       floor(min(latency_s) * 1000 + 0.5) / 1000 AS min_latency_s,
       floor(max(latency_s) * 1000 + 0.5) / 1000 AS max_latency_s, count(*) AS calls
FROM ev WHERE event_type = 'llm_call' GROUP BY agent ORDER BY avg_latency_s DESC, agent
"""

LOG_AGENT_ERRORS_SQL = f"""
WITH ev AS ({EVENTS_SQL})
SELECT agent, count(*) AS total_calls, count(*) FILTER (WHERE status = 'error') AS error_calls,
       floor(100.0 * count(*) FILTER (WHERE status = 'error') / count(*) * 10 + 0.5) / 10 AS error_pct
FROM ev WHERE event_type = 'llm_call' GROUP BY agent ORDER BY error_pct DESC, agent
"""

LOG_PROVIDER_STATS_SQL = f"""
WITH r AS ({RUNS_SQL})
SELECT provider, count(*) AS runs, floor(sum(total_latency_s) / count(*) * 100 + 0.5) / 100 AS avg_latency_s,
       min(total_latency_s) AS min_latency_s, max(total_latency_s) AS max_latency_s,
       count(*) FILTER (WHERE has_error) AS error_runs,
       floor(100.0 * (count(*) - count(*) FILTER (WHERE has_error)) / count(*) * 10 + 0.5) / 10 AS success_pct
FROM r GROUP BY provider ORDER BY provider
"""

LOG_TOOL_STATS_SQL = f"""
WITH ev AS ({EVENTS_SQL})
SELECT agent AS tool, count(*) AS total_calls, floor(avg(latency_s) * 10000 + 0.5) / 10000 AS avg_latency_s,
       count(*) FILTER (WHERE status = 'error') AS error_calls
FROM ev WHERE event_type = 'tool_call' GROUP BY agent ORDER BY total_calls DESC, tool
"""

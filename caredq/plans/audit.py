"""Audit jobs over the logged SQL answers and chat messages.

Each job takes a session and the folder holding ``sql_answers`` and
``chat_messages`` (and, for catalog checks, the hospital tables, of which only the
schemas are read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caredq.operators import sql_audit as au
from caredq.operators.assistant import quality_report
from caredq.session import work_dir
from caredq.sources.tables import write_parquet_version
from caredq.sources.warehouse import HOSPITAL_COLUMNS, HOSPITAL_TABLES, catalog_columns, read_table, read_tables


def warehouse_catalog(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Table name to lower-cased columns (plus the load-time column), from the schemas."""
    return catalog_columns(read_tables(spark, folder, HOSPITAL_TABLES))


def sql_statement_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed, empty or blocked, per logged statement."""
    return read_table(spark, folder, "sql_answers").select(
        "answer_id", au.statement_policy("sql").alias("policy"))


def sql_join_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Flags statements joining by claim id = encounter id."""
    return read_table(spark, folder, "sql_answers").select(
        "answer_id", au.join_policy("sql").alias("join_policy"))


def sql_table_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown table names per logged statement."""
    return au.table_refs(read_table(spark, folder, "sql_answers"), HOSPITAL_TABLES)


def sql_column_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Unknown ``table.column`` references per logged statement, with suggestions."""
    return au.column_refs(read_table(spark, folder, "sql_answers"), warehouse_catalog(spark, folder))


def answer_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """Confidence score and label per logged answer."""
    return au.answer_confidence(read_table(spark, folder, "sql_answers"))


def reply_json_extract(spark: SparkSession, folder: str) -> DataFrame:
    """SQL and tables to profile pulled from each raw model reply."""
    return au.reply_json_extract(read_table(spark, folder, "sql_answers"))


def request_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Route of each user request, with the analytical-wording flag."""
    return au.request_routing(read_table(spark, folder, "chat_messages"))


def prompt_fingerprint_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated prompts grouped by fingerprint."""
    return au.prompt_fingerprints(read_table(spark, folder, "chat_messages"))


def conversation_context(spark: SparkSession, folder: str) -> DataFrame:
    """The context block sent with each user request."""
    return au.conversation_context(read_table(spark, folder, "chat_messages"))


def sql_answer_audit(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All audits per answer in one pass, written out for review."""
    audit = au.answer_audit(read_table(spark, folder, "sql_answers"), warehouse_catalog(spark, folder))
    path = write_parquet_version(audit, out_dir or work_dir(spark, "sql-answer-audit"))
    return spark.read.parquet(path)


def assistant_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Answer quality, errors, latency and cost per model and prompt version."""
    return quality_report(read_table(spark, folder, "agent_runs"), read_table(spark, folder, "sql_answers"),
                          warehouse_catalog(spark, folder))


# ---- reference SQL ------------------------------------------------------------------

_WS = r"[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

SQL_STATEMENT_POLICY_SQL = f"""
WITH s AS (SELECT answer_id, lower(trim(regexp_replace(coalesce(sql, ''), '{_WS}+', ' ', 'g'))) AS s FROM sql_answers)
SELECT answer_id,
  CASE WHEN s = '' THEN 'SQL_EMPTY'
       WHEN contains(s, ';') THEN 'SQL_BLOCKED'
       WHEN NOT (starts_with(s, 'select') OR starts_with(s, 'with')) THEN 'SQL_BLOCKED'
       WHEN regexp_matches(s, '(^|[^a-z0-9_])(insert|update|delete|create|drop|alter|truncate|merge|copy)($|[^a-z0-9_])') THEN 'SQL_BLOCKED'
       ELSE 'OK' END AS policy
FROM s
"""

SQL_JOIN_POLICY_SQL = f"""
WITH s AS (SELECT answer_id, lower(regexp_replace(coalesce(sql, ''), '{_WS}+', ' ', 'g')) AS t FROM sql_answers)
SELECT answer_id,
  CASE WHEN regexp_matches(t, '(^|[^a-z0-9_])join (denials|encounters)($|[^a-z0-9_])')
        AND (regexp_matches(t, '(^|[^a-z0-9_])([a-z0-9_]+\\.)?claim_id ?= ?([a-z0-9_]+\\.)?encounter_id($|[^a-z0-9_])')
          OR regexp_matches(t, '(^|[^a-z0-9_])([a-z0-9_]+\\.)?encounter_id ?= ?([a-z0-9_]+\\.)?claim_id($|[^a-z0-9_])'))
       THEN 'INVALID_JOIN' ELSE 'OK' END AS join_policy
FROM s
"""

ANSWER_CONFIDENCE_SQL = f"""
WITH b AS (
  SELECT answer_id, tool_calls_made, profiles_used,
         regexp_replace(coalesce(sql_result, ''), '^{_WS}+|{_WS}+$', '', 'g') AS r,
         lower(coalesce(sql, '')) AS q
  FROM sql_answers),
c AS (
  SELECT *, regexp_extract(r, 'Row count:{_WS}*([0-9]+)', 1) AS first_count,
         len(regexp_extract_all(lower(r), 'none')) + len(regexp_extract_all(lower(r), 'null')) AS nullish,
         greatest(len(list_filter(regexp_split_to_array(r, '{_WS}+'), lambda x: x <> '')), 1) AS tokens,
         len(regexp_extract_all(q, '(^|[^a-z0-9_])join($|[^a-z0-9_])')) AS joins_raw,
         len(regexp_extract_all(q, '(^|[^a-z0-9_])select($|[^a-z0-9_])')) AS selects_raw
  FROM b),
s AS (
  SELECT answer_id,
    least(greatest(90
      - CASE WHEN contains(r, 'Row count: 0') OR contains(r, '(no rows)') THEN 40
             WHEN first_count <> '' THEN CASE WHEN first_count::DECIMAL(38,0) < 5 THEN 10 ELSE 0 END
             ELSE 5 END
      - CASE WHEN starts_with(r, 'SQL failed') OR starts_with(r, 'SQL blocked') OR regexp_matches(r, '^\\[[A-Z0-9_]+\\]') THEN 50 ELSE 0 END
      - CASE WHEN nullish * 10 > tokens * 3 THEN 15 ELSE 0 END
      - least(20, 5 * (joins_raw + greatest(selects_raw - 1, 0)))
      + CASE WHEN coalesce(profiles_used, 0) > 0 THEN 5 ELSE 0 END
      + CASE WHEN coalesce(tool_calls_made, 0) > 2 THEN 5 ELSE 0 END, 10), 98) AS h
  FROM c)
SELECT answer_id, h / 100.0 AS confidence,
  CASE WHEN h >= 85 THEN 'High' WHEN h >= 65 THEN 'Medium' WHEN h >= 40 THEN 'Low' ELSE 'Very low' END AS label
FROM s
"""

PROMPT_FINGERPRINT_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT ON (conv_id, turn) * FROM chat_messages),
sys AS (SELECT conv_id, content AS sys FROM d WHERE turn = 0)
SELECT sha1(coalesce(sys.sys, '') || chr(10) || coalesce(u.content, '')) AS fingerprint,
       count(*) AS requests, count(DISTINCT u.conv_id) AS conversations
FROM d u LEFT JOIN sys ON u.conv_id = sys.conv_id
WHERE u.role = 'user'
GROUP BY 1
"""

CONVERSATION_CONTEXT_SQL = """
WITH d AS (SELECT DISTINCT ON (conv_id, turn) * FROM chat_messages),
n AS (SELECT * FROM d WHERE role <> 'system'),
h AS (SELECT conv_id, turn, role,
             list(upper(role) || ': ' || coalesce(content, 'None') ORDER BY turn)
               OVER (PARTITION BY conv_id ORDER BY turn ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS hist
      FROM n)
SELECT conv_id, turn, coalesce(array_to_string(hist, chr(10)), '') AS history FROM h WHERE role = 'user'
"""


_NW = "[^a-z0-9_]"
_BLANKED = "lower(regexp_replace(coalesce(sql, ''), '''[^'']*''|\"[^\"]*\"', '''''', 'g'))"
_CTES = (f"CASE WHEN regexp_matches(t, '(^|{_NW})(with)($|{_NW})') "
         f"THEN regexp_extract_all(t, '(^|{_NW})([a-z_][a-z0-9_]*){_WS}+as{_WS}*\\(', 2) ELSE [] END")
_CATALOG_TABLES = ", ".join(f"'{t}'" for t in HOSPITAL_TABLES)
_CATALOG_ROWS = ", ".join(f"('{t}', '{c}')" for t in HOSPITAL_TABLES
                          for c in (*HOSPITAL_COLUMNS[t], "_etl_loaded_at"))

_TABLE_NAMES_SQL = f"""
WITH b AS (SELECT answer_id, {_BLANKED} AS t FROM sql_answers),
c AS (SELECT answer_id, regexp_replace(t, 'extract{_WS}*\\([^)]*\\)', ' ', 'g') AS nx, {_CTES} AS ctes FROM b),
d AS (SELECT answer_id, unnest(list_distinct(list_filter(
         regexp_extract_all(nx, '(^|{_NW})(from|join){_WS}+([a-z_][a-z0-9_]*)', 3),
         lambda n: NOT list_contains(['select', 'where', 'on', 'lateral', 'unnest', 'values'], n)
                   AND NOT list_contains(ctes, n)))) AS table_name FROM c)
SELECT DISTINCT answer_id, table_name, CASE WHEN length(table_name) <= 3 THEN 'warning' ELSE 'violation' END AS severity
FROM d WHERE table_name NOT IN ({_CATALOG_TABLES})
"""

SQL_TABLE_REFS_SQL = _TABLE_NAMES_SQL

SQL_COLUMN_REFS_SQL = f"""
WITH cat AS (SELECT t, list_sort(list(c)) AS cols FROM (VALUES {_CATALOG_ROWS}) v(t, c) GROUP BY t),
b AS (SELECT answer_id, {_BLANKED} AS t FROM sql_answers),
c AS (SELECT answer_id, {_CTES} AS ctes,
             unnest(list_zip(regexp_extract_all(t, '([a-z0-9_]+)\\.([a-z0-9_]+)', 1),
                             regexp_extract_all(t, '([a-z0-9_]+)\\.([a-z0-9_]+)', 2))) AS p FROM b),
d AS (SELECT DISTINCT answer_id, p[1] AS table_name, p[2] AS column_name, ctes FROM c)
SELECT d.answer_id, d.table_name, d.column_name,
       CASE WHEN len(list_filter(cat.cols, lambda x: contains(x, d.column_name) OR contains(d.column_name, x))) > 0
            THEN list_filter(cat.cols, lambda x: contains(x, d.column_name) OR contains(d.column_name, x))[1:3]
            ELSE cat.cols[1:10] END AS suggestions
FROM d JOIN cat ON cat.t = d.table_name
WHERE NOT list_contains(d.ctes, d.table_name) AND NOT list_contains(cat.cols, d.column_name)
"""

_UW = "[\\p{L}\\p{N}_]"
_NUW = "[^\\p{L}\\p{N}_]"

REQUEST_ROUTING_SQL = f"""
WITH d AS (SELECT DISTINCT ON (conv_id, turn) * FROM chat_messages WHERE role = 'user'),
m AS (SELECT conv_id, turn, lower(regexp_replace(coalesce(content, ''), '^{_WS}+|{_WS}+$', '', 'g')) AS m FROM d),
r AS (SELECT conv_id, turn, m,
        CASE WHEN regexp_matches(m, '^((type|cat|dir|ls|pwd)($|{_NUW})|ollama )') THEN 'shell'
             WHEN regexp_matches(m, '(^|{_NUW})(list|show){_WS}+tables($|{_NUW})') OR m = 'tables' THEN 'list_tables'
             WHEN regexp_matches(m, '(^|{_NUW})profile{_WS}+(the{_WS}+)?{_UW}+{_WS}+table($|{_NUW})') THEN 'profile'
             WHEN regexp_matches(m, '(^|{_NUW})(schema|columns|list{_WS}+columns)($|{_NUW})') THEN 'schema'
             ELSE 'question' END AS route
      FROM m)
SELECT conv_id, turn, route,
       CASE WHEN route = 'profile'
            THEN regexp_extract(m, '(^|{_NUW})profile{_WS}+(the{_WS}+)?({_UW}+){_WS}+table($|{_NUW})', 3) END AS profile_table,
       regexp_matches(m, '(^|{_NUW})(by{_WS}+month|trend|trends|count|counts|list|top|table{_WS}+format|show)($|{_NUW})') AS analytical
FROM r
"""

SQL_ANSWER_AUDIT_SQL = f"""
WITH p AS ({SQL_STATEMENT_POLICY_SQL}), j AS ({SQL_JOIN_POLICY_SQL}), c AS ({ANSWER_CONFIDENCE_SQL}),
t AS (SELECT answer_id, count(*) FILTER (WHERE severity = 'violation') AS bad_tables,
             count(*) FILTER (WHERE severity = 'warning') AS alias_warnings FROM ({SQL_TABLE_REFS_SQL}) GROUP BY answer_id),
k AS (SELECT answer_id, count(*) AS bad_columns FROM ({SQL_COLUMN_REFS_SQL}) GROUP BY answer_id)
SELECT a.answer_id, p.policy, j.join_policy, coalesce(t.bad_tables, 0) AS bad_tables,
       coalesce(t.alias_warnings, 0) AS alias_warnings, coalesce(k.bad_columns, 0) AS bad_columns,
       c.confidence, c.label,
       p.policy = 'OK' AND j.join_policy = 'OK' AND coalesce(t.bad_tables, 0) = 0 AND coalesce(k.bad_columns, 0) = 0 AS valid
FROM sql_answers a JOIN p USING (answer_id) JOIN j USING (answer_id) JOIN c USING (answer_id)
LEFT JOIN t USING (answer_id) LEFT JOIN k USING (answer_id)
"""

REPLY_JSON_EXTRACT_SQL = f"""
WITH b AS (SELECT answer_id, regexp_replace(reply, '^{_WS}+|{_WS}+$', '', 'g') AS r FROM sql_answers),
s AS (SELECT answer_id, r, instr(r, '{{') AS first_open, length(r) - instr(reverse(r), '}}') + 1 AS last_close FROM b),
j AS (SELECT answer_id,
        CASE WHEN json_valid(r) THEN r
             WHEN first_open > 0 AND instr(r, '}}') > 0 AND last_close > first_open
                  AND json_valid(substr(r, first_open, last_close - first_open + 1))
             THEN substr(r, first_open, last_close - first_open + 1) END AS j
      FROM s),
o AS (SELECT answer_id, CASE WHEN json_type(j::JSON) = 'OBJECT' THEN j::JSON END AS obj FROM j)
SELECT answer_id, obj IS NOT NULL AS parsed,
       CASE WHEN json_type(obj, '$.sql') = 'VARCHAR'
            THEN regexp_replace(json_extract_string(obj, '$.sql'), '^{_WS}+|{_WS}+$', '', 'g') END AS sql,
       CASE WHEN json_type(obj, '$.tables_to_profile') = 'ARRAY'
            THEN list_transform(list_filter(json_extract(obj, '$.tables_to_profile[*]'),
                                            lambda x: json_type(x) = 'VARCHAR'),
                                lambda x: json_extract_string(x, '$'))[1:6]
            ELSE [] END AS tables_to_profile
FROM o
"""

ASSISTANT_QUALITY_REPORT_SQL = f"""
WITH runs AS (SELECT DISTINCT run_id, coalesce(provider, 'unknown') AS provider, coalesce(model, 'unknown') AS model,
                     coalesce(prompt_version, 'v1') AS prompt_version, coalesce(total_latency_s, 0.0) AS latency, cost_usd_est,
                     coalesce(list_bool_or(list_transform(events, lambda e: coalesce(e.status = 'error', false))), false) AS has_error
              FROM agent_runs),
a AS (SELECT s.run_id, count(*) AS n, count(*) FILTER (WHERE valid) AS good, sum(confidence) AS confidence
      FROM ({SQL_ANSWER_AUDIT_SQL}) JOIN sql_answers s USING (answer_id) GROUP BY s.run_id)
SELECT provider, model, prompt_version, count(*) AS runs, count(*) FILTER (WHERE has_error) AS error_runs,
       avg(latency) AS avg_latency_s, coalesce(sum(cost_usd_est), 0.0) AS cost_usd,
       coalesce(sum(n), 0)::BIGINT AS answers, coalesce(sum(good), 0)::BIGINT AS valid_answers,
       sum(confidence) / sum(n) AS avg_confidence,
       CASE WHEN sum(good) > 0 THEN coalesce(sum(cost_usd_est), 0.0) / sum(good) END AS cost_per_valid_answer
FROM runs LEFT JOIN a USING (run_id) GROUP BY ALL
"""

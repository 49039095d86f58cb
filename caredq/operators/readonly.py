"""Running a user's read-only SQL on the cluster.

The statement must pass the statement policy and the join policy (the same column
rules the audits use, evaluated on the one statement).  It then runs as a subquery,
so a statement that would execute a command fails to parse instead of running.
Analyzer errors come back as typed errors with hints.  This guards against
mistakes; in a session where ``spark.sql.runSQLOnFiles`` is on, a query can still read files by path.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession

from caredq.operators.sql_audit import join_policy, statement_policy
from caredq.session import checkpoint_dir

SQL_EMPTY = "SQL_EMPTY"
SQL_BLOCKED = "SQL_BLOCKED"
INVALID_JOIN = "INVALID_JOIN"
SCHEMA_MISMATCH = "SCHEMA_MISMATCH"
SQL_EXECUTION_ERROR = "SQL_EXECUTION_ERROR"


@dataclass
class SqlOutcome:
    """What running one statement gave: its stored result and its size, or a typed error."""

    ok: bool
    code: str | None = None
    message: str | None = None
    frame: DataFrame | None = None
    row_count: int | None = None
    preview: list[dict] = field(default_factory=list)
    hints: list[str] = field(default_factory=list)


def check_statements(spark: SparkSession, statements: list[str]) -> list[tuple[str, str]]:
    """``(statement policy, join policy)`` for each statement, evaluated in one pass."""
    if not statements:
        return []
    df = spark.createDataFrame([(i, s) for i, s in enumerate(statements)], "i int, sql string")
    rows = df.select("i", statement_policy("sql").alias("p"), join_policy("sql").alias("j")).collect()
    by_index = {r["i"]: (r["p"], r["j"]) for r in rows}
    return [by_index[i] for i in range(len(statements))]


def check_statement(spark: SparkSession, sql: str) -> tuple[str, str]:
    """``(statement policy, join policy)`` for one statement."""
    return check_statements(spark, [sql])[0]


def _first_line(err: Exception) -> str:
    return str(err).strip().splitlines()[0]


def _hints(spark: SparkSession, err: AnalysisException) -> list[str]:
    cls = err.getCondition() if hasattr(err, "getCondition") else None
    hints = []
    if cls and "TABLE_OR_VIEW_NOT_FOUND" in cls:
        names = sorted(t.name for t in spark.catalog.listTables())
        hints.append("available tables: " + ", ".join(names))
    params = err.getMessageParameters() if hasattr(err, "getMessageParameters") else None
    if params and params.get("proposal"):
        hints.append("did you mean: " + params["proposal"])
    return hints


def _preview_names(columns: list[str]) -> list[str]:
    """The column names, numbered from the second column of the same name on."""
    names: list[str] = []
    for c in columns:
        name, n = c, 1
        while name in names:
            n += 1
            name = f"{c}_{n}"
        names.append(name)
    return names


def run_readonly_sql(spark: SparkSession, sql: str, max_rows: int = 500,
                     checked: tuple[str, str] | None = None) -> SqlOutcome:
    """Check and run one SELECT or WITH statement.

    The statement runs once: its result is kept in the checkpoint folder, and the outcome's
    frame, full row count and up to ``max_rows`` preview rows are read from there.
    ``checked`` passes policies already evaluated with ``check_statements``.
    """
    policy, joins = checked or check_statement(spark, sql or "")
    if policy != "OK":
        msg = "empty statement" if policy == SQL_EMPTY else "only single read-only SELECT or WITH statements run"
        return SqlOutcome(False, policy, msg)
    if joins != "OK":
        return SqlOutcome(False, INVALID_JOIN,
                          "denials reach encounters only through claims: join on claim_id, then encounter_id")
    text = sql.strip()
    checkpoint_dir(spark)
    try:
        frame = spark.sql(f"SELECT * FROM (\n{text}\n) AS user_query")
        frame.schema  # resolve names now, so errors surface here
    except ParseException as err:
        return SqlOutcome(False, SQL_EXECUTION_ERROR, _first_line(err))
    except AnalysisException as err:
        return SqlOutcome(False, SCHEMA_MISMATCH, _first_line(err), hints=_hints(spark, err))
    try:
        frame = frame.checkpoint()
        count = frame.count()
        named = frame.toDF(*_preview_names(frame.columns))
        preview = [r.asDict(recursive=True) for r in named.limit(max_rows).collect()]
    except Exception as err:  # runtime failures such as ANSI arithmetic errors
        return SqlOutcome(False, SQL_EXECUTION_ERROR, _first_line(err))
    return SqlOutcome(True, None, None, frame, count, preview)


def outcome_row(statement: str, outcome: SqlOutcome, preview_rows: int = 5) -> tuple:
    """A flat row describing an outcome, with the first preview rows as JSON."""
    preview = [json.dumps(r, default=str, sort_keys=True) for r in outcome.preview[:preview_rows]]
    return (statement, "ok" if outcome.ok else "error", outcome.code, outcome.message,
            outcome.row_count, preview, outcome.hints)


OUTCOME_SCHEMA = ("statement string, status string, error_code string, message string, row_count bigint, "
                  "preview array<string>, hints array<string>")

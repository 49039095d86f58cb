"""Jobs without reference SQL, checked against plain-Python versions or their stated laws."""

from __future__ import annotations

import os
import json
import re

import pandas as pd
import pytest

from caredq.operators import claims as ops
from caredq.operators import contracts as con
from caredq.operators import profile as prof
from caredq.plans import audit as pa
from caredq.plans import claims as pc
from caredq.plans import warehouse as pw
from caredq.sources.warehouse import HOSPITAL_TABLES, read_table, read_tables


def py_reply(text):
    if text is None:
        return (False, None, [])
    body = text.strip()
    try:
        obj = json.loads(body)
    except ValueError:
        obj = None
        s, e = body.find("{"), body.rfind("}")
        if s != -1 and e > s:
            try:
                obj = json.loads(body[s:e + 1])
            except ValueError:
                obj = None
    if not isinstance(obj, dict):
        return (False, None, [])
    sql = obj.get("sql")
    tables = obj.get("tables_to_profile")
    return (True, sql.strip() if isinstance(sql, str) else None,
            [t for t in tables if isinstance(t, str)][:6] if isinstance(tables, list) else [])


@pytest.fixture(params=["sf0.01", "odd"])
def some_dir(request, data_root):
    import os
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


def test_reply_json_extract(spark, some_dir):
    sf001 = some_dir
    answers = read_table(spark, sf001, "sql_answers").select("answer_id", "reply").toPandas()
    got = {r.answer_id: (r.parsed, r.sql, list(r.tables_to_profile))
           for r in pa.reply_json_extract(spark, sf001).collect()}
    for r in answers.itertuples():
        assert got[r.answer_id] == py_reply(r.reply), r.reply


NW = "[^a-z0-9_]"


def py_table_refs(sql, catalog):
    if sql is None:
        return []
    t = re.sub(r"'[^']*'", "''", sql)
    t = re.sub(r'"[^"]*"', '""', t).lower()
    no_extract = re.sub(r"extract\s*\([^)]*\)", " ", t)
    names = [m.group(3) for m in re.finditer(rf"(^|{NW})(from|join)\s+([a-z_][a-z0-9_]*)", no_extract)]
    ctes = []
    if re.search(rf"(^|{NW})(with)($|{NW})", t):
        ctes = [m.group(2) for m in re.finditer(rf"(^|{NW})([a-z_][a-z0-9_]*)\s+as\s*\(", t)]
    out = []
    for n in names:
        if n in ("select", "where", "on", "lateral", "unnest", "values") or n in ctes or n in catalog:
            continue
        if n not in out:
            out.append(n)
    return [(n, "warning" if len(n) <= 3 else "violation") for n in out]


def test_sql_table_refs(spark, some_dir):
    sf001 = some_dir
    answers = read_table(spark, sf001, "sql_answers").select("answer_id", "sql").toPandas()
    expected = sorted((r.answer_id, n, s) for r in answers.itertuples()
                      for n, s in py_table_refs(r.sql, HOSPITAL_TABLES))
    got = sorted(tuple(r) for r in pa.sql_table_refs(spark, sf001).collect())
    assert got == expected


def py_column_refs(sql, catalog):
    if sql is None:
        return []
    t = re.sub(r"'[^']*'", "''", sql)
    t = re.sub(r'"[^"]*"', '""', t).lower()
    ctes = []
    if re.search(rf"(^|{NW})(with)($|{NW})", t):
        ctes = [m.group(2) for m in re.finditer(rf"(^|{NW})([a-z_][a-z0-9_]*)\s+as\s*\(", t)]
    seen, out = set(), []
    for m in re.finditer(r"([a-z0-9_]+)\.([a-z0-9_]+)", t):
        tab, col = m.group(1), m.group(2)
        if (tab, col) in seen:
            continue
        seen.add((tab, col))
        if tab in catalog and tab not in ctes and col not in catalog[tab]:
            cols = sorted(catalog[tab])
            close = [c for c in cols if col in c or c in col]
            out.append((tab, col, close[:3] if close else cols[:10]))
    return out


def test_sql_column_refs(spark, some_dir):
    sf001 = some_dir
    catalog = pa.warehouse_catalog(spark, sf001)
    answers = read_table(spark, sf001, "sql_answers").select("answer_id", "sql").toPandas()
    expected = sorted((r.answer_id, t, c, tuple(s)) for r in answers.itertuples()
                      for t, c, s in py_column_refs(r.sql, catalog))
    got = sorted((r.answer_id, r.table_name, r.column_name, tuple(r.suggestions))
                 for r in pa.sql_column_refs(spark, sf001).collect())
    assert got == expected


UW = r"[^\W]"


def py_route(content):
    m = (content or "").strip().lower()
    prof_m = re.search(r"(?<!\w)profile\s+(?:the\s+)?(\w+)\s+table(?!\w)", m)
    if re.match(r"(?:(?:type|cat|dir|ls|pwd)(?!\w)|ollama )", m):
        route = "shell"
    elif re.search(r"(?<!\w)(?:list|show)\s+tables(?!\w)", m) or m == "tables":
        route = "list_tables"
    elif prof_m:
        route = "profile"
    elif re.search(r"(?<!\w)(?:schema|columns|list\s+columns)(?!\w)", m):
        route = "schema"
    else:
        route = "question"
    analytical = bool(re.search(r"(?<!\w)(?:by\s+month|trend|trends|count|counts|list|top|table\s+format|show)(?!\w)", m))
    return route, (prof_m.group(1) if route == "profile" else None), analytical


def test_request_routing(spark, some_dir):
    sf001 = some_dir
    msgs = read_table(spark, sf001, "chat_messages").where("role = 'user'") \
        .dropDuplicates(["conv_id", "turn"]).select("conv_id", "turn", "content").toPandas()
    expected = {(r.conv_id, r.turn): py_route(r.content) for r in msgs.itertuples()}
    got = {(r.conv_id, r.turn): (r.route, r.profile_table, r.analytical)
           for r in pa.request_routing(spark, sf001).collect()}
    assert got == expected


def test_billed_sample_laws(spark, sf001):
    claims = read_table(spark, sf001, "claims_and_billing")
    values = claims.where("billed_amount is not null").select(claims.billed_amount.cast("double")).toPandas()
    a = [r[0] for r in pc.billed_sample(spark, sf001).collect()]
    b = [r[0] for r in pc.billed_sample(spark, sf001).collect()]
    assert a == b and a == sorted(a) and len(a) == min(3000, len(values))
    counts = values.iloc[:, 0].value_counts()
    assert all(counts.get(v, 0) >= c for v, c in pd.Series(a).value_counts().items())
    other = [r[0] for r in ops.billed_sample(claims, n=3000, seed=7).collect()]
    assert other != a
    everything = [r[0] for r in ops.billed_sample(claims, n=10 ** 9).collect()]
    assert everything == sorted(values.iloc[:, 0].tolist())


def test_quantiles_rank_law(spark, sf001):
    values = sorted(read_table(spark, sf001, "claims_and_billing").where("billed_amount is not null")
                    .select("billed_amount").toPandas().iloc[:, 0].astype(float))
    n = len(values)
    for row in pc.billed_amount_quantiles_approx(spark, sf001).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == row.value]
        assert ranks, row
        assert min(abs(r - row.q * n) for r in ranks) <= 0.01 * n + 1


def test_distinct_counts_within_five_percent(spark, some_dir):
    sf001 = some_dir
    enc = read_table(spark, sf001, "encounters").toPandas()
    cl = read_table(spark, sf001, "claims_and_billing").toPandas()
    joined = enc.merge(cl[["encounter_id", "billing_id"]], on="encounter_id", how="left")
    exact = joined.groupby("provider_id", dropna=False).agg(
        e=("encounter_id", "nunique"), c=("billing_id", "nunique"), p=("patient_id", "nunique"))
    got = {r.provider_id: r for r in pc.provider_distinct_counts_approx(spark, sf001).collect()}
    assert len(got) == len(exact)
    for key, r in exact.iterrows():
        g = got[None if pd.isna(key) else key]
        for approx, true in ((g.encounters_approx, r.e), (g.claims_approx, r.c), (g.patients_approx, r.p)):
            assert abs(approx - true) <= 0.05 * true


def py_contract(row):
    errs = [f"{c}: missing" for c in con.CLAIM_REQUIRED_TEXT if row[c] is None]
    for c in con.CLAIM_REQUIRED_AMOUNTS:
        v = row[c]
        if v is None or v != v:
            errs.append(f"{c}: missing")
        elif v < 0:
            errs.append(f"{c}: negative")
    return errs


def test_claim_contract(spark, odd_dir):
    claims = read_table(spark, odd_dir, "claims_and_billing")
    rows = [r.asDict() for r in claims.collect()]
    expected = sorted((r["billing_id"], tuple(py_contract(r))) for r in rows if py_contract(r))
    got = sorted((r.billing_id, tuple(r.errors)) for r in con.claim_contract_violations(claims).collect())
    assert got == expected
    summary = con.claim_contract_summary(claims).first()
    assert summary.rows_failed == len(expected) and summary.rows_ok == len(rows) - len(expected)
    firsts = sorted(expected, key=lambda x: x[0])[:5]
    assert list(summary.examples) == [f"{b}: {'; '.join(e)}" for b, e in firsts]


def test_profiles_against_pandas(spark, odd_dir):
    tables = read_tables(spark, odd_dir)
    nulls = {(r.table_name, r.column_name): r for r in prof.profile_nulls(tables).collect()}
    numeric = {(r.table_name, r.column_name): r for r in prof.profile_numeric(tables).collect()}
    for name, df in tables.items():
        pdf = df.toPandas()
        for i, c in enumerate(df.columns):
            r = nulls[(name, c)]
            assert (r.position, r.row_count, r.null_count) == (i + 1, len(pdf), int(pdf[c].isna().sum()))
        for c, t in df.dtypes:
            if t.startswith(("int", "bigint", "decimal", "double", "float", "smallint")):
                s = pd.to_numeric(pdf[c].dropna(), errors="coerce").astype(float)
                r = numeric[(name, c)]
                assert r.min_value == pytest.approx(s.min()) and r.max_value == pytest.approx(s.max())
                assert r.mean_value == pytest.approx(s.mean())


def test_answer_audit_agrees_with_parts(spark, sf001, scratch):
    audit = {r.answer_id: r for r in pa.sql_answer_audit(spark, sf001, out_dir=scratch + "/audit").collect()}
    policy = {r.answer_id: r.policy for r in pa.sql_statement_policy(spark, sf001).collect()}
    joins = {r.answer_id: r.join_policy for r in pa.sql_join_policy(spark, sf001).collect()}
    conf = {r.answer_id: r for r in pa.answer_confidence(spark, sf001).collect()}
    tables = pd.DataFrame([r.asDict() for r in pa.sql_table_refs(spark, sf001).collect()])
    cols = pd.DataFrame([r.asDict() for r in pa.sql_column_refs(spark, sf001).collect()])
    for aid, r in audit.items():
        t = tables[tables.answer_id == aid] if len(tables) else tables
        assert r.policy == policy[aid] and r.join_policy == joins[aid]
        assert r.bad_tables == int((t.severity == "violation").sum()) if len(t) else r.bad_tables == 0
        assert r.alias_warnings == int((t.severity == "warning").sum()) if len(t) else r.alias_warnings == 0
        assert r.bad_columns == (int((cols.answer_id == aid).sum()) if len(cols) else 0)
        assert (r.confidence, r.label) == (conf[aid].confidence, conf[aid].label)
        assert r.valid == (r.policy == "OK" and r.join_policy == "OK" and r.bad_tables == 0 and r.bad_columns == 0)


def test_readonly_sql_outcomes(spark, sf001, scratch):
    """Statements made up for the test, put to the real tables."""
    from caredq.sources.warehouse import HOSPITAL_TABLES
    wanted = {
        "SELECT claim_status, count(*) FROM claims_and_billing GROUP BY 1 ORDER BY 1": None, "DELETE FROM patients": "SQL_BLOCKED",
        "SELECT 1; SELECT 2": "SQL_BLOCKED", "": "SQL_EMPTY", None: "SQL_EMPTY", "SELECT * FROM patient_info": "SCHEMA_MISMATCH",
        "SELECT d.denial_id FROM denials d JOIN encounters e ON d.claim_id = e.encounter_id": "INVALID_JOIN",
        f"SELECT * FROM parquet.`{sf001}/patients.parquet`": "SCHEMA_MISMATCH", "SELECT (": "SQL_EXECUTION_ERROR",
        "SELECT 1 AS x, 2 AS x, NULL AS y": None, "SELECT 1 / (length(name) - length(name)) FROM providers": "SQL_EXECUTION_ERROR",
    }
    for name in HOSPITAL_TABLES:
        os.symlink(f"{sf001}/{name}.parquet", f"{scratch}/{name}.parquet")
    spark.createDataFrame(list(enumerate(wanted)), "request_id long, sql string").write.parquet(f"{scratch}/sql_requests.parquet")
    out = {r.statement: r for r in pw.readonly_sql(spark, scratch).collect()}
    assert {s: r.error_code for s, r in out.items()} == wanted and all(r.message for r in out.values() if r.error_code)
    first = out[next(iter(wanted))]
    expected = read_table(spark, sf001, "claims_and_billing").select("claim_status").distinct().count()
    assert first.row_count == expected and len(first.preview) == min(5, expected) and "null" in first.preview[0]
    assert out["SELECT 1 AS x, 2 AS x, NULL AS y"].preview == ['{"x": 1, "x_2": 2, "y": null}']


@pytest.mark.parametrize("n", [0, 1, 50, 3000, 1_000_000])
def test_sample_equals_smallest_keys(spark, sf001, n):
    from pyspark.sql import functions as F
    from pyspark.sql import Window
    claims = read_table(spark, sf001, "claims_and_billing")
    row = F.xxhash64(*[F.col(c) for c in claims.columns])
    copy = F.row_number().over(Window.partitionBy("row").orderBy("row")).cast("long") - 1
    keys = claims.where("billed_amount is not null").select(F.col("billed_amount").cast("double").alias("v"), row.alias("row")) \
        .select("v", F.xxhash64(F.lit(42), "row", copy).alias("k")).toPandas()
    expected = sorted(keys.sort_values(["k", "v"]).head(n).v.tolist())
    assert [r[0] for r in ops.billed_sample(claims, n=n, seed=42).collect()] == expected


@pytest.mark.parametrize("block", [7, 1 << 16])
def test_sample_is_fair_to_identical_rows(spark, monkeypatch, block):
    monkeypatch.setattr(ops, "COPY_BLOCK", block)
    rows = spark.range(20_000).selectExpr("if(id < 10000, -1, id) AS id", "if(id < 10000, 1.0, 2.0) AS billed_amount")
    for seed in range(4):
        taken = [r[0] for r in ops.billed_sample(rows, n=1000, seed=seed).collect()]
        assert len(taken) == 1000 and 420 < taken.count(1.0) < 580
    assert taken == [r[0] for r in ops.billed_sample(rows.repartition(3, "id"), n=1000, seed=seed).collect()]


def test_annotated_profile_against_pandas(spark, odd_dir):
    import math
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from caredq.operators.dictionary import annotated_profile
    # A made-up dictionary: a field named like another table's gets no description from it.
    words = spark.createDataFrame([("patients.patient_id", "exact"), ("patients.marital_status", "married or not"),
                                   ("claims_and_billing.billed_amount", "billed")], "field string, description string")
    got = {(r.table_name, r.column_name): r for r in annotated_profile(read_tables(spark, odd_dir), words).collect()}
    expected_keys = set()
    for table in HOSPITAL_TABLES:
        arrow = pq.read_table(os.path.join(odd_dir, f"{table}.parquet"))
        pdf = arrow.to_pandas()
        for pos, column in enumerate(pdf.columns, start=1):
            expected_keys.add((table, column))
            row = got[(table, column)]
            values = pdf[column]
            assert row.position == pos
            assert row.row_count == len(pdf)
            assert row.null_count == int(values.isna().sum()), (table, column)
            kind = arrow.schema.field(column).type
            numeric = pa.types.is_integer(kind) or pa.types.is_floating(kind) or pa.types.is_decimal(kind)
            present = values.dropna()
            if numeric and len(present):
                floats = present.astype(float)
                assert math.isclose(row.min_value, floats.min(), rel_tol=1e-9)
                assert math.isclose(row.max_value, floats.max(), rel_tol=1e-9)
                assert math.isclose(row.mean_value, floats.mean(), rel_tol=1e-9)
            elif not numeric:
                assert row.min_value is None and row.max_value is None and row.mean_value is None
    assert set(got) == expected_keys
    assert got[("patients", "patient_id")].description == "exact"
    assert got[("claims_and_billing", "billed_amount")].description == "billed"
    assert got[("encounters", "patient_id")].description is None
    assert got[("lab_tests", "status")].description is None
    assert got[("providers", "location")].description is None

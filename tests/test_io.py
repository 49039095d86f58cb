"""Write-and-read round trips for ingest, exports, the run log and merged tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from caredq.operators import dedup
from caredq.operators import runlog as rl
from caredq.sources import exports
from caredq.sources.ingest import ingest, read_extract, rebuild_warehouse
from caredq.sources.runlog import append_run_log, read_run_log

# Made-up raw extract: quotes, commas, a line break, leading zeros and null tokens.
RAW_CSV = (
    'billing_id,zip,insurance_provider,claim_billing_date,visit_date,note\n'
    'B001,00123,"Acme, Inc.",09-06-2024 10:58,3-4-2025,"said ""hi"""\n'
    'B002,NA,N/A,2024-06-09 10:58:07,2025-04-03,"two\nlines"\n'
    'B003,,null,31-02-1980,pending,#N/A\n'
)


def test_csv_ingest_keeps_text_and_parses_dates(spark, scratch):
    path = os.path.join(scratch, "claims.csv")
    with open(path, "w") as fh:
        fh.write(RAW_CSV)
    typed = ingest(read_extract(spark, path), dt.datetime(2025, 6, 30))
    rows = {r.billing_id: r for r in typed.collect()}
    assert typed.columns[-1] == "_etl_loaded_at"
    assert rows["B001"].zip == "00123" and rows["B001"].insurance_provider == "Acme, Inc."
    assert rows["B001"].note == 'said "hi"'
    assert rows["B001"].claim_billing_date == dt.datetime(2024, 6, 9, 10, 58)
    assert rows["B001"].visit_date == dt.date(2025, 4, 3)
    assert rows["B002"].zip is None and rows["B002"].insurance_provider is None
    assert rows["B002"].note == "two\nlines"
    assert rows["B003"].claim_billing_date is None and rows["B003"].visit_date is None
    assert rows["B003"].insurance_provider is None and rows["B003"].note is None and rows["B003"].zip is None
    assert {r._etl_loaded_at for r in rows.values()} == {dt.datetime(2025, 6, 30)}


def test_rebuild_skips_missing_and_fails_without_root(spark, scratch, sf0001):
    manifest = {"patients": f"{sf0001}/patients.parquet", "ghosts": f"{scratch}/nope.parquet"}
    out = {r.table_name: r for r in rebuild_warehouse(spark, manifest, f"{scratch}/wh", source_root=sf0001).collect()}
    assert out["ghosts"].status == "missing" and out["ghosts"].row_count is None
    n = spark.read.parquet(f"{sf0001}/patients.parquet").count()
    assert out["patients"].status == "loaded" and out["patients"].row_count == n
    assert not os.path.exists(f"{scratch}/wh/ghosts.parquet")
    with pytest.raises(FileNotFoundError):
        rebuild_warehouse(spark, manifest, f"{scratch}/wh2", source_root=f"{scratch}/missing-folder")


def test_csv_export_round_trip(spark, scratch):
    df = spark.createDataFrame([("a,b", 'q"uote', "line\nbreak", None), ("007", "", "x", "y")],
                               "c1 string, c2 string, c3 string, c4 string")
    written = exports.write_csv(df, f"{scratch}/out")
    back = exports.read_csv(spark, f"{scratch}/out", schema=df.schema)
    assert sorted(back.collect()) == sorted(df.collect()) or \
        sorted(tuple(v or "" for v in r) for r in back.collect()) == sorted(tuple(v or "" for v in r) for r in df.collect())
    folder = written.replace("file:", "")
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".csv"))
    assert '"a,b"' in text and '"q""uote"' in text


def test_run_log_append_and_read(spark, scratch, sf0001):
    log_dir = f"{scratch}/log"
    runs = spark.read.parquet(f"{sf0001}/agent_runs.parquet")
    append_run_log(runs, log_dir)
    # Made-up junk lines for the reader to skip.
    spark.createDataFrame([("",), ("{oops",)], "value string").write.mode("append").text(log_dir)
    back = read_run_log(spark, log_dir)
    assert back.count() == runs.count()
    assert sorted(rl.runs(back).select("run_id", "has_error", "ts").collect()) == \
        sorted(rl.runs(runs).select("run_id", "has_error", "ts").collect())
    assert read_run_log(spark, f"{scratch}/no-such-log").count() == 0


def test_rollup_written_with_nulls(spark, scratch, sf0001):
    log = spark.read.parquet(f"{sf0001}/agent_runs.parquet").select("run_id", "events")
    summary = rl.rollup(log)
    append_run_log(summary, f"{scratch}/rollup")
    lines = [line for f in os.listdir(f"{scratch}/rollup") if f.endswith(".json")
             for line in open(os.path.join(f"{scratch}/rollup", f))]
    assert len(lines) == log.count()
    assert any('"tokens_in":null' in line for line in lines)


def test_snapshot_merge_survives_stop_and_rerun(spark, scratch):
    root = f"{scratch}/claims"
    base = spark.createDataFrame([("B1", "Pending", 1.0), ("B2", "Paid", 2.0)], "billing_id string, claim_status string, paid double")
    dedup.write_snapshot_table(base, root)
    batch = spark.createDataFrame([("B1", "Paid", 1.0), ("NB2", "Paid", 2.0)], base.schema)
    # A stopped run leaves a folder without _SUCCESS; readers ignore it.
    os.makedirs(os.path.join(root, "snapshot=000001"))
    assert sorted(dedup.read_snapshot_table(spark, root).collect()) == sorted(base.collect())
    dedup.merge_into_snapshot_table(spark, root, batch, "billing_id")
    first = sorted(dedup.read_snapshot_table(spark, root).collect())
    dedup.merge_into_snapshot_table(spark, root, batch, "billing_id")
    assert sorted(dedup.read_snapshot_table(spark, root).collect()) == first
    assert [r.billing_id for r in first] == ["B1", "B2", "NB2"] and first[0].claim_status == "Paid"


def test_retry_of_an_earlier_batch_changes_nothing(spark, scratch):
    root, schema = f"{scratch}/claims", "billing_id string, claim_status string"
    dedup.write_snapshot_table(spark.createDataFrame([("B1", "Pending")], schema), root)
    first, second = (spark.createDataFrame([("B1", x)], schema) for x in ("Denied", "Paid"))
    for batch, name in ((first, "a"), (second, "b"), (first, "a")):
        dedup.merge_into_snapshot_table(spark, root, batch, "billing_id", name)
    assert [tuple(r) for r in dedup.read_snapshot_table(spark, root).collect()] == [("B1", "Paid")]


def test_merge_stopped_around_its_record_is_applied_once(spark, scratch, monkeypatch):
    root, schema = f"{scratch}/claims", "billing_id string, claim_status string"
    dedup.write_snapshot_table(spark.createDataFrame([("B1", "Pending")], schema), root)
    first, second, third = (spark.createDataFrame([("B1", x)], schema) for x in ("Denied", "Paid", "Pending"))
    dedup.merge_into_snapshot_table(spark, root, first, "billing_id", "a")

    # Stopped after the batch was announced, before any data was written.
    monkeypatch.setattr(dedup, "upsert", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        dedup.merge_into_snapshot_table(spark, root, second, "billing_id", "b")
    monkeypatch.undo()
    assert [tuple(r) for r in dedup.read_snapshot_table(spark, root).collect()] == [("B1", "Denied")]

    dedup.merge_into_snapshot_table(spark, root, third, "billing_id", "c")
    dedup.merge_into_snapshot_table(spark, root, second, "billing_id", "b")
    for batch, name in ((first, "a"), (third, "c"), (second, "b")):
        dedup.merge_into_snapshot_table(spark, root, batch, "billing_id", name)
    assert [tuple(r) for r in dedup.read_snapshot_table(spark, root).collect()] == [("B1", "Paid")]


def test_merge_counts_repeated_batch_rows_once(spark):
    stored = spark.createDataFrame([("B1", "Pending"), ("B2", "Paid")], "billing_id string, claim_status string")
    batch = spark.createDataFrame([("B1", "Paid"), ("B1", "Paid"), ("B3", "Denied"), ("B3", "Denied")],
                                  stored.schema)
    merged = sorted(dedup.upsert(stored, batch, "billing_id").collect())
    assert [tuple(r) for r in merged] == [("B1", "Paid"), ("B2", "Paid"), ("B3", "Denied")]


def test_dedup_and_duplicates(spark, odd_dir):
    claims = spark.read.parquet(f"{odd_dir}/claims_and_billing.parquet")
    deduped = dedup.deduplicate(claims)
    dups = dedup.duplicate_keys(claims, "billing_id")
    assert deduped.count() == claims.select("billing_id").distinct().count()
    extra = dups.agg(F.sum(F.col("copies") - 1)).first()[0] or 0
    assert claims.count() - deduped.count() == extra


def test_quality_report_json_round_trip(spark, scratch, odd_dir):
    from caredq.operators import scoring as sc
    from caredq.plans.warehouse import dq_report_json
    from caredq.sources.warehouse import CORE_TABLES, read_tables
    written = dq_report_json(spark, odd_dir, out_dir=os.path.join(scratch, "report"))
    tables = read_tables(spark, odd_dir, ("patients", "encounters", "claims_and_billing", "denials",
                                          "diagnoses", "procedures"))
    sections = sc.quality_report(tables, CORE_TABLES)
    assert sorted(r.report for r in written.select("report").distinct().collect()) == sorted(sections)
    for name, df in sections.items():
        parsed = (written.where(F.col("report") == name)
                  .select(F.from_json("record", df.schema).alias("r")).select("r.*"))
        assert parsed.count() == df.count(), name
        assert sorted(parsed.collect()) == sorted(df.collect()), name


def test_flagged_export_counts_match_files_and_aggregate(spark, scratch, odd_dir):
    from caredq.operators import checks as chk
    from caredq.plans.warehouse import dq_flagged_export
    from caredq.sources.warehouse import read_tables
    out = os.path.join(scratch, "flagged")
    got = {r.check_name: (r.table_name, r.flagged_rows) for r in dq_flagged_export(spark, odd_dir, out).collect()}
    tables = read_tables(spark, odd_dir, ("patients", "encounters", "claims_and_billing", "diagnoses", "procedures"))
    expected = {r.check_name: (r.table_name, r.flagged_rows) for r in chk.check_counts(tables).collect()}
    assert got == expected
    for name, (_, rows) in got.items():
        assert exports.read_csv(spark, os.path.join(out, name)).count() == rows, name


def test_run_log_keeps_runs_whose_fields_have_other_types(spark, scratch):
    lines = ['{"run_id": "a", "tokens_in": 12.0, "total_latency_s": "3.1", "more": {"x": 1}}',
             '{"run_id": "b", "events": [{"type": "llm_call", "tokens_in": "7", "odd": []}, {"type": "tool_call"}]}',
             "", "{\"run_id\": \"cut", "[1]", '{"run_id": "c"} {"run_id": "d"}']
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/log")
    a, b = read_run_log(spark, f"{scratch}/log").orderBy("run_id").collect()
    assert (a.run_id, a.tokens_in, a.total_latency_s, a.events) == ("a", 12, 3.1, None)
    assert [(e.type, e.tokens_in) for e in b.events] == [("llm_call", 7), ("tool_call", None)]


def test_csv_export_keeps_spaces(spark, scratch):
    from caredq.sources.exports import read_csv, write_csv
    write_csv(spark.createDataFrame([(" female",), ("I10 ",)], "v string"), f"{scratch}/csv")
    assert {r.v for r in read_csv(spark, f"{scratch}/csv").collect()} == {" female", "I10 "}

"""Scalar rules on small hand-built rows: dates, rounding, score formulas and bands, SQL policies,
confidence and routing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from caredq.functions.dates import parse_date_text, parse_timestamp_text
from caredq.functions.numeric import round_half_up
from caredq.operators import scoring as sc


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


@pytest.mark.parametrize("text,expected", [
    ("03-04-2025", dt.date(2025, 4, 3)),
    ("3-4-2025", dt.date(2025, 4, 3)),
    ("2025-04-03", dt.date(2025, 4, 3)),
    (" 2025-4-3 ", dt.date(2025, 4, 3)),
    ("03-04-2025 10:15", dt.date(2025, 4, 3)),
    ("2025-04-03 10:15:59", dt.date(2025, 4, 3)),
    ("31-02-1980", None),
    ("00-00-0000", None),
    ("2023-13-01 00:00:00", None),
    ("pending", None),
    ("", None),
    (None, None),
    (" 5-1-2023 ", dt.date(2023, 1, 5)),
    ("2023-1-5 7:05", dt.date(2023, 1, 5)),
    ("29-02-2024 23:59:59", dt.date(2024, 2, 29)),
    ("01-01-20230", None),
    ("1-1-2023 24:00", None),
    ("01-01-2023 10:5", None),
    ("2023/01/05", None),
])
def test_date_text(spark, text, expected):
    assert one(spark, parse_date_text(F.lit(text).cast("string"))) == expected


def test_timestamp_text_keeps_time(spark):
    got = one(spark, parse_timestamp_text(F.lit("09-06-2024 10:58")))
    assert got == dt.datetime(2024, 6, 9, 10, 58)


@pytest.mark.parametrize("x,digits,expected", [(0.35, 1, 0.4), (96.55, 1, 96.6), (2.675, 2, 2.68), (-1.25, 1, -1.2)])
def test_round_half_up(spark, x, digits, expected):
    assert one(spark, round_half_up(F.lit(x), digits)) == pytest.approx(expected)


@pytest.mark.parametrize("nulls,rows,cols,expected", [
    (0, 100, 10, 100.0), (100, 100, 10, 90.0), (500, 100, 10, 50.0), (1000, 100, 10, 0.0),
    (9999, 10, 5, 0.0), (0, 0, 10, 0.0), (0, 10, 0, 0.0)])
def test_completeness(spark, nulls, rows, cols, expected):
    got = one(spark, sc.completeness_score(F.lit(nulls), F.lit(rows), F.lit(cols)))
    assert got == pytest.approx(expected)


@pytest.mark.parametrize("issues,rows,expected", [(0, 1000, 100.0), (100, 1000, 90.0), (1000, 1000, 0.0),
                                                  (9999, 100, 0.0), (0, 0, 100.0)])
def test_anomaly(spark, issues, rows, expected):
    assert one(spark, sc.anomaly_score(F.lit(issues), F.lit(rows))) == pytest.approx(expected)


@pytest.mark.parametrize("comp,anom,expected", [(100, 0, 70.0), (0, 100, 30.0), (96, 98, 96.6), (60, 70, 63.0)])
def test_dqi_blend(spark, comp, anom, expected):
    got = one(spark, round_half_up(sc.dqi_score(F.lit(float(comp)), F.lit(float(anom))), 1))
    assert got == pytest.approx(expected)


@pytest.mark.parametrize("score,expected", [(90.0, "green"), (89.9, "gold"), (75.0, "gold"), (74.9, "orange"),
                                            (60.0, "orange"), (59.9, "red")])
def test_band(spark, score, expected):
    assert one(spark, sc.band(F.lit(score))) == expected


def test_overall_weighting(spark):
    card = spark.createDataFrame([("a", 1000, 95.0), ("b", 100, 40.0)], "table string, row_count long, dqi_score double")
    row = sc.dqi_overall(card).first()
    assert row["overall_score"] == pytest.approx(90.0)
    assert row["overall_label"] == "Excellent"
    empty = spark.createDataFrame([("a", 0, 80.0), ("b", 0, 60.0)], "table string, row_count long, dqi_score double")
    assert sc.dqi_overall(empty).first()["overall_score"] == pytest.approx(70.0)


WRITES = ["INSERT INTO patients VALUES (1)", "UPDATE patients SET age = 1", "DELETE FROM patients",
          "CREATE TABLE x AS SELECT 1", "DROP TABLE patients", "ALTER TABLE patients ADD c INT",
          "TRUNCATE TABLE patients", "MERGE INTO patients USING x ON 1=1", "COPY patients TO 'x.csv'"]

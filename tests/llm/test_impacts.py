"""Exact search against scores of all pairs.  All vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from caredq.llm import impacts


def plain(rows, k, asks):
    """Every query against every row, in whole numbers."""
    good = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in {(i, tuple(v)) for i, v in good if asks(i)}:
        found = sorted((-sum(x * y for x, y in zip(a, v)), i) for i, v in good if i != q and len(v) == len(a))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(found[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [8192, 60])
def test_equals_all_pairs(spark, block):
    rng = np.random.default_rng(5)
    near = rng.normal(size=(6, 16))
    rows = [(i, (near[i % 6] + rng.normal(size=16) * (0.05 if i % 3 else 2)).tolist()) for i in range(400)]
    rows += [(1000 + i, rows[10][1]) for i in range(90)]              # many copies, so ties
    rows += [(2000, None), (2050, [None] * 16), (2100, [float("nan")] * 16), (2150, [0.0] * 16), (None, rows[0][1]),
             (2200, [1.0, 2.0]), (2201, [3.0, -1.0]), (2250, []), (2251, []), (2300, [1e6] * 16), (2301, [-1e6] * 16)]
    frame = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, score int, rank int")
    got = impacts.nearest(frame, F.col("vec_id") % 50 == 0, block=block)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, lambda i: i % 50 == 0)


def test_bounds_rule_most_vectors_out_and_never_a_best_one():
    rng = np.random.default_rng(2)
    vectors = np.floor(256 * rng.normal(size=(4000, 48)) / 7).astype(np.int64)
    vectors[::100] += vectors[0]
    index, few = impacts.ImpactIndex(np.arange(4000), vectors), 0
    for query in vectors[:60]:
        scores, left = vectors @ query, index.possible(query, 6)
        few += len(left) <= impacts.FEW * 4000
        assert set(np.flatnonzero(scores >= np.sort(scores)[-6])) <= set(left.tolist())
    assert few > 50


def test_repeated_rows_and_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    twice = spark.createDataFrame([(0, [1.0])] * 9 + [(7, [1.0]), (8, [0.5]), (8, [0.5])], schema)
    got = impacts.nearest(twice, F.col("vec_id") == 0, k=3)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 7, 65536), (0, 2, 8, 32768)]
    assert impacts.nearest(spark.createDataFrame([], schema), F.lit(True)).count() == 0

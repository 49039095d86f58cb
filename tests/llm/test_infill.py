"""Reordering for infilling against a plain restatement, and the ranks beneath it.  All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from caredq.llm import infill, jobs
from caredq.llm.wavelet import WaveletMatrix

TEXTS = [None, "", "a", "éa", " \n ", "<M> told", "one two  three\nfour\n", "日本語 text é\n\nnext <P", "x" * 70, "🙂" * 9]


def expected(doc_id, text):
    """The rule, restated over code points."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i: i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    p, m, s = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{s}<P>{p}<M>{m}"
    return len(text), "psm", a, b - a, f"<P>{p}<S>{s}<M>{m}"


def test_ranks_equal_plain_counts():
    rng = np.random.default_rng(1)
    for n in (0, 1, 63, 64, 65, 5000):
        kinds = rng.integers(0, 4, n, dtype=np.uint8)
        matrix, at = WaveletMatrix(kinds, 2), np.arange(n + 1)
        for kind in range(4):
            assert (matrix.rank(kind, at) == np.concatenate(([0], np.cumsum(kinds == kind)))).all()


def test_reordering_follows_the_rule_and_can_be_undone(spark):
    rng = random.Random(4)
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(300)] + [(None, "no id"), (7, "again"), (7, "again")]
    rows += [(1000, "".join(rng.choice("aé\n 語🙂") for _ in range(1_500_000)))]
    # An extra column is called like the result, another like the columns of the job.
    docs = spark.createDataFrame([(i, t, "old", i) for i, t in rows], "doc_id long, text string, infill string, form long")
    got = infill.reorder(docs).withColumn("back", infill.restored()).collect()
    assert len(got) == len(rows) and {tuple(r)[:3] for r in got} == {(i, t, i) for i, t in rows}
    for r in got:
        assert tuple(r.infill) == expected(r.doc_id, r.text) and r.back == (r.text or "")
    assert {r.infill.form for r in got} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit,pattern", [("word", r"(?<![^\s])\S|(?<![^\n])[^\S\n]"), ("line", r"(?<![^\n])[^\n]|\n(?=\n)")])
def test_cuts_fall_between_words_and_lines(spark, unit, pattern):
    text = "one two  three\nfour five\nsix é seven\neight"
    docs = spark.createDataFrame([(i, text) for i in range(200)], "doc_id long, text string")
    borders = {m.start() for m in re.finditer(pattern, text)} | {len(text)}
    seen = set()
    for r in infill.reorder(docs, unit=unit).withColumn("back", infill.restored()).collect():
        assert r.back == text
        if r.infill.form == "psm":
            prefix = re.fullmatch("<P>(.*)<S>.*<M>.*", r.infill.output, re.S)[1]
            seen.add(len(prefix))
    assert seen == borders


def test_job_gives_digests_of_both_ways(spark, tmp_path):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    got = {r.doc_id: tuple(r)[1:] for r in jobs.infill_training(spark, str(tmp_path)).collect()}
    for i, text in enumerate(TEXTS):
        *form, output = expected(i, text)
        assert got[i] == (*form, sha(output), sha(text or ""))


def test_no_documents_give_no_rows(spark):
    assert infill.reorder(spark.createDataFrame([], "doc_id long, text string")).count() == 0

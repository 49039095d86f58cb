"""The corpus jobs and the whole pipeline on small tables: every column against a plain restatement.

All texts are made up.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

import corpus_pipeline
from caredq.llm import jobs

sha = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice(["ba", "ko", "né", "Tu", "ri"]) for _ in range(rng.randint(1, 3)))
    some = lambda n: " ".join(word() for _ in range(n))
    passage, line = some(40), "A line that many pages repeat"
    rows = [(i, some(rng.randint(20, 90))) for i in range(20)]
    rows += [(20 + i, f"{some(15)} {passage}\n {line}\t\n{some(9)}") for i in range(6)]
    rows += [(40, rows[3][1]), (41, None), (42, ""), (43, "12 34"), (44, some(400_000)), (45, passage)]
    return rows


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, "one" if i % 4 else None, "web", len(t or "")) for i, t in texts]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    items = [("q1", " ".join(texts[0][1].split()[:15])), ("q2", "12 34"), ("q3", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def removed(items, size):
    """Of each sequence, which places lie in a window that also starts in one with a smaller id."""
    first = {}
    for i, seq in items:
        for k in range(len(seq) - size + 1):
            first[tuple(seq[k: k + size])] = min(i, first.get(tuple(seq[k: k + size]), i))
    for i, seq in items:
        gone = [False] * len(seq)
        for k in range(len(seq) - size + 1):
            if first[tuple(seq[k: k + size])] < i:
                gone[k: k + size] = [True] * size
        yield i, seq, gone


def rows_of(frame):
    return {r[0]: tuple(r)[1:] for r in frame.collect()}


def test_repeated_passages_and_bytes(spark, folder, texts):
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts]
    expected = {i: (len(w), sum(gone), sha(" ".join(x for x, g in zip(w, gone) if not g))) for i, w, gone in removed(split, 13)}
    assert rows_of(jobs.repeated_passage_removal(spark, folder)) == expected and sum(n for _, n, _ in expected.values()) > 200
    short = [(i, (t or "").encode()) for i, t in texts if i != 44]
    got = rows_of(jobs.repeated_byte_removal(spark, folder))
    for i, data, gone in removed(short, 50):
        spans = len(re.findall("1+", "".join("01"[g] for g in gone)))
        assert got[i] == (len(data), sum(gone), spans, sha(bytes(b for b, g in zip(data, gone) if not g)))


def test_repeated_lines(spark, folder, texts):
    key = "a line that many pages repeat"
    keeper = max(i for i, t in texts if key in lower(t))
    for i, row in rows_of(jobs.repeated_line_removal(spark, folder)).items():
        own = (dict(texts)[i] or "").split("\n")
        kept = [x for x in own if i == keeper or lower(x.strip()) != key]
        assert row == (len(own), len(own) - len(kept), sha("\n".join(kept)))


def test_benchmark_hits(spark, folder, texts):
    got = rows_of(jobs.benchmark_contamination(spark, folder))
    n = len(re.findall(r"[^\W_]+", texts[0][1]))
    assert got[0] == (n, 15, 1, sha("q1"), 20 * 15 >= n) and got[43] == (2, 2, 1, sha("q2"), True)
    assert got[41] == (0, 0, 0, sha(""), False) and got[5][1:] == (0, 0, sha(""), False)


def test_languages_are_learned_from_the_documents_not_held_out(spark, folder, texts):
    got = rows_of(jobs.document_language(spark, folder))
    assert {i: r[0] for i, r in got.items()} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i, _ in texts}
    assert {got[i][1] for i in (41, 42, 43)} == {"und"} and got[1][1] == "one" and all(0 <= r[2] <= 1 for r in got.values())


def test_pipeline_packs_what_every_stage_keeps(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in packed}
    # Without a letter (41 to 43), a copy (40), and a page of which much is benchmark text (0).
    assert not ids & {0, 40, 41, 42, 43} and {3, 44} <= ids
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    for (a, start, n), (b, following, _) in zip(places, places[1:]):
        assert following == (start + n if a == b else 0)
    pieces = sorted((r.piece, r.start, r.length) for r in packed if r.doc_id == 44)
    assert [p for p, _, _ in pieces] == list(range(len(pieces))) and all(s == 2048 * p for p, s, _ in pieces)

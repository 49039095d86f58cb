"""Comparing sources against a plain restatement.  All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from caredq.llm.divergence import compare_sources


def plain(rows, min_docs, top):
    """The rule over dictionaries of whole numbers."""
    used, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", low)
        used[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang in docs:
        kept = sorted(t for t, n in docs[lang].items() if n >= min_docs)
        groups = {s: c for (g, s), c in used.items() if g == lang}
        whole = sum(groups.values(), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(whole)
        for s in groups:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode(), o) for o in groups if o != s)
            terms = sorted((q[t] - p[s][t], t.encode(), t) for t in kept if groups[s][t] and p[s][t] > q[t])
            for part, found in (("pair", pairs), ("term", terms[:top])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    word = lambda: "".join(rng.choice(["ba", "KO", "né", "x", "日"]) for _ in range(rng.randint(1, 3)))
    text = lambda n: "".join(word() + rng.choice([" ", "1", "\n", "-"]) for _ in range(n))
    rows = [(text(rng.randint(0, 60)), rng.choice(["en", "de", "en", None]), f"s{int(rng.random() ** 2 * 9)}") for _ in range(400)]
    rows += [(None, "en", None), ("", "en", "silent"), (text(30_000), "de", "s1"), ("rare words", "la", "a"), ("other", "la", "b")]
    return rows + rows[:20]


@pytest.mark.parametrize("leaves,sources", [(1024, 256), (8, 2), (1, 3)])
def test_equals_plain_restatement(spark, rows, leaves, sources):
    # Extra columns are called like the results.
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, value int, item string")
    got = compare_sources(docs, min_docs=5, top_terms=7, leaves=leaves, sources=sources).collect()
    assert len(got) == len({tuple(r) for r in got}) and {tuple(r) for r in got} == plain(rows, 5, 7)


def test_no_documents_give_no_rows(spark):
    assert compare_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0

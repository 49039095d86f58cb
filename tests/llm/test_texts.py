"""Every corpus operator against a plain restatement of its rule, on small made-up texts with odd rows."""

from __future__ import annotations

import collections
import os
import random
import re

import numpy as np
import pytest

from caredq.llm import decontaminate, language, lines, neighbours, packing, personal, quality, similarity, substrings, suffixes

SCHEMA = "doc_id long, text string, lang string, n_words string, _lines string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented words; copies, near copies, shared passages and lines, repeated ids, nulls and a long text."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice(["ba", "ko", "né", "Tu", "ri."]) for _ in range(rng.randint(1, 3)))
    some = lambda n: " ".join(word() for _ in range(n))
    passage, line = some(30), some(6)
    rows = [(i, some(rng.randint(0, 90))) for i in range(40)]
    rows += [(40 + i, f"{some(20)} {passage}\n{line}\n{some(9)}") for i in range(8)]
    rows += [(60 + i, rows[i][1]) for i in range(6)]
    base = some(80).split()
    rows += [(70 + i, " ".join(base[:i * 3] + ["new"] + base[i * 3 + 1:])) for i in range(8)]
    rows += [(90, None), (91, ""), (92, " \n "), (93, "one"), (94, "ha " * 60), (95, some(4000)), (5, rows[5][1]), (6, passage), (None, passage)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns named like the operators' own results.
    return spark.createDataFrame([(i, t, "x", "clash", None) for i, t in texts], SCHEMA).repartition(3)


def removed(items, size):
    """Per item, which places lie in a window that also starts in an item with a smaller id."""
    first = {}
    for i, seq in items:
        for k in range(len(seq) - size + 1):
            first[seq[k:k + size]] = min(i, first.get(seq[k:k + size], i))
    for i, seq in items:
        gone = [False] * len(seq)
        for k in range(len(seq) - size + 1):
            if first[seq[k:k + size]] < i:
                gone[k:k + size] = [True] * size
        yield gone


def same(got, expected):
    key = lambda row: tuple((x is None, x) for x in row)
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)


def ids(texts):
    return [2**63 - 1 if i is None else i for i, _ in texts]


def test_repeated_passages(docs, texts):
    seqs = [tuple(words(t)) for _, t in texts]
    expected = [(i, len(s), sum(g), " ".join(w for w, x in zip(s, g) if not x))
                for (i, _), s, g in zip(texts, seqs, removed(list(zip(ids(texts), seqs)), 13))]
    assert sum(row[2] for row in expected) > 100
    same(substrings.drop_repeated_passages(docs).collect(), expected)


def test_repeated_bytes(docs, texts):
    seqs = [(t or "").encode() for _, t in texts]
    expected = []
    for (i, _), s, g in zip(texts, seqs, removed(list(zip(ids(texts), seqs)), 50)):
        spans = sum(x and (not k or not g[k - 1]) for k, x in enumerate(g))
        expected.append((i, len(s), sum(g), spans, bytes(b for b, x in zip(s, g) if not x)))
    same([(*r[:4], bytes(r[4])) for r in suffixes.drop_repeated_bytes(docs).collect()], expected)


def similar_classes(texts):
    sets = []
    for _, t in texts:
        w = words(lower(t))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = {i: i for i in ids(texts)}
    for _ in range(9):
        for (i, a) in zip(ids(texts), sets):
            for (j, b) in zip(ids(texts), sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert sum(i != g for i, g in group.items()) > 10
    return [(i, len(s), group[k]) for (i, _), k, s in zip(texts, ids(texts), sets)]


def test_similar_documents(docs, texts):
    same(similarity.link_similar(docs).collect(), similar_classes(texts))


def test_one_row_stays_of_near_copies_with_repeated_and_missing_ids(spark):
    import corpus_pipeline
    one, two, three, four = (" ".join(f"{name}{k}" for k in range(40)) for name in ("a", "b", "c", "d"))
    rows = [(1, one), (1, one), (2, two), (None, two), (None, three), (None, three), (3, four), (3, two), (None, None), (None, None)]
    got = corpus_pipeline.keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert got.columns == ["doc_id", "text"]
    same(got.collect(), [(1, one), (2, two), (None, three), (3, four), (None, None), (None, None)])


@pytest.mark.parametrize("entry_cost", [0, 1 << 40])
def test_edited_copies_that_link_only_in_part(spark, monkeypatch, entry_cost):
    """Copies with edits at different places: many share lists, and only some pairs are near enough."""
    monkeypatch.setattr(similarity, "ENTRY", entry_cost)
    rng = random.Random(5)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(150)]
    texts = []
    for i in range(60):
        copy = list(base)
        for _ in range(rng.randint(2, 5)):
            copy[rng.randrange(150)] = f"new{rng.randrange(10 ** 6)}"
        texts.append((i, " ".join(copy)))
    expected = similar_classes(texts)
    assert len({row[2] for row in expected}) > 3
    same(similarity.link_similar(spark.createDataFrame(texts, "doc_id long, text string")).collect(), expected)


@pytest.mark.parametrize("entry_cost", [0, 1 << 40])
@pytest.mark.parametrize("sharing", [1, 3])
def test_pages_of_one_template_are_not_compared_with_each_other(spark, monkeypatch, entry_cost, sharing):
    """Four fifths of each page are template; the rest is its own, or shared by three pages that differ a little.

    All words are made up."""
    monkeypatch.setattr(similarity, "ENTRY", entry_cost)
    compared, verify = [], similarity._verified

    def counted(pairs, sets, percent):
        compared.append(pairs.count())
        return verify(pairs, sets, percent)

    monkeypatch.setattr(similarity, "_verified", counted)
    template = [f"t{i}" for i in range(600)]
    texts = []
    for i in range(100):
        rest = [f"r{i // sharing}x{k}" for k in range(110)]
        if sharing > 1:
            rest[10] = f"only{i}"
        texts.append((i, " ".join(template + rest)))
    found = similarity.link_similar(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    if sharing > 1:
        same(found, similar_classes(texts))
    else:
        assert len({r.component_id for r in found}) == len(texts)
    assert sum(compared) < 8 * len(texts)


def test_repeated_lines(docs, texts):
    key = lambda x: lower(x.strip(" \t\n\x0b\x0c\r"))
    held = collections.defaultdict(set)
    for i, t in texts:
        for x in (t or "").split("\n"):
            if i is not None and len(key(x)) >= 20:
                held[key(x)].add(i)
    expected = []
    for i, t in texts:
        own = (t or "").split("\n")
        kept = [x for x in own if i is None or len(held[key(x)]) < 3 or i == max(held[key(x)])]
        expected.append((i, "\n".join(kept), len(own), len(own) - len(kept)))
    got = lines.drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "lang", "n_words", "_lines", "n_lines", "n_dropped"]
    same([(r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in got.collect()], expected)
    assert sum(row[3] for row in expected) == 7


@pytest.mark.parametrize("slice_bytes", [1 << 20, 60])
def test_benchmark_passages(spark, docs, texts, slice_bytes):
    find = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    items = [("a", texts[40][1][:200]), ("b", "One"), ("c", None), ("d", ""), (None, "ha"), ("a", texts[40][1][:200])]
    windows = collections.defaultdict(set)
    for item, t in items:
        w = find(t)
        if item and w:
            n = min(13, len(w))
            for k in range(len(w) - n + 1):
                windows[tuple(w[k:k + n])].add(item)
    expected = []
    for i, t in texts:
        w, hit, found = find(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        expected.append((i, len(w), len(hit), ",".join(sorted(found))))
    got = decontaminate.find_benchmark(docs, spark.createDataFrame(items, "item_id string, text string"), slice_bytes=slice_bytes)
    same([(r.doc_id, r.benchmark_hits.n_words, r.benchmark_hits.n_hit, ",".join(r.benchmark_hits["items"])) for r in got.collect()], expected)
    assert got._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") <= decontaminate.PASSES
    cut = {r.doc_id: r.text for r in decontaminate.cut_spans(got).collect()}
    assert cut[93] == "" and cut[90] is None


def test_language_of_mixed_and_empty_texts(spark):
    # Two made-up languages.
    rng = random.Random(1)
    make = lambda parts, n: " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    one, two = ["ka", "mo", "ti"], ["sch", "urr", "elf"]
    rows = [(i, make(one if i % 2 else two, 40), "one" if i % 2 else "two") for i in range(40)]
    model = language.learn(spark.createDataFrame(rows + [(99, None, "one"), (98, "x", None)], "doc_id long, text string, lang string"))
    tested = [(1, make(one, 30)), (2, make(two, 30)), (3, make(one, 30) + " " + make(two, 8)), (4, None), (5, "12 34"), (6, "")]
    got = {r.doc_id: r for r in language.identify(spark.createDataFrame(tested, "doc_id long, text string"), model).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["one", "two", "one", "und", "und", "und"]
    assert got[1].lang_score > 0.95 and 0.6 < got[3].lang_score < 0.95 and got[4].lang_score == 0


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    got = packing.pack_documents(docs, file, length=256, group=20).collect()
    sizes = collections.defaultdict(int)
    for i, t in texts:
        sizes[i] += len(plain.encode(t or "", add_special_tokens=False).ids) + 1
    found, used = collections.defaultdict(int), collections.defaultdict(list)
    for r in got:
        found[r.doc_id] += r.length
        used[r.sequence_id].append((r.offset, r.length))
    assert found == sizes
    for places in used.values():
        places.sort()
        assert [at for at, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 256
    bound = packing.fewest(np.array([r.length for r in got]), 256)
    assert bound <= len(used) <= bound + 2


@pytest.mark.parametrize("text", ["I'm can't x's.don't", "<|endoftext|>a<|ENDOFTEXT|>", "é.—a.b «é» ×a ÷.b", "A1b2.c'3", "ÀÉ!!É 'S'T", "½a.½"])
def test_tokens_of_odd_texts(text):
    import pyarrow as pa
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(file, encoding="utf-8") as held:
        encode = packing._tokenizer(held.read())
    assert np.frombuffer(encode(pa.array([text]))[0], "<u4").tolist() == Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    held = np.concatenate([centres + rng.normal(scale=0.05, size=centres.shape) for _ in range(5)] + [centres[:3]] * 2)
    rows = [(i, v.tolist()) for i, v in enumerate(held)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0]), (None, [1.0] * 16)]
    got = {r.vec_id: r for r in neighbours.link_near(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = held / np.linalg.norm(held, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    assert sum(got[i].n_links for i in range(len(held))) >= 0.98 * (near.sum() - len(held))
    assert all(got[i].n_links <= near[i].sum() - 1 for i in range(len(held)))
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 905))


def test_personal_data(spark):
    # Made-up addresses and numbers; 4111 1111 1111 1111 is the usual test card.
    text = "né a.b@x.example.com, 10.0.0.1 or 999.1.1.1; 4111 1111 1111 1111 and +1 (555) 555-0100 x@y @"
    got = personal.find_personal(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()
    found = {r.doc_id: [(p.kind, text[p.start:p.end]) for p in r.personal if p.base] for r in got}
    assert found == {1: [("email", "a.b@x.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")], 2: [], 3: []}


def test_examples_come_from_the_whole_table(spark):
    # Made-up addresses, all in the last tenth of the table.
    rows = [(i, f"item {1000 + i}" + (f" a{i}@x.example.com" if i >= 1800 else "")) for i in range(2000)]
    drawn = personal.examples(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), "doc_id", "text", 200)
    assert 140 <= len(drawn) <= 260 and 110 <= sum("@" in x for x in drawn) <= 190
    assert min(int(x.split()[1]) for x in drawn) < 1400


@pytest.mark.parametrize("digits, fits", [(9, False), (10, True), (14, True), (15, True), (16, False)])
def test_added_phones_have_as_many_digits_as_base_ones(digits, fits):
    # Made-up numbers.
    assert personal._plausible(3, "1" * digits) == fits
    assert bool(personal.patterns("+" + "1" * digits)) == fits


def test_labellers_are_weighed_by_their_agreement():
    rng = np.random.default_rng(4)
    truth = rng.random(4000) < 0.7
    votes = np.stack([np.where(rng.random(4000) < p, truth, ~truth) for p in (0.95, 0.9, 0.6)], axis=1).astype(int)
    said = np.full(4000, quality.ABSTAIN)
    found = quality.agreement(votes, said, np.ones(4000)) > 0.5
    assert (found == truth).mean() > 0.93


def test_quality_of_clean_and_broken_texts(spark, texts):
    rows = [(i, t) for i, t in texts if i is not None and t and len(t) > 60] + [(500 + i, "AB!!## CD$$ " * (9 + i)) for i in range(20)] + [(600, None)]
    labels = spark.createDataFrame([(i, int(i < 500), 0) for i, _ in rows if i % 2], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality.rate(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert all(got[i].kept for i in range(40, 48)) and not any(got[i].kept for i in range(500, 520)) and not got[600].kept


def test_abuse_in_languages_without_listed_insults(spark):
    """People labelled few documents; the words that only abusive ones hold tell for the others."""
    # Two made-up languages and an invented insult in each.
    rng = random.Random(6)
    make = lambda parts, n: ["".join(rng.choices(parts, k=3)) for _ in range(n)]
    rows, abusive = [], set()
    for i in range(900):
        text = make(["ka", "mo", "ti", "su"] if i % 2 else ["urr", "elf", "osch", "ann"], 40)
        if i % 5 == 0:
            text[5:5] = ["zokubat" if i % 2 else "grimpfel"] * 2
            abusive.add(i)
        rows.append((i, " ".join(text)))
    labels = spark.createDataFrame([(i, 1, int(i in abusive)) for i in range(300)], "doc_id long, quality int, toxic int")
    got = quality.rate(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()
    assert {r.doc_id for r in got if r.toxicity >= 0.5} == abusive


def test_insult_list_abstains_without_a_find():
    import pyarrow as pa
    found = quality._Features(pa.array(["you idiot", "guten Tag", "quel crétin", None])).cast["insults"]
    assert found.tolist() == [quality.GOOD, quality.ABSTAIN, quality.GOOD, quality.ABSTAIN]


def test_people_are_one_voice_among_the_labellers():
    # Three labellers that agree on nearly everything, and one wrong label by people.
    votes = np.array([[1, 1, 1], [0, 0, 0], [1, 1, 1]])
    found = quality.agreement(votes, np.array([-1, -1, 0]), np.array([900, 900, 1]))
    assert found[0] > 0.9 and found[1] < 0.1 and found[2] > 0.5


def test_empty_table(spark, docs):
    none = docs.limit(0)
    assert substrings.drop_repeated_passages(none).count() == suffixes.drop_repeated_bytes(none).count() == 0
    assert similarity.link_similar(none).count() == lines.drop_repeated_lines(none).count() == 0
    assert language.identify(none, language.learn(none)).count() == 0
    assert personal.find_personal(none).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.link_near(vectors).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.rate(none, labels).count() == 0

"""Score documents for quality and abuse from weak labels.

Labellers vote on each document or abstain.  Expectation-maximisation estimates how often each
is right from how often they agree, over all documents; people's labels are further votes.  Only
the number of documents for each pattern of votes reaches the driver.  The labels' posteriors then
train a linear scorer on hashed words and word beginnings, on about ``SAMPLE`` documents with and
without people's labels, and the scorer rates every document.

Abuse has three labellers: a list of insults, and two that learn from examples in any language,
one by words and one by word beginnings.

Null and empty texts have no features and quality 0.  A missing id is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caredq.llm.texts import LOWER, NON_SPACE, Prefix, U, Words, byte_values, data_of, pieces

#: Documents that the scorer is fitted on, about; scoring covers all.
SAMPLE = 10_000
FEATURES = 1 << 18
PLACES = FEATURES + 18
STEM = 5
#: Small letters and every byte of a non-ASCII character.
LETTER = np.zeros(256, dtype=bool)
LETTER[0x61:0x7B] = LETTER[0x80:] = True
GOOD, BAD, ABSTAIN = 1, 0, -1
#: English, French, German and Spanish insults.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless",
           "abruti", "connard", "crétin", "dégoûtant", "imbécile", "minable", "ordure",
           "abschaum", "arschloch", "dummkopf", "trottel", "versager", "widerlich",
           "asqueroso", "escoria", "estúpido", "idiota", "imbécil", "patético")
QUALITY = ("symbols", "capitals", "repeats", "lengths", "bars")
ABUSE = ("insults", "words", "beginnings")
#: How often people's labels are right.
PEOPLE = 0.98

#: A learned labeller's weights, and which features abusive examples have.
Learned = tuple[np.ndarray, np.ndarray]


class _Features:
    """Votes and hashed features of a batch's texts."""

    def __init__(self, column: pa.Array):
        self.data, self.offsets = data_of(column)
        low = LOWER[self.data]
        words = Words(low, self.offsets, LETTER)
        self.words, self.n = words, len(column)
        prefix = Prefix(byte_values(low))
        self.names = prefix.of(words.starts, words.ends)
        stems = prefix.of(words.starts, np.minimum(words.starts + STEM, words.ends))
        places = np.concatenate((self.names % U(FEATURES // 2), stems % U(FEATURES // 2) + U(FEATURES // 2)))
        rows = np.tile(words.rows(), 2)
        # Each feature counts once a document.
        both = np.unique(rows.astype(np.int64) * FEATURES + places.astype(np.int64))
        self.rows, self.places = both // FEATURES, both % FEATURES
        self.letter, self.low = LETTER[low], low
        self.cast = self.votes()
        # The votes are features too, in places of their own.
        votes = [FEATURES + 3 * k + vote + 1 for k, vote in enumerate(self.cast.values())]
        self.rows = np.concatenate((self.rows, *(np.arange(self.n) for _ in votes)))
        self.places = np.concatenate((self.places, *votes))

    def share(self, mask: np.ndarray, of: np.ndarray) -> np.ndarray:
        total = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[self.offsets])
        return total(mask & of) / np.maximum(total(of), 1)

    def votes(self) -> dict[str, np.ndarray]:
        space = ~NON_SPACE[self.low]
        count = np.maximum(self.words.counts, 1)
        distinct = np.bincount(np.unique(self.words.rows().astype(np.uint64) << U(40) | self.names >> U(24)).astype(np.uint64)
                               >> U(40), minlength=self.n) if len(self.names) else np.zeros(self.n)
        size = np.bincount(self.words.rows(), self.words.ends - self.words.starts, self.n) / count
        vote = lambda bad, good: np.where(self.words.counts == 0, BAD, np.where(bad, BAD, np.where(good, GOOD, ABSTAIN)))
        symbols = self.share(~self.letter & ~space & ~((self.low >= 48) & (self.low <= 57)), ~space)
        capitals = self.share((self.data >= 65) & (self.data <= 90), self.letter)
        bars = self.share(self.low == ord("|"), ~space)
        insults = np.isin(self.names, _insults())
        return {
            "symbols": vote(symbols > 0.15, symbols < 0.08),
            "capitals": vote(capitals > 0.5, capitals < 0.2),
            "repeats": vote((distinct / count < 0.15) & (count >= 20), distinct / count > 0.3),
            "lengths": vote((size < 2) | (size > 14), (size > 3) & (size < 9)),
            "bars": vote(bars > 0.05, bars == 0),
            "insults": np.where(np.bincount(self.words.rows()[insults], minlength=self.n) > 0, GOOD, ABSTAIN),
        }


def _insults() -> np.ndarray:
    data, offsets = data_of(pa.array(INSULTS))
    return Prefix(byte_values(data)).of(offsets[:-1], offsets[1:])


def agreement(votes: np.ndarray, said: np.ndarray, counts: np.ndarray, prior: float = 0.5, steps: int = 50) -> np.ndarray:
    """The probability of the positive label for each pattern of ``votes`` and of what people ``said``, given how
    many documents have it.  ``prior`` is the share of positive ones to start from."""
    values = (BAD, GOOD, ABSTAIN)
    # How often each labeller says each value of bad and of good ones; at first, it is right four times in five.
    rates = [np.tile(np.array(x)[:, None], votes.shape[1]) for x in ((0.4, 0.1, 0.5), (0.1, 0.4, 0.5))]
    people = np.where(said == ABSTAIN, 0, np.where(said == GOOD, 1, -1)) * np.log(PEOPLE / (1 - PEOPLE))
    truth = np.zeros(len(votes))
    for _ in range(steps):
        bad, good = (sum((votes == v) * np.log(r) for v, r in zip(values, rate)).sum(axis=1) for rate in rates)
        truth = 1 / (1 + np.exp(np.clip(bad - good - people - np.log(prior / (1 - prior)), -50, 50)))
        for label, weight in enumerate(((1 - truth) * counts, truth * counts)):
            start = ((4, 1, 5), (1, 4, 5))[label]
            rates[label] = np.stack([((votes == v) * weight[:, None]).sum(axis=0) + n for v, n in zip(values, start)]) / (weight.sum() + 10)
        prior = np.clip((truth * counts).sum() / max(counts.sum(), 1), 0.01, 0.99)
    return truth


def fit_scorer(rows: np.ndarray, places: np.ndarray, truth: np.ndarray, steps: int = 200) -> np.ndarray:
    """Weights of a logistic scorer over documents' hashed features; the last one is the bias.

    Only features that lean to one side by more than chance would get a weight."""
    weights, pace = np.zeros(PLACES + 1), np.full(PLACES + 1, 1.0)
    if not len(truth):
        return weights
    share = np.clip(truth.mean(), 0.01, 0.99)
    seen, positive = np.bincount(places, minlength=PLACES), np.bincount(places, truth[rows], PLACES)
    leans = np.abs(positive - share * seen) > 4 * np.sqrt(share * (1 - share) * seen + 1)
    rows, places = rows[leans[places]], places[leans[places]]
    weights[-1] = np.log(share / (1 - share))
    for _ in range(steps):
        score = np.bincount(rows, weights[places], len(truth)) + weights[-1]
        wrong = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - truth
        slope = np.append(np.bincount(places, wrong[rows], PLACES), wrong.sum()) + 0.05 * weights
        pace += slope**2
        weights -= 0.2 * slope / np.sqrt(pace)
    return weights


def abuse_votes(rows: np.ndarray, places: np.ndarray, insults: np.ndarray, learned: list[Learned]) -> list[np.ndarray]:
    """The votes on abuse, in the order of ``ABUSE``, of documents with these features and votes by ``insults``.

    A learned labeller calls a document clean only if enough of it is familiar from abusive examples: it can't
    tell for a language without any."""
    votes, n = [insults], len(insults)
    for half, (weights, familiar) in enumerate(learned):
        mine = places // (FEATURES // 2) == half
        own, at = rows[mine], places[mine]
        score = np.bincount(own, weights[at], n) + weights[-1]
        known = np.bincount(own, familiar[at], n) / np.maximum(np.bincount(own, minlength=n), 1)
        votes.append(np.where(score > 1, GOOD, np.where((score < -2.2) & (known > 0.3), BAD, ABSTAIN)))
    return votes


def learn_abuse(rows: np.ndarray, places: np.ndarray, toxic: np.ndarray, insults: np.ndarray) -> list[Learned]:
    """Labellers by words and by word beginnings.

    Examples are what people called ``toxic`` or not.  While there are none of a kind, documents with ``insults``
    stand in for toxic ones and others for clean ones."""
    marks = toxic
    if not (marks == GOOD).any():
        marks = np.where((marks == ABSTAIN) & (insults == GOOD), GOOD, marks)
    if not (marks == BAD).any():
        marks = np.where(marks == ABSTAIN, BAD, marks)
    chosen = np.flatnonzero(marks != ABSTAIN)
    number = np.full(len(marks), -1)
    number[chosen] = np.arange(len(chosen))
    learned = []
    for half in (0, 1):
        mine = (number[rows] >= 0) & (places // (FEATURES // 2) == half)
        own, truth = number[rows[mine]], marks[chosen].astype(float)
        familiar = np.bincount(places[mine], truth[own], PLACES) >= 2
        learned.append((fit_scorer(own, places[mine], truth).astype(np.float32), familiar))
    return learned


def _sample(docs: DataFrame, said: DataFrame) -> DataFrame:
    """About ``SAMPLE`` documents: up to half are any that people labelled, the others are drawn from all."""
    labelled, total = said.count(), docs.count()
    chance = lambda n, of, *by: F.pmod(F.xxhash64(*by), F.lit(1 << 20)) < n / max(of, 1) * (1 << 20)
    held = min(labelled, SAMPLE // 2)
    marked = said.where(chance(held, labelled, "doc_id")).select("doc_id", F.lit(True).alias("marked"))
    found = docs.join(F.broadcast(marked), "doc_id", "left")
    found = found.where(F.col("marked") | chance(SAMPLE - held, total - held, "doc_id", "text")).drop("marked")
    return found.join(said, "doc_id", "left").select("text", "said", "toxic").fillna(ABSTAIN, ["said", "toxic"])


def rate(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs``' ids with ``quality`` and ``toxicity`` from 0 to 1, and ``kept``: good and not abusive.

    ``labels`` has ``doc_id`` and the numbers ``quality`` and ``toxic``, 0 or 1 or null."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    said = labels.groupBy("doc_id").agg(F.max("quality").alias("said"), F.max("toxic").alias("toxic"))
    names = [*QUALITY, *ABUSE]

    sample = _sample(docs, said).toArrow().combine_chunks()
    rows, places, cast, n = [], [], [], 0
    for batch in pieces(sample.to_batches(), "text"):
        features = _Features(batch.column("text"))
        rows.append((features.rows + n).astype(np.int32))
        places.append(features.places.astype(np.int32))
        cast.append(np.stack([features.cast[c] for c in (*QUALITY, "insults")]))
        n += batch.num_rows
    rows, places = (np.concatenate(x) if x else np.zeros(0, np.int32) for x in (rows, places))
    cast = np.concatenate(cast, axis=1) if cast else np.zeros((len(QUALITY) + 1, 0), int)
    people, toxic = (sample.column(c).to_numpy() for c in ("said", "toxic"))
    del sample
    learned = learn_abuse(rows, places, toxic, cast[-1])
    lists = docs.sparkSession.sparkContext.broadcast(learned)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = _Features(batch.column("text"))
            votes = [*(found.cast[c] for c in QUALITY), *abuse_votes(found.rows, found.places, found.cast["insults"], lists.value)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(v.astype(np.int32)) for v in votes)], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType
    voted = docs.mapInArrow(vote, T.StructType([T.StructField("doc_id", kind), *(T.StructField(n, T.IntegerType()) for n in names)]))
    voted = voted.join(said, "doc_id", "left").fillna(ABSTAIN, ["said", "toxic"])
    patterns = voted.groupBy(*names, "said", "toxic").count().toPandas()
    good = agreement(patterns[[*QUALITY]].to_numpy(), patterns["said"].to_numpy(), patterns["count"].to_numpy())
    # Abuse is rare.
    abusive = agreement(patterns[[*ABUSE]].to_numpy(), patterns["toxic"].to_numpy(), patterns["count"].to_numpy(), prior=0.1)
    truth = {tuple(map(int, p)): (g, a) for p, g, a in zip(patterns[[*names, "said", "toxic"]].to_numpy(), good, abusive)}

    votes = np.stack([*cast[:-1], *abuse_votes(rows, places, cast[-1], learned), people, toxic], axis=1)
    marks = np.array([truth[k] for k in map(tuple, votes.tolist())]).reshape(-1, 2)
    weights = [fit_scorer(rows, places, marks[:, i]) for i in (0, 1)]
    shared = docs.sparkSession.sparkContext.broadcast(np.stack(weights).astype(np.float32))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            features = _Features(batch.column("text"))
            out = [1 / (1 + np.exp(-np.clip(np.bincount(features.rows, w[features.places], batch.num_rows) + w[-1], -30, 30)))
                   for w in shared.value]
            out = [np.where(features.words.counts > 0, x, 0.0) for x in out]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, out)], ["doc_id", "quality", "toxicity"])

    rated = docs.mapInArrow(score, T.StructType([T.StructField("doc_id", kind), T.StructField("quality", T.DoubleType()),
                                                 T.StructField("toxicity", T.DoubleType())]))
    return rated.withColumn("kept", is_good())


def is_good() -> Column:
    return (F.col("quality") >= 0.5) & (F.col("toxicity") < 0.5)

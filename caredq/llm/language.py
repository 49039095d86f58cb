"""Language identification by inferring each document's mixture of languages.

Byte trigrams are counted per language over all labelled documents.  For a document,
expectation-maximisation then estimates the share of each language from the likelihoods
of its words' trigrams, and languages are given up one by one while the likelihood falls
by less than the penalty for a further language.  The largest share names the document.

Null texts and texts without a letter are undetermined (``und``, score 0), as is every
document when nothing was learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caredq.llm.texts import LOWER, NON_SPACE, Words, data_of, pieces

GRAMS = 1 << 16
UNDETERMINED = "und"
#: How much of a word's log-likelihood counts: its trigrams overlap, so they aren't independent.
TEMPER = 0.5
PENALTY = 3.0
STEPS = 6


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes, row offsets, and for each byte the number of the trigram around it."""
    data, offsets = data_of(column)
    data = LOWER[data]
    flat = np.where(NON_SPACE[data], data, 32).astype(np.uint32)
    around = np.full(len(flat) + 2, 32, np.uint32)
    around[1:-1] = flat
    code = around[:-2] | (around[1:-1] << np.uint32(8)) | (around[2:] << np.uint32(16))
    return data, offsets, (code * np.uint32(2654435761)) >> np.uint32(16)


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages, and the log-likelihood of each trigram under each (trigram by language).

    Counts cover every row with a text and a language.  The driver gets one number for each
    trigram and language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in pieces(batches, "text"):
            _, offsets, grams = _grams(batch.column("text"))
            names, codes = np.unique(batch.column("lang").to_numpy(zero_copy_only=False), return_inverse=True)
            codes = np.repeat(codes, np.diff(offsets))
            counts = np.bincount(codes * GRAMS + grams, minlength=len(names) * GRAMS).reshape(-1, GRAMS)
            for name, own in zip(names, counts):
                held[name] = held[name] + own if name in held else own
        for name, own in held.items():
            grams = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(grams), pa.string()), pa.array(grams, pa.int32()), pa.array(own[grams], pa.int64())],
                ["lang", "gram", "n"])

    rows = docs.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    counts = (rows.mapInArrow(count, "lang string, gram int, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    langs = sorted(counts["lang"].unique())
    table = np.full((GRAMS, len(langs)), 0.5)
    table[counts["gram"], np.searchsorted(langs, counts["lang"])] += counts["n"]
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def _fit(likely: np.ndarray, first: np.ndarray, row: np.ndarray, share: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares after ``steps`` rounds of expectation-maximisation, and the log-likelihood of each row."""
    n = np.diff(np.append(first, len(row)))[:, None]
    for _ in range(steps):
        part = likely * share[row]
        part /= part.sum(axis=1, keepdims=True) + 1e-30
        share = np.add.reduceat(part, first, axis=0) / n
    return share, np.add.reduceat(np.log((likely * share[row]).sum(axis=1) + 1e-30), first)


def mixtures(likely: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each row's shares of the languages, from its words' likelihoods; ``counts``: words per row, none 0."""
    first, row = np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts)
    share, fit = _fit(likely, first, row, np.full((len(counts), likely.shape[1]), 1 / likely.shape[1], np.float32), STEPS)
    active = np.ones_like(share, dtype=bool)
    todo = np.arange(len(counts))
    for left in range(likely.shape[1], 1, -1):
        least = np.where(active[todo], share[todo], np.inf).argmin(axis=1)
        fewer = active[todo].copy()
        fewer[np.arange(len(todo)), least] = False
        start = np.where(fewer, share[todo] + 1e-3, 0).astype(np.float32)
        start /= start.sum(axis=1, keepdims=True)
        words = np.isin(row, todo) if len(todo) < len(counts) else slice(None)
        own = counts[todo]
        tried, new = _fit(likely[words], np.cumsum(own) - own, np.repeat(np.arange(len(todo)), own), start, 2)
        better = new + PENALTY * (1 + np.log(own) / 2) >= fit[todo]
        kept = todo[better]
        share[kept], fit[kept], active[kept] = tried[better], new[better], fewer[better]
        todo = kept
        if not len(todo):
            break
    return share


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], text: str = "text",
             lang_into: str = "lang_pred", score_into: str = "lang_score") -> DataFrame:
    """``docs`` with the main language of each text and its share (both columns replaced if they exist)."""
    langs, table = model
    docs = docs.drop(lang_into, score_into)
    names = [*docs.columns, lang_into, score_into]
    schema = T.StructType([*docs.schema.fields, T.StructField(lang_into, T.StringType()),
                           T.StructField(score_into, T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            column = batch.column(text)
            data, offsets, grams = _grams(column)
            words = Words(data, offsets, NON_SPACE)
            lang, score = np.full(batch.num_rows, UNDETERMINED, dtype=object), np.zeros(batch.num_rows)
            rows = np.flatnonzero(words.counts)
            if len(rows) and langs:
                likely = np.add.reduceat(shared.value[grams], words.starts, axis=0) * np.float32(TEMPER)
                likely = np.exp(likely - likely.max(axis=1, keepdims=True))
                share = mixtures(likely, words.counts[rows])
                lang[rows], score[rows] = np.array(langs, dtype=object)[share.argmax(axis=1)], share.max(axis=1)
            letters = np.concatenate(([0], np.cumsum((data >= 97) & (data <= 122))))[offsets]
            for i in np.flatnonzero(np.diff(letters) == 0):
                if not _has_letter(column[int(i)].as_py()):
                    lang[i], score[i] = UNDETERMINED, 0.0
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(lang, pa.string()), pa.array(np.clip(score, 0, 1))], names)

    return docs.mapInArrow(predict, schema)


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents, by id, from which nothing is learned; so are those without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))

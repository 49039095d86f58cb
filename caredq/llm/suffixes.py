"""Remove bytes that an earlier document already has, by fingerprints of all suffixes' first 50 bytes.

Suffixes are never sorted by their text.  Two coarse fingerprints narrow them down to those that
may be repeated, and a 64-bit fingerprint of all 50 bytes decides.  The fingerprints, called
digits here, go from coarse to fine, each dealt with by one census over all documents:

1. the stretch of text around the suffix, cut where its content says so: where a smaller id
   has the whole stretch, all its suffixes are settled;
2. the least fingerprint of the 24-byte strings within the suffix's 50 bytes, which neighbours
   share, so that one entry stands for many suffixes;
3. all 50 bytes.

A byte goes if it lies in a 50-byte string that also starts in a document with a smaller id.
Null counts as empty.  A missing id counts as larger than any other; rows with equal ids
don't take bytes from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caredq.llm.census import NO_ID, answers, census, changes, distinct, earlier, holders, joined, pack, texts_of
from caredq.llm.texts import Prefix, U, byte_values, covered, data_of

DEPTH = 50
SEED = 24


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size:]) if width > size else values


class _Suffixes:
    """The suffixes of a block that are at least ``depth`` long: places ``at``, ``rows``, first digits."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, depth: int, seed: int):
        self.data, self.offsets = data_of(texts)
        self.ids, self.depth, n = ids, depth, len(self.data)
        sizes = np.diff(self.offsets)
        self.prefix = Prefix(byte_values(self.data))
        rows = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        long = np.arange(n) + depth <= np.repeat(self.offsets[1:], sizes)
        self.at = np.flatnonzero(long)
        self.rows = rows[self.at]
        self.digits = _least(self.prefix.windows(seed), depth - seed + 1)[self.at] if len(self.at) else np.zeros(0, np.uint64)

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First suffix of each stretch, its fingerprint, and the stretch of every suffix."""
        new = (changes(self.digits) & (self.digits & U(7) == 0)) | changes(self.rows)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(self.at))[: len(first)] - 1
        return first, self.prefix.of(self.at[first], self.at[last] + self.depth), np.cumsum(new) - 1

    def settled(self, told: np.ndarray) -> np.ndarray:
        """Which suffixes lie in a stretch that an earlier document has."""
        first, prints, stretch = self.stretches()
        return earlier(prints, self.ids[self.rows[first]], told)[stretch]

    def open_digits(self, settled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The digits and rows of the suffixes that aren't settled, once for neighbours."""
        digits, rows = self.digits[~settled], self.rows[~settled]
        new = changes(digits) | changes(rows)
        return digits[new], rows[new]

    def suspects(self, told: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Settled suffixes; which of the others share their digit with another document; their fingerprints."""
        settled = self.settled(told[0])
        digits, rows = self.digits[~settled], self.rows[~settled]
        new = changes(digits) | changes(rows)
        shared = told[1][holders(digits[new], rows[new])[2]] > 0
        at = np.flatnonzero(~settled)[shared[np.cumsum(new) - 1]] if len(digits) else np.zeros(0, np.int64)
        return settled, at, self.prefix.of(self.at[at], self.at[at] + self.depth)


def drop_repeated_bytes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", depth: int = DEPTH,
                        seed: int = SEED) -> DataFrame:
    """For each document ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``,
    the other bytes (a cut can split a character)."""
    blocks = pack(docs, doc_id, text)

    def ask_stretches(ids: np.ndarray, texts: pa.Array, _: list) -> tuple[np.ndarray, np.ndarray]:
        suffixes = _Suffixes(ids, texts, depth, seed)
        first, prints, _ = suffixes.stretches()
        return distinct(prints, ids[suffixes.rows[first]])[:2]

    def ask_digits(ids: np.ndarray, texts: pa.Array, told: list) -> tuple[np.ndarray, np.ndarray]:
        suffixes = _Suffixes(ids, texts, depth, seed)
        return holders(*suffixes.open_digits(suffixes.settled(told[0])))[:2]

    def ask_suffixes(ids: np.ndarray, texts: pa.Array, told: list) -> tuple[np.ndarray, np.ndarray]:
        suffixes = _Suffixes(ids, texts, depth, seed)
        _, at, prints = suffixes.suspects(told)
        return distinct(prints, ids[suffixes.rows[at]])[:2]

    coarse = census(blocks, ask_stretches, "earlier")
    shared = census(blocks, ask_digits, "count", coarse)
    fine = census(blocks, ask_suffixes, "earlier", coarse, shared)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                (ids, texts), told = texts_of(row, batch), answers(row, batch)
                suffixes = _Suffixes(ids, texts, depth, seed)
                repeated, at, prints = suffixes.suspects(told)
                repeated[at] |= earlier(prints, ids[suffixes.rows[at]], told[2])
                starts = suffixes.at[repeated]
                gone = covered(starts, starts + depth, len(suffixes.data))
                offsets = suffixes.offsets
                removed = np.concatenate(([0], np.cumsum(gone)))[offsets]
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                inner = offsets[:-1][offsets[:-1] < len(gone)]
                begins[inner] = gone[inner]
                kept = (offsets - removed).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NO_ID), pa.array(np.diff(offsets)), pa.array(np.diff(removed)),
                     pa.array(np.diff(np.concatenate(([0], np.cumsum(begins)))[offsets])),
                     pa.BinaryArray.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(kept), pa.py_buffer(suffixes.data[~gone])])],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return joined(blocks, coarse, shared, fine).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")

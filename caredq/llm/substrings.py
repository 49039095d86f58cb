"""Remove passages that an earlier document already has, found by recompression of the words.

Every document's words are named in rounds: first runs of one word, then pairs of symbols.
A pair is joined when its first symbol is a left one and its second a right one, which
depends on nothing but the two names; names are fingerprints of what they stand for, so
all tasks give equal content equal names.  Equal passages therefore get equal symbols but
for at most one at each end and round.

A passage of 13 words can only repeat if the symbols surely inside it all occur in several
documents.  One census over all documents finds those symbols; the windows made of them
are then compared as a whole in a second one, which also tells who has them first.

A word goes if it lies in a window that also starts in a document with a smaller id.  Null
and empty texts have no words.  A missing id counts as larger than any other; rows with
equal ids don't take words from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caredq.llm.census import NO_ID, answers, census, changes, distinct, earlier, holders, joined, pack, texts_of
from caredq.llm.texts import NON_SPACE, Prefix, U, Words, byte_values, covered, data_of, mix

WINDOW = 13
ROUNDS = 4
_SALTS = np.random.default_rng(13).integers(1, 2**63, 64, dtype=np.uint64) * U(2) + U(1)


def recompress(names: np.ndarray, rows: np.ndarray, window: int, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """The last round's symbols: names, rows, and for the window from each word the first symbol
    that is surely inside and the one after the last."""
    n = len(names)
    first = changes(names) | changes(rows)
    starts = np.flatnonzero(first)
    sizes = np.diff(np.append(starts, n))
    symbols = mix(names[starts] + sizes.astype(np.uint64) * _SALTS[0])
    rows = rows[starts]
    # A run at a window's end may go on outside.
    number = np.cumsum(first) - 1
    low = number + 1
    high = number[np.minimum(np.arange(n) + window - 1, n - 1)]
    for salt in _SALTS[2: 2 + rounds]:
        right = (mix(symbols ^ salt) & U(1)).astype(bool)
        low, high = np.minimum(low, len(symbols)), np.maximum(high, 0)
        low = low + np.append(right, False)[low]
        high = high - ((high > 0) & ~right[high - 1])
        joins = np.zeros(len(symbols) + 1, bool)
        joins[1:-1] = ~right[:-1] & right[1:] & (rows[:-1] == rows[1:])
        kept = ~joins[:-1]
        names = symbols * _SALTS[1]
        names[:-1] += np.where(joins[1:-1], mix(symbols[1:] + salt), U(0))
        symbols = np.where(joins[1:], mix(names), symbols)[kept]
        rows = rows[kept]
        number = np.concatenate(([0], np.cumsum(kept)))
        low, high = number[np.minimum(low, len(kept))], number[np.maximum(high, 0)]
    return symbols, rows, low, high


class _Passages:
    """The words of a block and what the censuses said about them."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, window: int):
        self.data, self.offsets = data_of(texts)
        self.words = Words(self.data, self.offsets, NON_SPACE)
        self.names = Prefix(byte_values(self.data)).of(self.words.starts, self.words.ends)
        self.rows, self.ids, self.window = self.words.rows(), ids, window

    def symbols(self) -> tuple[np.ndarray, ...]:
        return recompress(self.names, self.rows, self.window)

    def suspects(self, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows start of which every sure symbol occurs in several documents; their fingerprints."""
        if not len(self.names):
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        symbols, rows, low, high = self.symbols()
        alone = np.concatenate(([0], np.cumsum(levels[holders(symbols, rows)[2]] == 0)))
        at = np.flatnonzero((self.words.room() >= self.window) & ((high <= low) | (alone[np.maximum(high, low)] == alone[low])))
        return at, Prefix(self.names).windows(self.window)[at]


def drop_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """For each document ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by a space."""
    blocks = pack(docs, doc_id, text)

    def ask_symbols(ids: np.ndarray, texts: pa.Array, _: list) -> tuple[np.ndarray, np.ndarray]:
        passages = _Passages(ids, texts, window)
        if not len(passages.names):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        return holders(*passages.symbols()[:2])[:2]

    def ask_windows(ids: np.ndarray, texts: pa.Array, told: list) -> tuple[np.ndarray, np.ndarray]:
        passages = _Passages(ids, texts, window)
        at, prints = passages.suspects(told[0])
        return distinct(prints, ids[passages.rows[at]])[:2]

    shared = census(blocks, ask_symbols, "count")
    first = census(blocks, ask_windows, "earlier", shared)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                (ids, texts), told = texts_of(row, batch), answers(row, batch)
                passages = _Passages(ids, texts, window)
                at, prints = passages.suspects(told[0])
                at = at[earlier(prints, ids[passages.rows[at]], told[1])]
                gone = covered(at, at + window, len(passages.names))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=ids == NO_ID), pa.array(passages.words.counts, pa.int64()),
                     pa.array(np.bincount(passages.rows[gone], minlength=len(ids)), pa.int64()), _join(passages, ~gone)],
                    ["doc_id", "n_words", "n_removed", "kept"])

    return joined(blocks, shared, first).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def _join(passages: _Passages, kept: np.ndarray) -> pa.Array:
    """The kept words of each row, a space between them."""
    starts, ends, rows = passages.words.starts[kept], passages.words.ends[kept], passages.rows[kept]
    inside = covered(starts, ends, len(passages.data))
    follow = ends[:-1][rows[1:] == rows[:-1]]
    data = passages.data.copy()
    data[follow], inside[follow] = 32, True
    offsets = np.concatenate(([0], np.cumsum(inside)))[passages.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data[inside]))

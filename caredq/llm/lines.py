"""Remove lines that many documents repeat.

A line's key is the line without white space at its ends, A-Z lower-cased.  Keys of at
least 20 characters found in at least three documents lose their lines everywhere but in
the document with the largest id.

Two Bloom filters are filled over all documents: fingerprints seen at least once, and
seen at least twice.  Only lines in the second one, the suspects, are shuffled; their keys'
SHA-256 digests are then counted exactly.  The filters grow with the texts up to a fixed size; fuller
filters let more lines through to the exact count, with the same result.

A null text counts as one empty line.  Documents without an id stay as they are and
don't count; rows with the same id count as one document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caredq.llm.stored import attach, stored
from caredq.llm.texts import LOWER, NON_SPACE, Prefix, U, Words, byte_values, data_of, pieces

MIN_CHARS = 20
MIN_DOCS = 3
#: Bits of each filter at most; tasks hold them unpacked, in 128 MB each.
MAX_FILTER_BITS = 1 << 27
SLICE = 1 << 16
#: Over how many tasks the rows of one line are spread.
PARTS = 64


class Lines:
    """The lines of a batch's texts: bounds, the bounds of their keys, rows and fingerprints."""

    def __init__(self, column: pa.Array):
        self.data, offsets = data_of(column)
        low = LOWER[self.data]
        breaks = np.flatnonzero(self.data == 10)
        n = len(offsets) - 1
        self.starts = np.concatenate((offsets[:-1], breaks + 1))
        self.rows = np.concatenate((np.arange(n), np.searchsorted(offsets, breaks, "right") - 1))
        order = np.lexsort((self.starts, self.rows))
        self.starts, self.rows = self.starts[order], self.rows[order]
        last = np.append(self.rows[1:] != self.rows[:-1], True) if n else np.zeros(0, bool)
        self.ends = np.where(last, offsets[self.rows + 1], np.append(self.starts[1:], 0)[: len(last)] - 1)
        self.counts = np.bincount(self.rows, minlength=n)
        words = Words(low, offsets, NON_SPACE)
        first, after = np.searchsorted(words.starts, self.starts), np.searchsorted(words.starts, self.ends)
        full = after > first
        self.key_starts, self.key_ends = self.starts.copy(), self.starts.copy()
        self.key_starts[full], self.key_ends[full] = words.starts[first[full]], words.ends[after[full] - 1]
        chars = np.concatenate(([0], np.cumsum((self.data & 0xC0) != 0x80)))
        self.chars = chars[self.key_ends] - chars[self.key_starts]
        self.prints = Prefix(byte_values(low)).of(self.key_starts, self.key_ends)
        self.low = low


def _places(prints: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each fingerprint."""
    return (prints % U(bits)).astype(np.int64), ((prints >> U(32)) * U(2654435761) % U(bits)).astype(np.int64)


def _add(bitmap: np.ndarray, prints: np.ndarray) -> None:
    for places in _places(prints, len(bitmap)):
        bitmap[places] = True


def repeated_filter(docs: DataFrame, text: str, min_chars: int, max_bits: int = MAX_FILTER_BITS) -> np.ndarray:
    """A Bloom filter, as bits, of the fingerprints of the keys that at least two rows hold."""
    size, parts = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0, docs.rdd.getNumPartitions()
    bits = min(max_bits, max(SLICE * 8, 1 << (size // 16).bit_length()))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits, bool), np.zeros(bits, bool)
        for batch in pieces(batches, text):
            lines = Lines(batch.column(text))
            long = lines.chars >= min_chars
            prints, rows = lines.prints[long], lines.rows[long]
            order = np.lexsort((rows, prints))
            prints, rows = prints[order], rows[order]
            new = np.append(True, prints[1:] != prints[:-1])[: len(prints)]
            again = np.append(False, ~new[1:] & (rows[1:] != rows[:-1]))[: len(prints)]
            one, two = _places(prints[new], bits)
            _add(twice, np.concatenate((prints[new][once[one] & once[two]], prints[again])))
            once[one] = once[two] = True
        yield _slices(once, twice)

    def _slices(once: np.ndarray, twice: np.ndarray, first: int = 0) -> pa.RecordBatch:
        cut = lambda bitmap: pa.array([x.tobytes() for x in np.packbits(bitmap).reshape(-1, min(SLICE, len(bitmap) // 8))], pa.binary())
        held = cut(once)
        return pa.RecordBatch.from_arrays([pa.array(range(first, first + len(held)), pa.int32()), held, cut(twice)],
                                          ["slice", "once", "twice"])

    def merge(table: pa.Table) -> pa.Table:
        once = twice = np.zeros(len(table["once"][0].as_py()), np.uint8)
        for a, b in zip(table["once"], table["twice"]):
            a, b = np.frombuffer(a.as_py(), np.uint8), np.frombuffer(b.as_py(), np.uint8)
            once, twice = once | a, twice | b | (once & a)
        row = {"slice": table["slice"][:1], "once": [once.tobytes()], "twice": [twice.tobytes()]}
        if "part" in table.column_names:
            row["part"] = table["part"][:1]
        return pa.table(row)

    filters = docs.select(text).mapInArrow(fill, "slice int, once binary, twice binary")
    # In two steps, so that no task merges a slice of every part of a large table.
    group = max(2, math.isqrt(parts))
    filters = filters.withColumn("part", (F.spark_partition_id() / group).cast("int"))
    filters = filters.groupBy("slice", "part").applyInArrow(merge, "slice int, once binary, twice binary, part int")
    filters = filters.drop("part").groupBy("slice").applyInArrow(merge, "slice int, once binary, twice binary")
    rows = sorted(filters.select("slice", "twice").collect())
    return np.frombuffer(b"".join(r.twice for r in rows), np.uint8) if rows else np.zeros(bits // 8, np.uint8)


def repeated_lines(docs: DataFrame, doc_id: str, text: str, min_chars: int, min_docs: int) -> DataFrame:
    """``doc_id`` and ``lines``: fingerprints of the keys whose lines that document loses."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id IS NOT NULL")
    shared = docs.sparkSession.sparkContext.broadcast(repeated_filter(docs, "text", min_chars))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(shared.value).view(bool)
        for batch in pieces(batches, "text"):
            lines = Lines(batch.column("text"))
            one, two = _places(lines.prints, len(bits))
            at = np.flatnonzero((lines.chars >= min_chars) & bits[one] & bits[two])
            _, first = np.unique(np.stack((lines.rows[at].astype(np.uint64), lines.prints[at])), axis=1, return_index=True)
            at = at[first]
            keys = [hashlib.sha256(lines.low[a:b]).digest() for a, b in zip(lines.key_starts[at], lines.key_ends[at])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(lines.rows[at])), pa.array(lines.prints[at].view(np.int64)),
                 pa.array(keys, pa.binary())], ["doc_id", "line", "key"])

    kind = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", kind), T.StructField("line", T.LongType()),
                           T.StructField("key", T.BinaryType())])
    # A common line's rows are spread over parts; what is found about the line goes back to each part that has it.
    rows = docs.mapInArrow(suspects, schema).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    rows = stored(rows, "lines")
    parts = rows.select("key", "part", "doc_id").distinct().groupBy("key", "part").agg(
        F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
    keys = parts.groupBy("key").agg(F.sum("n").alias("n"), F.max("keeper").alias("keeper"), F.collect_list("part").alias("parts"))
    keys = keys.where(F.col("n") >= min_docs).select("key", "keeper", F.explode("parts").alias("part"))
    lost = rows.join(keys, ["key", "part"]).where("doc_id <> keeper")
    return lost.groupBy("doc_id").agg(F.collect_set("line").alias("lines"))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS,
                        min_docs: int = MIN_DOCS, lines_into: str = "n_lines", dropped_into: str = "n_dropped") -> DataFrame:
    """``docs`` with the repeated lines cut from their texts, the number of lines before, and of those cut."""
    lost = repeated_lines(docs, doc_id, text, min_chars, min_docs)
    docs = docs.drop(lines_into, dropped_into)
    columns = docs.columns
    own_lost = "_lost" + "_" * max(map(len, columns))
    schema = T.StructType([*docs.schema.fields, T.StructField(lines_into, T.LongType()),
                           T.StructField(dropped_into, T.LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            column = batch.column(text)
            lines = Lines(column)
            held = batch.column(own_lost)
            gone = np.zeros(len(lines.rows), bool)
            first = np.cumsum(lines.counts) - lines.counts
            changed = np.flatnonzero(pc.is_valid(held).to_numpy(zero_copy_only=False)).tolist()
            texts = column.to_pylist() if changed else None
            for row in changed:
                own = slice(first[row], first[row] + lines.counts[row])
                prints = np.array(held[row].as_py(), np.int64).view(np.uint64)
                gone[own] = np.isin(lines.prints[own], prints) & (lines.chars[own] >= min_chars)
                texts[row] = b"\n".join(lines.data[a:b].tobytes() for a, b in
                                        zip(lines.starts[own][~gone[own]], lines.ends[own][~gone[own]])).decode()
            column = pa.array(texts, column.type) if changed else column
            own = [column if name == text else batch.column(name) for name in columns]
            dropped = np.bincount(lines.rows[gone], minlength=batch.num_rows)
            yield pa.RecordBatch.from_arrays([*own, pa.array(lines.counts, pa.int64()), pa.array(dropped, pa.int64())],
                                             [*columns, lines_into, dropped_into])

    found = attach(docs, lost.select(F.col("doc_id").alias(doc_id), F.col("lines").alias(own_lost)), doc_id, own_lost)
    return found.mapInArrow(cut, schema)


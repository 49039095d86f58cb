"""Find and remove passages of benchmark items in documents.

Words are runs of digits, letters and non-ASCII characters, lower-cased.  A window is 13
consecutive words of an item, or a shorter item as a whole.  The windows' fingerprints go
to every executor as a hash set; each document's windows are looked up in it, and each hit
is verified word by word.

A benchmark of any size is handled: it is taken in slices of a bounded size, each of which
adds its hits to the documents.  Null and empty texts have no words and no hits; items
without an id or words are left out; repeated rows count like one.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caredq.llm.stored import stored
from caredq.llm.texts import ALPHANUMERIC, LOWER, Prefix, U, Words, byte_values, covered, data_of, pieces

WINDOW = 13
#: Bytes of benchmark text that are looked up at a time; what is broadcast takes about 20 times that.
SLICE_BYTES = 2 << 20
#: Slices that one task looks up, each in a Python worker of its own; then the hits so far are stored.
PASSES = 4

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])
_ARROW = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))])


def _words(column: pa.Array) -> tuple[np.ndarray, Words, Prefix]:
    data, offsets = data_of(column)
    data = LOWER[data]
    words = Words(data, offsets, ALPHANUMERIC)
    return data, words, Prefix(Prefix(byte_values(data)).of(words.starts, words.ends))


def _phrase(data: np.ndarray, words: Words, at: int, length: int) -> bytes:
    return b" ".join(data[words.starts[i]: words.ends[i]].tobytes() for i in range(at, at + length))


def window_index(items: list[tuple[str, str]], window: int) -> dict[int, tuple]:
    """For each window length: a bitmap of fingerprints, the sorted fingerprints, and each window's items."""
    held: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    prints: dict[int, set[int]] = defaultdict(set)
    for item, text in items:
        data, words, prefix = _words(pa.array([text]))
        if n := min(window, len(words.starts)):
            prints[n].update(prefix.windows(n).tolist())
            for i in range(len(words.starts) - n + 1):
                held[n][_phrase(data, words, i, n)].add(item)
    out = {}
    for n, found in held.items():
        keys = np.sort(np.array(list(prints[n]), dtype=np.uint64))
        bitmap = np.zeros(1 << 20, dtype=bool)
        bitmap[keys >> U(44)] = True
        out[n] = bitmap, keys, {k: tuple(v) for k, v in found.items()}
    return out


def _runs(mask: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False])).astype(np.int8)))
    return [{"start": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def _scan(column: pa.Array, before: pa.Array | None, index: dict[int, tuple]) -> pa.Array:
    data, words, prefix = _words(column)
    starts, ends, items = [], [], defaultdict(set)
    row_of, room = words.rows(), words.room()
    for n, (bitmap, keys, phrases) in index.items():
        prints = prefix.windows(n)
        at = np.flatnonzero(bitmap[prints >> U(44)] & (room[: len(prints)] >= n))
        place = np.minimum(np.searchsorted(keys, prints[at]), len(keys) - 1)
        for i in at[keys[place] == prints[at]].tolist():
            if found := phrases.get(_phrase(data, words, i, n)):
                starts.append(i)
                ends.append(i + n)
                items[int(row_of[i])].update(found)
    hit = covered(np.array(starts, np.int64), np.array(ends, np.int64), len(words.starts))
    out = []
    for row, n in enumerate(words.counts.tolist()):
        earlier = before[row].as_py() if before is not None else None
        if row not in items:
            out.append(earlier or {"n_words": n, "n_hit": 0, "spans": [], "items": []})
            continue
        own = hit[words.first[row]: words.first[row + 1]].copy()
        if earlier:
            for span in earlier["spans"]:
                own[span["start"]: span["end"]] = True
            items[row].update(earlier["items"])
        out.append({"n_words": n, "n_hit": int(own.sum()), "spans": _runs(own), "items": sorted(items[row])})
    return pa.array(out, _ARROW)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = WINDOW, into: str = "benchmark_hits",
                   slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """``docs`` with the column ``into`` (replaced if it exists): ``n_words``; ``n_hit``, the words
    inside any occurrence of a benchmark window; their ``spans`` as word positions; ``items``, the ids
    found, as sorted strings."""
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = size // slice_bytes + 1
    docs = docs.drop(into)
    plain = docs.schema
    for k in range(slices):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(slices)) == k).distinct().collect()
        index = spark.sparkContext.broadcast(window_index([tuple(r) for r in rows], window))

        def scan(batches, index=index, first=not k):
            for batch in pieces(batches, text):
                found = _scan(batch.column(text), None if first else batch.column(into), index.value)
                columns = batch.columns if first else batch.columns[:-1]
                yield pa.RecordBatch.from_arrays([*columns, found], [*plain.names, into])

        docs = docs.mapInArrow(scan, T.StructType([*plain.fields, T.StructField(into, FOUND)]))
        if k % PASSES == PASSES - 1 and k < slices - 1:
            docs = stored(docs, "benchmark-hits")
    return docs


def is_contaminated(found: str = "benchmark_hits", share: int = 20):
    """Whether at least one word in ``share`` lies in a benchmark passage."""
    return (F.col(f"{found}.n_hit") > 0) & (share * F.col(f"{found}.n_hit") >= F.col(f"{found}.n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without those of which a twentieth or more is benchmark text."""
    into = options.get("into", "benchmark_hits")
    return find_benchmark(docs, benchmark, **options).where(~is_contaminated(into)).drop(into)


def cut_spans(docs: DataFrame, text: str = "text", found: str = "benchmark_hits") -> DataFrame:
    """``docs`` with the benchmark passages cut out of their texts, from first to last word."""
    schema = docs.schema

    def cut(batches):
        for batch in pieces(batches, text):
            column = batch.column(text)
            data, offsets = data_of(column)
            words = Words(LOWER[data], offsets, ALPHANUMERIC)
            texts = column.to_pylist()
            for row, hits in enumerate(batch.column(found).to_pylist()):
                if hits and hits["spans"]:
                    first, at, kept = words.first[row], offsets[row], []
                    for span in hits["spans"]:
                        kept.append(data[at: words.starts[first + span["start"]]].tobytes())
                        at = words.ends[first + span["end"] - 1]
                    texts[row] = b"".join([*kept, data[at: offsets[row + 1]].tobytes()]).decode()
            where = batch.schema.get_field_index(text)
            yield batch.set_column(where, batch.schema.field(where), pa.array(texts, column.type))

    return docs.mapInArrow(cut, schema)

"""Ask all documents about fingerprints without shuffling texts.

Texts are packed into blocks of about two megabytes, stored once in buckets by block.  For
a census, every block sends its distinct fingerprints, sorted and cut into slots by their
leading bits, as one binary a slot; a slot's answers go back in the same order.  A
fingerprint that occurs everywhere thus costs one entry a block, no task sees more than
its slots, and joining the answers to the blocks moves no text.

The number of slots follows the size of the texts, so a slot's size doesn't.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caredq.llm.stored import stored
from caredq.llm.texts import U
from caredq.session import work_dir

BLOCK_BYTES = 2 << 20
#: The id that stands for a missing one: larger than any other.
NO_ID = 2**63 - 1


@dataclass
class Blocks:
    """``frame``: ``block``, the ``ids`` and ``texts`` of its documents; ``bits``: of the slots' number."""

    frame: DataFrame
    bits: int


def pack(docs: DataFrame, doc_id: str, text: str) -> Blocks:
    """The documents in blocks. Ids are taken as long integers; a missing one counts as the largest."""
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    buckets = min(max(partitions, size // (16 * BLOCK_BYTES)), most)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        rows: list[pa.RecordBatch] = []
        held = 0

        def block():
            table = pa.Table.from_batches(rows).combine_chunks()
            lists = [pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table[c].combine_chunks()) for c in ("id", "text")]
            return pa.RecordBatch.from_arrays([pa.array([number], pa.int64()), *lists], ["block", "ids", "texts"])

        for batch in batches:
            sizes = np.diff(np.frombuffer(batch.column("text").buffers()[1], np.int32)[: batch.num_rows + 1])
            ends, at = np.cumsum(sizes.astype(np.int64)), 0
            while at < batch.num_rows:
                before = ends[at - 1] if at else 0
                to = max(at + (not rows), int(np.searchsorted(ends, before + BLOCK_BYTES - held, "right")))
                if to > at:
                    rows.append(batch.slice(at, to - at))
                    held += ends[to - 1] - before
                if to < batch.num_rows:
                    yield block()
                    number, rows, held = number + 1, [], 0
                at = to
        if rows:
            yield block()

    name = f"text_blocks_{uuid.uuid4().hex}"
    (docs.mapInArrow(gather, "block long, ids array<long>, texts array<string>").write.bucketBy(buckets, "block")
     .option("path", work_dir(spark, "blocks")).option("compression", "zstd").format("parquet").saveAsTable(name))
    return Blocks(spark.table(name), max(4 * partitions, size // BLOCK_BYTES).bit_length())


def texts_of(row: int, batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
    """The ids and texts of a block."""
    return batch.column("ids")[row].values.to_numpy(), batch.column("texts")[row].values


def _short(keys: np.ndarray, bits: int) -> np.ndarray:
    """Three bytes of each fingerprint, after the slot's bits."""
    return ((keys << U(bits)) >> U(40)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3]


def _long(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 3, 4), np.uint8)
    out[:, :3] = np.frombuffer(data, np.uint8).reshape(-1, 3)
    return out.view("<u4").ravel().astype(np.uint64)


Answers = list[np.ndarray | None]
Ask = Callable[[np.ndarray, pa.Array, list], tuple[np.ndarray, np.ndarray | None]]


def census(blocks: Blocks, ask: Ask, answer: str, *before: DataFrame) -> DataFrame:
    """Each block's answers: ``block``, and binaries by slot in ``levels`` or ``bits``.

    ``ask(ids, texts, earlier answers)`` gives a block's distinct sorted fingerprints and a value for
    each.  ``answer``:

    - ``count``: the values are numbers of documents; back comes the power of two below their sum over all
      blocks.  A few in a thousand fingerprints share another one's count, so counts can be too high, never
      too low.
    - ``earlier``: the values are the smallest document ids; back comes 1 where another block has a smaller one.
    """
    bits, exact = blocks.bits, answer == "earlier"

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, values = ask(*texts_of(row, batch), answers(row, batch))
                slots = (keys >> U(64 - bits)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(slots, prepend=-1))
                ends = np.append(cuts[1:], len(keys))
                sent = keys if exact else _short(keys, bits)
                values = values if exact else np.minimum(values, 255).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slots[cuts], pa.int32()), pa.array(np.full(len(cuts), batch.column("block")[row].as_py()), pa.int64()),
                     pa.array([sent[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary()),
                     pa.array([values[a:b].tobytes() for a, b in zip(cuts, ends)], pa.binary())], ["slot", "block", "keys", "n"])

    def reply(table: pa.Table) -> pa.Table:
        sent = table["keys"].to_pylist()
        size = 8 if exact else 3
        keys = np.frombuffer(b"".join(sent), np.uint64) if exact else _long(b"".join(sent))
        values = np.frombuffer(b"".join(table["n"].to_pylist()), np.int64 if exact else np.uint8).astype(np.int64)
        order = np.argsort(keys, kind="stable")
        new = np.flatnonzero(changes(keys[order]))
        merged = (np.minimum if exact else np.add).reduceat(values[order], new)
        merged = np.repeat(merged, np.diff(np.append(new, len(keys))))
        back = np.empty(len(keys), np.uint8)
        back[order] = merged < values[order] if exact else np.log2(merged)
        ends = np.cumsum([len(x) // size for x in sent])
        return pa.table({"block": table["block"], "slot": table["slot"],
                         "a": pa.array([_squeeze(x, exact).tobytes() for x in np.split(back, ends[:-1])], pa.binary())})

    cells = joined(blocks, *before).mapInArrow(send, "slot int, block long, keys binary, n binary")
    replies = cells.groupBy("slot").applyInArrow(reply, "block long, slot int, a binary")
    replies = replies.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("slot", "a"))).alias("a"))
    return stored(replies.select("block", F.col("a.a").alias("bits" if exact else "levels")), "census")


def _squeeze(answers: np.ndarray, exact: bool) -> np.ndarray:
    """Yes or no takes a bit; the number of answers comes first, as the last byte may be part full."""
    return np.concatenate((np.array([len(answers)], "<u4").view(np.uint8), np.packbits(answers))) if exact else answers


def answers(row: int, batch: pa.RecordBatch) -> Answers:
    """What earlier censuses answered a block, each in the order of the fingerprints it had sent."""
    out: Answers = []
    for name in batch.schema.names[3:]:
        held = batch.column(name)[row].as_py() or []
        if name.startswith("bits"):
            held = [np.unpackbits(np.frombuffer(x, np.uint8)[4:])[: int.from_bytes(x[:4], "little")] for x in held]
            out.append(np.concatenate(held) if held else np.zeros(0, np.uint8))
        else:
            out.append(np.frombuffer(b"".join(held), np.uint8))
    return out


def joined(blocks: Blocks, *replies: DataFrame) -> DataFrame:
    """The blocks with the answers of each census."""
    out = blocks.frame
    for i, reply in enumerate(replies):
        name = reply.columns[1]
        out = out.join(reply.withColumnRenamed(name, f"{name}_{i}").hint("shuffle_hash"), "block", "left")
    return out


def changes(keys: np.ndarray) -> np.ndarray:
    """Whether each of the keys differs from the one before; the first does."""
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return new


def distinct(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ``keys`` in order, the least id of each, and the place of every key among them."""
    order = np.argsort(keys, kind="stable")
    new = changes(keys[order])
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    at = np.flatnonzero(new)
    return keys[order][at], np.minimum.reduceat(ids[order], at) if len(at) else ids[:0], place


def holders(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ``keys`` in order, how many rows hold each, and the place of every key among them.

    ``rows`` must not fall.
    """
    order = np.argsort(keys, kind="stable")
    held, own = keys[order], rows[order]
    new = changes(held)
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    at = np.flatnonzero(new)
    return held[at], np.add.reduceat((new | changes(own)).astype(np.int64), at) if len(at) else rows[:0], place


def earlier(keys: np.ndarray, ids: np.ndarray, answer: np.ndarray) -> np.ndarray:
    """Whether each key also occurs in a document with a smaller id, here or in another block."""
    _, least, place = distinct(keys, ids)
    return (answer[place] > 0) | (ids > least[place])

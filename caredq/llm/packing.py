"""Pack documents into as few token sequences of a fixed length as possible.

Documents are tokenised and end with token 0; only those longer than a sequence are cut.
The pieces are spread over groups of a few thousand, and each group is packed by best-fit
decreasing: the longest piece first, into the fullest sequence with room for it.

Dual feasible functions give a lower bound of the sequences a group needs.  Where the
packing meets it, the group is certified and keeps all sequences but its emptiest.  A group
with a gap also gives up its emptiest sequences, a few for each missing one.  What was given
up is dealt to new groups and packed again, until a single group is left or the rounds end.

A null text counts as empty and holds token 0 alone.  Every row is packed, repeated ones too.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caredq.llm.stored import stored
from caredq.llm.texts import LOWER, NON_SPACE, Prefix, Words, byte_values, data_of, pieces

LENGTH = 2048
GROUP = 8192
ROUNDS = 5
#: Words whose tokens a worker remembers.
REMEMBERED = 600_000
_known: dict[int, bytes] = {}
_encoders: dict[int, object] = {}

#: ASCII letters, and other ASCII characters that never share a token with a letter beside them: not the
#: apostrophe of 's, nor the bars of special tokens.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True
_MARK = np.zeros(256, dtype=bool)
_MARK[0x21:0x7F] = ~_LETTER[0x21:0x7F]
_MARK[[ord("'"), ord("|")]] = False


def _parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the stretches that can be encoded on their own, and how many lie before each row."""
    words = Words(data, offsets, NON_SPACE)
    letter, mark = _LETTER[data], _MARK[data]
    # The letters of Latin-1, two bytes each.
    latin = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    after, before = letter.copy(), letter.copy()
    after[1:] |= latin
    before[:-1] |= latin
    cuts = np.flatnonzero((after[:-1] & mark[1:]) | (mark[:-1] & before[1:])) + 1
    first = np.zeros(len(data) + 1, bool)
    first[words.starts] = True
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    cuts = cuts[~first[cuts] & ~border[cuts]]
    starts, ends = np.sort(np.concatenate((words.starts, cuts))), np.sort(np.concatenate((words.ends, cuts)))
    return starts, ends, np.searchsorted(starts, offsets)


def _tokenizer(file: str):
    """A function from an Arrow text column to each row's token ids, as bytes of unsigned 32-bit numbers.

    White space, and the border between a letter and most marks, always separate tokens, so each distinct
    stretch between them is encoded once.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    kind = zlib.crc32(file.encode())
    if kind not in _encoders:
        _encoders.clear()
        _known.clear()
        _encoders[kind] = Tokenizer.from_str(file)
    encoder, known = _encoders[kind], _known

    def encode(column: pa.Array) -> list[bytes]:
        data, offsets = data_of(column)
        if b"<|" not in data.tobytes():  # Special tokens heed capitals; all others are lower-cased.
            data = LOWER[data]
        starts, ends, first = _parts(data, offsets)
        distinct, at, place = np.unique(Prefix(byte_values(data)).of(starts, ends), return_index=True, return_inverse=True)
        names = distinct.tolist()
        new = [i for i, name in enumerate(names) if name not in known]
        texts = [data[a:b].tobytes().decode() for a, b in zip(starts[at[new]].tolist(), ends[at[new]].tolist())]
        fresh = {names[i]: np.array(found.ids, "<u4").tobytes()
                 for i, found in zip(new, encoder.encode_batch_fast(texts, add_special_tokens=False))}
        held = np.array([known[name] if name in known else fresh[name] for name in names], dtype=object)[place].tolist() if names else []
        # Common words come early; rare ones beyond the limit are encoded whenever they occur.
        if len(known) < REMEMBERED:
            known.update(fresh)
        return [b"".join(held[a:b]) for a, b in zip(first[:-1], first[1:])]

    return encode


def token_pieces(docs: DataFrame, doc_id: str, text: str, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and a ``spread`` number for every piece."""
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(shared.value)
        random = np.random.default_rng(TaskContext.get().partitionId())
        for batch in pieces(batches, "text"):
            rows = []
            for row, ids in enumerate(encode(batch.column("text"))):
                ids += bytes(4)
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at: at + 4 * length]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            row, piece, start, size, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(size),
                 pa.array(crc), pa.array(random.integers(0, 2**31, len(row)))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "spread"])

    return docs.mapInArrow(cut, T.StructType([
        T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("piece", T.IntegerType()),
        *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32", "spread"))]))


def fewest(sizes: np.ndarray, length: int) -> int:
    """A lower bound of the sequences that pieces of these sizes need, by dual feasible functions."""
    count = np.bincount(sizes, minlength=length + 1).astype(np.int64)
    size = np.arange(length + 1)
    number, weight = np.cumsum(count), np.cumsum(count * size)
    # Small pieces count nothing, and those that only fit beside small ones count as full.
    cut = np.arange(0, length // 2 + 1)
    below = np.where(cut > 0, weight[cut - 1], 0)
    best = ((number[-1] - number[length - cut]) * length + weight[length - cut] - below).max()
    bound = -(-int(best) // length)
    for k in range(1, 16):
        whole = (k + 1) * size % length == 0
        # In units of 1 / (k * length), so that the sum is exact.
        value = np.where(whole, size * k, (k + 1) * size // length * length)
        bound = max(bound, -(-int((value * count).sum()) // (k * length)))
    return bound


def best_fit(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of every piece, and how full each sequence is."""
    room: list[list[int]] = [[] for _ in range(length + 1)]
    open_rooms, used = 0, []
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fits = open_rooms >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            at = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
        else:
            left, at = length, len(used)
            used.append(0)
        sequence[i], offset[i] = at, used[at]
        used[at] += size
        room[left - size].append(at)
        open_rooms |= 1 << (left - size)
    return sequence, offset, np.array(used, np.int64)


def _fit(columns: list[str], length: int, turn: int, last: bool):
    """Packs a group; ``done`` tells the sequences that stay from those given up."""
    def fit(table: pa.Table) -> pa.Table:
        sizes = table["length"].to_numpy()
        sequence, offset, used = best_fit(sizes, length)
        done = np.ones(len(used), bool)
        if not last:
            gap = len(used) - fewest(sizes, length)
            done[np.argsort(used, kind="stable")[: 1 + 8 * gap]] = False
        number = (turn << 56) + (table["group"][0].as_py() << 16) + sequence
        table = table.select(columns).append_column("sequence_id", pa.array(number))
        return table.append_column("offset", pa.array(offset)).append_column("done", pa.array(done[sequence]))

    return fit


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                   length: int = LENGTH, group: int = GROUP, rounds: int = ROUNDS) -> DataFrame:
    """Each piece with its ``sequence_id`` and its ``offset`` there.  ``tokenizer``: a tokenizer's JSON file."""
    left = stored(token_pieces(docs, doc_id, text, tokenizer, length), "pieces")
    columns, out = left.columns, None
    schema = T.StructType([*left.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType()), T.StructField("done", T.BooleanType())])
    for turn in range(rounds):
        groups = -(-left.count() // group)
        last = groups <= 1 or turn == rounds - 1

        dealt = left.withColumn("group", F.pmod(F.xxhash64("spread", F.lit(turn)), F.lit(max(groups, 1))))
        packed = stored(dealt.groupBy("group").applyInArrow(_fit(columns, length, turn, last), schema), "packed")
        done = packed.where("done")
        out = done if out is None else out.unionByName(done)
        if last:
            break
        left = packed.where("NOT done").select(columns)
    return out.drop("done", "spread")

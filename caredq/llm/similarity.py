"""Link documents whose word shingles are alike, by a size-aware heavy-light join.

A document's set holds its distinct shingles of five lower-cased words.  Two documents link
when their sets' Jaccard similarity is at least 0.8; classes follow the links.

1. A census over all documents tells how many hold each shingle.  A document with fewer than
   four fifths of its shingles elsewhere can't link with any; its sets stop here.
2. Equal sets are merged.  Each set's shingles are ordered rarest first; linked sets share at
   least one shingle among the first fifth (and one more), and two among the first fifth and two.
3. Small sets are looked up by every pair of those shingles, large ones by every single one
   (inverted lists).  The size between them is where the estimated costs are least.
4. A list is the first that two sets share only if they differ in all rarer shingles.  Where
   those are more than a ninth of a set, it can't link through this list with another such set,
   so a list of nothing but these, as pages of one template make, compares none.
5. In each other list, sets are compared with the one that has the fewest shingles of its own, in
   a group of near copies the one that the others were made from; then those still in different
   classes with each other, each pair in the first list that it shares.  Every link is verified
   on the whole sets.

Null and empty texts have no shingles and no links; texts of fewer than five words are one
shingle.  A missing id counts as larger than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caredq.llm.census import NO_ID, answers, census, changes, holders, joined, pack, texts_of
from caredq.llm.components import components
from caredq.llm.stored import stored
from caredq.llm.texts import LOWER, NON_SPACE, Prefix, U, Words, byte_values, data_of, mix

SHINGLE = 5
PERCENT = 80
#: What an entry in a list costs, in sets that a scan passes: entries are shuffled, most scans end at the first set.
ENTRY = 256


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's distinct shingles: fingerprints and rows, in order of both."""
    data, offsets = data_of(texts)
    data = LOWER[data]
    words = Words(data, offsets, NON_SPACE)
    prefix = Prefix(Prefix(byte_values(data)).of(words.starts, words.ends))
    at = np.flatnonzero(words.room() >= size)
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    keys = np.concatenate((prefix.windows(size)[at], prefix.of(words.first[short], words.first[short + 1])))
    rows = np.concatenate((words.rows()[at], short))
    order = np.lexsort((keys, rows))
    keys, rows = keys[order], rows[order]
    new = changes(keys) | changes(rows)
    return keys[new], rows[new]


def shingle_sets(docs: DataFrame, doc_id: str, text: str, size: int, percent: int) -> DataFrame:
    """One row per document: ``id``, ``n``, the set's fingerprint ``a`` and ``b``, and, if it may link, its
    ``shingles`` rarest first, how many of them are its ``own`` and the estimated ``lengths`` of the lists
    that it is in, and a ``sketch`` of 256 bits: the parities of its shingles' places."""
    blocks = pack(docs, doc_id, text)

    def ask(ids: np.ndarray, texts: pa.Array, _: list) -> tuple[np.ndarray, np.ndarray]:
        return holders(*_shingles(texts, size))[:2]

    shared = census(blocks, ask, "count")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, texts = texts_of(row, batch)
                keys, rows = _shingles(texts, size)
                level = answers(row, batch)[0][holders(keys, rows)[2]] if len(keys) else np.zeros(0, np.uint8)
                n = np.bincount(rows, minlength=len(ids))
                first = np.concatenate(([0], np.cumsum(n)))
                total = lambda x: np.concatenate((np.zeros(1, x.dtype), np.cumsum(x)))
                sums = [np.diff(total(mix(keys ^ U(salt)))[first]).view(np.int64) for salt in (0, 0x9E3779B97F4A7C15)]
                own = np.diff(total((level == 0).astype(np.int64))[first])
                order = np.lexsort((keys, level, rows))
                keys, level = keys[order], level[order]
                held, sketches, lengths = [], [], np.zeros(len(ids))
                for i in range(len(ids)):
                    if n[i] > 3 and 100 * (n[i] - own[i]) >= percent * n[i]:
                        mine = keys[first[i]: first[i + 1]]
                        held.append(mine.view(np.int64))
                        sketches.append(np.packbits(np.bincount((mine >> U(20) & U(255)).astype(np.int64), minlength=256) & 1).view(np.int64))
                        lengths[i] = np.exp2(level[first[i] + own[i]: first[i] + _prefix(n[i], percent)].astype(float)).sum()
                    else:
                        held.append(None)
                        sketches.append(None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(n), *map(pa.array, sums), pa.array(held, pa.list_(pa.int64())), pa.array(own),
                     pa.array(lengths), pa.array(sketches, pa.list_(pa.int64()))],
                    ["id", "n", "a", "b", "shingles", "own", "lengths", "sketch"])

    return stored(joined(blocks, shared).mapInArrow(
        describe, "id long, n long, a long, b long, shingles array<long>, own long, lengths double, sketch array<long>"), "sets")


def _prefix(n: int, percent: int) -> int:
    """How many of ``n`` shingles hold at least one of those shared with any linked set."""
    return int(n - -(-n * percent // 100) + 1)


def _prefix_size(percent: int) -> Column:
    return (F.col("n") - F.ceil(F.col("n") * percent / 100) + 1).cast("int")


def _shared_prefix(percent: int) -> Column:
    """The shingles that light lists are made from: those of the first fifth and two that other sets have too."""
    size = F.greatest(_prefix_size(percent) + 1 - F.col("own"), F.lit(0)).cast("int")
    return F.slice("shingles", F.col("own").cast("int") + 1, size)


def _open(shared: Column, percent: int) -> Column:
    """Whether a set that shares at most so many shingles may link with one of which the same holds.

    Two sets link if they share ``percent`` of their sizes' sum less what they share; with less than
    this of each, they share too little of the smaller one."""
    return (100 + percent) * shared >= 2 * percent * F.col("n")


def _lists(sets: DataFrame, percent: int) -> DataFrame:
    """``key``, ``id``, ``own``, ``light``, ``open``: the lists that linked sets meet in, keyed by two shingles (light)
    or one.  Of two sets that link, at least one is ``open`` in the first list that they share."""
    # Linked sets' sizes lie in the same or neighbouring classes.
    band = F.floor(F.log(F.col("n").cast("double")) / np.log(100 / percent)).cast("int")
    sets = sets.withColumn("band", band).withColumn("m", F.greatest(_prefix_size(percent) - F.col("own"), F.lit(0)).cast("int"))
    costs = sets.groupBy("band").agg(F.sum("lengths").alias("scan"), F.sum("m").alias("singles"), F.sum(F.col("m") * (F.col("m") + 1) / 2).alias("subsets")).collect()
    total = lambda x: sum(ENTRY * r.subsets if r.band <= x else ENTRY * r.singles + r.scan for r in costs)
    border = min([-1, *(r.band for r in costs)], key=total)
    two = _shared_prefix(percent)
    # Sets that meet by their first two common shingles share one before the second, and at most all from there on.
    left = F.col("n") - F.col("own")
    pairs = F.flatten(F.transform(two, lambda x, i: F.transform(F.slice(two, i + 2, F.size(two)), lambda y, j: F.struct(
        F.xxhash64(x, y).alias("key"), _open(left - i - j, percent).alias("open")))))
    light = sets.where(F.col("band") <= border + 1).select("id", "own", F.lit(True).alias("light"), F.inline(pairs))
    one = F.transform(F.slice("shingles", F.col("own").cast("int") + 1, F.col("m")), lambda x, i: F.struct(
        x.alias("key"), _open(left - i, percent).alias("open")))
    heavy = sets.where((F.col("band") > border) & (F.col("m") > 0)).select("id", "own", F.lit(False).alias("light"), F.inline(one))
    return light.unionByName(heavy)


def _near(a: str, b: str, percent: int) -> Column:
    """Whether two sets' sizes and sketches allow a link: a sketch's bits differ at most as often as the sets."""
    differ = sum((F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i])) for i in range(4)), F.lit(0))
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (differ * (100 + percent) <= (n + m) * (100 - percent))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``x``, ``y``) that link."""
    light, full = sets.select("id", "n", "sketch"), sets.select("id", "shingles")
    pairs = pairs.join(light.alias("l"), F.col("x") == F.col("l.id")).join(light.alias("r"), F.col("y") == F.col("r.id"))
    pairs = pairs.where(_near("l", "r", percent)).select("x", "y")
    pairs = pairs.join(full.toDF("y", "ys"), "y").join(full.toDF("x", "xs"), "x")
    both = F.size(F.array_intersect("xs", "ys"))
    return pairs.where(100 * both >= percent * (F.size("xs") + F.size("ys") - both)).select("x", "y")


def link_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = SHINGLE,
                 percent: int = PERCENT) -> DataFrame:
    """For each document ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links."""
    rows = shingle_sets(docs, doc_id, text, size, percent)
    merged = rows.where("shingles IS NOT NULL").groupBy("a", "b").agg(
        F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n", "shingles", "own", "lengths", "sketch")))
    sets = stored(merged, "distinct-sets")
    lists = stored(_lists(sets, percent), "lists")

    centres = lists.groupBy("key").agg(F.min(F.struct(~F.col("open"), "own", "id"))["id"].alias("x"), F.max("open").alias("any_open"),
                                       F.count("*").alias("held")).where("held > 1 AND any_open")
    pairs = lists.join(centres, "key").where("id <> x").select(F.least("x", "id").alias("x"), F.greatest("x", "id").alias("y")).distinct()
    links = stored(_verified(pairs, sets, percent), "links")

    classes = components(links)
    lists = lists.join(classes, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = lists.groupBy("key").agg(F.min("component").alias("p"), F.max("component").alias("q"), F.max("open").alias("any_open")
                                     ).where("p <> q AND any_open")
    rest = lists.drop("own").join(mixed.select("key"), "key").join(
        sets.select("id", "n", "sketch", _shared_prefix(percent).alias("prefix")), "id")
    rest = stored(rest, "mixed-lists")
    both = F.array_intersect("l.prefix", "r.prefix")
    first = F.col("l.key") == F.when(F.col("l.light"), F.xxhash64(both[0], F.get(both, F.lit(1)))).otherwise(both[0])
    once = ~F.col("r.open") | (F.col("l.id") < F.col("r.id"))
    across = rest.where("open").alias("l").join(rest.alias("r"), (F.col("l.key") == F.col("r.key")) & once
                                  & (F.col("l.component") != F.col("r.component")) & _near("l", "r", percent) & first)
    met = across.select(F.least("l.id", "r.id").alias("x"), F.greatest("l.id", "r.id").alias("y")).distinct()
    more = _verified(met, sets, percent)
    classes = components(links.unionByName(more))

    named = sets.select("a", "b", "id").join(classes, "id", "left").select("a", "b", F.coalesce("component", "id").alias("component"))
    # Sets too small to link with a different one still link with their equals.
    small = rows.where("shingles IS NULL AND n BETWEEN 1 AND 3").groupBy("a", "b").agg(F.min("id").alias("component"))
    found = rows.select("id", "n", "a", "b").join(named.unionByName(small), ["a", "b"], "left")
    return found.select(F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), F.col("n").alias("n_shingles"),
                        F.coalesce("component", "id").alias("component_id"))

"""Compare the sources of each language by how often they use each term.

For every source of a language, its distance to each other source of that language and the
terms that it uses more than the language as a whole.  Shares are smoothed, scaled to whole
numbers and added up exactly.

Terms are runs of letters.  The common ones of a language are numbered by falling document
frequency and cut into blocks.  In a block, the counts of each source form a segment tree
whose nodes are shared: equal counts at equal depth are one node, whichever source or place
they come from, and as rare terms lie together, most of their subtrees are alike.  Two
sources are compared by walking both trees at once; a pair of nodes that is met again has
the price it had before, so it is priced once and counted as often as it occurs.

Null texts, languages and sources count as empty text.  A source without terms still has a
row for each other source of its language; where no term is common, all distances are 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caredq.llm.stored import stored
from caredq.llm.texts import LOWER, Words, data_of, pieces
from caredq.operators.sequence import number_rows

#: A term must occur in so many documents of its language.
MIN_DOCS = 30
#: Smoothing: every common term counts as if it had occurred so many times more.
EXTRA = 5
SCALE = 1_000_000_000
TOP_TERMS = 50
#: Terms in a tree, and sources of a language that are compared in one task (with as many others).
LEAVES, SOURCES = 1024, 256

LETTERS = np.zeros(256, dtype=bool)
LETTERS[0x61:0x7B] = LETTERS[0x80:] = True


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", 1 << 23):
        data, offsets = data_of(batch.column("text"))
        data = LOWER[data]
        words = Words(data, offsets, LETTERS)
        ends = np.concatenate(([0], np.cumsum(words.ends - words.starts)))
        terms = pa.LargeStringArray.from_buffers(
            len(words.starts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[LETTERS[data]])).dictionary_encode()
        langs, sources = batch.column("lang").dictionary_encode(), batch.column("source").dictionary_encode()
        k, s = max(1, len(terms.dictionary)), max(1, len(sources.dictionary))
        group = langs.indices.to_numpy().astype(np.int64) * s + sources.indices.to_numpy()
        # First the terms of each document, then those of each group.
        held, n = np.unique(words.rows() * k + terms.indices.to_numpy(), return_counts=True)
        found, place = np.unique(group[held // k] * k + held % k, return_inverse=True)
        group, term = found // k, found % k
        yield pa.RecordBatch.from_arrays([
            langs.dictionary.take(pa.array(group // s)), sources.dictionary.take(pa.array(group % s)),
            terms.dictionary.take(pa.array(term)).cast(pa.string()),
            pa.array(np.bincount(place, n, len(found)).astype(np.int64)), pa.array(np.bincount(place, minlength=len(found)))],
            ["lang", "source", "term", "n", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: how often each source of a language uses a term, and in how many documents."""
    found = docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def scaled_share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of ``n`` among ``total``, as a whole number from 1; exact at any size."""
    top = (n + EXTRA).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", top, (total + EXTRA * terms).cast("decimal(20,0)"))


class _Trees:
    """Segment trees over rows of leaf numbers; equal subtrees of one depth are one node."""

    def __init__(self, leaves: np.ndarray):
        self.levels = []
        while leaves.shape[1] > 1:
            width = int(leaves.max()) + 1
            pairs, nodes = np.unique(leaves[:, ::2] * width + leaves[:, 1::2], return_inverse=True)
            self.levels.append((pairs // width, pairs % width))
            leaves = nodes.reshape(len(leaves), -1)
        self.roots = leaves[:, 0]

    def leaf_pairs(self, one: int, others: np.ndarray) -> tuple[np.ndarray, ...]:
        """The distinct pairs of leaves that tree ``one`` has at the same place as each of the ``others``: the number
        of the other, both leaves, and at how many places."""
        other, a, b = np.arange(len(others)), np.full(len(others), self.roots[one]), self.roots[others]
        times = np.ones(len(others), np.int64)
        for left, right in reversed(self.levels):
            a, b = np.concatenate((left[a], right[a])), np.concatenate((left[b], right[b]))
            width, depth = int(b.max()) + 1, int(a.max()) + 1
            keys, place = np.unique((np.tile(other, 2) * depth + a) * width + b, return_inverse=True)
            times = np.bincount(place, np.tile(times, 2), len(keys)).astype(np.int64)
            other, a, b = keys // width // depth, keys // width % depth, keys % width
        return other, a, b, times


def _distances(table: pa.Table) -> pa.Table:
    """Distances between the sources of one task over one block of terms.

    Every source has a row without a place, for the terms it lacks; the others hold its counts."""
    place, n, share = (table[c].to_numpy() for c in ("place", "n", "share"))
    names = table["source"].combine_chunks().dictionary_encode()
    source, size = names.indices.to_numpy(), len(names.dictionary)
    width, one, two = (table[c][0].as_py() for c in ("width", "i", "j"))
    bucket = np.zeros(size, np.int64)
    bucket[source] = table["own"].to_numpy()

    # Leaf 0 fills the tree up behind the last term and costs nothing; leaf 1 is a term that a source lacks.
    counts, leaf = np.unique(np.where(place < 0, 0, n), return_inverse=True)
    leaf = leaf + 1
    leaves = np.zeros((size, 1 << max(0, width - 1).bit_length()), np.int64)
    leaves[:, :width] = 1
    known = place >= 0
    leaves[source[known], place[known]] = leaf[known]
    keys, first = np.unique(source * (len(counts) + 1) + leaf, return_index=True)
    shares = share[first]

    def price(who: np.ndarray, what: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(keys, who * (len(counts) + 1) + what), len(keys) - 1)
        return np.where(what > 0, shares[at], 0)

    trees, found = _Trees(leaves), []
    for a in np.flatnonzero(bucket == one).tolist():
        others = np.flatnonzero(bucket == two)
        others = others[others > a] if one == two else others
        if len(others):
            other, x, y, times = trees.leaf_pairs(a, others)
            gap = np.abs(price(np.full(len(other), a), x) - price(others[other], y)) * times
            sums = np.zeros(len(others), np.int64)
            np.add.at(sums, other, gap)
            found.append((np.full(len(others), a), others, sums))
    a, b, value = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    lang = pa.array([table["lang"][0].as_py()] * len(a), pa.string())
    name = lambda x: names.dictionary.take(pa.array(x)).cast(pa.string())
    return pa.table({"lang": lang, "one": name(a), "two": name(b), "value": value})


def compare_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                    min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS, leaves: int = LEAVES,
                    sources: int = SOURCES) -> DataFrame:
    """``(lang, source, part, item, value, rank)``, ranked by falling value within each part of a source.

    In part ``pair`` the items are the other sources of the language, and values the summed
    differences of the shares of all common terms.  In part ``term`` they are the ``top_terms``
    terms whose share lies furthest above that in the whole language.
    """
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((text, "text"), (lang, "lang"), (source, "source"))]
    docs = docs.select(*filled)
    counted = stored(term_counts(docs), "term-counts")
    common = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= min_docs)
    common = number_rows(common, [F.col("lang"), F.col("docs").desc(), F.col("term")], "id")
    common = stored(common.withColumn("block", F.floor(F.col("id") / leaves)), "common-terms")
    used = stored(counted.drop("docs").join(common, ["lang", "term"]), "term-uses")

    langs = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = (docs.select("lang", "source").distinct()
              .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]))
    groups = stored(groups, "sources")
    shared = used.join(groups, ["lang", "source"]).withColumn("share", scaled_share(F.col("n"), F.col("total"), F.col("terms")))

    above = F.col("share") - scaled_share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shared.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value"))
    terms = terms.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)

    # A source belongs to a bucket of its language, and each pair of buckets is compared in tasks of its own.
    buckets = groups.groupBy("lang").agg(F.ceil(F.count("*") / sources).cast("int").alias("buckets"))
    blocks = common.groupBy("lang", "block").agg(F.min("id").alias("first"), F.count("*").cast("int").alias("width"))
    blocks = stored(buckets.join(blocks, "lang", "left").na.fill(0, ["block", "first", "width"]), "term-blocks")
    lacking = F.when(F.col("terms") > 0, scaled_share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    cells = shared.join(blocks, ["lang", "block"]).select(
        "lang", "source", "block", "width", "buckets", (F.col("id") - F.col("first")).cast("int").alias("place"), "n", "share")
    cells = cells.unionByName(groups.join(blocks, "lang").select(
        "lang", "source", "block", "width", "buckets", F.lit(-1).alias("place"), F.lit(0).cast("long").alias("n"), lacking.alias("share")))
    cells = cells.withColumn("own", F.pmod(F.xxhash64("source"), F.col("buckets")).cast("int"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("buckets") - 1)))
    cells = cells.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("buckets", "other")
    found = cells.groupBy("lang", "block", "i", "j").applyInArrow(_distances, "lang string, one string, two string, value long")
    # Which of two sources comes first may differ between tasks.
    sums = found.groupBy("lang", F.least("one", "two").alias("one"), F.greatest("one", "two").alias("two")).agg(F.sum("value").alias("value"))
    way = lambda a, b: F.struct(F.col(a).alias("source"), F.lit("pair").alias("part"), F.col(b).alias("item"), "value")
    pairs = sums.select("lang", F.inline(F.array(way("one", "two"), way("two", "one")))).withColumn("rank", F.row_number().over(order))
    return pairs.unionByName(terms)

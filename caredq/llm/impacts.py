"""Exact search for the vectors with the largest inner products.

Components are turned into whole numbers, the impacts.  The vectors of a block are indexed by
component: each has a posting list in order of impact.  A query works through the postings
of all components together, those with the largest gain first, where the gain is what a
vector's component adds to the smallest score it could have.  At any moment, no posting still
to come gains more than the last ones did, so every vector's score has an upper bound.  The
search stops only once the bounds prove all but a few vectors too low to be among the best,
and the scores of those few are then worked out in full.  How soon that is depends on the
data; the result doesn't.

Of equal vectors only those with the smallest ids can be among the best, so no more of them
enter a block than a result may hold, however many copies there are.

Vectors or ids that are null, and vectors that hold null or non-finite numbers, take no part.
Vectors of different lengths are not compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caredq.llm.stored import stored

#: Vectors of an index, and queries that are put to it in one task.
BLOCK, QUERIES = 8192, 1024
#: After these shares of all postings the bounds are looked at.
LOOKS = (0.45, 0.6, 0.75, 0.9)
#: Vectors are scored in full once so small a share of them is left.
FEW = 0.15

FOUND = "query_id long, vec_id long, score long"


def impacts(vector: Column | str, scale: int = 256) -> Column:
    """The components as whole numbers: ``floor(scale * x)``; null for a vector that takes no part."""
    held = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    sound = F.forall(held, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(sound, F.transform(held, lambda x: F.floor(x * scale)))


class ImpactIndex:
    """Posting lists over the rows of ``vectors``, which belong to ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0, kind="stable").T.copy()
        self.impacts = np.take_along_axis(self.vectors.T, self.order, axis=1)
        self.sample = self.vectors[:: max(1, len(ids) // 64)]

    def _scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        return self.vectors[rows] @ query

    def possible(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that hold the ``k`` best ones for certain, and few others."""
        n, used = len(self.ids), np.flatnonzero(query)
        everything = np.arange(n)
        if n <= k or not len(used):
            return everything
        weight, up = np.abs(query), query > 0
        least = np.where(up, self.impacts[:, 0], self.impacts[:, -1])
        base = int(query @ least)
        # A vector's gains so far, and in the lowest bits the number of postings they come from.
        bits = len(used).bit_length()
        if weight.astype(float) @ (self.impacts[:, -1] - self.impacts[:, 0]) * 2**bits > 2**62:
            return everything
        seen, mask = np.zeros(n, np.int64), (1 << bits) - 1
        taken = [0] * len(query)
        gains = np.abs(self.sample - least)[:, used] * weight[used]
        for limit in np.quantile(gains, 1 - np.array(LOOKS)).astype(np.int64).tolist():
            for d in used.tolist():
                # The postings that gain at least the limit, without those taken before.
                need, held = -(-limit // int(weight[d])), self.impacts[d]
                if up[d]:
                    part = slice(int(np.searchsorted(held, least[d] + need, "left")), n - taken[d])
                else:
                    part = slice(taken[d], int(np.searchsorted(held, least[d] - need, "right")))
                if part.start < part.stop:
                    gain = (held[part] - least[d]) * (int(query[d]) << bits)
                    seen[self.order[d, part]] += gain + 1
                    taken[d] += part.stop - part.start
            bound = base + (seen >> bits) + (len(used) - (seen & mask)) * max(0, limit - 1)
            leaders = np.argpartition(-bound, k - 1)[:k]
            left = np.flatnonzero(bound >= self._scores(leaders, query).min())
            if len(left) <= FEW * n:
                return left
        return everything

    def best(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors, ties by smaller id."""
        rows = self.possible(query, k)
        scores = self._scores(rows, query)
        # Rows are in the order of their ids.
        top = np.argsort(-scores, kind="stable")[:k]
        return self.ids[rows[top]], scores[top]


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(rows, -1)


def _search(k: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(vectors):
            index = ImpactIndex(vectors["id"].to_numpy(), _matrix(vectors["vector"], len(vectors)))
            asked, asking = np.unique(_matrix(queries["vector"], len(queries)), axis=0, return_inverse=True)
            # One more than wanted, as a query may find itself.
            answers = [index.best(query, k + 1) for query in asked]
            for own, which in zip(queries["id"].to_pylist(), asking.reshape(-1).tolist()):
                ids, scores = answers[which]
                other = ids != own
                found.append(np.stack((np.full(other.sum(), own), ids[other], scores[other]))[:, :k])
        query, vec, score = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        return pa.table({"query_id": query, "vec_id": vec, "score": score})

    return search


def nearest(rows: DataFrame, queries: Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = 5,
            scale: int = 256, block: int = BLOCK) -> DataFrame:
    """For each row that the condition ``queries`` picks, the ``k`` other rows with the largest inner products.

    Returns ``(query_id, rank, vec_id, score)``, ties by smaller id.  An id names one vector, and repeated rows count once.
    """
    held = rows.select(F.col(vec_id).cast("long").alias("id"), impacts(vector, scale).alias("vector"),
                       F.coalesce(queries, F.lit(False)).alias("asks")).dropna().distinct()
    held = stored(held.withColumn("size", F.size("vector")), "impacts")
    copies = Window.partitionBy("vector").orderBy("id")
    indexed = held.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy", "asks")
    indexed, asking = stored(indexed, "indexed"), held.where("asks").drop("asks")
    blocks, parts = indexed.count() // block + 1, asking.count() // QUERIES + 1

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))))

    key = ["size", "block", "part"]
    found = dealt(asking, "part", parts, "block", blocks).groupBy(key).cogroup(
        dealt(indexed, "block", blocks, "part", parts).groupBy(key)).applyInArrow(_search(k), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Link near-duplicate vectors by Euclidean locality-sensitive hashing.

Vectors are scaled to length one.  In several tables, random projections cut into equal
steps (p-stable hashing) put close vectors into the same bucket; within a bucket, cosines
are computed in double precision.  A pair counts in the first table it meets in.  The number
of projections follows the number of vectors, and the number of tables follows from the
recall wanted at the threshold itself; closer pairs are found more surely.

Equal vectors are compared once.  A large bucket is cut into blocks, and every pair of
blocks is a task of its own, so no bucket has to fit into one.

Vectors that are null, zero or hold null or non-finite numbers link with nothing; neither do
vectors of different lengths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caredq.llm.components import components
from caredq.llm.stored import stored

COSINE = 0.9
RECALL = 0.99
STEP = 1.5
BLOCK = 1024


def _meeting(distance: float, step: float) -> float:
    """How likely one projection puts two vectors at this distance into the same step."""
    r = step / distance
    return math.erf(r / math.sqrt(2)) - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def shape(n: int, cosine: float, recall: float) -> tuple[int, int]:
    """Projections a table, and tables: strangers should meet a few hundred others a table at most."""
    near, far = _meeting(math.sqrt(2 - 2 * cosine), STEP), _meeting(math.sqrt(2), STEP)
    width = max(4, math.ceil(math.log(max(n, 1) / 200) / -math.log(far)) if n > 200 else 4)
    return width, math.ceil(math.log(1 - recall) / math.log(1 - near**width))


def _compare(cosine: float):
    def links(table: pa.Table) -> pa.Table:
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        vectors = np.stack(table["vector"].to_pylist()).astype(float)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        codes = np.stack(table["codes"].to_pylist())
        number, own = table["number"][0].as_py(), table["own"].to_numpy()
        one, two = table["i"][0].as_py(), table["j"][0].as_py()
        left = np.flatnonzero(own == one)
        right = left if one == two else np.flatnonzero(own == two)
        found = []
        for at in range(0, len(left), BLOCK):
            a, b = np.nonzero(vectors[left[at: at + BLOCK]] @ vectors[right].T >= cosine)
            a, b = left[a + at], right[b]
            keep = ids[a] < ids[b] if one == two else ids[a] != ids[b]
            a, b = a[keep], b[keep]
            for cut in range(0, len(a), 1 << 17):
                x, y = a[cut: cut + (1 << 17)], b[cut: cut + (1 << 17)]
                new = (codes[x] == codes[y]).argmax(axis=1) == number
                found.append(np.stack((x[new], y[new])))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        n = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        least = ids.copy()
        while True:
            before = least.copy()
            np.minimum.at(least, a, before[b])
            np.minimum.at(least, b, least[a])
            if (before == least).all():
                break
        linked = n > 0
        return pa.table({"id": ids[linked], "n": n[linked].astype(np.int64), "least": least[linked]})

    return links


def link_near(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", cosine: float = COSINE,
              recall: float = RECALL) -> DataFrame:
    """For each vector ``vec_id``, ``n_links``, ``component_id`` (the smallest id reachable by links) and ``kept``,
    whether it is that one."""
    rows = rows.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"))
    sound = F.col("vector").isNotNull() & F.col("vec_id").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    vectors = stored(rows.where(sound).groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("copies")), "vectors")
    width, tables = shape(vectors.count(), cosine, recall)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, tuple] = {}
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                held = np.stack(part.column("vector").to_pylist()).astype(float)
                held /= np.linalg.norm(held, axis=1, keepdims=True)
                if size not in planes:
                    random = np.random.default_rng(size)
                    planes[size] = random.normal(size=(size, tables * width)), random.uniform(0, STEP, tables * width), random.integers(
                        1, 2**62, (tables, width)) * 2 + 1
                slopes, shifts, salts = planes[size]
                steps = np.floor((held @ slopes + shifts) / STEP).astype(np.int64).reshape(-1, tables, width)
                codes = ((steps * salts).sum(axis=2) >> 32).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(codes), pa.list_(pa.int32()))],
                                                 ["vector", "id", "copies", "codes"])

    coded = stored(vectors.mapInArrow(hashed, "vector array<double>, id long, copies long, codes array<int>"), "codes")
    members = coded.select("*", F.size("vector").alias("size"), F.posexplode("codes").alias("number", "code"))
    key = ["size", "number", "code"]
    buckets = members.groupBy(key).agg(F.count("*").alias("k")).where("k > 1")
    blocks = F.ceil(F.col("k") / BLOCK).cast("int")
    members = members.join(buckets, key).withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    members = members.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")).drop("other", "k", "size")
    found = stored(members.groupBy(F.size("vector").alias("size"), "number", "code", "i", "j").applyInArrow(
        _compare(cosine), "id long, n long, least long"), "near")
    classes = components(found.select("id", "least"))
    counted = vectors.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left").join(classes, "id", "left")
    counted = counted.select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                             F.coalesce("component", "id").alias("component_id"))
    out = rows.join(counted, "vector", "left").select(
        "vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))

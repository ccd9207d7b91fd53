"""Exact search for the largest inner products, pruned by vector length and direction.

Vectors are grouped into buckets of similar length.  A query's lower bound,
the k-th best product among the longest vectors, turns into a cosine that a
vector of a bucket must reach.  Above 1 the bucket is skipped; close to 1 the
query's largest coordinates rule out most vectors; below that only their
lengths are compared.  What is left is decided by its exact product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.llm.vectors import best, finite, matrix, merge_best

#: Length classes grow by this factor.
LENGTH_STEP = 1.1
BUCKET_VECTORS = 8192
QUERY_BLOCK = 4096
#: The longest vectors, which give every query its lower bound.
SEED_VECTORS = 1024
#: Cosine from which coordinates prune better than lengths do.
COORDINATE_COSINE = 0.9
FOCUS_COORDINATES = 4
#: Up to here products are exact in floating point; beyond, they are recomputed in 64-bit integers.
_EXACT = float(1 << 53)
_ROUNDING = 1e-12


def lower_bound(query: np.ndarray, own: int, ids: np.ndarray, seeds: np.ndarray, k: int) -> float:
    """The k-th best product of a query with the seeds other than itself; minus infinity if too few."""
    scores = (seeds @ query)[ids != own]
    if len(scores) < k:
        return -np.inf
    return float(np.partition(scores, len(scores) - k)[len(scores) - k]) - rounding(query, seeds)


def rounding(query: np.ndarray, vectors: np.ndarray) -> float:
    """How far a floating-point product of ``query`` with one of ``vectors`` may be off; 0 if all are exact."""
    largest = np.sqrt((query ** 2).sum() * (vectors ** 2).sum(axis=1).max())
    if largest >= 2.0 ** 63:
        raise OverflowError("inner products exceed 64-bit integers")
    return _ROUNDING * largest if largest >= _EXACT else 0.0


def by_coordinates(query: np.ndarray, units: np.ndarray, cosine: float) -> np.ndarray:
    """Which unit vectors can reach ``cosine`` with the unit ``query``, by its largest coordinates."""
    cosine -= 1e-12  # for products rounded down to the bound
    able = np.ones(len(units), bool)
    for f in np.argsort(-np.abs(query))[:FOCUS_COORDINATES]:
        middle = query[f] * cosine
        reach = np.sqrt(max(0.0, (1 - cosine ** 2) * (1 - query[f] ** 2)))
        # Near an axis, the vectors within reach surround the axis itself.
        low = -1.0 if query[f] <= -cosine else middle - reach
        high = 1.0 if query[f] >= cosine else middle + reach
        able &= (units[:, f] >= low - 1e-9) & (units[:, f] <= high + 1e-9)
    return able


def search_bucket(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                  bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query ids, vector ids, products) of each query's best vectors in one bucket."""
    length = np.sqrt((vectors ** 2).sum(axis=1))
    order = np.argsort(-length, kind="stable")
    ids, vectors, length = ids[order], vectors[order], length[order]
    units = vectors / np.maximum(length, 1e-300)[:, None]
    sizes = np.sqrt((queries ** 2).sum(axis=1))
    cosine = np.where(bounds > 0, bounds / np.maximum(sizes * length[0], 1e-300), -1.0)
    found = []
    for first in range(0, len(queries), 256):
        part = slice(first, first + 256)
        plain = np.flatnonzero(cosine[part] < COORDINATE_COSINE) + first
        products = queries[plain] @ vectors.T
        for q, scores in zip(plain, products):
            # Vectors are sorted by length: from some position on none can reach the bound.
            long = len(ids) if bounds[q] <= 0 else np.searchsorted(-length, -bounds[q] / sizes[q] * (1 - 1e-12), "right")
            found.append((q, np.arange(long), scores[:long]))
        for q in np.flatnonzero((cosine[part] >= COORDINATE_COSINE) & (cosine[part] <= 1 + 1e-9)) + first:
            kept = np.flatnonzero(by_coordinates(queries[q] / sizes[q], units, min(1.0, cosine[q])))
            found.append((q, kept, vectors[kept] @ queries[q]))
    out = []
    for q, at, scores in found:
        off = rounding(queries[q], vectors[:1])
        able = (scores >= bounds[q] - off) & (ids[at] != query_ids[q])
        at, scores = at[able], scores[able].astype(np.int64)
        if off:
            scores = vectors[at].astype(np.int64) @ queries[q].astype(np.int64)
        top = best(ids[at], scores, k)
        out.append((np.full(len(top), query_ids[q]), ids[at[top]], scores[top]))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` largest products, ties to the smaller vec_id.

    ``vectors`` holds vec_id and vector (arrays of whole numbers), ``queries``
    holds query_id and vector.  A vector is no candidate for the query of its
    own id.  Vectors that are null, empty or hold a null or non-finite
    component take no part; only vectors of a query's dimension are compared.
    Products must fit in 64-bit integers; larger ones are refused by an error.
    """
    spark = vectors.sparkSession
    rows = finite(vectors, "vector").select(F.col("vec_id").cast("long").alias("vec_id"), F.size("vector").alias("dims"),
                                            F.col("vector").cast("array<double>").alias("vector"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    rows = rows.withColumn("length_class", F.when(length > 0, F.floor(F.log(length) / float(np.log(LENGTH_STEP)))).otherwise(-1))
    top = rows.orderBy(length.desc(), "vec_id").limit(SEED_VECTORS).select("vec_id", "dims", "vector").toArrow()
    seeds = {}
    for dims in set(top.column("dims").to_pylist()):
        same = top.filter(pa.compute.equal(top.column("dims"), dims))
        seeds[dims] = (same.column("vec_id").to_numpy(), matrix(same.column("vector")))
    shared = spark.sparkContext.broadcast(seeds)

    @F.arrow_udf("double")
    def bound(own: pa.Array, vector: pa.Array) -> pa.Array:
        out = []
        for q, v in zip(own.to_pylist(), vector.to_pylist()):
            ids, found = shared.value.get(len(v), (np.zeros(0, np.int64), np.zeros((0, len(v)))))
            out.append(lower_bound(np.array(v), q, ids, found, k))
        return pa.array(out, pa.float64())

    asked = finite(queries, "vector").select(F.col("query_id").cast("long").alias("query_id"),
                                             F.col("vector").cast("array<double>").alias("vector"))
    asked = asked.withColumn("bound", bound("query_id", "vector")).withColumn("dims", F.size("vector"))
    classes = (rows.groupBy("dims", "length_class").agg(F.count("*").alias("n"))
               .withColumn("parts", F.ceil(F.col("n") / BUCKET_VECTORS)).drop("n"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - F.lit(1).cast("long")))
    cell = F.concat_ws("/", "dims", "length_class", "part", "block")
    buckets = (rows.join(classes, ["dims", "length_class"])
               .withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).withColumn("block", every(F.lit(blocks)))
               .select(cell.alias("bucket_cell"), "vec_id", "vector"))
    sent = (asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).join(classes, "dims")
            .withColumn("part", every(F.col("parts")))
            .select(cell.alias("query_cell"), "query_id", "vector", "bound"))

    def search(bucket: pa.Table, block: pa.Table) -> pa.Table:
        if not len(bucket) or not len(block):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.int64())})
        query, vec, score = search_bucket(
            bucket.column("vec_id").to_numpy(), matrix(bucket.column("vector")), block.column("query_id").to_numpy(),
            matrix(block.column("vector")), block.column("bound").to_numpy(), k)
        return pa.table({"query_id": query.astype(np.int64), "vec_id": vec.astype(np.int64), "score": score.astype(np.int64)})

    return merge_best(buckets.groupBy("bucket_cell").cogroup(sent.groupBy("query_cell")).applyInArrow(
        search, "query_id long, vec_id long, score long"), k)

"""Approximate nearest neighbours in navigable small-world graphs, one per shard.

Vectors are dealt into shards of bounded size.  Each shard becomes a hierarchy
of graphs: all its vectors at the bottom, ever fewer above.  A search walks
down from the top, keeping a beam of the nearest vectors seen.  A graph is a
flat array with a row of neighbours for each vector, so whole batches of
vectors are searched and inserted together.  Shard results are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.llm.vectors import finite, matrix, merge_best
from seawake.sources.store import materialize

SHARD_VECTORS = 8192
NEIGHBOURS = 24
BUILD_BEAM = 48
SEARCH_BEAM = 160
QUERY_BLOCK = 4096
_BATCH = 512


def walk(units: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, width: int,
         at_once: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Beam search in one graph: (positions, cosines) of the ``width`` nearest found, -1 where fewer."""
    n, rows = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((n, len(units)), bool)
    at = np.full((n, width), -1)
    near = np.full((n, width), -np.inf, np.float32)
    fresh = np.zeros((n, width), bool)
    new = start
    while True:
        new = np.sort(new, axis=1)
        able = (new >= 0) & ~seen[rows[:len(new)], new]
        able[:, 1:] &= new[:, 1:] != new[:, :-1]
        seen[np.broadcast_to(rows, new.shape)[able], new[able]] = True
        close = np.einsum("nkd,nd->nk", units[new], queries, dtype=np.float32)
        all_at = np.concatenate([at, new], axis=1)
        all_near = np.concatenate([near, np.where(able, close, -np.inf)], axis=1)
        all_fresh = np.concatenate([fresh, able], axis=1)
        top = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        at, near, fresh = all_at[rows, top], all_near[rows, top], all_fresh[rows, top]
        if not fresh.any():
            break
        waiting = np.where(fresh, near, -np.inf)
        chosen = np.argpartition(-waiting, min(at_once, width) - 1, axis=1)[:, :at_once]
        opened = fresh[rows, chosen]
        fresh[rows, chosen] = False
        new = np.where(opened[:, :, None], links[at[rows, chosen]], -1).reshape(n, -1)
    order = np.argsort(-near, axis=1, kind="stable")
    near = near[rows, order]
    return np.where(near > -np.inf, at[rows, order], -1), near


def choose(units: np.ndarray, at: np.ndarray, near: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` neighbours of each row's candidates: first those in new directions, then the nearest.

    A candidate nearer to an earlier choice than to the vector itself adds no
    new direction.  ``at`` is sorted by ``near``; -1 stands for none.
    """
    between = np.einsum("ncd,ned->nce", units[at], units[at])
    picked = np.zeros(at.shape, bool)
    for c in range(at.shape[1]):
        hidden = (picked & (between[:, c] > near[:, c, None])).any(axis=1)
        picked[:, c] = (at[:, c] >= 0) & ~hidden & (picked.sum(axis=1) < degree)
    rank = np.where(at < 0, 2, np.where(picked, 0, 1))
    order = np.argsort(rank, axis=1, kind="stable")[:, :degree]
    out = np.take_along_axis(at, order, axis=1)
    return np.pad(out, ((0, 0), (0, degree - out.shape[1])), constant_values=-1)


def build_graph(units: np.ndarray, members: np.ndarray, degree: int = NEIGHBOURS) -> np.ndarray:
    """Neighbour rows over all of ``units`` for a graph of its ``members``, inserted in batches."""
    links = np.full((len(units), 2 * degree), -1)
    done = 0
    while done < len(members):
        batch = members[done:done + min(_BATCH, max(32, done))]
        mates = units[batch] @ units[batch].T
        np.fill_diagonal(mates, -np.inf)
        beside = np.argsort(-mates, axis=1)[:, :degree]
        at, near = batch[beside], np.take_along_axis(mates, beside, axis=1)
        at = np.where(near > -np.inf, at, -1)
        if done:
            start = np.broadcast_to(members[:min(done, 4)], (len(batch), min(done, 4)))
            found, close = walk(units, links, units[batch], start, BUILD_BEAM)
            at, near = np.concatenate([at, found], axis=1), np.concatenate([near, close], axis=1)
        order = np.argsort(-near, axis=1, kind="stable")[:, :BUILD_BEAM + 16]
        at, near = np.take_along_axis(at, order, axis=1), np.take_along_axis(near, order, axis=1)
        links[batch, :degree] = choose(units, at, near, degree)
        _link_back(units, links, batch, degree)
        done += len(batch)
    return links


def _link_back(units: np.ndarray, links: np.ndarray, batch: np.ndarray, degree: int) -> None:
    """Gives the new vectors' neighbours links back, choosing anew where a row is full."""
    source = np.repeat(batch, degree)
    target = links[batch, :degree].ravel()
    source, target = source[target >= 0], target[target >= 0]
    near = np.einsum("nd,nd->n", units[source], units[target])
    order = np.lexsort((-near, target))
    source, target = source[order], target[order]
    hosts, first, count = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, count)
    added = np.full((len(hosts), int(count.max(initial=1))), -1)
    added[np.repeat(np.arange(len(hosts)), count), place] = source
    at = np.sort(np.concatenate([links[hosts], added[:, :2 * degree]], axis=1), axis=1)
    at[:, 1:][at[:, 1:] == at[:, :-1]] = -1
    near = np.where(at >= 0, np.einsum("nkd,nd->nk", units[at], units[hosts]), -np.inf)
    order = np.argsort(-near, axis=1, kind="stable")
    at, near = np.take_along_axis(at, order, axis=1), np.take_along_axis(near, order, axis=1)
    full = (at >= 0).sum(axis=1) > 2 * degree
    links[hosts[~full]] = at[~full, :2 * degree]
    for part in np.array_split(np.flatnonzero(full), max(1, full.sum() // _BATCH)):
        links[hosts[part]] = choose(units, at[part], near[part], 2 * degree)


def build_layers(units: np.ndarray, degree: int = NEIGHBOURS) -> list[np.ndarray]:
    """Graphs from the top to the bottom; each layer holds a ``degree``-th of the one below."""
    members = np.random.default_rng(len(units)).permutation(len(units))
    sizes = [len(units)]
    while sizes[-1] > 4 * degree:
        sizes.append(sizes[-1] // degree)
    return [build_graph(units, members[:n], degree) for n in reversed(sizes)]


def search_layers(units: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, width: int) -> np.ndarray:
    """Positions of the nearest vectors found, in beams of ``width``; -1 where fewer."""
    out = []
    for first in range(0, len(queries), _BATCH):
        asked = queries[first:first + _BATCH]
        start = np.broadcast_to(np.flatnonzero((layers[0] >= 0).any(axis=1))[:8] if len(units) > 1 else [0],
                                (len(asked), min(8, max(1, int((layers[0] >= 0).any(axis=1).sum())))))
        for depth, links in enumerate(layers):
            last = depth == len(layers) - 1
            start, _ = walk(units, links, asked, start, min(width if last else 8, len(units)))
        out.append(start)
    return np.concatenate(out)


def nearest(vectors: DataFrame, queries: DataFrame, k: int, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """(query_id, rank, vec_id, score): up to ``k`` nearest vectors by cosine, ties to the smaller vec_id.

    ``vectors`` holds vec_id and vector, ``queries`` query_id and vector.  A
    vector is no candidate for the query of its own id.  Scores are exact, the
    choice is approximate.  Vectors that are null, empty, zero or hold a null
    or non-finite component take no part; only equal dimensions are compared.
    Equal vectors share one place in a graph and are told apart afterwards.
    """
    spark = vectors.sparkSession
    nonzero = F.exists("vector", lambda x: x != 0)
    rows = finite(vectors, "vector").filter(nonzero).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
    shards = max(1, -(-rows.count() // shard_vectors))
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn("dims", F.size("vector"))

    def index(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        distinct, place = np.unique(matrix(shard.column("vector")), axis=0, return_inverse=True)
        units = (distinct / np.sqrt((distinct ** 2).sum(axis=1))[:, None]).astype(np.float32)
        layers = np.stack(build_layers(units)).astype(np.int32)
        return pa.table({"dims": pa.array([key[0].as_py()], pa.int32()), "shard": pa.array([key[1].as_py()], pa.int64()),
                         "ids": [shard.column("vec_id").to_numpy().tobytes()],
                         "places": [place.ravel().astype(np.int32).tobytes()],
                         "vectors": [distinct.tobytes()], "layers": [layers.tobytes()],
                         "depth": pa.array([len(layers)], pa.int32())})

    indexes = materialize(spark, dealt.groupBy("dims", "shard").applyInArrow(
        index, "dims int, shard long, ids binary, places binary, vectors binary, layers binary, depth int"), "graph-index")
    asked = finite(queries, "vector").filter(nonzero).select(
        F.col("query_id").cast("long").alias("query_id"), F.col("vector").cast("array<double>").alias("vector"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    sent = (asked.withColumn("dims", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
            .withColumn("shard", numbers(shards)))

    def search(found: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(found) and len(block):
            shard = found.to_pylist()[0]
            vectors = np.frombuffer(shard["vectors"]).reshape(-1, shard["dims"])
            sizes = np.sqrt((vectors ** 2).sum(axis=1))
            layers = np.frombuffer(shard["layers"], np.int32).reshape(shard["depth"], len(vectors), -1)
            ids, places = np.frombuffer(shard["ids"], np.int64), np.frombuffer(shard["places"], np.int32)
            order = np.argsort(places, kind="stable")
            starts = np.searchsorted(places[order], np.arange(len(vectors) + 1))
            query_ids, asked = block.column("query_id").to_numpy(), matrix(block.column("vector"))
            size = np.sqrt((asked ** 2).sum(axis=1))
            near = search_layers((vectors / sizes[:, None]).astype(np.float32), list(layers),
                                 (asked / size[:, None]).astype(np.float32), SEARCH_BEAM)
            for q, own in enumerate(query_ids):
                at = near[q][near[q] >= 0][:2 * k + 2]
                score = vectors[at] @ asked[q] / (sizes[at] * size[q])
                # Of equal vectors the smallest ids come first, one more in case the query is among them.
                same = [(own, v, s) for p, s in zip(at, score) for v in ids[order[starts[p]:starts[p + 1]][:k + 1]] if v != own]
                out += sorted(same, key=lambda x: (-x[2], x[1]))[:k]
        query, vec, score = zip(*out) if out else ((), (), ())
        return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    left = indexes.withColumn("block", numbers(blocks)).groupBy("dims", "shard", "block")
    return merge_best(left.cogroup(sent.groupBy("dims", "shard", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double"), k)

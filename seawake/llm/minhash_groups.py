"""Groups of near-duplicate texts by circulant MinHash, confirmed on their full shingle sets.

1. One permutation scatters the hashed shingles over a ring of 2^32 places; a
   second one, shifted along the ring by one place for each coordinate, ranks
   them.  The least ranks are the signature: two permutations give all of its
   coordinates.
2. The signature is cut into bands.  Texts that agree in a whole band are
   hung under the smallest of them, and what hangs together is a family.
   Similar texts miss each other in all bands about once in a million pairs.
3. Every text goes to its family once.  Large families are cut into blocks, and
   pairs of blocks into cells of bounded size, in which sets are intersected.
   Texts already connected are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seawake.llm.components import smallest_reachable
from seawake.llm.key_filter import only_likely
from seawake.llm.ngram_join import group_sets
from seawake.llm.words import WordHashes, pieces, shingle_hashes, split_words, texts
from seawake.sources.store import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 85
BANDS = 36
ROWS = 7
#: A cell holds about twice as many shingles or texts at most.
BLOCK_SHINGLES = 1_000_000
BLOCK_TEXTS = 4_000
#: Shingles of short texts that are signed together, few enough for a processor's cache.
_TOGETHER = 60_000


def scatter(hashes: np.ndarray) -> np.ndarray:
    """The first permutation: 64-bit hashes to places on the ring."""
    return ((hashes * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)).astype(np.uint32)


def signatures(places: np.ndarray, begins: np.ndarray, coordinates: int) -> np.ndarray:
    """The signature of each set; ``places`` holds the sets end to end, ``begins`` their first positions.

    Coordinate k is the least value of the second permutation, shifted by k, over the set.
    """
    out = np.empty((coordinates, len(begins)), np.uint32)
    rank, high = np.empty_like(places), np.empty_like(places)
    for k in range(coordinates):
        np.add(places, np.uint32(k), out=rank)
        for multiplier, shift in ((0x7FEB352D, 16), (0x846CA68B, 15)):
            np.right_shift(rank, np.uint32(shift), out=high)
            np.bitwise_xor(rank, high, out=rank)
            np.multiply(rank, np.uint32(multiplier), out=rank)
        np.right_shift(rank, np.uint32(16), out=high)
        np.bitwise_xor(rank, high, out=rank)
        out[k] = np.minimum.reduceat(rank, begins)
    return out.T


def signed(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """(doc_id, n_shingles, digest, bands): set size, a digest of the set and a hash of each band."""
    out = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                     ("bands", pa.list_(pa.int64()))])

    def banded(held: list[tuple[int, np.ndarray]]) -> Iterator[tuple]:
        lengths = np.array([len(own) for _, own in held])
        found = signatures(scatter(np.concatenate([own for _, own in held])), np.cumsum(lengths) - lengths, bands * rows)
        keys = np.full((len(held), bands), np.arange(bands), np.uint64)
        for column in range(rows):
            keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + found[:, column::rows]
        for (doc_id, own), key in zip(held, keys.view(np.int64).tolist()):
            yield doc_id, len(own), xxhash.xxh3_128_digest(own.tobytes()), key

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()

        def made() -> Iterator[tuple]:
            held, total = [], 0
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch)):
                    own = np.unique(shingle_hashes(hashes.of(split_words(text)), size))
                    if not len(own):
                        yield doc_id, 0, None, None
                        continue
                    held.append((doc_id, own))
                    total += len(own)
                    if total >= _TOGETHER:
                        yield from banded(held)
                        held, total = [], 0
            if held:
                yield from banded(held)
        yield from pieces(made(), out)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, bands array<long>")


def families(representatives: DataFrame) -> DataFrame:
    """(doc_id, family): texts that hang together over equal bands; texts without company are left out."""
    banded = representatives.select("doc_id", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("met")).filter("met > 1")
    links = banded.join(leaders, "band").filter("doc_id <> leader").select(
        F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()
    return smallest_reachable(links).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))


def cells(members: DataFrame) -> DataFrame:
    """(doc_id, family, row, col, block) for ``members`` (doc_id, family, n_shingles): where texts are compared."""
    blocks = F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).alias("blocks")
    return (members.join(members.groupBy("family").agg(blocks), "family")
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("doc_id", "family", "block", F.least("block", "other").alias("row"),
                    F.greatest("block", "other").alias("col")))


def confirmed(docs: DataFrame, placed: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b): links that connect the same texts as all similar pairs inside the cells do."""
    def link(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("doc_id")
        hashes, ids = WordHashes(), cell.column("doc_id").to_numpy()
        sets = [np.unique(shingle_hashes(hashes.of(split_words(text)), size))
                for batch in cell.to_batches() for text in texts(batch)]
        group = group_sets(sets, np.ones(len(ids), bool), cell.column("block").to_numpy(), percent)
        moved = group != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[group[moved]]})

    told = only_likely(docs.select(F.col("doc_id").cast("long"), "text"), placed, "doc_id")
    return told.join(placed, "doc_id").groupBy("family", "row", "col").applyInArrow(link, "a long, b long")


def duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT, bands: int = BANDS,
                     rows: int = ROWS) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at
    least ``percent`` / 100 Jaccard similarity between sets of ``size``-word
    shingles; the document that has this id is the one kept.  Only ``doc_id``
    (unique, not null) and ``text`` are read.  Texts with fewer than ``size``
    words are one shingle; null, empty and blank texts have none, link with
    nothing and are kept.
    """
    table = materialize(docs.sparkSession, signed(docs, size, bands, rows), "minhash-signatures")
    equal = table.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    firsts = table.join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    members = families(firsts).join(table.select("doc_id", "n_shingles"), "doc_id")
    placed = materialize(docs.sparkSession, cells(members), "minhash-cells")
    groups = smallest_reachable(confirmed(docs, placed, size, percent))
    named = (equal.join(groups, equal["first"] == groups["node"], "left")
             .select("digest", F.coalesce("component", "first").alias("component_id")))
    return (table.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept")))

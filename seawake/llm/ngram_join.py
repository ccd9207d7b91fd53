"""Exact similarity join of texts on word shingles, and its groups.

Two texts link when the Jaccard similarity of their shingle sets reaches the
threshold.  The join finds every group of linked texts without listing the
pairs inside a group:

1. Texts with equal sets become one representative.
2. Each representative lists its rarest shingles, so many that two linked
   texts share one of them.  Which shingles count as common is a matter of
   speed alone: any fixed order gives the same links.
3. Texts sharing a listed shingle meet in a tile, named by the smallest of
   them and by a band of set sizes, as linked sets differ little in size.
   A large tile is cut into blocks, and pairs of blocks into cells of bounded
   size.
4. Hashed bitmaps of the sets bound each overlap in a cell from above.  Only
   texts that may have a link there send their sets, and what passes a wider
   bitmap is decided by intersecting the sorted sets.  Texts already connected
   are not compared again, and a cell returns one link per text, not per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seawake.llm.components import smallest_reachable
from seawake.llm.key_filter import is_set, key_slot, set_bits
from seawake.llm.words import column_hashes, parts, pieces, shingle_hashes
from seawake.sources.store import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: Shingles kept as common ones; they only decide the order in which a text lists its shingles.
COMMON_SHINGLES = 200_000
#: A cell holds about twice as many shingles or texts at most.
BLOCK_SHINGLES = 1_000_000
BLOCK_TEXTS = 4_000
_FLUSH = 4_000_000


def _sets(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """Each row's batch, position and sorted distinct shingle hashes."""
    for batch in parts(batches):
        words, lengths = column_hashes(batch.column("text"))
        for i, own in enumerate(np.split(words, np.cumsum(lengths)[:-1])):
            yield batch, i, np.unique(shingle_hashes(own, size))


def recurring(hashes: np.ndarray, times: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values that occur at least ``times`` times, with their counts; sorts ``hashes`` in place."""
    hashes.sort()
    last = max(0, len(hashes) - times + 1)
    found = np.unique(hashes[:last][hashes[:last] == hashes[len(hashes) - last:]])
    return found, np.searchsorted(hashes, found, "right") - np.searchsorted(hashes, found)


def recurring_in_turn(sets: Iterable[np.ndarray], room: int = _FLUSH) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """What recurs among every ``room`` hashes of ``sets``, with its counts; the hashes are held only once."""
    held, total = np.empty(room, np.uint64), 0
    for own in sets:
        while len(own):
            part = own[:room - total]
            held[total:total + len(part)] = part
            total += len(part)
            own = own[len(part):]
            if total == room:
                yield recurring(held)
                total = 0
    yield recurring(held[:total])


def common_shingles(docs: DataFrame, size: int, keep: int = COMMON_SHINGLES) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingle hashes, sorted, with their counts; at most ``keep``.

    Every task counts the shingles of all its texts and passes on those that
    it met at least four times.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, n in recurring_in_turn(own for _, _, own in _sets(batches, size)):
            yield pa.record_batch({"h": found.view(np.int64), "n": n.astype(np.int64)})

    top = (docs.select("text").mapInArrow(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "h").limit(keep).toArrow())
    found = top.column("h").to_numpy().view(np.uint64)
    order = np.argsort(found)
    return found[order], top.column("n").to_numpy()[order]


def signatures(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, digest, listed, bitmap): set size, a digest of the set, its listed shingles, its bits."""
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(docs, size))
    out = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()),
                     ("listed", pa.list_(pa.int64())), ("bitmap", pa.binary())])

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, often = common.value

        def rows() -> Iterator[tuple]:
            for batch, i, own in _sets(batches, size):
                doc_id = batch.column(0)[i].as_py()
                if not len(own):
                    yield doc_id, 0, None, None, None
                    continue
                count = np.zeros(len(own), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    count = np.where(known[at] == own, often[at], 0)
                # Linked sets share at least percent of the larger one, so one of these many.
                listed = len(own) - -(-percent * len(own) // 100) + 1
                first = np.argsort(count, kind="stable")[:listed]
                yield (doc_id, len(own), xxhash.xxh3_128_digest(own.tobytes()), own[first].view(np.int64),
                       bitmap(own, width(len(own))).tobytes())
        yield from pieces(rows(), out)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, listed array<long>, bitmap binary")


def cells(representatives: DataFrame) -> DataFrame:
    """(doc_id, leader, band, row, col, block, lower): the cells in which each text is compared.

    A text stands in the tile of its own size band (``lower``) and in the one
    below; sizes of linked sets differ by a third at most, less than a band.
    """
    shared = Window.partitionBy("shingle")
    met = (representatives.select("doc_id", "n_shingles", F.explode("listed").alias("shingle"))
           .withColumn("leader", F.min("doc_id").over(shared))
           .withColumn("met", F.count("*").over(shared)).filter("met > 1")
           .select("leader", "doc_id", "n_shingles").distinct())
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(1.34)))
    banded = met.select("leader", "doc_id", "n_shingles", F.inline(F.array(
        F.struct(band.alias("band"), F.lit(True).alias("lower")),
        F.struct((band - 1).alias("band"), F.lit(False).alias("lower")))))
    tile = Window.partitionBy("leader", "band")
    blocks = F.ceil(F.greatest(F.sum("n_shingles").over(tile) / BLOCK_SHINGLES,
                               F.count("*").over(tile) / BLOCK_TEXTS))
    return (banded.withColumn("blocks", blocks)
            .withColumn("met", F.count("*").over(tile))
            .withColumn("has_lower", F.max("lower").over(tile))
            .filter("met > 1 and has_lower")
            .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("doc_id", "leader", "band", "lower", "block",
                    F.least("block", "other").alias("row"), F.greatest("block", "other").alias("col")))


def bitmap(own: np.ndarray, bits: int) -> np.ndarray:
    """One bit for each hash; ``bits`` is a power of two from 64 on."""
    out = np.zeros(bits // 64, np.uint64)
    at = own & np.uint64(bits - 1)
    np.bitwise_or.at(out, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    return out


def width(n: int) -> int:
    """The least power of two from 64 on that is not below ``n``."""
    return 1 << max(6, int(n - 1).bit_length())


def within_bound(maps: np.ndarray, n: np.ndarray, i: int, j: np.ndarray, percent: int) -> np.ndarray:
    """Which of the sets ``j`` can be similar enough to set ``i``: bits that differ stem from hashes that do."""
    both = n[j] + n[i]
    apart = np.bitwise_count(maps[j] ^ maps[i]).sum(axis=1, dtype=np.int64)
    return j[(both - apart) * (100 + percent) >= 2 * percent * both]


def comparable(n: np.ndarray, lower: np.ndarray, block: np.ndarray, i: int, percent: int) -> np.ndarray:
    """The later sets that this cell compares with set ``i``.

    Pairs of two texts above the band, or of one block in a cell of two, are
    left to other cells.
    """
    rest = slice(i + 1, None)
    able = (lower[rest] | lower[i]) & (100 * np.minimum(n[rest], n[i]) >= percent * np.maximum(n[rest], n[i]))
    if block.min() != block.max():
        able &= block[rest] != block[i]
    return np.flatnonzero(able) + i + 1


def keep_possible(placed: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The rows of ``placed`` whose small bitmaps allow a link inside their cell."""
    columns = placed.columns

    def prune(cell: pa.Table) -> pa.Table:
        maps = [np.frombuffer(m, np.uint64) for m in cell.column("bitmap").to_pylist()]
        narrow = min(map(len, maps))
        # A wider bitmap folds into a narrower one: both take a hash's lowest bits.
        maps = np.stack([np.bitwise_or.reduce(m.reshape(-1, narrow), axis=0) for m in maps])
        n, lower, block = (cell.column(c).to_numpy() for c in ("n_shingles", "lower", "block"))
        possible = np.zeros(len(maps), bool)
        for i in range(len(maps) - 1):
            j = within_bound(maps, n, i, comparable(n, lower, block, i, percent), percent)
            possible[j] = True
            possible[i] |= len(j) > 0
        return cell.filter(pa.array(possible)).select(columns)

    sized = signed.select("doc_id", "n_shingles", "bitmap")
    return (placed.join(sized, "doc_id").groupBy("leader", "band", "row", "col")
            .applyInArrow(prune, placed.schema))


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """Size of the intersection of two sorted sets."""
    if len(a) > len(b):
        a, b = b, a
    return int(np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a))


def group_sets(sets: list[np.ndarray], lower: np.ndarray, block: np.ndarray, percent: int) -> np.ndarray:
    """For each set the position of the first set that it is connected with inside this cell."""
    n = np.array([len(s) for s in sets])
    bits = 4 * width(n.max())
    maps = np.stack([bitmap(s, bits) for s in sets])
    group = np.arange(len(sets))
    for i in range(len(sets) - 1):
        j = comparable(n, lower, block, i, percent)
        for k in within_bound(maps, n, i, j[group[j] != group[i]], percent).tolist():
            if group[k] == group[i]:
                continue
            common = overlap(sets[i], sets[k])
            if 100 * common >= percent * (n[i] + n[k] - common):
                low, high = sorted((group[i], group[k]))
                group[group == high] = low
    return group


def links(docs: DataFrame, placed: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b): links that connect the same texts as all links inside the cells do."""
    slot = key_slot("doc_id")
    shared = set_bits(placed, slot)

    def as_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Most texts outside the cells are left out here, the others by the join.
        likely = (part.filter(pa.array(is_set(shared.value, part.column("slot").to_numpy()))) for part in parts(batches))
        rows = ((batch.column("doc_id")[i].as_py(), own.tobytes()) for batch, i, own in _sets(likely, size))
        yield from pieces(rows, pa.schema([("doc_id", pa.int64()), ("hashes", pa.binary())]), 500)

    members = (docs.select(F.col("doc_id").cast("long"), "text").withColumn("slot", slot)
               .mapInArrow(as_sets, "doc_id long, hashes binary").join(placed, "doc_id"))

    def link(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("doc_id")
        ids = cell.column("doc_id").to_numpy()
        sets = [np.frombuffer(b, np.uint64) for b in cell.column("hashes").to_pylist()]
        group = group_sets(sets, np.array(cell.column("lower").to_pylist()), cell.column("block").to_numpy(), percent)
        moved = group != np.arange(len(ids))
        return pa.table({"a": ids[moved], "b": ids[group[moved]]})

    return members.groupBy("leader", "band", "row", "col").applyInArrow(link, "a long, b long")


def link_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = MIN_PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links of at
    least ``percent`` / 100 Jaccard similarity.  Only ``doc_id`` (unique, not
    null) and ``text`` are read.  Texts with fewer than ``size`` words are one
    shingle; null, empty and blank texts have none and link with nothing.
    """
    spark = docs.sparkSession
    signed = materialize(spark, signatures(docs, size, percent), "shingle-signatures")
    equal = signed.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    representatives = signed.join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    placed = materialize(spark, keep_possible(cells(representatives), representatives, percent), "shingle-cells")
    groups = smallest_reachable(links(docs, placed, size, percent))
    named = (equal.join(groups, equal["first"] == groups["node"], "left")
             .select("digest", F.coalesce("component", "first").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "digest").join(named, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))

"""Finding and collapsing periodic stretches of texts, such as a line repeated over and over.

A run is a stretch of words with a smallest period q (words q apart are the
same), at least two periods long, that no neighbouring word extends.

1. Periods are taken by octaves.  For the octave that starts at 2s, the words
   are cut into blocks of s, and the blocks into overlapping tiles: a run of
   such a period must hold a whole block that comes back one period later.
2. Tiles are solved one by one.  At the boundaries of repeating blocks, the
   lengths of the common suffix and prefix of the text and its copy shifted by
   a period (the values of a Z-function there) give the ends of the stretch.
3. A run that leaves its tile arrives in fragments.  They are shuffled by
   document and period and stitched where they touch.

Each octave takes time in proportion to the words, also for uniform texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seawake.llm.words import WordHashes, pieces, texts
from seawake.sources.store import materialize

MIN_WORDS = 12
TILE_BLOCKS = 256
#: Words of short texts that are searched together.
_TOGETHER = 500_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(31)
_FRAGMENTS = "array<struct<period:long,first:long,last:long>>"


def smallest_factors(top: int) -> np.ndarray:
    """The smallest prime factor of every number up to ``top``."""
    factors = np.arange(top + 1)
    for p in range(2, int(top ** 0.5) + 1):
        if factors[p] == p:
            multiples = factors[p * p::p]
            multiples[multiples == np.arange(p * p, top + 1, p)] = p
    return factors


def is_power(blocks: np.ndarray, size: int, at: np.ndarray, period: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Whether the ``period`` words from ``at`` on repeat a shorter piece two or more times.

    ``blocks`` has a hash of the ``size`` words from each position on.
    """
    found = np.zeros(len(at), bool)
    rest = period.copy()
    while (open_ := np.flatnonzero((rest > 1) & ~found)).size:
        prime = factors[rest[open_]]
        shift = period[open_] // prime
        same = np.ones(len(open_), bool)
        # Blocks from these offsets on cover everything but the last piece.
        for offset in range(0, 4 * size, size):
            start = at[open_] + np.minimum(offset, period[open_] - shift - size)
            same &= blocks[start] == blocks[start + shift]
        found[open_] = same
        rest[open_] //= prime
    return found


def agreeing(words: np.ndarray, at: np.ndarray, period: np.ndarray, most: int, step: int) -> np.ndarray:
    """How many words from ``at`` on, going by ``step``, equal the word a period later; ``most`` at most."""
    length = np.zeros(len(at), np.int64)
    going, done, width = np.arange(len(at)), 0, 16
    while len(going) and done < most:
        width = min(2 * width, most - done)
        place = at[going, None] + step * np.arange(done, done + width)
        later = place + period[going, None]
        same = (place >= 0) & (later < len(words))
        same &= words[np.where(same, place, 0)] == words[np.where(same, later, 0)]
        whole = same.all(axis=1)
        length[going] += np.where(whole, width, same.argmin(axis=1))
        going, done = going[whole], done + width
    return length


def tile_fragments(words: np.ndarray, lengths: np.ndarray, min_words: int = MIN_WORDS) -> np.ndarray:
    """Rows (period, first, last): stretches whose words equal those a period later, tile by tile.

    ``words`` are the hashes of texts laid end to end, longest first, each
    followed by a mark of its own; ``lengths`` are the texts' words.  A stretch
    that its tile holds whole is kept only if it makes a run; one that reaches
    over the tile's ends is always kept.
    """
    out = [np.empty((0, 3), np.int64)]
    owner = np.repeat(np.arange(len(lengths)), lengths + 1)
    factors = smallest_factors(max(int(lengths[0]) // 2, 1))
    blocks, size = words, 1
    while 4 * size <= max(lengths[0], 4):
        periods = np.arange(2 * size if size > 1 else 1, 4 * size)
        # Shorter texts have no room for two such periods.
        blocks = blocks[:(lengths[lengths >= 2 * periods[0]] + 1).sum()]
        starts = np.arange(0, len(blocks), size)
        nothing = np.full(periods[-1], np.iinfo(np.uint64).max, np.uint64)
        later = np.lib.stride_tricks.sliding_window_view(
            np.concatenate([blocks[periods[0]:], nothing]), len(periods))[::size]
        rows = TILE_BLOCKS * max(1, 2_000_000 // (TILE_BLOCKS * len(periods)))
        for tile in range(0, len(starts), rows):
            part = starts[tile:tile + rows]
            row, column = np.nonzero(blocks[part, None] == later[tile:tile + len(part)])
            at, period = part[row], periods[column]
            able = (owner[at] == owner[at + period]) & (2 * period <= lengths[owner[at]])
            at, period = at[able], period[able]
            root = ~is_power(blocks, size, at, period, factors)
            out.append(_solve(words, at[root], period[root], size, min_words))
        if 2 * size > len(blocks):
            break
        blocks = ((blocks ^ (blocks >> _SHIFT)) * _MULTIPLIER)[:len(blocks) - size] + blocks[size:]
        size *= 2
    return np.concatenate(out)


def _solve(words: np.ndarray, at: np.ndarray, period: np.ndarray, size: int, min_words: int) -> np.ndarray:
    """Joins neighbouring repeating blocks of one tile and finds where their stretch ends."""
    if not len(at):
        return np.empty((0, 3), np.int64)
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    tile = at // (size * TILE_BLOCKS)
    begins = np.append(True, (np.diff(at) != size) | (np.diff(period) != 0) | (np.diff(tile) != 0))
    ends = np.append(begins[1:], True)
    first, last, period, tile = at[begins], at[ends] + size, period[begins], tile[begins]
    needed = np.maximum(period, min_words - period)
    edge = (first == tile * size * TILE_BLOCKS) | (last == (tile + 1) * size * TILE_BLOCKS)
    able = edge | (last - first + 2 * (size - 1) >= needed)
    first, last, period, needed = first[able], last[able], period[able], needed[able]
    before = agreeing(words, first - 1, period, size, -1)
    after = agreeing(words, last, period, size, 1)
    first, last = first - before, last + after
    kept = (last - first >= needed) | (before == size) | (after == size)
    return np.stack([period[kept], first[kept], last[kept]], axis=1)


def scan(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, n_words, text, fragments): texts with single spaces, and the fragments of their runs."""
    out = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("text", pa.string()),
                     ("fragments", pa.list_(pa.struct([("period", pa.int64()), ("first", pa.int64()),
                                                       ("last", pa.int64())])))])

    def solve(held: list[tuple]) -> Iterator[tuple]:
        held = sorted(held, key=lambda row: -len(row[1]))
        lengths = np.array([len(hashes) for _, hashes, _ in held])
        begins = np.cumsum(lengths + 1) - lengths - 1
        marked = [part for i, (_, hashes, _) in enumerate(held) for part in (hashes, np.array([i], np.uint64))]
        period, first, last = tile_fragments(np.concatenate(marked), lengths, min_words).T
        text = np.searchsorted(begins, first, "right") - 1
        order = np.argsort(text, kind="stable")
        cuts = np.searchsorted(text[order], np.arange(len(held) + 1))
        for i, (doc_id, hashes, text) in enumerate(held):
            own = order[cuts[i]:cuts[i + 1]]
            yield doc_id, len(hashes), text, [
                {"period": p, "first": f, "last": e} for p, f, e in
                zip(period[own].tolist(), (first[own] - begins[i]).tolist(), (last[own] - begins[i]).tolist())]

    def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()

        def rows() -> Iterator[tuple]:
            held, total = [], 0
            for batch in batches:
                for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch)):
                    words = (text or b"").split()
                    held.append((doc_id, hashes.of(words), b" ".join(words)))
                    total += len(words)
                    if total >= _TOGETHER:
                        yield from solve(held)
                        held, total = [], 0
            if held:
                yield from solve(held)
        yield from pieces(rows(), out, 500)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scanned, f"doc_id long, n_words long, text string, fragments {_FRAGMENTS}")


def stitch(fragments: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, runs): fragments (doc_id, period, first, last) joined where they touch, as runs in text order.

    One group is one period of one document, so it is bounded by the text.
    """
    ordered = Window.partitionBy("doc_id", "period").orderBy("first", "last")
    reached = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (fragments.withColumn("apart", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
                 .withColumn("part", F.sum("apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("doc_id", "period", "part").agg(F.min("first").alias("start"), F.max("last").alias("last")))
    length = F.col("last") - F.col("start") + F.col("period")
    return (stretches.withColumn("length", length)
            .filter((F.col("length") >= 2 * F.col("period")) & (F.col("length") >= min_words))
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))


def collapse(found: DataFrame) -> DataFrame:
    """``found`` (doc_id, n_words, runs, text) with only the first period of every run left in ``text``."""
    def kept(words: list[bytes], runs: list[dict]) -> bytes:
        change = np.zeros(len(words) + 1, np.int64)
        for run in runs:
            change[run["start"] + run["period"]] += 1
            change[run["start"] + run["length"]] -= 1
        return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()])

    def collapsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = [kept(text.split(), runs) for text, runs in zip(texts(batch), batch.column(2).to_pylist())]
            yield batch.set_column(3, "text", pa.array(left, pa.binary()).cast(pa.string()))

    return found.mapInArrow(collapsed, found.schema)


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, n_words, runs, text) for every row of ``docs``: its periodic runs and its text without them.

    ``runs`` are structs (start, period, length), in words from 0, by start and
    then period.  ``text`` has its words joined by single spaces; of each run
    only the first period stays.  Words are separated by ASCII white space and
    compared as they are.  Only ``doc_id`` (unique, not null) and ``text`` are
    read; null, empty and blank texts have no words, no runs and an empty text.
    """
    scanned = materialize(docs.sparkSession, scan(docs, min_words).withColumn(
        "periodic", F.size("fragments") > 0), "run-fragments")
    periodic = scanned.filter("periodic")
    runs = stitch(periodic.select("doc_id", F.inline("fragments")), min_words)
    none = F.array().cast("array<struct<start:long,period:long,length:long>>")
    found = (periodic.select("doc_id", "n_words", "text").join(runs, "doc_id", "left")
             .select("doc_id", "n_words", F.coalesce("runs", none).alias("runs"), "text"))
    plain = scanned.filter("not periodic").select("doc_id", "n_words", none.alias("runs"), "text")
    return plain.unionByName(collapse(found))

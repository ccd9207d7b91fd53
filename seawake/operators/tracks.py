"""Skew-proof track windows.

A vessel's track is its reports ordered by time.  The obvious plan, a window
partitioned by vessel, puts a whole vessel in one task; a shuttle ferry that
holds a large share of all reports would then be one enormous task.  Here
every track window is partitioned by (vessel, time chunk) instead, with
``chunk_s`` seconds per chunk (one day by default).  A vessel-day is bounded
by physics (reports come at most every couple of seconds), so no task grows
with the data, however skewed the fleet.

Rows near chunk edges need neighbours from other chunks.  Those come from a
small *edge table*: the first or last ``k`` rows of every (vessel, chunk),
found with a ``row_number() <= k`` filter that Catalyst turns into a partial
group limit before the shuffle.  A window over the edge table (a few rows per
chunk, so even a vessel-by-vessel window over it is small) hands each chunk
the ``k`` rows that precede or follow it anywhere in the track, however long
the gap.  Those rows are added to the chunk as *halo* rows, the ordinary
window functions run per (vessel, chunk), and halo rows are dropped.  The
result is exactly the per-vessel window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_S = 86400


def chunk_of(ts: str = "ts", chunk_s: int = DEFAULT_CHUNK_S) -> Column:
    return F.floor(F.unix_seconds(F.col(ts)) / F.lit(chunk_s)).cast("long")


def _last_k(arr: Column, k: int) -> Column:
    n = F.size(arr)
    return F.when(n > k, F.slice(arr, n - k + 1, k)).otherwise(arr)


def _edge_halo(d: DataFrame, carry: list[str], key: str, order: list[str], k: int,
               backward: bool) -> DataFrame:
    """Halo rows: for every (key, chunk), the k rows just before (or after) it."""
    sort = [F.col(c).desc() for c in order] if backward else [F.col(c).asc() for c in order]
    w_edge = Window.partitionBy(key, "_chunk").orderBy(*sort)
    edge = (d.select(key, "_chunk", *carry)
            .withColumn("_rn", F.row_number().over(w_edge))
            .filter(F.col("_rn") <= k).drop("_rn")
            .withColumn("_m", F.lit(1)))
    # One marker per chunk, sorted before (backward) or after (forward) the
    # chunk's own edge rows.
    markers = (edge.select(key, "_chunk").distinct()
               .withColumn("_m", F.lit(0 if backward else 2)))
    u = edge.unionByName(markers, allowMissingColumns=True)
    row = F.when(F.col("_m") == 1, F.struct(*[F.col(c) for c in carry]))
    w = Window.partitionBy(key).orderBy("_chunk", "_m", *order)
    # Between the k wanted rows there are at most k markers, hence 2k.
    if backward:
        got = _last_k(F.collect_list(row).over(w.rowsBetween(-2 * k, -1)), k)
    else:
        got = F.slice(F.collect_list(row).over(w.rowsBetween(1, 2 * k)), 1, k)
    return (u.withColumn("_got", got)
            .filter(F.col("_m") != 1)
            .select(key, "_chunk", F.explode("_got").alias("_r"))
            .select(key, "_chunk", *[F.col(f"_r.{c}").alias(c) for c in carry])
            .withColumn("_halo", F.lit(True)))


def with_halo(df: DataFrame, carry: list[str], back: int = 0, ahead: int = 0,
              key: str = "mmsi", order=("ts", "id"), chunk_s: int = DEFAULT_CHUNK_S,
              ahead_seconds: int = 0, ts: str = "ts") -> DataFrame:
    """``df`` with ``_chunk`` and ``_halo`` columns plus halo rows.

    Halo rows carry only ``key``, ``carry`` and the order columns; they give
    each chunk the ``back`` rows before it, the ``ahead`` rows after it, and
    every row of the next chunk less than ``ahead_seconds`` into it.
    Window functions over ``Window.partitionBy(key, '_chunk')`` then see the
    same neighbours as over the whole track; drop rows with ``_halo`` after.
    """
    order = list(order)
    carry = list(dict.fromkeys([*order, *carry]))
    d = df.withColumn("_chunk", chunk_of(ts, chunk_s)).withColumn("_halo", F.lit(False))
    out = d
    if back:
        out = out.unionByName(_edge_halo(d, carry, key, order, back, True),
                              allowMissingColumns=True)
    if ahead:
        out = out.unionByName(_edge_halo(d, carry, key, order, ahead, False),
                              allowMissingColumns=True)
    if ahead_seconds:
        if ahead_seconds > chunk_s:
            raise ValueError("ahead_seconds must not exceed the chunk length")
        start = F.col("_chunk") * F.lit(chunk_s)
        near = (d.filter(F.unix_seconds(F.col(ts)) - start < ahead_seconds)
                .select(key, (F.col("_chunk") - 1).alias("_chunk"), *carry)
                .withColumn("_halo", F.lit(True)))
        out = out.unionByName(near, allowMissingColumns=True)
    return out


def latest_before(df: DataFrame, carry: list[str], source: Column, k: int, key: str = "mmsi",
                  order=("ts", "id"), chunk_s: int = DEFAULT_CHUNK_S, ts: str = "ts") -> DataFrame:
    """Halo rows: for every (key, chunk) the latest ``k`` rows before it where ``source`` holds, however far back."""
    d = df.withColumn("_chunk", chunk_of(ts, chunk_s))
    latest = Window.partitionBy(key, "_chunk").orderBy(*[F.desc(c) for c in order])
    row = F.struct(*dict.fromkeys([*order, *carry]))
    edge = (d.filter(source).withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") <= k)
            .groupBy(key, "_chunk").agg(F.sort_array(F.collect_list(row)).alias("_rows")))
    chunks = Window.partitionBy(key).orderBy("_chunk")
    # Each chunk of ``edge`` has a row at least, so k of them are enough.
    edge = edge.withColumn("_rows", _last_k(F.flatten(F.collect_list("_rows").over(chunks.rowsBetween(1 - k, 0))), k))
    earlier = F.last("_rows", ignorenulls=True).over(chunks.rowsBetween(Window.unboundedPreceding, -1))
    return (d.select(key, "_chunk").distinct().join(edge, [key, "_chunk"], "left")
            .select(key, "_chunk", earlier.alias("_rows")).select(key, "_chunk", F.inline("_rows"))
            .withColumn("_halo", F.lit(True)))


def track_window(key: str = "mmsi", order=("ts", "id")) -> Window:
    return Window.partitionBy(key, "_chunk").orderBy(*order)


def add_neighbors(df: DataFrame, cols: list[str], back: int = 0, ahead: int = 0,
                  key: str = "mmsi", order=("ts", "id"), chunk_s: int = DEFAULT_CHUNK_S,
                  ts: str = "ts") -> DataFrame:
    """Add ``{c}_prev{i}`` (i = 1..back) and ``{c}_next{i}`` (i = 1..ahead).

    Values of the i-th previous / next row of the same key in ``order``
    (null where there is none), exactly as a per-key window would give.
    """
    h = with_halo(df, cols, back, ahead, key, order, chunk_s, ts=ts)
    w = track_window(key, order)
    new = {}
    for c in cols:
        for i in range(1, back + 1):
            new[f"{c}_prev{i}"] = F.lag(c, i).over(w)
        for i in range(1, ahead + 1):
            new[f"{c}_next{i}"] = F.lead(c, i).over(w)
    return h.withColumns(new).filter(~F.col("_halo")).drop("_halo", "_chunk")


def add_sequence_numbers(df: DataFrame, name: str = "seq", key: str = "mmsi",
                         order=("ts", "id"), chunk_s: int = DEFAULT_CHUNK_S,
                         ts: str = "ts") -> DataFrame:
    """Gapless 1, 2, ... per key in ``order``.

    Row numbers within (key, chunk) plus the count of the key's rows in
    earlier chunks; the per-chunk counts form a small table.
    """
    d = df.withColumn("_chunk", chunk_of(ts, chunk_s))
    counts = d.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(
        Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0))).drop("_n")
    w = Window.partitionBy(key, "_chunk").orderBy(*order)
    return (d.withColumn("_rn", F.row_number().over(w))
            .join(offsets, [key, "_chunk"])
            .withColumn(name, (F.col("_off") + F.col("_rn")).cast("int"))
            .drop("_chunk", "_rn", "_off"))


def add_running_sum(df: DataFrame, value: Column, name: str, key: str = "mmsi", order=("ts", "id"),
                    chunk_s: int = DEFAULT_CHUNK_S, ts: str = "ts") -> DataFrame:
    """The sum of ``value`` over the key's rows up to and including this one.

    Sums within (key, chunk) are raised by those of earlier chunks, a small table.
    """
    d = df.withColumn("_chunk", chunk_of(ts, chunk_s)).withColumn("_v", value.cast("long"))
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = (d.groupBy(key, "_chunk").agg(F.sum("_v").alias("_sum"))
             .withColumn("_base", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum"))
    so_far = track_window(key, order).rowsBetween(Window.unboundedPreceding, 0)
    return (d.withColumn("_here", F.sum("_v").over(so_far)).join(bases, [key, "_chunk"])
            .withColumn(name, F.col("_base") + F.col("_here")).drop("_chunk", "_v", "_here", "_base"))

"""Per-vessel summaries, latest positions and listings.

Per-vessel aggregates use partial aggregation, so the busiest vessel is
pre-aggregated in every task before the shuffle.  Medians use the exact
``median`` aggregate, whose buffer holds one entry per distinct value
(speeds, dimensions and drafts are rounded measurements, so that stays small
even for a vessel with a third of all rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seawake.operators.profiling import modal_value
from seawake.sources.store import materialize


def _modes(df: DataFrame, cols: list[str], key: str = "mmsi") -> DataFrame:
    """Modal value of each of ``cols`` per key (ties to the value seen first)."""
    out = None
    for c in cols:
        m = modal_value(df.select(key, c, "id"), [key], c)
        out = m if out is None else out.join(m, key, "full")
    return out


def vessel_profile(df: DataFrame) -> DataFrame:
    """Modal type and class; median length, width, draft and speed per vessel."""
    med = df.groupBy("mmsi").agg(
        F.median("length").alias("length"), F.median("width").alias("width"),
        F.median("draft").alias("draft"), F.median("sog").alias("sog_median"))
    modes = _modes(df, ["vessel_type", "transceiver_class"])
    return (med.join(modes, "mmsi", "left")
            .select("mmsi", F.col("vessel_type").cast("int"), "transceiver_class",
                    "length", "width", "draft", "sog_median"))


def vessel_summary(df: DataFrame) -> DataFrame:
    """The per-vessel summary table: span, counts, modes and statistics."""
    stats = df.groupBy("mmsi").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).cast("bigint").alias("n_messages"),
        F.median("length").alias("length_median"), F.median("width").alias("width_median"),
        F.avg("draft").alias("draft_mean"), F.max("draft").alias("draft_max"),
        F.avg("sog").alias("sog_mean"), F.median("sog").alias("sog_median"),
        F.max("sog").alias("sog_max"), F.stddev_samp("cog").alias("cog_sd"))
    modes = _modes(df, ["vessel_type", "transceiver_class"])
    return (stats.join(modes, "mmsi", "left")
            .select("mmsi", "first_ts", "last_ts", "n_messages",
                    F.col("vessel_type").cast("int"), "transceiver_class",
                    "length_median", "width_median", "draft_mean", "draft_max",
                    "sog_mean", "sog_median", "sog_max", "cog_sd"))


def latest_position(df: DataFrame, cols=("ts", "id", "lat", "lon", "sog", "cog")) -> DataFrame:
    """Each vessel's newest report (greatest ts, ties to greatest id)."""
    row = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy("mmsi")
            .agg(F.max_by(row, F.struct("ts", "id")).alias("_r"))
            .select("mmsi", *[F.col(f"_r.{c}").alias(c) for c in cols]))


def clamp_limit(limit, default: int = 20, lo: int = 1, hi: int = 1000) -> int:
    """A limit outside lo..hi (or not an integer) resets to the default."""
    try:
        value = int(limit)
    except (TypeError, ValueError):
        return default
    return value if lo <= value <= hi else default


def recent_messages(typed: DataFrame, limit=20, mmsi: str | None = None,
                    cols=("id", "mmsi", "ts", "lat", "lon", "sog", "cog", "heading",
                          "status", "draft")) -> DataFrame:
    """The ``limit`` reports with the highest ids, newest first; copies count once.

    Copies share their id, so the k-th highest distinct id is found from a
    bounded top-k of ids (a few times k rows reach the driver), and only
    rows at or above it are deduplicated and ranked.  The id filter reaches
    the Parquet scan, so little more than the answer is read.
    """
    k = clamp_limit(limit)
    if mmsi is not None:
        typed = typed.filter(F.col("mmsi") == mmsi)
    threshold = None
    fetch = 4 * k
    while True:
        ids = [r[0] for r in typed.select("id").orderBy(F.desc("id")).limit(fetch).collect()]
        distinct = sorted(set(ids), reverse=True)
        if len(distinct) >= k:
            threshold = distinct[k - 1]
            break
        if len(ids) < fetch:
            break
        fetch *= 4
    top = typed if threshold is None else typed.filter(F.col("id") >= threshold)
    top = top.dropDuplicates(["id"]).orderBy(F.desc("id")).limit(k)
    w = Window.orderBy(F.desc("id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *cols)


def global_row_number(df: DataFrame, order_cols: list, name: str = "rank") -> DataFrame:
    """Row number 1..n over the whole table in ``order_cols`` order, at scale.

    A window without partitioning would move the table into one task.
    Instead the sorted table is written once with each row's partition and
    place in it; the partitions' counts, read from the same files, become
    offsets.  ``order_cols`` must break all ties.
    """
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    written = materialize(df.sparkSession, df.orderBy(*order_cols).select(
        "*", F.spark_partition_id().alias("_pid"), place.alias("_pos")), "numbered-rows")
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (written.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
               .select("_pid", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_off")))
    return (written.join(offsets, "_pid")
            .withColumn(name, F.col("_off") + F.col("_pos") + 1)
            .drop("_pid", "_pos", "_off"))


def list_vessels(registry: DataFrame, per_page: int = 10, page: int | None = None) -> DataFrame:
    """Stored vessels ordered by name (case-insensitive), cut into pages.

    ``page`` outside 1..last is clamped to the nearest valid page; with no
    page the whole listing is returned.
    """
    order = [F.lower(F.col("vessel_name")).asc_nulls_last(), F.col("vessel_name").asc_nulls_last(),
             F.col("mmsi").asc()]
    ranked = global_row_number(registry, order, "rank").withColumn(
        "page", (F.floor((F.col("rank") - 1) / per_page) + 1).cast("int"))
    out = ranked.select(F.col("rank").cast("int").alias("rank"), "page", "mmsi", "vessel_name", "imo", "call_sign", "length",
                        "width", "transceiver_class")
    if page is not None:
        last = out.agg(F.max("page")).first()[0] or 1
        wanted = min(max(int(page), 1), last)
        out = out.filter(F.col("page") == wanted)
    return out


def sample_keys(df: DataFrame, n: int = 10, seed: int = 42, key: str = "mmsi") -> DataFrame:
    """A seeded sample of n distinct keys (all if fewer).

    Keys are ranked by a seeded hash, so the draw depends only on the keys
    and the seed, not on partitioning or row order.
    """
    keys = df.select(key).filter(F.col(key).isNotNull()).distinct()
    h = F.xxhash64(F.lit(seed), F.col(key))
    return keys.orderBy(h, F.col(key)).limit(n).select(key)

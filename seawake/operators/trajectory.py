"""Trajectory features over vessel tracks.

A track is a vessel's cleaned reports ordered by time (unique per vessel
after cleaning).  Every operator here goes through ``tracks``, whose windows
are partitioned by (vessel, day) with halo rows at day edges, so the busiest
vessel never becomes one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seawake.functions.geo import EQUATORIAL_RADIUS_M, haversine_m
from seawake.operators.tracks import (DEFAULT_CHUNK_S, add_neighbors, add_sequence_numbers,
                                      latest_before, with_halo)

NM_M = 1852.0
HORIZONS_MIN = (5, 10, 15)
LAG_COLS = ["lat", "lon", "sog", "cog", "heading"]


def _secs(c: str):
    """Epoch seconds of a timestamp column, keeping fractions of a second."""
    return F.unix_micros(F.col(c)) / F.lit(1_000_000.0)


def time_deltas(df: DataFrame, gap_s: int = 3600, chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Seconds since the vessel's previous report and whether it exceeds ``gap_s``."""
    n = add_neighbors(df.select("mmsi", "ts", "id"), ["ts"], back=1, chunk_s=chunk_s)
    dt = F.round(_secs("ts") - _secs("ts_prev1")).cast("bigint")
    return n.select("mmsi", "ts", "id", dt.alias("dt_s"), (dt > gap_s).alias("gap_over_1h"))


def kinematics(df: DataFrame, eps: float = 1e-6, chunk_s: int = DEFAULT_CHUNK_S,
               keep=()) -> DataFrame:
    """Time step, coordinate changes, speed in degrees per second and its change.

    dx is the change in latitude and dy in longitude; all are 0 on a
    vessel's first report.  ``accel`` is the plain difference of consecutive
    speeds, not divided by time.
    """
    extra = [c for c in keep if c not in ("mmsi", "ts", "id", "lat", "lon")]
    n = add_neighbors(df.select("mmsi", "ts", "id", "lat", "lon", *extra), ["ts", "lat", "lon"],
                      back=2, chunk_s=chunk_s)
    dt1 = F.coalesce((_secs("ts") - _secs("ts_prev1")).cast("double"), F.lit(0.0))
    dx1 = F.coalesce(F.col("lat") - F.col("lat_prev1"), F.lit(0.0))
    dy1 = F.coalesce(F.col("lon") - F.col("lon_prev1"), F.lit(0.0))
    dt2 = F.coalesce((_secs("ts_prev1") - _secs("ts_prev2")).cast("double"), F.lit(0.0))
    dx2 = F.coalesce(F.col("lat_prev1") - F.col("lat_prev2"), F.lit(0.0))
    dy2 = F.coalesce(F.col("lon_prev1") - F.col("lon_prev2"), F.lit(0.0))
    speed1 = F.sqrt(dx1 * dx1 + dy1 * dy1) / (dt1 + F.lit(eps))
    speed2 = F.sqrt(dx2 * dx2 + dy2 * dy2) / (dt2 + F.lit(eps))
    accel = F.when(F.col("ts_prev1").isNull(), F.lit(0.0)).otherwise(speed1 - speed2)
    return n.select("mmsi", "ts", "id", *[c for c in keep if c not in ("mmsi", "ts", "id")],
                    dt1.alias("dt"), dx1.alias("dx"), dy1.alias("dy"),
                    speed1.alias("speed_calc"), accel.alias("accel"))


def moving_segments(df: DataFrame, min_sog: float = 1.0, max_gap_min: float = 30.0,
                    radius_m: float = EQUATORIAL_RADIUS_M,
                    chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Pairs of consecutive moving reports (speed > ``min_sog``) within ``max_gap_min``.

    Reports are filtered to moving ones first; only then is each paired with
    the vessel's next moving report.
    """
    moving = df.filter(F.col("sog").isNotNull() & (F.col("sog") > min_sog)).select(
        "mmsi", "ts", "id", "lat", "lon", "sog")
    n = add_neighbors(moving, ["ts", "lat", "lon"], ahead=1, chunk_s=chunk_s)
    dt_min = (_secs("ts_next1") - _secs("ts")).cast("double") / 60.0
    dist_nm = haversine_m("lat", "lon", "lat_next1", "lon_next1", radius_m) / NM_M
    seg = n.select("mmsi", F.col("ts").alias("ts_start"), F.col("ts_next1").alias("ts_end"),
                   dt_min.alias("dt_min"), dist_nm.alias("dist_nm"), "sog")
    seg = seg.filter((F.col("dt_min") > 0) & (F.col("dt_min") <= max_gap_min))
    return seg.withColumn("speed_calc", F.col("dist_nm") / (F.col("dt_min") / 60.0))


def speed_check(segments: DataFrame) -> DataFrame:
    """Each vessel's shortest segment (earliest on ties): computed vs reported speed."""
    best = segments.groupBy("mmsi").agg(F.min_by(
        F.struct("ts_start", "ts_end", "sog", "speed_calc"),
        F.struct("dt_min", "ts_start")).alias("_s"))
    return best.select("mmsi", "_s.ts_start", "_s.ts_end", F.col("_s.sog").alias("sog_reported"),
                       "_s.speed_calc",
                       (F.col("_s.speed_calc") - F.col("_s.sog")).alias("diff_kn"))


def fill_gaps(df: DataFrame, min_gap_s: int = 3600, step_s: int = 900,
              chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Every report plus linear positions every ``step_s`` inside gaps over ``min_gap_s``.

    For reports at t0 and t1 with t1 - t0 > min_gap_s, points go at
    t0 + step_s * k for k = 1 .. floor((t1 - t0) / step_s) - 1.
    """
    base = df.select("mmsi", "ts", "id", "lat", "lon")
    n = add_neighbors(base, ["ts", "lat", "lon"], ahead=1, chunk_s=chunk_s)
    gap = (_secs("ts_next1") - _secs("ts"))
    n_points = (F.floor(gap / step_s) - 1).cast("int")
    ks = F.when((gap > min_gap_s) & (n_points >= 1), F.sequence(F.lit(1), n_points))
    ins = (n.select("mmsi", "ts", "lat", "lon", "lat_next1", "lon_next1", gap.alias("_gap"),
                    F.explode(ks).alias("_k"))
           .select("mmsi",
                   F.timestamp_seconds(_secs("ts") + F.col("_k") * step_s).alias("ts"),
                   F.lit(None).cast("bigint").alias("id"),
                   (F.col("lat") + (F.col("lat_next1") - F.col("lat")) * (F.col("_k") * step_s / F.col("_gap"))).alias("lat"),
                   (F.col("lon") + (F.col("lon_next1") - F.col("lon")) * (F.col("_k") * step_s / F.col("_gap"))).alias("lon"),
                   F.lit(True).alias("interpolated")))
    return base.withColumn("interpolated", F.lit(False)).unionByName(ins)


def interpolate_horizons(df: DataFrame, horizons=HORIZONS_MIN,
                         chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Position h minutes ahead, interpolated towards the next report only.

    Set only when the next report is at least h minutes away.
    """
    n = add_neighbors(df.select("mmsi", "ts", "id", "lat", "lon"), ["ts", "lat", "lon"],
                      ahead=1, chunk_s=chunk_s)
    d = (_secs("ts_next1") - _secs("ts")).cast("double")
    cols = []
    for h in horizons:
        s = 60.0 * h
        f = F.lit(s) / d
        cols += [F.when(d >= s, F.col("lat") + f * (F.col("lat_next1") - F.col("lat"))).alias(f"lat_{h}"),
                 F.when(d >= s, F.col("lon") + f * (F.col("lon_next1") - F.col("lon"))).alias(f"lon_{h}")]
    return n.select("mmsi", "ts", "id", *cols)


def label_coverage(interp: DataFrame, horizons=HORIZONS_MIN) -> DataFrame:
    """Rows, labelled rows and labelled vessels per horizon, in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for h in horizons:
        ok = F.col(f"lat_{h}").isNotNull() & F.col(f"lon_{h}").isNotNull()
        aggs += [F.count_if(ok).alias(f"l{h}"), F.count_distinct(F.when(ok, F.col("mmsi"))).alias(f"v{h}")]
    wide = interp.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(h).alias("horizon_min"), F.col("rows").alias("rows_"),
                              F.col(f"l{h}").alias("labelled"), F.col(f"v{h}").alias("vessels_labelled"))
                     for h in horizons])
    return wide.select(F.inline(rows)).select(
        F.col("horizon_min").cast("int"), F.col("rows_").cast("bigint").alias("rows"),
        F.col("labelled").cast("bigint"), F.col("vessels_labelled").cast("bigint"))


def _with_later_positions(h: DataFrame, horizons, tolerance_min: int) -> DataFrame:
    """Reports with ``_chunk`` and their microseconds ``_s``, plus ``lat_{h}`` and ``lon_{h}`` as in ``horizon_label_columns``."""
    w = Window.partitionBy("mmsi", "_chunk").orderBy("_s")
    new = {}
    us = 1_000_000
    for hz in horizons:
        frame = w.rangeBetween(60 * (hz - tolerance_min) * us, 60 * (hz + tolerance_min) * us)
        new[f"_p{hz}"] = F.first(F.struct("lat", "lon")).over(frame)
    flat = {}
    for hz in horizons:
        flat[f"lat_{hz}"] = F.col(f"_p{hz}.lat")
        flat[f"lon_{hz}"] = F.col(f"_p{hz}.lon")
    return h.withColumns(new).withColumns(flat).drop("_s", *new)


def horizon_label_columns(df: DataFrame, horizons=HORIZONS_MIN, tolerance_min: int = 2,
                          chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Every report with the vessel's actual position about h minutes later.

    The h-minute label is the earliest report with ts in
    [t + 60(h - tol), t + 60(h + tol)], bounds inclusive; a forward range
    frame on epoch seconds.  Rows are not filtered here.
    """
    reach = 60 * (max(horizons) + tolerance_min)
    h = with_halo(df.select("mmsi", "ts", "id", *LAG_COLS), ["lat", "lon"], chunk_s=chunk_s,
                  ahead_seconds=reach).withColumn("_s", F.unix_micros(F.col("ts")))
    return _with_later_positions(h, horizons, tolerance_min).filter(~F.col("_halo")).drop("_halo", "_chunk")


def horizon_labels(df: DataFrame, horizons=HORIZONS_MIN, tolerance_min: int = 2,
                   chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Reports labelled with actual positions 5, 10 and 15 minutes later (all three)."""
    lab = horizon_label_columns(df, horizons, tolerance_min, chunk_s)
    # A label exists when a report was found (its struct is non-null); the
    # positions of cleaned reports are never null.
    cond = None
    for hz in horizons:
        c = F.col(f"lat_{hz}").isNotNull()
        cond = c if cond is None else cond & c
    label_cols = [f"{a}_{hz}" for hz in horizons for a in ("lat", "lon")]
    return lab.filter(cond).select("mmsi", "ts", "id", "lat", "lon", "sog", "cog", "heading",
                                   *label_cols)


def with_lags(df: DataFrame, cols=tuple(LAG_COLS), lags: int = 2,
              chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Previous 1..lags values of ``cols`` within the vessel's track, as ``{c}_{i}``."""
    n = add_neighbors(df, list(cols), back=lags, chunk_s=chunk_s)
    return n.withColumnsRenamed({f"{c}_prev{i}": f"{c}_{i}" for c in cols for i in range(1, lags + 1)})


def label_by_offset(df: DataFrame, offsets=((5, 4), (10, 9), (15, 14)), lags: int = 2,
                    chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Targets taken a fixed number of reports ahead, plus lags; incomplete rows dropped."""
    base = df.select("mmsi", "ts", "id", *LAG_COLS)
    far = max(k for _, k in offsets)
    n = add_neighbors(base, ["lat", "lon"], ahead=far, chunk_s=chunk_s)
    keep = ["mmsi", "ts", "id", *LAG_COLS]
    targets = {}
    for h, k in offsets:
        targets[f"target_lat_{h}"] = F.col(f"lat_next{k}")
        targets[f"target_lon_{h}"] = F.col(f"lon_next{k}")
    n = n.select(*keep, *[v.alias(k) for k, v in targets.items()])
    lagged = with_lags(n, LAG_COLS, lags, chunk_s)
    lag_cols = [f"{c}_{i}" for i in range(1, lags + 1) for c in LAG_COLS]
    need = [*targets.keys(), *lag_cols]
    return lagged.dropna(subset=need).select(*keep, *lag_cols, *targets.keys())


def sequence_windows(df: DataFrame, length: int = 10, horizon: int = 5,
                     chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """The ``length`` complete reports before each labelled report, oldest first.

    A report is complete when lat, lon, sog, cog and heading are all known.
    Reports labelled as in ``horizon_labels`` with ``length`` complete reports
    strictly before them are kept, with their ``horizon``-minute target.
    Windows are put together only where the reports lie side by side, so
    that none is shuffled or sorted.
    """
    tolerance_min = 2
    base = df.select("mmsi", "ts", "id", *LAG_COLS)
    complete = F.lit(True)
    for c in LAG_COLS:
        complete = complete & F.col(c).isNotNull()
    near = with_halo(base, ["lat", "lon"], chunk_s=chunk_s, ahead_seconds=60 * (max(HORIZONS_MIN) + tolerance_min))
    near = near.unionByName(latest_before(base, LAG_COLS, complete, length, chunk_s=chunk_s))
    # In this order one sort serves both kinds of windows.
    steps = {f"_step{i}": F.expr(f"lag(_step, {i}) IGNORE NULLS OVER (PARTITION BY mmsi, _chunk ORDER BY _s, id)")
             for i in range(length, 0, -1)}
    near = near.withColumns({"_s": F.unix_micros(F.col("ts")), "_step": F.when(complete, F.array(*LAG_COLS))}).withColumns(steps)
    wanted = ~F.col("_halo") & F.col(f"_step{length}").isNotNull()
    for hz in HORIZONS_MIN:
        wanted &= F.col(f"lat_{hz}").isNotNull()
    return (_with_later_positions(near, HORIZONS_MIN, tolerance_min).filter(wanted)
            .select("mmsi", "ts", F.array(*steps).alias("features"),
                    F.col(f"lat_{horizon}").alias("target_lat"),
                    F.col(f"lon_{horizon}").alias("target_lon")))


def vessel_track(df: DataFrame, chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Reports laid out per vessel with a gapless sequence number by (ts, id)."""
    base = df.select("mmsi", "ts", "id", "lat", "lon", "sog", "cog", "heading")
    return add_sequence_numbers(base, "seq", chunk_s=chunk_s).select(
        "mmsi", "seq", "ts", "id", "lat", "lon", "sog", "cog", "heading")


__all__ = ["time_deltas", "kinematics", "moving_segments", "speed_check", "fill_gaps",
           "interpolate_horizons", "label_coverage", "horizon_label_columns", "horizon_labels",
           "with_lags", "label_by_offset", "sequence_windows", "vessel_track"]

"""Time joins between forecasts and real reports, written as windows.

An as-of or band join on (vessel, time range) done as a join would pair
every forecast with every report of its vessel nearby.  Instead forecasts
(at their target time) and reports are unioned into one time-ordered stream
per (vessel, time chunk), and ordinary window frames find the nearest report
before and after each target, or average the reports within a band.  Reports
within the tolerance of a chunk edge are copied into the neighbouring chunk
as halo rows, so results equal the per-vessel answer while no task holds
more than one vessel-chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seawake.functions.codes import pad_mmsi
from seawake.functions.geo import MEAN_RADIUS_M, haversine_km
from seawake.operators.tracks import DEFAULT_CHUNK_S

US = 1_000_000


def forecasts_with_targets(forecasts: DataFrame) -> DataFrame:
    """Distinct forecasts with their target time and the padded vessel key."""
    return (forecasts.dropDuplicates()
            .withColumn("target_ts", F.col("base_ts") + F.make_dt_interval(
                F.lit(0), F.lit(0), F.col("horizon_min")))
            .withColumn("_key", pad_mmsi("mmsi")))


def _stream(targets: DataFrame, reports: DataFrame, halo_s: int, chunk_s: int,
            report_cols: list[str]) -> DataFrame:
    """Union of target rows and report rows (with edge copies) keyed by chunk."""
    t = targets.select(
        "_key", F.unix_micros("target_ts").alias("_t"), F.lit(0).alias("_kind"),
        F.struct(*[F.col(c) for c in targets.columns if c != "_key"]).alias("_f"))
    r = reports.select(F.col("mmsi").alias("_key"), F.unix_micros("ts").alias("_t"),
                       F.lit(1).alias("_kind"),
                       F.struct(*[F.col(c) for c in report_cols]).alias("_r"))
    chunk_us = chunk_s * US
    t = t.withColumn("_chunk", F.floor(F.col("_t") / chunk_us))
    r = r.withColumn("_chunk", F.floor(F.col("_t") / chunk_us))
    pos = F.col("_t") - F.col("_chunk") * chunk_us
    before_next = r.filter(pos >= chunk_us - halo_s * US).withColumn("_chunk", F.col("_chunk") + 1)
    after_prev = r.filter(pos < halo_s * US).withColumn("_chunk", F.col("_chunk") - 1)
    return (t.unionByName(r, allowMissingColumns=True)
            .unionByName(before_next, allowMissingColumns=True)
            .unionByName(after_prev, allowMissingColumns=True))


def asof_nearest(targets: DataFrame, reports: DataFrame, tolerance_s: int = 300,
                 report_cols=("ts", "lat", "lon"), chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Each target with the vessel's report nearest its target time.

    Within ``tolerance_s`` inclusive; an earlier and a later report at the
    same distance resolve to the earlier.  Targets without a match keep null
    report columns (left join semantics).  Adds ``actual_{c}`` columns.
    """
    s = _stream(targets, reports, tolerance_s, chunk_s, list(report_cols))
    # Reports sort before targets at the same instant, so "preceding" covers
    # a report exactly at the target time.
    w_up = Window.partitionBy("_key", "_chunk").orderBy("_t", F.col("_kind").desc())
    w_down = Window.partitionBy("_key", "_chunk").orderBy(F.col("_t").desc(), "_kind")
    pre = (w_up.rowsBetween(Window.unboundedPreceding, -1))
    post = (w_down.rowsBetween(Window.unboundedPreceding, -1))
    rep = F.when(F.col("_kind") == 1, F.struct(F.col("_t").alias("t"), F.col("_r").alias("r")))
    s = (s.withColumn("_before", F.last(rep, ignorenulls=True).over(pre))
          .withColumn("_after", F.last(rep, ignorenulls=True).over(post))
          .filter(F.col("_kind") == 0))
    d_before = F.col("_t") - F.col("_before.t")
    d_after = F.col("_after.t") - F.col("_t")
    tol = tolerance_s * US
    ok_b = F.col("_before").isNotNull() & (d_before <= tol)
    ok_a = F.col("_after").isNotNull() & (d_after <= tol)
    pick = (F.when(ok_b & (~ok_a | (d_before <= d_after)), F.col("_before.r"))
            .when(ok_a, F.col("_after.r")))
    out = s.select("_f.*", pick.alias("_m"))
    return out.withColumns({f"actual_{c}": F.col(f"_m.{c}") for c in report_cols}).drop("_m")


def band_mean(targets: DataFrame, reports: DataFrame, half_width_s: int = 120,
              chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """Each target with the mean report position within ``half_width_s`` either side.

    Adds ``n_reports``, ``truth_lat`` and ``truth_lon`` (null with no report).
    """
    s = _stream(targets, reports, half_width_s, chunk_s, ["lat", "lon"])
    w = (Window.partitionBy("_key", "_chunk").orderBy("_t")
         .rangeBetween(-half_width_s * US, half_width_s * US))
    is_rep = F.col("_kind") == 1
    s = (s.withColumn("n_reports", F.count(F.when(is_rep, F.lit(1))).over(w))
          .withColumn("truth_lat", F.avg(F.when(is_rep, F.col("_r.lat"))).over(w))
          .withColumn("truth_lon", F.avg(F.when(is_rep, F.col("_r.lon"))).over(w))
          .filter(F.col("_kind") == 0))
    return s.select("_f.*", F.col("n_reports").cast("bigint"), "truth_lat", "truth_lon")


def forecast_error_asof(forecasts: DataFrame, cleaned: DataFrame, tolerance_s: int = 300,
                        radius_m: float = MEAN_RADIUS_M) -> DataFrame:
    """Forecasts scored against the nearest real report within the tolerance."""
    t = forecasts_with_targets(forecasts)
    m = asof_nearest(t, cleaned.select("mmsi", "ts", "lat", "lon"), tolerance_s)
    err = haversine_km("predicted_lat", "predicted_lon", "actual_lat", "actual_lon", radius_m)
    return m.select(
        "mmsi", "base_ts", "horizon_min", "predicted_lat", "predicted_lon", "actual_ts",
        "actual_lat", "actual_lon", err.alias("error_km"),
        ((F.col("predicted_lat") + F.col("actual_lat")) / 2).alias("mid_lat"),
        ((F.col("predicted_lon") + F.col("actual_lon")) / 2).alias("mid_lon"))


def forecast_error_window(forecasts: DataFrame, cleaned: DataFrame, half_width_s: int = 120,
                          radius_m: float = MEAN_RADIUS_M) -> DataFrame:
    """Forecasts scored against the mean real position in a band around the target."""
    t = forecasts_with_targets(forecasts)
    m = band_mean(t, cleaned.select("mmsi", "ts", "lat", "lon"), half_width_s)
    err = haversine_km("predicted_lat", "predicted_lon", "truth_lat", "truth_lon", radius_m)
    return m.select("mmsi", "base_ts", "horizon_min", "n_reports", "truth_lat", "truth_lon",
                    err.alias("error_km"))


def forecast_origins(forecasts: DataFrame, cleaned: DataFrame, horizon: int = 5) -> DataFrame:
    """Each vessel's first forecast time and its real position at exactly that time."""
    first = (forecasts.filter(F.col("horizon_min") == horizon)
             .groupBy("mmsi").agg(F.min("base_ts").alias("first_base_ts"))
             .withColumn("_key", pad_mmsi("mmsi")))
    real = cleaned.select(F.col("mmsi").alias("_key"), F.col("ts").alias("first_base_ts"),
                          "lat", "lon")
    return (first.join(real, ["_key", "first_base_ts"], "left")
            .select("mmsi", "first_base_ts", "lat", "lon"))


def accuracy_report(pairs: DataFrame) -> DataFrame:
    """Per horizon: errors per coordinate, fit (R2) and mean distance error."""
    ok = pairs.filter(F.col("predicted_lat").isNotNull() & F.col("predicted_lon").isNotNull()
                      & F.col("actual_lat").isNotNull() & F.col("actual_lon").isNotNull())
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in ("lat", "lon"):
        e = F.col(f"predicted_{c}") - F.col(f"actual_{c}")
        aggs += [F.avg(e * e).alias(f"mse_{c}"), F.avg(F.abs(e)).alias(f"mae_{c}"),
                 F.sum(e * e).alias(f"_sse_{c}"),
                 (F.var_pop(f"actual_{c}") * F.count(F.lit(1))).alias(f"_sst_{c}")]
    aggs.append(F.avg("error_km").alias("mean_error_km"))
    g = ok.groupBy("horizon_min").agg(*aggs)
    out = []
    for c in ("lat", "lon"):
        out += [F.col(f"mse_{c}"), F.sqrt(F.col(f"mse_{c}")).alias(f"rmse_{c}"), F.col(f"mae_{c}"),
                F.when(F.col(f"_sst_{c}") > 0,
                       1 - F.col(f"_sse_{c}") / F.col(f"_sst_{c}")).alias(f"r2_{c}")]
    return g.select("horizon_min", F.col("n").cast("bigint"), *out, "mean_error_km")

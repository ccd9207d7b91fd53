"""Map and API exports: GeoJSON tracks, nested forecasts, typed JSON records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.functions.codes import pad_mmsi
from seawake.operators.tracks import DEFAULT_CHUNK_S, chunk_of

JSON_OPTIONS = {"ignoreNullFields": "false"}


def tracks_geojson(df: DataFrame, chunk_s: int = DEFAULT_CHUNK_S) -> DataFrame:
    """One LineString feature per vessel with at least two reports.

    Coordinates are [lon, lat] pairs in time order.  They are sorted per
    (vessel, day) first, so the sort is spread over many tasks, then the
    day pieces are joined in day order; only the final line itself is one
    row per vessel, as the feature requires.
    """
    pts = df.select("mmsi", "ts", "id", "lat", "lon").withColumn("_chunk", chunk_of("ts", chunk_s))
    pieces = (pts.groupBy("mmsi", "_chunk").agg(
        F.sort_array(F.collect_list(F.struct("ts", "id", "lon", "lat"))).alias("_p"),
        F.count(F.lit(1)).alias("_n"),
        F.min("ts").alias("_start"), F.max("ts").alias("_end"),
        F.min("lat").alias("_min_lat"), F.max("lat").alias("_max_lat"),
        F.min("lon").alias("_min_lon"), F.max("lon").alias("_max_lon")))
    whole = pieces.groupBy("mmsi").agg(
        F.sort_array(F.collect_list(F.struct("_chunk", "_p"))).alias("_pieces"),
        F.sum("_n").alias("_n"),
        F.min("_start").alias("start_ts"), F.max("_end").alias("end_ts"),
        F.min("_min_lat").alias("min_lat"), F.max("_max_lat").alias("max_lat"),
        F.min("_min_lon").alias("min_lon"), F.max("_max_lon").alias("max_lon"))
    whole = whole.filter(F.col("_n") >= 2)
    coords = F.transform(F.flatten(F.transform("_pieces", lambda p: p["_p"])),
                         lambda s: F.array(s["lon"], s["lat"]))
    out = whole.withColumn("coordinates", coords)
    feature = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("LineString").alias("type"), F.col("coordinates")).alias("geometry"),
        F.struct(F.col("mmsi"),
                 F.date_format("start_ts", "yyyy-MM-dd HH:mm:ss").alias("start"),
                 F.date_format("end_ts", "yyyy-MM-dd HH:mm:ss").alias("end")).alias("properties")))
    return out.select("mmsi", "coordinates", "start_ts", "end_ts", "min_lat", "max_lat",
                      "min_lon", "max_lon", feature.alias("feature"))


def forecast_records(forecasts: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Nested forecast records per (vessel, issue time), predictions in horizon order.

    Each group holds one point per horizon, so the collected arrays are small.
    """
    f = forecasts.dropDuplicates()
    grouped = f.groupBy("mmsi", "base_ts").agg(F.sort_array(F.collect_list(F.struct(
        F.col("horizon_min").cast("int").alias("minutes"),
        F.col("predicted_lat").alias("lat"),
        F.col("predicted_lon").alias("lon")))).alias("predictions"))
    now = cleaned.select(F.col("mmsi").alias("_key"), F.col("ts").alias("base_ts"),
                         F.col("lat").alias("now_lat"), F.col("lon").alias("now_lon"))
    return (grouped.withColumn("_key", pad_mmsi("mmsi"))
            .join(now, ["_key", "base_ts"], "left")
            .select("mmsi", "base_ts", "now_lat", "now_lon", "predictions"))


def forecast_json(records: DataFrame) -> DataFrame:
    """The nested record as JSON text: {mmsi, now, predictions[]}."""
    return records.select(F.to_json(F.struct(
        F.col("mmsi").cast("string").alias("mmsi"),
        F.date_format("base_ts", "yyyy-MM-dd HH:mm:ss").alias("now"),
        F.struct(F.col("now_lat").alias("lat"), F.col("now_lon").alias("lon")).alias("position"),
        F.col("predictions")), JSON_OPTIONS).alias("json"))


def forecast_geojson(records: DataFrame) -> DataFrame:
    """Map features: a line from the current position through the forecasts,
    and one point per forecast carrying its minutes."""
    pred_pts = F.transform(F.filter("predictions", lambda p: p["lat"].isNotNull() & p["lon"].isNotNull()),
                           lambda p: F.array(p["lon"], p["lat"]))
    start = F.when(F.col("now_lat").isNotNull() & F.col("now_lon").isNotNull(),
                   F.array(F.array(F.col("now_lon"), F.col("now_lat")))).otherwise(
        F.array().cast("array<array<double>>"))
    line = F.to_json(F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("LineString").alias("type"), F.concat(start, pred_pts).alias("coordinates")).alias("geometry"),
        F.struct(F.col("mmsi").cast("string").alias("mmsi"),
                 F.date_format("base_ts", "yyyy-MM-dd HH:mm:ss").alias("now")).alias("properties")))
    points = F.transform(F.filter("predictions", lambda p: p["lat"].isNotNull() & p["lon"].isNotNull()),
                         lambda p: F.to_json(F.struct(
                             F.lit("Feature").alias("type"),
                             F.struct(F.lit("Point").alias("type"),
                                      F.array(p["lon"], p["lat"]).alias("coordinates")).alias("geometry"),
                             F.struct(F.col("mmsi").cast("string").alias("mmsi"),
                                      p["minutes"].alias("minutes")).alias("properties"))))
    return records.select(F.explode(F.concat(F.array(line), points)).alias("feature"))


def message_records(rows: DataFrame) -> DataFrame:
    """Typed JSON per report: integers for id and status, floats for kinematics."""
    rec = F.struct(
        F.col("id").cast("bigint").alias("id"),
        F.col("mmsi").cast("string").alias("MMSI"),
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("BaseDateTime"),
        F.col("lat").cast("double").alias("LAT"),
        F.col("lon").cast("double").alias("LON"),
        F.col("sog").cast("double").alias("SOG"),
        F.col("cog").cast("double").alias("COG"),
        F.col("heading").cast("double").alias("HEADING"),
        F.col("status").cast("int").alias("status"),
        F.col("draft").cast("double").alias("Draft"))
    return rows.select("id", F.to_json(rec, JSON_OPTIONS).alias("record"))

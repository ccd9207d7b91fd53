"""Jobs scoring stored forecasts and exporting tracks, forecasts and records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seawake.functions.geo import MEAN_RADIUS_M
from seawake.operators import exports, temporal_joins as tj
from seawake.operators.vessels import recent_messages
from seawake.plans.common import CLEANED_CTE, cleaned_messages, haversine_sql, stored_messages, typed_messages
from seawake.session import work_dir
from seawake.sources.store import write_text_lines
from seawake.sources.tables import read_table


def _forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "position_forecasts")


def forecast_error_asof_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tj.forecast_error_asof(_forecasts(spark, data_dir), stored_messages(spark, data_dir, "lat", "lon"))


def forecast_error_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tj.forecast_error_window(_forecasts(spark, data_dir), stored_messages(spark, data_dir, "lat", "lon"))


def forecast_origins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tj.forecast_origins(_forecasts(spark, data_dir), cleaned_messages(spark, data_dir))


def forecast_accuracy_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = tj.forecast_error_asof(_forecasts(spark, data_dir), stored_messages(spark, data_dir, "lat", "lon"))
    return tj.accuracy_report(pairs)


def tracks_geojson_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one GeoJSON feature per vessel track (one per line) and return the tracks."""
    tracks = exports.tracks_geojson(cleaned_messages(spark, data_dir))
    path = work_dir(spark, "tracks_geojson")
    tracks.write.mode("overwrite").parquet(path + "/table")
    written = spark.read.parquet(path + "/table")
    write_text_lines(written, "feature", path + "/features")
    return written


def forecast_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write nested forecast records and their map features; return the records."""
    records = exports.forecast_records(_forecasts(spark, data_dir), cleaned_messages(spark, data_dir))
    path = work_dir(spark, "forecast_json")
    records.write.mode("overwrite").parquet(path + "/table")
    written = spark.read.parquet(path + "/table")
    write_text_lines(exports.forecast_json(written), "json", path + "/records")
    write_text_lines(exports.forecast_geojson(written), "feature", path + "/features")
    return written


def messages_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 1000 newest stored reports as JSON lines; return (id, record)."""
    rows = exports.message_records(recent_messages(typed_messages(spark, data_dir), 1000))
    path = work_dir(spark, "messages_json")
    rows.write.mode("overwrite").parquet(path + "/table")
    written = spark.read.parquet(path + "/table")
    write_text_lines(written, "record", path + "/records")
    return written


# ---------------------------------------------------------------- reference SQL

_TARGETS = CLEANED_CTE + """,
fc AS (SELECT DISTINCT * FROM position_forecasts),
ft AS (
  SELECT *, base_ts + to_minutes(horizon_min) AS target,
         CASE WHEN length(CAST(mmsi AS VARCHAR)) >= 9 THEN CAST(mmsi AS VARCHAR)
              ELSE lpad(CAST(mmsi AS VARCHAR), 9, '0') END AS vkey
  FROM fc
)
"""

_ASOF = _TARGETS + f""",
cand AS (
  SELECT ft.mmsi, ft.base_ts, ft.horizon_min, ft.predicted_lat, ft.predicted_lon,
         c.ts AS actual_ts, c.lat AS actual_lat, c.lon AS actual_lon,
         abs(epoch_us(c.ts) - epoch_us(ft.target)) AS d
  FROM ft LEFT JOIN cleaned c
    ON c.mmsi = ft.vkey AND c.ts BETWEEN ft.target - INTERVAL 300 SECOND AND ft.target + INTERVAL 300 SECOND
),
best AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY mmsi, base_ts, horizon_min ORDER BY d NULLS LAST, actual_ts) = 1
),
pairs AS (
  SELECT mmsi, base_ts, horizon_min, predicted_lat, predicted_lon, actual_ts, actual_lat, actual_lon,
         {haversine_sql('predicted_lat', 'predicted_lon', 'actual_lat', 'actual_lon', MEAN_RADIUS_M)} AS error_km,
         (predicted_lat + actual_lat) / 2 AS mid_lat, (predicted_lon + actual_lon) / 2 AS mid_lon
  FROM best
)
"""

FORECAST_ERROR_ASOF_SQL = _ASOF + "SELECT * FROM pairs"

FORECAST_ERROR_WINDOW_SQL = _TARGETS + f""",
agg AS (
  SELECT ft.mmsi, ft.base_ts, ft.horizon_min, ft.predicted_lat, ft.predicted_lon,
         count(c.ts) AS n_reports, avg(c.lat) AS truth_lat, avg(c.lon) AS truth_lon
  FROM ft LEFT JOIN cleaned c
    ON c.mmsi = ft.vkey AND c.ts BETWEEN ft.target - INTERVAL 120 SECOND AND ft.target + INTERVAL 120 SECOND
  GROUP BY ALL
)
SELECT mmsi, base_ts, horizon_min, n_reports, truth_lat, truth_lon,
       {haversine_sql('predicted_lat', 'predicted_lon', 'truth_lat', 'truth_lon', MEAN_RADIUS_M)} AS error_km
FROM agg
"""

FORECAST_ORIGINS_SQL = _TARGETS + """,
firsts AS (SELECT mmsi, min(base_ts) AS first_base_ts, min(vkey) AS vkey FROM ft
           WHERE horizon_min = 5 GROUP BY mmsi)
SELECT f.mmsi, f.first_base_ts, c.lat, c.lon
FROM firsts f LEFT JOIN cleaned c ON c.mmsi = f.vkey AND c.ts = f.first_base_ts
"""

FORECAST_ACCURACY_REPORT_SQL = _ASOF + """,
ok AS (SELECT * FROM pairs WHERE predicted_lat IS NOT NULL AND predicted_lon IS NOT NULL
       AND actual_lat IS NOT NULL AND actual_lon IS NOT NULL)
SELECT horizon_min, count(*) AS n,
       avg((predicted_lat - actual_lat) ^ 2) AS mse_lat, sqrt(avg((predicted_lat - actual_lat) ^ 2)) AS rmse_lat,
       avg(abs(predicted_lat - actual_lat)) AS mae_lat,
       CASE WHEN var_pop(actual_lat) > 0
            THEN 1 - sum((predicted_lat - actual_lat) ^ 2) / (var_pop(actual_lat) * count(*)) END AS r2_lat,
       avg((predicted_lon - actual_lon) ^ 2) AS mse_lon, sqrt(avg((predicted_lon - actual_lon) ^ 2)) AS rmse_lon,
       avg(abs(predicted_lon - actual_lon)) AS mae_lon,
       CASE WHEN var_pop(actual_lon) > 0
            THEN 1 - sum((predicted_lon - actual_lon) ^ 2) / (var_pop(actual_lon) * count(*)) END AS r2_lon,
       avg(error_km) AS mean_error_km
FROM ok GROUP BY horizon_min
"""

FORECAST_JSON_SQL = _TARGETS + """
SELECT ft.mmsi, ft.base_ts, c.lat AS now_lat, c.lon AS now_lon,
       list({'minutes': ft.horizon_min, 'lat': ft.predicted_lat, 'lon': ft.predicted_lon}
            ORDER BY ft.horizon_min) AS predictions
FROM ft LEFT JOIN cleaned c ON c.mmsi = ft.vkey AND c.ts = ft.base_ts
GROUP BY ft.mmsi, ft.base_ts, c.lat, c.lon
"""

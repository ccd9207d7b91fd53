"""Jobs on voyages, port occupancy, daily activity and encounters at sea."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seawake.functions.geo import EQUATORIAL_RADIUS_M
from seawake.operators import encounters, voyages
from seawake.operators.port_detection import detect_ports, port_stays
from seawake.plans.common import CLEANED_CTE, cleaned_messages, haversine_sql, stored_messages
from seawake.sources.store import materialize


def _reports_and_stays(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    reports = stored_messages(spark, data_dir, "lat", "lon", "sog", "status")
    return reports, port_stays(reports, materialize(spark, detect_ports(reports), "detected_ports"))


def vessel_voyages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return voyages.vessel_voyages(*_reports_and_stays(spark, data_dir))


def port_occupancy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return voyages.port_occupancy(_reports_and_stays(spark, data_dir)[1])


def daily_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return voyages.daily_activity(stored_messages(spark, data_dir, "lat", "lon", "sog"))


def vessel_encounters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return encounters.vessel_encounters(stored_messages(spark, data_dir, "lat", "lon", "sog"))


DAILY_ACTIVITY_SQL = CLEANED_CTE + f""",
ways AS (
  SELECT mmsi, sog, epoch_us(ts) AS t0, coalesce(epoch_us(lead(ts) OVER w), epoch_us(ts)) AS t1,
         coalesce({haversine_sql('lat', 'lon', 'lead(lat) OVER w', 'lead(lon) OVER w', EQUATORIAL_RADIUS_M)}, 0) / 1.852 AS nm
  FROM cleaned WINDOW w AS (PARTITION BY mmsi ORDER BY ts)
),
days AS (SELECT *, unnest(range(t0 // 86400000000, t1 // 86400000000 + 1)) AS d FROM ways),
parts AS (
  SELECT *, (least(t1, (d + 1) * 86400000000) - greatest(t0, d * 86400000000)) / 3.6e9 AS h,
         CASE WHEN t1 - t0 > 3600000000 THEN 'silent' WHEN sog > 1 THEN 'moving' ELSE 'still' END AS state
  FROM days
)
SELECT mmsi, DATE '1970-01-01' + CAST(d AS INTEGER) AS day, count(*) FILTER (t0 // 86400000000 = d) AS reports,
       coalesce(sum(h) FILTER (state = 'moving'), 0) AS moving_h, coalesce(sum(h) FILTER (state = 'still'), 0) AS still_h,
       coalesce(sum(h) FILTER (state = 'silent'), 0) AS silent_h,
       coalesce(sum(nm * h * 3.6e9 / (t1 - t0)) FILTER (state <> 'still' AND t1 > t0), 0) AS dist_nm
FROM parts GROUP BY mmsi, d
"""

VESSEL_ENCOUNTERS_SQL = CLEANED_CTE + f""",
moving AS (SELECT mmsi, ts, lat, lon, epoch_us(ts) AS t FROM cleaned WHERE sog > 1),
pairs AS (
  SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.ts AS ts_a, b.ts AS ts_b,
         {haversine_sql('a.lat', 'a.lon', 'b.lat', 'b.lon', EQUATORIAL_RADIUS_M)} / 1.852 AS nm
  FROM moving a JOIN moving b ON b.t BETWEEN a.t - 120000000 AND a.t + 120000000 AND a.mmsi < b.mmsi
)
SELECT mmsi_a, mmsi_b, CAST(ts_a AS DATE) AS day, count(*) AS meetings, min(nm) AS closest_nm,
       arg_min(ts_a, (nm, ts_a, ts_b)) AS ts_a, arg_min(ts_b, (nm, ts_a, ts_b)) AS ts_b
FROM pairs WHERE nm <= 5 GROUP BY mmsi_a, mmsi_b, CAST(pairs.ts_a AS DATE)
"""

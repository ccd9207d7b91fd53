"""Jobs over listed ports: tagging, ranking and port-traffic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seawake.functions.geo import EQUATORIAL_RADIUS_M
from seawake.operators.port_tagging import nearest_port, port_call_counts, top_ports
from seawake.plans.common import CLEANED_CTE, cleaned_messages, haversine_sql, ports_table
from seawake.sources.store import materialize


def tagged_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_port(cleaned_messages(spark, data_dir), ports_table(spark, data_dir))


def nearest_port_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned report with its nearest listed port and distance."""
    return tagged_reports(spark, data_dir).select(
        "id", "mmsi", "ts", "nearest_port_no", "dist_km", "port_name")


def top_ports_job(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The busiest listed ports by cleaned reports within 15 km."""
    return materialize(spark, top_ports(tagged_reports(spark, data_dir).select("port_name"), n), "top-ports")


def port_call_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed port: reports, vessels and moored reports within 15 km."""
    tagged = tagged_reports(spark, data_dir).select(
        "mmsi", "status", "nearest_port_no", "port_name")
    return port_call_counts(tagged, ports_table(spark, data_dir))


_DIST = haversine_sql("c.lat", "c.lon", "p.lat", "p.lon", EQUATORIAL_RADIUS_M)

# Nearest listed port of every cleaned report (ties to the lowest port_no).
NEAREST_PORT_SQL = CLEANED_CTE + f""",
pairs AS (
  SELECT c.id, c.mmsi, c.ts, c.status, p.port_no, p.port_name, {_DIST} AS d
  FROM cleaned c CROSS JOIN ports p
),
best AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY id ORDER BY d, port_no) = 1
),
tagged AS (
  SELECT id, mmsi, ts, status, port_no AS nearest_port_no, d AS dist_km,
         CASE WHEN d <= 15 THEN port_name END AS port_name
  FROM best
)
"""

NEAREST_PORT_RESULT_SQL = NEAREST_PORT_SQL + """
SELECT id, mmsi, ts, nearest_port_no, dist_km, port_name FROM tagged
"""

TOP_PORTS_SQL = NEAREST_PORT_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, port_name) AS INTEGER) AS rank,
       port_name, count(*) AS messages
FROM tagged WHERE port_name IS NOT NULL
GROUP BY port_name
ORDER BY messages DESC, port_name
LIMIT 10
"""

PORT_CALL_COUNTS_SQL = NEAREST_PORT_SQL + """
SELECT p.port_no, p.port_name,
       count(t.id) AS messages,
       count(DISTINCT t.mmsi) AS vessels,
       count(t.id) FILTER (WHERE t.status = 5) AS moored_messages
FROM ports p LEFT JOIN tagged t ON t.nearest_port_no = p.port_no AND t.port_name IS NOT NULL
GROUP BY p.port_no, p.port_name
"""

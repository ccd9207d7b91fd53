"""Jobs over vessel tracks: gaps, kinematics, segments, labels and sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seawake.functions.geo import EQUATORIAL_RADIUS_M
from seawake.operators import trajectory as tr
from seawake.plans.common import CLEANED_CTE, haversine_sql, stored_messages
from seawake.sources.store import materialize


def time_deltas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.time_deltas(stored_messages(spark, data_dir))


def kinematics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.kinematics(stored_messages(spark, data_dir, "lat", "lon"))


def moving_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.moving_segments(stored_messages(spark, data_dir, "lat", "lon", "sog"))


def speed_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.speed_check(tr.moving_segments(stored_messages(spark, data_dir, "lat", "lon", "sog")))


def gap_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.fill_gaps(stored_messages(spark, data_dir, *tr.LAG_COLS))


def horizon_interpolation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.interpolate_horizons(stored_messages(spark, data_dir, "lat", "lon"))


def label_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.label_coverage(tr.interpolate_horizons(stored_messages(spark, data_dir, "lat", "lon")))


def horizon_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled table and return it."""
    return materialize(spark, tr.horizon_labels(stored_messages(spark, data_dir, *tr.LAG_COLS)),
                       "horizon_labels")


def lag_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lagged = tr.with_lags(stored_messages(spark, data_dir, *tr.LAG_COLS))
    return lagged.select("mmsi", "ts", "id",
                         *[f"{c}_{i}" for i in (1, 2) for c in tr.LAG_COLS])


def offset_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.label_by_offset(stored_messages(spark, data_dir, *tr.LAG_COLS))


def sequence_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.sequence_windows(stored_messages(spark, data_dir, *tr.LAG_COLS))


def vessel_track_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.vessel_track(stored_messages(spark, data_dir, *tr.LAG_COLS))


# ---------------------------------------------------------------- reference SQL

_W = "WINDOW w AS (PARTITION BY mmsi ORDER BY ts, id)"

TIME_DELTAS_SQL = CLEANED_CTE + f"""
SELECT mmsi, ts, id, date_diff('second', lag(ts) OVER w, ts) AS dt_s,
       date_diff('second', lag(ts) OVER w, ts) > 3600 AS gap_over_1h
FROM cleaned {_W}
"""

KINEMATICS_SQL = CLEANED_CTE + f""",
k1 AS (
  SELECT mmsi, ts, id,
         CAST(coalesce(date_diff('second', lag(ts) OVER w, ts), 0) AS DOUBLE) AS dt,
         coalesce(lat - lag(lat) OVER w, 0) AS dx,
         coalesce(lon - lag(lon) OVER w, 0) AS dy
  FROM cleaned {_W}
),
k2 AS (SELECT *, sqrt(dx * dx + dy * dy) / (dt + 0.000001) AS speed_calc FROM k1)
SELECT mmsi, ts, id, dt, dx, dy, speed_calc,
       coalesce(speed_calc - lag(speed_calc) OVER w, 0) AS accel
FROM k2 {_W}
"""

_SEG = CLEANED_CTE + f""",
mv AS (SELECT * FROM cleaned WHERE sog > 1),
pr AS (
  SELECT mmsi, ts AS ts_start, lead(ts) OVER w AS ts_end, lat, lon,
         lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2, sog
  FROM mv {_W}
),
sg AS (
  SELECT mmsi, ts_start, ts_end, date_diff('second', ts_start, ts_end) / 60.0 AS dt_min,
         {haversine_sql('lat', 'lon', 'lat2', 'lon2', EQUATORIAL_RADIUS_M)} * 1000.0 / 1852.0 AS dist_nm,
         sog
  FROM pr WHERE ts_end IS NOT NULL
),
segments AS (
  SELECT mmsi, ts_start, ts_end, dt_min, dist_nm, sog, dist_nm / (dt_min / 60.0) AS speed_calc
  FROM sg WHERE dt_min > 0 AND dt_min <= 30
)
"""

MOVING_SEGMENTS_SQL = _SEG + "SELECT * FROM segments"

SPEED_CHECK_SQL = _SEG + """
SELECT mmsi, ts_start, ts_end, sog AS sog_reported, speed_calc, speed_calc - sog AS diff_kn
FROM segments QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY dt_min, ts_start) = 1
"""

GAP_FILL_SQL = CLEANED_CTE + f""",
pr AS (
  SELECT mmsi, ts, lat, lon, lead(ts) OVER w AS ts2, lead(lat) OVER w AS lat2,
         lead(lon) OVER w AS lon2
  FROM cleaned {_W}
),
g AS (SELECT *, date_diff('second', ts, ts2) AS gap FROM pr WHERE date_diff('second', ts, ts2) > 3600),
gk AS (SELECT *, unnest(range(1, CAST(floor(gap / 900) AS BIGINT))) AS k FROM g)
SELECT mmsi, ts, id, lat, lon, false AS interpolated FROM cleaned
UNION ALL
SELECT mmsi, ts + to_seconds(900 * k), CAST(NULL AS BIGINT),
       lat + (lat2 - lat) * (900.0 * k / gap), lon + (lon2 - lon) * (900.0 * k / gap), true
FROM gk
"""


def _interp_cols() -> str:
    parts = []
    for h in (5, 10, 15):
        s = 60 * h
        parts.append(f"CASE WHEN d >= {s} THEN lat + ({s}.0 / d) * (lat2 - lat) END AS lat_{h}")
        parts.append(f"CASE WHEN d >= {s} THEN lon + ({s}.0 / d) * (lon2 - lon) END AS lon_{h}")
    return ",\n       ".join(parts)


_INTERP = CLEANED_CTE + f""",
nx AS (
  SELECT mmsi, ts, id, lat, lon, lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2,
         CAST(date_diff('second', ts, lead(ts) OVER w) AS DOUBLE) AS d
  FROM cleaned {_W}
),
interp AS (
  SELECT mmsi, ts, id,
       {_interp_cols()}
  FROM nx
)
"""

HORIZON_INTERPOLATION_SQL = _INTERP + "SELECT * FROM interp"

LABEL_COVERAGE_SQL = _INTERP + """
SELECT 5 AS horizon_min, count(*) AS rows, count(*) FILTER (WHERE lat_5 IS NOT NULL) AS labelled,
       count(DISTINCT mmsi) FILTER (WHERE lat_5 IS NOT NULL) AS vessels_labelled FROM interp
UNION ALL
SELECT 10, count(*), count(*) FILTER (WHERE lat_10 IS NOT NULL),
       count(DISTINCT mmsi) FILTER (WHERE lat_10 IS NOT NULL) FROM interp
UNION ALL
SELECT 15, count(*), count(*) FILTER (WHERE lat_15 IS NOT NULL),
       count(DISTINCT mmsi) FILTER (WHERE lat_15 IS NOT NULL) FROM interp
"""


def _label_frames() -> str:
    parts = []
    for h in (5, 10, 15):
        lo, hi = 60 * (h - 2) * 1000000, 60 * (h + 2) * 1000000
        parts.append(f"first({{'la': lat, 'lo': lon}}) OVER (PARTITION BY mmsi ORDER BY epoch_us(ts) "
                     f"RANGE BETWEEN {lo} FOLLOWING AND {hi} FOLLOWING) AS p{h}")
    return ",\n         ".join(parts)


_LABELS = CLEANED_CTE + f""",
lf AS (
  SELECT mmsi, ts, id, lat, lon, sog, cog, heading,
         {_label_frames()}
  FROM cleaned
),
labels AS (
  SELECT mmsi, ts, id, lat, lon, sog, cog, heading,
         p5.la AS lat_5, p5.lo AS lon_5, p10.la AS lat_10, p10.lo AS lon_10,
         p15.la AS lat_15, p15.lo AS lon_15
  FROM lf WHERE p5 IS NOT NULL AND p10 IS NOT NULL AND p15 IS NOT NULL
)
"""

HORIZON_LABELS_SQL = _LABELS + "SELECT * FROM labels"

LAG_FEATURES_SQL = CLEANED_CTE + f"""
SELECT mmsi, ts, id,
       lag(lat, 1) OVER w AS lat_1, lag(lon, 1) OVER w AS lon_1, lag(sog, 1) OVER w AS sog_1,
       lag(cog, 1) OVER w AS cog_1, lag(heading, 1) OVER w AS heading_1,
       lag(lat, 2) OVER w AS lat_2, lag(lon, 2) OVER w AS lon_2, lag(sog, 2) OVER w AS sog_2,
       lag(cog, 2) OVER w AS cog_2, lag(heading, 2) OVER w AS heading_2
FROM cleaned {_W}
"""

OFFSET_LABELS_SQL = CLEANED_CTE + f""",
o AS (
  SELECT mmsi, ts, id, lat, lon, sog, cog, heading,
         lag(lat, 1) OVER w AS lat_1, lag(lon, 1) OVER w AS lon_1, lag(sog, 1) OVER w AS sog_1,
         lag(cog, 1) OVER w AS cog_1, lag(heading, 1) OVER w AS heading_1,
         lag(lat, 2) OVER w AS lat_2, lag(lon, 2) OVER w AS lon_2, lag(sog, 2) OVER w AS sog_2,
         lag(cog, 2) OVER w AS cog_2, lag(heading, 2) OVER w AS heading_2,
         lead(lat, 4) OVER w AS target_lat_5, lead(lon, 4) OVER w AS target_lon_5,
         lead(lat, 9) OVER w AS target_lat_10, lead(lon, 9) OVER w AS target_lon_10,
         lead(lat, 14) OVER w AS target_lat_15, lead(lon, 14) OVER w AS target_lon_15
  FROM cleaned {_W}
)
SELECT * FROM o
WHERE lat_1 IS NOT NULL AND lon_1 IS NOT NULL AND sog_1 IS NOT NULL AND cog_1 IS NOT NULL
  AND heading_1 IS NOT NULL AND lat_2 IS NOT NULL AND lon_2 IS NOT NULL AND sog_2 IS NOT NULL
  AND cog_2 IS NOT NULL AND heading_2 IS NOT NULL
  AND target_lat_5 IS NOT NULL AND target_lon_5 IS NOT NULL AND target_lat_10 IS NOT NULL
  AND target_lon_10 IS NOT NULL AND target_lat_15 IS NOT NULL AND target_lon_15 IS NOT NULL
"""

SEQUENCE_WINDOWS_SQL = _LABELS + """,
comp AS (
  SELECT mmsi, ts, [lat, lon, sog, cog, heading] AS f,
         row_number() OVER (PARTITION BY mmsi ORDER BY ts, id) AS rn
  FROM cleaned
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND sog IS NOT NULL AND cog IS NOT NULL
    AND heading IS NOT NULL
),
lc AS (
  SELECT l.mmsi, l.ts, l.lat_5, l.lon_5,
         (SELECT max(c.rn) FROM comp c WHERE c.mmsi = l.mmsi AND c.ts < l.ts) AS r
  FROM labels l
)
SELECT lc.mmsi, lc.ts, list(c.f ORDER BY c.rn) AS features,
       lc.lat_5 AS target_lat, lc.lon_5 AS target_lon
FROM lc JOIN comp c ON c.mmsi = lc.mmsi AND c.rn BETWEEN lc.r - 9 AND lc.r
WHERE lc.r >= 10
GROUP BY lc.mmsi, lc.ts, lc.lat_5, lc.lon_5
"""

VESSEL_TRACK_SQL = CLEANED_CTE + f"""
SELECT mmsi, CAST(row_number() OVER w AS INTEGER) AS seq, ts, id, lat, lon, sog, cog, heading
FROM cleaned {_W}
"""

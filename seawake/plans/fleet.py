"""Jobs over the message table: typing, cleaning, exports and fleet profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seawake.operators import profiling, vessels
from seawake.operators.cleaning import cleaning_report, speed_band, with_dimensions
from seawake.operators.decode import decode_codes
from seawake.operators.registry import registry_audit
from seawake.plans.common import CLEANED_CTE, TYPED_MESSAGES_SQL, cleaned_messages, stored_messages, typed_messages
from seawake.schema import MESSAGES, NUMERIC_PROFILE_COLUMNS
from seawake.session import work_dir
from seawake.sources.store import materialize, read_csv, write_csv
from seawake.sources.tables import read_table


def normalize_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed message table and return it."""
    return materialize(spark, typed_messages(spark, data_dir), "typed_messages")


def clean_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table and its known-dimensions variant; return the first."""
    cleaned = materialize(spark, cleaned_messages(spark, data_dir), "cleaned_messages")
    materialize(spark, with_dimensions(cleaned), "cleaned_with_dimensions")
    return cleaned


def cleaning_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept, removed and distinct vessels per cleaning stage."""
    return cleaning_report(typed_messages(spark, data_dir))


def export_cleaned_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as CSV with a header; count what was written.

    The counts come from reading the files back with the message schema,
    so they confirm the round trip rather than restate the input.
    """
    path = work_dir(spark, "cleaned_csv")
    write_csv(cleaned_messages(spark, data_dir), path)
    back = read_csv(spark, path, MESSAGES)
    return back.agg(F.count(F.lit(1)).cast("bigint").alias("rows"),
                    F.count_distinct("mmsi").cast("bigint").alias("vessels"))


def decode_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned messages with ship-type and navigation-status descriptions."""
    cleaned = cleaned_messages(spark, data_dir).select("id", "mmsi", "ts", "vessel_type", "status")
    return decode_codes(cleaned, read_table(spark, data_dir, "code_lookup"))


def identifier_cardinality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.identifier_cardinality(typed_messages(spark, data_dir))


def fleet_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.fleet_mix(cleaned_messages(spark, data_dir))


def transceiver_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.transceiver_mix(cleaned_messages(spark, data_dir))


def value_counts_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(cleaned_messages(spark, data_dir).select("vessel_type"),
                                  "vessel_type")


def speed_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported speed in 5-knot right-closed bins from 0 to 40."""
    return profiling.histogram_breaks(cleaned_messages(spark, data_dir).select("sog"), "sog",
                                      [float(b) for b in range(0, 45, 5)])


def draft_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.draft_stats(cleaned_messages(spark, data_dir))


def vessel_extent_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.extent(cleaned_messages(spark, data_dir).select("mmsi", "lat", "lon"))


def traffic_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.traffic_density(cleaned_messages(spark, data_dir))


def speed_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.box_stats(cleaned_messages(spark, data_dir), "sog", "vessel_type")


def moving_speed_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-vessel count and median speed while moving (1 < sog < 50)."""
    moving = cleaned_messages(spark, data_dir).filter(speed_band("sog", 1, 50, "neither"))
    return (moving.groupBy("mmsi")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n"), F.median("sog").alias("sog_median")))


def sample_vessels_job(spark: SparkSession, data_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    return vessels.sample_keys(cleaned_messages(spark, data_dir), n, seed)


def type_class_crosstab_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.crosstab_cells(cleaned_messages(spark, data_dir),
                                    "vessel_type", "transceiver_class")


def vessel_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.vessel_profile(stored_messages(
        spark, data_dir, "vessel_type", "transceiver_class", "length", "width", "draft", "sog"))


def vessel_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-vessel summary table and return it."""
    return materialize(spark, vessels.vessel_summary(stored_messages(
        spark, data_dir, "vessel_type", "transceiver_class", "length", "width", "draft", "sog", "cog")),
                       "vessel_summary")


def latest_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.latest_position(cleaned_messages(spark, data_dir))


def recent_messages_job(spark: SparkSession, data_dir: str, limit=20) -> DataFrame:
    return vessels.recent_messages(typed_messages(spark, data_dir), limit)


def list_vessels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vessels.list_vessels(read_table(spark, data_dir, "vessel_registry"))


def registry_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry_audit(read_table(spark, data_dir, "vessel_registry"), cleaned_messages(spark, data_dir))


def vessel_card_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.vessel_card(cleaned_messages(spark, data_dir))


def profile_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_columns(stored_messages(spark, data_dir, *NUMERIC_PROFILE_COLUMNS), exact=True)


def profile_columns_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_columns(cleaned_messages(spark, data_dir), exact=False)


# ---------------------------------------------------------------- reference SQL

NORMALIZE_MESSAGES_SQL = TYPED_MESSAGES_SQL

CLEAN_MESSAGES_SQL = CLEANED_CTE + "SELECT * FROM cleaned"

CLEANING_REPORT_SQL = CLEANED_CTE + """,
raw AS (SELECT count(*) AS n,
               count(DISTINCT mmsi) + max(CASE WHEN mmsi IS NULL THEN 1 ELSE 0 END) AS v FROM typed),
st AS (
  SELECT 'raw' AS stage, n AS rows, v AS vessels FROM raw
  UNION ALL SELECT 'cleaned', count(*), count(DISTINCT mmsi) FROM cleaned
  UNION ALL SELECT 'cleaned_with_dimensions', count(*), count(DISTINCT mmsi) FROM cleaned
            WHERE length IS NOT NULL AND width IS NOT NULL
)
SELECT stage, rows, (SELECT n FROM raw) - rows AS rows_removed, vessels FROM st
"""

EXPORT_CLEANED_CSV_SQL = CLEANED_CTE + """
SELECT count(*) AS rows, count(DISTINCT mmsi) AS vessels FROM cleaned
"""

DECODE_CODES_SQL = CLEANED_CTE + """,
lk AS (
  SELECT code_set, trim(code_text) AS t, description FROM code_lookup
),
expanded AS (
  SELECT code_set, CAST(t AS INTEGER) AS code, description FROM lk
  WHERE regexp_full_match(t, '[0-9]+')
  UNION ALL
  SELECT code_set, CAST(unnest(range(CAST(split_part(t, '-', 1) AS INTEGER),
                                     CAST(split_part(t, '-', 2) AS INTEGER) + 1)) AS INTEGER),
         description
  FROM lk WHERE regexp_full_match(t, '[0-9]+-[0-9]+')
),
codes AS (SELECT code_set, code, min(description) AS description FROM expanded GROUP BY ALL)
SELECT c.id, c.mmsi, c.ts, c.vessel_type, c.status,
       st.description AS type_description, ns.description AS status_description
FROM cleaned c
LEFT JOIN codes st ON st.code_set = 'ship_type' AND st.code = c.vessel_type
LEFT JOIN codes ns ON ns.code_set = 'nav_status' AND ns.code = c.status
"""

IDENTIFIER_CARDINALITY_SQL = f"""
WITH typed AS ({TYPED_MESSAGES_SQL})
SELECT 'vessel_name' AS identifier,
       count(DISTINCT vessel_name) + max(CASE WHEN vessel_name IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       bool_or(vessel_name IS NULL) AS has_missing FROM typed
UNION ALL
SELECT 'mmsi', count(DISTINCT mmsi) + max(CASE WHEN mmsi IS NULL THEN 1 ELSE 0 END),
       bool_or(mmsi IS NULL) FROM typed
UNION ALL
SELECT 'imo', count(DISTINCT imo) + max(CASE WHEN imo IS NULL THEN 1 ELSE 0 END),
       bool_or(imo IS NULL) FROM typed
UNION ALL
SELECT 'call_sign', count(DISTINCT call_sign) + max(CASE WHEN call_sign IS NULL THEN 1 ELSE 0 END),
       bool_or(call_sign IS NULL) FROM typed
"""

_MEGA = ("CASE WHEN {c} BETWEEN 60 AND 69 THEN 'Passenger' WHEN {c} BETWEEN 70 AND 79 "
         "THEN 'Cargo' WHEN {c} BETWEEN 80 AND 89 THEN 'Tanker' END")

_MODES = """,
type_counts AS (
  SELECT mmsi, vessel_type AS v, count(*) AS n, min(id) AS first_id FROM cleaned
  WHERE vessel_type IS NOT NULL GROUP BY ALL
),
modal_type AS (
  SELECT mmsi, v AS vessel_type FROM type_counts
  QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY n DESC, first_id) = 1
),
class_counts AS (
  SELECT mmsi, transceiver_class AS v, count(*) AS n, min(id) AS first_id FROM cleaned
  WHERE transceiver_class IS NOT NULL GROUP BY ALL
),
modal_class AS (
  SELECT mmsi, v AS transceiver_class FROM class_counts
  QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY n DESC, first_id) = 1
)
"""

FLEET_MIX_SQL = CLEANED_CTE + _MODES + f"""
SELECT 'message' AS level, {_MEGA.format(c='vessel_type')} AS mega_type, count(*) AS count
FROM cleaned WHERE {_MEGA.format(c='vessel_type')} IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'vessel', {_MEGA.format(c='vessel_type')}, count(*)
FROM modal_type WHERE {_MEGA.format(c='vessel_type')} IS NOT NULL GROUP BY ALL
"""

TRANSCEIVER_MIX_SQL = CLEANED_CTE + _MODES + """
SELECT 'message' AS level, transceiver_class, count(*) AS count
FROM cleaned WHERE transceiver_class IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'vessel', transceiver_class, count(*) FROM modal_class GROUP BY ALL
"""

VALUE_COUNTS_TYPE_SQL = CLEANED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, vessel_type ASC NULLS LAST) AS INTEGER) AS rank,
       vessel_type, count(*) AS count
FROM cleaned GROUP BY vessel_type
"""

SPEED_HISTOGRAM_SQL = CLEANED_CTE + """,
bins AS (SELECT CAST(i AS INTEGER) AS bin, 5.0 * i AS bin_lo, 5.0 * i + 5 AS bin_hi FROM range(8) t(i)),
binned AS (
  SELECT CASE WHEN sog <= 5 THEN 0 ELSE CAST(ceil(sog / 5) AS INTEGER) - 1 END AS bin
  FROM cleaned WHERE sog >= 0 AND sog <= 40
)
SELECT b.bin_lo, b.bin_hi, count(x.bin) AS count
FROM bins b LEFT JOIN binned x ON x.bin = b.bin GROUP BY b.bin_lo, b.bin_hi
"""

DRAFT_STATS_SQL = CLEANED_CTE + """
SELECT 'all' AS scope, CAST(NULL AS INTEGER) AS vessel_type, avg(draft) AS mean_draft,
       count(*) AS n, CAST(NULL AS INTEGER) AS rank
FROM cleaned WHERE draft > 0
UNION ALL
SELECT 'type', vessel_type, avg(draft), count(*),
       CAST(row_number() OVER (ORDER BY avg(draft) DESC, vessel_type) AS INTEGER)
FROM cleaned WHERE draft > 0 AND vessel_type IS NOT NULL GROUP BY vessel_type
"""

VESSEL_EXTENT_SQL = CLEANED_CTE + """
SELECT mmsi, avg(lat) AS mean_lat, avg(lon) AS mean_lon, min(lat) AS min_lat, max(lat) AS max_lat,
       min(lon) AS min_lon, max(lon) AS max_lon, count(*) AS n
FROM cleaned GROUP BY ROLLUP (mmsi)
"""

TRAFFIC_DENSITY_SQL = CLEANED_CTE + """
SELECT CAST(floor(lat * 10) AS INTEGER) AS cell_lat, CAST(floor(lon * 10) AS INTEGER) AS cell_lon,
       count(*) AS messages, count(DISTINCT mmsi) AS vessels
FROM cleaned GROUP BY ALL
"""

SPEED_BOX_STATS_SQL = CLEANED_CTE + """,
d AS (SELECT vessel_type, sog FROM cleaned WHERE vessel_type IS NOT NULL AND sog IS NOT NULL),
q AS (
  SELECT vessel_type, count(*) AS n, quantile_cont(sog, 0.25) AS q1, quantile_cont(sog, 0.5) AS median,
         quantile_cont(sog, 0.75) AS q3
  FROM d GROUP BY vessel_type
)
SELECT q.vessel_type, q.n, q.q1, q.median, q.q3,
       min(d.sog) FILTER (WHERE d.sog >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(d.sog) FILTER (WHERE d.sog <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE d.sog < q.q1 - 1.5 * (q.q3 - q.q1) OR d.sog > q.q3 + 1.5 * (q.q3 - q.q1))
         AS outliers
FROM q JOIN d USING (vessel_type)
GROUP BY q.vessel_type, q.n, q.q1, q.median, q.q3
"""

MOVING_SPEED_PROFILE_SQL = CLEANED_CTE + """
SELECT mmsi, count(*) AS n, median(sog) AS sog_median
FROM cleaned WHERE sog > 1 AND sog < 50 GROUP BY mmsi
"""

TYPE_CLASS_CROSSTAB_SQL = CLEANED_CTE + """,
both_known AS (SELECT vessel_type, transceiver_class FROM cleaned
               WHERE vessel_type IS NOT NULL AND transceiver_class IS NOT NULL),
types AS (SELECT DISTINCT vessel_type FROM both_known),
classes AS (SELECT DISTINCT transceiver_class FROM both_known)
SELECT t.vessel_type, c.transceiver_class, count(b.vessel_type) AS count
FROM types t CROSS JOIN classes c
LEFT JOIN both_known b ON b.vessel_type = t.vessel_type AND b.transceiver_class = c.transceiver_class
GROUP BY ALL
"""

VESSEL_PROFILE_SQL = CLEANED_CTE + _MODES + """
SELECT s.mmsi, t.vessel_type, c.transceiver_class, median(s.length) AS length,
       median(s.width) AS width, median(s.draft) AS draft, median(s.sog) AS sog_median
FROM cleaned s LEFT JOIN modal_type t USING (mmsi) LEFT JOIN modal_class c USING (mmsi)
GROUP BY s.mmsi, t.vessel_type, c.transceiver_class
"""

VESSEL_SUMMARY_SQL = CLEANED_CTE + _MODES + """
SELECT s.mmsi, min(s.ts) AS first_ts, max(s.ts) AS last_ts, count(*) AS n_messages,
       t.vessel_type, c.transceiver_class,
       median(s.length) AS length_median, median(s.width) AS width_median,
       avg(s.draft) AS draft_mean, max(s.draft) AS draft_max,
       avg(s.sog) AS sog_mean, median(s.sog) AS sog_median, max(s.sog) AS sog_max,
       stddev_samp(s.cog) AS cog_sd
FROM cleaned s LEFT JOIN modal_type t USING (mmsi) LEFT JOIN modal_class c USING (mmsi)
GROUP BY s.mmsi, t.vessel_type, c.transceiver_class
"""

LATEST_POSITION_SQL = CLEANED_CTE + """
SELECT mmsi, ts, id, lat, lon, sog, cog FROM cleaned
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY ts DESC, id DESC) = 1
"""

RECENT_MESSAGES_SQL = f"""
WITH typed AS ({TYPED_MESSAGES_SQL}),
once AS (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY id) = 1)
SELECT CAST(row_number() OVER (ORDER BY id DESC) AS INTEGER) AS rank,
       id, mmsi, ts, lat, lon, sog, cog, heading, status, draft
FROM once ORDER BY id DESC LIMIT 20
"""

LIST_VESSELS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lower(vessel_name), vessel_name, mmsi) AS INTEGER) AS rank,
       CAST((row_number() OVER (ORDER BY lower(vessel_name), vessel_name, mmsi) - 1) // 10 + 1
            AS INTEGER) AS page,
       mmsi, vessel_name, imo, call_sign, length, width, transceiver_class
FROM vessel_registry
"""

_VTXT = ("CASE WHEN {c} = floor({c}) THEN CAST(CAST({c} AS BIGINT) AS VARCHAR) "
         "ELSE CAST({c} AS VARCHAR) END")

VESSEL_CARD_SQL = CLEANED_CTE + f""",
pairs AS (
  SELECT mmsi, 'imo' AS field, imo AS value FROM cleaned
  UNION ALL SELECT mmsi, 'call_sign', call_sign FROM cleaned
  UNION ALL SELECT mmsi, 'vessel_type', CAST(vessel_type AS VARCHAR) FROM cleaned
  UNION ALL SELECT mmsi, 'length', {_VTXT.format(c='length')} FROM cleaned
  UNION ALL SELECT mmsi, 'width', {_VTXT.format(c='width')} FROM cleaned
  UNION ALL SELECT mmsi, 'draft', {_VTXT.format(c='draft')} FROM cleaned
  UNION ALL SELECT mmsi, 'cargo', CAST(cargo AS VARCHAR) FROM cleaned
  UNION ALL SELECT mmsi, 'transceiver_class', transceiver_class FROM cleaned
)
SELECT mmsi, field, value, count(*) AS reports FROM pairs GROUP BY ALL
"""


def _profile_sql(exact: bool = True) -> str:
    parts = []
    for c in ("lat", "lon", "sog", "cog", "heading", "length", "width", "draft"):
        parts.append(
            f"SELECT '{c}' AS column_name, count({c}) AS n, count(*) - count({c}) AS missing, "
            f"avg({c}) AS mean, stddev_samp({c}) AS sd, min({c}) AS min, "
            f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
            f"quantile_cont({c}, 0.75) AS q3, max({c}) AS max FROM cleaned")
    return CLEANED_CTE + "\nUNION ALL\n".join(parts)


PROFILE_COLUMNS_SQL = _profile_sql()

"""Shared inputs of the end-to-end jobs.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the source
tables, and derives what it needs from them: the typed message table, the
cleaned table, and so on.  The SQL constants restate, for DuckDB over the
same tables, what the typed and cleaned tables are; the per-job SQL in the
other modules builds on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seawake.operators.cleaning import clean_messages, normalize_messages
from seawake.sources.store import materialize
from seawake.sources.tables import read_table


def typed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed normalised to the typed message table."""
    return normalize_messages(read_table(spark, data_dir, "ais_messages"))


def cleaned_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned message table."""
    return clean_messages(typed_messages(spark, data_dir))


def stored_messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The keys and given columns of the cleaned table, written once.

    Jobs that use the reports more than once start from this table, so that the
    feed is read and cleaned a single time.
    """
    kept = dict.fromkeys(["mmsi", "ts", "id", *columns])
    return materialize(spark, cleaned_messages(spark, data_dir).select(*kept), "cleaned_columns")


def ports_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ports")


# White space trimmed from text (space, tab, newline, carriage return, form
# feed, vertical tab), as a DuckDB expression.
_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def _text(c: str) -> str:
    t = f"trim({c}, {_WS})"
    return f"CASE WHEN {t} IN ('', '\\N', 'NA') THEN NULL ELSE {t} END"


def _code(c: str) -> str:
    t = f"({_text(c)})"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]{{1,9}}') THEN CAST({t} AS INTEGER) END"


# The typed message table (one row per raw row).
TYPED_MESSAGES_SQL = f"""
SELECT id,
       CASE WHEN mmsi IS NULL THEN NULL
            WHEN length(CAST(mmsi AS VARCHAR)) >= 9 THEN CAST(mmsi AS VARCHAR)
            ELSE lpad(CAST(mmsi AS VARCHAR), 9, '0') END AS mmsi,
       base_date_time AS ts, lat, lon, sog, cog, heading,
       {_text('vessel_name')} AS vessel_name,
       {_text('imo')} AS imo,
       {_text('call_sign')} AS call_sign,
       {_code('vessel_type')} AS vessel_type,
       {_code('status')} AS status,
       length, width, draft,
       {_code('cargo')} AS cargo,
       {_text('transceiver_class')} AS transceiver_class
FROM ais_messages
"""

# CTEs `typed` and `cleaned`; a query appends ", more AS (...) SELECT ...".
CLEANED_CTE = f"""
WITH typed AS ({TYPED_MESSAGES_SQL}),
first_per_key AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY mmsi, ts ORDER BY id) = 1
),
cleaned AS (
  SELECT id, mmsi, ts, lat, lon, sog,
         CASE WHEN cog < 360 THEN cog END AS cog,
         CASE WHEN heading < 360 THEN heading END AS heading,
         vessel_name, imo, call_sign, vessel_type,
         coalesce(status, 15) AS status,
         length, width, draft, cargo, transceiver_class
  FROM first_per_key
  WHERE mmsi IS NOT NULL AND ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
    AND sog <= 40 AND lat BETWEEN 20 AND 32 AND lon BETWEEN -110 AND -70
)
"""

CLEANED_MESSAGES_SQL = CLEANED_CTE + "SELECT * FROM cleaned"


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str, radius_m: float) -> str:
    """Great-circle distance in km as a DuckDB expression."""
    a = (f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + "
         f"cos(radians({lat1})) * cos(radians({lat2})) * "
         f"pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))")
    return f"({2.0 * radius_m / 1000.0} * asin(sqrt(CASE WHEN {a} > 1.0 THEN 1.0 ELSE {a} END)))"

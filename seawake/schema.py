"""Canonical schemas and column names.

The raw feed (``ais_messages``) carries text for the coded columns and a
bigint MMSI; the typed message table used by every job has the columns below.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_MESSAGES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("mmsi", T.LongType()),
    T.StructField("base_date_time", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("sog", T.DoubleType()),
    T.StructField("cog", T.DoubleType()),
    T.StructField("heading", T.DoubleType()),
    T.StructField("vessel_name", T.StringType()),
    T.StructField("imo", T.StringType()),
    T.StructField("call_sign", T.StringType()),
    T.StructField("vessel_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("width", T.DoubleType()),
    T.StructField("draft", T.DoubleType()),
    T.StructField("cargo", T.StringType()),
    T.StructField("transceiver_class", T.StringType()),
])

MESSAGES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("mmsi", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("sog", T.DoubleType()),
    T.StructField("cog", T.DoubleType()),
    T.StructField("heading", T.DoubleType()),
    T.StructField("vessel_name", T.StringType()),
    T.StructField("imo", T.StringType()),
    T.StructField("call_sign", T.StringType()),
    T.StructField("vessel_type", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("width", T.DoubleType()),
    T.StructField("draft", T.DoubleType()),
    T.StructField("cargo", T.IntegerType()),
    T.StructField("transceiver_class", T.StringType()),
])

MESSAGE_COLUMNS = [f.name for f in MESSAGES.fields]
TEXT_COLUMNS = ["vessel_name", "imo", "call_sign", "transceiver_class"]
CODE_COLUMNS = ["vessel_type", "status", "cargo"]
NUMERIC_PROFILE_COLUMNS = ["lat", "lon", "sog", "cog", "heading", "length", "width", "draft"]

PORTS = T.StructType([
    T.StructField("port_no", T.IntegerType()),
    T.StructField("port_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

VESSEL_REGISTRY = T.StructType([
    T.StructField("mmsi", T.LongType()),
    T.StructField("vessel_name", T.StringType()),
    T.StructField("imo", T.StringType()),
    T.StructField("call_sign", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("width", T.DoubleType()),
    T.StructField("transceiver_class", T.StringType()),
    T.StructField("vessel_type", T.IntegerType()),
    T.StructField("draft", T.DoubleType()),
    T.StructField("registered_at", T.TimestampType()),
])

PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FORECASTS = T.StructType([
    T.StructField("mmsi", T.LongType()),
    T.StructField("base_ts", T.TimestampType()),
    T.StructField("horizon_min", T.IntegerType()),
    T.StructField("predicted_lat", T.DoubleType()),
    T.StructField("predicted_lon", T.DoubleType()),
])

TYPE_PREDICTIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("mmsi", T.LongType()),
    T.StructField("predicted_type", T.IntegerType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("probabilities", T.ArrayType(T.DoubleType())),
])

CODE_LOOKUP = T.StructType([
    T.StructField("code_set", T.StringType()),
    T.StructField("code_text", T.StringType()),
    T.StructField("description", T.StringType()),
])

TABLE_SCHEMAS = {
    "ais_messages": RAW_MESSAGES,
    "ports": PORTS,
    "vessel_registry": VESSEL_REGISTRY,
    "report_payloads": PAYLOADS,
    "vessel_payloads": PAYLOADS,
    "position_forecasts": FORECASTS,
    "type_predictions": TYPE_PREDICTIONS,
    "code_lookup": CODE_LOOKUP,
}

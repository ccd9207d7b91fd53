"""Decoding ship-type and navigation-status codes from the code lookup.

The lookup is expanded (range rows such as '1-19' stand for each code in the
range) and joined; Spark broadcasts it while it is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seawake.functions.codes import WHITE_SPACE


def expand_lookup(lookup: DataFrame) -> DataFrame:
    """(code_set, code int, description) with range rows expanded."""
    text = F.trim(F.col("code_text"), F.lit(WHITE_SPACE))
    lo = F.regexp_extract(text, r"^([0-9]+)\s*-\s*([0-9]+)$", 1)
    hi = F.regexp_extract(text, r"^([0-9]+)\s*-\s*([0-9]+)$", 2)
    codes = (F.when(lo != "", F.sequence(lo.cast("int"), hi.cast("int")))
             .when(text.rlike("^[0-9]+$"), F.array(text.cast("int"))))
    return (lookup.select("code_set", F.explode(codes).alias("code"), "description")
            .groupBy("code_set", "code").agg(F.min("description").alias("description")))


def decode_codes(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``type_description`` and ``status_description`` to messages."""
    expanded = expand_lookup(lookup)
    out = df
    for col, code_set, name in (("vessel_type", "ship_type", "type_description"),
                                ("status", "nav_status", "status_description")):
        codes = expanded.filter(F.col("code_set") == code_set).select(
            F.col("code").alias("_code"), F.col("description").alias(name))
        out = out.join(codes, F.col(col) == F.col("_code"), "left").drop("_code")
    return out

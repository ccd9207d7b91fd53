"""Comparing the vessel registry with what vessels report about themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seawake.functions.codes import WHITE_SPACE, pad_mmsi

TEXT_FIELDS = ("vessel_name", "imo", "call_sign", "transceiver_class")
AUDITED_FIELDS = ("vessel_name", "imo", "call_sign", "length", "width", "transceiver_class")


def _comparable(field: str) -> Column:
    """Text without case and padding; numbers as they are."""
    return F.lower(F.trim(F.col(field), F.lit(WHITE_SPACE + "@"))) if field in TEXT_FIELDS else F.col(field)


def registry_audit(registry: DataFrame, cleaned: DataFrame) -> DataFrame:
    """One row per registered or reporting vessel, with the registered details no report confirms.

    A detail counts as a mismatch only when some report gives a value for it; null,
    0 and empty text give none.  Reports are counted per distinct set of details
    before they meet the registry, so a busy vessel costs no more than another.
    """
    said = (cleaned.select("mmsi", *[_comparable(f).alias(f) for f in AUDITED_FIELDS])
            .groupBy("mmsi", *AUDITED_FIELDS).agg(F.count(F.lit(1)).alias("n")))
    held = registry.select(pad_mmsi("mmsi").alias("mmsi"), F.lit(True).alias("held"),
                           *[_comparable(f).alias(f"held_{f}") for f in AUDITED_FIELDS])

    def unconfirmed(field: str) -> Column:
        given = F.col(field).isNotNull() & (~F.col(field).isin("", "0") if field in TEXT_FIELDS else F.col(field) != 0)
        agrees = given & F.col(field).eqNullSafe(F.col(f"held_{field}"))
        return F.when(F.bool_or("held") & F.bool_or(given) & ~F.bool_or(agrees), F.lit(field))

    return said.join(held, "mmsi", "full").groupBy("mmsi").agg(
        F.coalesce(F.bool_or("held"), F.lit(False)).alias("registered"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("reports"),
        F.array_compact(F.array(*[unconfirmed(f) for f in AUDITED_FIELDS])).alias("mismatches"))

"""Vessels under way that came near each other.

Reports meet in cells of time, latitude and longitude.  One vessel's report stays in
its own cell; the other's goes to every cell within reach, mostly one or two in each
direction.  A cell covers a few minutes and a few miles, so it holds what fits on that
water however long the tables grow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seawake.functions.geo import EQUATORIAL_RADIUS_M, haversine_m
from seawake.operators.trajectory import NM_M

#: Cells are this many times as wide as the reach.
_CELL_REACHES = 2.0


def vessel_encounters(reports: DataFrame, max_nm: float = 5.0, max_s: int = 120, moving_sog: float = 1.0) -> DataFrame:
    """Per pair of vessels and UTC day: how many reports met, and the closest approach.

    Two reports meet at most ``max_s`` seconds and ``max_nm`` nautical miles apart.  The day
    is that of the report of ``mmsi_a``, the lower number.  Positions must lie away from the
    poles and the 180th meridian, as those of cleaned reports do.
    """
    angle = max_nm * NM_M / EQUATORIAL_RADIUS_M
    tall, long = math.degrees(angle) * _CELL_REACHES, max_s * 1_000_000 * int(_CELL_REACHES)
    # Meridians converge; the reach in longitude follows from the latitude of the report.
    reach_lon = F.degrees(F.asin(F.lit(math.sin(angle)) / F.cos(F.radians("lat")))) + 1e-9
    reach_lat = math.degrees(angle) + 1e-9
    moving = reports.filter(F.col("sog") > moving_sog).select("mmsi", F.unix_micros("ts").alias("us"), "ts", "lat", "lon")
    cell = lambda value, side: F.floor(value / side)

    def cells(value: Column, reach, side) -> Column:
        return F.explode(F.sequence(cell(value - reach, side), cell(value + reach, side)))

    here = moving.select(*[F.col(c).alias(f"{c}_a") for c in moving.columns], cell(F.col("us"), long).alias("ct"),
                         cell(F.col("lat"), tall).alias("cy"), cell(F.col("lon"), tall).alias("cx"))
    around = (moving.withColumn("ct", cells(F.col("us"), max_s * 1_000_000, long))
              .withColumn("cy", cells(F.col("lat"), reach_lat, tall)).withColumn("cx", cells(F.col("lon"), reach_lon, tall))
              .withColumnsRenamed({c: f"{c}_b" for c in moving.columns}))
    near = ((F.col("mmsi_a") < F.col("mmsi_b")) & (F.abs(F.col("us_a") - F.col("us_b")) <= max_s * 1_000_000)
            & (F.abs(F.col("lat_a") - F.col("lat_b")) <= reach_lat))
    met = (here.join(around, ["ct", "cy", "cx"]).filter(near)
           .withColumn("nm", haversine_m("lat_a", "lon_a", "lat_b", "lon_b") / NM_M).filter(F.col("nm") <= max_nm))
    day = F.date_from_unix_date(F.floor(F.col("us_a") / 86_400_000_000).cast("int"))
    return (met.groupBy("mmsi_a", "mmsi_b", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("meetings"), F.min(F.struct("nm", "ts_a", "ts_b")).alias("closest"))
            .select("mmsi_a", "mmsi_b", "day", "meetings", F.col("closest.nm").alias("closest_nm"), "closest.ts_a", "closest.ts_b"))

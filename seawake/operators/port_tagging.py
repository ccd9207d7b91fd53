"""Tagging reports with the nearest listed port.

The port list is a small dimension (ten rows here).  Rather than joining it,
it is collected once (after a size check) and inlined as a literal array, so
each report's nearest port is ``array_min`` over a ``transform`` of that
array: a narrow, map-only projection with no shuffle and no join.  The
list must hold at most ``max_inline_ports`` rows; the check runs before
anything is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seawake.functions.geo import EQUATORIAL_RADIUS_M

PORT_RADIUS_KM = 15.0
MAX_INLINE_PORTS = 2000


def _haversine_km_expr(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                       radius_m: float) -> Column:
    la1, lo1, la2, lo2 = F.radians(lat1), F.radians(lon1), F.radians(lat2), F.radians(lon2)
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    return F.lit(2.0 * radius_m / 1000.0) * F.asin(F.sqrt(F.when(a > 1.0, F.lit(1.0)).otherwise(a)))


def collect_ports(ports: DataFrame, max_ports: int = MAX_INLINE_PORTS) -> list[tuple]:
    """The port list as (port_no, port_name, lat, lon) tuples, size-checked."""
    rows = (ports.select("port_no", "port_name", "lat", "lon")
            .orderBy("port_no").limit(max_ports + 1).collect())
    if len(rows) > max_ports:
        raise ValueError(f"more than {max_ports} ports; the port list must be a small dimension")
    return [(int(r.port_no), r.port_name, float(r.lat), float(r.lon)) for r in rows]


def nearest_port(df: DataFrame, ports: DataFrame, max_km: float = PORT_RADIUS_KM,
                 radius_m: float = EQUATORIAL_RADIUS_M, lat: str = "lat", lon: str = "lon",
                 max_inline_ports: int = MAX_INLINE_PORTS) -> DataFrame:
    """Add ``nearest_port_no``, ``dist_km`` and ``port_name`` to every row.

    The nearest port is the one of least great-circle distance, ties to the
    lowest port_no; ``dist_km`` is always set and ``port_name`` only within
    ``max_km`` (inclusive).  No row is dropped.  A port list above
    ``max_inline_ports`` is refused rather than silently broadcast.
    """
    port_rows = collect_ports(ports, max_inline_ports)
    if not port_rows:
        return df.withColumns({
            "nearest_port_no": F.lit(None).cast("int"),
            "dist_km": F.lit(None).cast("double"),
            "port_name": F.lit(None).cast("string"),
        })
    arr = F.array(*[
        F.struct(F.lit(no).alias("no"), F.lit(name).alias("name"),
                 F.lit(plat).alias("lat"), F.lit(plon).alias("lon"))
        for no, name, plat, plon in port_rows
    ])
    best = F.array_min(F.transform(arr, lambda p: F.struct(
        _haversine_km_expr(F.col(lat), F.col(lon), p["lat"], p["lon"], radius_m).alias("d"),
        p["no"].alias("no"), p["name"].alias("name"))))
    out = df.withColumn("_best", F.when(F.col(lat).isNotNull() & F.col(lon).isNotNull(), best))
    return (out.withColumns({
        "nearest_port_no": F.col("_best.no").cast("int"),
        "dist_km": F.col("_best.d"),
        "port_name": F.when(F.col("_best.d") <= max_km, F.col("_best.name")),
    }).drop("_best"))


def top_ports(tagged: DataFrame, n: int = 10) -> DataFrame:
    """Busiest listed ports by number of reports within the port radius."""
    counts = (tagged.filter(F.col("port_name").isNotNull())
              .groupBy("port_name").agg(F.count(F.lit(1)).alias("messages")))
    top = counts.orderBy(F.desc("messages"), F.asc("port_name")).limit(n)
    w = Window.orderBy(F.desc("messages"), F.asc("port_name"))
    # The ranking window runs over at most n rows (after the limit).
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "port_name",
                      F.col("messages").cast("bigint").alias("messages"))


def port_call_counts(tagged: DataFrame, ports: DataFrame, moored_status: int = 5) -> DataFrame:
    """Per listed port: reports, distinct vessels and moored reports within the radius."""
    counts = (tagged.filter(F.col("nearest_port_no").isNotNull() & F.col("port_name").isNotNull())
              .groupBy(F.col("nearest_port_no").alias("port_no"))
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.count_distinct("mmsi").alias("vessels"),
                   F.count_if(F.col("status") == moored_status).alias("moored_messages")))
    return (ports.select("port_no", "port_name").join(counts, "port_no", "left")
            .select(F.col("port_no").cast("int"), "port_name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("messages", "vessels", "moored_messages")]))

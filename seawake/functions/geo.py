"""Geographic column expressions.

All are plain Spark expressions, so they stay inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radii in metres: the WGS84 equatorial radius used for port distances
# and segment lengths, and the mean radius used to score forecasts.
EQUATORIAL_RADIUS_M = 6378137.0
MEAN_RADIUS_M = 6371000.0

# Reference harbour point (lat, lon) for the planar port-distance feature.
HARBOUR_POINT = (29.352, -94.794)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EQUATORIAL_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere of the given radius."""
    la1, lo1, la2, lo2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    a = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    # Clamp rounding just above 1 before the arcsine; ``least`` would turn a
    # null into 1, so the clamp keeps nulls.
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(F.when(a > 1.0, F.lit(1.0)).otherwise(a)))


def haversine_km(lat1, lon1, lat2, lon2, radius_m: float = EQUATORIAL_RADIUS_M) -> Column:
    return haversine_m(lat1, lon1, lat2, lon2, radius_m) / F.lit(1000.0)


def planar_deg(lat1, lon1, lat2, lon2) -> Column:
    """Euclidean distance in degrees, treating (lat, lon) as plane coordinates."""
    return F.sqrt(F.pow(_col(lat1) - _col(lat2), 2) + F.pow(_col(lon1) - _col(lon2), 2))


def in_bbox(lat="lat", lon="lon", lat_range=(20.0, 32.0), lon_range=(-110.0, -70.0)) -> Column:
    """Inclusive geofence test; null coordinates are outside."""
    return (_col(lat).between(lat_range[0], lat_range[1])
            & _col(lon).between(lon_range[0], lon_range[1]))

"""Great-circle geometry as Spark column expressions.

Distances follow the haversine formula on a sphere of radius 6,371,000 m.
NULL handling matters because recorders drop fixes: a missing latitude on
either end makes the leg unknown (0 m), while a missing longitude alone
leaves the north-south component.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for all leg distances.
EARTH_RADIUS_M = 6371000.0


def coordinate_deltas(lat: Column, lon: Column, prev_lat: Column, prev_lon: Column) -> dict[str, Column]:
    """Previous position in radians and the differences to it, 0 when unknown."""
    lat_r, lon_r = F.radians(lat), F.radians(lon)
    prev_lat_r, prev_lon_r = F.radians(prev_lat), F.radians(prev_lon)
    return {
        "prev_lat_rad": prev_lat_r,
        "prev_lon_rad": prev_lon_r,
        "dlat_rad": F.coalesce(lat_r - prev_lat_r, F.lit(0.0)),
        "dlon_rad": F.coalesce(lon_r - prev_lon_r, F.lit(0.0)),
    }


def haversine_m(lat: Column, lon: Column, prev_lat: Column, prev_lon: Column) -> Column:
    """Metres between a point and its predecessor; 0 when the leg is unknown.

    ``a`` is capped at 1 so rounding near antipodes cannot produce NaN, and is 0
    for an unknown leg.  It is kept short: Spark writes out every use of it, and
    a JVM runs very long generated methods without compiling them.
    """
    lat_r, prev_lat_r = F.radians(lat), F.radians(prev_lat)
    d = coordinate_deltas(lat, lon, prev_lat, prev_lon)
    half_dlat, half_dlon = d["dlat_rad"] / 2.0, d["dlon_rad"] / 2.0
    a = F.pow(F.sin(half_dlat), 2.0) + F.cos(lat_r) * F.cos(prev_lat_r) * F.pow(F.sin(half_dlon), 2.0)
    a = F.least(F.coalesce(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(EARTH_RADIUS_M) * (2.0 * F.atan2(F.sqrt(a), F.sqrt(1.0 - a)))


def speed_kmh(distance_m: Column, dt_s: Column) -> Column:
    """Momentary speed; 0 when the time gap is unknown or zero."""
    return F.coalesce(F.try_divide(3.6 * distance_m, dt_s.cast("double")), F.lit(0.0))


def grid_cell(coordinate: Column, cells_per_degree: int) -> Column:
    """Integer grid index of a coordinate; negative values floor downwards."""
    return F.floor(coordinate * F.lit(float(cells_per_degree))).cast("bigint")

"""Legs between consecutive points: time gap, distance, speed, rest filter.

The first speed pass runs over each whole series; its speeds only decide
which points are at rest.  Dropping those points turns time spent standing
still into a gap, which the block logic then sees as a pause.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailspark.functions import coordinate_deltas, haversine_m, speed_kmh
from trailspark.operators.series import BUCKET, DEFAULT_BUCKET_SECONDS, SERIES_KEYS, previous_in_series, with_time_bucket


def leg_columns(prev: str) -> dict[str, Column]:
    """Gap, distance and speed from struct column ``prev`` (NULL = no predecessor)."""
    p = F.col(prev)
    dt = F.col("epoch_s") - p["epoch_s"]
    d_m = haversine_m(F.col("lat"), F.col("lon"), p["lat"], p["lon"])
    return {"dt": dt, "d_m": d_m, "speed_kmh": speed_kmh(d_m, dt)}


def first_speed_pass(points: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Gap, leg distance and km/h of every point against its series predecessor.

    Adds ``_bucket``, ``dt``, ``d_m``, ``speed_kmh`` and the struct ``_prev1``
    (previous epoch, latitude and longitude) for callers that need it.
    """
    # Dealt out once: the windows, carries and joins of every pass read this one shuffle, so
    # paths and times are parsed a single time.
    bucketed = with_time_bucket(points, bucket_seconds).repartition(BUCKET, *SERIES_KEYS)
    with_prev = previous_in_series(bucketed, ["epoch_s", "lat", "lon"], "_prev1")
    return with_prev.withColumns(leg_columns("_prev1"))


def coordinate_delta_columns(prev: str = "_prev1") -> dict[str, Column]:
    p = F.col(prev)
    return coordinate_deltas(F.col("lat"), F.col("lon"), p["lat"], p["lon"])


def rest_threshold(activity_type: Column, thresholds: Mapping[str, float]) -> Column:
    """Rest speed of each point's type as a literal CASE; NULL means no threshold."""
    expr = None
    for name, limit in sorted(thresholds.items()):
        if limit is None:
            continue
        cond = activity_type == F.lit(name)
        expr = F.when(cond, F.lit(float(limit))) if expr is None else expr.when(cond, F.lit(float(limit)))
    return F.lit(None).cast("double") if expr is None else expr


def drop_points_at_rest(speeds: DataFrame, thresholds: Mapping[str, float], speed_col: str = "speed_kmh") -> DataFrame:
    """Keep points whose type has no threshold or whose speed is not below it."""
    limit = rest_threshold(F.col("activity_type"), thresholds)
    return speeds.where(limit.isNull() | (F.col(speed_col) >= limit))

"""Column-level building blocks: time parsing, geometry, path parsing, ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailspark.functions.geo import EARTH_RADIUS_M, coordinate_deltas, grid_cell, haversine_m, speed_kmh
from trailspark.functions.paths import (
    catalog_activity_type,
    catalog_athlete,
    folder,
    loadable_athlete,
    loadable_file_name,
    loadable_path,
    matching_types,
)
from trailspark.functions.time import epoch_seconds, strip_blanks, utc_date, utc_year


def block_id(athlete: Column, activity_type: Column, seq: Column) -> Column:
    """``<athlete>_<lower-case type>_<block number>``; the athlete keeps its case."""
    return F.concat(athlete, F.lit("_"), F.lower(activity_type), F.lit("_"), seq.cast("string"))


__all__ = [
    "EARTH_RADIUS_M",
    "block_id",
    "catalog_activity_type",
    "catalog_athlete",
    "coordinate_deltas",
    "epoch_seconds",
    "folder",
    "grid_cell",
    "haversine_m",
    "loadable_athlete",
    "loadable_file_name",
    "loadable_path",
    "matching_types",
    "speed_kmh",
    "strip_blanks",
    "utc_date",
    "utc_year",
]

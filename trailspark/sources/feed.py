"""Loading decoded track points: flatten, tag with athlete and type, filter.

Both inputs of the library end up in one flat point schema:

``file_path, time, lat, lon, ele, atemp, cad, hr, stray_text``

The decoded feed (``track_points``) nests the sensors in a struct; the GPX
reader produces the flat columns directly.  Loading then keeps only paths of
the form ``gpx/<athlete>/<file>`` whose file name ends with ``<type>.gpx`` for
a requested type, tags athlete and type from the path, and (by default)
drops rows whose sensor wrapper carried stray text.  A file name matching
several requested types is loaded once per type, as a per-type loader would.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.functions import folder, loadable_file_name, loadable_path, matching_types

FLAT_COLUMNS = ("file_path", "time", "lat", "lon", "ele", "atemp", "cad", "hr", "stray_text")
LOADED_COLUMNS = ("file_path", "athlete", "activity_type", "time", "lat", "lon", "ele", "atemp", "cad", "hr")


def flatten_feed(track_points: DataFrame) -> DataFrame:
    """Pull the sensors out of ``extensions.track_point_extension``.

    A NULL wrapper at any level gives NULL sensors (field access on a NULL
    struct is NULL).
    """
    tpx = F.col("extensions.track_point_extension")
    return track_points.select(
        "file_path",
        "time",
        "lat",
        "lon",
        "ele",
        tpx["atemp"].alias("atemp"),
        tpx["cad"].alias("cad"),
        tpx["hr"].alias("hr"),
        tpx["value"].alias("stray_text"),
    )


def load_points(
    flat: DataFrame,
    types: Iterable[str],
    athletes: Iterable[str] | None = None,
    drop_stray_text: bool = True,
) -> DataFrame:
    """Tag and select points of the requested athletes and types.

    ``athletes`` empty or None means every discoverable athlete.  The result
    has ``LOADED_COLUMNS`` and is empty (but typed) when nothing matches.
    """
    types = list(types)
    wanted = [a for a in (athletes or [])]
    path = F.col("file_path")
    tagged = flat.where(loadable_path(path)).withColumn("athlete", F.coalesce(folder(path), F.lit("")))
    if wanted:
        tagged = tagged.where(F.col("athlete").isin(wanted))
    if drop_stray_text:
        tagged = tagged.where(F.col("stray_text").isNull())
    # Neither tag can be null, so joins on them have nothing to filter for.
    typed = tagged.withColumn("activity_type", F.explode(matching_types(loadable_file_name(path), types)))
    return typed.select(*LOADED_COLUMNS)

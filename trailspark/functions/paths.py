"""Athlete and activity type from stored object paths.

Activities are stored as ``gpx/<athlete>/<activity id>-<activity type>.gpx``
relative to a dataset root.  Athlete folders are made of ASCII letters,
digits, ``_`` and ``-``; anything else (spaces, dots, hidden or non-ASCII
folders) is not an athlete.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ATHLETE_CHARS = "A-Za-z0-9_-"

# gpx/<athlete>/<id>-<type>.gpx, the type being the text after the last hyphen.
CATALOG_PATH_PATTERN = rf"^gpx/([{ATHLETE_CHARS}]+)/[{ATHLETE_CHARS}]+-([A-Za-z0-9_]+)\.gpx$"

# gpx/<athlete>/<file> with exactly one folder level below gpx/.
LOADABLE_PATH_PATTERN = rf"^gpx/([{ATHLETE_CHARS}]+)/([^/]+)$"

ATHLETE_PATTERN = rf"^[{ATHLETE_CHARS}]+$"


def _group(path: Column, pattern: str, idx: int) -> Column:
    # Every group of these patterns matches at least one character, so an
    # empty extraction means the path does not have the form at all.
    return F.nullif(F.regexp_extract(path, pattern, idx), F.lit(""))


def catalog_athlete(path: Column) -> Column:
    """Athlete folder of a well-formed activity path, else NULL."""
    return _group(path, CATALOG_PATH_PATTERN, 1)


def catalog_activity_type(path: Column) -> Column:
    """Activity type written after the last hyphen of the file name, else NULL."""
    return _group(path, CATALOG_PATH_PATTERN, 2)


def loadable_athlete(path: Column) -> Column:
    """Athlete of a path one folder below gpx/, NULL for any other layout."""
    return _group(path, LOADABLE_PATH_PATTERN, 1)


def loadable_path(path: Column) -> Column:
    """Whether a path is one folder below gpx/, the folder being an athlete's."""
    return path.rlike(LOADABLE_PATH_PATTERN)


def loadable_file_name(path: Column) -> Column:
    """File name of a path (meaningful where ``loadable_athlete`` is not NULL)."""
    return F.substring_index(path, "/", -1)


def matching_types(file_name: Column, types: list[str]) -> Column:
    """Array of the requested types whose ``<type>.gpx`` ends the file name.

    The match is a case-sensitive suffix match, so ``9-VirtualRide.gpx``
    matches ``Ride`` as well as ``VirtualRide``.
    """
    if not types:
        return F.array().cast("array<string>")
    # A file name holds no slash, so no type that matches is taken for the mark of those that don't.
    matches = [F.when(file_name.endswith(f"{t}.gpx"), F.lit(t)).otherwise("/") for t in types]
    return F.array_remove(F.array(*matches), "/")


def folder(path: Column) -> Column:
    """Second '/'-separated part of a path (the athlete folder position)."""
    return F.split_part(path, F.lit("/"), F.lit(2))

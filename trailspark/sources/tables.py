"""Named Parquet tables under a dataset root: ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRACK_POINTS = "track_points"
GPX_FILES = "gpx_files"
ACTIVITY_TYPES = "activity_types"
CLUB_POINTS = "club_points"
SEGMENTS = "segments"

# Schema of the decoded point feed as delivered by the upload pipeline.
TRACK_POINTS_DDL = (
    "file_path string, lat double, lon double, ele double, time string, "
    "extensions struct<track_point_extension:struct<value:string,atemp:bigint,cad:bigint,hr:bigint>>, "
    "received_at timestamp"
)

# Schema of stored activity objects (one row per object under gpx/).
GPX_FILES_DDL = "file_path string, modified_at timestamp, size_bytes bigint, content binary"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


# Schema of the activity type reference table.
ACTIVITY_TYPES_DDL = "activity_type string, loaded_by_default boolean, rest_speed_kmh double"

# Schema of the named stretches that efforts are timed on.
SEGMENTS_DDL = "segment string, checkpoints array<struct<lat:double,lon:double>>"

KNOWN_SCHEMAS = {
    TRACK_POINTS: TRACK_POINTS_DDL,
    CLUB_POINTS: TRACK_POINTS_DDL,
    GPX_FILES: GPX_FILES_DDL,
    ACTIVITY_TYPES: ACTIVITY_TYPES_DDL,
    SEGMENTS: SEGMENTS_DDL,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a dataset table; known tables use their declared schema (no footer scan)."""
    reader = spark.read
    if name in KNOWN_SCHEMAS:
        reader = reader.schema(KNOWN_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def track_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TRACK_POINTS)


def gpx_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GPX_FILES)


def activity_types(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ACTIVITY_TYPES)


def club_points(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CLUB_POINTS)


def segments(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SEGMENTS)

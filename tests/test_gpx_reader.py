"""GPX objects to points: layout rules, dirty values, truncation, round trip.

All GPX documents here are made up for the test.
"""

from __future__ import annotations

import os

HEAD = (
    '<?xml version="1.0" encoding="UTF-8"?>\r\n'
    '<gpx version="1.1" creator="test" xmlns="urn:example:gpx" xmlns:gpxtpx="urn:example:tpx" '
    'xmlns:ns3="urn:example:tpx">\r\n<trk><trkseg>\r\n'
)
TAIL = "</trkseg></trk></gpx>\r\n"


def pt(lat, lon, ele=None, time=None, inner=None, prefix="gpxtpx"):
    body = ""
    if ele is not None:
        body += f"<ele>{ele}</ele>"
    if time is not None:
        body += f"<time>{time}</time>"
    if inner is not None:
        body += f"<extensions><{prefix}:TrackPointExtension>{inner}</{prefix}:TrackPointExtension></extensions>"
    if not body:
        return f'<trkpt lat="{lat}" lon="{lon}"/>'
    return f'<trkpt lat="{lat}" lon="{lon}">{body}</trkpt>\r\n'


def objects(spark, docs: dict[str, str]):
    rows = [(path, None, len(text.encode()), bytearray(text.encode())) for path, text in docs.items()]
    return spark.createDataFrame(rows, "file_path string, modified_at timestamp, size_bytes bigint, content binary")


def test_clean_feed_has_an_empty_quarantine(spark, small_root, tmp_path):
    from trailspark.plans import quality

    feed = spark.read.parquet(f"{small_root}/track_points.parquet")
    clean = feed.where("extensions.track_point_extension.value is null and lat is not null and lon is not null and time rlike '^[0-9-]+T[0-9:]+Z$'")
    clean.write.parquet(f"{tmp_path}/track_points.parquet")
    spark.read.parquet(f"{small_root}/activity_types.parquet").write.parquet(f"{tmp_path}/activity_types.parquet")
    assert quality.quarantine_bad_points(spark, str(tmp_path)).count() == 0

"""Random made-up tracks: results must not depend on the time bucket size.

Ties in time, missing positions and heart rates, and gaps just below, at
and above the pause threshold are all generated on purpose.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from trailspark.operators.blocks import summarize_blocks
from trailspark.plans.points import Params, enrich, publish_points
from trailspark.sources.feed import load_points

BASE = 1433145600

steps = st.sampled_from([0, 1, 5, 20, 599, 600, 601, 3599, 3600, 7200])
point = st.tuples(
    st.sampled_from(["ann", "bob"]),
    st.sampled_from(["Ride", "Run"]),
    steps,
    st.one_of(st.none(), st.integers(-3, 3)),
    st.one_of(st.none(), st.integers(-3, 3)),
    st.one_of(st.none(), st.integers(90, 180)),
)


def _frame(spark, rows):
    data, clock = [], {}
    for i, (athlete, kind, step, dlat, dlon, hr) in enumerate(rows):
        key = (athlete, kind)
        t = clock.get(key, 0) + step
        clock[key] = t
        lat = None if dlat is None else 60.0 + 0.0005 * dlat + 0.0001 * (t % 97)
        lon = None if dlon is None else 10.0 + 0.0005 * dlon
        stamp = f"@{BASE + t}"
        data.append((f"gpx/{athlete}/{i % 2}-{kind}.gpx", stamp, lat, lon, None, None, None, hr, None))
    flat = spark.createDataFrame(
        data,
        "file_path string, time string, lat double, lon double, ele double, atemp bigint, cad bigint, "
        "hr bigint, stray_text string",
    )
    # Render the instants as ISO text the loader parses.
    iso = F.date_format(
        F.timestamp_seconds(F.substring("time", 2, 20).cast("bigint")), "yyyy-MM-dd'T'HH:mm:ss'Z'"
    )
    return load_points(flat.withColumn("time", iso), ["Ride", "Run"])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(point, min_size=1, max_size=40))
def test_bucket_size_does_not_change_results(spark, rows):
    loaded = _frame(spark, rows)
    wide = enrich(loaded, Params(bucket_seconds=3600))
    narrow = enrich(loaded, Params(bucket_seconds=13))
    assert_same_rows(publish_points(narrow).toPandas(), publish_points(wide).toPandas())
    assert_same_rows(summarize_blocks(narrow).toPandas(), summarize_blocks(wide).toPandas())

"""The 18-point worked example: two speed passes, rest filter, pauses, blocks.

The rows are made up for the test: two athletes, a ride with a stop, a
599 s and a 600 s gap, a run with tied times, and a ride crossing the
antimeridian.  Expected values were worked out by hand from the rules.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trailspark.operators.blocks import summarize_blocks
from trailspark.plans.points import Params, enrich, publish_points
from trailspark.sources.feed import load_points

BASE = 1433145600  # 2015-06-01T08:00:00Z

# point_id, athlete, type, seconds after BASE, lat, lon, heart rate
ROWS = [
    (1, "ann", "Ride", 0, 60.000, 10.0, 100), (2, "ann", "Ride", 20, 60.001, 10.0, 110),
    (3, "ann", "Ride", 40, 60.002, 10.0, 120), (4, "ann", "Ride", 60, 60.002, 10.0, 125),
    (5, "ann", "Ride", 80, 60.003, 10.0, 130), (6, "ann", "Ride", 100, 60.004, 10.0, None),
    (7, "ann", "Ride", 700, 60.014, 10.0, 140), (8, "ann", "Ride", 1299, 60.024, 10.0, 150),
    (9, "ann", "Ride", 4899, 60.024, 10.0, 90), (10, "ann", "Ride", 4919, 60.025, 10.0, 95),
    (11, "ann", "Run", 0, 60.000, 10.0, None), (12, "ann", "Run", 30, 60.000, 10.0, None),
    (13, "ann", "Run", 60, 60.001, 10.0, None), (14, "ann", "Run", 60, 60.002, 10.0, None),
    (15, "bob", "Ride", 0, 0.0, 179.9895, 140), (16, "bob", "Ride", 600, 0.0, 179.9995, 150),
    (17, "bob", "Ride", 620, 0.0, -179.9995, 160), (18, "bob", "Ride", 640, 0.0, -179.9985, 170),
]

EXPECTED_POINTS = {
    # (block_id, seconds after BASE, lat): (dt, metres, km/h, km, elapsed)
    ("ann_ride_0", 20, 60.001): (None, 0.0, 0.0, 0.0, 0),
    ("ann_ride_0", 40, 60.002): (20, 111.1949, 20.0151, 0.111195, 20),
    ("ann_ride_0", 80, 60.003): (40, 111.1949, 10.0075, 0.222390, 60),
    ("ann_ride_0", 100, 60.004): (20, 111.1949, 20.0151, 0.333585, 80),
    ("ann_ride_1", 700, 60.014): (None, 0.0, 0.0, 0.0, 0),
    ("ann_ride_1", 1299, 60.024): (599, 1111.9493, 6.6828, 1.111949, 599),
    ("ann_ride_2", 4919, 60.025): (None, 0.0, 0.0, 0.0, 0),
    ("ann_run_0", 0, 60.000): (None, 0.0, 0.0, 0.0, 0),
    ("ann_run_0", 30, 60.000): (30, 0.0, 0.0, 0.0, 30),
    ("ann_run_0", 60, 60.001): (30, 111.1949, 13.3434, 0.222390, 60),
    ("ann_run_0", 60, 60.002): (0, 111.1949, 0.0, 0.222390, 60),
    ("bob_ride_0", 600, 0.0): (None, 0.0, 0.0, 0.0, 0),
    ("bob_ride_0", 620, 0.0): (20, 111.1949, 20.0151, 0.111195, 20),
}

EXPECTED_BLOCKS = {
    # block_id: (start text, km, minutes, km/h, heart rate)
    "ann_ride_0": ("2015-06-01T08:00:20Z", 0.333585, 1.3333, 15.0113, 91.25),
    "ann_ride_1": ("2015-06-01T08:11:40Z", 1.111949, 9.9833, 6.6828, 145.0),
    "ann_ride_2": ("2015-06-01T09:21:59Z", 0.0, 0.0, None, None),
    "ann_run_0": ("2015-06-01T08:00:00Z", 0.222390, 1.0, 13.3434, None),
    "bob_ride_0": ("2015-06-01T08:10:00Z", 0.111195, 0.3333, 20.0151, 155.0),
}


def _iso(seconds: int) -> str:
    return dt.datetime.fromtimestamp(BASE + seconds, dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")


def fixture_points(spark, shuffle_seed: int | None = None):
    data = [
        (f"gpx/{a}/1-{t}.gpx", _iso(s), lat, lon, None, None, None, hr, "junk" if pid == 18 else None)
        for pid, a, t, s, lat, lon, hr in ROWS
    ]
    flat = spark.createDataFrame(
        data,
        "file_path string, time string, lat double, lon double, ele double, "
        "atemp bigint, cad bigint, hr bigint, stray_text string",
    )
    if shuffle_seed is not None:
        flat = flat.orderBy(F.rand(shuffle_seed)).repartition(5)
    return load_points(flat, ["Ride", "Run", "NordicSki"])


def _r(x, n):
    return None if x is None else round(x, n)


@pytest.mark.parametrize("bucket_seconds", [3600, 7, 60, 86400])
@pytest.mark.parametrize("shuffle_seed", [None, 3])
def test_golden_points_and_blocks(spark, bucket_seconds, shuffle_seed):
    enriched = enrich(fixture_points(spark, shuffle_seed), Params(bucket_seconds=bucket_seconds))
    points = publish_points(enriched).collect()
    got = {
        (r.block_id, _secs(r.p_timestamp), r.p_latitude): (
            r.p_diff_time_seconds, _r(r.p_diff_distance_meters, 4), _r(r.p_speed_kmh, 4),
            _r(r.c_cumlative_distance_km, 6), r.c_elapsed_seconds,
        )
        for r in points
    }
    assert len(points) == len(EXPECTED_POINTS)
    assert got == EXPECTED_POINTS

    blocks = {
        r.block_id: (
            r.block_start_time, _r(r.block_total_distance_km, 6), _r(r.block_duration_minutes, 4),
            _r(r.block_avg_speed_kmh, 4), _r(r.block_avg_heart_rate, 4),
        )
        for r in summarize_blocks(enriched).collect()
    }
    assert blocks == EXPECTED_BLOCKS


def _secs(text: str) -> int:
    return int(dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ").replace(tzinfo=dt.UTC).timestamp()) - BASE


def test_results_do_not_depend_on_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        enriched = enrich(fixture_points(spark), Params())
        ids = sorted(r.block_id for r in summarize_blocks(enriched).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ids == sorted(EXPECTED_BLOCKS)


def test_invariants_on_feed(spark, small_root):
    """Gaps inside blocks are under the pause, numbers are contiguous, totals never fall."""
    from trailspark.plans.points import enriched_feed

    e = enriched_feed(spark, small_root)
    checks = e.select(
        (F.col("new_block") == 0) & F.col("gap").isNotNull() & (F.col("gap") >= 600),
        F.col("cum_km") < 0,
        F.col("elapsed_s") < 0,
    ).toDF("a", "b", "c")
    assert checks.where("a or b or c").isEmpty()
    per_series = e.groupBy("athlete", "activity_type").agg(
        F.countDistinct("seq").alias("n"), F.max("seq").alias("top"), F.min("seq").alias("low")
    )
    assert per_series.where((F.col("low") != 0) | (F.col("top") + 1 != F.col("n"))).isEmpty()
    legs = e.groupBy("block_id").agg((F.sum("d_m") / 1000 - F.max("cum_km")).alias("diff"))
    assert legs.where(F.abs("diff") > 1e-6).isEmpty()


def test_results_do_not_depend_on_ansi_mode(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    expected = sorted(map(tuple, summarize_blocks(enrich(fixture_points(spark), Params())).collect()))
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        got = sorted(map(tuple, summarize_blocks(enrich(fixture_points(spark), Params())).collect()))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert got == expected


def test_collapsing_copies_gives_the_same_tables(spark, odd_root):
    """Pre-aggregating exact copies changes the plan, not the published rows."""
    from tests.compare import assert_same_rows
    from trailspark.plans.points import loaded_feed, params_for

    params = params_for(spark, odd_root)
    loaded = loaded_feed(spark, odd_root, params)
    collapsed = Params(types=params.types, collapse_copies=True)
    plain = enrich(loaded, params)
    folded = enrich(loaded, collapsed)
    assert_same_rows(publish_points(folded).toPandas(), publish_points(plain).toPandas())
    assert_same_rows(summarize_blocks(folded).toPandas(), summarize_blocks(plain).toPandas())
    cols = ["block_id", "epoch_s", "file_path", "lat", "lon", "hr", "mid_hr", "gap", "new_block", "prev_ele"]
    assert_same_rows(folded.select(*cols).toPandas(), plain.select(*cols).toPandas())

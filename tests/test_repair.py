"""Positions that can't be real: judged like a plain search, and blocks rebuilt without them."""

from __future__ import annotations

import math

import pandas as pd

from tests.compare import assert_same_rows
from trailspark.operators.blocks import summarize_blocks
from trailspark.plans import points, repair

RADIUS = 6371000.0


def speed(a, b):
    if b[0] == a[0]:
        return 0.0
    (lat1, lon1), (lat2, lon2) = ((math.radians(x) for x in p[1:]) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 3.6 * 2 * RADIUS * math.atan2(math.sqrt(min(h, 1)), math.sqrt(1 - min(h, 1))) / (b[0] - a[0])


def expected_reasons(rows, limit):
    series = {}
    for r in rows:
        if r["lat"] is not None and r["lon"] is not None and (r["lat"], r["lon"]) != (0, 0):
            series.setdefault((r["athlete"], r["activity_type"]), set()).add((r["epoch_s"], r["lat"], r["lon"]))
    jumps = set()
    for key, places in series.items():
        places = sorted(places)
        for before, here, after in zip(places, places[1:], places[2:]):
            if speed(before, here) > limit and speed(here, after) > limit:
                jumps.add((key, here))

    def reason(r):
        if r["lat"] is None or r["lon"] is None or (r["lat"], r["lon"]) == (0, 0):
            return repair.NO_FIX
        return repair.JUMP if ((r["athlete"], r["activity_type"]), (r["epoch_s"], r["lat"], r["lon"])) in jumps else None

    return [reason(r) for r in rows]


def test_positions_are_judged_like_a_plain_search(spark, odd_root):
    loaded = points.timed(points.loaded_feed(spark, odd_root))
    # A low limit makes jumps common, also at the borders of hours.
    for limit, bucket in ((150.0, 3600), (25.0, 60)):
        rows = repair.judge_positions(loaded, limit, bucket).collect()
        assert len(rows) == loaded.count()
        reasons = expected_reasons(rows, limit)
        assert [r["reason"] for r in rows] == reasons
        assert repair.NO_FIX in reasons
    assert repair.JUMP in reasons


def track(start, positions, step=5):
    # Made up for the test.
    return [("gpx/a/1-Ride.gpx", "a", "Ride", None, lat, lon, None, None, None, None, start + step * i) for i, (lat, lon) in enumerate(positions)]


def test_a_jump_across_the_hour_and_its_copies_go(spark):
    line = [(50 + i / 5000, 8.0) for i in range(40)]
    start = 3600 * 400_000 - 100
    jumping = [*line[:20], (51.0, 8.0), *line[21:]]
    rows = track(start, jumping) + track(start, jumping)[20:21]
    schema = "file_path string, athlete string, activity_type string, time string, lat double, lon double, ele double, atemp long, cad long, hr long, epoch_s long"
    judged = repair.judge_positions(spark.createDataFrame(rows, schema))
    assert [(r["lat"], r["reason"]) for r in judged.where("reason is not null").collect()] == [(51.0, "jump")] * 2


def test_blocks_are_rebuilt_and_removed_points_written(spark, odd_root, tmp_path):
    loaded = points.timed(points.loaded_feed(spark, odd_root))
    reasons = pd.Series(expected_reasons(rows := loaded.collect(), 60.0), dtype=object)
    kept = spark.createDataFrame([r for r, reason in zip(rows, reasons) if reason is None], loaded.schema)
    expected = summarize_blocks(points.enrich(kept.drop("epoch_s"), points.params_for(spark, odd_root)))
    folder = f"{tmp_path}/removed"
    assert_same_rows(repair.repair_gps_jumps(spark, odd_root, 60.0, folder).toPandas(), expected.toPandas())
    removed = spark.read.parquet(folder).groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in removed} == reasons.value_counts().to_dict()


def test_nothing_to_repair_leaves_the_block_table(spark, small_root):
    clean = points.loaded_feed(spark, small_root).where("lat is not null and lon is not null and not (lat = 0 and lon = 0)")
    judged = repair.judge_positions(points.timed(clean), 1e9)
    assert judged.where("reason is not null").isEmpty()

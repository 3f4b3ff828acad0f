"""Splitting points into blocks goes through them fewer times than step by step, with equal results."""

from __future__ import annotations

from tests.compare import assert_same_rows
from trailspark.operators.blocks import block_legs, mark_pauses, number_blocks, split_into_blocks
from trailspark.operators.series import with_time_bucket
from trailspark.plans.points import Params, enrich, timed

SHOWN = ["athlete", "seq", "epoch_s", "lat", "gap", "new_block", "dt", "d_m", "speed_kmh", "mid_hr", "prev_ele", "block_id", "cum_km", "elapsed_s"]


def made_up_points(spark):
    # Made up for this test: pauses at and across hours, equal times, an hour without points, a missing position.
    seconds = [0, 10, 10, 3590, 3600, 3605, 4300, 7190, 7195, 7200, 14400, 14400, 14410, 14420]
    rows = [
        (f"gpx/{who}/1-Ride.gpx", who, "Ride", f"2016-05-01T{s // 3600:02}:{s // 60 % 60:02}:{s % 60:02}Z", None if i == 5 else 50 + i / 500, 8.0, i * 1.0, None, None, 100 + i)
        for who in ("ann", "bob") for i, s in enumerate(seconds[who == "bob":])
    ]
    ddl = "file_path string, athlete string, activity_type string, time string, lat double, lon double, ele double, atemp bigint, cad bigint, hr bigint"
    return spark.createDataFrame(rows, ddl)


def test_one_step_equals_the_single_steps(spark):
    points = with_time_bucket(timed(made_up_points(spark)), 3600).localCheckpoint()
    expected = number_blocks(block_legs(mark_pauses(points)))
    assert_same_rows(split_into_blocks(points).select(*SHOWN).toPandas(), expected.select(*SHOWN).toPandas())


def test_points_are_not_gone_through_for_every_step(spark):
    plan = enrich(made_up_points(spark), Params())._jdf.queryExecution().optimizedPlan().toString()
    # The summary of every hour and the result, each with the last points of the hours before.
    assert plan.count("LogicalRDD") + plan.count("LocalRelation") <= 4

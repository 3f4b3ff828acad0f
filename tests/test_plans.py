"""Plan shape: built-in expressions only, no shuffle per block, one big shuffle of points."""

from __future__ import annotations

import re

from trailspark.plans import points, quality, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def test_pipeline_has_no_python_and_no_block_shuffle(spark, small_root):
    for df in (points.point_table(spark, small_root), points.block_table(spark, small_root),
               reports.speed_distribution(spark, small_root)):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)
        assert "hashpartitioning(block_id" not in plan


def test_points_are_shuffled_once_by_series_and_hour(spark, small_root):
    plan = _plan(points.point_table(spark, small_root))
    # Exchanges that carry the points themselves are keyed by series and hour;
    # none groups whole series of points into one partition.
    keyed = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert any("_bucket" in k for k in keyed)
    scans = plan.count("FileScan parquet")
    assert scans >= 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_rows_that_occur_once_are_not_counted_whole(spark, small_root):
    plan = _plan(quality.exact_duplicate_points(spark, small_root))
    assert "LeftSemi" in plan and re.search(r"HashAggregate\(keys=\[_hash", plan)

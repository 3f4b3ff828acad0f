"""Selective loads, previews, inferred scans and chart pivots against plain versions."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from tests.compare import assert_same_rows
from trailspark.plans import  reports
from trailspark.sources import tables


@pytest.fixture(scope="module")
def feed(spark, odd_root):
    return [r.asDict(recursive=True) for r in tables.track_points(spark, odd_root).collect()]


def stray(row):
    wrapper = (row["extensions"] or {}).get("track_point_extension") or {}
    return wrapper.get("value")


def test_preview_shows_rows_of_the_feed(spark, odd_root, feed):
    shown = [r.asDict(recursive=True) for r in reports.preview(spark, odd_root).collect()]
    assert len(shown) == 20
    assert all(row in feed for row in shown)


@pytest.mark.parametrize("query, value", [(reports.seconds_by_speed_pivot, "seconds"), (reports.heart_rate_by_speed_pivot, "mean_heart_rate")])
def test_speed_pivots(spark, small_root, query, value):
    long = reports.speed_distribution(spark, small_root).toPandas()
    athletes = sorted(long["athlete"].unique())[:2] + ["nobody"]
    wide = query(spark, small_root, athletes).toPandas()
    assert list(wide.columns) == ["speed", *athletes]
    assert wide["speed"].tolist() == sorted(long["speed"].unique())
    cells = wide.melt("speed", var_name="athlete", value_name=value).dropna()
    expected = long[long["athlete"].isin(athletes)][["speed", "athlete", value]].dropna()
    assert len(expected)
    assert_same_rows(cells.astype({value: float}), pd.DataFrame(expected).astype({value: float}))

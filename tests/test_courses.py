"""Matched courses, frequent places and resampled tracks against plain versions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows
from trailspark.operators.series import SERIES_ORDER
from trailspark.plans import courses, points


@pytest.fixture(scope="module")
def enriched(spark, odd_root):
    frame = points.enriched_feed(spark, odd_root).drop("_prev2").toPandas()
    return frame.sort_values(["athlete", "activity_type", *SERIES_ORDER], na_position="first", kind="mergesort")


def cell_sets(frame):
    located = frame.dropna(subset=["lat", "lon"])
    cells = pd.Series(list(zip(np.floor(100 * located["lat"]).astype(int), np.floor(100 * located["lon"]).astype(int))), index=located.index)
    return cells.groupby([located["activity_type"], located["block_id"]]).agg(set)


def similar_pairs(sets, part, whole):
    rows = []
    for kind, group in sets.groupby(level=0):
        blocks = sorted((b, cells) for (_, b), cells in group.items() if len(cells) >= 2)
        for i, (a, cells) in enumerate(blocks):
            for b, others in blocks[i + 1 :]:
                shared, union = len(cells & others), len(cells | others)
                if shared * whole >= union * part:
                    rows.append((kind, a, b, shared, shared / union))
    return rows


def test_matched_courses_equal_all_pairs(spark, odd_root, enriched):
    speeds = {b: g["cum_km"].max() / (g["elapsed_s"].max() / 3600) if g["elapsed_s"].max() else None for b, g in enriched.groupby("block_id")}
    expected = [(*row, speeds[row[1]], speeds[row[2]]) for row in similar_pairs(cell_sets(enriched), 1, 3)]
    got = courses.matched_courses(spark, odd_root).toPandas()
    assert expected
    assert_same_rows(got, pd.DataFrame(expected, columns=got.columns))


@pytest.mark.parametrize("similarity", [(1, 3), (1, 2), (9, 10), (1, 1)])
def test_busy_cells_lose_no_pair(spark, similarity):
    # Made up for the test: many blocks through the same few cells, dealt into many parts.
    rng = np.random.default_rng(1)
    rows = [("Ride", f"b{i:03}", 0.005 + float(c) / 100, 0.005) for i in range(90) for c in rng.choice(12, rng.integers(1, 8), replace=False)]
    table = spark.createDataFrame(rows, "activity_type string, block_id string, lat double, lon double")
    got = courses.similar_courses(table, similarity, blocks_at_once=10).toPandas()
    expected = pd.DataFrame(similar_pairs(cell_sets(table.toPandas()), *similarity), columns=got.columns)
    assert len(expected)
    assert_same_rows(got, expected)


def plain_places(frame, days):
    frame = frame.dropna(subset=["lat", "lon"])
    rows = []
    for athlete, g in frame.groupby("athlete"):
        cells = list(zip(np.floor(100 * g["lat"]).astype(int), np.floor(100 * g["lon"]).astype(int)))
        visited = {}
        for cell, at, dt in zip(cells, g["epoch_s"], g["dt"]):
            entry = visited.setdefault(cell, (set(), []))
            entry[0].add(at // 86400)
            entry[1].append(0 if pd.isna(dt) else dt)
        left = {c for c, (seen, _) in visited.items() if len(seen) >= days}
        while left:
            place, todo = set(), [left.pop()]
            while todo:
                place.add(here := todo.pop())
                for n in (-1, 0, 1):
                    for e in (-1, 0, 1):
                        near = (here[0] + n, (here[1] + e + 18000) % 36000 - 18000)
                        if near in left:
                            left.remove(near)
                            todo.append(near)
            seen = set().union(*(visited[c][0] for c in place))
            rows.append((athlete, *min(place), len(place), len(seen), int(sum(sum(visited[c][1]) for c in place))))
    return rows


def test_frequent_places(spark, odd_root):
    frame = points.enriched_outings(spark, odd_root).drop("_prev2").toPandas()
    got = courses.frequent_places(spark, odd_root).toPandas()
    expected = plain_places(frame, 3)
    assert any(r[3] > 1 for r in expected)
    assert_same_rows(got, pd.DataFrame(expected, columns=got.columns))


def test_a_place_can_cross_the_antimeridian(spark):
    rows = [("a", 86400 * d, 1.005, lon, 10) for d in range(3) for lon in (179.995, -179.995, 170.0)]
    table = spark.createDataFrame(rows, "athlete string, epoch_s long, lat double, lon double, dt long")
    found = sorted(tuple(r) for r in courses.places_of(table).collect())
    assert found == [("a", 100, -18000, 2, 3, 60), ("a", 100, 17000, 1, 3, 30)]


def test_resampled_tracks(spark, odd_root, enriched):
    located = enriched.dropna(subset=["lat", "lon"])
    rows = []
    for (block, athlete, kind), g in located.groupby(["block_id", "athlete", "activity_type"]):
        g = g.drop_duplicates("epoch_s", keep="last")
        at = g["epoch_s"].to_numpy()
        grid = np.arange(-(-at[0] // 10) * 10, at[-1] + 1, 10)
        latest = np.searchsorted(at, grid, side="right") - 1
        east = np.unwrap(g["lon"].to_numpy(), period=360)
        lon = (np.interp(grid, at, east) + 180) % 360 - 180
        values = (np.interp(grid, at, g["lat"]), lon, np.interp(grid, at, g["cum_km"]), g["hr"].to_numpy()[latest])
        rows += [(block, athlete, kind, *row) for row in zip(grid, *values)]
    got = courses.resampled_tracks(spark, odd_root).toPandas()
    assert got["longitude"].between(-180, 180, inclusive="left").all()
    assert_same_rows(got, pd.DataFrame(rows, columns=got.columns))

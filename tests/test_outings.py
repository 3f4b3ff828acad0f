"""Group rides and segment efforts against searches over all rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows
from trailspark.operators.series import SERIES_ORDER
from trailspark.plans import outings, points
from trailspark.sources import tables


@pytest.fixture(scope="module")
def enriched(spark, odd_root):
    frame = points.enriched_outings(spark, odd_root).drop("_prev2").toPandas()
    return frame.sort_values(["athlete", "activity_type", *SERIES_ORDER], na_position="first", kind="mergesort")


def metres(lat, lon, lat2, lon2):
    lat, lon, lat2, lon2 = map(np.radians, (lat, lon, lat2, lon2))
    a = np.sin((lat2 - lat) / 2) ** 2 + np.cos(lat) * np.cos(lat2) * np.sin((lon2 - lon) / 2) ** 2
    return 2 * 6371000.0 * np.arcsin(np.sqrt(np.minimum(a, 1)))


def plain_groups(frame):
    blocks = [(b, a, k, *g[["epoch_s", "lat", "lon"]].dropna().drop_duplicates().to_numpy().T) for (b, a, k), g in frame.groupby(["block_id", "athlete", "activity_type"])]
    near = {}
    for i, (one, athlete, _, at, lat, lon) in enumerate(blocks):
        for other, athlete2, _, at2, lat2, lon2 in blocks[i + 1 :]:
            if athlete == athlete2 or not len(at) or not len(at2) or at[0] > at2[-1] + 10 or at2[0] > at[-1] + 10:
                continue
            meet = (abs(at[:, None] - at2) <= 10) & (metres(lat[:, None], lon[:, None], lat2, lon2) <= 50)
            minutes = {t // 60 for t in at[meet.any(axis=1)]} | {t // 60 for t in at2[meet.any(axis=0)]}
            if len(minutes) >= 10:
                near.setdefault(one, set()).add(other)
                near.setdefault(other, set()).add(one)
    facts, rows, left = {b[0]: b[1:3] for b in blocks}, [], set(near)
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            group.add(here := todo.pop())
            todo += near[here] & left
            left -= near[here]
        rows += [(min(group), b, *facts[b], len(near[b]), len({facts[x][0] for x in group})) for b in group]
    return rows


def test_group_rides(spark, odd_root, enriched):
    expected = plain_groups(enriched)
    got = outings.group_rides(spark, odd_root).toPandas()
    assert len(expected) > 5
    assert_same_rows(got, pd.DataFrame(expected, columns=got.columns))


def test_neighbours_meet_across_every_border(spark):
    # Made up for the test: pairs 30 m apart at random places, some by the antimeridian and close to a pole.
    rng = np.random.default_rng(4)
    rows = []
    for i in range(300):
        lat, lon = rng.uniform(-89, 89), (180.0 if i % 3 == 0 else rng.uniform(-180, 180))
        north, east = 30 * np.array([np.sin(i), np.cos(i)]) / 111195
        lon2 = (lon + east / np.cos(np.radians(lat)) + 180) % 360 - 180
        rows += [("a", f"a{i}", 6000 * i + 59, float(lat), float(lon)), ("b", f"b{i}", 6000 * i + 66, float(lat + north), float(lon2))]
    table = spark.createDataFrame(rows, "athlete string, block_id string, epoch_s long, lat double, lon double")
    assert sorted(tuple(r) for r in outings.together(table, minutes=2).collect()) == sorted((f"a{i}", f"b{i}") for i in range(300))


def plain_efforts(frame, segments):
    rows = []
    for segment in segments:
        spots = segment["checkpoints"] or []
        if len(spots) < 2 or any(c is None or c["lat"] is None or c["lon"] is None for c in spots):
            continue
        for (block, athlete, kind), g in frame.groupby(["block_id", "athlete", "activity_type"]):
            lat, lon, elapsed = g["lat"].to_numpy(), g["lon"].to_numpy(), g["elapsed_s"].to_numpy()
            hits = [np.flatnonzero(metres(lat, lon, c["lat"], c["lon"]) <= 50) for c in spots]
            if not all(map(len, hits)):
                continue
            runs = []
            for first in hits[0]:
                at = first
                for later in hits[1:]:
                    later = later[later > at]
                    at = later[0] if len(later) else None
                    if at is None:
                        break
                if at is not None:
                    runs.append((first, at))
            shortest = [r for r in runs if not any(q != r and q[0] >= r[0] and q[1] <= r[1] for q in runs)]
            rows += [(segment["segment"], block, athlete, kind, i, elapsed[a], elapsed[b] - elapsed[a]) for i, (a, b) in enumerate(sorted(shortest), 1)]
    return [(*r, 1 + sum(o[0] == r[0] and o[3] == r[3] and o[6] < r[6] for o in rows)) for r in rows]


def test_segment_efforts(spark, odd_root, enriched):
    segments = [r.asDict(recursive=True) for r in tables.segments(spark, odd_root).collect()]
    expected = plain_efforts(enriched, segments)
    got = outings.segment_efforts(spark, odd_root).toPandas()
    assert len(expected) > 5
    assert_same_rows(got, pd.DataFrame(expected, columns=got.columns))


def test_laps_other_direction_and_repeated_rows(spark):
    # Made up for the test: a lap course ridden twice forwards, then backwards.
    spots = [(50.0, 8.0), (50.003, 8.0), (50.006, 8.0)]
    lap = [(50.0 + i / 1000, 8.0) for i in range(7)] + [(50.006 - i / 1000, 8.01) for i in range(7)]
    path = lap + lap + [(50.006 - i / 1000, 8.0) for i in range(7)]
    rows = [("a", "a_ride_0", "Ride", "f", 100 + 10 * i, lat, lon, 10 * i) for i, (lat, lon) in enumerate(path)]
    table = spark.createDataFrame(rows + rows[:3], "athlete string, block_id string, activity_type string, file_path string, epoch_s long, lat double, lon double, elapsed_s long")
    segments = spark.createDataFrame(
        [("up", spots), ("draft", spots[:1]), ("unknown", [spots[0], None]), ("none", None)], "segment string, checkpoints array<struct<lat:double,lon:double>>"
    )
    found = outings.ranked_efforts(outings.efforts_on(table, segments)).select("segment", "effort", "start_seconds", "seconds", "place").collect()
    assert sorted(tuple(r) for r in found) == [("up", 1, 0, 60, 1), ("up", 2, 140, 60, 1)]

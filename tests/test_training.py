"""Training reports against plain pandas versions, on data with nulls and repeated rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests.compare import assert_same_rows
from trailspark.operators.series import SERIES_ORDER
from trailspark.plans import points, reports, training


@pytest.fixture(scope="module")
def rows(spark, odd_root):
    """Enriched points in series order."""
    frame = points.enriched_feed(spark, odd_root).drop("_prev2").toPandas()
    return frame.sort_values(["athlete", "activity_type", *SERIES_ORDER], na_position="first", kind="mergesort")


def test_training_load(spark, odd_root, rows):
    blocks = rows.groupby(["athlete", "block_id"]).agg(start=("epoch_s", "min"), seconds=("elapsed_s", "max")).reset_index()
    blocks["day"] = blocks["start"] // 86400
    days = blocks.groupby(["athlete", "day"])["seconds"].sum().div(3600).reset_index(name="hours")
    for n in (7, 28):
        days[f"hours_{n}d"] = [
            days[(days["athlete"] == a) & (days["day"] > d - n) & (days["day"] <= d)]["hours"].sum() for a, d in zip(days["athlete"], days["day"])
        ]
    days["load_ratio"] = (4 * days["hours_7d"] / days["hours_28d"]).where(days["hours_28d"] > 0)
    days["day"] = pd.to_datetime(days["day"], unit="D").dt.date
    assert_same_rows(training.training_load(spark, odd_root).toPandas(), days)


def test_block_climbs(spark, odd_root, rows):
    found = []
    for (block, athlete, kind), g in rows.groupby(["block_id", "athlete", "activity_type"]):
        ele, leg, at = g["ele"].to_numpy(), g["d_m"].to_numpy(), g["elapsed_s"].to_numpy()
        rise = np.diff(ele)
        i = number = 0
        while i < len(rise):
            if not rise[i] > 0:
                i += 1
                continue
            j = last = i
            while j < len(rise) and rise[j] >= 0:
                last = j if rise[j] > 0 else last
                j += 1
            gain, length = ele[last + 1] - ele[i], leg[i + 1 : last + 2].sum()
            if gain > training.MIN_CLIMB_M:
                number += 1
                found.append((block, athlete, kind, number, at[i], length, gain, 100 * gain / length if length else None))
            i = j
    got = training.block_climbs(spark, odd_root).toPandas()
    assert found
    assert_same_rows(got, pd.DataFrame(found, columns=got.columns))


def test_commutes(spark, odd_root, rows):
    ends = rows.groupby(["block_id", "athlete", "activity_type"], sort=False)
    places, trips = {}, []
    for (block, athlete, kind), g in ends:
        cells = [None if g[["lat", "lon"]].iloc[i].isna().any() else tuple(np.floor(100 * g[["lat", "lon"]].iloc[i])) for i in (0, -1)]
        weekday = (g["epoch_s"].min() // 86400 + 3) % 7 < 5
        trips.append((block, athlete, kind, weekday, cells))
        if weekday and None not in cells:
            for c in cells:
                places.setdefault(athlete, {}).setdefault(c, 0)
                places[athlete][c] += 1
    top = {a: {c for c, _ in sorted(p.items(), key=lambda x: (-x[1], x[0]))[:2]} for a, p in places.items()}
    expected = [(b, a, k, bool(w and None not in c and len(set(c)) == 2 and set(c) == top[a])) for b, a, k, w, c in trips]
    got = training.commute_detection(spark, odd_root).toPandas()
    assert_same_rows(got, pd.DataFrame(expected, columns=got.columns))


def test_shareable_points_keep_away_from_homes(spark, odd_root):
    homes = reports.usual_start_cell(spark, odd_root).toPandas().set_index("athlete")
    table = points.point_table(spark, odd_root).toPandas()
    located = table.dropna(subset=["p_latitude", "p_longditude"])
    located = located[located["athlete"].isin(homes.index)]
    home = homes.loc[located["athlete"]]
    north = np.floor(100 * located["p_latitude"]).to_numpy() - home["cell_lat"].to_numpy()
    east = (np.floor(100 * located["p_longditude"]).to_numpy() - home["cell_lon"].to_numpy() + 18000) % 36000 - 18000
    expected = located[(abs(north) > 1) | (abs(east) > 1)]
    assert 0 < len(expected) < len(table)
    assert_same_rows(training.shareable_points(spark, odd_root).toPandas(), expected)

"""Speed curves and best efforts equal a search over all pairs of rows."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tests.compare import assert_same_rows
from trailspark.plans import efforts, points


def test_speed_curve(spark, odd_root):
    table = points.point_table(spark, odd_root).toPandas()
    best = {}
    for (athlete, kind, _), g in table.groupby(["athlete", "activity_type", "block_id"]):
        g = g[["c_elapsed_seconds", "c_cumlative_distance_km"]].drop_duplicates()
        at, km = g["c_elapsed_seconds"].to_numpy(), g["c_cumlative_distance_km"].to_numpy()
        apart, covered = at[None, :] - at[:, None], km[None, :] - km[:, None]
        for d in efforts.CURVE_SECONDS:
            most = covered[(apart >= 0) & (apart <= d)].max()
            best[athlete, kind, d] = max(best.get((athlete, kind, d), 0.0), most)
    expected = pd.DataFrame([(*k, v, v / (k[2] / 3600)) for k, v in best.items()])
    got = efforts.speed_curve(spark, odd_root).toPandas()
    expected.columns = got.columns
    assert_same_rows(got, expected)


def made_up_blocks(spark):
    """Long blocks with stops, gaps and leaps, so that stretches cross several pieces."""
    rng = np.random.default_rng(5)
    rows = []
    for seq in range(6):
        elapsed = np.concatenate([[0], np.cumsum(rng.integers(1, 500, 150))])
        km = np.concatenate([[0.0], np.cumsum(rng.choice([0.0, 0.5, 2.0, 25.0], 150, p=[0.4, 0.3, 0.25, 0.05]))])
        rows += [("a", "Ride", seq, int(s), float(d)) for s, d in zip(elapsed, km)]
    return rows, spark.createDataFrame(rows + rows[:50], "athlete string, activity_type string, seq long, elapsed_s long, cum_km double")


def test_stretches_across_pieces(spark):
    rows, blocks = made_up_blocks(spark)
    frame = pd.DataFrame(rows, columns=["athlete", "activity_type", "seq", "s", "km"])
    farthest, fastest = {}, {}
    for seq, g in frame.groupby("seq"):
        s, km = g["s"].to_numpy(), g["km"].to_numpy()
        apart, covered = s[None, :] - s[:, None], km[None, :] - km[:, None]
        for d in (60, 900):
            farthest[d] = max(farthest.get(d, 0), covered[(apart >= 0) & (apart <= d)].max())
        for d in (1, 5, 10):
            fastest[d] = min(fastest.get(d, (10**9, "")), (apart[(covered >= d) & (apart >= 0)].min(), f"a_ride_{seq}"))
    got = {r["duration_seconds"]: r["best_km"] for r in efforts.farthest_in(blocks, (60, 900)).collect()}
    assert got == farthest
    got = {r["distance_km"]: (r["m"]["s"], r["m"]["b"]) for r in efforts.fastest_over(blocks).collect()}
    assert got == fastest

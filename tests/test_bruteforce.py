"""Queries without reference SQL, checked against direct pandas computations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from trailspark.plans import analytics, efforts, points, quality, reports


@pytest.fixture(scope="module")
def point_frame(spark, small_root):
    return points.point_table(spark, small_root).toPandas()


def test_km_splits(spark, small_root, point_frame):
    rows = []
    for (bid, ath, typ), g in point_frame.groupby(["block_id", "athlete", "activity_type"]):
        total = g["c_cumlative_distance_km"].max()
        prev = 0
        for k in range(1, int(math.floor(total)) + 1):
            t = g.loc[g["c_cumlative_distance_km"] >= k, "c_elapsed_seconds"].min()
            rows.append((bid, ath, typ, k, int(t - prev)))
            prev = t
    expected = pd.DataFrame(rows, columns=["block_id", "athlete", "activity_type", "km", "split_seconds"])
    assert_same_rows(reports.km_splits(spark, small_root).toPandas(), expected)


def test_best_efforts(spark, small_root, point_frame):
    best = {}
    for (bid, ath, typ), g in point_frame.groupby(["block_id", "athlete", "activity_type"]):
        c = g["c_cumlative_distance_km"].to_numpy()
        e = g["c_elapsed_seconds"].to_numpy()
        for d in (1, 5, 10):
            ok = (c[None, :] - c[:, None]) >= d
            if ok.any():
                secs = int((e[None, :] - e[:, None])[ok].min())
                key = (ath, typ, d)
                if key not in best or (secs, bid) < best[key]:
                    best[key] = (secs, bid)
    expected = pd.DataFrame(
        [(a, t, d, s, b) for (a, t, d), (s, b) in best.items()],
        columns=["athlete", "activity_type", "distance_km", "best_seconds", "block_id"],
    )
    assert_same_rows(efforts.best_efforts(spark, small_root).toPandas(), expected)


def _block_ends(spark, root):
    e = points.enriched_feed(spark, root).toPandas()
    order = ["epoch_s", "file_path", "lat", "lon", "ele", "atemp", "cad", "hr", "time"]
    e = e.sort_values(order, na_position="first", kind="mergesort")
    firsts = e.groupby("block_id").head(1).set_index("block_id")
    lasts = e.groupby("block_id").tail(1).set_index("block_id")
    out = firsts[["athlete", "activity_type"]].copy()
    out["sl"], out["so"] = np.floor(100 * firsts["lat"]), np.floor(100 * firsts["lon"])
    out["el"], out["eo"] = np.floor(100 * lasts["lat"]), np.floor(100 * lasts["lon"])
    return out.dropna()


def test_repeated_routes_and_usual_start(spark, odd_root):
    ends = _block_ends(spark, odd_root)
    routes = ends.groupby(["athlete", "activity_type", "sl", "so", "el", "eo"]).size().reset_index(name="blocks")
    routes = routes[routes["blocks"] >= 2]
    got = reports.repeated_routes(spark, odd_root).toPandas()
    routes.columns = list(got.columns)
    assert_same_rows(got, routes.astype({c: "int64" for c in routes.columns[2:]}))
    starts = ends.groupby(["athlete", "sl", "so"]).size().reset_index(name="blocks")
    starts = starts.sort_values(["athlete", "blocks", "sl", "so"], ascending=[True, False, True, True])
    usual = starts.groupby("athlete").head(1)
    usual.columns = ["athlete", "cell_lat", "cell_lon", "blocks"]
    assert_same_rows(reports.usual_start_cell(spark, odd_root).toPandas(), usual.astype({"cell_lat": "int64", "cell_lon": "int64"}))


def test_top_cells(spark, small_root):
    heat = reports.grid_heatmap(spark, small_root).toPandas()
    heat = heat.sort_values(["activity_type", "athletes", "points", "cell_lat", "cell_lon"],
                            ascending=[True, False, False, True, True])
    heat["rank"] = heat.groupby("activity_type").cumcount() + 1
    top = heat[heat["rank"] <= 100][["activity_type", "rank", "cell_lat", "cell_lon", "athletes", "points"]]
    assert_same_rows(reports.top_cells(spark, small_root).toPandas(), top)


def test_duplicate_recordings(spark, odd_root):
    tp = spark.read.parquet(f"{odd_root}/track_points.parquet").select("file_path", "time", "lat", "lon").toPandas()
    sets = {f: frozenset(map(tuple, g[["time", "lat", "lon"]].astype(str).to_numpy())) for f, g in tp.groupby("file_path")}
    rows = []
    for f, s in sets.items():
        folder = f.split("/")[1] if f.count("/") >= 1 else ""
        same = [o for o, t in sets.items() if t == s and (o.split("/")[1] if o.count("/") >= 1 else "") == folder]
        original = min(same)
        if original != f:
            rows.append((folder, f, original))
    expected = pd.DataFrame(rows, columns=["athlete", "file_path", "original"])
    assert_same_rows(quality.duplicate_recordings(spark, odd_root).toPandas(), expected)


def test_quarantine_splits_every_row_once(spark, small_root, tmp_path):
    out = str(tmp_path / "validated")
    q = quality.quarantine_bad_points(spark, small_root, out)
    clean = spark.read.parquet(f"{out}/status=clean")
    loadable = points.loaded_feed(spark, small_root)  # stray rows already gone here
    assert q.where(F.col("reason").isNull()).isEmpty()
    assert clean.where(F.col("reason").isNotNull()).isEmpty()
    stray = q.where(F.col("reason") == "stray_text").count()
    assert clean.count() + q.count() - stray == loadable.count()


def test_approximate_counts_within_bounds(spark, small_root, point_frame):
    cells = point_frame.dropna(subset=["p_latitude", "p_longditude"])
    exact = cells.assign(a=np.floor(1000 * cells["p_latitude"]), b=np.floor(1000 * cells["p_longditude"]))
    exact = exact.groupby("athlete").apply(lambda g: len(set(zip(g["a"], g["b"]))), include_groups=False)
    got = reports.approx_distinct_cells(spark, small_root).toPandas().set_index("athlete")["cells"]
    assert ((got - exact).abs() <= 0.05 * exact).all()
    q = reports.approx_speed_quantiles(spark, small_root).toPandas().set_index(["athlete", "activity_type"])
    moving = point_frame[point_frame["p_diff_time_seconds"] > 0]
    for key, g in moving.groupby(["athlete", "activity_type"]):
        v = np.sort(g["p_speed_kmh"].to_numpy())
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            exact_q = v[max(int(math.ceil(p * len(v))) - 1, 0)]
            assert abs(q.loc[key, name] - exact_q) <= 0.02 * abs(exact_q) + 1e-9


def test_heart_rate_fit_matches_numpy(spark, small_root):
    rides = reports.complete_ride_blocks(spark, small_root).toPandas()
    got = analytics.heart_rate_speed_fit(spark, small_root).toPandas().set_index("athlete")
    for athlete, g in rides.groupby("athlete"):
        x, y = g["block_avg_speed_kmh"].to_numpy(), g["block_avg_heart_rate"].to_numpy()
        if len(g) < 2 or np.all(x == x[0]):
            assert athlete not in got.index
            continue
        slope, intercept = np.polyfit(x, y, 1)
        assert math.isclose(got.loc[athlete, "slope"], slope, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got.loc[athlete, "intercept"], intercept, rel_tol=1e-6, abs_tol=1e-6)


def test_simplified_tracks_stay_within_tolerance(spark, small_root):
    tol = analytics.DEFAULT_TOLERANCE_M
    full = points.enriched_feed(spark, small_root).select("block_id", "epoch_s", "lat", "lon").toPandas().dropna()
    kept = analytics.track_simplification(spark, small_root).toPandas().sort_values(["epoch_s", "lat", "lon"])
    assert len(kept) < len(full) / 2
    for bid, g in full.groupby("block_id"):
        k = kept[kept["block_id"] == bid]
        lat0, lon0 = g["lat"].mean(), g["lon"].iloc[0]

        def plane(t):
            east = (t["lon"].to_numpy() - lon0 + 180) % 360 - 180
            return np.stack([np.radians(east) * np.cos(np.radians(lat0)), np.radians(t["lat"].to_numpy() - lat0)], axis=1) * 6371000.0

        at, line = plane(g)[:, None], plane(k)
        start, step = line[:-1][None], np.diff(line, axis=0)[None]
        if not step.size:
            start, step = line[None], np.zeros_like(line)[None]
        along = np.clip(((at - start) * step).sum(-1) / np.maximum((step**2).sum(-1), 1e-12), 0, 1)
        away = np.linalg.norm(at - start - along[..., None] * step, axis=-1).min(axis=1)
        assert (away <= tol * 1.01).all(), bid


def test_straight_track_keeps_only_the_ends_of_each_hour(spark):
    track = spark.range(0, 7200, 10).selectExpr(
        "'a_ride_0' block_id", "'a' athlete", "'Ride' activity_type", "id div 3600 _bucket", "id epoch_s", "cast(id as string) time", "50 + id / 1e5 lat", "8D lon"
    )
    kept = analytics.simplify_tracks(track.union(track)).toPandas()
    assert sorted(kept["epoch_s"]) == [0, 3590, 3600, 7190]


def test_classifier_beats_majority_class(spark, small_root):
    feats = analytics.block_features(points.enriched_feed(spark, small_root))
    scored = analytics.classify_blocks(feats).toPandas()
    assert len(scored) == feats.count()
    majority = scored["activity_type"].value_counts(normalize=True).max()
    assert (scored["predicted_type"] == scored["activity_type"]).mean() >= majority


def test_models_accept_no_rows(spark, small_root):
    feats = analytics.block_features(points.enriched_feed(spark, small_root))
    none = analytics.classify_blocks(feats.where("false"))
    assert none.count() == 0 and {"predicted_type", "confidence"} <= set(none.columns)
    one = analytics.classify_blocks(feats.limit(1)).collect()
    assert len(one) == 1 and one[0]["predicted_type"] is None
    rides = points.block_table(spark, small_root).where("false")
    assert analytics.cluster_rides(rides).count() == 0


def test_clusters_assign_nearest_center(spark, small_root):
    out = analytics.rider_clusters(spark, small_root).toPandas()
    assert out["cluster"].between(0, analytics.RIDE_CLUSTERS - 1).all()
    assert (out.groupby("cluster").size() == out.groupby("cluster")["cluster_rides"].first()).all()
    # At convergence every ride is nearest to the centroid of its own cluster
    # (in the standardized space the model works in).
    cols = ["block_total_distance_km", "block_avg_speed_kmh", "block_avg_heart_rate"]
    x = out[cols].to_numpy()
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = out["cluster"].to_numpy()
    centers = {c: z[labels == c].mean(axis=0) for c in np.unique(labels)}
    for row, label in zip(z, labels):
        dist = {c: float(np.sum((row - m) ** 2)) for c, m in centers.items()}
        assert dist[label] <= min(dist.values()) + 1e-9


def test_approx_active_days(spark, odd_root):
    timed = points.timed(points.loaded_feed(spark, odd_root)).toPandas()
    exact = (timed["epoch_s"] // 86400).groupby(timed["athlete"]).nunique()
    got = reports.approx_active_days(spark, odd_root).toPandas().set_index("athlete")["days"]
    assert set(got.index) == set(exact.index)
    assert ((got - exact).abs() <= 0.05 * exact).all()

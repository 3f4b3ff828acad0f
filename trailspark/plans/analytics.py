"""Analytics on top of the point and block tables.

* ``heart_rate_speed_fit``: per-athlete least-squares line of heart rate on
  speed over complete rides, from mergeable regression aggregates.
* ``rider_clusters``: k-means groups of rides by length, speed and heart rate.
* ``activity_type_classifier``: a model that predicts a block's declared type
  from its speed, cadence and heart-rate summary, and flags blocks whose
  declared type the model contradicts with confidence.
* ``track_simplification``: thinned tracks for drawing maps.

Models are Spark ML pipelines (distributed training and scoring).
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.functions import EARTH_RADIUS_M
from trailspark.operators.blocks import summarize_blocks
from trailspark.operators.series import BUCKET
from trailspark.plans.points import enriched_feed
from trailspark.plans.reports import complete_ride_blocks_of
from trailspark.storage import stored

RIDE_CLUSTERS = 4
SEED = 7
# Blocks the classifier flags: declared type differs and the model's
# confidence in its own prediction is at least this.
MISLABEL_CONFIDENCE = 0.8
# Parts of the blocks that are scored by a model of the others.
FOLDS = 3
DEFAULT_TOLERANCE_M = 10.0


# ------------------------------------------------------------ regression


def fit_lines(blocks: DataFrame) -> DataFrame:
    """Per athlete: n, slope, intercept and r² of heart rate on speed."""
    x, y = F.col("block_avg_speed_kmh"), F.col("block_avg_heart_rate")
    fitted = blocks.groupBy("athlete").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.corr(x, y).alias("_r"),
        F.var_pop(y).alias("_vy"),
    )
    return fitted.where((F.col("n") >= 2) & F.col("slope").isNotNull()).select(
        "athlete",
        "n",
        "slope",
        "intercept",
        F.when(F.col("_vy") > 0, F.col("_r") * F.col("_r")).alias("r2"),
    )


def heart_rate_speed_fit(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares heart rate against speed per athlete, over complete rides."""
    return fit_lines(complete_ride_blocks_of(summarize_blocks(enriched_feed(spark, root))))


# ------------------------------------------------------------ clustering


def cluster_rides(rides: DataFrame, k: int = RIDE_CLUSTERS, seed: int = SEED) -> DataFrame:
    """k-means on standardized (km, km/h, bpm) of rides; adds ``cluster``."""
    features = ["block_total_distance_km", "block_avg_speed_kmh", "block_avg_heart_rate"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    # Training passes over the rides many times; store the (one row per ride)
    # input instead of recomputing the point pipeline for every pass.
    rides = stored(rides, "rides")
    if rides.isEmpty():
        return rides.withColumn("cluster", F.lit(None).cast("int"))
    model = pipeline.fit(rides)
    return model.transform(rides).drop("_raw", "_features")


def rider_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each complete ride with the ride type (cluster) it falls in.

    The cluster profile (mean length, speed and heart rate of its rides)
    is attached so the groups read as kinds of riding: short fast
    commutes, long endurance rides, and so on.
    """
    rides = complete_ride_blocks_of(summarize_blocks(enriched_feed(spark, root))).select(
        "block_id", "athlete", "block_total_distance_km", "block_avg_speed_kmh", "block_avg_heart_rate"
    )
    clustered = cluster_rides(rides)
    profile = clustered.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cluster_rides"),
        F.avg("block_total_distance_km").alias("cluster_mean_km"),
        F.avg("block_avg_speed_kmh").alias("cluster_mean_kmh"),
        F.avg("block_avg_heart_rate").alias("cluster_mean_hr"),
    )
    return clustered.join(profile, on="cluster").select(
        "block_id", "athlete", "block_total_distance_km", "block_avg_speed_kmh", "block_avg_heart_rate",
        F.col("cluster").cast("int").alias("cluster"),
        "cluster_rides", "cluster_mean_km", "cluster_mean_kmh", "cluster_mean_hr",
    )


# -------------------------------------------------------- classification

BLOCK_FEATURES = (
    "avg_speed", "p90_speed", "max_speed", "avg_cadence", "cadence_share", "avg_hr", "hr_share", "duration_min",
)


def block_features(enriched: DataFrame) -> DataFrame:
    """Speed, cadence and heart-rate summary per block; missing sensors become 0 plus a share."""
    moving = F.col("dt") > 0
    feats = enriched.groupBy("athlete", "activity_type", "block_id").agg(
        F.avg(F.when(moving, F.col("speed_kmh"))).alias("avg_speed"),
        F.percentile_approx(F.when(moving, F.col("speed_kmh")), 0.9, 1000).alias("p90_speed"),
        F.max(F.when(moving, F.col("speed_kmh"))).alias("max_speed"),
        F.avg("cad").alias("avg_cadence"),
        F.avg(F.when(F.col("cad").isNotNull(), 1.0).otherwise(0.0)).alias("cadence_share"),
        F.avg("hr").alias("avg_hr"),
        F.avg(F.when(F.col("hr").isNotNull(), 1.0).otherwise(0.0)).alias("hr_share"),
        (F.max("elapsed_s") / 60.0).alias("duration_min"),
    )
    return feats.fillna(0.0, subset=list(BLOCK_FEATURES))


def classify_blocks(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Adds ``predicted_type`` and its ``confidence``, each from a model that did not see the block.

    Blocks fall into folds by a hash of their id; those of one fold are scored by a model of the
    others.  Both columns are NULL where the other folds hold no block to learn from.
    """
    # One row per block, read by every training pass.
    features = stored(features.withColumn("_fold", F.pmod(F.xxhash64("block_id"), F.lit(FOLDS))), "block-features")
    unscored = features.withColumns({"predicted_type": F.lit(None).cast("string"), "confidence": F.lit(None).cast("double")})
    if features.isEmpty():
        return unscored.drop("_fold")
    label = StringIndexer(inputCol="activity_type", outputCol="_label").fit(features)
    assemble = VectorAssembler(inputCols=list(BLOCK_FEATURES), outputCol="_features")
    forest = RandomForestClassifier(
        featuresCol="_features", labelCol="_label", predictionCol="_pred", probabilityCol="_prob",
        numTrees=40, maxDepth=6, seed=seed,
    )
    back = IndexToString(inputCol="_pred", outputCol="predicted_type", labels=label.labels)
    parts = []
    for fold in range(FOLDS):
        train = features.where(F.col("_fold") != fold)
        if train.isEmpty():
            parts.append(unscored.where(F.col("_fold") == fold))
            continue
        model = Pipeline(stages=[label, assemble, forest, back]).fit(train)
        scored = model.transform(features.where(F.col("_fold") == fold))
        parts.append(scored.withColumn("confidence", F.array_max(vector_to_array(F.col("_prob")))).select(*unscored.columns))
    return reduce(DataFrame.unionByName, parts).drop("_fold")


def activity_type_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Every block with its predicted type and whether its declared type looks wrong."""
    scored = classify_blocks(block_features(enriched_feed(spark, root)))
    suspicious = (F.col("predicted_type") != F.col("activity_type")) & (F.col("confidence") >= MISLABEL_CONFIDENCE)
    return scored.select(
        "block_id", "athlete", "activity_type", "predicted_type", "confidence",
        F.coalesce(suspicious, F.lit(False)).alias("suspicious"),
    )


# ------------------------------------------------------- simplification


def _needed(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Which points of a line to keep so that no other is further than ``tolerance`` from what is drawn.

    Keeps both ends, and splits at the point furthest from the line between them while it is too far.
    """
    keep = np.zeros(len(x), bool)
    keep[[0, -1]] = True
    open_pieces = [(0, len(x) - 1)]
    while open_pieces:
        a, b = open_pieces.pop()
        if b - a < 2:
            continue
        dx, dy = x[b] - x[a], y[b] - y[a]
        px, py = x[a + 1 : b] - x[a], y[a + 1 : b] - y[a]
        length = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / length, 0.0, 1.0) if length else 0.0
        away = np.hypot(px - along * dx, py - along * dy)
        far = int(away.argmax())
        if away[far] > tolerance:
            middle = a + 1 + far
            keep[middle] = True
            open_pieces += [(a, middle), (middle, b)]
    return keep


def simplify_tracks(enriched: DataFrame, tolerance_m: float = DEFAULT_TOLERANCE_M) -> DataFrame:
    """The points needed to draw each block's track within ``tolerance_m`` of every point left out.

    Blocks are drawn hour by hour, so that a task holds an hour of a block at most; the ends of
    each such piece are kept.  Copies of a point count once.  Points without a position
    cannot be drawn and are left out.
    """
    piece = ["block_id", "athlete", "activity_type", BUCKET]

    def simplify(points: pd.DataFrame) -> pd.DataFrame:
        points = points.sort_values(["epoch_s", "lat", "lon"], ignore_index=True)
        lat, lon = points["lat"].to_numpy(), points["lon"].to_numpy()
        east = (lon - lon[0] + 180.0) % 360.0 - 180.0
        x = np.radians(east) * np.cos(np.radians(lat.mean())) * EARTH_RADIUS_M
        return points[_needed(x, np.radians(lat) * EARTH_RADIUS_M, tolerance_m)]

    drawable = enriched.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    distinct = drawable.groupBy(*piece, "epoch_s", "lat", "lon").agg(F.min("time").alias("time"))
    kept = distinct.groupBy(*piece).applyInPandas(simplify, distinct.schema)
    return kept.select("block_id", "athlete", "activity_type", "epoch_s", "time", "lat", "lon")


def track_simplification(spark: SparkSession, root: str, tolerance_m: float = DEFAULT_TOLERANCE_M) -> DataFrame:
    """Map-ready tracks: the points needed to draw each block within 10 m."""
    return simplify_tracks(enriched_feed(spark, root), tolerance_m)

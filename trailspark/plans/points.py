"""From decoded track points to the published ``point`` and ``block`` tables.

The steps, in the order that defines the results:

1. load and tag points of the default types; drop stray-text rows;
2. parse the time text to whole epoch seconds; drop unusable times;
3. first speed pass over each series (athlete, activity type);
4. drop points at rest (slower than their type's rest speed);
5. gap to the previous kept point; a gap of at least the pause threshold
   starts a new block, and the running count of such starts numbers blocks;
6. second speed pass inside each block; running distance, elapsed time and
   midpoint heart rate;
7. project the 15 published point columns, aggregate one row per block.

Every function taking ``(spark, root)`` reads the dataset's tables from
``root`` and returns a lazy DataFrame for one of those stages.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.functions import coordinate_deltas, epoch_seconds
from trailspark.operators.blocks import DEFAULT_PAUSE_MINUTES, mark_pauses, split_into_blocks, summarize_blocks
from trailspark.operators.motion import drop_points_at_rest, first_speed_pass, rest_threshold
from trailspark.operators.series import DEFAULT_BUCKET_SECONDS
from trailspark.sources import tables
from trailspark.sources.activity_types import ActivityTypes
from trailspark.sources.feed import flatten_feed, load_points

POINT_COLUMNS = (
    "athlete", "activity_type", "block_id", "p_timestamp", "p_latitude", "p_longditude", "p_elevation",
    "p_speed_kmh", "p_temperature", "p_cadence", "p_heart_rate", "p_diff_distance_meters",
    "p_diff_time_seconds", "c_cumlative_distance_km", "c_elapsed_seconds",
)
BLOCK_COLUMNS = (
    "block_id", "athlete", "activity_type", "block_start_time", "block_total_distance_km",
    "block_duration_minutes", "block_avg_speed_kmh", "block_avg_heart_rate",
)
STAGE_KEYS = ("athlete", "activity_type", "file_path", "epoch_s", "lat", "lon")


@dataclass(frozen=True)
class Params:
    """Tunables of the preprocessing; defaults reproduce the published tables."""

    pause_minutes: float = DEFAULT_PAUSE_MINUTES
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS
    types: ActivityTypes = field(default_factory=ActivityTypes)
    # Pre-aggregate exact copies (re-delivered recordings) before the series
    # windows: costs one extra shuffle, bounds the work of copy-heavy feeds.
    collapse_copies: bool = False


def params_for(spark: SparkSession, root: str, **overrides) -> Params:
    types = ActivityTypes.from_table(tables.activity_types(spark, root))
    return Params(types=types, **overrides)


# ---------------------------------------------------------------- operators


def with_epoch(points: DataFrame) -> DataFrame:
    return points.withColumn("epoch_s", epoch_seconds(F.col("time")))


def timed(points: DataFrame) -> DataFrame:
    """Points with a usable time only (unusable times cannot be ordered)."""
    return with_epoch(points).where(F.col("epoch_s").isNotNull())


def kept_points(loaded: DataFrame, params: Params) -> DataFrame:
    """Steps 2-4: timed points that survive the rest filter (first-pass columns dropped)."""
    first = first_speed_pass(timed(loaded), params.bucket_seconds)
    return drop_points_at_rest(first, params.types.rest_speeds).drop("dt", "d_m", "speed_kmh", "_prev1")


def enrich(loaded: DataFrame, params: Params) -> DataFrame:
    """Steps 2-6 on loaded points: every per-point column of the pipeline."""
    if params.collapse_copies:
        return _enrich_collapsed(loaded, params)
    return split_into_blocks(kept_points(loaded, params), params.pause_minutes)


def _enrich_collapsed(loaded: DataFrame, params: Params) -> DataFrame:
    """``enrich`` over distinct rows with a copy count, copies restored at the end.

    Copies of a row are adjacent in series order, so every copy after the
    first has a zero gap, distance and speed: at rest for a type whose rest
    speed is above 0 (dropped by the filter), otherwise kept with zero legs
    and the same block, running distance and elapsed time as the first.
    """
    counted = loaded.groupBy(*loaded.columns).agg(F.count(F.lit(1)).alias("_copies"))
    limit = rest_threshold(F.col("activity_type"), params.types.rest_speeds)
    counted = counted.withColumn(
        "_copies", F.when(limit.isNull() | (limit <= 0), F.col("_copies")).otherwise(F.lit(1))
    )
    distinct = split_into_blocks(kept_points(counted, params), params.pause_minutes)
    copy_no = F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))
    expanded = distinct.select("*", copy_no.alias("_copy")).drop("_copies")
    extra = F.col("_copy") > 1
    self_prev = F.struct(*[F.col(c) for c in ("epoch_s", "lat", "lon", "ele", "hr")])
    return expanded.withColumns(
        {
            "dt": F.when(extra, F.lit(0).cast("bigint")).otherwise(F.col("dt")),
            "d_m": F.when(extra, F.lit(0.0)).otherwise(F.col("d_m")),
            "speed_kmh": F.when(extra, F.lit(0.0)).otherwise(F.col("speed_kmh")),
            "gap": F.when(extra, F.lit(0).cast("bigint")).otherwise(F.col("gap")),
            "new_block": F.when(extra, F.lit(0)).otherwise(F.col("new_block")),
            "mid_hr": F.when(extra, F.col("hr") * 1.0).otherwise(F.col("mid_hr")),
            "prev_ele": F.when(extra, F.col("ele")).otherwise(F.col("prev_ele")),
            "_prev2": F.when(extra, self_prev).otherwise(F.col("_prev2")),
        }
    ).drop("_copy")


def publish_points(enriched: DataFrame, *further: str) -> DataFrame:
    """The 15 published point columns, in order, with their historical names, and any ``further`` ones."""
    return enriched.select(
        "athlete",
        "activity_type",
        "block_id",
        F.col("time").alias("p_timestamp"),
        F.col("lat").alias("p_latitude"),
        F.col("lon").alias("p_longditude"),
        F.col("ele").alias("p_elevation"),
        F.col("speed_kmh").alias("p_speed_kmh"),
        F.col("atemp").alias("p_temperature"),
        F.col("cad").alias("p_cadence"),
        F.col("hr").alias("p_heart_rate"),
        F.col("d_m").alias("p_diff_distance_meters"),
        F.col("dt").alias("p_diff_time_seconds"),
        F.col("cum_km").alias("c_cumlative_distance_km"),
        F.col("elapsed_s").alias("c_elapsed_seconds"),
        *further,
    )


# ------------------------------------------------------------- dataset reads


def loaded_feed(spark: SparkSession, root: str, params: Params | None = None) -> DataFrame:
    params = params or params_for(spark, root)
    return load_points(flatten_feed(tables.track_points(spark, root)), params.types.default_types)


def enriched_feed(spark: SparkSession, root: str, params: Params | None = None) -> DataFrame:
    params = params or params_for(spark, root)
    return enrich(loaded_feed(spark, root, params), params)


def enriched_outings(spark: SparkSession, root: str) -> DataFrame:
    """Enriched points of the feed and of club outings, taken as one table."""
    params = params_for(spark, root)
    feed = tables.track_points(spark, root).unionAll(tables.club_points(spark, root))
    return enrich(load_points(flatten_feed(feed), params.types.default_types), params)


# ------------------------------------------------------ queries (spark, root)


def load_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Default-type points of every discoverable athlete, stray-text rows dropped."""
    return loaded_feed(spark, root)


def parse_time(spark: SparkSession, root: str) -> DataFrame:
    """Every feed row with its time text as whole epoch seconds (NULL when unusable)."""
    tp = tables.track_points(spark, root)
    return tp.select("file_path", "time", epoch_seconds(F.col("time")).alias("epoch_s"))


def _first_pass(spark: SparkSession, root: str) -> DataFrame:
    params = params_for(spark, root)
    return first_speed_pass(timed(loaded_feed(spark, root, params)), params.bucket_seconds)


def time_gap(spark: SparkSession, root: str) -> DataFrame:
    """Seconds since the previous point of the same series (first pass)."""
    return _first_pass(spark, root).select(*STAGE_KEYS, "dt")


def coordinate_delta_table(spark: SparkSession, root: str) -> DataFrame:
    """Previous position in radians and the differences to it, per series point."""
    first = _first_pass(spark, root)
    prev = F.col("_prev1")
    deltas = coordinate_deltas(F.col("lat"), F.col("lon"), prev["lat"], prev["lon"])
    return first.select(*STAGE_KEYS, *[c.alias(n) for n, c in deltas.items()])


def leg_distance(spark: SparkSession, root: str) -> DataFrame:
    """Great-circle metres from the previous point of the series."""
    return _first_pass(spark, root).select(*STAGE_KEYS, "d_m")


def point_speed(spark: SparkSession, root: str) -> DataFrame:
    """First speed pass: gap, distance and momentary km/h within each series."""
    return _first_pass(spark, root).select(*STAGE_KEYS, "dt", "d_m", "speed_kmh")


def rest_filter(spark: SparkSession, root: str) -> DataFrame:
    """First-pass rows whose speed is not below their type's rest speed."""
    params = params_for(spark, root)
    first = first_speed_pass(timed(loaded_feed(spark, root, params)), params.bucket_seconds)
    return drop_points_at_rest(first, params.types.rest_speeds).select(*STAGE_KEYS, "dt", "d_m", "speed_kmh")


def _marked(spark: SparkSession, root: str) -> DataFrame:
    params = params_for(spark, root)
    return mark_pauses(kept_points(loaded_feed(spark, root, params), params), params.pause_minutes)


def pause_gap(spark: SparkSession, root: str) -> DataFrame:
    """Gap to the previous kept point of the series, after the rest filter."""
    return _marked(spark, root).select(*STAGE_KEYS, "gap")


def block_starts(spark: SparkSession, root: str) -> DataFrame:
    """1 where a kept point follows a pause of at least the threshold."""
    return _marked(spark, root).select(*STAGE_KEYS, "new_block")


def block_sequence(spark: SparkSession, root: str) -> DataFrame:
    """Zero-based block number: the running count of pause flags."""
    return enriched_feed(spark, root).select(*STAGE_KEYS, "seq")


def block_id_table(spark: SparkSession, root: str) -> DataFrame:
    """Each kept point labelled with its block id."""
    return enriched_feed(spark, root).select(*STAGE_KEYS, "block_id")


def _block_stage(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    return enriched_feed(spark, root).select(
        "athlete", "activity_type", "block_id", "file_path", "epoch_s", "lat", "lon", *cols
    )


def block_speed(spark: SparkSession, root: str) -> DataFrame:
    """Second speed pass: legs recomputed inside each block (published values)."""
    return _block_stage(spark, root, "dt", "d_m", "speed_kmh")


def cumulative_distance(spark: SparkSession, root: str) -> DataFrame:
    """Running km within each block."""
    return _block_stage(spark, root, "cum_km")


def elapsed_time(spark: SparkSession, root: str) -> DataFrame:
    """Seconds since the first point of the block."""
    return _block_stage(spark, root, "elapsed_s")


def midpoint_heart_rate(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each point's heart rate and the previous one in its block."""
    return _block_stage(spark, root, "hr", "mid_hr")


def point_table(spark: SparkSession, root: str) -> DataFrame:
    """The publishable point table over the decoded feed."""
    return publish_points(enriched_feed(spark, root))


def block_table(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per activity block over the decoded feed."""
    return summarize_blocks(enriched_feed(spark, root))


def block_avg_speed(spark: SparkSession, root: str) -> DataFrame:
    """Block distance over block duration (NULL for zero duration)."""
    return block_table(spark, root).select("block_id", F.col("block_avg_speed_kmh").alias("avg_speed_kmh"))


def time_weighted_heart_rate(spark: SparkSession, root: str) -> DataFrame:
    """Trapezoid-rule mean heart rate per block; gaps without a reading still count as time."""
    return block_table(spark, root).select("block_id", F.col("block_avg_heart_rate").alias("avg_hr"))

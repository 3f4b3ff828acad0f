"""Exploration reports over the point and block tables.

Cycling speed distributions and their chart pivots, block counts and
totals, scatter inputs, map heatmaps, records and sensor coverage.  All are
plain aggregations, filters and (salted) rankings over the published tables
computed from the decoded feed of a dataset root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailspark.functions import grid_cell, utc_date, utc_year
from trailspark.operators.blocks import summarize_blocks
from trailspark.operators.ranking import top_k, top_k_per_group
from trailspark.plans.points import _marked, enriched_feed, loaded_feed, point_table, publish_points, timed
from trailspark.sources import tables

CYCLING = "Ride"
# Grid resolutions in cells per degree: about 1 km and about 100 m.
MAP_CELLS_PER_DEGREE = 100
FINE_CELLS_PER_DEGREE = 1000
# Requested athlete columns of the speed pivots when none are given.
DEFAULT_PIVOT_ATHLETES = ("ridgeline_73",)
SWEEP_MINUTES = (5, 10, 15, 30)


def block_table_facts(spark: SparkSession, root: str) -> DataFrame:
    return summarize_blocks(enriched_feed(spark, root), with_facts=True)


# ------------------------------------------------------------ speed reports


def speed_band_points(points: DataFrame, low: float = 5.0, high: float = 35.0) -> DataFrame:
    """Cycling points with ``low <= speed < high`` (upper bound excluded)."""
    speed = F.col("p_speed_kmh")
    return points.where((F.col("activity_type") == CYCLING) & (speed >= low) & (speed < high))


def speed_band(spark: SparkSession, root: str) -> DataFrame:
    """Cycling points between 5 and (not including) 35 km/h."""
    return speed_band_points(point_table(spark, root))


def speed_distribution_of(points: DataFrame) -> DataFrame:
    """Seconds and plain mean heart rate per whole km/h (half up) and athlete."""
    banded = speed_band_points(points)
    return (
        banded.groupBy(F.round("p_speed_kmh", 0).alias("speed"), "athlete")
        .agg(F.sum("p_diff_time_seconds").alias("seconds"), F.avg("p_heart_rate").alias("mean_heart_rate"))
        .orderBy("speed", "athlete")
    )


def speed_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Cycling speed distribution per rounded km/h and athlete."""
    return speed_distribution_of(point_table(spark, root))


def _speed_pivot(spark: SparkSession, root: str, value: str, athletes: Sequence[str]) -> DataFrame:
    dist = speed_distribution_of(point_table(spark, root))
    # One input row feeds each cell, so max() just moves the value into place.
    wide = dist.groupBy("speed").pivot("athlete", list(athletes)).agg(F.max(value))
    return wide.orderBy("speed")


def seconds_by_speed_pivot(spark: SparkSession, root: str, athletes: Sequence[str] = DEFAULT_PIVOT_ATHLETES) -> DataFrame:
    """Seconds at each rounded cycling speed, one column per requested athlete."""
    return _speed_pivot(spark, root, "seconds", athletes)


def heart_rate_by_speed_pivot(spark: SparkSession, root: str, athletes: Sequence[str] = DEFAULT_PIVOT_ATHLETES) -> DataFrame:
    """Mean heart rate at each rounded cycling speed, one column per requested athlete."""
    return _speed_pivot(spark, root, "mean_heart_rate", athletes)


def approx_speed_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of moving speeds per athlete and type (mergeable sketches)."""
    moving = point_table(spark, root).where(F.col("p_diff_time_seconds") > 0)
    q = F.percentile_approx("p_speed_kmh", [0.5, 0.9, 0.99], accuracy)
    return moving.groupBy("athlete", "activity_type").agg(q.alias("_q")).select(
        "athlete", "activity_type", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


# ------------------------------------------------------------ block reports


def activity_totals(spark: SparkSession, root: str) -> DataFrame:
    """Number of blocks per athlete and activity type: one more than the series has pauses."""
    marked = _marked(spark, root)
    return marked.groupBy("athlete", "activity_type").agg((F.sum("new_block") + 1).alias("blocks"))


def complete_ride_blocks_of(blocks: DataFrame) -> DataFrame:
    return blocks.where(
        (F.col("activity_type") == CYCLING)
        & F.col("block_avg_speed_kmh").isNotNull()
        & F.col("block_avg_heart_rate").isNotNull()
    )


def complete_ride_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Cycling blocks with both an average speed and an average heart rate."""
    return complete_ride_blocks_of(summarize_blocks(enriched_feed(spark, root)))


def speed_vs_heart_rate(spark: SparkSession, root: str) -> DataFrame:
    """Scatter input: one complete ride per row, speed against heart rate."""
    return complete_ride_blocks(spark, root).select("block_id", "athlete", "block_avg_speed_kmh", "block_avg_heart_rate")


def distance_vs_speed(spark: SparkSession, root: str) -> DataFrame:
    """Scatter input: one ride block per row, length against average speed."""
    blocks = summarize_blocks(enriched_feed(spark, root))
    return blocks.where(F.col("activity_type") == CYCLING).select(
        "block_id", "athlete", "block_total_distance_km", "block_avg_speed_kmh"
    )


def athlete_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Blocks, km, hours and overall speed per athlete, type and UTC start year."""
    facts = block_table_facts(spark, root)
    totals = facts.groupBy("athlete", "activity_type", utc_year(F.col("start_epoch")).alias("year")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.sum("block_total_distance_km").alias("total_km"),
        F.sum(F.col("block_duration_minutes") / 60.0).alias("total_hours"),
    )
    return totals.withColumn("avg_speed_kmh", F.try_divide(F.col("total_km"), F.col("total_hours")))


def weekly_distance(spark: SparkSession, root: str) -> DataFrame:
    """Blocks and km per athlete, type and ISO week (Monday, UTC) of the block start."""
    facts = block_table_facts(spark, root)
    day = utc_date(F.col("start_epoch"))
    monday = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    return facts.groupBy("athlete", "activity_type", monday.alias("week_start")).agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("block_total_distance_km").alias("total_km")
    )


def longest_blocks(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k longest blocks per athlete and type (ties by block id)."""
    blocks = summarize_blocks(enriched_feed(spark, root)).select(
        "athlete", "activity_type", "block_id", "block_total_distance_km"
    )
    ranked = top_k_per_group(
        blocks, ["athlete", "activity_type"], [F.desc("block_total_distance_km"), F.asc("block_id")], k
    )
    return ranked.select("athlete", "activity_type", "rank", "block_id", "block_total_distance_km")


def block_elevation_gain(spark: SparkSession, root: str) -> DataFrame:
    """Total climb and descent per block from adjacent elevation readings."""
    pts = enriched_feed(spark, root)
    diff = F.col("ele") - F.col("prev_ele")
    return pts.groupBy("block_id").agg(
        F.sum(F.when(diff.isNotNull(), F.greatest(diff, F.lit(0.0)))).alias("gain_m"),
        F.sum(F.when(diff.isNotNull(), F.greatest(-diff, F.lit(0.0)))).alias("loss_m"),
    )


def km_splits(spark: SparkSession, root: str) -> DataFrame:
    """Seconds taken for each whole kilometre of each block.

    T(k), the first elapsed time at which the running distance reaches k km,
    comes from the smallest elapsed time per whole-km level; a leg that
    jumps several levels assigns its time to each of them.
    """
    pts = point_table(spark, root)
    levels = pts.groupBy("block_id", "athlete", "activity_type", F.floor("c_cumlative_distance_km").alias("level")).agg(
        F.min("c_elapsed_seconds").alias("t")
    )
    by_level = Window.partitionBy("block_id").orderBy("level")
    levels = levels.withColumn("prev_level", F.coalesce(F.lag("level").over(by_level), F.lit(0)))
    reached = levels.where(F.col("level") >= 1).withColumn(
        "km", F.explode(F.sequence(F.col("prev_level") + 1, F.col("level")))
    )
    per_km = Window.partitionBy("block_id").orderBy("km")
    return reached.select(
        "block_id",
        "athlete",
        "activity_type",
        F.col("km").cast("int").alias("km"),
        (F.col("t") - F.coalesce(F.lag("t").over(per_km), F.lit(0))).cast("bigint").alias("split_seconds"),
    )


def heart_rate_bands(spark: SparkSession, root: str) -> DataFrame:
    """Seconds and points per 10-bpm heart rate band, athlete and type."""
    pts = point_table(spark, root).where(
        F.col("p_heart_rate").isNotNull() & F.col("p_diff_time_seconds").isNotNull()
    )
    band = (F.floor(F.col("p_heart_rate") / 10) * 10).cast("bigint")
    return pts.groupBy("athlete", "activity_type", band.alias("band")).agg(
        F.sum("p_diff_time_seconds").alias("seconds"), F.count(F.lit(1)).alias("points")
    )


def pause_threshold_sweep(spark: SparkSession, root: str, minutes: Sequence[int] = SWEEP_MINUTES) -> DataFrame:
    """Blocks per athlete and type for several pause thresholds.

    A series has one block more than it has pauses, so the count is an
    aggregate over the gaps between kept points for every threshold at once.
    """
    gaps = _marked(spark, root).select("athlete", "activity_type", "gap")
    per_threshold = [
        F.struct(F.lit(int(m)).alias("m"), F.sum(F.when(F.col("gap") >= 60 * m, 1).otherwise(0)).alias("pauses"))
        for m in minutes
    ]
    counted = gaps.groupBy("athlete", "activity_type").agg(F.array(*per_threshold).alias("t"))
    return counted.select("athlete", "activity_type", F.explode("t").alias("t")).select(
        "athlete",
        "activity_type",
        F.col("t.m").cast("int").alias("threshold_minutes"),
        (F.col("t.pauses") + 1).cast("bigint").alias("blocks"),
    )


def gap_histogram(spark: SparkSession, root: str, cap_seconds: int = 3600) -> DataFrame:
    """Raw gaps between consecutive series points per type; long gaps pooled."""
    from trailspark.plans.points import time_gap

    gaps = time_gap(spark, root).where(F.col("dt").isNotNull())
    gap = F.when(F.col("dt") > cap_seconds, F.lit(cap_seconds + 1)).otherwise(F.col("dt")).cast("bigint")
    return gaps.groupBy("activity_type", gap.alias("gap_seconds")).agg(F.count(F.lit(1)).alias("gaps"))


# -------------------------------------------------------------- map reports


def _cells(points: DataFrame, per_degree: int) -> DataFrame:
    return points.where(F.col("p_latitude").isNotNull() & F.col("p_longditude").isNotNull()).withColumns(
        {"cell_lat": grid_cell(F.col("p_latitude"), per_degree), "cell_lon": grid_cell(F.col("p_longditude"), per_degree)}
    )


def grid_heatmap_of(points: DataFrame) -> DataFrame:
    cells = _cells(points, MAP_CELLS_PER_DEGREE)
    return cells.groupBy("activity_type", "cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("points"),
        F.countDistinct("athlete").alias("athletes"),
        F.coalesce(F.sum("p_diff_time_seconds"), F.lit(0)).cast("bigint").alias("seconds"),
    )


def grid_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Points, distinct athletes and seconds per ~1 km grid cell and type."""
    return grid_heatmap_of(point_table(spark, root))


def top_cells(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k most popular cells per type: by athletes, then points."""
    heat = grid_heatmap(spark, root)
    order = [F.desc("athletes"), F.desc("points"), F.asc("cell_lat"), F.asc("cell_lon")]
    ranked = top_k_per_group(heat, ["activity_type"], order, k)
    return ranked.select("activity_type", "rank", "cell_lat", "cell_lon", "athletes", "points")


def _block_ends(facts: DataFrame) -> DataFrame:
    first, last = F.col("first_point"), F.col("last_point")
    ends = facts.select(
        "athlete",
        "activity_type",
        "block_id",
        grid_cell(first["lat"], MAP_CELLS_PER_DEGREE).alias("start_cell_lat"),
        grid_cell(first["lon"], MAP_CELLS_PER_DEGREE).alias("start_cell_lon"),
        grid_cell(last["lat"], MAP_CELLS_PER_DEGREE).alias("end_cell_lat"),
        grid_cell(last["lon"], MAP_CELLS_PER_DEGREE).alias("end_cell_lon"),
    )
    return ends.dropna(subset=["start_cell_lat", "start_cell_lon", "end_cell_lat", "end_cell_lon"])


def repeated_routes(spark: SparkSession, root: str) -> DataFrame:
    """Start/end cell pairs an athlete rides (runs, skis) in at least two blocks."""
    keys = ["athlete", "activity_type", "start_cell_lat", "start_cell_lon", "end_cell_lat", "end_cell_lon"]
    counted = _block_ends(block_table_facts(spark, root)).groupBy(*keys).agg(F.count(F.lit(1)).alias("blocks"))
    return counted.where(F.col("blocks") >= 2)


def usual_start_cell(spark: SparkSession, root: str) -> DataFrame:
    """Each athlete's most common block start cell (ties: smaller lat, then lon)."""
    return usual_start_cell_of(block_table_facts(spark, root))


def usual_start_cell_of(facts: DataFrame) -> DataFrame:
    starts = _block_ends(facts).groupBy("athlete", "start_cell_lat", "start_cell_lon").agg(
        F.count(F.lit(1)).alias("blocks")
    )
    best = starts.groupBy("athlete").agg(
        F.max(F.struct("blocks", (-F.col("start_cell_lat")).alias("nlat"), (-F.col("start_cell_lon")).alias("nlon"))).alias("m")
    )
    return best.select(
        "athlete",
        (-F.col("m.nlat")).cast("bigint").alias("cell_lat"),
        (-F.col("m.nlon")).cast("bigint").alias("cell_lon"),
        F.col("m.blocks").alias("blocks"),
    )


def approx_distinct_cells(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ~100 m cells visited per athlete (HyperLogLog++)."""
    cells = _cells(point_table(spark, root), FINE_CELLS_PER_DEGREE)
    return cells.groupBy("athlete").agg(
        # One well-mixed 64-bit key per cell hashes better than a struct of two.
        F.approx_count_distinct(F.xxhash64("cell_lat", "cell_lon"), rsd).cast("double").alias("cells")
    )


def approx_active_days(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct UTC days with points per athlete (HyperLogLog++)."""
    pts = timed(loaded_feed(spark, root))
    return pts.groupBy("athlete").agg(
        F.approx_count_distinct(utc_date(F.col("epoch_s")), rsd).cast("double").alias("days")
    )


# ---------------------------------------------------------- raw feed reports


def point_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of decoded points as delivered, bad and repeated rows included."""
    return tables.track_points(spark, root).agg(F.count(F.lit(1)).alias("n"))


def elevation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Points per exact elevation; missing elevation is one group."""
    return tables.track_points(spark, root).groupBy("ele").agg(F.count(F.lit(1)).alias("n"))


def top_elevations(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k most frequent elevations (ties: smaller first, missing first)."""
    counts = elevation_counts(spark, root)
    ranked = top_k(counts, [F.desc("n"), F.asc_nulls_first("ele")], k)
    return ranked.select("rank", "ele", "n")


def preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """Any n decoded points for a quick look."""
    return tables.track_points(spark, root).limit(n)


def sensor_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of loaded points with heart rate, cadence, temperature, elevation."""
    pts = loaded_feed(spark, root)

    def share(c: str):
        return F.avg(F.when(F.col(c).isNotNull(), 1.0).otherwise(0.0))

    return pts.groupBy("athlete", "activity_type").agg(
        F.count(F.lit(1)).alias("points"),
        share("hr").alias("hr_share"),
        share("cad").alias("cad_share"),
        share("atemp").alias("temp_share"),
        share("ele").alias("ele_share"),
    )


def heart_rate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Time text and heart rate pulled out of the nested sensor struct."""
    tp = tables.track_points(spark, root)
    return tp.select("time", F.col("extensions.track_point_extension.hr").alias("hr"))


def published_points(spark: SparkSession, root: str) -> DataFrame:
    return publish_points(enriched_feed(spark, root))


# ------------------------------------------------------- added summaries

# Cycling speed band (km/h) in which heart rate is compared month to month.
FITNESS_BAND_KMH = (20.0, 30.0)


def athlete_fitness_trend(spark: SparkSession, root: str, band: tuple[float, float] = FITNESS_BAND_KMH) -> DataFrame:
    """Monthly time-weighted heart rate of cycling within a fixed speed band.

    At a fixed speed a falling heart rate suggests rising fitness.  Per
    athlete and UTC month of the point: ``seconds`` in the band and
    ``avg_hr`` = Σ(dt·hr) / Σ dt over band points with a heart rate.
    """
    e = enriched_feed(spark, root)
    low, high = band
    riding = e.where(
        (F.col("activity_type") == CYCLING) & (F.col("speed_kmh") >= low) & (F.col("speed_kmh") < high)
        & F.col("dt").isNotNull() & (F.col("dt") > 0)
    )
    month = F.trunc(utc_date(F.col("epoch_s")), "month")
    with_hr = F.col("hr").isNotNull()
    return riding.groupBy("athlete", month.alias("month")).agg(
        F.sum("dt").alias("seconds"),
        F.try_divide(
            F.sum(F.when(with_hr, F.col("dt") * F.col("hr"))), F.sum(F.when(with_hr, F.col("dt"))).cast("double")
        ).alias("avg_hr"),
    )


def athlete_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete: blocks, activity types, km, hours and first and last active UTC day."""
    facts = block_table_facts(spark, root)
    day = utc_date(F.col("start_epoch"))
    return facts.groupBy("athlete").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.countDistinct("activity_type").alias("activity_types"),
        F.sum("block_total_distance_km").alias("total_km"),
        F.sum(F.col("block_duration_minutes") / 60.0).alias("total_hours"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )

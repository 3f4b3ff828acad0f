"""Reports for athletes and coaches: training load, climbs, commutes, tracks fit for sharing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailspark.functions import grid_cell
from trailspark.functions.time import utc_date
from trailspark.operators.blocks import summarize_blocks
from trailspark.operators.ranking import top_k_per_group
from trailspark.operators.series import latest_flagged
from trailspark.plans.points import enriched_feed, publish_points
from trailspark.plans.reports import MAP_CELLS_PER_DEGREE, block_table_facts, usual_start_cell_of
from trailspark.storage import stored

MIN_CLIMB_M = 2.5
CELLS_AROUND = 360 * MAP_CELLS_PER_DEGREE


def training_load(spark: SparkSession, root: str) -> DataFrame:
    """Hours per athlete and active UTC day, over 7 and 28 days, and the ratio of their daily means."""
    facts = block_table_facts(spark, root)
    days = facts.groupBy("athlete", utc_date(F.col("start_epoch")).alias("day")).agg(
        F.sum(F.col("block_duration_minutes") / 60.0).alias("hours")
    )
    by_day = Window.partitionBy("athlete").orderBy(F.unix_date("day"))
    days = days.withColumns({f"hours_{n}d": F.sum("hours").over(by_day.rangeBetween(1 - n, 0)) for n in (7, 28)})
    return days.withColumn("load_ratio", F.try_divide(F.col("hours_7d") / 7.0, F.col("hours_28d") / 28.0))


def climbs_of(enriched: DataFrame, min_gain_m: float = MIN_CLIMB_M) -> DataFrame:
    """Stretches of a block without descent that gain more than ``min_gain_m``.

    Elevation never falls within a stretch, so its level legs at the lowest
    and highest elevation are those before and after the climb.  Sums per
    elevation are therefore enough; no stretch is gathered or sorted.
    """
    rise = F.col("ele") - F.col("prev_ele")
    runs = latest_flagged(enriched.withColumn("_breaks", F.coalesce(rise < 0, F.lit(True))), "_breaks", "_run")
    block = ["athlete", "activity_type", "block_id"]
    levels = runs.where(F.col("ele").isNotNull()).groupBy(*block, "_run", "ele").agg(
        F.sum(F.when(rise > 0, F.col("d_m")).otherwise(0.0)).alias("up_m"),
        F.sum(F.when(rise == 0, F.col("d_m")).otherwise(0.0)).alias("level_m"),
        F.max("elapsed_s").alias("left_at"),
    )
    ends = levels.groupBy(*block, "_run").agg(
        F.min("ele").alias("low"),
        F.max("ele").alias("high"),
        F.min_by("left_at", "ele").alias("start_seconds"),
        (F.sum("up_m") + F.sum("level_m") - F.min_by("level_m", "ele") - F.max_by("level_m", "ele")).alias("length_m"),
    )
    gain = F.col("high") - F.col("low")
    in_order = Window.partitionBy(*block).orderBy("_run")
    return ends.where(gain > min_gain_m).select(
        "block_id", "athlete", "activity_type", F.row_number().over(in_order).alias("climb"),
        "start_seconds", "length_m", gain.alias("gain_m"),
        F.try_divide(100.0 * gain, F.col("length_m")).alias("avg_gradient_pct"),
    )


def block_climbs(spark: SparkSession, root: str) -> DataFrame:
    """Sustained climbs inside blocks with their length, gain and average gradient."""
    return climbs_of(enriched_feed(spark, root))


def commutes_of(facts: DataFrame) -> DataFrame:
    """Whether each block is a weekday trip between the athlete's two most common weekday places."""

    def cell(point: str):
        lat, lon = (grid_cell(F.col(f"{point}.{c}"), MAP_CELLS_PER_DEGREE) for c in ("lat", "lon"))
        return F.when(lat.isNotNull() & lon.isNotNull(), F.struct(lat.alias("cell_lat"), lon.alias("cell_lon")))

    weekday = F.weekday(utc_date(F.col("start_epoch"))) < 5
    trips = facts.select(
        "block_id", "athlete", "activity_type", weekday.alias("weekday"),
        cell("first_point").alias("start"), cell("last_point").alias("end"),
    )
    visits = trips.where("weekday and start is not null and end is not null").select("athlete", F.explode(F.array("start", "end")).alias("cell"))
    counts = visits.groupBy("athlete", "cell").agg(F.count("*").alias("n")).select("athlete", "n", "cell.*")
    ranked = top_k_per_group(counts, ["athlete"], [F.desc("n"), F.asc("cell_lat"), F.asc("cell_lon")], 2)
    place = F.struct("cell_lat", "cell_lon")
    places = ranked.groupBy("athlete").agg(
        F.max(F.when(F.col("rank") == 1, place)).alias("one"), F.max(F.when(F.col("rank") == 2, place)).alias("two")
    )
    between = F.expr("weekday and ((start = one and end = two) or (start = two and end = one))")
    return trips.join(places, "athlete", "left").select(
        "block_id", "athlete", "activity_type", F.coalesce(between, F.lit(False)).alias("commute")
    )


def commute_detection(spark: SparkSession, root: str) -> DataFrame:
    """Every block, flagged if it is a commute."""
    return commutes_of(stored(block_table_facts(spark, root), "commutes"))


def shareable_of(enriched: DataFrame) -> DataFrame:
    """Published points outside the usual starting cell of their athlete and the eight cells around it.

    Points without a position, and athletes without a usual starting cell, can't be judged and stay out.
    """
    homes = usual_start_cell_of(summarize_blocks(enriched, with_facts=True))
    homes = homes.select("athlete", F.col("cell_lat").alias("home_lat"), F.col("cell_lon").alias("home_lon"))
    points = publish_points(enriched)
    north = grid_cell(F.col("p_latitude"), MAP_CELLS_PER_DEGREE) - F.col("home_lat")
    east = grid_cell(F.col("p_longditude"), MAP_CELLS_PER_DEGREE) - F.col("home_lon")
    at_home = (F.abs(north) <= 1) & (F.pmod(east + 1, F.lit(CELLS_AROUND)) <= 2)
    located = F.col("p_latitude").isNotNull() & F.col("p_longditude").isNotNull()
    return points.join(homes, "athlete").where(located & ~at_home).select(*points.columns)


def shareable_points(spark: SparkSession, root: str) -> DataFrame:
    """The point table without the surroundings of athletes' homes."""
    return shareable_of(stored(enriched_feed(spark, root), "shareable"))

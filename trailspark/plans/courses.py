"""Where blocks lead: blocks on the same course, places that athletes keep returning to, tracks on a time grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark.functions import grid_cell, utc_date
from trailspark.operators.blocks import summarize_blocks
from trailspark.operators.components import connected_components
from trailspark.operators.series import BUCKET, SERIES_ORDER, previous_in_series
from trailspark.plans.points import enriched_feed, enriched_outings
from trailspark.plans.reports import MAP_CELLS_PER_DEGREE
from trailspark.storage import stored

SIMILARITY = (1, 3)
BLOCKS_AT_ONCE = 500
DAYS_TO_RETURN = 3
GRID_SECONDS = 10
CELLS_AROUND = 360 * MAP_CELLS_PER_DEGREE


def in_cells(points: DataFrame) -> DataFrame:
    """Located points with ``cell_lat`` and ``cell_lon``."""
    located = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.withColumns({f"cell_{c}": grid_cell(F.col(c), MAP_CELLS_PER_DEGREE) for c in ("lat", "lon")})


def similar_courses(points: DataFrame, similarity: tuple[int, int] = SIMILARITY, blocks_at_once: int = BLOCKS_AT_ONCE) -> DataFrame:
    """Pairs of blocks of one type whose sets of map cells are similar.

    ``similarity`` is the least share of common cells among those of both, as
    a fraction.  Cells are ranked by how few blocks pass them.  Two similar courses share
    one of their first cells, so only these are joined, and busy places hardly
    bring blocks together.  Where a cell still has many blocks, they are dealt into parts,
    and each pair of parts is joined by itself.
    """
    part, whole = similarity
    cell = F.shiftleft(F.col("cell_lat"), 32) + F.col("cell_lon")
    visits = stored(in_cells(points).select("activity_type", "block_id", cell.alias("cell")).distinct(), "visits")
    visitors = visits.groupBy("activity_type", "cell").agg(F.count(F.lit(1)).alias("blocks"))
    ranked = F.sort_array(F.collect_list(F.struct("blocks", "cell")))
    courses = visits.join(visitors, ["activity_type", "cell"]).groupBy("activity_type", "block_id").agg(ranked.alias("ranked"))
    courses = stored(courses.select("*", F.size("ranked").alias("n")).where("n >= 2"), "courses")

    first = F.col("n") - F.floor((F.col("n") * part + whole - 1) / whole).cast("int") + 1
    postings = courses.select("activity_type", "block_id", "n", F.explode(F.slice("ranked", F.lit(1), first)).alias("at"))
    parts = F.ceil(F.col("at.blocks") / blocks_at_once).cast("int")
    postings = postings.select("activity_type", "block_id", "n", "at.cell", parts.alias("parts"), F.pmod(F.xxhash64("block_id"), parts).cast("int").alias("own"))
    one = postings.select("*", F.explode(F.sequence("own", F.col("parts") - 1)).alias("with"))
    other = postings.select(
        "activity_type", "cell", F.explode(F.sequence(F.lit(0), "own")).alias("own"), F.col("own").alias("with"),
        F.col("block_id").alias("other_id"), F.col("n").alias("other_n"),
    )
    sizes_fit = F.least("n", "other_n") * whole >= F.greatest("n", "other_n") * part
    once = (F.col("own") < F.col("with")) | (F.col("block_id") < F.col("other_id"))
    pairs = one.join(other, ["activity_type", "cell", "own", "with"]).where(sizes_fit & once)
    pairs = pairs.select(F.least("block_id", "other_id").alias("block_a"), F.greatest("block_id", "other_id").alias("block_b")).distinct()

    for side in ("a", "b"):
        cells = F.col("ranked.cell").alias(f"cells_{side}")
        pairs = pairs.join(courses.select(F.col("block_id").alias(f"block_{side}"), *(["activity_type"] if side == "a" else []), cells), f"block_{side}")
    shared = F.size(F.array_intersect("cells_a", "cells_b")).cast("bigint")
    pairs = pairs.select("activity_type", "block_a", "block_b", shared.alias("shared_cells"), (F.size("cells_a") + F.size("cells_b")).alias("both"))
    union = F.col("both") - F.col("shared_cells")
    return pairs.where(F.col("shared_cells") * whole >= union * part).select(
        "activity_type", "block_a", "block_b", "shared_cells", (F.col("shared_cells") / union).alias("similarity")
    )


def matched_courses(spark: SparkSession, root: str, similarity: tuple[int, int] = SIMILARITY) -> DataFrame:
    """Blocks that share much of their course, with the average speed of both."""
    enriched = stored(enriched_feed(spark, root).drop("_prev2"), "enriched")
    speeds = summarize_blocks(enriched).select("block_id", "block_avg_speed_kmh")
    pairs = similar_courses(enriched, similarity)
    for side in ("a", "b"):
        pairs = pairs.join(speeds.toDF(f"block_{side}", f"speed_{side}_kmh"), f"block_{side}")
    return pairs.select("activity_type", "block_a", "block_b", "shared_cells", "similarity", "speed_a_kmh", "speed_b_kmh")


def places_of(points: DataFrame, days: int = DAYS_TO_RETURN) -> DataFrame:
    """Connected regions of the cells that an athlete visited on at least ``days`` different days."""
    key = ["athlete", "cell_lat", "cell_lon"]
    by_day = in_cells(points).groupBy(*key, utc_date(F.col("epoch_s")).alias("day")).agg(F.coalesce(F.sum("dt"), F.lit(0)).alias("seconds"))
    by_day = stored(by_day, "cell-days")
    frequent = stored(by_day.groupBy(*key).agg(F.count(F.lit(1)).alias("days")).where(F.col("days") >= days).select(*key), "frequent-cells")

    half = CELLS_AROUND // 2
    east = F.pmod(F.col("cell_lon") + F.col("e") + half, F.lit(CELLS_AROUND)) - half
    steps = F.array(*(F.struct(F.lit(n).alias("n"), F.lit(e).alias("e")) for n, e in ((0, 1), (1, -1), (1, 0), (1, 1))))
    around = frequent.select("*", F.inline(steps)).select(
        "athlete", (F.col("cell_lat") + F.col("n")).alias("cell_lat"), east.alias("cell_lon"), F.struct(*key).alias("a")
    )
    links = around.join(frequent, key).select("a", F.struct(*key).alias("b"))
    found = connected_components(links)
    members = frequent.join(found, F.struct(*key) == F.col("node"), "left").select(*key, F.coalesce("component", F.struct(*key)).alias("place"))
    visited = by_day.join(members, key)
    per_day = visited.groupBy("place", "day").agg(F.sum("seconds").alias("seconds"))
    totals = per_day.groupBy("place").agg(F.count(F.lit(1)).alias("days"), F.sum("seconds").cast("bigint").alias("seconds"))
    sizes = members.groupBy("place").agg(F.count(F.lit(1)).alias("cells"))
    return sizes.join(totals, "place").select("place.*", "cells", "days", "seconds")


def frequent_places(spark: SparkSession, root: str) -> DataFrame:
    """The areas each athlete keeps returning to, named by their southernmost cell."""
    return places_of(enriched_outings(spark, root))


def _between(start: Column, end: Column, share: Column) -> Column:
    return start + (end - start) * share


def resampled(points: DataFrame, seconds: int = GRID_SECONDS) -> DataFrame:
    """Every block's track at the multiples of ``seconds`` since the epoch.

    Position and distance are linear in time between the located rows before
    and after; the heart rate is that of the latest one.
    """
    series = ["athlete", "activity_type"]
    fields = ["epoch_s", "lat", "lon", "cum_km", "hr", "seq"]
    located = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    last = F.max_by(F.struct("lat", "lon", "cum_km", "hr", "seq", "block_id"), F.struct(*SERIES_ORDER))
    instants = located.groupBy(*series, BUCKET, "epoch_s").agg(last.alias("row")).select(*series, BUCKET, "epoch_s", "row.*")
    legs = previous_in_series(instants, fields, "_from", order=["epoch_s"])
    start = F.when(F.col("_from.seq") == F.col("seq"), F.col("_from"))
    legs = legs.withColumn("_from", start)
    # Grid instants after the row before, up to this one.
    first = F.floor(F.coalesce(F.col("_from.epoch_s"), F.col("epoch_s") - 1) / seconds) + 1
    last_one = F.floor(F.col("epoch_s") / seconds)
    grid = F.when(first <= last_one, F.sequence(first * seconds, last_one * seconds, F.lit(seconds).cast("bigint")))
    rows = legs.withColumn("at", F.explode(grid))
    span = F.col("epoch_s") - F.col("_from.epoch_s")
    share = (F.col("at") - F.col("_from.epoch_s")) / span
    here = F.col("at") == F.col("epoch_s")
    east = F.pmod(F.col("lon") - F.col("_from.lon") + 180.0, F.lit(360.0)) - 180.0
    longitude = F.when(here, F.col("lon")).otherwise(F.col("_from.lon") + east * share)
    wrapped = F.when((longitude >= -180) & (longitude < 180), longitude).otherwise(F.pmod(longitude + 180.0, F.lit(360.0)) - 180.0)
    return rows.select(
        "block_id",
        *series,
        F.col("at").alias("epoch_s"),
        F.when(here, F.col("lat")).otherwise(_between(F.col("_from.lat"), F.col("lat"), share)).alias("latitude"),
        wrapped.alias("longitude"),
        F.when(here, F.col("cum_km")).otherwise(_between(F.col("_from.cum_km"), F.col("cum_km"), share)).alias("distance_km"),
        F.when(here, F.col("hr")).otherwise(F.col("_from.hr")).alias("heart_rate"),
    )


def resampled_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Tracks of all blocks at the same regular instants, to compare, average or animate them."""
    return resampled(enriched_feed(spark, root))

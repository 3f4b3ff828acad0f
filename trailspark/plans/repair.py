"""Set aside positions that can't be real, and rebuild the blocks without them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailspark import storage
from trailspark.operators.blocks import summarize_blocks
from trailspark.operators.motion import leg_columns
from trailspark.operators.series import DEFAULT_BUCKET_SECONDS, SERIES_KEYS, next_in_series, previous_in_series, with_time_bucket
from trailspark.plans.points import enrich, loaded_feed, params_for, timed
from trailspark.sources.feed import LOADED_COLUMNS

NO_FIX, JUMP = "no fix", "jump"
MAX_SPEED_KMH = 150.0


def judge_positions(points: DataFrame, max_speed_kmh: float = MAX_SPEED_KMH, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Timed points with the ``reason`` to remove each, NULL for those to keep.

    A point has no fix without latitude or longitude, or with both 0.  Of the
    other positions of a series, one that is reached and left faster than
    ``max_speed_kmh`` is a jump.  Repeated rows count as one position, and all
    positions are judged before any is removed.
    """
    lat, lon = F.col("lat"), F.col("lon")
    no_fix = lat.isNull() | lon.isNull() | ((lat == 0) & (lon == 0))
    position = ["epoch_s", "lat", "lon"]
    places = with_time_bucket(points.where(~no_fix).select(*SERIES_KEYS, *position).distinct(), bucket_seconds)
    reached = previous_in_series(places, position, "_prev", order=position).withColumns(leg_columns("_prev"))
    both = next_in_series(reached.select(*places.columns, "speed_kmh"), ["speed_kmh"], "_next", order=position)
    jumps = both.where((F.col("speed_kmh") > max_speed_kmh) & (F.col("_next.speed_kmh") > max_speed_kmh))
    jumps = jumps.select(*SERIES_KEYS, *position, F.lit(JUMP).alias("_jump"))
    judged = points.join(jumps, [*SERIES_KEYS, *position], "left")
    return judged.select(*points.columns, F.when(no_fix, NO_FIX).otherwise(F.col("_jump")).alias("reason"))


def repair_gps_jumps(
    spark: SparkSession, root: str, max_speed_kmh: float = MAX_SPEED_KMH, removed_dir: str | None = None
) -> DataFrame:
    """The block table without lost fixes and jumps; the removed points go to ``removed_dir`` with their reason."""
    params = params_for(spark, root)
    judged = storage.stored(judge_positions(timed(loaded_feed(spark, root, params)), max_speed_kmh, params.bucket_seconds), "judged")
    judged.where("reason is not null").write.parquet(removed_dir or storage.fresh_dir(spark, "removed-points"))
    return summarize_blocks(enrich(judged.where("reason is null").select(*LOADED_COLUMNS), params))

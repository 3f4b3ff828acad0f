"""Activity blocks: pause detection, block numbering, in-block legs and totals.

After the rest filter, a gap of at least the pause threshold between two
kept points of a series starts a new block.  Block numbers are the running
count of such pauses, so they are positional within the series.  Legs,
running distance and elapsed time are then recomputed inside each block:
the leg that bridges two blocks counts towards neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailspark.functions import block_id, haversine_m, speed_kmh
from trailspark.operators.motion import leg_columns
from trailspark.operators.series import BUCKET, SERIES_KEYS, SERIES_ORDER, bucket_window, previous_in_series, segmented_running_totals

DEFAULT_PAUSE_MINUTES = 10


def mark_pauses(kept: DataFrame, pause_minutes: float = DEFAULT_PAUSE_MINUTES) -> DataFrame:
    """Gap to the previous kept point and the new-block flag.

    Adds ``gap`` (NULL on a series' first kept point), ``new_block`` (1 when
    ``gap`` is at least the threshold, else 0) and the struct ``_prev2``.
    ``kept`` must carry the time bucket column.
    """
    with_prev = previous_in_series(kept, ["epoch_s", "lat", "lon", "ele", "hr"], "_prev2")
    gap = F.col("epoch_s") - F.col("_prev2")["epoch_s"]
    flag = F.when(gap >= F.lit(int(pause_minutes * 60)), 1).otherwise(0)
    return with_prev.withColumns({"gap": gap, "new_block": flag.cast("int")})


def block_legs(marked: DataFrame) -> DataFrame:
    """Second speed pass: legs against the previous point of the same block.

    A point's predecessor within its block is its series predecessor unless
    the point opens a block, so this reuses ``_prev2`` without another window.
    Adds ``dt``, ``d_m``, ``speed_kmh``, ``mid_hr`` (mean of this and the
    previous heart rate in the block) and ``prev_ele`` (previous elevation in
    the block).
    """
    in_block = F.when(F.col("new_block") == 0, F.col("_prev2"))
    legs = marked.withColumn("_bprev", in_block)
    legs = legs.withColumns(leg_columns("_bprev"))
    return legs.withColumns(
        {"mid_hr": 0.5 * (F.col("hr") + F.col("_bprev")["hr"]), "prev_ele": F.col("_bprev")["ele"]}
    ).drop("_bprev")


def number_blocks(legs: DataFrame) -> DataFrame:
    """Block number, running km and elapsed seconds within each block.

    Adds ``seq``, ``block_id``, ``cum_km`` and ``elapsed_s``; rows with equal
    time share their running values.
    """
    totals = segmented_running_totals(legs, flag="new_block", amount="d_m")
    return totals.withColumns(
        {
            "block_id": block_id(F.col("athlete"), F.col("activity_type"), F.col("seq")),
            "cum_km": F.col("seg_total") / 1000.0,
            "elapsed_s": (F.col("epoch_s") - F.col("seg_start")).cast("bigint"),
        }
    ).drop("seg_total", "seg_start")


def split_into_blocks(kept: DataFrame, pause_minutes: float = DEFAULT_PAUSE_MINUTES) -> DataFrame:
    """``mark_pauses``, ``block_legs`` and ``number_blocks`` in one step, with the same columns.

    Each bucket is first worked out as if nothing came before it.  Only its first
    point then needs the last one of an earlier bucket, so a single summary per
    bucket settles pauses, block numbers and running distances, and the points
    are gone through twice instead of once for every step.
    """
    part = [BUCKET, *SERIES_KEYS]
    pause_s = F.lit(int(pause_minutes * 60))
    position = F.struct("epoch_s", "lat", "lon", "ele", "hr")
    in_order = bucket_window()
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Points of equal time share their running distance.
    upto_time = Window.partitionBy(*part).orderBy("epoch_s").rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def pause(gap: Column) -> Column:
        return F.when(gap >= pause_s, 1).otherwise(0)

    def leg_m(point: Column, before: Column) -> Column:
        return haversine_m(point["lat"], point["lon"], before["lat"], before["lon"])

    here, before = F.col("_here"), F.col("_before")
    local = kept.withColumn("_here", position).withColumns(
        {"_before": F.lag("_here").over(in_order), "_is_last": F.lead(F.lit(1)).over(in_order).isNull()}
    )
    local = local.withColumn("_pause", pause(F.col("epoch_s") - before["epoch_s"]))
    local = local.withColumn("_leg", F.when(F.col("_pause") == 0, leg_m(here, before)).otherwise(0.0))
    paused = F.col("_pause") == 1
    local = local.withColumns(
        {
            "_pauses": F.sum("_pause").over(so_far),
            "_opened": F.max(F.when(paused, F.col("epoch_s"))).over(so_far),
            "_run": F.sum("_leg").over(so_far),
        }
    )
    # The leg of a point that opens a block is 0 and no leg is negative.
    local = local.withColumns({"_total": F.max("_run").over(upto_time), "_base": F.max(F.when(paused, F.col("_run"))).over(upto_time)})

    buckets = local.groupBy(*part).agg(
        F.first(F.when(before.isNull(), here), ignorenulls=True).alias("_first"),
        F.first(F.when(F.col("_is_last"), here), ignorenulls=True).alias("_last"),
        F.max("_pauses").alias("_inner"),
        F.max("_opened").alias("_last_opened"),
        (F.max("_run") - F.coalesce(F.max("_base"), F.lit(0.0))).alias("_tail"),
    )
    by_bucket = Window.partitionBy(*SERIES_KEYS).orderBy(BUCKET)
    first, carried = F.col("_first"), F.col("_carried")
    buckets = buckets.withColumn("_carried", F.lag("_last").over(by_bucket))
    buckets = buckets.withColumn("_first_pause", pause(first["epoch_s"] - carried["epoch_s"]))
    buckets = buckets.withColumn("_first_leg", F.when(F.col("_first_pause") == 0, leg_m(first, carried)).otherwise(0.0))
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumns(
        {
            "_pauses_before": F.coalesce(F.sum(F.col("_inner") + F.col("_first_pause")).over(earlier), F.lit(0)),
            "_run_of_buckets": F.sum(F.when(F.col("_inner") + F.col("_first_pause") > 0, 1).otherwise(0)).over(
                by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        }
    )
    in_run = Window.partitionBy(*SERIES_KEYS, "_run_of_buckets").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    buckets = buckets.withColumns(
        {
            "_open_m": F.sum(F.col("_tail") + F.when(F.col("_inner") == 0, F.col("_first_leg")).otherwise(0.0)).over(in_run),
            "_open_since": F.first(F.coalesce("_last_opened", first["epoch_s"])).over(in_run),
        }
    )
    carry = buckets.select(
        *part, "_carried", "_first_pause", "_first_leg", "_pauses_before", first["epoch_s"].alias("_first_s"),
        F.lag("_open_m").over(by_bucket).alias("_carried_m"), F.lag("_open_since").over(by_bucket).alias("_carried_since"),
    )

    out = local.join(carry, part, "left").withColumn("_prev2", F.coalesce(before, carried))
    out = out.withColumn("gap", F.col("epoch_s") - F.col("_prev2")["epoch_s"])
    out = out.withColumn("new_block", pause(F.col("gap")))
    inner_block, goes_on = F.col("_pauses") > 0, F.col("_first_pause") == 0
    in_block = F.col("new_block") == 0
    carried_m = F.when(goes_on, F.coalesce("_carried_m", F.lit(0.0))).otherwise(0.0)
    seg_start = F.when(inner_block, F.col("_opened")).when(goes_on, F.coalesce("_carried_since", "_first_s")).otherwise(F.col("_first_s"))
    dt, d_m = F.when(in_block, F.col("gap")), F.when(before.isNull(), F.col("_first_leg")).otherwise(F.col("_leg"))
    seq = (F.col("_pauses_before") + F.col("_first_pause") + F.col("_pauses")).cast("bigint")
    metres = F.when(inner_block, F.col("_total") - F.col("_base")).otherwise(F.col("_total") + F.col("_first_leg") + carried_m)
    return out.withColumns(
        {
            "dt": dt,
            "d_m": d_m,
            "speed_kmh": speed_kmh(d_m, dt),
            "mid_hr": F.when(in_block, 0.5 * (F.col("hr") + F.col("_prev2")["hr"])),
            "prev_ele": F.when(in_block, F.col("_prev2")["ele"]),
            "seq": seq,
            "block_id": block_id(F.col("athlete"), F.col("activity_type"), seq),
            "cum_km": metres / 1000.0,
            "elapsed_s": (F.col("epoch_s") - seg_start).cast("bigint"),
        }
    ).drop(
        "_here", "_before", "_is_last", "_pause", "_leg", "_pauses", "_opened", "_run", "_total", "_base",
        "_carried", "_first_pause", "_first_leg", "_pauses_before", "_first_s", "_carried_m", "_carried_since",
    )


def time_weighted_mean(value: Column, weight: Column) -> Column:
    """Σ(weight·value) / Σ weight; the denominator also counts rows with no value."""
    return F.try_divide(F.sum(weight * value), F.sum(weight).cast("double"))


def summarize_blocks(points: DataFrame, with_facts: bool = False) -> DataFrame:
    """One row per block from enriched points (needs ``mid_hr`` and ``dt``).

    Grouped by the numeric block key so the aggregate can pre-aggregate on
    the map side; the string id is carried along.  ``with_facts`` adds the
    block's start instant ``start_epoch`` and its first and last points in
    block order (structs ``first_point`` / ``last_point`` with ``lat``, ``lon``).
    """
    duration_s = F.max("elapsed_s")
    total_km = F.max("cum_km")
    facts = []
    if with_facts:
        order_key = F.struct(*SERIES_ORDER)
        facts = [
            F.min("epoch_s").alias("start_epoch"),
            F.min(order_key).alias("first_point"),
            F.max(order_key).alias("last_point"),
        ]
    summary = points.groupBy("athlete", "activity_type", "seq").agg(
        *facts,
        F.min("time").alias("block_start_time"),
        total_km.alias("block_total_distance_km"),
        (duration_s / 60.0).alias("block_duration_minutes"),
        F.try_divide(total_km, duration_s / 3600.0).alias("block_avg_speed_kmh"),
        time_weighted_mean(F.col("mid_hr"), F.col("dt")).alias("block_avg_heart_rate"),
    )
    return summary.select(
        block_id(F.col("athlete"), F.col("activity_type"), F.col("seq")).alias("block_id"),
        "athlete",
        "activity_type",
        "block_start_time",
        "block_total_distance_km",
        "block_duration_minutes",
        "block_avg_speed_kmh",
        "block_avg_heart_rate",
        *(["seq", "start_epoch", "first_point", "last_point"] if with_facts else []),
    )

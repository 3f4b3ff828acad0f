"""Best stretches of blocks: how far in a given time, how fast over a given distance.

A stretch can begin anywhere before it ends, so its ends are searched in pieces
of a block that overlap by the longest stretch.  However long a block is, a task
holds one piece.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailspark.functions import block_id
from trailspark.plans.points import enriched_feed

CURVE_SECONDS = (30, 60, 120, 300, 600, 1200, 1800, 3600, 7200)
BEST_EFFORT_KM = (1, 5, 10)
BLOCK = ["athlete", "activity_type", "seq"]


def _best_of_pieces(pieces: DataFrame, wanted: Sequence[int], best: Callable, value_type: str) -> DataFrame:
    """``best(piece, elapsed, km, target)`` of every piece and each of ``wanted``, where there is one."""

    def run(key: tuple, table: pa.Table) -> pa.Table:
        *block, piece = (k.as_py() for k in key)
        table = table.sort_by([("elapsed_s", "ascending"), ("cum_km", "ascending")])
        elapsed, km = table["elapsed_s"].to_numpy(), table["cum_km"].to_numpy()
        rows = [(*block, target, value) for target in wanted if (value := best(piece, elapsed, km, target)) is not None]
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 5, out, strict=True)], out)

    kinds = {"double": pa.float64(), "bigint": pa.int64()}
    out = pa.schema([("athlete", pa.string()), ("activity_type", pa.string()), ("seq", pa.int64()), ("target", pa.int32()), ("value", kinds[value_type])])
    return pieces.groupBy(*BLOCK, "piece").applyInArrow(run, f"athlete string, activity_type string, seq bigint, target int, value {value_type}")


def farthest_in(enriched: DataFrame, seconds: Sequence[int] = CURVE_SECONDS) -> DataFrame:
    """Most km covered within one block in each of ``seconds``, per athlete and type."""
    length = max(seconds)
    # Rows of one second share their running values.
    moments = enriched.select(*BLOCK, "elapsed_s", "cum_km").distinct()
    piece = F.floor(F.col("elapsed_s") / length)
    pieces = moments.select("*", F.explode(F.array(piece, piece + 1)).alias("piece"))

    def best(piece: int, elapsed: np.ndarray, km: np.ndarray, target: int) -> float | None:
        own = int(np.searchsorted(elapsed // length, piece))
        starts = np.searchsorted(elapsed, elapsed[own:] - target)
        return float((km[own:] - km[starts]).max()) if len(starts) else None

    found = _best_of_pieces(pieces, seconds, best, "double")
    return found.groupBy("athlete", "activity_type", F.col("target").alias("duration_seconds")).agg(F.max("value").alias("best_km"))


def speed_curve(spark: SparkSession, root: str, seconds: Sequence[int] = CURVE_SECONDS) -> DataFrame:
    """Each athlete's greatest distance and speed in stretches of 30 seconds up to two hours."""
    hours = F.col("duration_seconds") / 3600.0
    return farthest_in(enriched_feed(spark, root), seconds).withColumn("best_speed_kmh", F.col("best_km") / hours)


def fastest_over(enriched: DataFrame, distances_km: Sequence[int] = BEST_EFFORT_KM) -> DataFrame:
    """Least seconds to cover each distance within one block, per athlete and type, and the block."""
    length = max(distances_km)
    # Of rows at one running distance, a stretch best begins at the last and ends at the first.
    moments = enriched.groupBy(*BLOCK, "cum_km").agg(F.min("elapsed_s").alias("first"), F.max("elapsed_s").alias("last"))
    piece = F.floor(F.col("cum_km") / length)
    moments = moments.withColumn("piece", piece)
    overlapping = moments.select(*BLOCK, "cum_km", "first", "last", F.explode(F.array(piece, piece + 1)).alias("piece"))
    # Where the piece before holds nothing far enough back, the nearest earlier row counts.
    earlier = Window.partitionBy(*BLOCK).orderBy("piece").rangeBetween(Window.unboundedPreceding, -2)
    ends = moments.groupBy(*BLOCK, "piece").agg(F.max(F.struct("cum_km", "first", "last")).alias("end"))
    carried = ends.select(*BLOCK, F.max("end").over(earlier).alias("end"), "piece").where("end is not null").select(*BLOCK, "end.*", "piece")
    pieces = overlapping.unionByName(carried)
    pieces = pieces.select(*BLOCK, "piece", "cum_km", F.explode(F.array("first", "last")).alias("elapsed_s")).distinct()

    def best(piece: int, elapsed: np.ndarray, km: np.ndarray, target: int) -> int | None:
        own = int(np.searchsorted(np.floor(km / length), piece))
        starts = np.searchsorted(km, km[own:] - target, side="right") - 1
        reached = starts >= 0
        return int((elapsed[own:][reached] - elapsed[starts[reached]]).min()) if reached.any() else None

    found = _best_of_pieces(pieces, distances_km, best, "bigint")
    fastest = F.min(F.struct(F.col("value").alias("s"), block_id(F.col("athlete"), F.col("activity_type"), F.col("seq")).alias("b")))
    return found.groupBy("athlete", "activity_type", F.col("target").alias("distance_km")).agg(fastest.alias("m"))


def best_efforts(spark: SparkSession, root: str, distances_km: Sequence[int] = BEST_EFFORT_KM) -> DataFrame:
    """Fastest time to cover each distance inside one block, per athlete and type."""
    return fastest_over(enriched_feed(spark, root), distances_km).select(
        "athlete", "activity_type", "distance_km", F.col("m.s").alias("best_seconds"), F.col("m.b").alias("block_id")
    )

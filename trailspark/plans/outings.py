"""Athletes who were out together, and efforts on named segments."""

from __future__ import annotations

import math
from collections import Counter
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailspark.functions import EARTH_RADIUS_M, haversine_m
from trailspark.operators.components import connected_components
from trailspark.plans.points import enriched_outings
from trailspark.sources import tables
from trailspark.storage import stored

MEET_SECONDS = 10
MEET_METRES = 50.0
TOGETHER_MINUTES = 10
CHECKPOINT_METRES = 50.0
CELL_METRES = 200.0
SLOT_SECONDS = 60
DEGREES_A_METRE = 180.0 / (math.pi * EARTH_RADIUS_M)


def _columns(band: Column) -> Column:
    """Number of cells around the globe in a band of latitude, each at least ``CELL_METRES`` wide."""
    widest = F.greatest(F.abs(band), F.abs(band + 1)) * (CELL_METRES * DEGREES_A_METRE)
    return F.greatest(F.lit(1), F.floor(2 * math.pi * EARTH_RADIUS_M * F.cos(F.radians(F.least(widest, F.lit(90.0)))) / CELL_METRES))


def _column(lon: Column, band: Column) -> Column:
    return F.floor((lon + 180.0) / 360.0 * _columns(band))


def home_cell(lat: str, lon: str) -> dict[str, Column]:
    """The cell (``band``, ``column``) that a position lies in."""
    band = F.floor(F.col(lat) / (CELL_METRES * DEGREES_A_METRE))
    return {"band": band, "column": F.pmod(_column(F.col(lon), band), _columns(band))}


def with_cells_near(df: DataFrame, lat: str, lon: str, metres: float) -> DataFrame:
    """One row for each cell that comes within ``metres`` of the position, also across the antimeridian."""
    reach = metres * 1.001 * DEGREES_A_METRE
    size = CELL_METRES * DEGREES_A_METRE
    banded = df.withColumn("band", F.explode(F.sequence(F.floor((F.col(lat) - reach) / size), F.floor((F.col(lat) + reach) / size))))
    # A degree of longitude is shortest at the far edge of the reach.
    shrink = F.cos(F.radians(F.least(F.abs(F.col(lat)) + reach, F.lit(89.9))))
    east = F.least(reach / shrink, F.lit(179.0))
    around = F.sequence(_column(F.col(lon) - east, F.col("band")), _column(F.col(lon) + east, F.col("band")))
    number = _columns(F.col("band"))
    return banded.withColumn("column", F.explode(F.array_distinct(F.transform(around, lambda c: F.pmod(c, number)))))


def together(points: DataFrame, seconds: int = MEET_SECONDS, metres: float = MEET_METRES, minutes: int = TOGETHER_MINUTES) -> DataFrame:
    """Pairs of blocks of different athletes whose points meet in at least ``minutes`` different minutes.

    Points meet when they are at most ``seconds`` and ``metres`` apart.  Each point goes to its own cell
    of space and time, and copies of it to the cells that it can reach, so a pair meets once
    and borders divide nobody.
    """
    located = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    rows = stored(located.select("athlete", "block_id", "epoch_s", "lat", "lon").distinct(), "positions")
    here = rows.withColumns({**home_cell("lat", "lon"), "slot": F.floor(F.col("epoch_s") / SLOT_SECONDS)})
    slots = F.sequence(F.floor((F.col("epoch_s") - seconds) / SLOT_SECONDS), F.floor((F.col("epoch_s") + seconds) / SLOT_SECONDS))
    reached = with_cells_near(rows.withColumn("slot", F.explode(slots)), "lat", "lon", metres)
    others = reached.select(
        "band", "column", "slot", *(F.col(c).alias(f"other_{c}") for c in rows.columns)
    )
    close = (F.abs(F.col("epoch_s") - F.col("other_epoch_s")) <= seconds) & (haversine_m(*(F.col(c) for c in ("lat", "lon", "other_lat", "other_lon"))) <= metres)
    meetings = here.join(others, ["band", "column", "slot"]).where((F.col("athlete") < F.col("other_athlete")) & close)
    both = F.array(F.floor(F.col("epoch_s") / 60), F.floor(F.col("other_epoch_s") / 60))
    by_minute = meetings.select(F.col("block_id").alias("a"), F.col("other_block_id").alias("b"), F.explode(both).alias("minute")).distinct()
    return by_minute.groupBy("a", "b").agg(F.count(F.lit(1)).alias("minutes")).where(F.col("minutes") >= minutes).select("a", "b")


def group_rides(spark: SparkSession, root: str) -> DataFrame:
    """Blocks of athletes who were out together, with the group they formed."""
    enriched = enriched_outings(spark, root).select("athlete", "activity_type", "block_id", "epoch_s", "lat", "lon")
    enriched = stored(enriched, "outings")
    pairs = stored(together(enriched), "together")
    companions = pairs.unionAll(pairs.select("b", "a")).groupBy(F.col("a").alias("block_id")).agg(F.count(F.lit(1)).alias("companions"))
    groups = connected_components(pairs).select(F.col("node").alias("block_id"), F.col("component").alias("group_id"))
    blocks = enriched.select("block_id", "athlete", "activity_type").distinct()
    members = stored(groups.join(blocks, "block_id").join(companions, "block_id"), "group-members")
    sizes = members.groupBy("group_id").agg(F.countDistinct("athlete").alias("group_athletes"))
    return members.join(sizes, "group_id").select("group_id", "block_id", "athlete", "activity_type", "companions", "group_athletes")


def efforts_on(points: DataFrame, segments: DataFrame, metres: float = CHECKPOINT_METRES) -> DataFrame:
    """Every run of a block's rows that passes a segment's checkpoints in order and contains no shorter one.

    Only rows near a checkpoint are gathered, by block and segment.
    """
    usable = F.forall("checkpoints", lambda c: c["lat"].isNotNull() & c["lon"].isNotNull()) & (F.size("checkpoints") >= 2)
    stretches = segments.where(F.coalesce(usable, F.lit(False))).select("segment", F.size("checkpoints").alias("n"), F.posexplode("checkpoints").alias("number", "at"))
    stretches = stretches.select("segment", "n", "number", F.col("at.lat").alias("at_lat"), F.col("at.lon").alias("at_lon"))
    located = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).withColumns(home_cell("lat", "lon"))
    near = located.join(with_cells_near(stretches, "at_lat", "at_lon", metres), ["band", "column"])
    near = near.where(haversine_m(*(F.col(c) for c in ("lat", "lon", "at_lat", "at_lon"))) <= metres)
    block = ["segment", "n", "block_id", "athlete", "activity_type"]
    # Rows equal in these stand at the same place at the same time; what else they hold doesn't matter.
    order = ["epoch_s", "file_path", "lat", "lon"]

    def run(key: tuple, table: pa.Table) -> pa.Table:
        segment, n, block_id, athlete, kind = (k.as_py() for k in key)
        rows = Counter(zip(*(table[c].to_pylist() for c in (*order, "elapsed_s", "number")), strict=True))
        # For each checkpoint, where the shortest run that has come as far began: its row and time.
        begun: list[tuple[int, int] | None] = [None] * n
        found, place = [], 0
        for (*_, elapsed), here in groupby(sorted(rows), key=lambda row: row[:-1]):
            numbers = [row[-1] for row in here]
            # Repeated rows follow one another.
            for _ in range(rows[(*_, elapsed, numbers[0])]):
                place += 1
                reached = {i: begun[i - 1] if i else (place, elapsed) for i in numbers}
                for i, start in reached.items():
                    begun[i] = start or begun[i]
                last = reached.get(n - 1)
                if last and (not found or found[-1][0] < last[0]):
                    found.append((*last, elapsed - last[1]))
        columns = [[segment] * len(found), [block_id] * len(found), [athlete] * len(found), [kind] * len(found)]
        columns += [list(range(1, len(found) + 1)), [f[1] for f in found], [f[2] for f in found]]
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, out, strict=True)], out)

    texts = [(c, pa.string()) for c in ("segment", "block_id", "athlete", "activity_type")]
    out = pa.schema([*texts, ("effort", pa.int32()), ("start_seconds", pa.int64()), ("seconds", pa.int64())])
    return near.select(*block, *order, "number", "elapsed_s").groupBy(*block).applyInArrow(
        run, "segment string, block_id string, athlete string, activity_type string, effort int, start_seconds bigint, seconds bigint"
    )


def ranked_efforts(efforts: DataFrame) -> DataFrame:
    """Efforts with their ``place`` among those on the same segment and type.

    Efforts are first counted by their time, so only different times meet in one place.
    """
    board = ["segment", "activity_type"]
    times = efforts.groupBy(*board, "seconds").agg(F.count(F.lit(1)).alias("n"))
    faster = Window.partitionBy(*board).orderBy("seconds").rowsBetween(Window.unboundedPreceding, -1)
    places = times.select(*board, "seconds", (F.coalesce(F.sum("n").over(faster), F.lit(0)) + 1).alias("place"))
    return efforts.join(places, [*board, "seconds"])


def segment_efforts(spark: SparkSession, root: str) -> DataFrame:
    """Every effort on the named segments, timed and ranked."""
    efforts = stored(efforts_on(enriched_outings(spark, root), tables.segments(spark, root)), "efforts")
    return ranked_efforts(efforts).select(
        "segment", "block_id", "athlete", "activity_type", "effort", "start_seconds", "seconds", "place"
    )

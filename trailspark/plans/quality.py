"""Data quality of the point feed: unusable times, bad rows, copies, overlaps.

Copies are found by aggregation (fingerprints and group counts), never by
pairing every row or file with every other one; overlapping recordings are
found with a time-bucketed equi-join, so only recordings that share a day
are ever compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trailspark import storage
from trailspark.functions import epoch_seconds, folder, loadable_athlete, loadable_file_name, matching_types
from trailspark.plans.points import params_for, timed
from trailspark.sources import tables
from trailspark.sources.feed import flatten_feed, load_points

SECONDS_PER_DAY = 86400


def time_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per recording, the number of points whose time text cannot be used."""
    tp = tables.track_points(spark, root)
    bad = tp.where(epoch_seconds(F.col("time")).isNull())
    return bad.groupBy("file_path").agg(F.count(F.lit(1)).alias("bad_rows"))


def classify_points(flat: DataFrame) -> DataFrame:
    """Add ``reason``: the first failed check, or NULL for a clean row."""
    reason = (
        F.when(F.col("stray_text").isNotNull(), F.lit("stray_text"))
        .when(epoch_seconds(F.col("time")).isNull(), F.lit("bad_time"))
        .when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("missing_position"))
    )
    return flat.withColumn("reason", reason)


def write_validated(classified: DataFrame, out_dir: str) -> tuple[str, str]:
    """Write clean and quarantined rows in one pass to two folders.

    The rows are partitioned by status, so every input row lands in exactly
    one of ``<out>/status=clean`` and ``<out>/status=quarantine``.
    """
    status = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    classified.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(out_dir)
    return f"{out_dir}/status=clean", f"{out_dir}/status=quarantine"


def loadable_feed_rows(feed: DataFrame, types: list[str]) -> DataFrame:
    """Feed rows passing the loader's path and type rules, stray text kept.

    A row is repeated once per requested type its file name ends with, as
    the loader does.
    """
    path = F.col("file_path")
    rows = feed.where(loadable_athlete(path).isNotNull())
    return rows.withColumn("_type", F.explode(matching_types(loadable_file_name(path), types))).drop("_type")


def quarantine_bad_points(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate loadable points, write clean and quarantined rows, return the quarantine."""
    params = params_for(spark, root)
    tp = tables.track_points(spark, root)
    feed = tp.select(
        "file_path", "time", "lat", "lon", "received_at",
        F.col("extensions.track_point_extension.value").alias("stray_text"),
    )
    rows = loadable_feed_rows(feed, list(params.types.default_types))
    classified = classify_points(rows).select("file_path", "time", "lat", "lon", "received_at", "reason")
    out_dir = out_dir or storage.fresh_dir(spark, "quarantine")
    write_validated(classified, out_dir)
    written = spark.read.schema(StructType([*classified.schema.fields, StructField("status", StringType())])).parquet(out_dir)
    return written.where("status = 'quarantine'").drop("status")


def exact_duplicate_points(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows that occur more than once with every column equal.

    Most rows occur once.  Counting their hashes first keeps them out of the tables in
    memory that whole rows are counted in.
    """
    tp = tables.track_points(spark, root)
    hashed = tp.withColumn("_hash", F.xxhash64(*tp.columns))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_hash")
    counted = hashed.join(repeated, "_hash", "left_semi").groupBy(*tp.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1).select(
        "file_path", "time", "lat", "lon", "ele", "received_at", "copies"
    )


def _point_hash(seed: int):
    cols = [F.col("time"), F.col("lat"), F.col("lon")]
    nulls = [c.isNull() for c in cols]
    return F.xxhash64(F.lit(seed), *cols, *nulls).cast("decimal(38,0)")


def duplicate_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Recordings stored again under another activity id by the same athlete.

    Each file's set of distinct (time, lat, lon) points is summarized by its
    size and two independent 64-bit hash sums (an order-free fingerprint of
    the set, with NULLs distinguished); files of one folder with equal
    non-empty fingerprints hold the same set.  The original of each group is
    its lexically smallest path.
    """
    tp = tables.track_points(spark, root)
    distinct_points = tp.select("file_path", "time", "lat", "lon").distinct()
    prints = distinct_points.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(_point_hash(17)).alias("h1"),
        F.sum(_point_hash(91)).alias("h2"),
    ).withColumn("athlete", folder(F.col("file_path")))
    group = ["athlete", "n", "h1", "h2"]
    originals = prints.groupBy(*group).agg(F.min("file_path").alias("original"))
    return (
        prints.join(originals, on=group)
        .where(F.col("file_path") != F.col("original"))
        .select("athlete", "file_path", "original")
    )


def recording_spans(loaded_timed: DataFrame) -> DataFrame:
    """Start and end instant of every recording of a series."""
    return loaded_timed.groupBy("athlete", "activity_type", "file_path").agg(
        F.min("epoch_s").alias("start"), F.max("epoch_s").alias("end")
    )


def overlapping_pairs(spans: DataFrame, bucket_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Pairs of recordings of one series whose time ranges overlap.

    Every span is listed under each time bucket it touches and spans are
    joined on (series, bucket); a pair is reported only from the bucket in
    which its overlap begins, so it appears once.
    """
    first_b = F.floor(F.col("start") / bucket_seconds)
    last_b = F.floor(F.col("end") / bucket_seconds)
    listed = spans.withColumn("_b", F.explode(F.sequence(first_b, last_b)))
    a = listed.select(
        "athlete", "activity_type", "_b",
        F.col("file_path").alias("file_a"), F.col("start").alias("start_a"), F.col("end").alias("end_a"),
    )
    b = listed.select(
        "athlete", "activity_type", "_b",
        F.col("file_path").alias("file_b"), F.col("start").alias("start_b"), F.col("end").alias("end_b"),
    )
    overlap_start = F.greatest("start_a", "start_b")
    pairs = a.join(b, on=["athlete", "activity_type", "_b"]).where(
        (F.col("file_a") < F.col("file_b"))
        & (F.col("start_a") < F.col("end_b"))
        & (F.col("start_b") < F.col("end_a"))
        & (F.floor(overlap_start / bucket_seconds) == F.col("_b"))
    )
    return pairs.select(
        "athlete", "activity_type", "file_a", "file_b",
        (F.least("end_a", "end_b") - overlap_start).cast("bigint").alias("overlap_seconds"),
    )


def overlapping_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Recordings of the same athlete and type whose time ranges overlap."""
    params = params_for(spark, root)
    loaded = load_points(flatten_feed(tables.track_points(spark, root)), params.types.default_types)
    return overlapping_pairs(recording_spans(timed(loaded)))

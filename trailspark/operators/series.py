"""Order-dependent work over long time series without one task per series.

A *series* is every point of one ``(athlete, activity_type)`` in time order.
Computing "the previous point" or a running total with a window partitioned
by the series alone puts a whole series into one task, and one athlete can
own a large share of all points.  Instead every window here is partitioned by
the series **and a time bucket** (default: one hour of epoch seconds), so a
series spreads over as many tasks as it has busy hours.

What crosses a bucket boundary is carried by a small per-bucket summary:
the last row of each bucket (for ``lag``) or the bucket's totals (for
running sums).  The summary has one row per busy (series, hour), is windowed
per series (bounded by the number of hours in the covered period), and is
joined back on the same (series, bucket) key the points are already
hash-partitioned on, so the points themselves are shuffled exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEYS: tuple[str, ...] = ("athlete", "activity_type")

# Total order of points within a series: time first, then every loaded value
# so that ties are broken the same way on every run and partitioning.
SERIES_ORDER: tuple[str, ...] = ("epoch_s", "file_path", "lat", "lon", "ele", "atemp", "cad", "hr", "time")

BUCKET = "_bucket"
DEFAULT_BUCKET_SECONDS = 3600
# Bucket of rows without a time.
NO_BUCKET = -(1 << 62)


def with_time_bucket(df: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, epoch_col: str = "epoch_s") -> DataFrame:
    """Add the time bucket column used to split series across tasks.

    It is never null: joins on a nullable key filter some of their inputs for it, and the
    points of these would then be read and shuffled a second time.
    """
    bucket = F.floor(F.col(epoch_col) / F.lit(bucket_seconds)).cast("bigint")
    return df.withColumn(BUCKET, F.coalesce(bucket, F.lit(NO_BUCKET)))


def bucket_window(keys: Sequence[str] = SERIES_KEYS, order: Sequence[str] = SERIES_ORDER):
    return Window.partitionBy(BUCKET, *keys).orderBy(*order)


def previous_in_series(
    df: DataFrame,
    fields: Sequence[str],
    name: str,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = SERIES_ORDER,
) -> DataFrame:
    """Add struct column ``name`` holding ``fields`` of the preceding row.

    "Preceding" is in ``order`` within ``keys``; the first row of a series
    gets NULL.  ``df`` must carry the bucket column (see ``with_time_bucket``).
    Inside a bucket this is a plain ``lag``; the first row of a bucket takes
    the last row of the nearest earlier non-empty bucket from the carry table.
    """
    part = [BUCKET, *keys]
    last_of_bucket = df.groupBy(*part).agg(
        F.max(F.struct(F.struct(*order).alias("k"), F.struct(*fields).alias("v"))).alias("_last")
    )
    next_bucket = F.lead(BUCKET).over(Window.partitionBy(*keys).orderBy(BUCKET))
    carry = (
        last_of_bucket.select(*keys, next_bucket.alias(BUCKET), F.col("_last.v").alias("_carry"))
        .where(F.col(BUCKET).isNotNull())
    )
    lagged = df.withColumn("_lag", F.lag(F.struct(*fields)).over(bucket_window(keys, order)))
    joined = lagged.join(carry, on=part, how="left")
    return joined.withColumn(name, F.coalesce(F.col("_lag"), F.col("_carry"))).drop("_lag", "_carry")


def next_in_series(
    df: DataFrame,
    fields: Sequence[str],
    name: str,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = SERIES_ORDER,
) -> DataFrame:
    """Add struct column ``name`` holding ``fields`` of the following row; the last row of a series gets NULL.

    The last row of a bucket takes the first row of the nearest later non-empty bucket.
    """
    part = [BUCKET, *keys]
    first_of_bucket = df.groupBy(*part).agg(
        F.min(F.struct(F.struct(*order).alias("k"), F.struct(*fields).alias("v"))).alias("_first")
    )
    bucket_before = F.lag(BUCKET).over(Window.partitionBy(*keys).orderBy(BUCKET))
    carry = (
        first_of_bucket.select(*keys, bucket_before.alias(BUCKET), F.col("_first.v").alias("_carry"))
        .where(F.col(BUCKET).isNotNull())
    )
    ahead = df.withColumn("_lead", F.lead(F.struct(*fields)).over(bucket_window(keys, order)))
    joined = ahead.join(carry, on=part, how="left")
    return joined.withColumn(name, F.coalesce(F.col("_lead"), F.col("_carry"))).drop("_lead", "_carry")


def segmented_running_totals(
    df: DataFrame,
    flag: str,
    amount: str,
    keys: Sequence[str] = SERIES_KEYS,
    epoch_col: str = "epoch_s",
) -> DataFrame:
    """Number segments by a running count of ``flag`` and total ``amount`` within them.

    Adds three columns computed with RANGE semantics on ``epoch_col`` (rows
    with equal time share a value), exactly as an unbounded window over the
    whole series would, but bucket by bucket:

    * ``seq``: running sum of ``flag`` over the series (0-based segment number),
    * ``seg_total``: running sum of ``amount`` within the row's segment,
    * ``seg_start``: smallest ``epoch_col`` of the row's segment.

    ``flag`` must be 0 or 1, and a flagged row must start a new time value
    (no earlier row of the series shares its time), as pause flags do.
    """
    part = [BUCKET, *keys]
    upto = Window.partitionBy(*part).orderBy(epoch_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same_time = Window.partitionBy(*part, epoch_col)
    whole = Window.partitionBy(*part)
    flag_c, amount_c = F.col(flag), F.col(amount)

    local = df.withColumns(
        {
            "_lseq": F.sum(flag_c).over(upto),
            "_run": F.sum(amount_c).over(upto),
            "_tie": F.sum(amount_c).over(same_time),
            "_lstart": F.max(F.when(flag_c == 1, F.col(epoch_col))).over(upto),
            "_bflags": F.sum(flag_c).over(whole),
            "_bfirst": F.min(epoch_col).over(whole),
        }
    )
    local = local.withColumn("_base", F.max(F.when(flag_c == 1, F.col("_run") - F.col("_tie"))).over(upto))

    per_bucket = local.groupBy(*part).agg(
        F.sum(flag_c).alias("_nflags"),
        F.sum(F.when(F.col("_lseq") == F.col("_bflags"), amount_c)).alias("_tail"),
        F.coalesce(F.max("_lstart"), F.min(epoch_col)).alias("_tail_start"),
    )
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET)
    per_bucket = per_bucket.withColumns(
        {
            "_before_flags": F.coalesce(
                F.sum("_nflags").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
            ),
            "_grp": F.sum(F.when(F.col("_nflags") > 0, 1).otherwise(0)).over(
                by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        }
    )
    in_group = Window.partitionBy(*keys, "_grp").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = per_bucket.withColumns(
        {
            "_grp_total": F.sum(F.coalesce(F.col("_tail"), F.lit(0.0))).over(in_group),
            "_grp_start": F.first("_tail_start").over(in_group),
        }
    )
    carry = per_bucket.select(
        *part,
        "_before_flags",
        F.lag("_grp_total").over(by_bucket).alias("_carry_total"),
        F.lag("_grp_start").over(by_bucket).alias("_carry_start"),
    )

    out = local.join(carry, on=part, how="left")
    open_segment = F.col("_lseq") == 0
    return out.withColumns(
        {
            "seq": (F.col("_before_flags") + F.col("_lseq")).cast("bigint"),
            "seg_total": F.col("_run")
            - F.coalesce(F.col("_base"), F.lit(0.0))
            + F.when(open_segment, F.coalesce(F.col("_carry_total"), F.lit(0.0))).otherwise(F.lit(0.0)),
            "seg_start": F.when(open_segment, F.coalesce(F.col("_carry_start"), F.col("_bfirst"))).otherwise(
                F.col("_lstart")
            ),
        }
    ).drop(
        "_lseq", "_run", "_tie", "_base", "_lstart", "_bflags", "_bfirst",
        "_before_flags", "_carry_total", "_carry_start",
    )


def latest_flagged(
    df: DataFrame,
    flag: str,
    name: str,
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[str] = SERIES_ORDER,
) -> DataFrame:
    """Add struct column ``name``: the order key of the latest row, this one included, whose ``flag`` is true.

    NULL before the first such row of a series.  Rows up to the next flagged
    one share the value, so it names the run they belong to, also across buckets.
    """
    part = [BUCKET, *keys]
    here = F.when(F.col(flag), F.struct(*order))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = df.groupBy(*part).agg(F.max(here).alias("_last")).select(
        *part, F.last("_last", ignorenulls=True).over(before).alias("_carry")
    )
    so_far = bucket_window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("_local", F.last(here, ignorenulls=True).over(so_far))
    return local.join(carry, on=part, how="left").withColumn(name, F.coalesce("_local", "_carry")).drop("_local", "_carry")

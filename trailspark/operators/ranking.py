"""Top-k per group without sending a whole group to one task.

A plain ``row_number() over (partition by group ...)`` sorts every row of a
group in one task.  Here each group is first split into ``salt_buckets``
pieces by a hash of a row identity; every piece keeps its own top k, and only
those ``k * salt_buckets`` candidates per group meet in the final ranking.
The result is exact: a row in the overall top k is in its piece's top k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SALT_BUCKETS = 64


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Rows ranked 1..k within each ``keys`` group by ``order`` (a total order)."""
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    local = Window.partitionBy(*keys, "_salt").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*keys).orderBy(*order)
    return candidates.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Global top k: a bounded ``orderBy().limit()``, then ranks over those k rows."""
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))

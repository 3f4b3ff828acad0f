"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailspark.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours.  Groups turn into stars around their smallest node
    within a number of rounds that grows with the logarithm of their size.  A node's neighbours
    are never gathered in one place.  Nodes may be of any type that has an order.  Links from a
    node to itself and repeated links do no harm.
    """
    stars = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = stars.union(stars.select("b", "a")).toDF("a", "b")
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
        large = both.where("b > a").join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct()
        least = large.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
        joined = large.join(least, F.col("a") == F.col("of"))
        stars = stored(joined.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("s")).select("s.*").where("a <> b").distinct(), "links")
        now = tuple(stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b").distinct())
        state = now

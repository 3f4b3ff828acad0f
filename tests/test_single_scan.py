"""The stages of the point pipeline share one reading of the feed."""

from trailspark.plans import points


def test_speed_passes_read_and_parse_the_feed_once(spark, small_root):
    for query in (points.point_speed, points.point_table):
        table = query(spark, small_root)
        assert table.collect()
        final = table._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert final.count("FileScan parquet") == 1

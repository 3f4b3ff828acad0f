"""trailspark: GPS activity analytics on Apache Spark.

Reads GPX activity files (or an already decoded point feed), computes legs,
speeds and pauses per athlete and activity type, splits the history into
activity blocks and publishes point- and block-level tables plus reports.
"""

__version__ = "0.1.0"

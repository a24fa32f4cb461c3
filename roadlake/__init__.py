"""roadlake: road-telemetry ingestion and analytics on Apache Spark.

Vehicle, GPS, traffic-camera, weather and emergency records arrive as JSON
messages on five topics.  roadlake decodes them against fixed schemas, appends
them to checkpointed Parquet feed tables, registers those tables for Spark SQL
and runs the fleet, weather, incident and data-quality jobs built on them.

Every job is a DataFrame-to-DataFrame function built from Spark's own
operators, so Catalyst plans it and it scales with the cluster.
"""

from roadlake.feeds import FEEDS, Feed, feed

__all__ = ["FEEDS", "Feed", "feed"]

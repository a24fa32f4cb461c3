"""Runnable jobs: each takes a session and the folder holding the tables.

``tables_dir`` holds the stored feeds (``vehicle_data`` ... ``emergency_data``),
the broker archive ``feed_messages`` and the wide ``observations`` table, each
as a Parquet folder or a ``<name>.parquet`` file.  Every job returns a
DataFrame; jobs that store data write under the session's checkpoint folder.
"""

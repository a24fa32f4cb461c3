"""Reading the batch tables a job works on.

A table is either a Parquet folder ``<dir>/<name>`` (the lake layout) or a
single Parquet file ``<dir>/<name>.parquet``.  Known tables are read with their
declared schema, so a feed without files still has its columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadlake.feeds import TABLE_SCHEMAS
from roadlake.sources import fs


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    base = tables_dir.rstrip("/")
    folder = f"{base}/{name}"
    if fs.exists(spark, folder):
        return folder
    return f"{base}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``tables_dir`` with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(spark, tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its files, with its declared schema.

    New files appearing in the table's folder are picked up as they land.
    """
    from roadlake.sources.messages import split_file_path

    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, pattern = split_file_path(spark, table_path(spark, tables_dir, name))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)

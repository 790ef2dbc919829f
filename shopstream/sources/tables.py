"""Reading the raw record tables.

Each input topic is stored as one parquet table under a folder.  Readers
select only the columns a job needs so the scan's ReadSchema stays narrow,
and leave filters to Catalyst so they reach the parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "inventory_moves", "commodity_orders", "feedback_posts", "topic_log",
    "flashsale_votes", "preference_events", "online_orders", "online_payments",
    "tier_purchases", "tier_users", "design_votes", "api_requests",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read one table; ``columns`` prunes the scan."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of parquet increments as a stream, oldest file first; a micro-batch takes all new files
    unless it is held to a number of them."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)

"""Kafka topics as record DataFrames (needs the spark-sql-kafka connector on the classpath).

Records come out in the row layout the pipelines use: ``record_key`` and
``value`` as strings, ``record_ts`` from the broker timestamp, and
``topic``/``partition``/``offset`` kept, so (topic, partition, offset)
identifies a record and ``offset`` orders arrival within one partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _records(raw: DataFrame) -> DataFrame:
    return raw.select(
        "topic", "partition", "offset", F.col("timestamp").alias("record_ts"),
        F.col("key").cast("string").alias("record_key"), F.col("value").cast("string").alias("value"))


# Bounds on one read: a micro-batch takes at most this many offsets over all
# partitions, so keyed pandas state sees a bounded group per key per batch.
MAX_OFFSETS_PER_TRIGGER = 5_000_000


def read_topics(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                starting_offsets: str = "earliest", stream: bool = True, options: dict | None = None) -> DataFrame:
    """One scan over one or several topics (comma-separated subscription).

    By default a stream takes at most ``MAX_OFFSETS_PER_TRIGGER`` offsets per
    micro-batch, and every read asks for at least as many tasks as the
    cluster has cores, so a topic partition holding most of the records is
    split over several tasks.  ``options`` override both.
    """
    reader = spark.readStream if stream else spark.read
    r = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("subscribe", ",".join(topics)).option("startingOffsets", starting_offsets))
    defaults = {"minPartitions": str(spark.sparkContext.defaultParallelism)}
    if stream:
        defaults["maxOffsetsPerTrigger"] = str(MAX_OFFSETS_PER_TRIGGER)
    for k, v in {**defaults, **(options or {})}.items():
        r = r.option(k, v)
    return _records(r.load())


def decode_values(records: DataFrame, schema: str) -> DataFrame:
    """Typed payload columns from JSON values; undecodable values give a null ``payload``."""
    return records.withColumn("payload", F.from_json("value", schema, {"allowSingleQuotes": "false"}))


def write_topic(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str | None = None):
    """Write ``key``/``value`` rows (strings or binary) to a topic; streams need a checkpoint."""
    out = df.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if df.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()
    return None

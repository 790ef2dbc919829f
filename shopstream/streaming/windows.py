"""Windowed net stock over a stream, with each movement judged late at its own place in the log.

A watermark moves only between micro-batches, so what it drops depends on how the input is cut.  Here the stream time
reached and the totals of the windows still open are carried from one micro-batch to the next.  Within a micro-batch the
stream time runs on row by row, as in the batch queries, so both give the same totals and the same late movements for any
cut of the log.  What is carried holds open windows only and does not grow with the age of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.plans import inventory
from shopstream.streaming.sinks import BATCH

LATE_COLUMNS = ["seq", "item", "event_ts", "window_start", "stream_time"]


def late_folder(out_dir: str) -> str:
    """Where the (movement, window) pairs dropped as late are written, one folder per micro-batch."""
    return f"{out_dir.rstrip('/')}-late"


def window_totals_writer(out_dir: str, size: str = inventory.HOUR, slide: str | None = None):
    """foreachBatch function that writes the changed totals per (item, window) and the late pairs of each micro-batch.

    Micro-batches must follow the order of ``seq``.  One that is replayed starts from what its predecessor left and
    writes the same again.
    """
    root = out_dir.rstrip("/")
    folder = lambda kind, batch_id: f"{root}{kind}/{BATCH}={batch_id:012d}"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reached, since = None, None
        if batch_id:
            reached = spark.read.parquet(folder("-stream-time", batch_id - 1)).first()["micros"]
            since = None if reached is None else F.timestamp_micros(F.lit(reached).cast("long"))
        signed = inventory.signed_moves(batch).persist()
        pairs = inventory.windowed(signed, size, slide, since=since).persist()
        try:
            latest = signed.agg(F.unix_micros(F.max("event_ts")).alias("micros")).first()["micros"]
            reached = max((t for t in (reached, latest) if t is not None), default=None)
            totals = inventory.window_totals(pairs).withColumn("changed", F.lit(True))
            if batch_id:
                totals = totals.unionByName(spark.read.parquet(folder("-open", batch_id - 1)).withColumn("changed", F.lit(False)))
            totals = (totals.groupBy("item", "window_start", "window_end")
                      .agg(F.sum("net_quantity").alias("net_quantity"), F.max("changed").alias("changed"))).persist()
            try:
                still_open = F.unix_micros("window_end") > F.lit(reached if reached is not None else 0)
                totals.where(still_open).drop("changed").write.mode("overwrite").parquet(folder("-open", batch_id))
                spark.createDataFrame([(reached,)], "micros long").coalesce(1).write.mode("overwrite").parquet(folder("-stream-time", batch_id))
                pairs.where("is_late").select(*LATE_COLUMNS).write.mode("overwrite").parquet(folder("-late", batch_id))
                totals.where("changed").drop("changed").write.mode("overwrite").parquet(folder("", batch_id))
            finally:
                totals.unpersist()
        finally:
            pairs.unpersist()
            signed.unpersist()
    return write

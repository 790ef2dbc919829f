"""Idempotent micro-batch sinks and readers of their folders.

Each micro-batch lands in ``out_dir/batch=<id>``; one that is replayed writes the same folder again.  Readers of an
update output take the last row per key with ``latest_update``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COMMIT_INTERVAL = "3 seconds"


def batch_folder_writer(out_dir: str, partition_by: str | None = None, transform=None, persist: bool = True):
    """foreachBatch function writing each micro-batch to ``out_dir/batch=<id>``.

    ``transform(df, batch_id)`` may turn the micro-batch into the rows to
    write; the batch is persisted while it is transformed so the input is
    read once for every output (``persist=False`` when the caller already
    holds it persisted for several writers).
    """
    def write(df: DataFrame, batch_id: int) -> None:
        path = f"{out_dir.rstrip('/')}/{BATCH}={batch_id:012d}"
        if transform is not None and persist:
            df = df.persist()
            try:
                out = transform(df, batch_id)
                writer = out.write.mode("overwrite")
                (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
            finally:
                df.unpersist()
        else:
            if transform is not None:
                df = transform(df, batch_id)
            writer = df.write.mode("overwrite")
            (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return write


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """All micro-batch outputs with their ``batch`` number."""
    return spark.read.option("basePath", out_dir).parquet(f"{out_dir.rstrip('/')}/{BATCH}=*")


def latest_update(updates: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The last update per key, ordered by ``order`` (batch first)."""
    value_cols = [c for c in updates.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    return (updates.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), ordering).alias("_u"))
            .select(*keys, "_u.*"))


def start(df: DataFrame, name: str, checkpoint: str, writer, output_mode: str = "append",
          trigger: dict | None = None, typed_state: bool = False):
    """Start a query with a checkpoint and the project's commit interval (3 s by default).

    ``typed_state`` is for queries with stateful processors, whose state needs the RocksDB store."""
    w = (df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
         .outputMode(output_mode).foreachBatch(writer))
    w = w.trigger(**(trigger or {"processingTime": COMMIT_INTERVAL}))
    if not typed_state:
        return w.start()
    conf = df.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, ROCKSDB)
    try:
        return w.start()  # a query keeps the settings it was started with
    finally:
        conf.set(STATE_STORE, before)

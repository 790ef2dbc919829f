"""The eager order-payment join over a stream, with the joins of the batch query.

The orders and payments that a later row can still match are carried from one micro-batch to the next.  A micro-batch
joins its own rows with them, on order number and time, so that neither many order numbers nor a busy one slow it down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.plans import order_payment
from shopstream.streaming.carried import Carried
from shopstream.streaming.sinks import BATCH


def _orders(rows: DataFrame) -> DataFrame:
    return rows.where("side = 'order'").select(
        F.col("seq").alias("order_seq"), F.col("online_order_number").alias("k"), "online_order_number", "order_date_time",
        "total_amount", "username", F.col("event_ts").alias("o_ts"))


def _payments(rows: DataFrame) -> DataFrame:
    return rows.where("side = 'payment'").select(
        F.col("seq").alias("payment_seq"), F.col("online_order_number").alias("k"), "payment_date_time", "payment_method",
        "payment_number", F.col("event_ts").alias("p_ts"))


def eager_join_writer(out_dir: str, how: str, lateness: str, within: int):
    """foreachBatch function that writes the pairs and padded rows which each micro-batch adds.

    Rows have a ``side``, an ``event_ts`` and the columns of orders and payments.  Those that are later than ``lateness`` behind
    the newest row of earlier micro-batches are left out, since their partners may be gone.
    """
    root = out_dir.rstrip("/")
    held = Carried(f"{root}-held")
    newest = lambda rows: rows.agg(F.unix_micros(F.max("event_ts"))).first()[0]
    behind = lambda micros: F.timestamp_micros(F.lit(micros).cast("long")) - F.expr(f"INTERVAL {lateness}")

    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = held.before(batch.sparkSession, batch_id)
        reached = None if earlier is None else newest(earlier)
        if reached is not None:
            batch = batch.where(F.coalesce(F.col("event_ts") > behind(reached), F.lit(True)))
        batch = batch.persist()
        try:
            rows = batch if earlier is None else earlier.unionByName(batch)
            out = order_payment.join_orders_payments(_orders(batch), _payments(rows), "left", "eager", within)
            if earlier is not None:
                out = out.unionByName(order_payment.pairs(_orders(earlier), _payments(batch), within))
            if how == "outer":
                out = out.unionByName(order_payment.unmatched_payments(_orders(rows), _payments(batch), within, eager=True))
            out.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch_id:012d}")
            latest = max((t for t in (reached, newest(batch)) if t is not None), default=0)
            held.leave(rows.where(F.col("event_ts") >= behind(latest) - F.expr(f"INTERVAL {within} seconds")), batch_id)
        finally:
            batch.unpersist()
    return write

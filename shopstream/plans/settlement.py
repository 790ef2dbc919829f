"""Whether each order number was paid in time, at the wrong time, more than once, not at all, or without an order.

A payment is in time if some order of its number lies within an hour.  Only the nearest orders before and after it matter:
any order in the payment's own clock hour is near enough, and of the hours before and after only the last and the first
one can be.  Orders are therefore reduced to their first and last time per number and hour, and each payment meets one such
row.  Pairs are never made, however many orders and payments a number has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.plans.order_payment import WITHIN_SECONDS, read_orders, read_payments
from shopstream.sources.topics import write_topic


def _hour(ts: str, within: int):
    return F.expr(f"unix_seconds({ts}) div {within}")


def nearby_orders(orders: DataFrame, within: int = WITHIN_SECONDS) -> DataFrame:
    """(k, hour, before, inside, after) for every span of ``within`` seconds near an order of number k: the last order
    time of the span before, whether the span has an order itself, and the first order time of the span after."""
    spans = orders.groupBy("k", _hour("o_ts", within).alias("own")).agg(F.min("o_ts").alias("first"), F.max("o_ts").alias("last"))
    none = F.lit(None).cast("timestamp")
    near = spans.select("k", F.inline(F.array(
        F.struct((F.col("own") + 1).alias("hour"), F.col("last").alias("before"), F.lit(False).alias("inside"), none.alias("after")),
        F.struct(F.col("own").alias("hour"), none.alias("before"), F.lit(True).alias("inside"), none.alias("after")),
        F.struct((F.col("own") - 1).alias("hour"), none.alias("before"), F.lit(False).alias("inside"), F.col("first").alias("after")))))
    return near.groupBy("k", "hour").agg(F.max("before").alias("before"), F.max("inside").alias("inside"), F.min("after").alias("after"))


def settle(orders: DataFrame, payments: DataFrame, within: int = WITHIN_SECONDS) -> DataFrame:
    """One row per order number of either side, with its counts, the amount of its last-arriving order and its status."""
    span = F.expr(f"INTERVAL {within} SECONDS")
    # Payments of one number and time settle alike: they are counted before they meet the orders.
    timed = payments.groupBy("k", "p_ts").agg(F.count(F.lit(1)).alias("n")).withColumn("hour", _hour("p_ts", within))
    in_time = F.coalesce(F.col("inside") | (F.coalesce(F.col("before") >= F.col("p_ts") - span, F.lit(False)))
                         | (F.coalesce(F.col("after") <= F.col("p_ts") + span, F.lit(False))), F.lit(False))
    paid = (timed.join(nearby_orders(orders, within), ["k", "hour"], "left").groupBy("k")
            .agg(F.sum("n").alias("payment_count"), F.sum(F.when(in_time, F.col("n")).otherwise(0)).alias("in_time_count")))
    ordered = orders.groupBy("k").agg(F.count(F.lit(1)).alias("order_count"), F.max_by("total_amount", "order_seq").alias("total_amount"))
    both = ordered.join(paid, "k", "full").na.fill(0, ["order_count", "payment_count", "in_time_count", "total_amount"])
    status = (F.when(F.col("order_count") == 0, "orphan").when(F.col("payment_count") == 0, "unpaid")
              .when(F.col("in_time_count") == 0, "mistimed").when(F.col("in_time_count") > 1, "repeated").otherwise("paid"))
    return both.select(F.col("k").alias("online_order_number"), status.alias("status"), "order_count", "payment_count",
                       "in_time_count", "total_amount")


def order_payment_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The settlement of every order number found among orders or payments."""
    return settle(read_orders(spark, tables_dir), read_payments(spark, tables_dir))


def run_order_payment_reconcile(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_topic(order_payment_reconcile(spark, tables_dir), out_dir, "order-settlement")


# ---- DuckDB statement of the same result, used by the tests ----

SETTLEMENT_SQL = """
WITH o AS (SELECT seq, online_order_number AS k, coalesce(order_date_time, record_ts) AS t, total_amount FROM online_orders
           WHERE online_order_number IS NOT NULL),
p AS (SELECT online_order_number AS k, coalesce(payment_date_time, record_ts) AS t FROM online_payments
      WHERE online_order_number IS NOT NULL),
f AS (SELECT k, EXISTS (SELECT 1 FROM o WHERE o.k = p.k AND o.t BETWEEN p.t - INTERVAL 1 HOUR AND p.t + INTERVAL 1 HOUR) AS good FROM p),
a AS (SELECT k, count(*) AS n, arg_max(total_amount, seq) AS amount FROM o GROUP BY k),
b AS (SELECT k, count(*) AS n, count(*) FILTER (WHERE good) AS good FROM f GROUP BY k),
c AS (SELECT coalesce(a.k, b.k) AS k, coalesce(a.n, 0) AS orders, coalesce(b.n, 0) AS payments, coalesce(b.good, 0) AS good,
             coalesce(amount, 0) AS amount FROM a FULL JOIN b ON a.k = b.k)
SELECT k AS online_order_number,
       CASE WHEN orders = 0 THEN 'orphan' WHEN payments = 0 THEN 'unpaid' WHEN good = 0 THEN 'mistimed'
            WHEN good > 1 THEN 'repeated' ELSE 'paid' END AS status,
       orders AS order_count, payments AS payment_count, good AS in_time_count, amount AS total_amount
FROM c
"""

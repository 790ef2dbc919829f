"""Online orders matched to payments within one hour of event time.

Settled joins (pairs, plus padded rows for rows that never match) and eager
joins (a padded row as soon as a row arrives with no earlier partner) are
built from one bucketed interval join and anti joins; see
``operators.joins.interval_match``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.joins import interval_match
from shopstream.operators.windows import event_time
from shopstream.sources.tables import read_table
from shopstream.sources.topics import write_topic

WITHIN_SECONDS = 3600
OUT_COLUMNS = ["order_seq", "payment_seq", "key", "online_order_number", "order_date_time",
               "payment_date_time", "payment_method", "payment_number", "total_amount", "username"]


def read_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    o = read_table(spark, tables_dir, "online_orders",
                   ["seq", "record_ts", "online_order_number", "order_date_time", "total_amount", "username"])
    return (o.where(F.col("online_order_number").isNotNull())
            .select(F.col("seq").alias("order_seq"), F.col("online_order_number").alias("k"),
                    "online_order_number", "order_date_time", "total_amount", "username",
                    event_time(F.col("order_date_time"), F.col("record_ts")).alias("o_ts")))


def read_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = read_table(spark, tables_dir, "online_payments",
                   ["seq", "record_ts", "online_order_number", "payment_date_time", "payment_method",
                    "payment_number"])
    return (p.where(F.col("online_order_number").isNotNull())
            .select(F.col("seq").alias("payment_seq"), F.col("online_order_number").alias("k"),
                    F.col("online_order_number").alias("p_number"), "payment_date_time", "payment_method",
                    "payment_number", event_time(F.col("payment_date_time"), F.col("record_ts")).alias("p_ts")))


def _pair_columns() -> list:
    return [F.col("l.order_seq"), F.col("r.payment_seq"), F.col("l.k").alias("key"),
            F.col("l.online_order_number"), F.col("l.order_date_time"), F.col("r.payment_date_time"),
            F.col("r.payment_method"), F.col("r.payment_number"), F.col("l.total_amount"), F.col("l.username")]


def pairs(orders: DataFrame, payments: DataFrame, within: int = WITHIN_SECONDS, how: str = "inner") -> DataFrame:
    """Matching pairs; with ``how`` left also the orders without a payment, padded."""
    return interval_match(orders, payments, "k", "o_ts", "p_ts", within, how).select(*_pair_columns())


def unpaid_so_far(orders: DataFrame, payments: DataFrame, within: int = WITHIN_SECONDS) -> DataFrame:
    """Orders with no matching payment that arrived before them, padded."""
    earlier = F.col("r.payment_seq") < F.col("l.order_seq")
    lonely = interval_match(orders, payments, "k", "o_ts", "p_ts", within, "left_anti", earlier)
    return lonely.select(
        "order_seq", F.lit(None).cast("long").alias("payment_seq"), F.col("k").alias("key"),
        "online_order_number", "order_date_time", F.lit(None).cast("timestamp").alias("payment_date_time"),
        F.lit(None).cast("string").alias("payment_method"), F.lit(None).cast("string").alias("payment_number"),
        "total_amount", "username")


def unmatched_payments(orders: DataFrame, payments: DataFrame, within: int = WITHIN_SECONDS,
                       eager: bool = False) -> DataFrame:
    """Payments with no matching order (eager: none that arrived before the payment), padded:
    order number and time null, amount 0; the key still holds the order number."""
    extra = F.col("r.order_seq") < F.col("l.payment_seq") if eager else None
    lonely = interval_match(payments, orders, "k", "p_ts", "o_ts", within, "left_anti", extra)
    return lonely.select(
        F.lit(None).cast(orders.schema["order_seq"].dataType).alias("order_seq"), "payment_seq", F.col("k").alias("key"),
        F.lit(None).cast("string").alias("online_order_number"),
        F.lit(None).cast("timestamp").alias("order_date_time"), "payment_date_time", "payment_method",
        "payment_number", F.lit(0).alias("total_amount"), F.lit(None).cast("string").alias("username"))


def join_orders_payments(orders: DataFrame, payments: DataFrame, how: str = "inner",
                         emit: str = "settled", within: int = WITHIN_SECONDS) -> DataFrame:
    """``how``: inner, left or outer.  ``emit``: settled (padded rows only for rows
    that never match) or eager (padded rows for rows with no earlier partner)."""
    eager = emit == "eager"
    padded = how in ("left", "outer")
    out = pairs(orders, payments, within, "left" if padded and not eager else "inner")
    if padded and eager:
        out = out.unionByName(unpaid_so_far(orders, payments, within))
    if how == "outer":
        out = out.unionByName(unmatched_payments(orders, payments, within, eager))
    return out.select(*OUT_COLUMNS)


def _run(spark, tables_dir, how, emit="settled"):
    return join_orders_payments(read_orders(spark, tables_dir), read_payments(spark, tables_dir), how, emit)


def order_payment_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-payment pairs within one hour of event time."""
    return _run(spark, tables_dir, "inner")


def order_payment_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-payment pairs, plus unpaid orders padded."""
    return _run(spark, tables_dir, "left")


def order_payment_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order-payment pairs, unpaid orders and orphan payments."""
    return _run(spark, tables_dir, "outer")


def order_payment_left_eager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs plus a padded row for each order with no earlier matching payment."""
    return _run(spark, tables_dir, "left", "eager")


def order_payment_outer_eager(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs plus padded rows for orders and payments with no earlier partner."""
    return _run(spark, tables_dir, "outer", "eager")


def run_order_payment(spark: SparkSession, tables_dir: str, out_dir: str, how: str = "outer",
                      emit: str = "settled") -> None:
    write_topic(_run(spark, tables_dir, how, emit), out_dir, "join-order-payment")


# ---- DuckDB statements of the same results, used by the tests ----

_O = """SELECT seq AS order_seq, online_order_number, order_date_time, total_amount, username,
       coalesce(order_date_time, record_ts) AS o_ts FROM online_orders WHERE online_order_number IS NOT NULL"""
_PAY = """SELECT seq AS payment_seq, online_order_number AS p_number, payment_date_time, payment_method,
       payment_number, coalesce(payment_date_time, record_ts) AS p_ts
       FROM online_payments WHERE online_order_number IS NOT NULL"""
_MATCH = "o.online_order_number = p.p_number AND p.p_ts BETWEEN o.o_ts - INTERVAL 1 HOUR AND o.o_ts + INTERVAL 1 HOUR"
_PAIRS = f"""
SELECT o.order_seq, p.payment_seq, o.online_order_number AS key, o.online_order_number, o.order_date_time,
       p.payment_date_time, p.payment_method, p.payment_number, o.total_amount, o.username
FROM ({_O}) o JOIN ({_PAY}) p ON {_MATCH}
"""


def _lonely_orders(extra: str) -> str:
    return f"""
SELECT o.order_seq, NULL::BIGINT, o.online_order_number, o.online_order_number, o.order_date_time,
       NULL::TIMESTAMPTZ, NULL::VARCHAR, NULL::VARCHAR, o.total_amount, o.username
FROM ({_O}) o WHERE NOT EXISTS (SELECT 1 FROM ({_PAY}) p WHERE {_MATCH} {extra})
"""


def _lonely_payments(extra: str) -> str:
    return f"""
SELECT NULL::BIGINT, p.payment_seq, p.p_number, NULL::VARCHAR, NULL::TIMESTAMPTZ, p.payment_date_time,
       p.payment_method, p.payment_number, 0, NULL::VARCHAR
FROM ({_PAY}) p WHERE NOT EXISTS (SELECT 1 FROM ({_O}) o WHERE {_MATCH} {extra})
"""


INNER_SQL = _PAIRS
LEFT_SQL = _PAIRS + " UNION ALL " + _lonely_orders("")
OUTER_SQL = LEFT_SQL + " UNION ALL " + _lonely_payments("")
LEFT_EAGER_SQL = _PAIRS + " UNION ALL " + _lonely_orders("AND p.payment_seq < o.order_seq")
OUTER_EAGER_SQL = LEFT_EAGER_SQL + " UNION ALL " + _lonely_payments("AND o.order_seq < p.payment_seq")

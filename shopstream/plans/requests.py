"""Offers and matched payments straight from the request log.

Each job drops replayed requests once, publishes the messages of its endpoints, sets the rejected requests aside and then
joins the published messages, so its results need no other input than the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.windows import event_time
from shopstream.plans import ingest, tiers
from shopstream.plans.order_payment import OUT_COLUMNS, join_orders_payments
from shopstream.session import job_folder
from shopstream.sources.topics import write_routed, write_topic

OFFER_ENDPOINTS = ["premium.purchase", "premium.user", "subscription.purchase", "subscription.user"]
PAYMENT_ENDPOINTS = ["order.online", "payment.online"]
RECEIVED = ("received_at",)


def last_arriving(users: DataFrame, value: str) -> DataFrame:
    """(username, value) of each user's last request; of requests received at once, the greatest id is the last."""
    return users.groupBy("username").agg(F.max_by(F.struct(value), F.struct("received_at", "request_id")).alias("_last")).select("username", "_last.*")


def run_request_offers(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Publish premium and subscription messages, and offer purchases to the users found in each lookup table.

    The premium table holds whoever once was gold or diamond, with their last such level."""
    unique = ingest.unique_requests(spark, tables_dir, OFFER_ENDPOINTS)
    write_routed(ingest.premium_messages(unique, True, RECEIVED), out_dir, "premium-messages", "topic")
    write_routed(ingest.subscription_messages(unique, True, RECEIVED), out_dir, "subscription-messages", "topic")
    write_topic(ingest.quarantine(unique, deduped=True), out_dir, "request-quarantine")

    published = lambda kind: spark.read.parquet(f"{out_dir}/{kind}-messages").where("username is not null")
    premium, subscription = published("premium"), published("subscription")
    gold = premium.where((F.col("topic") == tiers.PREMIUM_USER) & tiers.is_premium(F.col("level")))
    write_topic(gold.select("request_id", "received_at", "username", "level"), out_dir, "premium-user-filtered")
    levels = last_arriving(spark.read.parquet(f"{out_dir}/premium-user-filtered"), "level")
    durations = last_arriving(subscription.where(F.col("topic") == tiers.SUBSCRIPTION_USER), "duration")
    write_topic(premium.where(F.col("topic") == tiers.PREMIUM_PURCHASE).select("request_id", "username", "purchase_number").join(levels, "username"),
                out_dir, "premium-offer")
    write_topic(subscription.where(F.col("topic") == tiers.SUBSCRIPTION_PURCHASE).select("request_id", "username", "subscription_number")
                .join(durations, "username"), out_dir, "subscription-offer")


def request_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium and subscription offers to the purchasers found in the request log."""
    out_dir = job_folder(spark, "request-offers")
    run_request_offers(spark, tables_dir, out_dir)
    offers = [spark.read.parquet(f"{out_dir}/{topic}").withColumn("topic", F.lit(topic)) for topic in ("premium-offer", "subscription-offer")]
    return offers[0].unionByName(offers[1], allowMissingColumns=True).select(
        "request_id", "topic", "username", "level", "purchase_number", "duration", "subscription_number")


def run_request_order_payments(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Publish order and payment messages, and match them within an hour; unpaid orders and orphan payments stay."""
    unique = ingest.unique_requests(spark, tables_dir, PAYMENT_ENDPOINTS)
    write_topic(ingest.online_order_messages(unique, True, RECEIVED), out_dir, "online-order")
    write_topic(ingest.online_payment_messages(unique, True), out_dir, "online-payment")
    write_topic(ingest.quarantine(unique, deduped=True), out_dir, "request-quarantine")

    keyed = lambda topic: spark.read.parquet(f"{out_dir}/{topic}").where("key is not null").withColumnRenamed("key", "k")
    orders = keyed("online-order").withColumnRenamed("request_id", "order_seq").withColumn("o_ts", event_time(F.col("order_date_time"), F.col("received_at")))
    payments = (keyed("online-payment").withColumnRenamed("request_id", "payment_seq").withColumnRenamed("online_order_number", "p_number")
                .withColumn("p_ts", F.col("payment_date_time")))
    write_topic(join_orders_payments(orders, payments, "outer"), out_dir, "join-order-payment")


def request_order_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of the request log matched to its payments within an hour, unmatched ones included."""
    out_dir = job_folder(spark, "request-order-payments")
    run_request_order_payments(spark, tables_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/join-order-payment").select(
        F.col("order_seq").alias("order_request_id"), F.col("payment_seq").alias("payment_request_id"), *OUT_COLUMNS[2:])


# ---- DuckDB statements of the same results, used by the tests ----

def _sql_received(messages: str) -> str:
    return f"SELECT m.*, r.received_at FROM ({messages}) m JOIN (SELECT DISTINCT ON (request_id) * FROM api_requests) r USING (request_id)"


REQUEST_OFFERS_SQL = f"""
WITH p AS ({_sql_received(ingest.INGEST_PREMIUM_SQL)}), s AS ({_sql_received(ingest.INGEST_SUBSCRIPTION_SQL)}),
gold AS (SELECT DISTINCT ON (username) username, level FROM p WHERE topic = 'premium-user' AND lower(level) IN ('gold', 'diamond')
         ORDER BY username, received_at DESC, request_id DESC),
users AS (SELECT DISTINCT ON (username) username, duration FROM s WHERE topic = 'subscription-user'
          ORDER BY username, received_at DESC, request_id DESC)
SELECT request_id, 'premium-offer' AS topic, p.username, gold.level, purchase_number, NULL::VARCHAR AS duration, NULL::VARCHAR AS subscription_number
FROM p JOIN gold ON p.username = gold.username WHERE topic = 'premium-purchase'
UNION ALL
SELECT request_id, 'subscription-offer', s.username, NULL, NULL, users.duration, subscription_number
FROM s JOIN users ON s.username = users.username WHERE topic = 'subscription-purchase'
"""
REQUEST_ORDER_PAYMENTS_SQL = f"""
WITH o AS (SELECT *, coalesce(order_date_time, received_at) AS t FROM ({_sql_received(ingest.INGEST_ONLINE_ORDER_SQL)}) WHERE key IS NOT NULL),
p AS (SELECT * FROM ({ingest.INGEST_ONLINE_PAYMENT_SQL}) WHERE key IS NOT NULL)
SELECT o.request_id AS order_request_id, p.request_id AS payment_request_id, coalesce(o.key, p.key) AS key, o.online_order_number,
       order_date_time, payment_date_time, payment_method, payment_number, coalesce(total_amount, 0) AS total_amount, username
FROM o FULL JOIN p ON o.key = p.key AND payment_date_time BETWEEN t - INTERVAL 1 HOUR AND t + INTERVAL 1 HOUR
"""

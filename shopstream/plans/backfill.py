"""All order, offer, stock, promotion and feedback topics filled in one run, as keyed messages.

Every message is a row (topic, key, value).  The run writes one folder per topic and replaces what an earlier run
left there, so repeating it leaves no repeated messages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.codec import long_bytes, to_wire_json, utf8
from shopstream.plans import feedback, inventory, orders, promotions, tiers
from shopstream.session import job_folder

FANOUT_TOPICS = ("pattern-one", "reward-one", "storage-one")
ROUTE_TOPICS = ("pattern-two-plastic", "pattern-two-notplastic", "reward-two", "storage-two")

_REWARD = {"itemName": "item_name", "orderDateTime": "order_date_time", "orderLocation": "order_location",
           "orderNumber": "order_number", "price": "price", "quantity": "quantity"}
#: JSON fields of the order messages, by the first word of their topic.
ORDER_FIELDS = {
    "pattern": {"itemName": "item_name", "totalItemAmount": "total_item_amount", "orderDateTime": "order_date_time",
                "orderLocation": "order_location", "orderNumber": "order_number"},
    "reward": _REWARD,
    "storage": {"creditCardNumber": "credit_card_number"} | _REWARD,
}


def _json(fields: dict[str, str]) -> Column:
    return utf8(to_wire_json({name: F.col(c) for name, c in fields.items()}))


def order_messages(masked: DataFrame) -> DataFrame:
    """The messages of all order topics from one pass over the masked orders."""
    rows = orders.fanout_and_route(masked, FANOUT_TOPICS, ROUTE_TOPICS)
    value = reduce(lambda made, of: made.when(F.startswith("output", F.lit(of[0])), _json(of[1])), ORDER_FIELDS.items(), F)
    return rows.select(F.col("output").alias("topic"), "key", value.alias("value"))


def output_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(topic, key, value) of every output topic."""
    def messages(topic: str, rows: DataFrame, key: str, value: Column) -> DataFrame:
        return rows.select(F.lit(topic).alias("topic"), F.col(key).alias("key"), value.alias("value"))

    return reduce(DataFrame.unionByName, [
        order_messages(orders.order_mask(spark, tables_dir)),
        messages("premium-offer", tiers.premium_offer_inner(spark, tables_dir), "username",
                 _json({"username": "username", "level": "level", "purchaseNumber": "purchase_number"})),
        messages("subscription-offer", tiers.subscription_offer(spark, tables_dir), "username",
                 _json({"username": "username", "duration": "duration", "subscriptionNumber": "subscription_number"})),
        messages("inventory-total-one", inventory.inventory_gross(spark, tables_dir), "item", long_bytes(F.col("total_quantity"))),
        messages("promotion-uppercase", promotions.promotion_upper_lenient(spark, tables_dir), "key", utf8(F.col("value"))),
        messages("feedback-one-good", feedback.feedback_good_words(spark, tables_dir), "key", utf8(F.col("word"))),
    ])


def run_output_topics(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write every topic to its own folder ``topic=<name>`` of ``out_dir``, in place of an earlier run's."""
    output_messages(spark, tables_dir).write.mode("overwrite").partitionBy("topic").parquet(out_dir)


def output_topics_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages of all output topics, as written by one run."""
    folder = job_folder(spark, "output-topics")
    run_output_topics(spark, tables_dir, folder)
    return spark.read.schema("key string, value binary, topic string").parquet(folder).select("topic", "key", "value")


# ---- DuckDB statement of the same result, used by the tests ----

def _sql_json(fields: dict[str, str]) -> str:
    value = lambda c: f"strftime({c} AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')" if c == "order_date_time" else c
    return "encode(CAST(to_json({" + ", ".join(f"'{n}': {value(c)}" for n, c in fields.items()) + "}) AS VARCHAR))"


def _sql_orders(sql: str, topics: dict[str, str]) -> str:
    return " UNION ALL ".join(f"SELECT '{topic}' AS topic, key, {_sql_json(ORDER_FIELDS[output.split('_')[0]])} AS value FROM ({sql}) "
                              f"WHERE output = '{output}'" for output, topic in topics.items())


OUTPUT_TOPICS_SQL = f"""
{_sql_orders(orders.ORDER_FANOUT_SQL, dict(zip(orders.FANOUT_OUTPUTS, FANOUT_TOPICS)))}
UNION ALL {_sql_orders(orders.ORDER_ROUTE_SQL, dict(zip(orders.ROUTE_OUTPUTS, ROUTE_TOPICS)))}
UNION ALL SELECT 'premium-offer', username, {_sql_json({"username": "username", "level": "level", "purchaseNumber": "purchase_number"})}
FROM ({tiers.PREMIUM_INNER_SQL})
UNION ALL SELECT 'subscription-offer', username, {_sql_json({"username": "username", "duration": "duration", "subscriptionNumber": "subscription_number"})}
FROM ({tiers.SUBSCRIPTION_SQL})
UNION ALL SELECT 'inventory-total-one', item, unhex(lpad(hex(total_quantity), 16, '0')) FROM ({inventory.GROSS_SQL})
UNION ALL SELECT 'promotion-uppercase', key, encode(value) FROM ({promotions.UPPER_LENIENT_SQL})
UNION ALL SELECT 'feedback-one-good', key, encode(word) FROM ({feedback.GOOD_WORDS_SQL})
"""

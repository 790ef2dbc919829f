"""Customer preferences: per customer, item -> time of the item's latest arrival.

Wishlist and cart rows are tagged by side and reduced to the last-arriving
row per (customer, side, item) with ``max_by`` (partial aggregation), then
folded into one sorted map per side.  Only distinct items reach the final
grouping, so a busy customer's map is as large as their item set, not their
event count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.codec import wire_time
from shopstream.sources.tables import read_table
from shopstream.sources.topics import write_topic

WISHLIST = "customer-preference-wishlist"
CART = "customer-preference-shopping-cart"


def read_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "preference_events",
                      ["seq", "topic", "customer_id", "item_name", "cart_datetime", "wishlist_datetime"])


def counted_rows(events: DataFrame) -> DataFrame:
    side = F.when(F.col("topic") == WISHLIST, F.lit("wish")).when(F.col("topic") == CART, F.lit("cart"))
    item_time = F.when(F.col("topic") == WISHLIST, F.col("wishlist_datetime")) \
        .when(F.col("topic") == CART, F.col("cart_datetime"))
    return (events.select("seq", "customer_id", "item_name", side.alias("side"), item_time.alias("item_time"))
            .where(F.col("customer_id").isNotNull() & F.col("side").isNotNull()
                   & F.col("item_name").isNotNull() & F.col("item_time").isNotNull()))


def latest_items(counted: DataFrame) -> DataFrame:
    """Per (customer, side, item): the time on the last-arriving row."""
    return counted.groupBy("customer_id", "side", "item_name").agg(
        F.max_by("item_time", "seq").alias("item_time"))


def _side_map(side: str):
    entries = F.collect_list(F.when(F.col("side") == side,
                                    F.struct(F.col("item_name"), wire_time(F.col("item_time")))))
    return F.map_from_entries(F.array_sort(entries))


def preference_maps(latest: DataFrame) -> DataFrame:
    return latest.groupBy("customer_id").agg(_side_map("wish").alias("wish_list_items"),
                                             _side_map("cart").alias("shopping_cart_items"))


def customer_preferences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, wishlist and cart maps of item to the time of its latest arrival."""
    return preference_maps(latest_items(counted_rows(read_preferences(spark, tables_dir))))


def run_preferences(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_topic(customer_preferences(spark, tables_dir), out_dir, "customer-preference-all")


PREFERENCES_SQL = """
WITH c AS (
  SELECT seq, customer_id, item_name,
         CASE topic WHEN 'customer-preference-wishlist' THEN 'wish'
                    WHEN 'customer-preference-shopping-cart' THEN 'cart' END AS side,
         CASE topic WHEN 'customer-preference-wishlist' THEN wishlist_datetime
                    WHEN 'customer-preference-shopping-cart' THEN cart_datetime END AS item_time
  FROM preference_events),
l AS (SELECT customer_id, side, item_name, arg_max(item_time, seq) AS item_time FROM c
      WHERE customer_id IS NOT NULL AND side IS NOT NULL AND item_name IS NOT NULL AND item_time IS NOT NULL
      GROUP BY ALL)
SELECT customer_id,
       coalesce(map_from_entries(list({'k': item_name, 'v': strftime(item_time, '%Y-%m-%dT%H:%M:%S')})
                FILTER (WHERE side = 'wish')), MAP {}::MAP(VARCHAR, VARCHAR)) AS wish_list_items,
       coalesce(map_from_entries(list({'k': item_name, 'v': strftime(item_time, '%Y-%m-%dT%H:%M:%S')})
                FILTER (WHERE side = 'cart')), MAP {}::MAP(VARCHAR, VARCHAR)) AS shopping_cart_items
FROM l GROUP BY customer_id
"""

"""Wire JSON exports and typed decoding of raw order records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.codec import JsonFields, fail_on, first_failure, to_wire_json
from shopstream.operators.rows import evaluate_once
from shopstream.sources.tables import read_table
from shopstream.sources.topics import write_topic

# Order message fields: JSON name, column, type.
ORDER_FIELDS = (("creditCardNumber", "credit_card_number", "string"), ("itemName", "item_name", "string"),
                ("orderDateTime", "order_date_time", "timestamp"), ("orderLocation", "order_location", "string"),
                ("orderNumber", "order_number", "string"), ("price", "price", "int"),
                ("quantity", "quantity", "int"))


def encode_online_orders(orders: DataFrame) -> DataFrame:
    """Online orders as keyed wire JSON (null fields written, second-precision UTC times)."""
    return orders.select("seq", F.col("online_order_number").alias("key"), to_wire_json({
        "onlineOrderNumber": F.col("online_order_number"), "orderDateTime": F.col("order_date_time"),
        "totalAmount": F.col("total_amount"), "username": F.col("username")}).alias("value"))


def encode_orders(orders: DataFrame) -> DataFrame:
    """Commodity orders as keyed wire JSON records (``seq``, ``key``, ``value``)."""
    return orders.select("seq", F.col("record_key").alias("key"),
                         to_wire_json({j: F.col(c) for j, c, _ in ORDER_FIELDS}).alias("value"))


def decode_orders(raw: DataFrame, on_error: str = "reject") -> tuple[DataFrame, DataFrame]:
    """(typed orders, rejects) from wire JSON records with ``seq``, ``key``, ``value``.

    Missing price or quantity decode as 0; unknown fields are ignored; values
    that are not one JSON object, or fields of the wrong type, are rejects.
    ``on_error="fail"`` stops the job at the first undecodable record instead.
    """
    parsed, j = JsonFields.prepared(raw, "value", [f[0] for f in ORDER_FIELDS])
    cols, checks = [], [("not one JSON object", j.obj_ok)]
    for name, col, kind in ORDER_FIELDS:
        if kind == "string":
            v, ok = j.string(name)
        elif kind == "int":
            v, ok = j.integer(name, "int")
        else:
            v, ok = j.timestamp(name)
        cols.append(v.alias(col))
        checks.append((f"bad {name}", ok))
    reason = first_failure(checks)
    if on_error == "fail":
        reason = fail_on(reason, "order")
    d = parsed.select("seq", "key", "value", *cols, reason.alias("reason"))
    d = evaluate_once(d, d.columns)
    typed = d.where(F.col("reason").isNull()).select("seq", "key", *[c for _, c, _ in ORDER_FIELDS])
    rejects = d.where(F.col("reason").isNotNull()).select("seq", "key", "value", "reason")
    return typed, rejects


def online_orders_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Online orders as keyed wire JSON records."""
    orders = read_table(spark, tables_dir, "online_orders",
                        ["seq", "online_order_number", "order_date_time", "total_amount", "username"])
    return encode_online_orders(orders)


def run_online_orders_export(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_topic(online_orders_json_export(spark, tables_dir), out_dir, "online-order")


ONLINE_ORDERS_JSON_SQL = """
SELECT seq, online_order_number AS key,
       CAST(json_object('onlineOrderNumber', online_order_number,
                        'orderDateTime', strftime(order_date_time, '%Y-%m-%dT%H:%M:%S'),
                        'totalAmount', total_amount, 'username', username) AS VARCHAR) AS value
FROM online_orders
"""


def run_decode_orders(raw: DataFrame, out_dir: str) -> None:
    """Decode wire order records; typed rows and rejects (raw value and reason) go to two folders."""
    typed, rejects = decode_orders(raw)
    write_topic(typed, out_dir, "order-typed")
    write_topic(rejects, out_dir, "order-rejects")

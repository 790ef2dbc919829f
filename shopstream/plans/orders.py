"""Commodity orders: masking, fan-out, routing, rewards, storage and fraud.

All routed outputs are produced from a single scan: each order becomes an
array of per-output structs that ``inline`` expands, so no output re-reads
the input and no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.codec import fits_int, int_bytes, utf8
from shopstream.functions.numeric import amount, is_cheap, is_large
from shopstream.functions.text import base64_text, initial_code, mask_card, starts_with_exact, starts_with_ignore_case
from shopstream.sources.tables import read_table
from shopstream.sources.topics import write_labelled, write_routed, write_topic

ORDER_COLUMNS = ["seq", "record_key", "credit_card_number", "item_name", "order_date_time",
                 "order_location", "order_number", "price", "quantity"]
MASKED_COLUMNS = ["seq", "key", "credit_card_number", "item_name", "order_date_time",
                  "order_location", "order_number", "price", "quantity"]
ROUTED_COLUMNS = ["output", "seq", "key", "item_name", "order_date_time", "order_location",
                  "order_number", "total_item_amount", "price", "quantity", "credit_card_number"]


def read_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "commodity_orders", ORDER_COLUMNS)


def mask_orders(orders: DataFrame) -> DataFrame:
    """Every order with its card number's first 12-digit run masked; key = record key."""
    return orders.select(
        "seq", F.col("record_key").alias("key"),
        mask_card(F.col("credit_card_number")).alias("credit_card_number"),
        "item_name", "order_date_time", "order_location", "order_number", "price", "quantity")


def _row(output: str, key: Column, *, pattern=False, reward=False, storage=False) -> Column:
    """One routed row; columns the output does not carry are null."""
    def keep(c: str, on: bool, t: str) -> Column:
        return (F.col(c) if on else F.lit(None).cast(t)).alias(c)
    return F.struct(
        F.lit(output).alias("output"), F.col("seq").alias("seq"), key.cast("string").alias("key"),
        keep("item_name", True, "string"), keep("order_date_time", True, "timestamp"),
        keep("order_location", True, "string"), keep("order_number", True, "string"),
        (amount(F.col("price"), F.col("quantity")) if pattern else F.lit(None).cast("long"))
        .alias("total_item_amount"),
        keep("price", reward or storage, "int"), keep("quantity", reward or storage, "int"),
        keep("credit_card_number", storage, "string"))


def _expand(masked: DataFrame, rows: list[tuple[Column | None, Column]]) -> DataFrame:
    """Expand each order into the routed rows whose condition holds (one pass)."""
    arr = F.array(*[r if cond is None else F.when(cond, r) for cond, r in rows])
    return masked.select(F.inline(F.filter(arr, lambda x: x.isNotNull()))).select(*ROUTED_COLUMNS)


FANOUT_OUTPUTS = ("pattern", "reward", "storage")
ROUTE_OUTPUTS = ("pattern_plastic", "pattern_notplastic", "reward", "storage")


def _fanout_rows(outputs=FANOUT_OUTPUTS, large_quantity: int = 200) -> list[tuple[Column | None, Column]]:
    pattern, reward, storage = outputs
    key = F.col("key")
    return [
        (None, _row(pattern, key, pattern=True)),
        (is_large(F.col("quantity"), large_quantity), _row(reward, key, reward=True)),
        (None, _row(storage, key, storage=True)),
    ]


def fanout(masked: DataFrame, large_quantity: int = 200) -> DataFrame:
    """pattern (every order), reward (quantity above the threshold), storage (every order)."""
    return _expand(masked, _fanout_rows(large_quantity=large_quantity))


def _route_rows(outputs=ROUTE_OUTPUTS, reward_price_floor: int | None = 100, reward_key: str = "input",
                large_quantity: int = 200) -> list[tuple[Column | None, Column]]:
    pattern_plastic, pattern_notplastic, reward, storage = outputs
    plastic = starts_with_ignore_case(F.col("item_name"), "plastic")
    reward_cond = is_large(F.col("quantity"), large_quantity)
    if reward_price_floor is not None:
        reward_cond = reward_cond & ~is_cheap(F.col("price"), reward_price_floor)
    rkey = F.col("order_location") if reward_key == "location" else F.col("key")
    return [
        (plastic, _row(pattern_plastic, F.col("key"), pattern=True)),
        (~plastic, _row(pattern_notplastic, F.col("key"), pattern=True)),
        (reward_cond, _row(reward, rkey, reward=True)),
        (None, _row(storage, base64_text(F.col("order_number")), storage=True)),
    ]


def route(masked: DataFrame, reward_price_floor: int | None = 100, reward_key: str = "input",
          large_quantity: int = 200) -> DataFrame:
    """Plastic / non-plastic patterns, rewards for large orders, storage keyed by Base64 order number.

    ``reward_price_floor`` None rewards every large order whatever its price;
    otherwise cheap orders (price below the floor) are not rewarded.
    ``reward_key`` is ``input`` (record key) or ``location`` (order location).
    """
    return _expand(masked, _route_rows(ROUTE_OUTPUTS, reward_price_floor, reward_key, large_quantity))


def fanout_and_route(masked: DataFrame, fanout_outputs, route_outputs) -> DataFrame:
    """The rows of ``fanout`` and ``route`` under the given output names, from one pass over the orders."""
    return _expand(masked, [*_fanout_rows(fanout_outputs), *_route_rows(route_outputs)])


def fraud_alerts(masked: DataFrame) -> DataFrame:
    """Masked orders whose location starts with capital C (case-sensitive, untrimmed)."""
    return masked.where(starts_with_exact(F.col("order_location"), "C")).select(*MASKED_COLUMNS)


def fraud_amounts(masked: DataFrame) -> DataFrame:
    """Per suspected-fraud order: the location code (``C***``) and the exact 64-bit amount."""
    return fraud_alerts(masked).select(
        "seq", initial_code(F.col("order_location")).alias("key"),
        amount(F.col("price"), F.col("quantity")).alias("amount"))


def fraud_export(fraud: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(exported, rejects): 4-byte big-endian values; amounts outside 32 bits are rejects."""
    ok = fits_int(F.col("amount"))
    exported = fraud.where(ok).select("seq", utf8(F.col("key")).alias("key"),
                                      int_bytes(F.col("amount")).alias("value"))
    rejects = fraud.where(~ok).select("seq", "key", "amount",
                                      F.lit("amount outside 32-bit range").alias("reason"))
    return exported, rejects


def routed_with_fraud(masked: DataFrame) -> DataFrame:
    """Location-keyed routing plus the fraud rows, all from one masked input."""
    plastic = starts_with_ignore_case(F.col("item_name"), "plastic")
    reward_cond = is_large(F.col("quantity")) & ~is_cheap(F.col("price"))
    fraud_row = F.struct(
        F.lit("fraud").alias("output"), F.col("seq").alias("seq"),
        initial_code(F.col("order_location")).alias("key"),
        F.lit(None).cast("string").alias("item_name"), F.lit(None).cast("timestamp").alias("order_date_time"),
        F.lit(None).cast("string").alias("order_location"), F.lit(None).cast("string").alias("order_number"),
        amount(F.col("price"), F.col("quantity")).alias("total_item_amount"),
        F.lit(None).cast("int").alias("price"), F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast("string").alias("credit_card_number"))
    return _expand(masked, [
        (plastic, _row("pattern_plastic", F.col("key"), pattern=True)),
        (~plastic, _row("pattern_notplastic", F.col("key"), pattern=True)),
        (reward_cond, _row("reward", F.col("order_location"), reward=True)),
        (None, _row("storage", base64_text(F.col("order_number")), storage=True)),
        (starts_with_exact(F.col("order_location"), "C"), fraud_row),
    ])


# ---- query functions: (spark, tables_dir) -> DataFrame ----

def order_mask(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with the first 12-digit run of its card number masked; other columns as read."""
    return mask_orders(read_orders(spark, tables_dir))


def order_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pattern (every order), reward (quantity above 200) and storage rows of the masked orders."""
    return fanout(order_mask(spark, tables_dir))


def order_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plastic/non-plastic patterns, rewards for large orders that are not cheap, storage keyed by Base64 order number."""
    return route(order_mask(spark, tables_dir))


def order_route_any_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As order_route, rewarding every order with quantity above 200 whatever its price."""
    return route(order_mask(spark, tables_dir), reward_price_floor=None)


def order_route_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As order_route, with reward rows keyed by the order location."""
    return route(order_mask(spark, tables_dir), reward_key="location")


def order_fraud_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked orders whose location starts with capital C (suspected fraud)."""
    return fraud_alerts(order_mask(spark, tables_dir))


def order_fraud_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per suspected-fraud order: the location code and the exact 64-bit amount."""
    return fraud_amounts(order_mask(spark, tables_dir))


def fraud_amount_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fraud amounts as keyed 4-byte big-endian records; amounts outside 32 bits are left to rejects."""
    return fraud_export(order_fraud_amounts(spark, tables_dir))[0]


# ---- jobs: write the topics ----

def run_order_mask(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    masked = order_mask(spark, tables_dir)
    write_topic(masked, out_dir, "order-masked")
    write_labelled(masked, out_dir, "masked")


def audited(routed: DataFrame, name: str = "fraud-audit"):
    """Tap the routed rows with counters for the fraud output; rows pass unchanged.

    Returns ``(rows, observation)``; after an action on ``rows``,
    ``observation.get`` holds the number and total amount of fraud rows.
    """
    from pyspark.sql import Observation
    obs = Observation(name)
    fraud = F.col("output") == "fraud"
    rows = routed.observe(obs, F.count(F.when(fraud, F.lit(1))).alias("fraud_orders"),
                          F.sum(F.when(fraud, F.col("total_item_amount"))).alias("fraud_amount"))
    return rows, obs


def run_order_routing(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Routing, rewards, storage and fraud outputs in one pass, one folder per output;
    the fraud alert table and an audit line for each fraud order are written beside them.
    Returns the number and total amount of fraud orders."""
    masked = order_mask(spark, tables_dir)
    rows, obs = audited(routed_with_fraud(masked))
    write_routed(rows, out_dir, "orders-routed")
    write_topic(fraud_alerts(masked), out_dir, "fraud-alerts")
    fraud = spark.read.parquet(f"{out_dir}/orders-routed").where("output = 'fraud'")
    write_labelled(fraud.select("seq", "key", F.col("total_item_amount").alias("amount")), out_dir, "fraud-audit")
    return obs.get


def run_fraud_export(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    exported, rejects = fraud_export(order_fraud_amounts(spark, tables_dir))
    write_topic(exported, out_dir, "fraud")
    write_topic(rejects, out_dir, "fraud-rejects")


# ---- DuckDB statements of the same results, used by the tests ----

MASKED_ORDERS_SQL = r"""
SELECT seq, record_key AS key,
       regexp_replace(credit_card_number, '(?s)^(.*?)[0-9]{12}', '\1************') AS credit_card_number,
       item_name, order_date_time, order_location, order_number, price, quantity
FROM commodity_orders
"""

_ROUTED_ROW = """
SELECT '{output}' AS output, seq, {key} AS key, item_name, order_date_time, order_location, order_number,
       {amount} AS total_item_amount, {price} AS price, {quantity} AS quantity, {card} AS credit_card_number
FROM masked WHERE {cond}
"""


def _routed_sql(rows: list[dict]) -> str:
    parts = []
    for r in rows:
        parts.append(_ROUTED_ROW.format(
            output=r["output"], key=r.get("key", "key"), cond=r.get("cond", "TRUE"),
            amount="CAST(price AS BIGINT) * quantity" if r.get("pattern") else "CAST(NULL AS BIGINT)",
            price="price" if r.get("full") else "CAST(NULL AS INTEGER)",
            quantity="quantity" if r.get("full") else "CAST(NULL AS INTEGER)",
            card="credit_card_number" if r.get("card") else "CAST(NULL AS VARCHAR)"))
    return f"WITH masked AS ({MASKED_ORDERS_SQL})\n" + "\nUNION ALL\n".join(parts)


_PLASTIC = "coalesce(lower(substr(item_name, 1, 7)) = 'plastic', FALSE)"
_STORAGE = dict(output="storage", key="to_base64(encode(order_number))", full=True, card=True)

ORDER_FANOUT_SQL = _routed_sql([
    dict(output="pattern", pattern=True),
    dict(output="reward", cond="quantity > 200", full=True),
    dict(output="storage", full=True, card=True)])


def _route_sql(reward_cond: str, reward_key: str = "key") -> str:
    return _routed_sql([
        dict(output="pattern_plastic", cond=_PLASTIC, pattern=True),
        dict(output="pattern_notplastic", cond=f"NOT {_PLASTIC}", pattern=True),
        dict(output="reward", cond=reward_cond, key=reward_key, full=True),
        _STORAGE])


ORDER_ROUTE_SQL = _route_sql("quantity > 200 AND price >= 100")
ORDER_ROUTE_ANY_PRICE_SQL = _route_sql("quantity > 200")
ORDER_ROUTE_BY_LOCATION_SQL = _route_sql("quantity > 200 AND price >= 100", "order_location")

FRAUD_ALERTS_SQL = f"""
WITH masked AS ({MASKED_ORDERS_SQL})
SELECT * FROM masked WHERE coalesce(starts_with(order_location, 'C'), FALSE)
"""

FRAUD_AMOUNTS_SQL = f"""
WITH masked AS ({MASKED_ORDERS_SQL})
SELECT seq, upper(substr(order_location, 1, 1)) || '***' AS key, CAST(price AS BIGINT) * quantity AS amount
FROM masked WHERE coalesce(starts_with(order_location, 'C'), FALSE)
"""

FRAUD_EXPORT_SQL = f"""
WITH f AS ({FRAUD_AMOUNTS_SQL})
SELECT seq, encode(key) AS key,
       unhex(lpad(hex(((amount % 4294967296) + 4294967296) % 4294967296), 8, '0')) AS value
FROM f WHERE amount BETWEEN -2147483648 AND 2147483647
"""

ROUTED_WITH_FRAUD_SQL = ORDER_ROUTE_BY_LOCATION_SQL + f"""
UNION ALL
SELECT 'fraud' AS output, seq, key, NULL::VARCHAR, NULL::TIMESTAMPTZ, NULL::VARCHAR, NULL::VARCHAR,
       amount AS total_item_amount, NULL::INTEGER, NULL::INTEGER, NULL::VARCHAR
FROM ({FRAUD_AMOUNTS_SQL})
"""

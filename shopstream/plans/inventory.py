"""Inventory movements: gross and net totals, running net, event-time windows.

Totals are plain grouped sums (partial aggregation absorbs a hot item).  The
running net per item and the stream time used for lateness are range-split
prefix aggregates, so neither a hot item nor the global order serialises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.functions.codec import long_bytes, utf8
from shopstream.functions.numeric import signed_quantity
from shopstream.operators.running import Prefix, running
from shopstream.operators.windows import event_time, split_late
from shopstream.sources.tables import read_table
from shopstream.sources.topics import write_labelled, write_topic

HOUR = "1 hour"
HOP = "20 minutes"


def read_moves(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    return read_table(spark, tables_dir, "inventory_moves", columns)


def signed_moves(moves: DataFrame, *keep: str) -> DataFrame:
    """Kept movements (item and type set) with signed quantity and event time, and the columns ``keep``."""
    return (moves.where(F.col("item").isNotNull() & F.col("type").isNotNull())
            .select("seq", "item",
                    signed_quantity(F.col("quantity"), F.col("type")).alias("signed_quantity"),
                    event_time(F.col("transaction_time"), F.col("record_ts")).alias("event_ts"), *keep))


def gross_totals(moves: DataFrame) -> DataFrame:
    return (moves.where(F.col("item").isNotNull()).groupBy("item")
            .agg(F.sum(F.col("quantity").cast("long")).alias("total_quantity")))


def net_totals(signed: DataFrame) -> DataFrame:
    return signed.groupBy("item").agg(F.sum("signed_quantity").alias("net_quantity"))


def net_updates(signed: DataFrame, **ranges) -> DataFrame:
    out = running(signed, ["item"], "seq", {"net_quantity": Prefix("sum", "signed_quantity")}, **ranges)
    return out.select("seq", "item", "net_quantity")


def shortages(signed: DataFrame, **ranges) -> DataFrame:
    """Periods in which an item's net stock was below zero, from movements with their ``record_ts``.

    A period begins where a movement takes the stock from 0 or more to below 0.  Movements are numbered by the periods
    begun so far, so the first one of a number that leaves 0 or more ends the period.
    """
    stock = running(signed, ["item"], "seq", {"net": Prefix("sum", "signed_quantity")}, **ranges)
    begins = (F.col("net") < 0) & (F.col("net") - F.col("signed_quantity") >= 0)
    numbered = running(stock.withColumn("begins", begins.cast("int")), ["item"], "seq", {"period": Prefix("sum", "begins")}, **ranges)
    short = F.col("net") < 0
    return (numbered.where("period > 0").groupBy("item", "period").agg(
        F.min(F.when(short, F.col("seq"))).alias("start_seq"), F.min_by("record_ts", F.when(short, F.col("seq"))).alias("started_at"),
        F.min_by("record_ts", F.when(~short, F.col("seq"))).alias("ended_at"), F.min("net").alias("lowest_quantity"),
        F.count_if(short).alias("movement_count")).drop("period"))


def windowed(signed: DataFrame, size: str = HOUR, slide: str | None = None, **ranges) -> DataFrame:
    return split_late(signed, "event_ts", size, slide, **ranges)


def window_totals(pairs: DataFrame, late: str = "drop") -> DataFrame:
    """Net quantity per (item, window).  ``late="drop"`` leaves out rows that arrived
    after their window closed (zero grace); ``late="keep"`` counts every row."""
    kept = pairs.where(~F.col("is_late")) if late == "drop" else pairs
    return (kept.groupBy("item", "window_start", "window_end")
            .agg(F.sum("signed_quantity").alias("net_quantity")))


def restamped(moves: DataFrame) -> DataFrame:
    return moves.select("seq", F.col("record_key").alias("key"), "item", "location", "quantity", "type",
                        "transaction_time",
                        event_time(F.col("transaction_time"), F.col("record_ts")).alias("event_ts"))


# ---- query functions ----

def inventory_gross(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity per item over all movements, whatever their type."""
    return gross_totals(read_moves(spark, tables_dir, ["item", "quantity"]))


def inventory_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net stock per item: additions minus every other movement."""
    return net_totals(signed_moves(read_moves(spark, tables_dir)))


def inventory_net_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The item's running net stock after each movement."""
    return net_updates(signed_moves(read_moves(spark, tables_dir)))


def stock_shortages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period in which an item's net stock was below zero: when it began and ended, and how deep it went."""
    return shortages(signed_moves(read_moves(spark, tables_dir), "record_ts"))


def inventory_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements passed through with their event time (transaction time, else arrival)."""
    return restamped(read_moves(spark, tables_dir))


def inventory_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net stock movement per item per hour of event time, late rows dropped."""
    return window_totals(windowed(signed_moves(read_moves(spark, tables_dir))))


def inventory_tumbling_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movements the hourly totals dropped as late, with the stream time that closed their hour."""
    pairs = windowed(signed_moves(read_moves(spark, tables_dir)))
    return pairs.where("is_late").select("seq", "item", "event_ts", "window_start", "stream_time")


def inventory_hopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net stock movement per item over hour windows every 20 minutes, late rows dropped per window."""
    return window_totals(windowed(signed_moves(read_moves(spark, tables_dir)), HOUR, HOP))


def inventory_hopping_late(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(movement, window) pairs the hopping totals dropped as late."""
    pairs = windowed(signed_moves(read_moves(spark, tables_dir)), HOUR, HOP)
    return pairs.where("is_late").select("seq", "window_start", "item", "event_ts", "stream_time")


def window_export(totals: DataFrame) -> DataFrame:
    """Windowed keys: item bytes then the window start in epoch millis (8 bytes, big-endian)."""
    return totals.select(
        F.concat(utf8(F.col("item")), long_bytes(F.unix_millis(F.col("window_start")))).alias("key"),
        long_bytes(F.col("net_quantity")).alias("value"))


def inventory_window_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly item totals as binary records keyed by item bytes and window start millis."""
    return window_export(inventory_tumbling(spark, tables_dir))


def inventory_total_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net item totals with 8-byte big-endian values."""
    return inventory_net(spark, tables_dir).select(F.col("item").alias("key"),
                                                   long_bytes(F.col("net_quantity")).alias("value"))


def run_inventory(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_topic(inventory_net(spark, tables_dir), out_dir, "inventory-total-one")
    write_topic(inventory_event_time(spark, tables_dir), out_dir, "inventory-three")
    write_topic(inventory_tumbling(spark, tables_dir), out_dir, "inventory-tumbling")
    hopping = inventory_hopping(spark, tables_dir)
    write_topic(hopping, out_dir, "inventory-hopping")
    write_labelled(hopping, out_dir, "hopping")


# ---- DuckDB statements of the same results, used by the tests ----

_SIGNED = """
SELECT seq, item,
       CASE WHEN upper(type) = 'ADD' THEN quantity ELSE -quantity END AS signed_quantity,
       coalesce(transaction_time, record_ts) AS event_ts
FROM inventory_moves WHERE item IS NOT NULL AND type IS NOT NULL
"""

GROSS_SQL = """
SELECT item, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM inventory_moves
WHERE item IS NOT NULL GROUP BY item
"""
NET_SQL = f"SELECT item, CAST(sum(signed_quantity) AS BIGINT) AS net_quantity FROM ({_SIGNED}) GROUP BY item"
NET_UPDATES_SQL = f"""
SELECT seq, item, CAST(sum(signed_quantity) OVER (PARTITION BY item ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS net_quantity
FROM ({_SIGNED})
"""
SHORTAGES_SQL = f"""
WITH n AS (SELECT s.seq, s.item, m.record_ts, sum(signed_quantity) OVER (PARTITION BY s.item ORDER BY s.seq) AS net
           FROM ({_SIGNED}) s JOIN inventory_moves m ON m.seq = s.seq),
b AS (SELECT *, net < 0 AND coalesce(lag(net) OVER (PARTITION BY item ORDER BY seq), 0) >= 0 AS begins,
             lead(record_ts) OVER (PARTITION BY item ORDER BY seq) AS next_at FROM n),
p AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY item ORDER BY seq) AS period FROM b)
SELECT item, min(seq) AS start_seq, arg_min(record_ts, seq) AS started_at, arg_max_null(next_at, seq) AS ended_at,
       CAST(min(net) AS BIGINT) AS lowest_quantity, count(*) AS movement_count
FROM p WHERE net < 0 GROUP BY item, period
"""
EVENT_TIME_SQL = """
SELECT seq, record_key AS key, item, location, quantity, type, transaction_time,
       coalesce(transaction_time, record_ts) AS event_ts
FROM inventory_moves
"""


def _pairs_sql(hopping: bool) -> str:
    starts = ("[time_bucket(INTERVAL 20 MINUTE, event_ts) - INTERVAL 40 MINUTE, "
              "time_bucket(INTERVAL 20 MINUTE, event_ts) - INTERVAL 20 MINUTE, "
              "time_bucket(INTERVAL 20 MINUTE, event_ts)]" if hopping
              else "[time_bucket(INTERVAL 1 HOUR, event_ts)]")
    return f"""
WITH s AS ({_SIGNED}),
t AS (SELECT *, max(event_ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
             AS stream_time FROM s),
p AS (SELECT *, unnest({starts}) AS window_start FROM t)
SELECT *, window_start + INTERVAL 1 HOUR AS window_end,
       window_start + INTERVAL 1 HOUR <= stream_time AS is_late FROM p
"""


def _totals_sql(hopping: bool) -> str:
    return f"""
SELECT item, window_start, window_end, CAST(sum(signed_quantity) AS BIGINT) AS net_quantity
FROM ({_pairs_sql(hopping)}) WHERE NOT is_late GROUP BY item, window_start, window_end
"""


TUMBLING_SQL = _totals_sql(False)
HOPPING_SQL = _totals_sql(True)
TUMBLING_LATE_SQL = (f"SELECT seq, item, event_ts, window_start, stream_time FROM ({_pairs_sql(False)}) "
                     "WHERE is_late")
HOPPING_LATE_SQL = (f"SELECT seq, window_start, item, event_ts, stream_time FROM ({_pairs_sql(True)}) "
                    "WHERE is_late")


def _be8(x: str) -> str:
    return f"unhex(lpad(hex(CAST({x} AS BIGINT)), 16, '0'))"


WINDOW_EXPORT_SQL = f"""
SELECT encode(item) || {_be8("epoch_ms(window_start)")} AS key, {_be8("net_quantity")} AS value
FROM ({TUMBLING_SQL})
"""
TOTAL_EXPORT_SQL = f"SELECT item AS key, {_be8('net_quantity')} AS value FROM ({NET_SQL})"

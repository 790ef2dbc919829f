"""How late records arrive on each topic with event times, to choose the lateness that streaming jobs must allow."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.quantiles import exact_quantile
from shopstream.operators.running import Prefix, running
from shopstream.operators.windows import event_time
from shopstream.plans.votes import COLOR_TOPIC, LAYOUT_TOPIC
from shopstream.session import checkpointed
from shopstream.sources.tables import read_table
from shopstream.sources.topics import write_topic


def timed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(topic, seq, event_ms, untimed) of every record of the topics whose payload has a time."""
    def timed(table: str, payload_time: str, topic=None) -> DataFrame:
        rows = read_table(spark, tables_dir, table)
        return rows.select((F.col("topic") if topic is None else F.lit(topic)).alias("topic"), "seq",
                           F.unix_millis(event_time(F.col(payload_time), F.col("record_ts"))).alias("event_ms"),
                           F.col(payload_time).isNull().alias("untimed"))
    return reduce(DataFrame.unionByName, [
        timed("inventory_moves", "transaction_time", "inventory"),
        timed("online_orders", "order_date_time", "online-order"),
        timed("online_payments", "payment_date_time", "online-payment"),
        timed("design_votes", "vote_date_time").where(F.col("topic").isin(COLOR_TOPIC, LAYOUT_TOPIC)),
    ])


def with_lateness(records: DataFrame, **ranges) -> DataFrame:
    """records with ``lateness_ms``: by how much each one's event time is behind the greatest of its topic so far."""
    timed = running(records, ["topic"], "seq", {"reached": Prefix("max", "event_ms")}, **ranges)
    return timed.select("topic", "untimed", (F.col("reached") - F.col("event_ms")).alias("lateness_ms"))


def lateness_report(late: DataFrame, percent: int = 99) -> DataFrame:
    """Per topic: its records, those without a payload time, the late ones, and the greatest and the 99th-percentile lateness."""
    counts = late.groupBy("topic").agg(
        F.count(F.lit(1)).alias("record_count"), F.count_if("untimed").alias("untimed_count"),
        F.count_if(F.col("lateness_ms") > 0).alias("late_count"), F.max("lateness_ms").alias("max_lateness_ms"))
    usual = exact_quantile(late, ["topic"], "lateness_ms", percent).withColumnRenamed("lateness_ms", f"p{percent}_lateness_ms")
    return counts.join(usual, "topic")


def event_time_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late records arrive on each topic, over all of its records."""
    return lateness_report(checkpointed(with_lateness(timed_records(spark, tables_dir))))


def run_event_time_lateness(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_topic(event_time_lateness(spark, tables_dir), out_dir, "event-time-lateness")


# ---- DuckDB statement of the same result, used by the tests ----

LATENESS_SQL = """
WITH r AS (
  SELECT 'inventory' AS topic, seq, transaction_time AS t, record_ts FROM inventory_moves UNION ALL
  SELECT 'online-order', seq, order_date_time, record_ts FROM online_orders UNION ALL
  SELECT 'online-payment', seq, payment_date_time, record_ts FROM online_payments UNION ALL
  SELECT topic, seq, vote_date_time, record_ts FROM design_votes WHERE topic IN ('web-vote-color', 'web-vote-layout')),
e AS (SELECT topic, seq, t IS NULL AS untimed, epoch_ms(coalesce(t, record_ts)) AS ms FROM r),
l AS (SELECT topic, untimed, max(ms) OVER (PARTITION BY topic ORDER BY seq) - ms AS late FROM e),
p AS (SELECT *, count(*) OVER (PARTITION BY topic ORDER BY late) AS upto, count(*) OVER (PARTITION BY topic) AS n FROM l)
SELECT topic, count(*) AS record_count, count(*) FILTER (WHERE untimed) AS untimed_count,
       count(*) FILTER (WHERE late > 0) AS late_count, max(late) AS max_lateness_ms,
       min(late) FILTER (WHERE upto * 100 >= n * 99) AS p99_lateness_ms
FROM p GROUP BY topic
"""

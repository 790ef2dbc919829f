"""Changeable votes: flash-sale tallies and joined web design votes.

A tally counts each voter's latest vote.  The batch form reduces every voter
to their last vote with ``max_by`` (partial aggregation absorbs a voter who
casts a third of all votes), then adds a zero row for every item that was
ever someone's current vote, so items that lost all voters report 0.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.running import Prefix, running
from shopstream.sources.tables import read_table
from shopstream.sources.topics import write_labelled, write_topic

SALE_START = dt.time(16, 30)
SALE_END = dt.time(17, 30)
DEFAULT_SALE_DAY = "2026-03-05"
COLOR_TOPIC = "web-vote-color"
LAYOUT_TOPIC = "web-vote-layout"


def read_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flashsale_votes", ["seq", "record_ts", "customer_id", "item_name"])


def user_items(votes: DataFrame) -> DataFrame:
    """Votes rekeyed by customer: (key = customer, item)."""
    return votes.where(F.col("customer_id").isNotNull()).select(
        "seq", F.col("customer_id").alias("key"), F.col("item_name").alias("item"))


def tally(rekeyed: DataFrame) -> DataFrame:
    """Number of voters whose latest vote is each item; a null item withdraws the vote."""
    current = rekeyed.groupBy("key").agg(F.max_by("item", "seq").alias("item"))
    now = current.where(F.col("item").isNotNull()).select("item", F.lit(1).alias("n"))
    ever = rekeyed.where(F.col("item").isNotNull()).select("item", F.lit(0).alias("n"))
    return (now.unionByName(ever).groupBy(F.col("item").alias("item_name"))
            .agg(F.sum("n").cast("long").alias("vote_count")))


def sale_window(votes: DataFrame, day: str, start: dt.time = SALE_START, end: dt.time = SALE_END) -> DataFrame:
    """Votes that arrive, to the millisecond, in [day start, day end] UTC."""
    d = dt.date.fromisoformat(day)
    lo, hi = (dt.datetime.combine(d, t, dt.timezone.utc) for t in (start, end))
    return votes.where((F.col("record_ts") >= F.lit(lo)) & (F.col("record_ts") < F.lit(hi + dt.timedelta(milliseconds=1))))


def flashsale_tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Votes per item counting each customer's latest vote; items that lost every voter report 0."""
    return tally(user_items(read_votes(spark, tables_dir)))


def flashsale_tally_timed(spark: SparkSession, tables_dir: str, vote_date: str = DEFAULT_SALE_DAY) -> DataFrame:
    return tally(user_items(sale_window(read_votes(spark, tables_dir), vote_date)))


def run_flashsale(spark: SparkSession, tables_dir: str, out_dir: str, vote_date: str | None = None) -> None:
    votes = read_votes(spark, tables_dir)
    if vote_date:
        votes = sale_window(votes, vote_date)
    rekeyed = user_items(votes)
    write_topic(rekeyed, out_dir, "flashsale-vote-user-item")
    write_topic(tally(spark.read.parquet(f"{out_dir}/flashsale-vote-user-item")), out_dir,
                "flashsale-vote-one-result")


# ---- web design votes ----

def read_design_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (read_table(spark, tables_dir, "design_votes", ["seq", "topic", "username", "color", "layout"])
            .where(F.col("username").isNotNull()))


def _side(topic: str, value: str):
    return F.when(F.col("topic") == topic, F.struct(F.col(value).alias("v")))


def joined_votes(votes: DataFrame) -> DataFrame:
    """Each user's latest color joined with their latest layout, for users with both."""
    latest = votes.groupBy("username").agg(
        F.max_by("color", F.when(F.col("topic") == COLOR_TOPIC, F.col("seq"))).alias("color"),
        F.max_by("layout", F.when(F.col("topic") == LAYOUT_TOPIC, F.col("seq"))).alias("layout"))
    return latest.where(F.col("color").isNotNull() & F.col("layout").isNotNull())


def vote_counts(votes: DataFrame, **ranges) -> DataFrame:
    """Joined users per color and per layout; values once held by a joined user report 0."""
    states = running(votes.withColumn("_c", _side(COLOR_TOPIC, "color"))
                     .withColumn("_l", _side(LAYOUT_TOPIC, "layout")),
                     ["username"], "seq", {"cur_c": Prefix("last", "_c"), "cur_l": Prefix("last", "_l")},
                     **ranges)
    held = states.where(F.col("cur_c.v").isNotNull() & F.col("cur_l.v").isNotNull())
    ever = held.select(F.inline(F.array(
        F.struct(F.lit("color").alias("dimension"), F.col("cur_c.v").alias("value")),
        F.struct(F.lit("layout").alias("dimension"), F.col("cur_l.v").alias("value")))), F.lit(0).alias("n"))
    now = joined_votes(votes).select(F.inline(F.array(
        F.struct(F.lit("color").alias("dimension"), F.col("color").alias("value")),
        F.struct(F.lit("layout").alias("dimension"), F.col("layout").alias("value")))), F.lit(1).alias("n"))
    return (now.unionByName(ever).groupBy("dimension", "value")
            .agg(F.sum("n").cast("long").alias("user_count")))


def vote_changes(votes: DataFrame, **ranges) -> DataFrame:
    """(seq, username, vote, old): every change of a user's joined vote (color, layout), in the order of ``seq``; null: no vote."""
    states = running(votes.withColumn("_c", _side(COLOR_TOPIC, "color")).withColumn("_l", _side(LAYOUT_TOPIC, "layout")),
                     ["username"], "seq", {"c": Prefix("last", "_c"), "l": Prefix("last", "_l"),
                                           "old_c": Prefix("previous", "_c"), "old_l": Prefix("previous", "_l")}, **ranges)
    joined = lambda c, l: F.when(F.col(f"{c}.v").isNotNull() & F.col(f"{l}.v").isNotNull(),
                                 F.struct(F.col(f"{c}.v").alias("color"), F.col(f"{l}.v").alias("layout")))
    changes = states.select("seq", "username", joined("c", "l").alias("vote"), joined("old_c", "old_l").alias("old"))
    return changes.where(~F.col("vote").eqNullSafe(F.col("old")))


def vote_updates(votes: DataFrame, **ranges) -> DataFrame:
    """The changes of the joined votes as records; ``deleted`` marks users who no longer have one."""
    return vote_changes(votes, **ranges).select(
        "seq", "username", "vote.color", "vote.layout", F.col("vote").isNull().alias("deleted"))


def web_design_vote_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of the joined design votes as a record, deletions included, for consumers that keep their own copy."""
    return vote_updates(read_design_votes(spark, tables_dir))


def web_design_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's latest color joined with their latest layout, for users holding both."""
    return joined_votes(read_design_votes(spark, tables_dir))


def web_design_vote_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined users per color and per layout, with 0 for values once held."""
    return vote_counts(read_design_votes(spark, tables_dir))


def run_web_votes(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    votes = read_design_votes(spark, tables_dir)
    write_topic(votes.where(F.col("topic") == COLOR_TOPIC).select("seq", F.col("username").alias("key"), "color"),
                out_dir, "web-vote-username-color")
    write_topic(vote_updates(votes), out_dir, "web-vote-result")
    counts = vote_counts(votes)
    write_labelled(counts.where("dimension = 'color'"), out_dir, "color-count")
    write_labelled(counts.where("dimension = 'layout'"), out_dir, "layout-count")


# ---- DuckDB statements of the same results, used by the tests ----

def _tally_sql(where: str) -> str:
    return f"""
WITH v AS (SELECT seq, customer_id, item_name FROM flashsale_votes WHERE customer_id IS NOT NULL AND {where}),
cur AS (SELECT arg_max_null(item_name, seq) AS item FROM v GROUP BY customer_id),
items AS (SELECT DISTINCT item_name FROM v WHERE item_name IS NOT NULL)
SELECT i.item_name, CAST(count(c.item) AS BIGINT) AS vote_count
FROM items i LEFT JOIN cur c ON c.item = i.item_name GROUP BY i.item_name
"""


TALLY_SQL = _tally_sql("TRUE")
TALLY_TIMED_SQL = _tally_sql(
    "date_trunc('millisecond', record_ts) BETWEEN TIMESTAMPTZ '2026-03-05 16:30:00+00' "
    "AND TIMESTAMPTZ '2026-03-05 17:30:00+00'")

_LATEST_SQL = """
SELECT username,
       arg_max_null(color, seq) FILTER (WHERE topic = 'web-vote-color') AS color,
       arg_max_null(layout, seq) FILTER (WHERE topic = 'web-vote-layout') AS layout
FROM design_votes WHERE username IS NOT NULL GROUP BY username
"""
DESIGN_VOTES_SQL = f"SELECT * FROM ({_LATEST_SQL}) WHERE color IS NOT NULL AND layout IS NOT NULL"
DESIGN_VOTE_COUNTS_SQL = f"""
WITH v AS (SELECT * FROM design_votes WHERE username IS NOT NULL),
s AS (SELECT seq, username,
        last(CASE WHEN topic = 'web-vote-color' THEN {{'v': color}} END IGNORE NULLS)
          OVER (PARTITION BY username ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
        last(CASE WHEN topic = 'web-vote-layout' THEN {{'v': layout}} END IGNORE NULLS)
          OVER (PARTITION BY username ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS l
      FROM v),
ever AS (SELECT 'color' AS dimension, c.v AS value FROM s WHERE c.v IS NOT NULL AND l.v IS NOT NULL
         UNION SELECT 'layout', l.v FROM s WHERE c.v IS NOT NULL AND l.v IS NOT NULL),
j AS ({DESIGN_VOTES_SQL}),
now AS (SELECT 'color' AS dimension, color AS value FROM j UNION ALL SELECT 'layout', layout FROM j)
SELECT e.dimension, e.value, CAST(count(n.value) AS BIGINT) AS user_count
FROM ever e LEFT JOIN now n ON n.dimension = e.dimension AND n.value = e.value
GROUP BY e.dimension, e.value
"""
DESIGN_VOTE_UPDATES_SQL = """
WITH s AS (SELECT seq, username,
        last(CASE WHEN topic = 'web-vote-color' THEN {'v': color} END IGNORE NULLS) OVER w AS c,
        last(CASE WHEN topic = 'web-vote-layout' THEN {'v': layout} END IGNORE NULLS) OVER w AS l
      FROM design_votes WHERE username IS NOT NULL
      WINDOW w AS (PARTITION BY username ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
j AS (SELECT seq, username, CASE WHEN c.v IS NOT NULL AND l.v IS NOT NULL THEN c.v END AS color,
             CASE WHEN c.v IS NOT NULL AND l.v IS NOT NULL THEN l.v END AS layout FROM s),
p AS (SELECT *, lag(color) OVER (PARTITION BY username ORDER BY seq) AS old_color,
             lag(layout) OVER (PARTITION BY username ORDER BY seq) AS old_layout FROM j)
SELECT seq, username, color, layout, color IS NULL AS deleted FROM p
WHERE color IS DISTINCT FROM old_color OR layout IS DISTINCT FROM old_layout
"""

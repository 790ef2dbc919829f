"""Premium and subscription offers against the tier-user changelogs.

``premium-user`` and ``subscription-user`` are changelogs keyed by username
(a tombstone deletes the user).  Three lookup styles are offered:

* as-of (a live run): each purchase sees the table as it stood just before it;
* snapshot (a replay with a replicated table): the latest row over all input;
* filtered stream then snapshot: users filtered before the table is built,
  so a later downgrade does not remove an earlier premium row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.operators.joins import ASOF, asof_latest, lookup
from shopstream.operators.tables import filter_table, latest_per_key
from shopstream.sources.tables import read_table
from shopstream.sources.topics import write_topic

PREMIUM_USER = "premium-user"
SUBSCRIPTION_USER = "subscription-user"
PREMIUM_PURCHASE = "premium-purchase"
SUBSCRIPTION_PURCHASE = "subscription-purchase"
# Tiers offered premium benefits, compared lower-cased without trimming.
PREMIUM_TIERS = ("gold", "diamond")


def is_premium(level: Column, tiers=PREMIUM_TIERS) -> Column:
    return F.coalesce(F.lower(level).isin(*tiers), F.lit(False))


def read_users(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    users = read_table(spark, tables_dir, "tier_users",
                       ["seq", "topic", "username", "is_tombstone", "level", "duration"])
    users = users.where(F.col("username").isNotNull())
    return users.where(F.col("topic") == topic) if topic else users


def read_purchases(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return (read_table(spark, tables_dir, "tier_purchases",
                       ["seq", "topic", "purchase_number", "subscription_number", "username"])
            .where((F.col("topic") == topic) & F.col("username").isNotNull()).drop("topic"))


def user_snapshot(users: DataFrame) -> DataFrame:
    """Latest row per (topic, username); tombstoned users removed."""
    return latest_per_key(users, ["topic", "username"]).select("topic", "username", "seq", "level", "duration")


def filtered_changelog(users: DataFrame, tiers=PREMIUM_TIERS) -> DataFrame:
    marked = filter_table(users, is_premium(F.col("level"), tiers))
    return marked.select("seq", "username", F.when(~F.col("deleted"), F.col("level")).alias("level"), "deleted")


def premium_asof(purchases: DataFrame, users: DataFrame, keep_missing: bool, **ranges) -> DataFrame:
    """Purchases against the premium table as it stood just before each purchase.

    Inner: only users present as gold or diamond.  ``keep_missing``: every
    purchase; present users give their level (a null level stays null), all
    others ``Free``.
    """
    seen = asof_latest(purchases, users, "username", ["is_tombstone", "level"], **ranges)
    live = F.col(f"{ASOF}.level").isNotNull() & ~F.coalesce(F.col(f"{ASOF}.is_tombstone"), F.lit(True))
    level = F.col(f"{ASOF}.level")
    if not keep_missing:
        present = live & is_premium(level)
        return seen.where(present).select("seq", "username", level.alias("level"), "purchase_number")
    present = F.col(ASOF).isNotNull() & ~F.coalesce(F.col(f"{ASOF}.is_tombstone"), F.lit(False)) & \
        (level.isNull() | is_premium(level))
    return seen.select("seq", "username", F.when(present, level).otherwise(F.lit("Free")).alias("level"),
                       "purchase_number")


def premium_filtered_users(users: DataFrame) -> DataFrame:
    """The premium-user stream filtered to gold and diamond before it becomes a table."""
    return users.where(~F.coalesce(F.col("is_tombstone"), F.lit(False)) & is_premium(F.col("level")))


def premium_global(purchases: DataFrame, users: DataFrame, broadcast: bool = False) -> DataFrame:
    table = latest_per_key(premium_filtered_users(users).select("username", "seq", "level"),
                           ["username"], tombstone=None).select("username", "level")
    return lookup(purchases, table, "username", broadcast=broadcast).select(
        "seq", "username", "level", "purchase_number")


def premium_global_asof(purchases: DataFrame, users: DataFrame, **ranges) -> DataFrame:
    seen = asof_latest(purchases, premium_filtered_users(users), "username", ["level"], **ranges)
    return seen.where(F.col(ASOF).isNotNull()).select("seq", "username", F.col(f"{ASOF}.level").alias("level"),
                                                      "purchase_number")


def subscription_asof(purchases: DataFrame, users: DataFrame, **ranges) -> DataFrame:
    seen = asof_latest(purchases, users, "username", ["is_tombstone", "duration"], **ranges)
    present = F.col(ASOF).isNotNull() & ~F.coalesce(F.col(f"{ASOF}.is_tombstone"), F.lit(False))
    return seen.where(present).select("seq", "username", F.col(f"{ASOF}.duration").alias("duration"),
                                      "subscription_number")


def subscription_global(purchases: DataFrame, users: DataFrame, broadcast: bool = False) -> DataFrame:
    table = latest_per_key(users.select("username", "seq", "is_tombstone", "duration"), ["username"])
    return lookup(purchases, table.select("username", "duration"), "username", broadcast=broadcast) \
        .select("seq", "username", "duration", "subscription_number")


# ---- query functions ----

def tier_user_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest premium and subscription user rows; deleted users removed."""
    return user_snapshot(read_users(spark, tables_dir))


def premium_user_filtered_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The premium-user changelog with every non gold/diamond update marked as a deletion."""
    return filtered_changelog(read_users(spark, tables_dir, PREMIUM_USER))


def _premium_inputs(spark, tables_dir):
    return (read_purchases(spark, tables_dir, PREMIUM_PURCHASE).drop("subscription_number"),
            read_users(spark, tables_dir, PREMIUM_USER))


def _subscription_inputs(spark, tables_dir):
    return (read_purchases(spark, tables_dir, SUBSCRIPTION_PURCHASE).drop("purchase_number"),
            read_users(spark, tables_dir, SUBSCRIPTION_USER))


def premium_offer_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium purchases by users who are gold or diamond just before the purchase."""
    return premium_asof(*_premium_inputs(spark, tables_dir), keep_missing=False)


def premium_offer_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every premium purchase with the user's level as of the purchase, or Free."""
    return premium_asof(*_premium_inputs(spark, tables_dir), keep_missing=True)


def premium_offer_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium purchases by users ever filtered in as gold or diamond, with their latest such level."""
    return premium_global(*_premium_inputs(spark, tables_dir))


def premium_offer_global_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Premium purchases against the filtered users as they stood at each purchase."""
    return premium_global_asof(*_premium_inputs(spark, tables_dir))


def subscription_offer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription purchases joined to the buyer's user row as of the purchase."""
    return subscription_asof(*_subscription_inputs(spark, tables_dir))


def subscription_offer_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subscription purchases joined to the latest user rows, loaded whole."""
    return subscription_global(*_subscription_inputs(spark, tables_dir))


def run_premium_global(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    purchases, users = _premium_inputs(spark, tables_dir)
    write_topic(premium_filtered_users(users), out_dir, "premium-user-filtered")
    filtered = spark.read.parquet(f"{out_dir}/premium-user-filtered")
    table = latest_per_key(filtered.select("username", "seq", "level"), ["username"], tombstone=None)
    write_topic(lookup(purchases, table.select("username", "level"), "username")
                .select("seq", "username", "level", "purchase_number"), out_dir, "premium-offer")


def run_subscription_offers(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    write_topic(subscription_offer_global(spark, tables_dir), out_dir, "subscription-offer")


# ---- DuckDB statements of the same results, used by the tests ----

_P = ("SELECT seq, purchase_number, username FROM tier_purchases "
      "WHERE topic = 'premium-purchase' AND username IS NOT NULL")
_S = ("SELECT seq, subscription_number, username FROM tier_purchases "
      "WHERE topic = 'subscription-purchase' AND username IS NOT NULL")
_PREM = "coalesce(lower(level) IN ('gold', 'diamond'), FALSE)"

TIER_SNAPSHOT_SQL = """
SELECT topic, username, seq, level, duration FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, username ORDER BY seq DESC) AS rn
  FROM tier_users WHERE username IS NOT NULL) WHERE rn = 1 AND NOT is_tombstone
"""
FILTERED_CHANGELOG_SQL = f"""
SELECT seq, username, CASE WHEN NOT is_tombstone AND {_PREM} THEN level END AS level,
       is_tombstone OR NOT {_PREM} AS deleted
FROM tier_users WHERE topic = 'premium-user' AND username IS NOT NULL
"""


def _asof_sql(purchases: str, users_where: str, select: str, where: str = "TRUE") -> str:
    return f"""
WITH p AS ({purchases}),
u AS (SELECT * FROM tier_users WHERE username IS NOT NULL AND {users_where}),
m AS (SELECT p.*, (SELECT u.seq FROM u WHERE u.username = p.username AND u.seq < p.seq
                   ORDER BY u.seq DESC LIMIT 1) AS useq FROM p)
SELECT {select} FROM m LEFT JOIN u ON u.seq = m.useq WHERE {where}
"""


PREMIUM_INNER_SQL = _asof_sql(_P, "topic = 'premium-user'", "m.seq, m.username, u.level, m.purchase_number",
                              f"u.seq IS NOT NULL AND NOT u.is_tombstone AND coalesce(lower(u.level) IN ('gold', 'diamond'), FALSE)")
PREMIUM_LEFT_SQL = _asof_sql(
    _P, "topic = 'premium-user'",
    "m.seq, m.username, CASE WHEN u.seq IS NOT NULL AND NOT u.is_tombstone AND "
    "(u.level IS NULL OR lower(u.level) IN ('gold', 'diamond')) THEN u.level ELSE 'Free' END AS level, "
    "m.purchase_number")
PREMIUM_GLOBAL_ASOF_SQL = _asof_sql(
    _P, f"topic = 'premium-user' AND NOT is_tombstone AND {_PREM}",
    "m.seq, m.username, u.level, m.purchase_number", "u.seq IS NOT NULL")
SUBSCRIPTION_SQL = _asof_sql(_S, "topic = 'subscription-user'",
                             "m.seq, m.username, u.duration, m.subscription_number",
                             "u.seq IS NOT NULL AND NOT u.is_tombstone")
PREMIUM_GLOBAL_SQL = f"""
WITH t AS (SELECT username, arg_max(level, seq) AS level FROM tier_users
           WHERE topic = 'premium-user' AND username IS NOT NULL AND NOT is_tombstone AND {_PREM}
           GROUP BY username)
SELECT p.seq, p.username, t.level, p.purchase_number FROM ({_P}) p JOIN t ON t.username = p.username
"""
SUBSCRIPTION_GLOBAL_SQL = f"""
WITH t AS (SELECT username, arg_max(struct_pack(tomb := is_tombstone, duration := duration), seq) AS r
           FROM tier_users WHERE topic = 'subscription-user' AND username IS NOT NULL GROUP BY username)
SELECT p.seq, p.username, t.r.duration AS duration, p.subscription_number
FROM ({_S}) p JOIN t ON t.username = p.username WHERE NOT t.r.tomb
"""

"""Joins: as-of lookups against a changelog, snapshot lookups, interval joins.

As-of: each event sees the table as it stood just before it.  Events and
table rows are tagged and unioned, and the last table row per key is carried
forward with the range-split running ``last`` - exact, and a hot key is
spread over ranges instead of one sorted partition.

Snapshot lookup: the latest row per key joined to the events.  The join is
a plain equi-join; adaptive execution broadcasts the table side only when
its measured size is below ``spark.sql.autoBroadcastJoinThreshold``, and
otherwise keeps the shuffle join (with skew splitting for hot keys).

Interval join: equal key and times within +-``within`` inclusive.  Both
sides are bucketed by time (bucket = ``BUCKET`` * ``within``); rows of one side
that are near a bucket's edge are copied into its neighbour, so the equi-join
is on (key, bucket) and a hot key is spread over its time buckets instead of
comparing all its pairs.  A hash of both leads the join keys: rows sort by it
quickly, while long keys that begin alike are slow to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.running import Prefix, running

ASOF = "_asof"


def asof_latest(events: DataFrame, table: DataFrame, key: str, value_cols: list[str],
                order_col: str = "seq", **ranges) -> DataFrame:
    """Events with ``_asof``: struct of ``value_cols`` of the table row with the
    greatest ``order_col`` below the event's (null when there is none)."""
    ev = events.withColumn(ASOF, F.lit(None).cast(
        table.select(F.struct(*value_cols)).schema[0].dataType)).withColumn("_is_event", F.lit(True))
    tb = table.select(key, order_col, F.struct(*value_cols).alias(ASOF), F.lit(False).alias("_is_event"))
    both = ev.unionByName(tb, allowMissingColumns=True)
    out = running(both, [key], order_col, {"_seen": Prefix("last", ASOF)}, **ranges)
    return out.where("_is_event").drop(ASOF, "_is_event").withColumnRenamed("_seen", ASOF)


# Most snapshot rows a requested broadcast may replicate to every executor.
MAX_BROADCAST_ROWS = 2_000_000


def fits_broadcast(snapshot: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when the snapshot holds at most ``max_rows`` rows.

    Counts at most ``max_rows + 1`` rows, so the check is a bound, not a cap on
    the joined result."""
    return snapshot.limit(max_rows + 1).count() <= max_rows


def lookup(events: DataFrame, snapshot: DataFrame, key: str, how: str = "inner",
           broadcast: bool = False, max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Equi-join against a snapshot table.

    ``broadcast`` asks for replication of the snapshot; it is honoured only when
    the snapshot has at most ``max_broadcast_rows`` rows, otherwise the join
    stays a shuffle join (which adaptive execution may still broadcast when the
    measured size turns out small)."""
    side = snapshot
    if broadcast and fits_broadcast(snapshot, max_broadcast_rows):
        side = F.broadcast(snapshot)
    return events.join(side, key, how)


#: Width of a time bucket in units of ``within``; half of the rows are copied at 4.
BUCKET = 4


def _bucket(seconds: Column, within: int) -> Column:
    return F.floor(seconds / (BUCKET * within)).cast("long")


def interval_match(left: DataFrame, right: DataFrame, key: str, lts: str, rts: str,
                   within_seconds: int, how: str = "inner", extra: Column | None = None) -> DataFrame:
    """``left`` joined to ``right`` on ``key`` with |rts - lts| <= within (inclusive).

    ``how`` is inner, left or left_anti.  ``extra`` adds a condition over the
    two sides (aliases ``l`` and ``r``).
    """
    at = F.unix_seconds(F.col(rts))
    near = F.sequence(_bucket(at - within_seconds, within_seconds), _bucket(at + within_seconds, within_seconds))
    l = left.withColumn("_b", _bucket(F.unix_seconds(F.col(lts)), within_seconds))
    r = right.withColumn("_b", F.explode(near))
    hashed = f"{key}_hash"
    l, r = (side.withColumn(hashed, F.xxhash64(key, "_b")).alias(name) for side, name in ((l, "l"), (r, "r")))
    cond = ((F.col(f"l.{hashed}") == F.col(f"r.{hashed}")) & (F.col(f"l.{key}") == F.col(f"r.{key}")) & (F.col("l._b") == F.col("r._b"))
            & (F.col(f"r.{rts}") >= F.col(f"l.{lts}") - F.expr(f"INTERVAL {within_seconds} SECONDS"))
            & (F.col(f"r.{rts}") <= F.col(f"l.{lts}") + F.expr(f"INTERVAL {within_seconds} SECONDS")))
    if extra is not None:
        cond = cond & extra
    return l.join(r, cond, how)

"""Event-time windows with zero-grace lateness, for batch tables.

Stream time at a row is the greatest event time among rows with a smaller or
equal log position.  A row is late for a window whose end is at or before
that stream time.  Stream time is a global running maximum, computed with
the range-split prefix operator so no single task sorts the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.operators.running import DEFAULT_ROWS_PER_RANGE, Prefix, running


def event_time(payload_ts: Column, record_ts: Column) -> Column:
    """Payload time when present, else the record's arrival time."""
    return F.coalesce(payload_ts, record_ts).cast("timestamp")


def with_stream_time(df: DataFrame, ts: str = "event_ts", order_col: str = "seq",
                     rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
                     range_width: int | None = None, since: Column | None = None) -> DataFrame:
    """``since`` is the stream time that the rows before these had reached."""
    timed = running(df, [], order_col, {"stream_time": Prefix("max", ts)}, rows_per_range, range_width)
    return timed if since is None else timed.withColumn("stream_time", F.greatest("stream_time", since))


def assign_windows(df: DataFrame, ts: str, size: str, slide: str | None = None) -> DataFrame:
    """One row per (row, window) with ``window_start``/``window_end``; epoch-aligned."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return df.withColumn("window", w).select("*", F.col("window.start").alias("window_start"),
                                             F.col("window.end").alias("window_end")).drop("window")


def split_late(df: DataFrame, ts: str, size: str, slide: str | None = None,
               order_col: str = "seq", rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
               range_width: int | None = None, since: Column | None = None) -> DataFrame:
    """(row, window) pairs with ``stream_time`` and ``is_late``."""
    timed = with_stream_time(df, ts, order_col, rows_per_range, range_width, since)
    pairs = assign_windows(timed, ts, size, slide)
    return pairs.withColumn("is_late", F.col("window_end") <= F.col("stream_time"))

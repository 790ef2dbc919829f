"""Running (prefix) aggregates in arrival order that stay parallel under skew.

A cumulative frame ``Window.partitionBy(keys).orderBy(seq)`` sorts each key in
one task, so a key holding a third of the rows - or an empty key list, the
global case - would serialise the job.  Here the ``seq`` axis is cut into
ranges of about ``rows_per_range`` rows.  Each (key, range) is summarised,
the small summary table is prefix-combined per key across ranges, joined back
as an offset, and the frame runs only inside one (key, range).  The result is
exact; the largest sort is one range of one key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE = "_range"
DEFAULT_ROWS_PER_RANGE = 2_000_000
#: More ranges than this are not told apart; they hold more rows instead.
MAX_RANGES = 10_000


@dataclass(frozen=True)
class Prefix:
    """One running aggregate: ``kind`` is sum, count, max, last (last non-null) or previous (last non-null before the row)."""
    kind: str
    column: str


def with_seq_ranges(df: DataFrame, order_col: str, rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
                    range_width: int | None = None) -> DataFrame:
    """Add ``_range``: slices of the ``order_col`` axis that hold about ``rows_per_range`` rows each.

    The edges are quantiles of the ordering column, exact to a quarter of a range, so gaps and outlying
    positions don't crowd rows into one range.  ``range_width`` asks for slices of that width instead.
    """
    ranges = 1 if range_width else min(math.ceil(df.select(order_col).count() / max(1, rows_per_range)), MAX_RANGES)
    if ranges <= 1:
        # A constant range would drop out of the joins on it, which would then pair all rows.
        return df.withColumn(RANGE, F.expr(f"{order_col} div {int(range_width or 2**62)}L"))
    shares = F.array(*(F.lit(i / ranges) for i in range(1, ranges)))
    edges = df.agg(F.percentile_approx(order_col, shares, 4 * ranges)).first()[0]
    splits = [-math.inf, *sorted(set(map(float, edges))), math.inf]
    placed = Bucketizer(splits=splits, inputCol=order_col, outputCol=RANGE).transform(df)
    return placed.withColumn(RANGE, F.col(RANGE).cast("long"))


def _summary(kind: str, c: str, order_col: str) -> Column:
    if kind == "sum":
        return F.sum(c)
    if kind == "count":
        return F.count(c)
    if kind == "max":
        return F.max(c)
    if kind in ("last", "previous"):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_col)))
    raise ValueError(kind)


def _combine_before(kind: str, c: str, w) -> Column:
    if kind in ("sum", "count"):
        return F.sum(c).over(w)
    if kind == "max":
        return F.max(c).over(w)
    return F.last(c, ignorenulls=True).over(w)


def _within(kind: str, c: str, w) -> Column:
    if kind == "sum":
        return F.sum(c).over(w)
    if kind == "count":
        return F.count(c).over(w)
    if kind == "max":
        return F.max(c).over(w)
    return F.last(c, ignorenulls=True).over(w)


def running(df: DataFrame, keys: list[str], order_col: str, aggs: dict[str, Prefix],
            rows_per_range: int = DEFAULT_ROWS_PER_RANGE, range_width: int | None = None) -> DataFrame:
    """Add one column per entry of ``aggs``: the aggregate over rows of the same
    ``keys`` with ``order_col`` <= this row's (this row included, except for ``previous``).

    ``order_col`` must be a unique integer ordering (the log position).  Keys
    must be non-null (callers filter null keys first), so the offset join and
    the frame share one hash partitioning on ``keys + _range``.
    """
    ranged = with_seq_ranges(df, order_col, rows_per_range, range_width)
    part = [*keys, RANGE]
    summaries = ranged.groupBy(*part).agg(
        *[_summary(p.kind, p.column, order_col).alias(f"_s_{name}") for name, p in aggs.items()])
    before = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = summaries.select(
        *part, *[_combine_before(p.kind, f"_s_{name}", before).alias(f"_o_{name}")
                 for name, p in aggs.items()])
    joined = ranged.join(offsets, part, "left")
    inside = Window.partitionBy(*part).orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(*part).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    cols = {}
    for name, p in aggs.items():
        here = _within(p.kind, p.column, earlier if p.kind == "previous" else inside)
        off = F.col(f"_o_{name}")
        if p.kind in ("sum", "count"):
            cols[name] = F.coalesce(off, F.lit(0)) + F.coalesce(here, F.lit(0))
        elif p.kind == "max":
            cols[name] = F.greatest(off, here)
        else:
            cols[name] = F.coalesce(here, off)
    out = joined.withColumns(cols)
    return out.drop(RANGE, *[f"_o_{name}" for name in aggs])

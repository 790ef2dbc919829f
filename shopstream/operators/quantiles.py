"""Exact quantiles without sorting.

Values are counted by their highest bits first.  The counts tell in which of these cells the quantile lies, and only that
cell is counted again by its next bits.  Each pass reduces to one row per key and cell, however many rows a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BITS = 16


def exact_quantile(df: DataFrame, keys: list[str], value: str, percent: int) -> DataFrame:
    """(keys, value) with the smallest value that at least ``percent`` percent of a key's rows do not exceed.

    ``value`` is a whole number from 0 to 2^63 - 1 and never null; keys are not null.  df is read once per 16 bits of the
    greatest value, so it should be stored if it is costly to make.
    """
    most = df.agg(F.max(value)).first()[0] or 0
    levels = max(1, -(-int(most).bit_length() // BITS))
    found = df.groupBy(*keys).agg((F.expr(f"(count(1) * {int(percent)} + 99) div 100")).alias("_rank")).withColumn("_cell", F.lit(0).cast("long"))
    for level in reversed(range(levels)):
        higher = F.shiftright(value, BITS * (level + 1)) if BITS * (level + 1) < 64 else F.lit(0).cast("long")
        counts = (df.select(*keys, F.col(value), higher.alias("_cell")).join(found, [*keys, "_cell"])
                  .groupBy(*keys, "_rank", F.shiftright(value, BITS * level).alias("_cell")).agg(F.count(F.lit(1)).alias("_n")))
        upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_cell"))
        found = (counts.withColumn("_upto", upto).where("_upto >= _rank").groupBy(*keys)
                 .agg(F.min_by(F.struct("_cell", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank")), "_cell").alias("_found"))
                 .select(*keys, "_found.*"))
    return found.select(*keys, F.col("_cell").alias(value))

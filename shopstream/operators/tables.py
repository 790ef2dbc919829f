"""Changelog tables: latest value per key, tombstones, filtered tables.

"Latest" is the last to arrive (greatest ``seq``), never the greatest payload
time.  ``max_by`` is a partial aggregate, so a hot key is reduced map-side
before the shuffle.  Tombstones are applied after picking the latest row, so
a deleted key stays deleted until a newer value arrives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_col: str = "seq",
                   tombstone: str | None = "is_tombstone", keep_tombstones: bool = False) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``; tombstoned keys dropped."""
    value_cols = [c for c in df.columns if c not in keys]
    latest = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*value_cols), F.col(order_col)).alias("_latest"))
              .select(*keys, "_latest.*"))
    if tombstone and not keep_tombstones:
        latest = latest.where(~F.coalesce(F.col(tombstone), F.lit(False)))
    return latest


def filter_table(changelog: DataFrame, predicate: Column, tombstone: str = "is_tombstone",
                 deleted: str = "deleted") -> DataFrame:
    """Table filter over a changelog: an update failing ``predicate`` deletes the key.

    No row is dropped; failing rows are marked ``deleted`` so that the latest
    row per key tells whether the filtered table holds the key.
    """
    fails = F.coalesce(F.col(tombstone), F.lit(False)) | ~F.coalesce(predicate, F.lit(False))
    return changelog.withColumn(deleted, fails)


def merge_increment(folder: str, increment: DataFrame) -> None:
    """Add a changelog increment to the table stored in ``folder``.

    Rows are only appended, so the cost follows the increment.  An increment that is merged again changes nothing:
    ``read_merged`` takes one row per key, the last to arrive.
    """
    increment.write.mode("append").parquet(folder)


def read_merged(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The current rows of a table kept with ``merge_increment``; tombstoned keys are deleted."""
    return latest_per_key(spark.read.parquet(folder), keys)

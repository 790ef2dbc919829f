"""Joins that no frequent key holds up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than this share of all rows is common; 1 / COMMON keys can have it at most.
COMMON = 1e-4


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """rows joined with groups, which has one row for each key and in `size` at most its number of rows.

    Both tables are read several times and should be stored. Groups of common keys go to every task, so that their
    rows stay where they are; the rest is joined as Spark sees fit, and none of its keys fills a task.
    """
    common = F.broadcast(groups.where(F.col(size) > COMMON * rows.count()))
    others = rows.join(common, key, "left_anti").join(groups, key)
    return rows.join(common, key).unionByName(others)

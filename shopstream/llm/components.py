"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in the links (a, b); all nodes of a component share one value.

    Each pass leads a node to the smallest id among itself and its neighbours, follows such steps up to eight
    times, and then links the ids arrived at instead. Even a chain shrinks to an eighth, until no link is left.
    Only grouped minima and joins are used: a node with very many links is spread over tasks.
    """
    left = stored(links.select("a", "b").where("a <> b").distinct())
    found = None
    while True:
        both = left.select("a", "b").union(left.select("b", "a"))
        least = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")))
        for _ in range(3):
            onward = least.select(F.col("node").alias("component"), F.col("component").alias("next"))
            least = least.join(onward, "component").select("node", F.col("next").alias("component"))
        least = stored(least)
        if found is None:
            found = least
        else:
            later = least.select(F.col("node").alias("component"), F.col("component").alias("next"))
            found = found.join(later, "component", "left").select("node", F.coalesce("next", "component").alias("component"))
        to = [least.select(F.col("node").alias(end), F.col("component").alias(f"to_{end}")) for end in "ab"]
        left = stored(left.join(to[0], "a").join(to[1], "b").where("to_a <> to_b")
                      .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
        if left.isEmpty():
            return found

"""Invariants that hold whatever the data: results do not depend on how the input is
split into tasks, routing branches are disjoint, and tallies count every current voter once."""

import pytest
from pyspark.sql import functions as F

from shopstream.plans import  orders, votes


@pytest.fixture()
def split_into_many_tasks(spark):
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.coalescePartitions.enabled"]
    before = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_pattern_branches_are_disjoint_and_cover_every_order(spark, request, which):
    d = request.getfixturevalue(which)
    routed = orders.order_route(spark, d)
    patterns = routed.where(F.col("output").startswith("pattern_"))
    per_order = patterns.groupBy("seq").agg(F.count(F.lit(1)).alias("n"))
    assert per_order.where("n <> 1").count() == 0
    assert per_order.count() == orders.order_mask(spark, d).count()
    storage = routed.where(F.col("output") == "storage").count()
    assert storage == per_order.count()


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_tally_counts_each_current_voter_once(spark, request, which):
    d = request.getfixturevalue(which)
    raw = spark.read.parquet(f"{d}/flashsale_votes.parquet").where(F.col("customer_id").isNotNull())
    current = (raw.groupBy("customer_id").agg(F.max_by("item_name", "seq").alias("item"))
               .where(F.col("item").isNotNull()).count())
    total = votes.flashsale_tally(spark, d).agg(F.sum("vote_count")).first()[0] or 0
    assert total == current

"""Plan checks: batch plans stay JVM-side and never pair all rows."""

import re

import pytest

from shopstream.plans import ( order_payment, orders,
                               tiers)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_are_pruned_and_filtered(spark, tables_dir):
    plan = _plan(tiers.premium_offer_global(spark, tables_dir))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,premium-purchase)" in plan
    assert "ReadSchema: struct<seq:bigint,topic:string,purchase_number:string,username:string>" in plan


def test_routing_reads_once_without_shuffle(spark, tables_dir):
    plan = _plan(orders.order_route_by_location(spark, tables_dir))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_interval_join_is_an_equi_join_on_key_and_bucket(spark, tables_dir):
    plan = _plan(order_payment.order_payment_inner(spark, tables_dir))
    assert "Join [k" in plan and "_b" in plan


def test_interval_join_sorts_by_a_number_before_the_key(spark, tables_dir):
    """Order numbers begin alike, so sorting by them first compares them letter by letter."""
    plan = _plan(order_payment.order_payment_outer_eager(spark, tables_dir))
    joins = re.findall(r"Join \[([^]]*)\]", plan)
    assert joins and all(re.sub(r"#\w+", "", keys) == "k_hash, k, _b" for keys in joins)

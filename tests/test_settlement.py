"""Settled order numbers and the lateness report, on rows made up for the tests and on whole tables."""

import bisect
import datetime as dt
import random

import pytest

from shopstream.operators.quantiles import exact_quantile
from shopstream.operators.running import RANGE, with_seq_ranges
from shopstream.plans import lateness, settlement
from tests.helpers import assert_same, duck

T = dt.datetime(2026, 3, 2, 10)
ORDERS = "order_seq long, k string, o_ts timestamp, total_amount int"
PAYMENTS = "k string, p_ts timestamp"


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
def test_whole_tables_equal_plain_sql(spark, folder, request):
    folder = request.getfixturevalue(folder)
    assert_same(settlement.order_payment_reconcile(spark, folder), duck(folder), settlement.SETTLEMENT_SQL)
    assert_same(lateness.event_time_lateness(spark, folder), duck(folder), lateness.LATENESS_SQL)


def test_the_hour_includes_both_ends(spark):
    hour, tick = dt.timedelta(hours=1), dt.timedelta(microseconds=1)
    at = [T - hour, T - hour - tick, T + hour, T + hour + tick, T]
    orders = [(i, f"n{i}", T, i) for i in range(5)] + [(9, "n1", T + 9 * hour, 7), (10, "unpaid", T, 3)]
    payments = [(f"n{i}", t) for i, t in enumerate(at)] + [("n4", T), ("orphan", T)]
    found = settlement.settle(spark.createDataFrame(orders, ORDERS), spark.createDataFrame(payments, PAYMENTS))
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "n0": ("paid", 1, 1, 1, 0), "n1": ("mistimed", 2, 1, 0, 7), "n2": ("paid", 1, 1, 1, 2), "n3": ("mistimed", 1, 1, 0, 3),
        "n4": ("repeated", 1, 2, 2, 4), "unpaid": ("unpaid", 1, 0, 0, 3), "orphan": ("orphan", 0, 1, 0, 0)}


def test_a_number_with_very_many_orders_and_payments(spark):
    rng = random.Random(3)
    times = lambda n: [T + dt.timedelta(seconds=rng.randrange(0, 4_000_000)) for _ in range(n)]
    ordered, paid = sorted(times(10_000)), times(10_000)
    hour = dt.timedelta(hours=1)
    want = sum(bisect.bisect_left(ordered, t - hour) < bisect.bisect_right(ordered, t + hour) for t in paid)
    (row,) = settlement.settle(spark.createDataFrame([(i, "k", t, 1) for i, t in enumerate(ordered)], ORDERS),
                               spark.createDataFrame([("k", t) for t in paid], PAYMENTS)).collect()
    assert (row["order_count"], row["payment_count"], row["in_time_count"]) == (10_000, 10_000, want)


def test_lateness_of_three_records(spark):
    minute = 60_000
    rows = [("t", 1, 600 * minute, False), ("t", 2, 660 * minute, True), ("t", 3, 620 * minute, False)]
    late = lateness.with_lateness(spark.createDataFrame(rows, "topic string, seq long, event_ms long, untimed boolean"), rows_per_range=1)
    assert sorted(r["lateness_ms"] for r in late.collect()) == [0, 0, 40 * minute]
    assert [tuple(r) for r in lateness.lateness_report(late).collect()] == [("t", 3, 1, 1, 40 * minute, 40 * minute)]


@pytest.mark.parametrize("most", [0, 5, 70_000, 2**40, 2**62])
def test_quantiles_equal_those_of_sorted_values(spark, most):
    rng = random.Random(most)
    rows = [(key, rng.randint(0, most)) for key, n in (("a", 1), ("b", 100), ("c", 333)) for _ in range(n)]
    for percent in (1, 50, 99, 100):
        found = {r["k"]: r["v"] for r in exact_quantile(spark.createDataFrame(rows, "k string, v long"), ["k"], "v", percent).collect()}
        ranked = {k: sorted(v for key, v in rows if key == k) for k in "abc"}
        assert found == {k: v[-(-len(v) * percent // 100) - 1] for k, v in ranked.items()}


def test_an_outlying_position_does_not_crowd_the_ranges(spark):
    rows = spark.range(999).union(spark.createDataFrame([(10**12,)], "id long")).withColumnRenamed("id", "seq")
    sizes = [r["count"] for r in with_seq_ranges(rows, "seq", 100).groupBy(RANGE).count().collect()]
    assert sum(sizes) == 1000 and len(sizes) >= 8 and max(sizes) <= 200

import datetime as dt

import pytest

from shopstream.plans import order_payment as op
from tests.helpers import assert_same, duck

CASES = [
    (op.order_payment_inner, op.INNER_SQL),
    (op.order_payment_left, op.LEFT_SQL),
    (op.order_payment_outer, op.OUTER_SQL),
    (op.order_payment_left_eager, op.LEFT_EAGER_SQL),
    (op.order_payment_outer_eager, op.OUTER_EAGER_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_matches_sql(spark, request, fn, sql, which):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), duck(d), sql)


def _inputs(spark, orders, payments):
    o = spark.createDataFrame(orders, "order_seq long, k string, online_order_number string, "
                                      "order_date_time timestamp, total_amount int, username string, o_ts timestamp")
    p = spark.createDataFrame(payments, "payment_seq long, k string, p_number string, payment_date_time timestamp, "
                                        "payment_method string, payment_number string, p_ts timestamp")
    return o, p


def test_window_is_inclusive(spark):
    t = lambda h, m=0, s=0: dt.datetime(2026, 3, 2, h, m, s)
    o, p = _inputs(spark, [(10, "A", "A", t(10), 5, "u", t(10))],
                   [(i, "A", "A", ts, "CARD", f"P{i}", ts) for i, ts in
                    [(1, t(9)), (2, t(11)), (3, t(11, 0, 1))]])
    got = sorted(r.payment_seq for r in op.join_orders_payments(o, p).collect())
    assert got == [1, 2]


def test_eager_and_orphans(spark):
    t = dt.datetime(2026, 3, 2, 10)
    o, p = _inputs(spark, [(1, "A", "A", t, 5, "u", t)],
                   [(2, "A", "A", t, "CARD", "P2", t), (3, "B", "B", t, "CARD", "P3", t)])
    settled = op.join_orders_payments(o, p, "left")
    eager = op.join_orders_payments(o, p, "left", "eager")
    assert settled.count() == 1 and eager.count() == 2
    outer = {r.payment_seq: r for r in op.join_orders_payments(o, p, "outer").collect()}
    orphan = outer[3]
    assert orphan.key == "B" and orphan.online_order_number is None and orphan.total_amount == 0

import pytest
from pyspark.sql import functions as F

from shopstream.plans import orders
from tests.helpers import assert_same, duck

CASES = [
    (orders.order_mask, orders.MASKED_ORDERS_SQL),
    (orders.order_fanout, orders.ORDER_FANOUT_SQL),
    (orders.order_route, orders.ORDER_ROUTE_SQL),
    (orders.order_route_any_price, orders.ORDER_ROUTE_ANY_PRICE_SQL),
    (orders.order_route_by_location, orders.ORDER_ROUTE_BY_LOCATION_SQL),
    (orders.order_fraud_alerts, orders.FRAUD_ALERTS_SQL),
    (orders.order_fraud_amounts, orders.FRAUD_AMOUNTS_SQL),
    (orders.fraud_amount_export, orders.FRAUD_EXPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_matches_sql(spark, request, fn, sql, which):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), duck(d), sql)


def test_mask_edge_cases(spark):
    df = spark.createDataFrame([("1234567890123456",), ("1" * 24,), ("1234-5678-9012-3456",),
                                ("ab 123456789012x",), (None,)], "c string")
    got = [r[0] for r in df.select(orders.mask_card(F.col("c"))).collect()]
    assert got == ["************3456", "*" * 12 + "1" * 12, "1234-5678-9012-3456",
                   "ab ************x", None]


def test_amount_is_not_wrapped(spark):
    df = spark.createDataFrame([(1, None, "x", None, None, "Chennai", "ORD-1", 100000, 100000)],
                               "seq long, key string, credit_card_number string, item_name string, "
                               "order_date_time timestamp, order_location string, order_number string, "
                               "price int, quantity int")
    assert orders.fraud_amounts(df).first()["amount"] == 10_000_000_000
    exported, rejects = orders.fraud_export(orders.fraud_amounts(df))
    assert exported.count() == 0 and rejects.count() == 1


def test_rewards_boundaries(spark):
    rows = [(i, "k", "c", "x", None, "L", f"ORD-{i}", p, q)
            for i, (q, p) in enumerate([(200, 100), (201, 99), (201, 100)])]
    df = spark.createDataFrame(rows, "seq long, key string, credit_card_number string, item_name string, "
                                     "order_date_time timestamp, order_location string, "
                                     "order_number string, price int, quantity int")
    rewarded = lambda out: sorted(r.seq for r in out.where("output = 'reward'").collect())
    assert rewarded(orders.route(df)) == [2]
    assert rewarded(orders.route(df, reward_price_floor=None)) == [1, 2]
    assert rewarded(orders.fanout(df)) == [1, 2]


def test_storage_key_base64(spark):
    df = spark.createDataFrame([("ORD-1",), ("x" * 58,)], "n string")
    got = [r[0] for r in df.select(orders.base64_text(F.col("n"))).collect()]
    assert got[0] == "T1JELTE=" and "\n" not in got[1] and "\r" not in got[1]

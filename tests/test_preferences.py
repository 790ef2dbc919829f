import datetime as dt

import pytest

from shopstream.plans import preferences as pf
from tests.helpers import assert_same, duck


@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same(pf.customer_preferences(spark, d), duck(d), pf.PREFERENCES_SQL)


def test_last_arrival_wins(spark):
    t = lambda h: dt.datetime(2026, 3, 2, h)
    rows = [(1, pf.CART, "c", "x", t(11), None), (2, pf.CART, "c", "x", t(10), None),
            (3, pf.CART, "c", None, t(10), None), (4, pf.WISHLIST, None, "y", None, t(9))]
    df = spark.createDataFrame(rows, "seq long, topic string, customer_id string, item_name string, "
                                     "cart_datetime timestamp, wishlist_datetime timestamp")
    got = pf.preference_maps(pf.latest_items(pf.counted_rows(df))).collect()
    assert len(got) == 1
    assert got[0].shopping_cart_items == {"x": "2026-03-02T10:00:00"} and got[0].wish_list_items == {}

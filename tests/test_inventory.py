import datetime as dt

import pytest

from shopstream.plans import inventory
from tests.helpers import assert_same, duck

CASES = [
    (inventory.inventory_gross, inventory.GROSS_SQL),
    (inventory.inventory_net, inventory.NET_SQL),
    (inventory.inventory_net_updates, inventory.NET_UPDATES_SQL),
    (inventory.inventory_event_time, inventory.EVENT_TIME_SQL),
    (inventory.inventory_tumbling, inventory.TUMBLING_SQL),
    (inventory.inventory_tumbling_late, inventory.TUMBLING_LATE_SQL),
    (inventory.inventory_hopping, inventory.HOPPING_SQL),
    (inventory.inventory_hopping_late, inventory.HOPPING_LATE_SQL),
    (inventory.inventory_window_export, inventory.WINDOW_EXPORT_SQL),
    (inventory.inventory_total_export, inventory.TOTAL_EXPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_matches_sql(spark, request, fn, sql, which):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), duck(d), sql)


def _moves(spark, rows):
    return spark.createDataFrame(rows, "seq long, record_ts timestamp, record_key string, item string, "
                                       "location string, quantity long, type string, transaction_time timestamp")


def test_small_ranges_same_lateness(spark, odd_dir):
    signed = inventory.signed_moves(inventory.read_moves(spark, odd_dir))
    con = duck(odd_dir)
    pairs = inventory.windowed(signed, "1 hour", "20 minutes", rows_per_range=11)
    assert_same(inventory.window_totals(pairs), con, inventory.HOPPING_SQL)
    assert_same(inventory.net_updates(signed, rows_per_range=5), con, inventory.NET_UPDATES_SQL)


def test_late_row_dropped(spark):
    t = lambda h, m: dt.datetime(2026, 3, 2, h, m)
    rows = [(1, t(10, 10), "i", "i", "L", 1, "ADD", t(10, 10)),
            (2, t(11, 0), "i", "i", "L", 2, "ADD", t(11, 0)),
            (3, t(11, 1), "i", "i", "L", 4, "ADD", t(10, 20))]
    totals = {r.window_start.hour: r.net_quantity
              for r in inventory.window_totals(inventory.windowed(inventory.signed_moves(_moves(spark, rows)))).collect()}
    assert totals == {10: 1, 11: 2}


def test_signed_types_and_hopping_windows(spark):
    t = dt.datetime(2026, 3, 2, 10, 0)
    rows = [(1, t, "i", "i", "L", 10, "ADD", None), (2, t, "i", "i", "L", 5, "add", None),
            (3, t, "i", "i", "L", 3, "REMOVE", None), (4, t, "i", "i", "L", 1, "LOST", None),
            (5, t, "i", "i", "L", 7, None, None), (6, t, "i", None, "L", 7, "ADD", None)]
    df = _moves(spark, rows)
    assert inventory.gross_totals(df).first().total_quantity == 26
    assert inventory.net_totals(inventory.signed_moves(df)).first().net_quantity == 11
    starts = sorted({r.window_start.strftime("%H:%M") for r in
                     inventory.windowed(inventory.signed_moves(df), "1 hour", "20 minutes").collect()})
    assert starts == ["09:20", "09:40", "10:00"]


def test_keep_late_rows_counts_three_times_for_hopping(spark, odd_dir):
    """With late rows kept, hopping totals sum to three times the tumbling totals."""
    signed = inventory.signed_moves(inventory.read_moves(spark, odd_dir))
    hop = inventory.window_totals(inventory.windowed(signed, "1 hour", "20 minutes"), late="keep")
    tum = inventory.window_totals(inventory.windowed(signed), late="keep")
    total = lambda df: df.agg({"net_quantity": "sum"}).first()[0]
    assert total(hop) == 3 * total(tum) == 3 * total(inventory.net_totals(signed))

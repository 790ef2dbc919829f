"""Changes of joined votes and shortages of stock, on rows made up for the tests and on whole tables."""

import datetime as dt

import pytest

from shopstream.plans import inventory, votes
from tests.helpers import assert_same, duck

WHOLE = [(votes.web_design_vote_updates, votes.DESIGN_VOTE_UPDATES_SQL), (inventory.stock_shortages, inventory.SHORTAGES_SQL)]


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
@pytest.mark.parametrize("query, sql", WHOLE, ids=[q.__name__ for q, _ in WHOLE])
def test_whole_tables_equal_plain_sql(spark, folder, query, sql, request):
    folder = request.getfixturevalue(folder)
    assert_same(query(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("rows_per_range", [1, 2, 100])
def test_every_change_of_a_joined_vote(spark, rows_per_range):
    color, layout = votes.COLOR_TOPIC, votes.LAYOUT_TOPIC
    rows = [(1, color, "u", "red", None), (2, layout, "u", None, "grid"), (3, color, "u", "blue", None), (4, color, "u", "blue", None),
            (5, color, "u", None, None), (6, layout, "v", None, "list")]
    found = votes.vote_updates(spark.createDataFrame(rows, "seq long, topic string, username string, color string, layout string"), rows_per_range=rows_per_range)
    assert sorted(map(tuple, found.collect())) == [(2, "u", "red", "grid", False), (3, "u", "blue", "grid", False), (5, "u", None, None, True)]


@pytest.mark.parametrize("rows_per_range", [1, 2, 100])
def test_a_closed_and_an_open_shortage(spark, rows_per_range):
    t = [dt.datetime(2026, 3, 2, h) for h in range(6)]
    rows = [(i, "a", q, t[i]) for i, q in enumerate([5, -7, -1, 3, -2])] + [(9, "b", 0, t[5])]
    found = inventory.shortages(spark.createDataFrame(rows, "seq long, item string, signed_quantity long, record_ts timestamp"), rows_per_range=rows_per_range)
    assert sorted(map(tuple, found.collect())) == [("a", 1, t[1], t[3], -3, 2), ("a", 4, t[4], None, -2, 1)]

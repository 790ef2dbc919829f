"""Topics filled in one run, and results straight from the request log."""

import datetime as dt
import json
import os

import pytest

from shopstream.plans import backfill, requests
from tests.helpers import assert_same, duck

WHOLE = [(backfill.output_topics_backfill, backfill.OUTPUT_TOPICS_SQL), (requests.request_offers, requests.REQUEST_OFFERS_SQL),
         (requests.request_order_payments, requests.REQUEST_ORDER_PAYMENTS_SQL)]


@pytest.mark.parametrize("folder", ["tables_dir", "odd_dir"])
@pytest.mark.parametrize("query, sql", WHOLE, ids=[q.__name__ for q, _ in WHOLE])
def test_whole_tables_equal_plain_sql(spark, folder, query, sql, request):
    folder = request.getfixturevalue(folder)
    assert_same(query(spark, folder), duck(folder), sql)


def test_a_repeated_backfill_leaves_no_repeats(spark, odd_dir, tmp_path):
    out = str(tmp_path / "topics")
    for _ in range(2):
        backfill.run_output_topics(spark, odd_dir, out)
    assert spark.read.parquet(out).count() == backfill.output_messages(spark, odd_dir).count()
    assert {d for d in os.listdir(out) if d.startswith("topic=")} >= {f"topic={t}" for t in backfill.FANOUT_TOPICS + backfill.ROUTE_TOPICS}


def test_order_messages_are_compact_json_from_one_read(spark):
    # A made-up order with characters that JSON must escape.
    masked = spark.createDataFrame([(1, "k", None, 'plastic "a"\n\x1f/é', dt.datetime(2026, 3, 2, 10), "C", "N1", 150, 300)],
                                   "seq long, key string, credit_card_number string, item_name string, order_date_time timestamp, "
                                   "order_location string, order_number string, price int, quantity int")
    rows = {r["topic"]: (r["key"], bytes(r["value"]).decode()) for r in backfill.order_messages(masked).collect()}
    name = r'"itemName":"plastic \"a\"\n\u001F/é"'
    assert rows["pattern-one"] == rows["pattern-two-plastic"] == (
        "k", '{' + name + ',"totalItemAmount":45000,"orderDateTime":"2026-03-02T10:00:00","orderLocation":"C","orderNumber":"N1"}')
    assert rows["storage-two"][0] == "TjE=" and rows["storage-two"][1].startswith('{"creditCardNumber":null,' + name)
    assert set(rows) == {"pattern-one", "reward-one", "storage-one", "pattern-two-plastic", "reward-two", "storage-two"}

import datetime as dt
import os
import subprocess
import sys

from shopstream.plans import votes
from shopstream.sources.tables import stream_table
from shopstream.streaming import jobs
from shopstream.streaming.sinks import read_batches

COLUMNS = "topic string, partition int, offset bigint, record_ts timestamp, record_key string, value string"
NOW = {"availableNow": True}


def at(day, hour=12):
    return dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc)


def test_a_record_that_comes_days_late_is_published_once(spark, tmp_path):
    record = lambda offset, day: ("customer-purchase-web", 0, offset, at(day), f"k{offset}", "{}")
    batches = [[record(1, 10), record(2, 10)], [record(3, 4), record(1, 10), record(3, 4)], [record(3, 4), record(4, 11)]]
    for i, rows in enumerate(batches):
        schema = spark.createDataFrame(rows, COLUMNS).schema
        spark.createDataFrame(rows, COLUMNS).write.mode("append").parquet(str(tmp_path / "in"))
        jobs.start_purchases_all(stream_table(spark, str(tmp_path / "in"), schema), str(tmp_path / "out"), str(tmp_path / "ckpt"),
                                 trigger=NOW).awaitTermination()
    found = read_batches(spark, str(tmp_path / "out")).collect()
    assert sorted(r["offset"] for r in found) == [1, 2, 3, 4]


def test_the_sale_period_is_in_utc_on_any_machine():
    code = ("from shopstream.session import build_session as b; from shopstream.plans.votes import sale_window as w; import datetime as d;"
            "s = b('local[1]'); r = [(d.datetime(2026, 3, 4, h, 0, tzinfo=d.timezone.utc),) for h in range(24)];"
            "print('hours', [x[0] for x in w(s.createDataFrame(r, 'record_ts timestamp'), '2026-03-04').selectExpr('hour(record_ts)').collect()])")
    out = subprocess.run([sys.executable, "-c", code], env=os.environ | {"TZ": "Asia/Tokyo"}, capture_output=True, text=True, timeout=120)
    assert "hours [17]" in out.stdout
    assert (votes.SALE_START, votes.SALE_END) == (dt.time(16, 30), dt.time(17, 30))

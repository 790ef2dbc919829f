"""Streaming jobs over small made-up increments, with a stop and restart in between."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopstream.plans import feedback, inventory, order_payment, preferences, votes
from shopstream.sources.tables import stream_table
from shopstream.streaming import jobs, payments, windows
from shopstream.streaming.sinks import latest_update, read_batches

NOW = {"availableNow": True}


class Feed:
    def __init__(self, spark, schema):
        self.spark, self.schema, self.n = spark, T.StructType.fromDDL(schema), 0
        self.folder = tempfile.mkdtemp(prefix="feed-")

    def add(self, rows):
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(f"{self.folder}/inc={self.n:04d}")
        self.n += 1

    def stream(self):
        return stream_table(self.spark, self.folder,
                            T.StructType([*self.schema.fields, T.StructField("inc", T.IntegerType())]),
                            max_files_per_trigger=1).drop("inc")


def _run(start, feed, out, ckpt):
    q = start(feed.stream(), out, ckpt)
    q.awaitTermination()


def test_flashsale_tally_retracts_across_restart(spark):
    feed = Feed(spark, "seq long, record_ts timestamp, customer_id string, item_name string")
    out, ckpt = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    start = lambda s, o, c: jobs.start_flashsale_tally(s, o, c, NOW)
    feed.add([(1, None, "u1", "a"), (2, None, "u2", "a"), (0, None, "u3", None)])
    _run(start, feed, out, ckpt)
    feed.add([(3, None, "u1", "b"), (4, None, "u2", "b")])
    _run(start, feed, out, ckpt)
    _run(start, feed, out, ckpt)  # a restart with no new input changes nothing
    got = {r.item_name: r.vote_count for r in latest_update(read_batches(spark, out), ["item_name"], ["batch"]).collect()}
    assert got == {"a": 0, "b": 2}


def test_flashsale_tally_of_late_repeated_and_withdrawn_votes(spark, capsys):
    schema = "seq long, record_ts timestamp, customer_id string, item_name string"
    feed = Feed(spark, schema)
    out, ckpt = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    # u1's vote for "c" comes late, u2 withdraws, "" is an item, and votes without a customer do not count
    rows = [[(5, None, "u1", "a"), (2, None, "u2", "a"), (2, None, "u2", "a"), (1, None, "u2", "b"), (3, None, None, "d")],
            [(4, None, "u1", "c"), (6, None, "u2", None), (7, None, "", "")],
            [(8, None, None, "a")],
            [(9, None, "u2", "b"), (9, None, "u2", "b"), (10, None, "u1", "a")]]
    for some in rows:
        feed.add(some)
    query = jobs.start_flashsale_tally(feed.stream(), out, ckpt, NOW)
    query.awaitTermination()
    query.explain()
    assert "Pandas" not in capsys.readouterr().out
    written = {}
    for r in read_batches(spark, out).collect():
        written.setdefault(r.batch, {})[r.item_name] = r.vote_count
    assert written == {0: {"a": 2, "b": 0}, 1: {"a": 1, "c": 0, "": 1}, 3: {"a": 1, "b": 1}}
    batch = votes.tally(votes.user_items(spark.createDataFrame(sum(rows, []), schema)))
    assert {r.item_name: r.vote_count for r in batch.collect()} == {"a": 1, "b": 1, "c": 0, "": 1}


def test_design_votes_delete_when_a_side_is_withdrawn(spark):
    feed = Feed(spark, "seq long, topic string, username string, color string, layout string")
    out, ckpt = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    start = lambda s, o, c: jobs.start_web_design_votes(s, o, c, NOW)
    feed.add([(1, votes.COLOR_TOPIC, "u", "red", None), (2, votes.LAYOUT_TOPIC, "u", None, "grid")])
    _run(start, feed, out, ckpt)
    feed.add([(3, votes.COLOR_TOPIC, "u", "blue", None), (4, votes.COLOR_TOPIC, "u", None, None)])
    _run(start, feed, out, ckpt)
    rows = read_batches(spark, out)
    last = latest_update(rows.where("kind = 'vote'").select("username", "batch", "seq", "deleted"),
                         ["username"], ["batch", "seq"]).first()
    assert last.deleted
    counts = {(r.dimension, r.value): r.n for r in rows.where("kind = 'count'")
              .groupBy("dimension", "value").agg(F.sum("delta").alias("n")).collect()}
    assert counts == {("color", "red"): 0, ("color", "blue"): 0, ("layout", "grid"): 0}


def test_a_design_count_changes_once_in_a_micro_batch(spark):
    feed = Feed(spark, "seq long, topic string, username string, color string, layout string")
    out, ckpt = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    feed.add([(2 * i + side, topic, f"u{i}", "red" if side == 0 else None, "grid" if side else None)
              for i in range(20) for side, topic in enumerate((votes.COLOR_TOPIC, votes.LAYOUT_TOPIC))])
    _run(lambda s, o, c: jobs.start_web_design_votes(s, o, c, NOW), feed, out, ckpt)
    rows = read_batches(spark, out).where("kind = 'count'").select("dimension", "value", "delta")
    assert sorted(map(tuple, rows.collect())) == [("color", "red", 20), ("layout", "grid", 20)]


def test_purchases_stream_drops_copies_across_increments(spark):
    feed = Feed(spark, "topic string, partition int, offset long, record_ts timestamp, record_key string, value string")
    t = dt.datetime(2026, 3, 2, 10)
    rec = ("customer-purchase-web", 0, 7, t, "k", "{}")
    out, ckpt = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    start = lambda s, o, c: jobs.start_purchases_all(s, o, c, trigger=NOW)
    feed.add([rec, ("promotion", 0, 1, t, None, "{}")])
    _run(start, feed, out, ckpt)
    feed.add([rec, ("customer-purchase-mobile", 0, 7, t, "m", "{}")])
    _run(start, feed, out, ckpt)
    got = sorted((r.topic, r.offset) for r in read_batches(spark, out).collect())
    assert got == [("customer-purchase-mobile", 7), ("customer-purchase-web", 7)]


def test_windowed_stream_equals_batch_when_nothing_is_late(spark):
    from shopstream.plans import inventory
    schema = ("seq long, record_ts timestamp, record_key string, item string, location string, quantity long, "
              "type string, transaction_time timestamp")
    feed = Feed(spark, schema)
    t0 = dt.datetime(2026, 3, 2, 9, 0)
    rows = [(i, t0 + dt.timedelta(minutes=7 * i), "i", "i" if i % 2 else "j", "L", i + 1,
             "ADD" if i % 3 else "LOST", None) for i in range(30)]
    out, ckpt = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    start = lambda s, o, c: jobs.start_inventory_windows(s, o, c, slide="20 minutes", trigger=NOW)
    feed.add(rows[:15])
    _run(start, feed, out, ckpt)
    feed.add(rows[15:])
    _run(start, feed, out, ckpt)
    streamed = sorted((r.item, r.window_start, r.net_quantity) for r in
                      latest_update(read_batches(spark, out), ["item", "window_start"], ["batch"]).collect())
    batch_in = spark.createDataFrame(rows, schema)
    batch = sorted((r.item, r.window_start, r.net_quantity) for r in inventory.window_totals(
        inventory.windowed(inventory.signed_moves(batch_in), "1 hour", "20 minutes")).collect())
    assert streamed == batch


@pytest.mark.parametrize("cuts, slide", [([], None), ([1], None), ([7, 8, 30], None), ([7, 8, 30], "20 minutes"), ([*range(1, 60, 9)], "20 minutes")])
def test_windowed_stream_drops_the_same_late_rows_however_it_is_cut(spark, cuts, slide):
    schema = ("seq long, record_ts timestamp, record_key string, item string, location string, quantity long, "
              "type string, transaction_time timestamp")
    rng, t0 = random.Random(11), dt.datetime(2026, 3, 2, 9, 0)
    rows = [(i, t0 + dt.timedelta(minutes=5 * i), "k", rng.choice(["a", "b", None]), "L", i, rng.choice(["ADD", "LOST", None]),
             rng.choice([None, t0 + dt.timedelta(minutes=5 * i - rng.choice([0, 10, 50, 200]))])) for i in range(60)]
    feed = Feed(spark, schema)
    out, ckpt = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    for a, b in zip([0, *cuts], [*cuts, len(rows)]):
        feed.add(rng.sample(rows[a:b], b - a))
        _run(lambda s, o, c: jobs.start_inventory_windows(s, o, c, slide=slide, trigger=NOW), feed, out, ckpt)
    pairs = inventory.windowed(inventory.signed_moves(spark.createDataFrame(rows, schema)), "1 hour", slide).persist()
    totals = latest_update(read_batches(spark, out), ["item", "window_start"], ["batch"])
    assert _rows(totals.select("item", "window_start", "net_quantity")) == _rows(
        inventory.window_totals(pairs).select("item", "window_start", "net_quantity"))
    late = pairs.where("is_late").select(*windows.LATE_COLUMNS)
    assert late.count() > 3 and _rows(read_batches(spark, windows.late_folder(out)).drop("batch")) == _rows(late)


def test_ingest_stream_publishes_a_replayed_request_once(spark):
    feed = Feed(spark, "request_id string, received_at timestamp, endpoint string, body string")
    t = dt.datetime(2026, 3, 2, 10)
    # Made-up requests for the test; r1 is replayed in the second increment.
    r1 = ("r1", t, "inventory.add", '{"item":"a","quantity":3}')
    out, ckpt = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    start = lambda s, o, c: jobs.start_ingest(s, o, c, trigger=NOW)
    feed.add([r1, ("r2", t, "vote.color", '{"username":"u","color":"red"}')])
    _run(start, feed, out, ckpt)
    feed.add([r1, ("r3", t + dt.timedelta(seconds=1), "order.online", '{"totalAmount":"x"}')])
    _run(start, feed, out, ckpt)
    got = read_batches(spark, out)
    msgs = sorted((r.request_id, r.topic) for r in got.where("kind = 'message'").collect())
    assert msgs == [("r1", "inventory"), ("r2", "web-vote-color")]
    assert [r.request_id for r in got.where("kind = 'reject'").collect()] == ["r3"]


USERS = "seq long, topic string, username string, is_tombstone boolean, level string, duration string"


def test_offers_from_a_user_table_kept_in_the_same_job(spark):
    users, buys = Feed(spark, USERS), Feed(spark, "seq long, purchase_number string, subscription_number string, username string")
    outs = {kind: (tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")) for kind in ("premium", "subscription")}

    def run():
        for kind, (out, ckpt) in outs.items():
            jobs.start_offer_lookup(buys.stream(), users.stream(), out, ckpt, kind, NOW).awaitTermination()
    users.add([(1, "premium-user", "a", False, "gold", None), (2, "premium-user", "b", False, "silver", None), (3, "subscription-user", "a", False, None, "1y")])
    buys.add([(10, "P1", "S1", "a"), (11, "P2", "S2", "b"), (12, "P3", "S3", None)])
    run()
    # The downgrade of a removes nobody from the premium table; a tombstone deletes the subscription; an older row changes nothing.
    users.add([(4, "premium-user", "a", False, "silver", None), (5, "premium-user", "b", False, "Diamond", None), (6, "subscription-user", "a", True, None, None),
               (7, "subscription-user", "b", False, None, None), (0, "premium-user", "a", False, "diamond", None)])
    run()
    buys.add([(20, "P4", "S4", "a"), (21, "P5", "S5", "b"), (22, "P6", "S6", "c")])
    run()
    found = lambda kind: sorted(tuple(r) for r in read_batches(spark, outs[kind][0]).drop("batch").collect())
    assert found("premium") == [(10, "a", "gold", "P1"), (20, "a", "gold", "P4"), (21, "b", "Diamond", "P5")]
    assert found("subscription") == [(10, "a", "1y", "S1"), (21, "b", None, "S5")]


def test_preference_maps_keep_the_last_arrival_of_each_item(spark):
    schema = "seq long, topic string, customer_id string, item_name string, cart_datetime timestamp, wishlist_datetime timestamp"
    t = lambda h: dt.datetime(2026, 3, 2, h)
    rows = [(4, preferences.CART, "u", "a", t(1), None), (2, preferences.CART, "u", "a", t(9), None), (3, preferences.WISHLIST, "u", "a", None, t(3)),
            (5, preferences.WISHLIST, "v", "b", None, t(5)), (1, preferences.CART, "u", "a", t(8), None), (7, preferences.CART, "u", "c", t(7), None)]
    feed, out, ckpt = Feed(spark, schema), tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    for some in (rows[:4], rows[4:]):
        feed.add(some)
        _run(lambda s, o, c: jobs.start_customer_preferences(s, o, c, NOW), feed, out, ckpt)
    found = latest_update(read_batches(spark, out), ["customer_id"], ["batch"]).select("customer_id", "wish_list_items", "shopping_cart_items")
    want = preferences.preference_maps(preferences.latest_items(preferences.counted_rows(spark.createDataFrame(rows, schema))))
    key = lambda df: {r[0]: (r[1], r[2]) for r in df.collect()}
    assert key(found) == key(want) and key(found)["u"][1] == {"a": "2026-03-02T01:00:00", "c": "2026-03-02T07:00:00"}


def test_asof_offers_see_the_user_as_of_each_purchase(spark):
    feed = Feed(spark, "seq long, side string, username string, number string, level string, "
                       "duration string, is_tombstone boolean")
    out, ckpt = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    start = lambda s, o, c: jobs.start_asof_offers(s, o, c, "premium", True, NOW)
    feed.add([(1, "purchase", "a", "P1", None, None, None), (2, "user", "a", None, "gold", None, False)])
    _run(start, feed, out, ckpt)
    feed.add([(3, "purchase", "a", "P2", None, None, None), (4, "user", "a", None, "silver", None, False),
              (5, "purchase", "a", "P3", None, None, None), (6, "user", "a", None, None, None, False),
              (7, "purchase", "a", "P4", None, None, None)])
    _run(start, feed, out, ckpt)
    got = sorted((r.seq, r.level) for r in read_batches(spark, out).collect())
    assert got == [(1, "Free"), (3, "gold"), (5, "Free"), (7, None)]


def test_eager_join_pads_then_pairs(spark):
    feed = Feed(spark, "seq long, side string, record_ts timestamp, online_order_number string, "
                       "order_date_time timestamp, total_amount int, username string, payment_date_time timestamp, "
                       "payment_method string, payment_number string")
    t = dt.datetime(2026, 3, 2, 10)
    out, ckpt = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    start = lambda s, o, c: jobs.start_order_payment_eager(s, o, c, "outer", trigger=NOW)
    feed.add([(1, "order", t, "A", t, 5, "u", None, None, None),
              (2, "payment", t, "B", None, None, None, t, "CARD", "PB")])
    _run(start, feed, out, ckpt)
    feed.add([(3, "payment", t, "A", None, None, None, t + dt.timedelta(minutes=30), "CARD", "PA"),
              (4, "order", t, "B", t + dt.timedelta(hours=2), 7, "v", None, None, None)])
    _run(start, feed, out, ckpt)
    got = sorted((r.order_seq or 0, r.payment_seq or 0, r.key) for r in read_batches(spark, out).collect())
    assert got == [(0, 2, "B"), (1, 0, "A"), (1, 3, "A"), (4, 0, "B")]


@pytest.mark.parametrize("how", ["left", "outer"])
def test_eager_join_of_busy_orders_equals_batch(spark, how):
    """Rows reach the state three at a time, and most leave it before the last ones come."""
    feed = Feed(spark, "seq long, side string, record_ts timestamp, online_order_number string, "
                       "order_date_time timestamp, total_amount int, username string, payment_date_time timestamp, "
                       "payment_method string, payment_number string")
    rng, t = random.Random(how), dt.datetime(2026, 3, 2, 10)
    rows = []
    for seq in range(240):
        at = t + dt.timedelta(minutes=4 * seq + rng.randint(0, 50))
        own = None if rng.random() < 0.1 else at
        number = rng.choice(["A", "A", "A", "B", None])
        rows.append((seq, "order", at, number, own, rng.choice([None, 7]), "u", None, None, None) if rng.random() < 0.5
                    else (seq, "payment", at, number, None, None, None, own, rng.choice([None, "CARD"]), f"P{seq}"))
    out, ckpt = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 3)
    try:
        for first in range(0, 240, 80):
            for i in range(first, first + 80, 40):
                feed.add(rng.sample(rows[i:i + 40], 40))
            _run(lambda s, o, c: jobs.start_order_payment_eager(s, o, c, how, "1 hour", trigger=NOW), feed, out, ckpt)
    finally:
        spark.conf.set(size, before)
    log = spark.createDataFrame(rows, feed.schema).where("online_order_number is not null").withColumn("k", F.col("online_order_number"))
    order_rows = log.where("side = 'order'").withColumn("order_seq", F.col("seq")).withColumn("o_ts", F.coalesce("order_date_time", "record_ts"))
    payment_rows = (log.where("side = 'payment'").withColumn("payment_seq", F.col("seq"))
                    .withColumn("p_ts", F.coalesce("payment_date_time", "record_ts")))
    want = order_payment.join_orders_payments(order_rows, payment_rows, how, "eager")
    listed = lambda df: sorted(map(str, df.select(order_payment.OUT_COLUMNS).collect()))
    assert listed(read_batches(spark, out)) == listed(want)


@pytest.mark.parametrize("how", ["left", "outer"])
def test_eager_join_carries_only_rows_that_can_still_match(spark, tmp_path, how):
    """Each order number comes once; a replayed micro-batch writes the same rows again."""
    t = dt.datetime(2026, 3, 2, 10)
    schema = ("seq long, side string, online_order_number string, order_date_time timestamp, total_amount int, username string, "
              "payment_date_time timestamp, payment_method string, payment_number string, event_ts timestamp")
    write = payments.eager_join_writer(f"{tmp_path}/out", how, "2 hours", 3600)
    for i in (0, 1, 1, 2, 3, 4):
        at = t + dt.timedelta(hours=i)
        write(spark.createDataFrame([(10 * i, "order", f"A{i}", at, 5, "u", None, None, None, at),
                                     (10 * i + 1, "payment", f"A{i - 1}", None, None, None, at, "CARD", "P", at)], schema), i)
    found = {(r.batch, r.order_seq, r.payment_seq) for r in read_batches(spark, f"{tmp_path}/out").collect()}
    orphans = {(0, None, 1)} if how == "outer" else set()
    assert found == orphans | {(i, 10 * i, None) for i in range(5)} | {(i, 10 * i - 10, 10 * i + 1) for i in range(1, 5)}
    held = read_batches(spark, f"{tmp_path}/out-held")
    assert {r.batch for r in held.collect()} == {3, 4}
    assert sorted(r.seq for r in held.where("batch = 4").collect()) == [10, 11, 20, 21, 30, 31, 40, 41]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_net_updates_stream_equals_batch(spark):
    schema = ("seq long, record_ts timestamp, record_key string, item string, location string, quantity long, "
              "type string, transaction_time timestamp")
    feed = Feed(spark, schema)
    # lower-case ADD counts as an addition, any other type subtracts; null item or type is skipped
    rows = [(2, None, "k", "a", "x", 5, "ADD", None), (1, None, "k", "a", "x", 3, "add", None),
            (3, None, "k", "b", "x", 4, "REMOVE", None), (4, None, "k", None, "x", 9, "ADD", None),
            (5, None, "k", "a", "x", 10, "DAMAGED", None), (6, None, "k", "b", "x", 1, None, None),
            (7, None, "k", "b", "x", 2, "ADD", None)]
    out, ckpt = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    start = lambda s, o, c: jobs.start_inventory_net_updates(s, o, c, NOW)
    feed.add(rows[:3])
    _run(start, feed, out, ckpt)
    feed.add(rows[3:])
    _run(start, feed, out, ckpt)
    streamed = sorted(tuple(r) for r in read_batches(spark, out).select("seq", "item", "net_quantity").collect())
    batch = sorted(tuple(r) for r in inventory.net_updates(
        inventory.signed_moves(spark.createDataFrame(rows, schema))).collect())
    assert streamed == batch == [(1, "a", 3), (2, "a", 8), (3, "b", -4), (5, "a", -2), (7, "b", -2)]



def test_feedback_split_stream_equals_batch(spark):
    schema = "seq long, record_ts timestamp, record_key string, feedback string, location string, rating int"
    feed = Feed(spark, schema)
    # made-up feedback texts: punctuation joins words, repeats count once per record
    rows = [(1, None, "k1", "Good, good and HAPPY!", "L", 5), (2, None, "k2", "good-bad; sad", "M", 1),
            (3, None, "k3", "angry but helpful", None, 3), (4, None, "k4", None, "L", 2)]
    out, ckpt = tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    start = lambda s, o, c: jobs.start_feedback_split(s, o, c, NOW)
    feed.add(rows[:2])
    _run(start, feed, out, ckpt)
    feed.add(rows[2:])
    _run(start, feed, out, ckpt)
    cols = ["seq", "key", "word", "sentiment"]
    streamed = sorted((tuple(r) for r in read_batches(spark, out).select(*cols).collect()), key=repr)
    batch = sorted((tuple(r) for r in feedback.split_words(spark.createDataFrame(rows, schema)).select(*cols)
                    .collect()), key=repr)
    assert streamed == batch
    assert sorted((r[0], r[2]) for r in streamed) == [(1, "good"), (1, "happy"), (2, "sad"), (3, "angry"),
                                                     (3, "helpful")]


def _feed_twice(spark, schema, rows, start):
    """Output of a job that takes rows in four micro-batches and stops halfway; none may keep state that is called for each key."""
    feed, out, ckpt = Feed(spark, schema), tempfile.mkdtemp(prefix="out-"), tempfile.mkdtemp(prefix="ckpt-")
    for first in (0, 2):
        for i in (first, first + 1):
            part = rows[i * len(rows) // 4:(i + 1) * len(rows) // 4]
            feed.add(random.Random(i).sample(part, len(part)))
        query = start(feed.stream(), out, ckpt, NOW)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    return read_batches(spark, out), spark.createDataFrame(rows, feed.schema)


def test_preferences_of_many_customers_are_joined_natively(spark):
    schema = "seq long, topic string, customer_id string, item_name string, cart_datetime timestamp, wishlist_datetime timestamp"
    rng, at = random.Random(6), lambda: dt.datetime(2026, 3, rng.randint(1, 28))
    rows = [(i, rng.choice([preferences.CART, preferences.WISHLIST]), rng.choice(["busy", f"c{rng.randint(0, 50)}"]), rng.choice("abcd"), at(), at())
            for i in range(200)]
    out, log = _feed_twice(spark, schema, rows, jobs.start_customer_preferences)
    found = latest_update(out, ["customer_id"], ["batch"]).select("customer_id", "wish_list_items", "shopping_cart_items")
    want = preferences.preference_maps(preferences.latest_items(preferences.counted_rows(log)))
    assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))


def _design_votes(seed):
    rng = random.Random(seed)
    return [(i, rng.choice([votes.COLOR_TOPIC, votes.LAYOUT_TOPIC, "other"]), rng.choice(["guest", f"u{rng.randint(0, 40)}", None]),
             rng.choice(["red", "blue", None]), rng.choice(["grid", "list", None])) for i in range(200)]


def test_design_votes_of_many_users_are_joined_natively(spark):
    schema = "seq long, topic string, username string, color string, layout string"
    out, log = _feed_twice(spark, schema, _design_votes(8), jobs.start_web_design_votes)
    found = out.where("kind = 'vote'").select("seq", "username", "color", "layout", "deleted")
    assert sorted(map(str, found.collect())) == sorted(map(str, votes.vote_updates(log.where("username is not null")).collect()))


def test_design_vote_counts_of_many_users_equal_batch(spark):
    schema = "seq long, topic string, username string, color string, layout string"
    out, log = _feed_twice(spark, schema, _design_votes(9), jobs.start_web_design_votes)
    found = out.where("kind = 'count'").groupBy("dimension", "value").agg(F.sum("delta").alias("user_count"))
    assert sorted(map(str, found.collect())) == sorted(map(str, votes.vote_counts(log.where("username is not null")).collect()))

"""Streaming jobs.  Each ``start_*`` returns the running ``StreamingQuery``.

Native operators are used where Spark has them: streaming aggregation in
update mode (counts and sums), the
stream-stream outer join with watermarks and a time-range condition,
``dropDuplicatesWithinWatermark`` for replayed records.  Windowed totals
carry the stream time from one micro-batch to the next.  Order-dependent
keyed state (running averages and net stock, as-of offers) uses ``applyInPandasWithState``: rows of a key arrive
unordered and possibly in chunks, so each call gathers the key's rows and
sorts them by ``seq`` before folding them into the state.  User tables
do not depend on the order and are folded a chunk of rows at a time by the
processors of ``streaming.processors``.  Preference maps, rating histograms,
flash-sale tallies, joined design votes and the eager order-payment join hand
a table on from one micro-batch to the next and join it natively; see
``streaming.current`` and ``streaming.payments``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from shopstream.functions.numeric import round_half_up_1, signed_quantity
from shopstream.operators.windows import event_time
from shopstream.plans import feedback, ingest, inventory, orders, preferences, promotions, tiers, votes
from shopstream.streaming.current import design_votes_writer, preference_maps_writer, rating_histogram_writer, vote_tally_writer
from shopstream.streaming.payments import eager_join_writer
from shopstream.streaming.processors import OfferTable
from shopstream.streaming.seen import first_seen_ids, first_seen_offsets
from shopstream.streaming.sinks import batch_folder_writer, start
from shopstream.streaming.windows import window_totals_writer


# ---- native aggregations ----

def start_inventory_net(moves: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Net stock per item, maintained continuously; each batch writes the changed items."""
    net = (moves.where(F.col("item").isNotNull() & F.col("type").isNotNull())
           .groupBy("item").agg(F.sum(signed_quantity(F.col("quantity"), F.col("type"))).alias("net_quantity")))
    return start(net, "inventory_net", checkpoint,
                 batch_folder_writer(out_dir), "update", trigger)


def start_inventory_event_time(moves: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Movements passed through unchanged, restamped with their event time."""
    return start(inventory.restamped(moves), "inventory_event_time", checkpoint,
                 batch_folder_writer(out_dir), "append", trigger)


def start_inventory_windows(moves: DataFrame, out_dir: str, checkpoint: str, size: str = "1 hour",
                            slide: str | None = None, trigger=None):
    """Windowed net stock per item; each batch writes the totals it changes, and late movements beside them.

    Movements are late by the same rule as in the batch queries; see ``streaming.windows``."""
    return start(moves, "inventory_windows", checkpoint, window_totals_writer(out_dir, size, slide), "append", trigger)


def start_feedback_counts(posts: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Good and bad word counts per location; each feedback row is counted once."""
    counts = feedback.location_counts(feedback.split_words(posts))
    return start(counts, "feedback_counts", checkpoint,
                 batch_folder_writer(out_dir),
                 "update", trigger)


def start_feedback_split(posts: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """(location, word) rows routed to the good and bad outputs (``sentiment`` partitions)."""
    split = feedback.split_words(posts)
    return start(split, "feedback_split", checkpoint,
                 batch_folder_writer(out_dir, partition_by="sentiment"),
                 "append", trigger)


def start_feedback_word_counts(posts: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Good and bad counts per word, maintained beside the per-location counts."""
    counts = feedback.word_counts(feedback.split_words(posts))
    return start(counts, "feedback_word_counts", checkpoint,
                 batch_folder_writer(out_dir),
                 "update", trigger)


def start_purchases_all(log: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Mobile and web purchases merged; each record is published once, however late it comes."""
    merged = (log.where(F.col("topic").isin("customer-purchase-mobile", "customer-purchase-web"))
              .select("topic", "partition", "offset", "record_ts", F.col("record_key").alias("key"), "value"))
    once = lambda b, i: first_seen_offsets(b, i, f"{out_dir.rstrip('/')}-seen")
    return start(merged, "purchases_all", checkpoint,
                 batch_folder_writer(out_dir, transform=once),
                 "append", trigger)


# ---- per-batch multi-output jobs ----

def start_order_mask(order_stream: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Every order published with the first 12-digit run of its card number masked."""
    return start(orders.mask_orders(order_stream), "order_mask", checkpoint,
                 batch_folder_writer(out_dir), "append", trigger)


def start_order_routing(order_stream: DataFrame, out_dir: str, checkpoint: str, trigger=None,
                        alerts_dir: str | None = None):
    """Masking, routing, rewards, storage and fraud from one read of each increment,
    written in one job per increment (all outputs or none).  The fraud alert table
    (masked suspect orders) goes to ``alerts_dir``, also one folder per increment."""
    routed_writer = batch_folder_writer(out_dir, partition_by="output",
                                        transform=lambda b, _: orders.routed_with_fraud(orders.mask_orders(b)),
                                        persist=False)
    alert_writer = batch_folder_writer(alerts_dir or f"{out_dir.rstrip('/')}-fraud-alerts",
                                       transform=lambda b, _: orders.fraud_alerts(orders.mask_orders(b)), persist=False)

    def write(batch, batch_id):
        batch = batch.persist()
        try:
            routed_writer(batch, batch_id)
            alert_writer(batch, batch_id)
        finally:
            batch.unpersist()
    return start(order_stream, "order_routing", checkpoint, write, "append", trigger)


def start_ingest(requests: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Requests normalised into topic messages, each request once, however late it comes;
    rejects written beside them."""
    def publish(batch, batch_id):
        batch = first_seen_ids(batch, batch_id, f"{out_dir.rstrip('/')}-seen", "request_id", "received_at")
        msgs = ingest.topic_messages(batch, deduped=True).withColumn("kind", F.lit("message"))
        rejects = ingest.quarantine(batch, deduped=True).select(
            "request_id", F.lit("request-quarantine").alias("topic"), F.col("endpoint").alias("key"),
            F.to_json(F.struct("body", "reason")).alias("value"), F.lit("reject").alias("kind"))
        return msgs.unionByName(rejects)
    return start(requests, "ingest", checkpoint,
                 batch_folder_writer(out_dir, partition_by="kind", transform=publish),
                 "append", trigger)


def start_offer_lookup(purchases: DataFrame, users: DataFrame, out_dir: str, checkpoint: str,
                       kind: str = "premium", trigger=None):
    """Purchases looked up in the table of users, which is kept from its own stream in the same job.

    ``kind`` premium: users are filtered to gold and diamond before they enter the table, so a later downgrade removes
    nobody.  ``kind`` subscription: the latest row per user counts and a tombstone deletes the user.  User rows of a
    micro-batch enter the table before its purchases are looked up; to load the table whole first, start the job with no
    purchases waiting.
    """
    topic, value, number = ((tiers.PREMIUM_USER, "level", "purchase_number") if kind == "premium"
                            else (tiers.SUBSCRIPTION_USER, "duration", "subscription_number"))
    changes = users.where((F.col("topic") == topic) & F.col("username").isNotNull())
    if kind == "premium":
        changes = tiers.premium_filtered_users(changes)
    changes = changes.select("username", "seq", F.lit(True).alias("is_user"), F.col(value).alias("value"),
                             F.coalesce("is_tombstone", F.lit(False)).alias("deleted"))
    buys = purchases.where(F.col("username").isNotNull()).select(
        "username", "seq", F.lit(False).alias("is_user"), F.col(number).alias("value"), F.lit(False).alias("deleted"))
    offers = changes.unionByName(buys).groupBy("username").transformWithStateInPandas(
        OfferTable(), OfferTable.OUTPUT, "Append", "None")
    out = offers.select("seq", "username", F.col("value").alias(value), F.col("number").alias(number))
    return start(out, f"{kind}_offer_lookup", checkpoint, batch_folder_writer(out_dir), "append", trigger, typed_state=True)


# ---- stream-stream join ----

def start_order_payment_outer(order_stream: DataFrame, payment_stream: DataFrame, out_dir: str,
                              checkpoint: str, lateness: str = "8 hours", trigger=None, how: str = "full_outer"):
    """Order-payment interval join (``how``: full_outer, left_outer or inner); unmatched
    rows are emitted once the watermark passes their hour, and never withdrawn."""
    o = (order_stream.where(F.col("online_order_number").isNotNull())
         .select(F.col("seq").alias("order_seq"), F.col("online_order_number").alias("ok"), "online_order_number",
                 "order_date_time", "total_amount", "username",
                 event_time(F.col("order_date_time"), F.col("record_ts")).alias("o_ts"))
         .withWatermark("o_ts", lateness))
    p = (payment_stream.where(F.col("online_order_number").isNotNull())
         .select(F.col("seq").alias("payment_seq"), F.col("online_order_number").alias("pk"),
                 "payment_date_time", "payment_method", "payment_number",
                 event_time(F.col("payment_date_time"), F.col("record_ts")).alias("p_ts"))
         .withWatermark("p_ts", lateness))
    cond = F.expr("ok = pk AND p_ts >= o_ts - INTERVAL 1 HOUR AND p_ts <= o_ts + INTERVAL 1 HOUR")
    joined = o.join(p, cond, how).select(
        "order_seq", "payment_seq", F.coalesce("ok", "pk").alias("key"), "online_order_number", "order_date_time",
        "payment_date_time", "payment_method", "payment_number",
        F.coalesce(F.col("total_amount"), F.lit(0)).alias("total_amount"), "username")
    return start(joined, f"order_payment_{how}", checkpoint,
                 batch_folder_writer(out_dir), "append", trigger)


# ---- keyed state in pandas ----

AVG_OUT = "seq long, key string, location string, total long, n long"


def _average_state(key, chunks, state):
    rows = pd.concat(list(chunks), ignore_index=True).sort_values("seq", kind="stable")
    total0, n0 = state.get if state.exists else (0, 0)
    total = rows["rating"].astype("int64").cumsum() + total0
    n = pd.Series(range(n0 + 1, n0 + len(rows) + 1), index=rows.index, dtype="int64")
    state.update((int(total.iat[-1]), int(n.iat[-1])))
    yield pd.DataFrame({"seq": rows["seq"], "key": rows["record_key"], "location": key[0],
                        "total": total, "n": n})


def start_rating_average(posts: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Running mean rating per location, one row per feedback row; the state is (sum, count)."""
    rows = posts.where(F.col("location").isNotNull()).select("seq", "record_key", "location", "rating")
    walked = rows.groupBy("location").applyInPandasWithState(
        _average_state, AVG_OUT, "total long, n long", "append", GroupStateTimeout.NoTimeout)
    out = walked.select("seq", "key", "location",
                        round_half_up_1(F.col("total") / F.col("n")).alias("average_rating"))
    return start(out, "rating_average", checkpoint, batch_folder_writer(out_dir),
                 "append", trigger)


NET_OUT = "seq long, item string, net_quantity long"


def _net_state(key, chunks, state):
    rows = pd.concat(list(chunks), ignore_index=True).sort_values("seq", kind="stable")
    net0 = state.get[0] if state.exists else 0
    net = rows["signed_quantity"].astype("int64").cumsum() + net0
    state.update((int(net.iat[-1]),))
    yield pd.DataFrame({"seq": rows["seq"], "item": key[0], "net_quantity": net})


def start_inventory_net_updates(moves: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """The item's running net stock after each movement, one row per movement; the
    state is the item's net so far."""
    signed = inventory.signed_moves(moves).select("seq", "item", "signed_quantity")
    out = signed.groupBy("item").applyInPandasWithState(
        _net_state, NET_OUT, "net long", "append", GroupStateTimeout.NoTimeout)
    return start(out, "inventory_net_updates", checkpoint,
                 batch_folder_writer(out_dir), "append", trigger)


def start_rating_histogram(posts: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Running rating histogram per location, one row per feedback row."""
    rows = posts.where(F.col("location").isNotNull()).select("seq", "record_key", "location", "rating")
    return start(rows, "rating_histogram", checkpoint, rating_histogram_writer(out_dir), "append", trigger)


def start_flashsale_tally(vote_stream: DataFrame, out_dir: str, checkpoint: str, trigger=None, vote_date: str | None = None):
    """Each customer's current vote kept as state; a change emits -1 for the old item and
    +1 for the new one, summed per item (items that lose every voter stay at 0).  With
    ``vote_date`` only votes that arrive in that day's sale period count."""
    rekeyed = votes.user_items(votes.sale_window(vote_stream, vote_date) if vote_date else vote_stream)
    return start(rekeyed, "flashsale_tally", checkpoint, vote_tally_writer(out_dir), "append", trigger)


def start_flashsale_user_items(vote_stream: DataFrame, out_dir: str, checkpoint: str, trigger=None,
                               vote_date: str | None = None):
    """Votes rekeyed by customer, as (customer, item) records; see ``start_flashsale_tally`` for ``vote_date``."""
    rekeyed = votes.user_items(votes.sale_window(vote_stream, vote_date) if vote_date else vote_stream)
    return start(rekeyed, "flashsale_user_items", checkpoint, batch_folder_writer(out_dir), "append", trigger)


def start_customer_preferences(events: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Per-customer item maps kept as state; every increment emits the touched customers' maps."""
    return start(preferences.counted_rows(events), "customer_preferences", checkpoint, preference_maps_writer(out_dir), "append", trigger)


def start_web_design_votes(vote_stream: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Both sides' current votes kept per user; emits upserts and deletions of the joined vote
    and, once in each micro-batch, the change of the count of each color and layout."""
    rows = vote_stream.where(F.col("username").isNotNull()).select("seq", "topic", "username", "color", "layout")
    return start(rows, "web_design_votes", checkpoint, design_votes_writer(out_dir), "append", trigger)


def start_active_jobs(posts: DataFrame, order_stream: DataFrame, payment_stream: DataFrame,
                      premium_purchases: DataFrame, subscription_purchases: DataFrame, users: DataFrame,
                      out_root: str, checkpoint_root: str, trigger=None, lateness: str = "8 hours") -> dict:
    """The four jobs run by default, sharing one session configuration, commit interval
    and checkpoint root: rating histogram, order-payment outer join, premium and
    subscription offer lookups.  Orders and payments may be late by ``lateness``;
    later ones are left out of the join."""
    r = out_root.rstrip("/")
    c = checkpoint_root.rstrip("/")
    return {
        "rating_histogram": start_rating_histogram(posts, f"{r}/feedback-rating-two", f"{c}/rating_histogram", trigger),
        "order_payment_outer": start_order_payment_outer(order_stream, payment_stream, f"{r}/join-order-payment",
                                                         f"{c}/order_payment_outer", lateness, trigger),
        "premium_offer": start_offer_lookup(premium_purchases, users, f"{r}/premium-offer",
                                            f"{c}/premium_offer", "premium", trigger),
        "subscription_offer": start_offer_lookup(subscription_purchases, users, f"{r}/subscription-offer",
                                                 f"{c}/subscription_offer", "subscription", trigger),
    }


# ---- as-of offers from one tagged log ----

def _asof_state(kind: str, keep_missing: bool):
    def fold(key, chunks, state):
        rows = pd.concat(list(chunks), ignore_index=True).sort_values("seq")
        seen, tomb, value = (state.get if state.exists else (False, False, None))
        out = []
        for seq, side, number, level, duration, is_tomb in zip(
                rows["seq"], rows["side"], rows["number"], rows["level"], rows["duration"], rows["is_tombstone"]):
            if side == "user":
                seen, tomb = True, bool(is_tomb)
                value = (level if kind == "premium" else duration)
                value = value if isinstance(value, str) else None
                continue
            if kind == "premium":
                present = seen and not tomb and (
                    (value is None and keep_missing) or (value is not None and value.lower() in tiers.PREMIUM_TIERS))
                if present or keep_missing:
                    out.append((int(seq), key[0], value if present else "Free", number))
            elif seen and not tomb:
                out.append((int(seq), key[0], value, number))
        state.update((seen, tomb, value))
        yield pd.DataFrame(out, columns=["seq", "username", "value", "number"])
    return fold


def start_asof_offers(tagged: DataFrame, out_dir: str, checkpoint: str, kind: str = "premium",
                      keep_missing: bool = False, trigger=None):
    """Offers from one log of user changes and purchases (column ``side`` is ``user`` or
    ``purchase``), each purchase seeing its user as they stood just before it.

    ``kind`` premium: gold or diamond users get their level (``keep_missing``: every
    purchase, with ``Free`` for absent or lower-tier users and a null level kept);
    ``kind`` subscription: present users give their duration.  The user's latest row
    is the only state per key.
    """
    rows = tagged.where(F.col("username").isNotNull()).select(
        "seq", "side", "username", F.col("number"), "level", "duration", "is_tombstone")
    offers = rows.groupBy("username").applyInPandasWithState(
        _asof_state(kind, keep_missing), "seq long, username string, value string, number string",
        "seen boolean, tomb boolean, value string", "append", GroupStateTimeout.NoTimeout)
    value_name, number_name = ("level", "purchase_number") if kind == "premium" else ("duration",
                                                                                     "subscription_number")
    out = offers.select("seq", "username", F.col("value").alias(value_name), F.col("number").alias(number_name))
    return start(out, f"{kind}_asof_offers", checkpoint, batch_folder_writer(out_dir),
                 "append", trigger)


def start_inventory_gross(moves: DataFrame, out_dir: str, checkpoint: str, trigger=None):
    """Gross quantity per item (type ignored), maintained continuously."""
    gross = (moves.where(F.col("item").isNotNull()).groupBy("item")
             .agg(F.sum(F.col("quantity").cast("long")).alias("total_quantity")))
    return start(gross, "inventory_gross", checkpoint,
                 batch_folder_writer(out_dir), "update", trigger)


def start_promotions(log: DataFrame, out_dir: str, checkpoint: str, strict: bool = False,
                     trigger=None, mode: str = "typed"):
    """Promotion codes upper-cased continuously, each record once, however late it comes.
    ``mode`` is ``typed`` (decode, upper-case the code, encode;
    undecodable records go to rejects beside them, ``strict`` also rejects unknown
    fields), ``raw`` (the whole text upper-cased) or ``lenient`` (only the code
    upper-cased; any record that fails becomes an empty string)."""
    def rewrite(batch, batch_id):
        batch = first_seen_offsets(batch, batch_id, f"{out_dir.rstrip('/')}-seen")
        if mode == "raw":
            return promotions.upper_raw(batch).withColumn("kind", F.lit("promotion"))
        if mode == "lenient":
            return promotions.upper_lenient(batch).withColumn("kind", F.lit("promotion"))
        ok, rejects = promotions.upper_typed(batch, strict)
        return (ok.withColumn("reason", F.lit(None).cast("string")).withColumn("kind", F.lit("promotion"))
                .unionByName(rejects.withColumn("promotion_code", F.lit(None).cast("string"))
                             .withColumn("kind", F.lit("reject"))))
    if mode not in ("typed", "raw", "lenient"):
        raise ValueError(mode)
    return start(log.where(F.col("topic") == "promotion"), f"promotions_{mode}", checkpoint,
                 batch_folder_writer(out_dir, partition_by="kind", transform=rewrite),
                 "append", trigger)


# ---- eager order-payment join from one tagged log ----

def start_order_payment_eager(tagged: DataFrame, out_dir: str, checkpoint: str, how: str = "left",
                              lateness: str = "8 hours", within_seconds: int = 3600, trigger=None):
    """Eager left or outer order-payment join over one log of orders and payments
    (``side`` is ``order`` or ``payment``): a row with no earlier partner emits a padded
    row at once, and every pair is emitted when its later row arrives.  Held rows expire
    by event time once no later row can fall within the window."""
    if how not in ("left", "outer"):
        raise ValueError(how)
    rows = (tagged.where(F.col("online_order_number").isNotNull())
            .select("seq", "side", "online_order_number", "order_date_time", "total_amount", "username", "payment_date_time",
                    "payment_method", "payment_number",
                    F.coalesce("order_date_time", "payment_date_time", "record_ts").cast("timestamp").alias("event_ts")))
    return start(rows, f"order_payment_eager_{how}", checkpoint, eager_join_writer(out_dir, how, lateness, within_seconds),
                 "append", trigger)

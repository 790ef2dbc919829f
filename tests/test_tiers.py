import pytest

from shopstream.plans import tiers
from tests.helpers import assert_same, duck

CASES = [
    (tiers.tier_user_snapshot, tiers.TIER_SNAPSHOT_SQL),
    (tiers.premium_user_filtered_changelog, tiers.FILTERED_CHANGELOG_SQL),
    (tiers.premium_offer_inner, tiers.PREMIUM_INNER_SQL),
    (tiers.premium_offer_left, tiers.PREMIUM_LEFT_SQL),
    (tiers.premium_offer_global, tiers.PREMIUM_GLOBAL_SQL),
    (tiers.premium_offer_global_asof, tiers.PREMIUM_GLOBAL_ASOF_SQL),
    (tiers.subscription_offer, tiers.SUBSCRIPTION_SQL),
    (tiers.subscription_offer_global, tiers.SUBSCRIPTION_GLOBAL_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_matches_sql(spark, request, fn, sql, which):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), duck(d), sql)


def _frames(spark, users, purchases):
    u = spark.createDataFrame(users, "seq long, topic string, username string, is_tombstone boolean, "
                                     "level string, duration string")
    p = spark.createDataFrame(purchases, "seq long, purchase_number string, username string")
    return p, u


def test_downgrade_cases(spark):
    p, u = _frames(spark, [(1, "premium-user", "a", False, "gold", None),
                           (2, "premium-user", "a", False, "silver", None)], [(3, "P1", "a")])
    assert tiers.premium_asof(p, u, keep_missing=False).count() == 0
    assert tiers.premium_asof(p, u, keep_missing=True).first().level == "Free"
    assert tiers.premium_global(p, u).first().level == "gold"


def test_null_level_then_purchase(spark):
    p, u = _frames(spark, [(2, "premium-user", "a", False, None, None)], [(1, "P1", "a"), (3, "P2", "a")])
    got = [r.level for r in tiers.premium_asof(p, u, keep_missing=True).orderBy("seq").collect()]
    assert got == ["Free", None]


def test_small_ranges(spark, odd_dir):
    p, u = tiers._premium_inputs(spark, odd_dir)
    assert_same(tiers.premium_asof(p, u, keep_missing=True, rows_per_range=3), duck(odd_dir),
                tiers.PREMIUM_LEFT_SQL)


def test_requested_broadcast_respects_the_row_bound(spark):
    from shopstream.operators.joins import fits_broadcast, lookup
    events = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, None)], "seq long, username string")
    snap = spark.createDataFrame([("a", "Gold"), ("b", "Diamond"), ("c", "Gold")], "username string, level string")
    assert fits_broadcast(snap, 3) and not fits_broadcast(snap, 2)
    small = lookup(events, snap, "username", broadcast=True, max_broadcast_rows=3)
    over = lookup(events, snap, "username", broadcast=True, max_broadcast_rows=2)
    want = [(1, "a", "Gold"), (2, "b", "Diamond"), (3, "b", "Diamond")]
    for df in (small, over):
        assert sorted(tuple(r) for r in df.select("seq", "username", "level").collect()) == want
    assert "ResolvedHint (strategy=broadcast)" in small._jdf.queryExecution().analyzed().toString()
    assert "strategy=broadcast" not in over._jdf.queryExecution().analyzed().toString()

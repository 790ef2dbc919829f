import pytest

from shopstream.plans import votes
from tests.helpers import assert_same, duck

CASES = [
    (votes.flashsale_tally, votes.TALLY_SQL),
    (votes.flashsale_tally_timed, votes.TALLY_TIMED_SQL),
    (votes.web_design_votes, votes.DESIGN_VOTES_SQL),
    (votes.web_design_vote_counts, votes.DESIGN_VOTE_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables_dir", "odd_dir"])
def test_matches_sql(spark, request, fn, sql, which):
    d = request.getfixturevalue(which)
    assert_same(fn(spark, d), duck(d), sql)


def test_changed_votes_move(spark):
    df = spark.createDataFrame([(1, "u1", "a"), (2, "u2", "a"), (3, "u1", "b"), (4, "u2", "b")],
                               "seq long, customer_id string, item_name string")
    got = {r.item_name: r.vote_count for r in votes.tally(votes.user_items(df)).collect()}
    assert got == {"a": 0, "b": 2}


def test_design_vote_example(spark, odd_dir):
    rows = [(1, votes.COLOR_TOPIC, "u", "red", None), (2, votes.LAYOUT_TOPIC, "u", None, "grid"),
            (3, votes.COLOR_TOPIC, "u", "blue", None), (4, votes.COLOR_TOPIC, "u", None, None)]
    df = spark.createDataFrame(rows, "seq long, topic string, username string, color string, layout string")
    assert votes.joined_votes(df).count() == 0
    got = {(r.dimension, r.value): r.user_count for r in votes.vote_counts(df).collect()}
    assert got == {("color", "red"): 0, ("color", "blue"): 0, ("layout", "grid"): 0}
    dv = votes.read_design_votes(spark, odd_dir)
    assert_same(votes.vote_counts(dv, rows_per_range=9), duck(odd_dir), votes.DESIGN_VOTE_COUNTS_SQL)

"""Property tests of the core operators against brute-force Python versions."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from shopstream.operators.joins import interval_match
from shopstream.operators.running import Prefix, running

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(-5, 5), st.one_of(st.none(), st.integers(0, 9))),
    min_size=1, max_size=40)


@SETTINGS
@given(rows=rows_strategy, per_range=st.integers(1, 12))
def test_running_matches_brute_force(spark, rows, per_range):
    data = [(i * 7 + 3, k, v, x) for i, (k, v, x) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, k string, v long, x long")
    out = running(df, ["k"], "seq", {"s": Prefix("sum", "v"), "n": Prefix("count", "v"),
                                     "m": Prefix("max", "v"), "last_x": Prefix("last", "x")},
                  rows_per_range=per_range)
    got = {r.seq: (r.s, r.n, r.m, r.last_x) for r in out.collect()}
    for seq, k, v, x in data:
        before = [d for d in data if d[1] == k and d[0] <= seq]
        xs = [d[3] for d in before if d[3] is not None]
        assert got[seq] == (sum(d[2] for d in before), len(before), max(d[2] for d in before),
                            xs[-1] if xs else None)


@SETTINGS
@given(rows=rows_strategy, per_range=st.integers(1, 12))
def test_global_running_max(spark, rows, per_range):
    data = [(i + 1, v) for i, (_, v, _) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, v long")
    got = {r.seq: r.m for r in running(df, [], "seq", {"m": Prefix("max", "v")}, rows_per_range=per_range).collect()}
    assert got == {s: max(d[1] for d in data if d[0] <= s) for s, _ in data}


times = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.integers(0, 400)), min_size=0, max_size=15)


@SETTINGS
@given(left=times, right=times)
def test_interval_match_matches_brute_force(spark, left, right):
    base = dt.datetime(2026, 3, 2)
    lrows = [(i, k, base + dt.timedelta(minutes=m)) for i, (k, m) in enumerate(left)]
    rrows = [(100 + i, k, base + dt.timedelta(minutes=m)) for i, (k, m) in enumerate(right)]
    ldf = spark.createDataFrame(lrows, "ls long, k string, lt timestamp")
    rdf = spark.createDataFrame(rrows, "rs long, k string, rt timestamp")
    pairs = interval_match(ldf, rdf, "k", "lt", "rt", 3600).select("l.ls", "r.rs").collect()
    want = sorted((a, b) for a, k1, t1 in lrows for b, k2, t2 in rrows
                  if k1 == k2 and abs((t2 - t1).total_seconds()) <= 3600)
    assert sorted((r.ls, r.rs) for r in pairs) == want
    lonely = interval_match(ldf, rdf, "k", "lt", "rt", 3600, "left_anti").select("ls").collect()
    assert sorted(r.ls for r in lonely) == sorted({a for a, _, _ in lrows} - {a for a, _ in want})

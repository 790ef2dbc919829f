import pytest

from shopstream.plans import feedback


def test_word_rules(spark):
    df = spark.createDataFrame([(1, "k", "Good, GOOD!", "L"), (2, "k", "not bad", "L"),
                                (3, "k", "good-bad", "L"), (4, "k", None, "L"), (5, "k", "gööd happy\thappy", None)],
                               "seq long, record_key string, feedback string, location string")
    got = sorted((r.seq, r.word, r.sentiment) for r in feedback.split_words(df).collect())
    assert got == [(1, "good", "good"), (2, "bad", "bad")]
    assert sorted(r.seq for r in feedback.good_words(df).collect()) == [1]

import pytest


def _promos(spark, values):
    return spark.createDataFrame([("promotion", 0, i, None, v) for i, v in enumerate(values)],
                                 "topic string, partition int, offset long, record_key string, value string")


def test_decode_can_fail_fast(spark):
    import pytest as _pytest

    from shopstream.plans import exports
    raw = spark.createDataFrame([(1, "k", "not json")], "seq long, key string, value string")
    typed, rejects = exports.decode_orders(raw)
    assert typed.count() == 0 and rejects.first().reason == "not one JSON object"
    with _pytest.raises(Exception):
        exports.decode_orders(raw, on_error="fail")[0].collect()

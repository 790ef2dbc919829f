"""Options the Kafka reader passes, checked with a stand-in reader (no broker needed)."""

from types import SimpleNamespace

import pytest

from shopstream.sources import kafka


class Recorder:
    def __init__(self):
        self.options = {}

    def format(self, name):
        self.options["format"] = name
        return self

    def option(self, k, v):
        self.options[k] = v
        return self

    def load(self):
        raise LookupError("stop before building records")


def _read(stream, options=None):
    rec = Recorder()
    fake = SimpleNamespace(readStream=rec, read=rec, sparkContext=SimpleNamespace(defaultParallelism=64))
    with pytest.raises(LookupError):
        kafka.read_topics(fake, "broker:9092", ["order", "promotion"], stream=stream, options=options)
    return rec.options


def test_stream_is_bounded_per_trigger_and_split_over_tasks():
    o = _read(True)
    assert o["format"] == "kafka" and o["subscribe"] == "order,promotion"
    assert o["maxOffsetsPerTrigger"] == str(kafka.MAX_OFFSETS_PER_TRIGGER)
    assert o["minPartitions"] == "64"


def test_batch_read_has_no_trigger_bound_and_options_override():
    assert "maxOffsetsPerTrigger" not in _read(False)
    o = _read(True, {"maxOffsetsPerTrigger": "1000", "minPartitions": "8"})
    assert o["maxOffsetsPerTrigger"] == "1000" and o["minPartitions"] == "8"

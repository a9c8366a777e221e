"""What the Kafka transport asks of Spark's reader, recorded by a stand-in that
needs no broker."""

from __future__ import annotations

import pytest

from streamscore.schema import ENVELOPE_COLUMNS
from streamscore.sources.topics import KafkaTransport, read_topic, stream_topic


class Recorder:
    """Stands in for a session and its readers; notes what is set."""

    def __init__(self):
        self.options, self.source, self.mode, self.columns = {}, None, None, None

    @property
    def read(self):
        self.mode = "batch"
        return self

    @property
    def readStream(self):
        self.mode = "stream"
        return self

    def format(self, source):
        self.source = source
        return self

    def option(self, key, value):
        self.options[key] = value
        return self

    def load(self):
        return self

    def select(self, *columns):
        self.columns = columns
        return self


@pytest.mark.parametrize("open_topic, mode, ends", [
    (read_topic, "batch", {"endingOffsets": "latest"}), (stream_topic, "stream", {})])
def test_reader_gets_servers_topic_and_offsets(open_topic, mode, ends):
    session = Recorder()
    open_topic(session, KafkaTransport("one:9092,two:9092"), "heartinput")
    assert (session.mode, session.source, session.columns) == (mode, "kafka", tuple(ENVELOPE_COLUMNS))
    assert session.options == {
        "kafka.bootstrap.servers": "one:9092,two:9092", "subscribe": "heartinput",
        "startingOffsets": "earliest", "failOnDataLoss": "true", **ends}


def test_loss_tolerance_and_own_options_reach_the_reader():
    session = Recorder()
    stream_topic(session, KafkaTransport("one:9092", fail_on_data_loss=False, options={
        "startingOffsets": "latest", "maxOffsetsPerTrigger": "500"}), "sentimentinput")
    assert session.options["failOnDataLoss"] == "false"
    assert session.options["startingOffsets"] == "latest"
    assert session.options["maxOffsetsPerTrigger"] == "500"

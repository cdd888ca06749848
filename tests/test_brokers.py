"""Publishing and consuming through a broker instead of captured tables."""

import json
from pathlib import Path
from unittest import mock

import pytest
from tillcast.ingest.sql import LOADED_RECORD_FILES
from tillcast.jobs import JOBS
from tillcast.sources.topics import Broker


def test_a_kafka_address_reaches_the_source_and_the_sink():
    # The address is made up for the test, and no connection is opened.
    broker = Broker(
        "kafka://one:9092,two:9092", "unused", {"kafka.security.protocol": "SSL"}
    )
    session, messages = mock.Mock(), mock.Mock()
    connection = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "kafka.security.protocol": "SSL",
    }

    broker.topic(session, "Record").stream(batch_messages=2000)
    broker.topic(session, "Record").publish(messages)

    session.readStream.format.assert_called_once_with("kafka")
    session.readStream.format().options.assert_called_once_with(
        subscribe="Record",
        startingOffsets="earliest",
        maxOffsetsPerTrigger=2000,
        **connection
    )
    messages.selectExpr().write.format().options.assert_called_once_with(
        topic="Record", **{"kafka.acks": "all"}, **connection
    )

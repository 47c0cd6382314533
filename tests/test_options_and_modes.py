"""Strict error mode and the Kafka option builders."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from eventroute.operators import envelope as E
from eventroute.session import prepare_session
from eventroute.sources import kafka


def test_fail_mode_stops_on_bad_message(spark):
    prepare_session(spark)
    good = b'{"device_type":"syslog","time":"2017-01-18 10:20:30","enriched":{},"parsed":{}}'
    rows = [(0, good), (1, b"{bad")]
    msgs = spark.createDataFrame(rows, "offset long, value binary").withColumn("topic", F.lit("t"))
    mapping = spark.createDataFrame([("syslog", "network")], "device_type string, table string")
    ok = E.transform_envelopes(msgs.filter("offset = 0"), mapping, on_error="fail").collect()
    assert ok[0]["error_reason"] is None and ok[0]["table"] == "network"
    with pytest.raises(Exception, match="rejected message: malformed_json"):
        E.transform_envelopes(msgs, mapping, on_error="fail").collect()
    with pytest.raises(ValueError):
        E.transform_envelopes(msgs, mapping, on_error="skip")


def test_kafka_options_use_whole_name_prefix_pattern():
    opts = kafka.subscribe_options("broker:9092", "logs", max_offsets_per_trigger=1000)
    pattern = re.compile(opts["subscribePattern"].replace("(?i)", ""), re.IGNORECASE)
    # Kafka matches the pattern against the whole topic name.
    assert [t for t in ["logs", "LOGS2", "logs_eu", "xlogs", "cdrs"] if pattern.fullmatch(t)] == ["logs", "LOGS2", "logs_eu"]
    assert opts["maxOffsetsPerTrigger"] == "1000" and opts["startingOffsets"] == "earliest"
    assert kafka.bounded_options("b", "cdrs")["endingOffsets"] == "latest"
    assert kafka.publish_options("b", "replay") == {"kafka.bootstrap.servers": "b", "topic": "replay"}

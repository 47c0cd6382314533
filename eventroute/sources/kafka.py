"""Reading and writing real Kafka topics with Spark's Kafka source and sink.

The jobs in this package run on topic tables with Kafka's record columns; on a
cluster with the Kafka connector the same jobs take these DataFrames instead.
Kafka matches ``subscribePattern`` against whole topic names, so the prefix
pattern is the same one ``sources.topics.topic_pattern`` builds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventroute.sources.topics import topic_pattern


def subscribe_options(
    servers: str,
    prefix: str | Sequence[str],
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Source options subscribing to every topic whose name is ``prefix`` + anything, any case."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribePattern": topic_pattern(prefix),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def bounded_options(servers: str, topic: str) -> dict[str, str]:
    """Batch source options reading one topic from its earliest to its latest offset."""
    return {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "endingOffsets": "latest",
    }


def publish_options(servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "topic": topic}


def read_topic_stream(spark: SparkSession, servers: str, prefix: str, **kw) -> DataFrame:
    """The matching topics as a stream with Kafka's record columns."""
    return spark.readStream.format("kafka").options(**subscribe_options(servers, prefix, **kw)).load()


def read_topic(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Everything currently stored in one topic, as a batch."""
    return spark.read.format("kafka").options(**bounded_options(servers, topic)).load()


def publish(records: DataFrame, servers: str, topic: str) -> None:
    """Write ``key``/``value`` records to a topic."""
    records.select("key", "value").write.format("kafka").options(**publish_options(servers, topic)).save()

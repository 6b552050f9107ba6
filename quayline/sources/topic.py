"""The ERP event topic, read as a batch or as a stream.

With the Kafka connector on the classpath the topic is subscribed to directly.
Without it, a folder or file of broker records in Kafka's record layout
(key, value, topic, partition, offset, timestamp, timestampType) stands in for
the topic; that is how topic dumps and replays are fed to the same jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quayline.schemas import MESSAGE_SCHEMA
from quayline.sources.tables import source_path

TOPIC = "raw.erp.events"


@dataclass(frozen=True)
class TopicSource:
    """Where ERP messages come from.

    ``fmt="kafka"`` subscribes to ``topic`` with the given connector options;
    any file format reads broker records stored at ``path``.
    """

    path: str | None = None
    fmt: str = "parquet"
    topic: str = TOPIC
    options: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def from_tables(tables_dir: str, name: str = "erp_messages") -> "TopicSource":
        return TopicSource(path=source_path(tables_dir, name))


def read_messages(spark: SparkSession, source: TopicSource) -> DataFrame:
    """All broker records of the topic, from the earliest offset, in one batch."""
    if source.fmt == "kafka":
        reader = (
            spark.read.format("kafka")
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .options(**source.options)
        )
        return reader.load()
    return spark.read.format(source.fmt).schema(MESSAGE_SCHEMA).options(**source.options).load(source.path)


def read_message_stream(spark: SparkSession, source: TopicSource, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as an unbounded stream, starting from the earliest offset."""
    if source.fmt == "kafka":
        return (
            spark.readStream.format("kafka")
            .option("subscribe", source.topic)
            .option("startingOffsets", "earliest")
            .options(**source.options)
            .load()
        )
    reader = spark.readStream.format(source.fmt).schema(MESSAGE_SCHEMA).options(**source.options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source.path)

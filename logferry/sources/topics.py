"""Topic records, read in batch or as a stream.

Two transports carry the same columns (``TOPIC_RECORD_SCHEMA``):

* ``KafkaEndpoint`` - Spark's Kafka source and sink, for deployments with brokers.
* ``TopicTable`` - a Parquet folder of topic records, optionally partitioned by ``topic``,
  read with Spark's file stream source.  It serves where no broker is reachable and as a
  durable replay log.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from logferry.functions.text import decode_utf8
from logferry.schemas import TOPIC_RECORD_COLUMNS, TOPIC_RECORD_SCHEMA

# Message headers, as Spark's Kafka source and sink have them.
HEADERS_TYPE = ArrayType(StructType([StructField("key", StringType()), StructField("value", BinaryType())]))


@dataclass(frozen=True)
class TopicTable:
    """A folder of topic records in Parquet; ``file_glob`` narrows which files belong to it."""

    path: str
    file_glob: str | None = None


@dataclass(frozen=True)
class KafkaEndpoint:
    """Brokers reached through Spark's Kafka connector; ``options`` pass through as ``kafka.*``."""

    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)

    def reader_options(self) -> dict[str, str]:
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        opts.update({k if k.startswith("kafka.") else f"kafka.{k}": v for k, v in self.options.items()})
        return opts


def subscription(topics: list[str] | None = None, pattern: str | None = None) -> Column:
    """Row filter for a subscription to a topic list or to a topic-name regex (case-sensitive).

    With neither, every topic is subscribed.
    """
    if topics is not None and pattern is not None:
        raise ValueError("subscribe to a list of topics or to a pattern, not both")
    if topics is not None:
        return F.col("topic").isin(list(topics))
    if pattern is not None:
        return F.col("topic").rlike(pattern)
    return F.lit(True)


def _kafka_subscribe(reader, topics: list[str] | None, pattern: str | None):
    if topics:
        return reader.option("subscribe", ",".join(topics))
    return reader.option("subscribePattern", pattern if pattern is not None else ".*")


def _table_reader(reader, table: TopicTable):
    reader = reader.schema(TOPIC_RECORD_SCHEMA)
    if table.file_glob:
        reader = reader.option("pathGlobFilter", table.file_glob)
    return reader


def read_topic_records(
    spark: SparkSession,
    source: TopicTable | KafkaEndpoint,
    topics: list[str] | None = None,
    pattern: str | None = None,
    headers: bool = False,
) -> DataFrame:
    """All records of a topic table (or a bounded Kafka read), with the fixed record schema.

    With ``headers`` their message headers follow in a column of that name.
    """
    columns = TOPIC_RECORD_COLUMNS + (["headers"] if headers else [])
    if isinstance(source, KafkaEndpoint):
        reader = _kafka_subscribe(spark.read.format("kafka").options(**source.reader_options()), topics, pattern)
        reader = reader.option("startingOffsets", "earliest").option("includeHeaders", headers)
        return reader.load().select(*columns)
    reader = _table_reader(spark.read, source)
    if headers:
        reader = reader.schema(StructType([*TOPIC_RECORD_SCHEMA.fields, StructField("headers", HEADERS_TYPE)]))
    df = reader.parquet(source.path).select(*columns)
    if topics is None and pattern is None:
        return df
    return df.where(subscription(topics, pattern))


def read_topic_stream(
    spark: SparkSession,
    source: TopicTable | KafkaEndpoint,
    topics: list[str] | None = None,
    pattern: str | None = None,
    starting: str = "earliest",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame of the records of the subscribed topics.

    On Kafka ``starting`` becomes ``startingOffsets``.  A topic table always lists its files
    from the start; routes that start at the newest record apply the saved start positions
    of ``logferry.streaming.positions`` on top.
    """
    if isinstance(source, KafkaEndpoint):
        reader = _kafka_subscribe(spark.readStream.format("kafka").options(**source.reader_options()), topics, pattern)
        reader = reader.option("startingOffsets", starting)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load().select(*TOPIC_RECORD_COLUMNS)
    reader = _table_reader(spark.readStream, source)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(source.path).select(*TOPIC_RECORD_COLUMNS)
    return df if topics is None and pattern is None else df.where(subscription(topics, pattern))


def decode_records(records: DataFrame) -> DataFrame:
    """Records with ``key`` and ``value`` decoded to text (invalid UTF-8 repaired)."""
    return records.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        decode_utf8("key").alias("key"),
        decode_utf8("value").alias("value"),
    )

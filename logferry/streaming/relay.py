"""Send the rows of several stores through one topic, and land each line where its layout belongs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.functions.text import decode_utf8
from logferry.operators.parse import payload_line_rows, with_fields
from logferry.plans.publishing import store_line_messages
from logferry.schemas import APP_LOG_COLUMNS, LOG_RECORD_COLUMNS
from logferry.sinks.topics import TopicSettings, publish
from logferry.sources.topics import KafkaEndpoint, TopicTable, read_topic_records, read_topic_stream
from logferry.streaming.consumers import topic_to_layouts


def relay_stores(
    spark: SparkSession, lines: DataFrame, cells: DataFrame, rows: DataFrame, endpoint: TopicTable | KafkaEndpoint,
    settings: TopicSettings, keys: tuple[str, str, str], database: str, root: str,
) -> DataFrame:
    """Publish log lines, keyed rows and warehouse rows to ``settings.topic``, then consume them.

    Seven-field lines land in the table ``records`` of the database, eleven-field lines in
    ``events`` and all others in the folder ``root/quarantine``.  ``keys`` are the message keys of
    the three sources.  ``endpoint`` carries the connection settings to both ends of the topic; a
    second run takes only what is new there.  Returns every line of the topic: its ``source`` (message
    key), ``target`` and ``fields``.
    """
    publish(spark, store_line_messages(lines, cells, rows, settings.topic, keys), endpoint, settings)
    tables = [(database, "records", LOG_RECORD_COLUMNS), (database, "events", APP_LOG_COLUMNS)]
    stream = read_topic_stream(spark, endpoint, topics=[settings.topic])
    topic_to_layouts(spark, stream, tables, f"{root}/quarantine", f"{root}/checkpoint", f"{root}/{database}.db")
    consumed = with_fields(payload_line_rows(read_topic_records(spark, endpoint, topics=[settings.topic]), keep=["key"]))
    place = F.when(F.col("n_fields") == 7, "records").when(F.col("n_fields") == 11, "events").otherwise("quarantine")
    return consumed.select(decode_utf8("key").alias("source"), place.alias("target"), "fields")

import os

import pytest
from pyspark.sql import functions as F

from logferry import cli, jobs
from logferry.sources.files import is_folder, read_text_lines
from logferry.sources.topics import read_topic_records


def test_lines_end_at_line_feeds_only(spark, tmp_root):
    path = f"{tmp_root}/carriage.log"
    with open(path, "wb") as f:
        f.write(b"a\rb\nc\r\n\n\rd")
    assert [r.value for r in read_text_lines(spark, path).collect()] == ["a\rb", "c\r", "", "\rd"]


def test_topic_source_takes_a_folder_of_parts_on_any_file_system(spark, tmp_root, monkeypatch):
    folder = f"{tmp_root}/parts"
    rows = spark.range(40).select(
        F.lit(None).cast("binary").alias("key"), F.lit(b"x").alias("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    rows.repartition(4).write.parquet(f"{folder}/topic_records.parquet")
    monkeypatch.setattr(os.path, "isdir", lambda _: False)  # as the driver's disk says of a cluster path
    assert is_folder(spark, f"{folder}/topic_records.parquet")
    assert read_topic_records(spark, jobs.topic_source(spark, folder)).count() == 40


def test_kafka_settings_reach_the_reader():
    args = cli.build_parser().parse_args(
        "consume --routes r --keyed-root k --archive-root a --checkpoint-root c --bootstrap-servers b:9 --max-offsets 5"
        " --kafka-option security.protocol=SASL_SSL --kafka-option sasl.jaas.config=a=b".split()
    )
    options = cli._source(args).reader_options()
    assert options["kafka.security.protocol"] == "SASL_SSL" and options["kafka.sasl.jaas.config"] == "a=b"

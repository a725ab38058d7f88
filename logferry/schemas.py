"""Schemas and column layouts shared by every route."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a topic record, as Spark's Kafka source delivers them.
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
TOPIC_RECORD_COLUMNS = [f.name for f in TOPIC_RECORD_SCHEMA.fields]

# Default record layout: seven positional fields.
LOG_RECORD_COLUMNS = [f"logC{i}" for i in range(7)]

# The declared warehouse layout of eleven log columns, in table order.
APP_LOG_COLUMNS = [
    "LogDate",
    "LogLevel",
    "LogMessage",
    "LogProcessId",
    "LogMachineName",
    "LogUser",
    "LogAppUser",
    "LogDomaine",
    "LogOperation",
    "LogType",
    "LogGuid",
]

# Qualifiers of the seven record fields in a keyed table.
KEYED_QUALIFIERS = [f"LogC{i}" for i in range(7)]
DEFAULT_FAMILY = "cf"

# Stored cell of a keyed table.  ``ts_ms`` is the cell time; ``version`` orders writes that
# share a millisecond: full-precision time, then where the write came from.
VERSION_TYPE = T.StructType(
    [
        T.StructField("ts_us", T.LongType()),
        T.StructField("origin", T.StringType()),
        T.StructField("part", T.IntegerType()),
        T.StructField("seq", T.LongType()),
        T.StructField("pos", T.IntegerType()),
    ]
)
KEYED_CELL_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("qualifier", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("version", VERSION_TYPE),
    ]
)


def string_schema(columns: list[str]) -> T.StructType:
    """A schema of nullable string columns, in the given order."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])

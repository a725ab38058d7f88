"""Analytics over topic records: offsets, commits, lag, ordering, resends, load and volume.

Rows that share topic, partition and offset are copies of one record (a re-read).  Jobs
that count records collapse copies with an aggregation keyed on the full record id, which
spreads evenly even when one partition or key is hot.  Only the columns a job needs are
projected before a shuffle, so payload bytes move only where the result depends on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logferry.functions.render import trace_line
from logferry.functions.text import (
    bad_utf8_sequences,
    decode_utf8,
    is_valid_record,
    payload_lines,
    row_key,
    split_fields,
    utc_hour,
)
from logferry.operators.common import broadcast_if_bounded
from logferry.operators.ordered import max_before, next_value, place_in_order

PARTITION = ["topic", "partition"]
RECORD_ID = ["topic", "partition", "offset"]
LONG_MIN = -(1 << 63)


def distinct_records(records: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (topic, partition, offset) with the given columns."""
    cols = RECORD_ID + [c for c in columns if c not in RECORD_ID]
    return records.select(*cols).dropDuplicates(RECORD_ID)


def partition_offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: distinct records, first/last offset, end offset, earliest/latest time."""
    stats = records.groupBy(*PARTITION).agg(
        F.count_distinct("offset").alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return stats.select(
        *PARTITION,
        F.col("records").cast("long"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") + 1).alias("end_offset"),
        "first_ts",
        "last_ts",
    )


def partition_offset_gaps(records: DataFrame, width: int | None = None) -> DataFrame:
    """Runs of missing offsets strictly between present offsets of each partition."""
    kwargs = {"width": width} if width else {}
    nxt = next_value(records.select(*RECORD_ID), PARTITION, "offset", "next_offset", **kwargs)
    return nxt.where(F.col("next_offset") > F.col("offset") + 1).select(
        *PARTITION,
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("next_offset") - 1).alias("gap_end"),
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Each group's current position per topic partition: the commit with the greatest time,
    then the greatest offset."""
    latest = commits.groupBy("group_id", *PARTITION).agg(
        F.max(F.struct("commit_ts", "committed_offset")).alias("c")
    )
    return latest.select("group_id", *PARTITION, F.col("c.committed_offset").alias("committed_offset"), F.col("c.commit_ts").alias("commit_ts"))


def commit_rewinds(commits: DataFrame, width_us: int = 3_600_000_000) -> DataFrame:
    """Commits that move a group's position backwards: resets and replays.

    Per (group, topic, partition), a commit rewinds when its offset is lower than the highest
    offset committed at a strictly earlier time.  Repeated commits count once.  The highest
    earlier offset comes from the bucketed helper keyed on commit time (``width_us`` per
    bucket), so a long commit history is never windowed in one task.
    """
    group = ["group_id", *PARTITION]
    distinct = commits.select(*group, "commit_ts", "committed_offset").distinct()
    per_time = distinct.groupBy(*group, "commit_ts").agg(F.max("committed_offset").alias("top")).withColumn(
        "at_us", F.unix_micros("commit_ts")
    )
    marked = max_before(per_time, group, "at_us", "top", "highest_before", width=width_us)
    return (
        distinct.join(marked.select(*group, "commit_ts", "highest_before"), [*group, "commit_ts"])
        .where(F.col("committed_offset") < F.col("highest_before"))
        .select(
            *group,
            "commit_ts",
            "committed_offset",
            "highest_before",
            (F.col("highest_before") - F.col("committed_offset")).alias("rewound_by"),
        )
    )


def route_partitions(routes: DataFrame, specs: DataFrame, modes: tuple[int, ...] = (0, 1, 2, 3)) -> DataFrame:
    """Every (group, topic, partition) a configured route reads, with its start flag.

    Both inputs are configuration tables; partitions come from each topic's partition count.
    """
    active = routes.where(F.col("mode").isin(list(modes))).select(
        "group_id", "start_earliest", F.explode("topics").alias("topic")
    )
    spec = broadcast_if_bounded(specs.select("topic", "partitions"))
    return active.join(spec, "topic").select(
        "group_id",
        "topic",
        F.explode(F.sequence(F.lit(0), F.col("partitions") - 1)).alias("partition"),
        "start_earliest",
    )


def group_positions(routes: DataFrame, specs: DataFrame, commits: DataFrame) -> DataFrame:
    """Route partitions with the group's latest committed offset (NULL when never committed)."""
    parts = route_partitions(routes, specs)
    latest = latest_commits(commits).select("group_id", *PARTITION, F.col("committed_offset").alias("committed"))
    return parts.join(latest, ["group_id", *PARTITION], "left")


def _readers(routes: DataFrame, specs: DataFrame, commits: DataFrame) -> DataFrame:
    """Route partitions with their committed offset and ``from_offset``, where the group reads on.

    Without a commit a group reads everything if it starts at the oldest record, else nothing
    (NULL).
    """
    threshold = F.when(F.col("committed").isNotNull(), F.col("committed")).when(
        F.col("start_earliest"), F.lit(LONG_MIN)
    )
    return group_positions(routes, specs, commits).withColumn("from_offset", threshold)


def records_from(offsets: DataFrame, starts: DataFrame) -> DataFrame:
    """For each distinct start of a partition, the ``records`` at or after it and the ``oldest`` time.

    ``offsets`` has one row per record (topic, partition, offset, timestamp); ``starts`` names
    offsets (topic, partition, from_offset), a few per partition.  A record counts once, at the
    greatest start that does not exceed its offset, and the counts are then summed from the
    highest start down: the work does not grow with the number of starts times the records.
    """
    place = [*PARTITION, "from_offset"]
    distinct = starts.where(F.col("from_offset").isNotNull()).select(*place).distinct()
    levels = distinct.groupBy(*PARTITION).agg(F.collect_list("from_offset").alias("levels"))
    level = F.array_max(F.filter("levels", lambda start: start <= F.col("offset")))
    counted = (
        offsets.join(levels, PARTITION)
        .select(*PARTITION, level.alias("from_offset"), "timestamp")
        .groupBy(*place)
        .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("first"))
    )
    upward = Window.partitionBy(*PARTITION).orderBy(F.desc("from_offset")).rowsBetween(Window.unboundedPreceding, 0)
    return distinct.join(counted, place, "left").select(
        *place,
        F.coalesce(F.sum("n").over(upward), F.lit(0)).cast("long").alias("records"),
        F.min("first").over(upward).alias("oldest"),
    )


def consumer_lag(routes: DataFrame, specs: DataFrame, commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per group and partition: committed offset, end offset and distinct records not yet read."""
    readers = _readers(routes, specs, commits)
    offsets = distinct_records(records, ["timestamp"])
    ends = records.groupBy(*PARTITION).agg((F.max("offset") + 1).alias("end_offset"))
    return (
        readers.join(ends, PARTITION, "left")
        .join(records_from(offsets, readers), [*PARTITION, "from_offset"], "left")
        .select(
            "group_id",
            "topic",
            "partition",
            "committed",
            "end_offset",
            F.coalesce("records", F.lit(0)).cast("long").alias("pending"),
        )
    )


def consumer_time_lag(routes: DataFrame, specs: DataFrame, commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per group and partition: unread records, the time of the oldest unread record, the time of
    the newest record, and how far behind the group is in time (microseconds; NULL when nothing
    is unread).  Unread is as in ``consumer_lag``."""
    readers = _readers(routes, specs, commits)
    newest = records.groupBy(*PARTITION).agg(F.max("timestamp").alias("newest_ts"))
    unread = records_from(distinct_records(records, ["timestamp"]), readers)
    return (
        readers.join(newest, PARTITION, "left")
        .join(unread, [*PARTITION, "from_offset"], "left")
        .select(
            "group_id",
            "topic",
            "partition",
            F.coalesce("records", F.lit(0)).cast("long").alias("pending"),
            F.col("oldest").alias("oldest_unread_ts"),
            "newest_ts",
            (F.unix_micros("newest_ts") - F.unix_micros("oldest")).alias("lag_us"),
        )
    )


def retention_cut(records: DataFrame, cut: str) -> DataFrame:
    """What dropping records older than ``cut`` (a UTC time) takes from the start of each partition.

    A partition loses the records before its first one, by offset, that is timed at or after the
    cut; older records behind that one stay.  ``start_offset`` is where the partition then
    begins: its end offset when nothing stays.  Nothing is deleted.
    """
    cut_time = F.lit(f"{cut}+00:00").cast("timestamp")
    starts = records.groupBy(*PARTITION).agg(
        F.coalesce(F.min(F.when(F.col("timestamp") >= cut_time, F.col("offset"))), F.max("offset") + 1).alias("from_offset")
    )
    offsets = distinct_records(records, ["timestamp"])
    totals = offsets.groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("total"))
    return (
        totals.join(records_from(offsets, starts), PARTITION)
        .select(*PARTITION, (F.col("total") - F.col("records")).alias("removed"), F.col("from_offset").alias("start_offset"))
    )


def renumbered(records: DataFrame) -> DataFrame:
    """Each record once, with the offsets of every partition running 0, 1, 2, ... in their old order."""
    placed = place_in_order(records, PARTITION, "offset", "new_offset")
    return placed.select([F.col("new_offset").alias(c) if c == "offset" else F.col(c) for c in records.columns])


def translated_positions(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Each group's committed position, and the same place once the records are ``renumbered``."""
    latest = latest_commits(commits).select("group_id", *PARTITION, F.col("committed_offset").alias("from_offset"))
    offsets = distinct_records(records, ["timestamp"])
    totals = offsets.groupBy(*PARTITION).agg(F.count(F.lit(1)).alias("total"))
    unread = records_from(offsets, latest)
    return (
        latest.join(unread, [*PARTITION, "from_offset"], "left")
        .join(totals, PARTITION, "left")
        .select(
            "group_id",
            *PARTITION,
            F.col("from_offset").alias("old_position"),
            F.coalesce(F.col("total") - F.col("records"), F.lit(0)).cast("long").alias("new_position"),
        )
    )


def out_of_order_records(records: DataFrame, width: int | None = None) -> DataFrame:
    """Records whose time is earlier than that of some lower offset, with the lateness in µs."""
    kwargs = {"width": width} if width else {}
    marked = max_before(records.select(*RECORD_ID, "timestamp"), PARTITION, "offset", "timestamp", "latest_before", **kwargs)
    return marked.where(F.col("latest_before") > F.col("timestamp")).select(
        *RECORD_ID,
        "timestamp",
        (F.unix_micros("latest_before") - F.unix_micros("timestamp")).alias("lateness_us"),
    )


def _content_digest() -> list:
    """Key and value compared through fixed-size digests (SHA-256 and length), NULL key apart."""
    return [
        F.col("key").isNull().alias("k_null"),
        F.sha2(F.coalesce(F.col("key"), F.lit(b"").cast("binary")), 256).alias("k_sha"),
        F.octet_length("value").alias("v_len"),
        F.sha2(F.col("value"), 256).alias("v_sha"),
    ]


def resent_messages(records: DataFrame) -> DataFrame:
    """Records that repeat an earlier record's key and value in the same partition.

    Payloads are reduced to digests before any shuffle.  Groups of equal content are found
    with a combinable aggregation, then joined back on the digest; a hot message repeated many
    times is one skewed join key, which adaptive execution splits.
    """
    digest_cols = ["k_null", "k_sha", "v_len", "v_sha"]
    staged = records.where(F.col("value").isNotNull()).select(*RECORD_ID, *_content_digest())
    groups = staged.groupBy(*PARTITION, *digest_cols).agg(
        F.count_distinct("offset").alias("copies"), F.min("offset").alias("first_offset")
    ).where(F.col("copies") > 1)
    matched = staged.join(groups, [*PARTITION, *digest_cols]).where(F.col("offset") > F.col("first_offset"))
    return matched.select(*RECORD_ID, "first_offset", F.col("copies").cast("long")).dropDuplicates(RECORD_ID)


def partition_load(records: DataFrame) -> DataFrame:
    """Per partition: records, keyed records, distinct keys, the most frequent key and its share."""
    distinct = distinct_records(records, ["key"])
    per_key = distinct.groupBy(*PARTITION, "key").agg(F.count(F.lit(1)).alias("n"))
    keyed = F.col("key").isNotNull()
    stats = per_key.groupBy(*PARTITION).agg(
        F.sum("n").alias("records"),
        F.sum(F.when(keyed, F.col("n")).otherwise(0)).alias("keyed"),
        F.count(F.when(keyed, 1)).alias("distinct_keys"),
        F.min(F.when(keyed, F.struct((-F.col("n")).alias("neg_n"), F.col("key").alias("key")))).alias("top"),
    )
    return stats.select(
        *PARTITION,
        F.col("records").cast("long"),
        F.col("keyed").cast("long"),
        F.col("distinct_keys").cast("long"),
        decode_utf8(F.col("top.key")).alias("top_key"),
        F.coalesce(-F.col("top.neg_n") / F.col("records"), F.lit(0.0)).cast("double").alias("top_share"),
    )


def key_activity(records: DataFrame) -> DataFrame:
    """Per topic and message key: records, partitions used, and first and last record time.

    Copies of a record count once.  Keys are grouped by their bytes and shown decoded; unkeyed
    records form one group with a NULL key.  Combinable aggregations only, so a hot key costs
    one row per task before the shuffle.
    """
    distinct = distinct_records(records, ["key", "timestamp"])
    stats = distinct.groupBy("topic", "key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("partition").alias("partitions"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    return stats.select(
        "topic",
        decode_utf8("key").alias("key"),
        F.col("records").cast("long"),
        F.col("partitions").cast("long"),
        "first_ts",
        "last_ts",
    )


def topic_hourly_volume(records: DataFrame) -> DataFrame:
    """Per topic and UTC hour: records, NULL payloads, key+value bytes and the largest payload."""
    sized = records.select(
        *RECORD_ID,
        utc_hour("timestamp").alias("hour"),
        F.octet_length("value").alias("v_len"),
        F.octet_length("key").alias("k_len"),
    ).dropDuplicates(RECORD_ID)
    return sized.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count(F.when(F.col("v_len").isNull(), 1)).cast("long").alias("null_values"),
        F.sum(F.coalesce("k_len", F.lit(0)) + F.coalesce("v_len", F.lit(0))).cast("long").alias("bytes"),
        F.coalesce(F.max("v_len"), F.lit(0)).cast("long").alias("max_value_bytes"),
    )


def invalid_utf8_records(records: DataFrame) -> DataFrame:
    """One row per record and field whose bytes are not valid UTF-8, with the bad sequences."""
    fields = F.array(
        F.struct(F.lit("key").alias("field"), bad_utf8_sequences("key").alias("bad_sequences")),
        F.struct(F.lit("value").alias("field"), bad_utf8_sequences("value").alias("bad_sequences")),
    )
    per_field = records.select(*RECORD_ID, F.inline(fields))
    return per_field.where(F.col("bad_sequences") > 0).dropDuplicates(RECORD_ID + ["field"])


def _lines_of_value():
    return payload_lines(decode_utf8("value"))


def malformed_line_counts(records: DataFrame, arity: int = 7) -> DataFrame:
    """Per topic: records, NULL payloads, lines, valid and malformed lines.

    Lines are exploded with ``posexplode_outer`` so the whole count stays in generated code; a
    record without lines still gives one row (position NULL), which counts the record.
    """
    lines = records.select(
        "topic",
        F.col("value").isNull().alias("is_null"),
        F.posexplode_outer(_lines_of_value()).alias("pos", "line"),
    )
    first = F.col("pos").isNull() | (F.col("pos") == F.lit(0))
    stats = lines.groupBy("topic").agg(
        F.count(F.when(first, 1)).cast("long").alias("records"),
        F.count(F.when(first & F.col("is_null"), 1)).cast("long").alias("null_payloads"),
        F.count("pos").cast("long").alias("lines"),
        F.count(F.when(F.col("pos").isNotNull() & is_valid_record(split_fields("line"), arity), 1)).cast("long").alias("valid"),
    )
    return stats.select("topic", "records", "null_payloads", "lines", "valid", (F.col("lines") - F.col("valid")).alias("malformed"))


def approx_distinct_row_keys(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per topic, a HyperLogLog++ estimate of distinct content row keys of valid lines."""
    fields = F.transform(_lines_of_value(), lambda l: split_fields(l))
    keys = F.transform(F.filter(fields, lambda f: is_valid_record(f)), lambda f: row_key(f))
    exploded = records.select("topic", F.explode_outer(keys).alias("row_key"))
    return exploded.groupBy("topic").agg(F.approx_count_distinct("row_key", rsd).cast("double").alias("row_keys_est"))


def approx_payload_size_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per topic, approximate p50/p90/p99 of payload byte size (values present in the data)."""
    sized = records.where(F.col("value").isNotNull()).select("topic", F.octet_length("value").alias("size"))
    q = sized.groupBy("topic").agg(F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("topic", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def replay_dedup(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): copies from a re-read collapse to one record."""
    return distinct_records(records, ["key", "value", "timestamp", "timestampType"])


def record_trace_lines(records: DataFrame) -> DataFrame:
    """Every record as ``offset = N, key = K, value = V`` (decoded; NULL written ``null``)."""
    return records.select(
        "topic", "partition", trace_line("offset", decode_utf8("key"), decode_utf8("value")).alias("line")
    )

"""Consumer groups whose positions stand in a commit log that everyone can read.

A run takes every group from its committed position to the end of its topics, in steps.  A step is
a range of offsets per partition, written down before its records are delivered and committed
after that.  A run that follows a failure repeats the open step as it was, and as each step has a
place of its own in its target, it replaces what it had written.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.operators.topics import PARTITION, distinct_records, latest_commits, records_from
from logferry.sources.topics import TopicTable, read_topic_records
from logferry.streaming.groups import configured_groups, partition_bounds
from logferry.streaming.routes import RouteRoots, deliver, ensure_target

COMMIT_SCHEMA = "group_id string, topic string, partition int, committed_offset bigint, commit_ts timestamp, metadata string"
RANGE_SCHEMA = "topic string, partition int, from_offset bigint, until_offset bigint"

#: (topic, partition) to an offset
Positions = dict[tuple[str, int], int]


def read_commits(spark: SparkSession, log: str) -> DataFrame:
    """All commits of a commit log: a folder of Parquet files, at any depth."""
    return spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(log)


def records_between(spark: SparkSession, source: TopicTable, ranges: list[tuple[str, int, int, int]]) -> DataFrame:
    """The records of some offset ranges (topic, partition, first, end)."""
    records = read_topic_records(spark, source, topics=sorted({r[0] for r in ranges}))
    records = records.where(F.col("offset").between(min(r[2] for r in ranges), max(r[3] for r in ranges) - 1))
    inside = F.broadcast(spark.createDataFrame(ranges, RANGE_SCHEMA))
    inside = records.join(inside, PARTITION).where("offset >= from_offset and offset < until_offset")
    return inside.select(records.columns)


class GroupLog:
    """One group's part of the commit log, and the steps that it has planned."""

    def __init__(self, spark: SparkSession, group: str, log: str, state: str, newest: dt.datetime | None, finished: int):
        self.spark, self.group, self.newest = spark, group, newest
        self.commits, self.steps = f"{log}/{quote(group, safe='')}", f"{state}/{quote(group, safe='')}/steps"
        self.step = finished + 1

    def commit(self, positions: Positions, name: str) -> None:
        """Store positions under ``name``, later than any commit before."""
        now = dt.datetime.now(dt.timezone.utc)
        self.newest = max(now, self.newest + dt.timedelta(microseconds=1)) if self.newest else now
        rows = [(self.group, topic, partition, offset, self.newest, name) for (topic, partition), offset in positions.items()]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{self.commits}/{name}")

    def plan(self, ranges: list[tuple[str, int, int, int]]) -> list[tuple[str, int, int, int]]:
        """The ranges of the current step: those written down by an earlier run, if it got so far."""
        path = f"{self.steps}/{self.step}"
        try:
            return [tuple(r) for r in self.spark.read.schema(RANGE_SCHEMA).parquet(path).collect()]
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
        if ranges:
            self.spark.createDataFrame(ranges, RANGE_SCHEMA).coalesce(1).write.parquet(path)
        return ranges


def consume_and_commit(
    spark: SparkSession, source: TopicTable, routes: DataFrame, log: str, roots: RouteRoots,
    max_offsets: int | None = None, parallelism: int = 4,
) -> DataFrame:
    """Run every configured group from its committed position to the end of its topics.

    Without a commit, a group starts at a partition's oldest record or after its newest one, as
    configured; that start is committed first.  ``max_offsets`` limits how many offsets of each
    partition a step takes in.  Only one run at a time may use a group.

    Returns one row per group and present partition: ``consumed`` records and the group's
    ``committed_offset`` after the run.  A group that fails raises its error once the others are done.
    """
    groups = configured_groups(routes)
    bounds = partition_bounds(spark, source, [t for r in groups for t in r["topics"]]).collect()
    steps = F.max(F.regexp_extract("metadata", r"^step-(\d+)$", 1).try_cast("int"))
    commits = read_commits(spark, log)
    latest = latest_commits(commits).collect()
    last = {r[0]: (r[1], r[2] or 0) for r in commits.groupBy("group_id").agg(F.max("commit_ts"), steps).collect()}
    ends = {(r["topic"], r["partition"]): r["from_offset"] for r in bounds}
    starts: dict[str, Positions] = {}
    creating = Lock()

    def run(r) -> list[tuple]:
        group, mine = r["group_id"], [b for b in bounds if b["topic"] in r["topics"]]
        newest, finished = last.get(group, (None, 0))
        newest = newest.astimezone(dt.timezone.utc) if newest else None
        own = GroupLog(spark, group, log, roots.checkpoint_root, newest, finished)
        known = {(c["topic"], c["partition"]): c["committed_offset"] for c in latest if c["group_id"] == group}
        at = {(b["topic"], b["partition"]): b["first_offset"] if r["start_earliest"] else b["from_offset"] for b in mine}
        if new := {place: offset for place, offset in at.items() if place not in known}:
            own.commit(new, f"start-{own.step}")
        at = {place: known.get(place, offset) for place, offset in at.items()}
        starts[group] = dict(at)
        with creating:
            ensure_target(spark, r, roots)
        while True:
            open_ranges = [(*p, o, min(ends[p], o + max_offsets) if max_offsets else ends[p]) for p, o in at.items() if o < ends[p]]
            ranges = own.plan(open_ranges)
            if not ranges:
                break
            deliver(spark, records_between(spark, source, ranges), r, roots, f"{quote(group, safe='')}-{own.step}")
            reached = {(topic, partition): until for topic, partition, _, until in ranges}
            own.commit(reached, f"step-{own.step}")
            at |= reached
            own.step += 1
        return [(group, *place, starts[group][place], offset) for place, offset in at.items()]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        moved = [row for rows in pool.map(run, groups) for row in rows]
    positions = spark.createDataFrame(moved, "group_id string, topic string, partition int, from_offset bigint, committed_offset bigint")
    until = F.broadcast(spark.createDataFrame([(*p, end) for p, end in ends.items()], "topic string, partition int, end bigint"))
    present = distinct_records(read_topic_records(spark, source), ["timestamp"]).join(until, PARTITION).where("offset < end")
    read = records_from(present, positions)
    return positions.join(read, [*PARTITION, "from_offset"], "left").select(
        "group_id", *PARTITION, F.coalesce("records", F.lit(0)).cast("long").alias("consumed"), "committed_offset"
    )

"""Token ids of a corpus as compressed shards, each a wavelet matrix.

A shard is one row of the store: consecutive documents in id order, their lengths, and all their
token ids as one wavelet matrix (``logferry.llm.wavelet``).  Spark writes the rows, so a store
may lie wherever Spark can write and a task that is lost leaves nothing half done.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logferry.llm.tokens import encoder
from logferry.llm.wavelet import WaveletMatrix

SHARD_TYPE = "part int, shard int, n_tokens long, ids array<long>, lengths array<long>, tokens binary"


def write_tokens(
    documents: DataFrame, path: str, vocabulary: str, *, id_col: str = "doc_id", text_col: str = "text",
    end_id: int = 0, shard_tokens: int = 2_000_000,
) -> None:
    """Encodes every document, appends ``end_id`` and writes the shards to the new folder ``path``.

    Documents are ordered by id over the whole store, NULL ids first.  A NULL or empty text is
    its end id alone.  A shard ends with the document that fills it.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part = encoder(vocabulary), TaskContext.get().partitionId()
        end, shard, ids, held = end_id.to_bytes(4, "little"), 0, [], []

        def close() -> pa.RecordBatch:
            values = np.frombuffer(b"".join(held), "<u4")
            small = values.astype(np.uint16) if values.max() < 1 << 16 else values
            row = [part, shard, len(values), ids, [len(x) // 4 for x in held], WaveletMatrix.of(small).dumps()]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], [c.split()[0] for c in SHARD_TYPE.split(", ")])

        size = 0
        for batch in batches:
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids.append(doc)
                held.append(encode.ids(text.as_py()) + end)
                size += len(held[-1]) // 4
                if size >= shard_tokens:
                    yield close()
                    shard, size, ids, held = shard + 1, 0, [], []
        if held:
            yield close()

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = max(1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id")
    ordered.mapInArrow(shards, SHARD_TYPE).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a store: ``id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and the token ids as little-endian unsigned 32-bit integers (``ids``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, docs, lengths, tokens in zip(*(batch.column(c) for c in ("start", "ids", "lengths", "tokens"))):
                data = WaveletMatrix.loads(tokens.as_py()).values().astype("<u4", copy=False).tobytes()
                ends = np.cumsum(lengths.values.to_numpy())
                begins = ends - lengths.values.to_numpy()
                yield pa.RecordBatch.from_pydict({
                    "id": docs.values,
                    "start": begins + start.as_py(),
                    "n_tokens": ends - begins,
                    "ids": pa.array([data[4 * a : 4 * b] for a, b in zip(begins, ends)], pa.binary()),
                })

    shards = _with_starts(spark.read.schema(SHARD_TYPE).parquet(path))
    return shards.select("start", "ids", "lengths", "tokens").mapInArrow(run, "id long, start long, n_tokens long, ids binary")


def _with_starts(shards: DataFrame) -> DataFrame:
    """Adds to each shard the number of tokens before it, from the sizes alone: within a part by
    its shards, and over the parts by one short row each."""
    sizes = shards.select("part", "shard", "n_tokens")
    before = (Window.unboundedPreceding, -1)
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("shard").rowsBetween(*before))
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    over = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*before)), F.lit(0)).alias("parts_before"))
    starts = sizes.select("part", "shard", F.coalesce(within, F.lit(0)).alias("shards_before")).join(over, "part")
    starts = starts.select("part", "shard", (F.col("parts_before") + F.col("shards_before")).alias("start"))
    return shards.join(starts, ["part", "shard"])


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Where a token occurs: ``id`` and ``at`` (its place in the document), straight from the
    shards' rank and select structures, without decoding the other tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, lengths, tokens in zip(*(batch.column(c) for c in ("ids", "lengths", "tokens"))):
                at = WaveletMatrix.loads(tokens.as_py()).occurrences(token)
                ends = np.cumsum(lengths.values.to_numpy())
                doc = np.searchsorted(ends, at, side="right")
                begins = ends - lengths.values.to_numpy()
                yield pa.RecordBatch.from_pydict({"id": docs.values.take(pa.array(doc)), "at": at - begins[doc]})

    return spark.read.schema(SHARD_TYPE).parquet(path).select("ids", "lengths", "tokens").mapInArrow(run, "id long, at long")

"""Corpus jobs over a folder of input tables, one function per job.

Each takes a session and the folder that holds ``documents``, ``benchmark``, ``embeddings``,
``labels`` and ``conversations`` (one Parquet file or folder each) and returns a DataFrame with
one row per document, piece or query.  Vocabulary files lie in the folder that the environment
variable ``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logferry.llm import decontaminate, licenses, lines, neighbours, packing, quality, ranking, simhash, substrings, token_store
from logferry.workspace import new_run_dir, shared_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table; also makes sure that checkpoints have a shared folder."""
    shared_root(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the smallest document id of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many lie in a benchmark passage of ten words, and whose."""
    hits = decontaminate.benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"), n=10)
    return hits.select(
        F.col("id").alias("doc_id"),
        "n_words",
        decontaminate.n_hit().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("starts") > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Every document's pieces packed into sequences of 4096 tokens."""
    path = vocabulary_path or vocabulary("word_bpe_49k.json")
    return packing.pack_documents(table(spark, folder, "documents"), path, size=4096, end_id=1).withColumnRenamed("id", "doc_id")


def stored_tokens(spark: SparkSession, folder: str, vocabulary_path: str | None = None) -> DataFrame:
    """Writes all documents' token ids to a token store and reports what reading it back gives."""
    path = f"{new_run_dir(spark, 'tokens')}/store"
    token_store.write_tokens(table(spark, folder, "documents"), path, vocabulary_path or vocabulary("byte_bpe_50k.json"), end_id=0)
    read = token_store.read_tokens(spark, path)
    return read.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def line_spread_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that ten or more sources share."""
    cleaned = lines.remove_boilerplate(table(spark, folder, "documents"), min_sites=10, removed_col="n_removed")
    return cleaned.select("doc_id", "n_removed", "text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score and whether it is good enough to keep."""
    documents = table(spark, folder, "documents")
    model = quality.fit(documents, quality.good_labels(table(spark, folder, "labels")))
    scores = quality.score(documents, model)
    return scores.select(F.col("id").alias("doc_id"), "evidence", "score", (F.col("score") >= 0.5).alias("keep"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document states."""
    return licenses.scan(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors nearest to each one whose id is divisible by 50."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    found = ranking.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"), k=10)
    return found.withColumnsRenamed({"item": "item_id", "id": "doc_id"})


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 or more words that stand somewhere before."""
    return substrings.remove_repeats(table(spark, folder, "documents"), window=20).withColumnRenamed("id", "doc_id")


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per document, from ``periodic.collapse_runs``: how many runs it has, the longest one, and
    checksums of all its runs and of the text that stays."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = collapsed.select("id", F.size("runs").cast("long").alias("n_runs"), longest.alias("best"), F.array_join(lines, "").alias("lines"), "text")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_runs",
        (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )

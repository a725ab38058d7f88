"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, what the stage before it kept, and the folder of input tables
(``labels`` and ``benchmark`` are read from it).  ``run`` applies them in order and writes each
stage's result, so that a later stage never repeats an earlier one.

The filtering stages judge every row by its own text, so repeated ids lose nothing; rows that share
both id and text are one document, which stays or goes as a whole.  Rows with a NULL id pass them
unchanged.  A NULL text counts as empty.  Empty tables give empty results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logferry.llm import decontaminate, lines, packing, quality, simhash
from logferry.llm.jobs import table, vocabulary
from logferry.workspace import new_run_dir, shared_root


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    shared_root(spark)
    return quality.keep_good(docs, quality.good_labels(table(spark, sf_dir, "labels")))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more sources share."""
    shared_root(spark)
    return lines.remove_boilerplate(docs, min_sites=10)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    shared_root(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontaminate.drop_contaminated(docs, table(spark, sf_dir, "benchmark"), n=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their places in sequences of 4096 tokens."""
    shared_root(spark)
    return packing.pack_documents(docs, vocabulary("word_bpe_49k.json"), size=4096).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", remove_shared_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's ``documents``."""
    docs, folder = table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs

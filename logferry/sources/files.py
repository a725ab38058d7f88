"""Text log files, one row per line, and what kind of thing a path names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the file system that Spark reads it from."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return files.getFileStatus(location).isDirectory()


def read_text_lines(spark: SparkSession, path: str, with_path: bool = False) -> DataFrame:
    """Every line of the files under ``path`` as ``value``; blank lines are rows, nothing is trimmed.

    Lines end at LF; a CR stays in the line.  With ``with_path`` the source file is kept as ``path``.
    """
    df = spark.read.option("lineSep", "\n").text(path)
    if with_path:
        return df.selectExpr("_metadata.file_path AS path", "value")
    return df.select("value")

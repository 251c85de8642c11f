"""Readers for recorded tables stored as Parquet, one dataset per table name in a folder.

Reading through ``spark.read.parquet`` keeps column pruning and filter pushdown: a job that
needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def readings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sensor readings: ``seq bigint, id string, ts bigint, vc int, proc_time timestamp``."""
    return read_table(spark, folder, "readings")


def reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed raw lines: ``seq bigint, proc_time timestamp, file string, value string``."""
    return read_table(spark, folder, "reading_lines")


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of text files: ``line_id bigint, path string, line_no int, value string``."""
    return read_table(spark, folder, "text_lines")


def topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded topic records in the topic source's schema (key, value, topic, partition, ...)."""
    return read_table(spark, folder, "topic_records")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Document collection: ``doc_id bigint, text string, lang string, source string, n_chars``."""
    return read_table(spark, folder, "documents")

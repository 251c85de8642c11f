"""Text file input: lines of files as a table, as a bounded stream and as an unbounded stream.

Lines are split at LF only, so a CR before the LF stays part of the line; every line carries the
path of its file.  Spark's text source has no line numbers: jobs whose results depend on line
order within a file need input that carries its own order column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_SEPARATOR = "\n"
BYTE_ORDER_MARK = "\ufeff"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``path, value`` for every line of the files under ``path`` (a file, folder or glob)."""
    return (spark.read.option("lineSep", LINE_SEPARATOR).text(path)
            .select(F.col("_metadata.file_path").alias("path"), "value"))


def marked_first_lines(spark: SparkSession, path: str) -> DataFrame:
    """``path, value``: the first lines of the files that start with a byte-order mark, without it.

    Spark's text reader drops the mark, so such a file is three bytes longer than its lines (two, if
    its last line has no line feed).
    """
    lines = spark.read.option("lineSep", LINE_SEPARATOR).text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"), "value",
        F.when(F.col("_metadata.file_block_start") == 0, F.monotonically_increasing_id()).alias("place"))
    return lines.groupBy("path", "size").agg(
        F.sum(F.octet_length("value") + 1).alias("read"), F.min_by("value", "place").alias("value")) \
        .where("size - read >= 2").select("path", "value")


def line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """``path, value`` for lines of files as they land in ``landing_dir`` (an unbounded stream;
    run with ``trigger(availableNow=True)`` to read the files present once and stop)."""
    reader = spark.readStream.option("lineSep", LINE_SEPARATOR)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.text(landing_dir).select(F.col("_metadata.file_path").alias("path"), "value")


def text_file_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """``path, value`` for the lines of all files under ``input_dir`` as a stream, every character kept.

    ``line_stream`` drops a byte-order mark at the start of a file.  Here each file is read whole, so it must fit a
    task's memory, as landed files do.
    """
    files = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true") \
        .schema("path string, modificationTime timestamp, length long, content binary").load(input_dir)
    lines = F.split(F.col("content").cast("string"), LINE_SEPARATOR, -1)
    # What follows the last line feed is a line only if it isn't empty.
    ended = F.when(F.element_at(lines, -1) == "", F.slice(lines, F.lit(1), F.size(lines) - 1)).otherwise(lines)
    return files.select("path", F.explode(ended).alias("value"))

"""Text file output: date-bucketed folders, exactly-once streaming archives and rolling parts.

Two ways to archive a stream of text records into one folder per day:

* ``archive_stream`` uses Spark's file sink: exactly-once through the sink's metadata log, but
  Spark chooses the file names and limits files by row count;
* ``RollingArchive`` is a ``foreachBatch`` handler for archives that need their own file names
  (prefix and suffix) and a byte limit per file.  Each micro-batch is written to a private
  staging folder, then every finished file is published under a name derived from the batch id,
  the bucket and the part number.  A replayed batch produces the same names, so it never
  publishes a file twice; unfinished files are never visible under the archive.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.formatting import date_bucket
from tidewater.operators.scan import Prefix, blocked_prefix

LINE_SEPARATOR = "\n"
ONE_MIB = 1 << 20
# Most lines of one archive file, so that a file can be read whole.
LINES_PER_FILE = 100_000


def dated_lines(df: DataFrame, value: str | Column, time_col: str) -> DataFrame:
    """``bucket, value``: the text and the ``yyyyMMdd`` (UTC) of its time column."""
    v = F.col(value) if isinstance(value, str) else value
    return df.select(date_bucket(time_col).alias("bucket"), v.alias("value"))


def write_dated_text(df: DataFrame, value: str | Column, time_col: str, out_dir: str) -> str:
    """Batch job: UTF-8 lines, each followed by LF, in one folder per day."""
    (dated_lines(df, value, time_col).write.mode("overwrite").option("lineSep", LINE_SEPARATOR)
     .option("maxRecordsPerFile", LINES_PER_FILE)
     .partitionBy("bucket").text(out_dir))
    return out_dir


def archive_stream(stream: DataFrame, value: str | Column, time_col: str, out_dir: str,
                   checkpoint_dir: str, trigger: str | None = "2 seconds",
                   available_now: bool = False, max_records_per_file: int = LINES_PER_FILE):
    """Streaming job: the native text sink, one folder per day, exactly once across restarts."""
    writer = (dated_lines(stream, value, time_col).writeStream.format("text")
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir)
              .option("lineSep", LINE_SEPARATOR).partitionBy("bucket").outputMode("append")
              .option("maxRecordsPerFile", max_records_per_file))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    from tidewater.streaming.runner import state_partitions

    with state_partitions(stream, None):
        query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def read_dated_text(spark: SparkSession, out_dir: str) -> DataFrame:
    """``bucket, value`` read back from a dated text archive, split at LF only.

    Files are read whole, because Spark's text reader drops a byte-order mark at the start of a file.
    """
    lines = F.split(F.col("content").cast("string"), LINE_SEPARATOR, -1)
    return archive_files(spark, out_dir).select(
        "bucket", F.explode(F.slice(lines, F.lit(1), F.size(lines) - 1)).alias("value"))


def archive_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """``bucket, file, bytes, content`` of each finished file of a dated text archive."""
    bucket = F.regexp_extract("path", "/bucket=([^/]*)/", 1)
    return spark.read.format("binaryFile").load(out_dir).select(
        F.when(bucket != "__HIVE_DEFAULT_PARTITION__", bucket).alias("bucket"),
        F.element_at(F.split("path", "/"), -1).alias("file"), F.col("length").alias("bytes"), "content")


class RollingArchive:
    """``foreachBatch`` handler writing rolling, named part files into daily folders.

    A part file holds consecutive records (in ``order``) of one bucket and is closed once it
    reaches ``max_bytes`` (a record is never split); each micro-batch starts new parts, so with a
    trigger interval below the roll interval no file stays open longer than that interval.
    Files are published as ``bucket=<yyyyMMdd>/<prefix>-<batch>-<part>.log``.
    """

    def __init__(self, out_dir: str, time_col: str, value: str = "value", order: str = "seq",
                 prefix: str = "part", suffix: str = ".log", max_bytes: int = ONE_MIB):
        self.out_dir = out_dir.rstrip("/")
        self.time_col = time_col
        self.value = value
        self.order = order
        self.prefix = prefix
        self.suffix = suffix
        self.max_bytes = max_bytes

    def parts(self, batch: DataFrame) -> DataFrame:
        """``bucket, part, value`` and the order: part = bytes written to the bucket before the record,
        divided by ``max_bytes``."""
        rows = batch.select(date_bucket(self.time_col).alias("bucket"), F.col(self.value).alias("value"),
                            F.col(self.order).alias("__o"),
                            (F.octet_length(self.value) + 1).cast("bigint").alias("__bytes"))
        sized = blocked_prefix(rows, ["bucket"], ["__o"], [Prefix("__before", "sum", F.col("__bytes"))],
                               inclusive=False)
        return sized.select("bucket", F.floor(F.coalesce(F.col("__before"), F.lit(0)) / self.max_bytes)
                            .cast("bigint").alias("part"), "value", "__o")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staging = f"{self.out_dir}/_staging-{uuid.uuid4().hex}"
        # Numeric folders keep Spark from sorting anew, which could mix the records of a part.
        (self.parts(batch).withColumn("bucket", F.col("bucket").cast("int")).repartition("bucket", "part")
         .sortWithinPartitions("bucket", "part", "__o").select("bucket", "part", "value").write.option("lineSep", LINE_SEPARATOR)
         .partitionBy("bucket", "part").text(staging))
        jvm = spark._jvm
        conf = spark._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(staging)
        fs = path.getFileSystem(conf)
        for status in fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{staging}/bucket=*/part=*/part-*")) or []:
            src = status.getPath()
            part = src.getParent().getName().split("=", 1)[1]
            bucket = src.getParent().getParent().getName()
            target_dir = jvm.org.apache.hadoop.fs.Path(f"{self.out_dir}/{bucket}")
            name = f"{self.prefix}-{batch_id:08d}-{int(part):05d}{self.suffix}"
            target = jvm.org.apache.hadoop.fs.Path(target_dir, name)
            if fs.exists(target):
                continue
            fs.mkdirs(target_dir)
            fs.rename(src, target)
        fs.delete(path, True)


def write_lines(df: DataFrame, line: Column, out_dir: str) -> str:
    """UTF-8 text files with one line (followed by LF) per row."""
    df.select(line.alias("value")).write.mode("overwrite").option("lineSep", LINE_SEPARATOR).text(out_dir)
    return out_dir


def start_rolling_archive(stream: DataFrame, out_dir: str, checkpoint_dir: str, time_col: str,
                          value: str = "value", order: str = "seq", prefix: str = "part",
                          suffix: str = ".log", max_bytes: int = ONE_MIB,
                          trigger: str = "2 seconds"):
    """Starts a live archive: every ``trigger`` interval the new records are published as
    finished, named part files (see ``RollingArchive``); returns the running query."""
    from tidewater.streaming.runner import state_partitions

    handler = RollingArchive(out_dir, time_col, value, order, prefix, suffix, max_bytes)
    with state_partitions(stream, None):
        return (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint_dir)
                .trigger(processingTime=trigger).start())

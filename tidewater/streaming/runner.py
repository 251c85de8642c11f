"""Running a streaming job to the end of its available input, with exactly-once file output."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    """Starts queries with a session setting of their own, which they keep."""
    previous = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous)


@contextmanager
def state_partitions(stream: DataFrame, partitions: int | None):
    """Starts a query with ``partitions`` shuffle (and state) partitions.

    A stateful query fixes its number of state partitions at its first start and keeps it
    across restarts; by default it is the cluster's default parallelism rather than the
    session's batch shuffle setting.  The query runs on its own copy of the session settings, so
    the session's value is restored as soon as the query has started.
    """
    spark = stream.sparkSession
    with setting(spark, SHUFFLE_PARTITIONS, str(partitions or spark.sparkContext.defaultParallelism)):
        yield


def run_available(stream: DataFrame, out_dir: str, checkpoint_dir: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None, output_mode: str = "append",
                  partitions: int | None = None) -> str:
    """Process everything available now into ``out_dir`` and stop.

    The file sink commits each micro-batch in its metadata log under the checkpoint's batch id,
    so a restarted job neither loses nor repeats output.  Readers of ``out_dir`` see only
    committed files.
    """
    writer = (stream.writeStream.format(fmt).outputMode(output_mode)
              .option("checkpointLocation", checkpoint_dir).option("path", out_dir)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with state_partitions(stream, partitions):
        query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return out_dir


def run_batches(stream: DataFrame, handler, checkpoint_dir: str, output_mode: str = "append",
                partitions: int | None = None) -> None:
    """Process everything available now with ``handler(batch_df, batch_id)`` and stop.

    ``handler`` must be idempotent per batch id: after a failure the last batch is replayed with
    the same id and the same rows.
    """
    with state_partitions(stream, partitions):
        query = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
                 .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

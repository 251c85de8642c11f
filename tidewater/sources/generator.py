"""Generated sequences: ``<prefix><i>`` for i in 0..n-1, as a table or as a paced stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence(spark: SparkSession, n: int, prefix: str = "Number:", partitions: int | None = None) -> DataFrame:
    """``index bigint, value string`` for ``n`` generated records, produced in parallel."""
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(n)
    return ids.select(F.col("id").alias("index"), F.concat(F.lit(prefix), F.col("id").cast("string"))
                      .alias("value"))


def paced_sequence(spark: SparkSession, n: int, rows_per_second: int, prefix: str = "Number:") -> DataFrame:
    """The same records as a stream generated at ``rows_per_second``.

    The rate source never ends by itself: the query must be stopped once ``n`` records are
    through (its output holds exactly indices 0..n-1).
    """
    rate = spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load()
    return rate.where(F.col("value") < n).select(
        F.col("value").alias("index"), F.concat(F.lit(prefix), F.col("value").cast("string")).alias("value"))

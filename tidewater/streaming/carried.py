"""Per-record results on streams: each micro-batch goes on from where its keys stood.

A batch is handled like a table, with the operators of ``operators.running``, so a hot key is scanned by many
tasks and batches may be large.  What a key's earlier records come to is kept as rows of a small table: its last
result for folds, its last numbered records for count windows.  Those rows join the next batch as if they
were its first records.

Batches must arrive in order.  All output is named by batch id, so a batch that runs again after a stop replaces
its own output and nothing else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.event_time import kept_in_tumbling
from tidewater.operators.scan import Prefix, blocked_prefix
from tidewater.operators.windows import window_number


class KeptRows:
    """The rows kept for each key.  A batch writes those of its own keys; every tenth batch writes all, so that
    no more than ten folders are read."""

    BATCHES = 10

    def __init__(self, folder: str, key: str):
        self.folder = folder
        self.key = key

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """What each key's latest batch before ``batch_id`` kept; None before the first."""
        if not batch_id:
            return None
        first = (batch_id - 1) // self.BATCHES * self.BATCHES
        rows = spark.read.option("basePath", self.folder).parquet(
            *(f"{self.folder}/kept_by={number}" for number in range(first, batch_id)))
        latest = F.max("kept_by").over(Window.partitionBy(self.key))
        return rows.withColumn("__latest", latest).where("kept_by = __latest").drop("kept_by", "__latest")

    def write(self, rows: DataFrame, batch_id: int) -> None:
        earlier = self.before(rows.sparkSession, batch_id) if batch_id % self.BATCHES == 0 else None
        if earlier is not None:
            held = rows.select(F.col(self.key).alias("__held")).distinct()
            rows = rows.unionByName(earlier.join(held, F.col(self.key).eqNullSafe(F.col("__held")), "left_anti"))
        rows.write.mode("overwrite").parquet(f"{self.folder}/kept_by={batch_id}")


class RunningResults:
    """``foreachBatch`` handler writing ``fold(batch)``, one result for each record.

    ``fold`` is a running aggregate over a table.  ``resume`` turns a key's last result into the record that stands for
    all before; by default it is that result itself, as for every fold whose result has the type of its input.
    """

    def __init__(self, folder: str, fold: Callable[[DataFrame], DataFrame], key: str = "id", order: tuple[str, ...] = ("seq",),
                 resume: Callable[[DataFrame], DataFrame] = lambda results: results):
        self.folder = folder
        self.fold, self.resume = fold, resume
        self.key, self.order = key, order
        self.kept = KeptRows(f"{folder}/kept", key)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/results").drop("batch_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Returns the results of the batch, as written."""
        spark = batch.sparkSession
        first = batch.agg(F.min(self.order[0])).first()[0]
        earlier = self.kept.before(spark, batch_id)
        rows = batch if earlier is None else batch.unionByName(self.resume(earlier), allowMissingColumns=True)
        written = f"{self.folder}/results/batch_id={batch_id}"
        self.fold(rows).where(F.col(self.order[0]) >= F.lit(first)).write.mode("overwrite").parquet(written)
        results = spark.read.parquet(written)
        fields = F.struct(*[c for c in results.columns if c != self.key])
        last = results.groupBy(self.key).agg(F.max_by(fields, F.struct(*self.order)).alias("last"))
        self.kept.write(last.select(self.key, "last.*"), batch_id)
        return results


class CountWindows:
    """``foreachBatch`` handler writing count windows as they fire.

    ``fire`` makes windows of numbered records (see ``operators.running``), each with the arrival of the record that
    fires it in ``fired_by``.  A window has at most ``size`` records, so as many are kept of each key.
    """

    NUMBERS = ["row_no", "sum_to", "nonnull_to"]

    def __init__(self, folder: str, size: int, fire: Callable[[DataFrame], DataFrame], fired_by: str = "seq",
                 key: str = "id", order: str = "seq", value: str = "vc"):
        self.folder, self.size, self.fire, self.fired_by = folder, size, fire, fired_by
        self.key, self.order, self.value = key, order, value
        self.kept = KeptRows(f"{folder}/kept", key)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.folder}/windows").drop("batch_id")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = batch.agg(F.min(self.order)).first()[0]
        value = F.col(self.value).cast("bigint")
        rows = batch.select(self.key, self.order, self.value, F.lit(1).cast("bigint").alias("row_no"), value.alias("sum_to"),
                            value.isNotNull().cast("bigint").alias("nonnull_to"))
        earlier = self.kept.before(spark, batch_id)
        if earlier is not None:
            newest = F.max("row_no").over(Window.partitionBy(self.key))
            rows = rows.unionByName(earlier.withColumn("__newest", newest).where("row_no = __newest").drop("__newest"))
        numbered = blocked_prefix(rows.withColumnsRenamed({n: f"own_{n}" for n in self.NUMBERS}), [self.key], [self.order],
                                  [Prefix(n, "sum", F.col(f"own_{n}")) for n in self.NUMBERS]) \
            .where(F.col(self.order) >= F.lit(first)).select(self.key, self.order, self.value, *self.NUMBERS)
        numbered.write.mode("overwrite").parquet(f"{self.folder}/numbered/batch_id={batch_id}")
        numbered = spark.read.parquet(f"{self.folder}/numbered/batch_id={batch_id}")
        held = numbered.select(F.col(self.key).alias("__held")).distinct()
        if earlier is not None:
            numbered = numbered.unionByName(earlier.join(held, F.col(self.key).eqNullSafe(F.col("__held")), "left_semi"))
        self.fire(numbered).where(F.col(self.fired_by) >= F.lit(first)).write.mode("overwrite") \
            .parquet(f"{self.folder}/windows/batch_id={batch_id}")
        ends = numbered.groupBy(F.col(self.key).alias("__held")).agg(F.max("row_no").alias("__newest"))
        last = numbered.join(ends, F.col(self.key).eqNullSafe(F.col("__held"))).where(F.col("row_no") > F.col("__newest") - self.size)
        self.kept.write(last.drop("__held", "__newest"), batch_id)


class EventTimeWindows:
    """``foreachBatch`` handler: event-time windows under a watermark that moves with every record.

    A record is late when its window ended before a record that came earlier, in this or any other batch; so
    results are those of ``operators.event_time`` on the whole table, however batches are cut.  Kept between
    batches are the largest event time so far and the records of windows that are still open.
    """

    def __init__(self, folder: str, report: Callable[[DataFrame], DataFrame], size: int = 10, time: str = "ts", order: str = "seq"):
        self.folder, self.report = folder, report
        self.size, self.time, self.order = size, time, order

    def read(self, spark: SparkSession) -> DataFrame:
        """All windows: those that have closed, and at the end of the input also those still open."""
        batches = spark.read.parquet(f"{self.folder}/largest").agg(F.max("batch_id")).first()[0]
        closed = spark.read.parquet(f"{self.folder}/windows").drop("batch_id")
        return closed.unionByName(self.report(spark.read.parquet(f"{self.folder}/open/batch_id={batches}")))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first, largest = batch.agg(F.min(self.order), F.max(self.time)).first()
        rows = batch
        if batch_id:
            before = spark.read.parquet(f"{self.folder}/largest/batch_id={batch_id - 1}").first()[0]
            largest = max((ts for ts in (before, largest) if ts is not None), default=None)
            if first is not None:
                mark = spark.createDataFrame([(first - 1, before)], f"{self.order} long, {self.time} long")
                rows = batch.unionByName(mark, allowMissingColumns=True)
        kept = kept_in_tumbling(rows, self.size, self.order, self.time).where(F.col(self.order) >= F.lit(first))
        if batch_id:
            kept = kept.unionByName(spark.read.parquet(f"{self.folder}/open/batch_id={batch_id - 1}"))
        work = f"{self.folder}/kept/batch_id={batch_id}"
        kept.write.mode("overwrite").parquet(work)
        kept = spark.read.parquet(work)
        ended = F.coalesce(F.col("window_no") < window_number(F.lit(largest).cast("long"), self.size), F.lit(False))
        self.report(kept.where(ended)).write.mode("overwrite").parquet(f"{self.folder}/windows/batch_id={batch_id}")
        kept.where(~ended).write.mode("overwrite").parquet(f"{self.folder}/open/batch_id={batch_id}")
        spark.createDataFrame([(largest,)], "largest long").write.mode("overwrite").parquet(f"{self.folder}/largest/batch_id={batch_id}")

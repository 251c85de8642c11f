"""All feeds of sensor readings as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ingest
from tidewater.operators.scan import Prefix, blocked_prefix
from tidewater.plans.topic import READINGS_TOPIC, topic_readings
from tidewater.session import new_work_dir, use_utc
from tidewater.sources import tables, topics

POSITION = ["feed", "part", "pos"]


def all_feeds(readings: DataFrame, lines: DataFrame, records: DataFrame) -> DataFrame:
    """``feed, part, pos, id, ts, vc, value, reason``: one row for each typed row, distinct landed line and
    record of the readings topic.  ``value`` and ``reason`` are null but for what can't be parsed."""
    typed = readings.select(F.lit("typed").alias("feed"), F.lit(0).alias("part"), F.col("seq").alias("pos"), "id", "ts", "vc",
                            F.lit(None).cast("string").alias("value"), F.lit(None).cast("string").alias("reason"))
    landed = ingest.classify(lines).select(F.lit("lines").alias("feed"), F.lit(0).alias("part"), F.col("seq").alias("pos"),
                                           "id", "ts", "vc", "value", "reason")
    sent = topics.of_topic(records, READINGS_TOPIC).where(F.col("value").isNotNull())
    parsed = ingest.parsed_lines(topics.values_as_text(sent, ["partition", "offset"]))
    topic = parsed.select(F.lit("topic").alias("feed"), F.col("partition").alias("part"), F.col("offset").alias("pos"),
                          "id", "ts", "vc", F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"), "reason")
    return typed.unionByName(landed).unionByName(topic)


def unify_reading_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the readings of all feeds to one table, and what can't be parsed to its quarantine;
    returns the readings with the feed and position that each came from."""
    use_utc(spark)
    out = new_work_dir(spark, "reading-feeds")
    rows = all_feeds(tables.readings(spark, folder), tables.reading_lines(spark, folder), topics.recorded(spark, folder))
    ingest.with_outcome(rows).write.partitionBy("outcome").parquet(out)
    return spark.read.parquet(out).where(F.col("outcome") == ingest.OUTCOME_VALID).select(*POSITION, "id", "ts", "vc")


def with_last_report(rows: DataFrame, reports: DataFrame) -> DataFrame:
    """``rows`` (``seq, id, ts, vc``) with ``topic_ts, topic_vc``: the sensor's report with the largest ``ts`` up to the row's.

    Of reports with equal ``ts``, the one sent last counts.  Both are walked through together in order of ``ts``, in
    blocks, so neither a sensor with many rows nor one with many reports is one task's work.
    """
    sent_last = F.struct("timestamp", "partition", "offset", "vc")
    latest = reports.groupBy("id", "ts").agg(F.max(sent_last).alias("report")).select(
        "id", "ts", F.col("ts").alias("report_ts"), F.col("report.vc").alias("report_vc"), F.lit(0).alias("side"))
    both = latest.unionByName(rows.select("seq", "id", "ts", "vc", F.lit(1).alias("side")), allowMissingColumns=True)
    seen = blocked_prefix(both, ["id"], ["ts", "side"], [
        Prefix("topic_ts", "max", F.col("report_ts")),
        Prefix("topic_vc", "argmax", F.col("report_vc"), F.col("report_ts"))], stats=rows)
    return seen.where("side = 1").select("seq", "id", "ts", "vc", "topic_ts", "topic_vc")


def cross_check_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Every typed reading beside what the message topic had last reported for its sensor."""
    use_utc(spark)
    reports = topic_readings(topics.recorded(spark, folder), ["timestamp", "partition", "offset"])
    return with_last_report(tables.readings(spark, folder), reports)

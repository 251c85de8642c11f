"""Jobs over records of a message topic (readings as ``id,ts,vc`` text on ``test``, free text
on ``audit``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import ingest, words
from tidewater.operators.scan import Prefix, blocked_prefix
from tidewater.operators.windows import number_to_timestamp, window_number
from tidewater.session import use_utc
from tidewater.sources import topics

READINGS_TOPIC = "test"
TEXT_TOPIC = "audit"


def _records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return topics.recorded(spark, folder)


def kafka_topic_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values of topic ``test`` decoded as UTF-8, with their partition and offset."""
    recs = topics.of_topic(_records(spark, folder), READINGS_TOPIC)
    return topics.values_as_text(recs, ["partition", "offset"])


def topic_readings(records: DataFrame, keep: list[str]) -> DataFrame:
    """Valid readings parsed from the non-null values of the readings topic."""
    recs = topics.of_topic(records, READINGS_TOPIC).where(F.col("value").isNotNull())
    parsed = ingest.parsed_lines(topics.values_as_text(recs, keep))
    return parsed.where(F.col("reason").isNull()).select(*keep, "id", "ts", "vc")


def kafka_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised word counts over the decoded values of topic ``audit``."""
    recs = topics.of_topic(_records(spark, folder), TEXT_TOPIC).where(F.col("value").isNotNull())
    return words.word_counts(topics.values_as_text(recs))


def sliding_word_count(spark: SparkSession, folder: str, size: str = "10 seconds",
                       slide: str = "2 seconds") -> DataFrame:
    """Normalised word counts of topic ``audit`` in sliding windows over the records' times."""
    recs = topics.of_topic(_records(spark, folder), TEXT_TOPIC).where(F.col("value").isNotNull())
    tokens = words.normalized_words(topics.values_as_text(recs, ["timestamp"]), keep=["timestamp"])
    # Counted by record time first: every token then goes to its windows as part of a sum.
    counts = tokens.groupBy("timestamp", "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(F.window("timestamp", size, slide).alias("w"), "word").agg(F.sum("n").alias("count")) \
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count")


def kafka_readings_event_windows(spark: SparkSession, folder: str, size_seconds: int = 10) -> DataFrame:
    """Readings of topic ``test`` totalled per sensor and 10-second event-time window."""
    rows = topic_readings(_records(spark, folder), ["partition", "offset"])
    return (rows.groupBy("id", window_number("ts", size_seconds).alias("window_no"))
            .agg(F.count(F.lit(1)).alias("count"), F.sum(F.col("vc").cast("bigint")).alias("vc"))
            .select("id", number_to_timestamp("window_no", size_seconds).alias("window_start"),
                    number_to_timestamp("window_no", size_seconds, size_seconds).alias("window_end"),
                    "count", "vc"))


def kafka_running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of topic ``test`` folded per sensor in (partition, offset) order."""
    rows = topic_readings(_records(spark, folder), ["partition", "offset"])
    out = blocked_prefix(rows, ["id"], ["partition", "offset"],
                         [Prefix("__sum", "sum", F.col("vc").cast("bigint"))], block_col="offset")
    return out.select("partition", "offset", "id", "ts", F.col("__sum").alias("vc"))

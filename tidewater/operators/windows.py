"""Time windows over a time column, and gap sessions, for tables.

* tumbling and sliding windows on a timestamp column use Spark's ``window`` expression
  (epoch-aligned, half-open ``[start, end)``) inside an ordinary grouped aggregate, so partial
  aggregation runs before the shuffle and a hot key costs no more than any other;
* windows on integral epoch seconds are computed with exact integer arithmetic;
* sessions are cut by a gap; see ``gap_sessions``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_number(ts, size_seconds: int) -> Column:
    """Number of the epoch-aligned window holding ``ts``; exact for every 64-bit value."""
    t = _col(ts)
    size = F.lit(size_seconds).cast("bigint")
    below = (t < 0) & (t % size != 0)
    return F.call_function("div", t, size) - below.cast("bigint")


def number_to_timestamp(number, size_seconds: int, offset_seconds: int = 0) -> Column:
    """UTC timestamp ``offset_seconds`` after the start of a window; null outside years 1 to 9999."""
    n = _col(number)
    inside = n.between(FIRST_SECOND // size_seconds, LAST_SECOND // size_seconds)
    return F.when(inside, seconds_to_timestamp(n * size_seconds + offset_seconds))


# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC: the span a timestamp can render.
FIRST_SECOND = -62135596800
LAST_SECOND = 253402300799


def seconds_to_timestamp(c) -> Column:
    """UTC timestamp of integral epoch seconds; null outside years 1 to 9999 instead of an
    overflow, so one far-off clock value cannot fail a whole job."""
    t = _col(c)
    return F.when(t.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(t))


def time_window_agg(df: DataFrame, keys: list[str], time_col: str, size: str, aggs: list[Column],
                    slide: str | None = None) -> DataFrame:
    """Grouped aggregate per key and tumbling (or sliding) window of a timestamp column.

    Output: ``*keys, window_start, window_end, *aggs``; empty windows produce nothing.
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    out = df.groupBy(*keys, w.alias("__w")).agg(*aggs)
    return out.select(*keys, F.col("__w.start").alias("window_start"),
                      F.col("__w.end").alias("window_end"), *[c for c in out.columns
                                                               if c not in keys and c != "__w"])


def gap_sessions(df: DataFrame, key: str, time_us: Column, gap_us: int, value: str) -> DataFrame:
    """Sessions per key: a new session starts when a row comes more than ``gap_us`` after the
    previous row of its key; rows exactly one gap apart, and rows with equal times, stay together.

    Rows are first pre-aggregated into buckets one gap wide: two rows in the same bucket are
    less than a gap apart and so always share a session.  Only the bucket summaries, whose number
    per key is bounded by the key's time span divided by the gap rather than by its row count,
    are ordered per key to find session breaks.  Rows with a null time are ignored.

    Output: ``key, start_us, last_us, count, value`` (bigint sum of non-null, null if none).
    """
    t = F.col("__t")
    buckets = (df.select(F.col(key), time_us.cast("bigint").alias("__t"), F.col(value))
               .where(t.isNotNull())
               .groupBy(key, window_number(t, gap_us).alias("__bucket"))
               .agg(F.min(t).alias("__lo"), F.max(t).alias("__hi"),
                    F.count(F.lit(1)).alias("__n"),
                    F.sum(F.col(value).cast("bigint")).alias("__sum")))
    w = Window.partitionBy(key).orderBy("__bucket")
    prev_hi = F.lag("__hi").over(w)
    # As decimals, since times at both ends of 64 bits lie further apart than 64 bits can say.
    pause = F.col("__lo").cast("decimal(20,0)") - prev_hi.cast("decimal(20,0)")
    starts = buckets.withColumn("__new", F.when(prev_hi.isNull() | (pause > gap_us), 1).otherwise(0))
    numbered = starts.withColumn(
        "__sid", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(key, "__sid").agg(
        F.min("__lo").alias("start_us"), F.max("__hi").alias("last_us"),
        F.sum("__n").alias("count"), F.sum("__sum").alias(value)).drop("__sid")


def sessions_of_timestamps(df: DataFrame, key: str, time_col: str, gap_seconds: int,
                           value: str) -> DataFrame:
    """``gap_sessions`` on a timestamp column: ``key, session_start, session_end, count, value``
    with ``session_end`` = last time + gap."""
    s = gap_sessions(df, key, F.unix_micros(F.col(time_col)), gap_seconds * 1_000_000, value)
    return s.select(key, F.timestamp_micros("start_us").alias("session_start"),
                    F.timestamp_micros(F.col("last_us") + gap_seconds * 1_000_000).alias("session_end"),
                    F.col("count").cast("bigint").alias("count"), value)


def sessions_of_seconds(df: DataFrame, key: str, ts_col: str, gap_seconds: int,
                        value: str) -> DataFrame:
    """``gap_sessions`` on integral epoch seconds, rendered as UTC timestamps."""
    s = gap_sessions(df, key, F.col(ts_col), gap_seconds, value)
    return s.select(key, seconds_to_timestamp("start_us").alias("session_start"),
                    seconds_to_timestamp(F.try_add("last_us", F.lit(gap_seconds))).alias("session_end"),
                    F.col("count").cast("bigint").alias("count"), value)

"""Event time from epoch seconds, a zero-delay watermark, and late-row handling on tables.

The watermark rule evaluated here is the one a stream sees when its watermark advances after
every record: a row is *late* when the window it belongs to has already closed, i.e. when the
window's end is at or before the largest event time among all earlier rows (smaller arrival
``seq``, any key).  An out-of-order row whose window is still open is kept.  At end of input
every window fires.  Rows with a null event time are ignored and move nothing.

The "largest earlier event time" is a global prefix maximum along ``seq``; it is computed with
the blocked prefix scan, so no step sorts the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import DEFAULT_ROWS_PER_BLOCK, Prefix, blocked_prefix
from tidewater.operators.windows import number_to_timestamp, seconds_to_timestamp, window_number


def event_time(df: DataFrame, ts: str = "ts", out: str = "event_time") -> DataFrame:
    """Adds a UTC timestamp column from integral epoch seconds."""
    return df.withColumn(out, seconds_to_timestamp(F.col(ts)))


def with_max_seen(df: DataFrame, order: str = "seq", ts: str = "ts", out: str = "max_seen_ts",
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, stats: DataFrame | None = None) -> DataFrame:
    """Drops rows with null ``ts`` and adds the largest ``ts`` of all earlier rows (null for the
    first row).  ``stats`` may name the source table, to size blocks without computing ``df``."""
    rows = df.where(F.col(ts).isNotNull())
    return blocked_prefix(rows, [], [order], [Prefix(out, "max", F.col(ts))],
                          rows_per_block=rows_per_block, inclusive=False, stats=stats)


def tumbling_with_lateness(df: DataFrame, size_seconds: int = 10, order: str = "seq",
                           ts: str = "ts", rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                           stats: DataFrame | None = None) -> DataFrame:
    """Rows with non-null ``ts`` plus ``window_no``, ``window_start``, ``window_end``,
    ``max_seen_ts`` and ``late``.

    A window has closed exactly when an earlier row belongs to a later one, so whole window
    numbers are compared and nothing can overflow.
    """
    rows = with_max_seen(df, order, ts, rows_per_block=rows_per_block, stats=stats)
    return (rows.withColumn("window_no", window_number(ts, size_seconds))
            .withColumn("window_start", number_to_timestamp("window_no", size_seconds))
            .withColumn("window_end", number_to_timestamp("window_no", size_seconds, size_seconds))
            .withColumn("late", F.coalesce(
                F.col("window_no") < window_number("max_seen_ts", size_seconds), F.lit(False))))


def kept_in_tumbling(df: DataFrame, size_seconds: int = 10, order: str = "seq", ts: str = "ts",
                     rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                     stats: DataFrame | None = None) -> DataFrame:
    """Rows a zero-delay watermark keeps, with ``window_no`` and the window's timestamps.

    Group by ``window_no``: timestamps are null outside years 1 to 9999.
    """
    rows = tumbling_with_lateness(df, size_seconds, order, ts, rows_per_block, stats)
    return rows.where(~F.col("late")).drop("late", "max_seen_ts")


def late_in_tumbling(df: DataFrame, size_seconds: int = 10, order: str = "seq", ts: str = "ts",
                     rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """The rows a zero-delay watermark drops, with their window and ``max_seen_ts``."""
    rows = tumbling_with_lateness(df, size_seconds, order, ts, rows_per_block)
    return rows.where(F.col("late")).drop("window_no", "late")


def kept_in_sliding(df: DataFrame, size_seconds: int = 10, slide_seconds: int = 2,
                    order: str = "seq", ts: str = "ts",
                    rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """One row per (row, sliding window) the row counts in: each window whose end is above the
    largest earlier event time (every window when there is no earlier row)."""
    rows = with_max_seen(df, order, ts, rows_per_block=rows_per_block)
    into = F.pmod(F.col(ts), F.lit(slide_seconds).cast("bigint"))
    last = window_number(ts, slide_seconds)
    steps = F.sequence(F.lit(0), F.lit((size_seconds - 1) // slide_seconds))
    spread = rows.withColumn("back", F.explode(steps)).where(F.col("back") * slide_seconds + into < size_seconds)
    # Slides from the window's start to the last one begun by the largest earlier event time.
    passed = window_number("max_seen_ts", slide_seconds) - F.col("window_no")
    seen_into = F.pmod(F.col("max_seen_ts"), F.lit(slide_seconds).cast("bigint"))
    open_slides = F.floor((size_seconds - 1 - seen_into) / slide_seconds)
    kept = spread.withColumn("window_no", last - F.col("back")) \
        .where(F.col("max_seen_ts").isNull() | (passed <= open_slides))
    return (kept.withColumn("window_start", number_to_timestamp("window_no", slide_seconds))
            .withColumn("window_end", number_to_timestamp("window_no", slide_seconds, size_seconds))
            .drop("back", "max_seen_ts"))

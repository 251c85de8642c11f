"""Rendering of records as text lines, and the window report messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wall-clock rendering of window bounds, with milliseconds.
TIME_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
# Folder names of date-bucketed output.
BUCKET_PATTERN = "yyyyMMdd"

# Window report template: "key=<id>的窗口[<start>,<end>)包含<count>条数据===>" ("the window
# [start,end) of key=<id> holds <count> records"), optionally followed by the row listing.
REPORT_KEY = "key="
REPORT_OPEN = "的窗口["
REPORT_HOLDS = ")包含"
REPORT_RECORDS = "条数据===>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_null(c) -> Column:
    """Decimal text of a value, or ``'null'`` for a null."""
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def sensor_line(id_col="id", ts_col="ts", vc_col="vc") -> Column:
    """``WaterSensor(id=<id>, ts=<ts>, vc=<vc>)`` with null fields written as ``null``."""
    return F.concat(
        F.lit("WaterSensor(id="), text_or_null(id_col),
        F.lit(", ts="), text_or_null(ts_col),
        F.lit(", vc="), text_or_null(vc_col), F.lit(")"),
    )


def pair_line(word_col="word", count_col="count") -> Column:
    """``(word,count)``, the text form of a word count."""
    return F.concat(F.lit("("), _col(word_col), F.lit(","), _col(count_col).cast("string"), F.lit(")"))


def pair_fields(c) -> tuple[Column, Column]:
    """The word and the count in a ``(word,count)`` text: the count follows the last comma."""
    pair = r"(?s)^\((.*),(\d+)\)$"
    return (F.regexp_extract(_col(c), pair, 1).alias("word"),
            F.regexp_extract(_col(c), pair, 2).cast("bigint").alias("count"))


def time_text(c) -> Column:
    return F.date_format(_col(c), TIME_PATTERN)


def window_report(id_col, start_col, end_col, count_col) -> Column:
    """Window summary message that ends at the arrow."""
    return F.concat(
        F.lit(REPORT_KEY), text_or_null(id_col), F.lit(REPORT_OPEN), time_text(start_col),
        F.lit(","), time_text(end_col), F.lit(REPORT_HOLDS), _col(count_col).cast("string"),
        F.lit(REPORT_RECORDS),
    )


def window_listing(id_col, start_col, end_col, count_col, rows_col) -> Column:
    """Window summary followed by ``[WaterSensor(...), ...]`` for the rows array."""
    rendered = F.transform(_col(rows_col), lambda r: sensor_line(r["id"], r["ts"], r["vc"]))
    return F.concat(window_report(id_col, start_col, end_col, count_col),
                    F.lit("["), F.array_join(rendered, ", "), F.lit("]"))


def date_bucket(c) -> Column:
    """``yyyyMMdd`` of a timestamp in the session time zone (UTC in this package)."""
    return F.date_format(_col(c), BUCKET_PATTERN)

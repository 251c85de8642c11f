"""Shared helpers of the tests: table folders and order-insensitive row comparison."""

import math
import os
from collections import Counter
from datetime import datetime


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def folder(name: str) -> str:
    return os.path.join(data_root(), name)


def normalize(value):
    """Comparable, hashable form of a collected value (rows, lists, bytes, times, floats)."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 9)
    return value


def rows_of_spark(df):
    return Counter(normalize(tuple(r)) for r in df.collect())


def rows_of_duckdb(sql: str, data_folder: str, tables=None):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    names = tables or ["readings", "reading_lines", "text_lines", "topic_records", "documents"]
    for name in names:
        path = os.path.join(data_folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return Counter(normalize(tuple(r)) for r in con.execute(sql).fetchall())


def assert_same_rows(actual: Counter, expected: Counter):
    missing = expected - actual
    extra = actual - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}")


def stage_batches(df, order, landing_dir, batches=4, first=0, last=None):
    """Land batches ``first`` to ``last`` of ``batches`` equal ranges of ``order``, each as one file.

    Two calls are input that goes on landing while a stream is stopped.
    """
    from pyspark.sql import functions as F

    low, high = df.agg(F.min(order), F.max(order)).first()
    width = max(1, math.ceil((high - low + 1) / batches))
    for number in range(first, (batches - 1 if last is None else last) + 1):
        begin = low + number * width
        df.where(F.col(order).between(begin, begin + width - 1)).coalesce(1).write.mode("append").parquet(landing_dir)


def landed_stream(spark, landing_dir, schema):
    """The landed files as a stream, oldest first, one per batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing_dir)

"""Row-level transforms and partitioning: map, filter, conditional flat-map, key and random
partitioning, and carrying two differently typed inputs as one tagged dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.formatting import text_or_null


def project(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Map every row to the given columns (one row in, one row out)."""
    return df.select(*columns)


def keep_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case and white space matter; null never
    matches).  A column predicate, so Spark pushes it into the Parquet scan."""
    return df.where(F.col(column) == F.lit(value))


def flat_map_by_key(df: DataFrame, order: str = "seq", key: str = "id",
                    rules: dict[str, list[str]] | None = None) -> DataFrame:
    """Zero or more text outputs per row, chosen by the key's exact value.

    ``rules`` maps a key value to the columns emitted for it, in order; other keys emit
    nothing.  The default emits ``vc`` for ``s1`` and ``ts`` then ``vc`` for ``s2``.  Values are
    decimal text, nulls ``'null'``.  Output: ``order, n (0-based index in the row), value``.
    """
    rules = rules or {"s1": ["vc"], "s2": ["ts", "vc"]}
    choice = None
    for value, cols in rules.items():
        arr = F.array(*[text_or_null(c) for c in cols])
        cond = F.col(key) == F.lit(value)
        choice = F.when(cond, arr) if choice is None else choice.when(cond, arr)
    return df.where(F.col(key).isin(*rules)).select(order, F.posexplode(choice).alias("n", "value"))


def spread_evenly(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows over ``partitions`` partitions independent of content (round-robin shuffle,
    which unlike a random key stays deterministic when a task is retried)."""
    return df.repartition(partitions)


def partition_by_key(df: DataFrame, key: str | list[str], partitions: int | None = None) -> DataFrame:
    """Hash-partition rows so that all rows of one key value (null included) share a partition.

    Use it when rows of a key are then handled per partition; before a grouped aggregate or a
    join on the same key, leave the exchange to the planner instead.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if partitions:
        return df.repartition(partitions, *keys)
    return df.repartition(*keys)


def connect(left: DataFrame, right: DataFrame, left_name: str = "int", right_name: str = "string",
            left_id: str = "seq", left_value: str = "vc", right_id: str = "line_id",
            right_value: str = "value") -> DataFrame:
    """Carry two inputs of different value types as one dataset, without matching rows.

    Each row is tagged with its ``side``; ``src_id`` identifies it within its side and each side
    keeps its own typed payload column (null on the other side's rows).
    """
    lt = left.schema[left_value].dataType.simpleString()
    rt = right.schema[right_value].dataType.simpleString()
    a = left.select(F.lit(left_name).alias("side"), F.col(left_id).cast("bigint").alias("src_id"),
                    F.col(left_value).alias(f"{lt}_value"),
                    F.lit(None).cast(rt).alias(f"{'str' if rt == 'string' else rt}_value"))
    b = right.select(F.lit(right_name).alias("side"), F.col(right_id).cast("bigint").alias("src_id"),
                     F.lit(None).cast(lt).alias(f"{lt}_value"),
                     F.col(right_value).alias(f"{'str' if rt == 'string' else rt}_value"))
    return a.unionByName(b)

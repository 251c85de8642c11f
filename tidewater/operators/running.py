"""Per-record running aggregates, count windows and global windows over keyed, ordered rows.

Every operator here emits results in the order of an explicit arrival column (``seq`` by
default), never in the order Spark happens to read rows.  Keys are compared as exact text and a
null key is a key of its own.  Sums are widened to ``bigint``.

Which record's fields survive differs on purpose:

* ``running_sum`` / ``running_max`` keep the key's *first* ``ts`` next to the running value;
* ``running_max_by`` returns the *whole record* with the largest value so far (earlier wins ties;
  before any non-null value, the key's first record);
* ``running_reduce`` keeps the *latest-arriving* ``ts`` (the current row's) and the running sum.

All of them use the blocked prefix scan of ``operators.scan``, so a hot key is scanned by many
tasks in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import DEFAULT_ROWS_PER_BLOCK, Prefix, blocked_prefix


def running_sum(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc",
                carry: str = "ts", rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``order, key, carry = key's first carry value, value = running bigint sum``."""
    out = blocked_prefix(
        df.select(order, key, carry, value), [key], [order],
        [Prefix("__first", "first", F.col(carry)),
         Prefix("__sum", "sum", F.col(value).cast("bigint"))],
        rows_per_block=rows_per_block)
    return out.select(order, key, F.col("__first").alias(carry), F.col("__sum").alias(value))


def running_fields(df: DataFrame, fields: list[Prefix], key: str = "id", order: str = "seq",
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``order, key`` and one running column for each of ``fields``, every one folded by its own rule."""
    return blocked_prefix(df, [key], [order], fields, rows_per_block=rows_per_block) \
        .select(order, key, *[f.name for f in fields])


def running_max(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc",
                carry: str = "ts", rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """``order, key, carry = key's first carry value, value = running max`` (never decreases)."""
    out = blocked_prefix(
        df.select(order, key, carry, value), [key], [order],
        [Prefix("__first", "first", F.col(carry)), Prefix("__max", "max", F.col(value))],
        rows_per_block=rows_per_block)
    return out.select(order, key, F.col("__first").alias(carry), F.col("__max").alias(value))


# Rank of a reading for the running arg-max, as one 97-bit decimal: "has a value" above the value
# (offset to be non-negative) above the reversed arrival order.  A larger rank is a better
# record; any value beats none, and among equal values the earlier arrival wins.
_TWO_64 = 18446744073709551616
_TWO_96 = 79228162514264337593543950336
_TWO_31 = 2147483648
_MAX_LONG = 9223372036854775807


def arg_max_rank(value: str, order: str) -> Column:
    return F.expr(
        f"CAST(CASE WHEN `{value}` IS NULL THEN 0 ELSE 1 END AS DECIMAL(38,0)) * {_TWO_96}"
        f" + (CAST(coalesce(`{value}`, 0) AS DECIMAL(38,0)) + {_TWO_31}) * {_TWO_64}"
        f" + ({_MAX_LONG} - CAST(`{order}` AS DECIMAL(38,0)))")


def running_max_by(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc",
                   fields: tuple[str, ...] = ("ts",),
                   rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """For every row, the record with the largest ``value`` so far in its key.

    A null value ranks below every number, so until the key has a non-null value the winner is
    its first row, and among equal values the earliest row wins.  The winner's key is the row's
    own key.  Output: ``order, win_<order>, key, *fields, value``.
    """
    rank = arg_max_rank(value, order)
    specs = [Prefix("__win", "argmax", F.col(order), rank),
             Prefix("__v", "argmax", F.col(value), rank)]
    specs += [Prefix(f"__f_{f}", "argmax", F.col(f), rank) for f in fields]
    out = blocked_prefix(df.select(order, key, value, *fields), [key], [order], specs,
                         rows_per_block=rows_per_block)
    return out.select(order, F.col("__win").alias(f"win_{order}"), key,
                      *[F.col(f"__f_{f}").alias(f) for f in fields], F.col("__v").alias(value))


def running_reduce(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc",
                   latest: str = "ts", rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Left fold per key: ``latest`` from the current (latest-arriving) row, running sum of value."""
    out = blocked_prefix(df.select(order, key, latest, value), [key], [order],
                         [Prefix("__sum", "sum", F.col(value).cast("bigint"))],
                         rows_per_block=rows_per_block)
    return out.select(order, key, latest, F.col("__sum").alias(value))


def numbered(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc",
             rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Adds ``row_no`` (1-based position in the key), ``sum_to`` and ``nonnull_to``.

    ``sum_to`` is the bigint sum of non-null values of rows 1..row_no and ``nonnull_to`` their
    count, so the sum over any row range is a difference of two prefixes.
    """
    return blocked_prefix(
        df, [key], [order],
        [Prefix("row_no", "count", F.lit(1)),
         Prefix("sum_to", "sum", F.col(value).cast("bigint")),
         Prefix("nonnull_to", "count", F.col(value))],
        rows_per_block=rows_per_block).withColumn("row_no", F.col("row_no").cast("bigint"))


def count_window_tumbling(df: DataFrame, size: int = 5, key: str = "id", order: str = "seq",
                          value: str = "vc", rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Consecutive groups of ``size`` rows per key; only complete groups fire.

    Output: ``key, window_no (0-based), first_<order>, last_<order>, value = bigint sum``.
    """
    return tumbling_of_numbered(numbered(df.select(key, order, value), key, order, value, rows_per_block), size, key, order, value)


def tumbling_of_numbered(rows: DataFrame, size: int = 5, key: str = "id", order: str = "seq", value: str = "vc") -> DataFrame:
    """``count_window_tumbling`` of rows that have their ``row_no``."""
    grouped = (rows.withColumn("window_no", F.floor((F.col("row_no") - 1) / size).cast("bigint"))
               .groupBy(key, "window_no")
               .agg(F.count(F.lit(1)).alias("__n"), F.min(order).alias(f"first_{order}"),
                    F.max(order).alias(f"last_{order}"),
                    F.sum(F.col(value).cast("bigint")).alias(value)))
    return grouped.where(F.col("__n") == size).drop("__n")


def count_window_sliding(df: DataFrame, size: int = 5, slide: int = 2, key: str = "id",
                         order: str = "seq", value: str = "vc",
                         rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Fires on every ``slide``-th row of a key with the sum over its last ``size`` rows.

    Early windows are short: ``count = min(size, row_no)``.  Each row is sent to the windows that
    contain it (the firing rows ``r`` with ``r % slide == 0`` and ``row_no <= r < row_no + size``,
    at most ``ceil(size / slide)`` of them) and the windows are summed with a grouped aggregate,
    so no key is gathered in one task and the rows are read once.  A window exists when its
    firing row does.  Output: ``key, row_no, order, count, value``.
    """
    return sliding_of_numbered(numbered(df.select(key, order, value), key, order, value, rows_per_block), size, slide, key, order, value)


def sliding_of_numbered(rows: DataFrame, size: int = 5, slide: int = 2, key: str = "id", order: str = "seq",
                        value: str = "vc") -> DataFrame:
    """``count_window_sliding`` of rows that have their ``row_no``."""
    j = F.col("row_no")
    first = F.ceil(j / slide).cast("bigint") * slide
    last = j + (size - 1)
    # With a slide larger than the size, some rows are in no window.
    fires = F.when(first <= last, F.sequence(first, F.greatest(first, last), F.lit(slide).cast("bigint")))
    spread = rows.select(key, order, value, j, F.explode(
        F.filter(fires, lambda r: r >= j)).alias("__r"))
    grouped = spread.groupBy(key, "__r").agg(
        F.max(F.when(F.col("row_no") == F.col("__r"), F.col(order))).alias(order),
        F.sum(F.col(value).cast("bigint")).alias(value))
    return grouped.where(F.col(order).isNotNull()).select(
        key, F.col("__r").alias("row_no"), order,
        F.least(F.col("__r"), F.lit(size)).cast("bigint").alias("count"), value)


def every_nth_running_sum(df: DataFrame, n: int = 5, key: str = "id", order: str = "seq",
                          value: str = "vc", rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Global window that fires on every n-th row of a key with the running total so far."""
    return every_nth_of_numbered(numbered(df.select(key, order, value), key, order, value, rows_per_block), n, key, order, value)


def every_nth_of_numbered(rows: DataFrame, n: int = 5, key: str = "id", order: str = "seq", value: str = "vc") -> DataFrame:
    """``every_nth_running_sum`` of numbered rows."""
    return (rows.where(F.col("row_no") % n == 0)
            .select(key, "row_no", order,
                    F.when(F.col("nonnull_to") > 0, F.col("sum_to")).alias(value)))


def final_reduce(df: DataFrame, key: str = "id", order: str = "seq", value: str = "vc",
                 latest: str = "ts") -> DataFrame:
    """Global window fired once at end of input: one row per key.

    ``count, first_<order>, last_<order>, latest = value on the last-arriving row, value = sum``.
    A plain grouped aggregate: partial aggregation keeps hot keys cheap.
    """
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("count"),
        F.min(order).alias(f"first_{order}"),
        F.max(order).alias(f"last_{order}"),
        F.max_by(F.col(latest), F.col(order)).alias(latest),
        F.sum(F.col(value).cast("bigint")).alias(value))

"""Approximate aggregates with stated error, built on mergeable sketches.

* distinct counts use the HyperLogLog sketch (``hll_sketch_agg``), which keeps an exact list of
  hashes while small and has about 0.8 % relative standard error at ``lg_k = 14``; sketches
  merge, so partial aggregation happens before the shuffle and results can be rolled up;
* quantiles use ``percentile_approx`` (a Greenwald-Khanna summary), whose rank error is at most
  ``1 / accuracy`` of the group size and whose answers are always values of the group;
* frequent items use mergeable Misra-Gries summaries: every partition keeps at most
  ``capacity`` counters, each short of the true count by at most the partition's size over
  ``capacity + 1``; summing the summaries per item gives estimates short by at most
  ``N / (capacity + 1)`` in total, and only ``capacity`` rows per partition are shuffled.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.shipping import ship_by_value

ship_by_value(__name__)

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct non-null values.

    The sketch skips empty strings, so every value is fed with a one-character prefix: the empty
    string then counts like any other value, and distinct values stay distinct.
    """
    col = F.col(c) if isinstance(c, str) else c
    keyed = F.concat(F.lit("v"), col.cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(keyed, lg_k)).cast("bigint")


def approx_quantiles(c: Column | str, quantiles: list[float],
                     accuracy: int = QUANTILE_ACCURACY) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.percentile_approx(col, quantiles, accuracy)


def top_k(counts: DataFrame, k: int, count_col: str = "count", tie: str = "word") -> DataFrame:
    """The ``k`` rows with the largest counts (ties broken by ``tie``); planned as a per-partition
    top-k and a final merge of k rows per partition."""
    return counts.orderBy(F.col(count_col).desc(), F.col(tie)).limit(k)


DEFAULT_CAPACITY = 4096


def _misra_gries(column: str, capacity: int):
    def summarize(batches):
        counts = None
        for batch in batches:
            c = batch[column].value_counts()
            counts = c if counts is None else counts.add(c, fill_value=0)
        if counts is None or counts.empty:
            return
        if len(counts) > capacity:
            # Subtract the (capacity + 1)-th largest count: at most ``capacity`` items stay
            # positive, and no count drops by more than the partition size / (capacity + 1).
            floor = counts.nlargest(capacity + 1).iloc[-1]
            counts = counts[counts > floor] - floor
        yield pd.DataFrame({"item": counts.index.astype(str),
                            "count": counts.to_numpy(dtype="int64")})
    return summarize


def frequent_items(df: DataFrame, column: str, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """``item, est_count``: a mergeable frequent-items summary of a string column.

    Every estimate is at most the true count and at least the true count less
    ``rows / (capacity + 1)``; items missing from the result have counts below that bound.
    """
    per_partition = df.select(column).mapInPandas(_misra_gries(column, capacity),
                                                  "item string, count long")
    return per_partition.groupBy("item").agg(F.sum("count").alias("est_count"))

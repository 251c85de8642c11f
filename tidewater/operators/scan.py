"""Ordered per-key prefix aggregates that stay parallel when one key holds much of the data.

A running aggregate ("for every row, the aggregate over its key's rows up to this one") is a
window function ``agg(...).over(partitionBy(key).orderBy(order))``.  Written that way, every key
is sorted and scanned by a single task, so a key holding a third of a large table becomes a
third of the job on one core.

``prefix_aggregate`` splits each key's rows into *blocks* of consecutive order values:

1. every (key, block) is scanned locally with a window function, in parallel;
2. each (key, block) is summarised by an ordinary grouped aggregate (map-side partial
   aggregation, so no row is moved for it);
3. the summaries, one row per (key, block), are prefix-combined per key to give each block its
   carry-in from all earlier blocks;
4. the carry-in is joined back on (key, block), which the local scan's output is already
   partitioned by, and combined with the local value.

This is the classic two-level parallel prefix scan.  All aggregates used here are associative,
so the result equals the single-pass window function exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Most rows of a block when the caller does not choose; at this size one block sorts in memory.
DEFAULT_ROWS_PER_BLOCK = 1 << 20

# Most blocks of ``even_blocks``; beyond them blocks get larger.
MOST_BLOCKS = 1 << 12

KEY = "__scan_key"
BLOCK = "__scan_block"


@dataclass(frozen=True)
class Prefix:
    """One running aggregate: output column ``name`` = ``kind`` of ``value`` over the prefix.

    Kinds: ``sum`` and ``count`` (of non-null values); ``max`` and ``min`` (nulls skipped);
    ``first`` and ``last`` (the value on the earliest or latest row of the prefix in scan order,
    even when that value is null); ``argmax`` (the value on the row with the largest ``rank``,
    which must be non-null and unique within a key).

    Values and ranks of primitive or decimal types keep every aggregate hash-based; struct
    values or multi-column orders still work but fall back to sort-based aggregation.
    """

    name: str
    kind: str
    value: Column
    rank: Column | None = None


def _parts(spec: Prefix, order: list[str]):
    """``(value_agg, rank_agg or None, pick)`` for one spec; ``pick`` is max/min for arg kinds."""
    kind, value = spec.kind, spec.value
    if kind == "sum":
        return F.sum, None, None
    if kind == "count":
        return F.count, None, None
    if kind == "max":
        return F.max, None, None
    if kind == "min":
        return F.min, None, None
    if kind in ("first", "last", "argmax"):
        if kind == "argmax":
            rank = spec.rank
        elif len(order) == 1:
            rank = F.col(order[0])
        else:
            rank = F.struct(*[F.col(o) for o in order])
        pick = "min" if kind == "first" else "max"
        return pick, rank, pick
    raise ValueError(f"unknown prefix kind {kind!r}")


def _value_agg(spec: Prefix, order: list[str], value: Column, rank: Column | None) -> Column:
    agg, _, pick = _parts(spec, order)
    if pick is None:
        return agg(value)
    return F.min_by(value, rank) if pick == "min" else F.max_by(value, rank)


def _rank_agg(pick: str, rank: Column) -> Column:
    return F.min(rank) if pick == "min" else F.max(rank)


def _merge(spec: Prefix, order: list[str], value: Column, rank: Column | None) -> Column:
    """Aggregate of per-block summaries over earlier blocks."""
    agg, _, pick = _parts(spec, order)
    if pick is not None:
        return F.min_by(value, rank) if pick == "min" else F.max_by(value, rank)
    if spec.kind in ("sum", "count"):
        return F.sum(value)
    return agg(value)


def _combine(spec: Prefix, order: list[str], carry: Column, local: Column,
             carry_rank: Column | None, local_rank: Column | None) -> Column:
    kind = spec.kind
    if kind == "sum":
        return F.coalesce(carry + local, local, carry)
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if kind == "max":
        return F.greatest(carry, local)
    if kind == "min":
        return F.least(carry, local)
    _, _, pick = _parts(spec, order)
    earlier_wins = carry_rank < local_rank if pick == "min" else carry_rank > local_rank
    return F.when(local_rank.isNull() | earlier_wins, carry).otherwise(local)


def order_blocks(df: DataFrame, order_col: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK):
    """Block number along an integral order column, aiming at ``rows_per_block`` rows per block or
    fewer: there is at least one block for each core, as far as there are rows.

    Blocks are equal ranges of the order column, as wide as suits the values
    between its 5 % and 95 % quantiles, so far-off values (clocks that show 1970) cannot stretch every
    block; values outside that range fall into further blocks below or above it.  The block is
    monotone in the order column, so ordering by (block, order) equals ordering by order.  It
    costs one small aggregate job.
    """
    bounds, n = df.agg(F.percentile_approx(order_col, [0.05, 0.95], 1000),
                       F.count(F.col(order_col))).first()
    if not n or not bounds or bounds[0] is None:
        return F.lit(0).cast("bigint")
    lo, hi = int(bounds[0]), int(bounds[1])
    blocks = max(math.ceil(n / max(1, rows_per_block)), min(n, df.sparkSession.sparkContext.defaultParallelism))
    width = max(1, math.ceil((hi - lo + 1) / (0.9 * blocks)))
    # In doubles, which keep the order, no 64-bit value overflows.
    return F.floor((F.col(order_col).cast("double") - F.lit(float(lo))) / F.lit(float(width))).cast("bigint")


def even_blocks(df: DataFrame, order_col: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> list[float]:
    """Where to cut an order column into blocks of about ``rows_per_block`` rows or fewer, however its values lie.

    There is at least one block for each core, as far as there are distinct values, and at most
    ``MOST_BLOCKS``.  It costs one small aggregate job.
    """
    steps = [step / MOST_BLOCKS for step in range(1, MOST_BLOCKS)]
    values, n = df.agg(F.percentile_approx(F.col(order_col).cast("double"), steps, 10 * MOST_BLOCKS),
                       F.count(F.col(order_col))).first()
    blocks = min(MOST_BLOCKS, max(math.ceil(n / max(1, rows_per_block)), df.sparkSession.sparkContext.defaultParallelism))
    return sorted({values[MOST_BLOCKS * number // blocks - 1] for number in range(1, blocks)}) if n else []


def in_blocks(df: DataFrame, order_col: str, edges: list[float], name: str) -> DataFrame:
    """Adds the number of each row's block between ``edges``, from 0; rows without a value are in the first."""
    place = Bucketizer(splits=[-math.inf, *edges, math.inf], inputCol=order_col, outputCol=name)
    return place.transform(df).withColumn(name, F.coalesce(F.col(name), F.lit(0)).cast("int"))


def prefix_aggregate(df: DataFrame, keys: list[str], order: list[str], specs: list[Prefix],
                     block: Column | None = None, inclusive: bool = True) -> DataFrame:
    """Add one column per ``Prefix`` with its aggregate over the key's rows before this one.

    ``order`` must give a total order within each key.  ``inclusive`` includes the current row.
    ``block`` is a column monotone in ``order`` (see ``order_blocks``); without it each key is
    scanned as one block.  Null key values form a group of their own.  With no keys, the
    prefix runs over the whole table, which then must be given a block column.

    The block summaries are grouped aggregates of the input with partial aggregation, so the
    second use of the input shuffles one row per (key, block) and task, not the rows themselves.
    """
    key_col = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    upper = Window.currentRow if inclusive else -1
    base = df.withColumn(KEY, key_col).withColumn(BLOCK, block if block is not None else F.lit(0))
    ranks = {s.name: _parts(s, order)[1] for s in specs}
    picks = {s.name: _parts(s, order)[2] for s in specs}

    w = (Window.partitionBy(KEY, BLOCK).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, upper))
    # All window expressions in one projection: one Window operator over one sort.
    local_cols = []
    for s in specs:
        local_cols.append(_value_agg(s, order, s.value, ranks[s.name]).over(w).alias(f"__l_{s.name}"))
        if ranks[s.name] is not None:
            local_cols.append(_rank_agg(picks[s.name], ranks[s.name]).over(w).alias(f"__lr_{s.name}"))
    local = base.select("*", *local_cols)

    if block is None:
        out = local
        for s in specs:
            out = out.withColumn(s.name, F.col(f"__l_{s.name}"))
    else:
        sums = []
        for s in specs:
            sums.append(_value_agg(s, order, s.value, ranks[s.name]).alias(f"__b_{s.name}"))
            if ranks[s.name] is not None:
                sums.append(_rank_agg(picks[s.name], ranks[s.name]).alias(f"__br_{s.name}"))
        summary = base.groupBy(KEY, BLOCK).agg(*sums)
        before = (Window.partitionBy(KEY).orderBy(BLOCK)
                  .rowsBetween(Window.unboundedPreceding, -1))
        carry_cols = [F.col(KEY).alias("__c_key"), F.col(BLOCK).alias("__c_block")]
        for s in specs:
            rank = F.col(f"__br_{s.name}") if ranks[s.name] is not None else None
            carry_cols.append(_merge(s, order, F.col(f"__b_{s.name}"), rank)
                              .over(before).alias(f"__c_{s.name}"))
            if rank is not None:
                carry_cols.append(_rank_agg(picks[s.name], rank).over(before).alias(f"__cr_{s.name}"))
        carry = summary.select(*carry_cols)
        joined = local.join(
            carry, (local[KEY] == carry["__c_key"]) & (local[BLOCK] == carry["__c_block"]), "left")
        out = joined
        for s in specs:
            has_rank = ranks[s.name] is not None
            out = out.withColumn(s.name, _combine(
                s, order, F.col(f"__c_{s.name}"), F.col(f"__l_{s.name}"),
                F.col(f"__cr_{s.name}") if has_rank else None,
                F.col(f"__lr_{s.name}") if has_rank else None))
    drop = [KEY, BLOCK, "__c_key", "__c_block"]
    for s in specs:
        drop += [f"__l_{s.name}", f"__lr_{s.name}", f"__c_{s.name}", f"__cr_{s.name}"]
    return out.drop(*[c for c in drop if c in out.columns])


def blocked_prefix(df: DataFrame, keys: list[str], order: list[str], specs: list[Prefix],
                   block_col: str | None = None, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                   inclusive: bool = True, stats: DataFrame | None = None) -> DataFrame:
    """``prefix_aggregate`` with blocks cut along one order column (default: the first).

    When ``block_col`` is not the first order column, the order columns before it become part
    of the block, which keeps blocks monotone in the full order (for example blocks of offsets
    within each topic partition for the order ``(partition, offset)``).  Block widths come from
    the range and row count of ``block_col`` in ``stats`` (default: ``df`` itself); pass the
    source table when ``df`` is expensive to compute, with ``rows_per_block`` counted in its
    rows.  A scan without keys is spread over its blocks too, so no task ever holds more than
    about one block.
    """
    block_col = block_col or order[0]
    block = order_blocks(stats if stats is not None else df, block_col, rows_per_block)
    leading = order[:order.index(block_col)]
    if leading:
        block = F.struct(*[F.col(c) for c in leading], block.alias("__b"))
    return prefix_aggregate(df, keys, order, specs, block, inclusive)

"""A caller's own functions over keyed rows: ordered folds, mergeable aggregates and window functions.

Built-in expressions cover sums, extremes and the like, on every core at once; these operators are for rules
that no expression states.  Rows are handed over one by one as named tuples, in order, while they stream
through a task, so a group of any size runs in little memory.  What the caller's functions refer to travels
with the tasks if its module is registered with ``tidewater.shipping``.

A fold or a window function sees all rows of its key one after the other, so a key is one task's work.  An
aggregate that can ``merge`` isn't bound by that: hot keys are aggregated by many tasks.
"""

from __future__ import annotations

import pickle
from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import order_blocks
from tidewater.shipping import ship_by_value

ship_by_value(__name__)

ROWS_AT_ONCE = 1 << 13
#: Keys whose accumulators a task holds before it sends them on.
KEYS_AT_ONCE = 1 << 16


def map_rows(df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """``function`` over the rows of each partition, as named tuples; it returns tuples of ``schema``."""
    fields = df.columns
    result = df.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches):
        row = namedtuple("Row", fields, rename=True)
        rows = (row(*values) for batch in batches for values in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        made = iter(function(rows))
        while ready := list(islice(made, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*ready, strict=True), result, strict=True)], schema=result)

    return df.mapInArrow(run, schema)


def process_groups(df: DataFrame, keys: list[str], order: list[str], function: Callable, schema: str, passes: int = 1) -> DataFrame:
    """``function(key, rows)`` over the rows of each key (or key and window) in ``order``; it yields tuples of ``schema``.

    ``key`` is a tuple of the values of ``keys``; null is a value like any other.  A function that must read its
    rows more than once states how often in ``passes`` and takes as many iterators, one after the other:
    ``function(key, rows, again)``.  The rows are then sent that many times instead of being held.
    """
    width = len(keys)
    rows = df.select(*keys, *[c for c in df.columns if c not in keys])
    if passes > 1:
        rows = rows.withColumn("__pass", F.explode(F.sequence(F.lit(1), F.lit(passes))))
    dealt = rows.repartition(*keys).sortWithinPartitions(*keys, *(["__pass"] if passes > 1 else []), *order)

    def one_pass(turns):
        for _, part in islice(turns, 1):
            yield from part

    def run(rows):
        for key, group in groupby(rows, lambda row: row[:width]):
            if passes == 1:
                yield from function(key, group)
            else:
                turns = groupby(group, itemgetter(-1))
                yield from function(key, *(one_pass(turns) for _ in range(passes)))

    return map_rows(dealt, run, schema)


def fold_in_order(df: DataFrame, keys: list[str], order: list[str], step: Callable, schema: str, start=None) -> DataFrame:
    """``step(state, row) -> (state, result)`` over each key's rows in ``order``, beginning with ``start``.

    Returns every result that isn't None, as a row of ``schema``.
    """

    def fold(key, rows):
        state = start
        for row in rows:
            state, result = step(state, row)
            if result is not None:
                yield result

    return process_groups(df, keys, order, fold, schema)


class Aggregate:
    """A caller's aggregate: what ``start`` returns takes in rows by ``add`` and other rows' accumulators by ``merge``.

    Accumulators are small and can be pickled.  ``result`` turns one into a tuple of the result's columns.
    """

    def start(self):
        raise NotImplementedError

    def add(self, state, row):
        raise NotImplementedError

    def merge(self, earlier, later):
        raise NotImplementedError

    def result(self, state) -> tuple:
        raise NotImplementedError


def fields_of(df: DataFrame, names: list[str]) -> str:
    return ", ".join(f"`{name}` {df.schema[name].dataType.simpleString()}" for name in names)


def aggregate_groups(df: DataFrame, keys: list[str], aggregate: Aggregate, schema: str) -> DataFrame:
    """``keys`` and the ``aggregate`` of each key's rows (``schema``), in any order.

    Each task adds up its own rows first and sends one accumulator a key, so a hot key costs no more than others.
    """
    width = len(keys)

    def add_up(rows):
        states = {}
        for row in rows:
            key = row[:width]
            states[key] = aggregate.add(states[key] if key in states else aggregate.start(), row)
            if len(states) == KEYS_AT_ONCE:
                yield from ((*key, pickle.dumps(state)) for key, state in states.items())
                states = {}
        yield from ((*key, pickle.dumps(state)) for key, state in states.items())

    def merge(key, rows):
        state = pickle.loads(next(rows)[-1])
        for row in rows:
            state = aggregate.merge(state, pickle.loads(row[-1]))
        yield (*key, *aggregate.result(state))

    rows = df.select(*keys, *[c for c in df.columns if c not in keys])
    sums = map_rows(rows, add_up, f"{fields_of(df, keys)}, __state binary")
    return process_groups(sums, keys, [], merge, f"{fields_of(df, keys)}, {schema}")


def aggregate_sessions(df: DataFrame, key: str, time: str, order: str, gap: int, aggregate: Aggregate, schema: str) -> DataFrame:
    """``key, start_<time>, end_<time>`` and the ``aggregate`` of each session: rows of a key at most ``gap`` apart.

    ``time`` is an integer; rows without one are left out.  Rows are added, and accumulators merged, by ``time`` and
    then ``order``, so the aggregate may depend on that.  The time line is cut into blocks that are aggregated in
    parallel.  Only the first and last session of a key in a block can go on in another, and only their
    accumulators meet in one task.
    """
    rows = df.where(F.col(time).isNotNull())
    rows = rows.select(key, order_blocks(rows, time).alias("__block"), time, *[c for c in df.columns if c not in (key, time)])

    def sessions(key, rows):
        whole, block = key
        first = last = state = None
        edge = True
        for row in rows:
            if state is not None and row[2] - last > gap:
                yield whole, None if edge else block, first, last, pickle.dumps(state)
                state, edge = None, False
            if state is None:
                first, state = row[2], aggregate.start()
            last, state = row[2], aggregate.add(state, row)
        yield whole, None, first, last, pickle.dumps(state)

    def join(key, parts):
        first = last = state = None
        for _, _, begins, ends, more in parts:
            more = pickle.loads(more)
            if state is not None and begins - last <= gap:
                last, state = ends, aggregate.merge(state, more)
                continue
            if state is not None:
                yield key[0], first, last, *aggregate.result(state)
            first, last, state = begins, ends, more
        yield key[0], first, last, *aggregate.result(state)

    number = df.schema[time].dataType.simpleString()
    parts = process_groups(rows, [key, "__block"], [time, order], sessions,
                           f"{fields_of(df, [key])}, inside long, begins {number}, ends {number}, state binary")
    return process_groups(parts, [key, "inside"], ["begins"], join,
                          f"{fields_of(df, [key])}, `start_{time}` {number}, `end_{time}` {number}, {schema}")

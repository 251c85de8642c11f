"""Cutting found spans out of the documents they were found in."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.utf8 import binary_column, chunks, join_runs, text_bytes, word_bounds

#: What identifies a row: its id, and its text's hash where an id repeats with another text.
PLACE = ["place_id", "place_text"]
SPANS = "place_id long, place_text long, start long, stop long"
ADDED = ["kept", "n_units", "n_removed", "n_spans"]


def placed(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``place_id``, ``place_text`` and ``text`` of every row that has a text."""
    return documents.where(F.col(text_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("place_id"), F.xxhash64(text_column).alias("place_text"),
        F.col(text_column).alias("text"))


def row_order(batch: pa.RecordBatch) -> np.ndarray:
    """The rank of each row of a batch in the order of ids (null first); equal places are equal."""
    ids = batch.column("place_id")
    known = np.asarray(ids.is_valid())
    keys = [np.asarray(batch.column("place_text")), np.asarray(ids.fill_null(0)), known]
    order = np.lexsort(keys)
    step = np.zeros(len(order), np.int64)
    step[1:] = np.any([np.diff(key[order].astype(np.int64)) != 0 for key in keys], axis=0)
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(step)
    return rank


def _marked(spans: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Which units the span lists cover; ``bounds`` has each row's first unit and the end."""
    edge = np.zeros(bounds[-1] + 1, np.int64)
    flat = spans.flatten()
    if len(flat):
        counts = np.asarray(spans.value_lengths().fill_null(0))
        base = np.repeat(bounds[:-1], counts)
        np.add.at(edge, base + np.asarray(flat.field("start")), 1)
        np.add.at(edge, base + np.asarray(flat.field("stop")), -1)
    return np.cumsum(edge[:-1]) > 0


def _whole_characters(data: np.ndarray, removed: np.ndarray) -> np.ndarray:
    """Only the characters of which every byte is removed."""
    if not len(data):
        return removed
    first = np.flatnonzero((data & 0xC0) != 0x80)
    sizes = np.diff(np.append(first, len(data)))
    return np.repeat(np.logical_and.reduceat(removed, first), sizes)


def cut_spans(documents: DataFrame, spans: DataFrame, id_column: str, text_column: str,
              words: bool = False, whole_characters: bool = False) -> DataFrame:
    """Add what is left of each text without the given spans, and counts.

    ``spans`` has the columns of ``SPANS``; they count bytes, or words with ``words``.  Added are
    ``kept`` (the remaining bytes; with ``words`` the remaining words joined by one space),
    ``n_units`` (bytes or words before), ``n_removed`` and ``n_spans`` (maximal removed runs).
    Columns of those names are replaced.  Spans may overlap.  ``whole_characters`` keeps
    characters of which a span covers only some bytes, so that ``kept`` is valid UTF-8.
    """
    documents = documents.drop(*ADDED)
    columns = documents.columns
    listed = spans.groupBy(*PLACE).agg(F.collect_list(F.struct("start", "stop")).alias("cut_spans"))
    keyed = documents.withColumn("cut_id", F.col(id_column).cast("long")) \
        .withColumn("cut_text", F.xxhash64(text_column))
    joined = keyed.join(listed, keyed.cut_id.eqNullSafe(listed.place_id)
                        & (keyed.cut_text == listed.place_text), "left") \
        .select(*columns, "cut_spans")
    added = "kept binary, n_units long, n_removed long, n_spans long"
    schema = T.StructType(documents.schema.fields + T._parse_datatype_string(added).fields)
    names = schema.names

    def cut(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(text_column))
            lists = batch.column("cut_spans")
            parts = [_cut(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], lists.slice(a, b - a))
                     for a, b in chunks(offsets)]
            if parts:
                new = [pa.concat_arrays(column) for column in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(name) for name in columns] + new, names=names)

    def _cut(data, offsets, lists):
        if words:
            starts, ends, bounds = word_bounds(data, offsets)
        else:
            bounds = offsets
        removed = _marked(lists, bounds)
        if whole_characters and not words:
            removed = _whole_characters(data, removed)
        units = np.diff(bounds)
        total = np.concatenate([[0], np.cumsum(removed)])
        opens = removed.copy()
        opens[1:] &= ~removed[:-1]
        edges = bounds[:-1][bounds[:-1] < bounds[1:]]
        opens[edges] = removed[edges]
        runs = np.concatenate([[0], np.cumsum(opens)])
        left = np.concatenate([[0], np.cumsum(~removed)])[bounds]
        if words:
            keep = ~removed
            # Each kept word brings the byte after it, which becomes the space before the next.
            padded = np.append(data, np.uint8(0x20))
            kept, at = join_runs(padded, starts[keep], ends[keep] + 1)
            kept[at[1:] - 1] = 0x20
            last = np.zeros(len(kept), bool)
            filled = left[1:][left[1:] > left[:-1]]
            last[at[filled] - 1] = True
            row_ends = at[left] - np.concatenate([[0], np.cumsum(left[1:] > left[:-1])])
            kept = binary_column(kept[~last], row_ends)
        else:
            kept = binary_column(data[~removed], left)
        return [kept, pa.array(units), pa.array(np.diff(total[bounds])), pa.array(np.diff(runs[bounds]))]

    return joined.mapInArrow(cut, schema)

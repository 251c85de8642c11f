"""Removal of byte strings that occur earlier in the corpus, by blockwise suffix sorting.

A *window* is a run of bytes of one document.  A byte goes if a window that covers it also starts
earlier: in a document with a smaller id, or earlier in the same one.

1. Every window has an anchor: its smallest run of ``GRAM`` bytes, by hash.  Equal windows have
   equal anchors.  A merged sketch of all anchors tells which may occur twice.  Only windows at
   those go on, as slices: the bytes of all neighbouring windows with one anchor.
2. Slices are dealt out by anchor, so equal windows meet.  Each task sorts the suffixes of one
   bucket of slices at a time.  Sorting compares three bytes at a time; longer ties are resolved by
   the ranks, computed beforehand, of the suffixes at a difference cover of the positions.  Memory
   is bounded by the bucket.  Neighbours in suffix order that share a window's length are repeats.
3. Slices of a very frequent anchor are spread over several buckets.  What is first in its bucket
   is then compared between buckets by a 128-bit hash of the window, one row for each bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.cutting import PLACE, cut_spans, placed, row_order
from tidewater.llm.repeats import estimated, later_copies, later_occurrence
from tidewater.llm.utf8 import (Rolling, binary_column, join_runs, mix, text_bytes, text_chunks,
                                whole_windows, window_anchors)

#: Length in bytes of the runs among which anchors are chosen, for windows of 64 bytes or more.
GRAM = 32
#: Bytes of text whose suffixes are sorted at once; ranks of a third of it must fit 21 bits.
BUCKET_BYTES = 1_000_000
#: Slices of one anchor beyond which they are spread over several buckets.
MOST_SLICES = 4096

SLICES = "anchor long, part int, place_id long, place_text long, start long, windows int, slice binary"
WINDOWS = "place_id long, place_text long, start long, stop long, key1 long, key2 long"


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Rank of each key from 1, equal keys having equal ranks."""
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.append(1, np.diff(keys[order]) != 0))
    return ranks


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first ``depth`` symbols at least.

    The positions that leave 1 or 2 when divided by 3 are a difference cover: for any two
    positions, both are in it after the same 0, 1 or 2 steps.  Their suffixes are ranked first, by
    the same method on a text of triples.  The others are sorted by one symbol and the rank that
    follows, and merged with them by at most two symbols and a rank.  ``text`` holds numbers from 1
    to 2^21 - 1.
    """
    size = len(text)
    padded = np.concatenate([text.astype(np.int64), np.zeros(3, np.int64)])
    ones, twos = np.arange(1, size + (size % 3 == 1), 3), np.arange(2, size, 3)
    cover = np.concatenate([ones, twos])
    names = _ranks((padded[cover] << 42) | (padded[cover + 1] << 21) | padded[cover + 2]) if len(cover) \
        else np.zeros(0, np.int64)
    if depth > 3 and len(cover) and names.max() < len(cover):
        order = suffix_order(names, -(-depth // 3))
        names = np.empty(len(cover), np.int64)
        names[order] = np.arange(1, len(cover) + 1)
    rank = np.zeros(size + 4, np.int64)
    rank[cover] = names
    cover = cover[np.argsort(names, kind="stable")]
    cover = cover[cover < size]
    rest = np.arange(0, size, 3)
    key = (padded[rest] << 22) | rank[rest + 1]
    order = np.argsort(key, kind="stable")
    rest, key = rest[order], key[order]
    first, second = cover[cover % 3 == 1], cover[cover % 3 == 2]
    before = np.searchsorted((padded[first] << 22) | rank[first + 1], key)
    longer = (padded[rest] << 42) | (padded[rest + 1] << 22) | rank[rest + 2]
    before += np.searchsorted((padded[second] << 42) | (padded[second + 1] << 22) | rank[second + 2], longer)
    merged = np.empty(size, np.int64)
    # Beyond ``depth`` ranks may disagree; the order among such equals doesn't matter.
    at = np.maximum.accumulate(before) + np.arange(len(rest))
    free = np.ones(size, bool)
    free[at] = False
    merged[at], merged[free] = rest, cover
    return merged


def _equal_neighbours(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether each start has the same ``length`` bytes after it as the one before."""
    same = np.ones(max(0, len(starts) - 1), bool)
    for at in [*range(0, length - 7, 8), length - 8]:
        words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))[starts + at]
        same &= words[1:] == words[:-1]
    return np.append(False, same)[:len(starts)]


def repeated_windows(text: np.ndarray, starts: np.ndarray, place: np.ndarray, length: int) -> np.ndarray:
    """Which windows at ``starts`` (ascending) also occur at a smaller ``place`` in this bucket."""
    wanted = np.full(len(text), -1)
    wanted[starts] = np.arange(len(starts))
    ranked = wanted[suffix_order(text.astype(np.int64) + 1, length)]
    ranked = ranked[ranked >= 0]
    heads = np.flatnonzero(~_equal_neighbours(text, starts[ranked], length))
    least = np.minimum.reduceat(place[ranked], heads) if len(heads) else place[:0]
    later = np.zeros(len(starts), bool)
    later[ranked] = place[ranked] > np.repeat(least, np.diff(np.append(heads, len(ranked))))
    return later


def _byte_windows(data, offsets, window):
    """First and last position of each run of windows with one anchor, its anchor, and all grams."""
    grams = Rolling(data).windows(GRAM)
    anchors = window_anchors(grams, window - GRAM + 1)
    anchors[~whole_windows(offsets, window, len(anchors))] = -1
    turn = np.flatnonzero(np.diff(anchors, prepend=-2, append=-2))
    begin, end = turn[:-1], turn[1:]
    real = anchors[begin] >= 0 if len(begin) else np.zeros(0, bool)
    return begin[real], end[real], anchors[begin[real]], grams


def repeated_strings(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     window: int = 100, most_slices: int = MOST_SLICES,
                     broadcast_segments: int | None = None) -> DataFrame:
    """Spans of bytes (``place_id, place_text, start, stop``) that an earlier window also has.

    ``broadcast_segments`` is the largest sketch to broadcast (see ``repeats``); the result is the same.
    """
    rows = placed(documents, id_column, text_column)

    def anchor_hashes(batch):
        for first, data, offsets in text_chunks(batch.column("text")):
            begin, _, anchors, grams = _byte_windows(data, offsets, window)
            yield np.searchsorted(offsets, begin, side="right") - 1 + first, grams[anchors]

    rows, estimates = estimated(rows, anchor_hashes, most_slices, broadcast_segments)

    def slices(batches):
        for batch in batches:
            most = estimates(batch)
            data, offsets = text_bytes(batch.column("text"))
            found = [np.zeros((5, 0), np.int64)]
            for first, part, bounds in text_chunks(batch.column("text")):
                begin, end, anchors, grams = _byte_windows(part, bounds, window)
                hashes = grams[anchors]
                keep = most(hashes) > 1
                begin, end, hashes = begin[keep], end[keep], hashes[keep]
                keys = [Rolling(part, which).runs(begin, end + window - 1) for which in (0, 1)]
                found.append(np.stack([begin + offsets[first], end + offsets[first],
                                       *(column.view(np.int64) for column in (hashes, *keys))]))
            begin, end, hashes, *keys = np.concatenate(found, axis=1)
            row = np.searchsorted(offsets, begin, side="right") - 1
            place = (row_order(batch)[row] << 32) + begin - offsets[row] if len(row) else row
            later = later_copies(keys, place)
            # Slices that repeat within the batch are settled.  They go on as spans without bytes,
            # neighbours as one, and may go to any task.
            at = np.flatnonzero(later)
            joined = (end[at[:-1]] == begin[at[1:]]) & (row[at[:-1]] == row[at[1:]])
            head, tail = at[np.append(True, ~joined)[:len(at)]], at[np.append(~joined, True)[:len(at)]]
            rest = np.flatnonzero(~later)
            crowd = most(hashes[rest].view(np.uint64))
            parts = np.where(crowd > most_slices, -(-crowd // most_slices), 0)
            spread = np.where(parts > 0, place[rest] % 1_000_003 % np.maximum(parts, 1), -1)
            blob, bytes_at = join_runs(data, begin[rest], end[rest] + window - 1)
            pick = np.concatenate([rest, head])
            stop = np.concatenate([end[rest], end[tail]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([hashes[rest], mix(place[head].view(np.uint64)).view(np.int64)])),
                 pa.array(np.concatenate([spread, np.full(len(head), -2)]), pa.int32())]
                + [batch.column(name).take(pa.array(row[pick])) for name in PLACE]
                + [pa.array(begin[pick] - offsets[row[pick]]), pa.array((stop - begin[pick]).astype(np.int32)),
                   binary_column(blob, np.append(bytes_at, np.full(len(head), bytes_at[-1])))],
                ["anchor", "part", *PLACE, "start", "windows", "slice"])

    def settle(table):
        """Spans repeated within one bucket; and the other windows of anchors with more buckets."""
        order = row_order(table)
        place = (order << 32) + np.asarray(table.column("start"))
        table = table.take(pa.array(np.argsort(place, kind="stable")))
        place.sort()
        blob, at = text_bytes(table.column("slice"))
        count = np.asarray(table.column("windows")).astype(np.int64)
        settled = np.diff(at) == 0
        # Slices alike as a whole need no sorting beyond their first.
        keys = [Rolling(blob, which).runs(at[:-1], at[1:]) for which in (0, 1)]
        settled |= later_copies([*keys, settled], place)
        held = np.where(settled, 0, count)
        text, text_at = join_runs(blob, at[:-1], np.where(settled, at[:-1], at[1:]))
        begins = np.cumsum(held) - held
        step = np.arange(held.sum()) - np.repeat(begins, held)
        owner = np.repeat(np.arange(len(held)), held)
        starts = text_at[owner] + step
        later = repeated_windows(text, starts, place[owner] + step, window) if len(starts) else settled[:0]
        base = np.asarray(table.column("start"))
        parted = np.asarray(table.column("part"))[owner] >= 0
        new = later & ~(np.append(False, later[:-1])[:len(later)] & (step > 0))
        last = later & ~(np.append(later[1:], False)[:len(later)] & (np.append(step[1:], 0)[:len(step)] > 0))
        open_ = np.flatnonzero(parted & ~later)
        row = np.concatenate([np.flatnonzero(settled), owner[new], owner[open_]])
        start = np.concatenate([base[settled], (base[owner] + step)[new], (base[owner] + step)[open_]])
        stop = np.concatenate([(base + count)[settled] - 1, (base[owner] + step)[last],
                               (base[owner] + step)[open_]]) + window
        keys = [Rolling(text, which).runs(starts[open_], starts[open_] + window) for which in (0, 1)]
        done = len(row) - len(open_)
        filler = np.arange(done, dtype=np.int64)
        return pa.RecordBatch.from_arrays(
            [table.column(name).take(pa.array(row)) for name in PLACE]
            + [pa.array(start), pa.array(stop), pa.array(np.concatenate([filler, keys[0].view(np.int64)])),
               pa.array(np.concatenate([filler, keys[1].view(np.int64)]), mask=np.arange(len(row)) < done)],
            ["place_id", "place_text", "start", "stop", "key1", "key2"])

    def buckets(batches):
        """Whole anchors, gathered until a bucket is full."""
        held, size = [], 0
        for batch in batches:
            group = np.asarray(batch.column("anchor")) ^ np.asarray(batch.column("part"))
            turn = np.flatnonzero(np.diff(group)) + 1
            if held and len(group) and group[0] != held_group:
                turn = np.append(0, turn)
            bytes_at = np.concatenate([[0], np.cumsum(np.diff(text_bytes(batch.column("slice"))[1]))])
            begin = 0
            for cut in turn:
                if size + bytes_at[cut] - bytes_at[begin] >= BUCKET_BYTES:
                    held.append(batch.slice(begin, cut - begin))
                    yield settle(_one_batch(held))
                    held, size, begin = [], 0, cut
            held.append(batch.slice(begin))
            size += bytes_at[-1] - bytes_at[begin]
            held_group = group[-1] if len(group) else None
        if held:
            yield settle(_one_batch(held))

    windows = rows.mapInArrow(slices, SLICES).repartition("anchor", "part") \
        .sortWithinPartitions("anchor", "part").mapInArrow(buckets, WINDOWS)
    later = later_occurrence(["key1", "key2"], [*PLACE, "start"])
    # Spans without a second key were settled within their bucket.
    return windows.withColumn("later", later).where(F.col("key2").isNull() | F.col("later")) \
        .select(*PLACE, "start", "stop")


def _one_batch(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def remove_repeated_strings(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            window: int = 100, whole_characters: bool = False) -> DataFrame:
    """Add ``kept``: the UTF-8 bytes of each text without strings that occur earlier.

    Also added: ``n_units`` (bytes before), ``n_removed`` and ``n_spans`` (maximal removed runs);
    columns of those names are replaced, all others pass through.  ``window`` is 64 or more.  With
    ``whole_characters`` a character stays unless all its bytes go, so ``kept`` is valid UTF-8.  A
    null or empty text keeps nothing and loses nothing; one shorter than the window stays whole.
    A null id counts as smaller than all others.  Rows alike in id and text stand at one place and
    stay alike; where an id repeats with another text, the hash of the text orders them.
    """
    spans = repeated_strings(documents, id_column, text_column, window)
    return cut_spans(documents, spans, id_column, text_column, whole_characters=whole_characters)

"""How often hashes occur in a corpus at most, from merged count-min sketches that grow with it.

A sketch has segments; a hash belongs to one and has two counters there.  There is a segment for every
32 MB of text, so about one unrepeated hash in seventy passes for a repeated one at every size.  Tasks
sketch the hashes of their own rows, sketches are added up segment by segment in parallel, and what is
left is one bit per counter ("two or more") and the largest counts.

The merged sketch of a small corpus (1 GB) is broadcast.  A larger one stays where it is: hashes are
sent to their segments, and those that may be repeated come back to their rows.  Counters only
overestimate, so no repeated hash is ever missed.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import cut_lineage
from tidewater.llm.cutting import PLACE
from tidewater.llm.utf8 import Made, mix

#: Counters of a hash's segment in each of two halves, as a power of two.
HALF_BITS = 23
#: Text whose hashes one segment counts: at one hash in 32 bytes, an eighth of a half's counters.
SEGMENT_TEXT = 1 << 25
BYTES_PER_HASH = 32
#: Segments that are broadcast at most, of 2 MB each.
BROADCAST_SEGMENTS = 32
#: Hashes a task gathers before it writes out a sketch of them.
MOST_HASHES = 1 << 22
#: A count above this share of all hashes is told to every task, so that no segment is asked for it.
HEAVY_SHARE = 1 << 14

SKETCHES = "segment int, half int, cells binary, counts binary"
MERGED = "segment int, half int, bits binary, crowded binary, counts binary, heavy boolean"


def _segments(hashes: np.ndarray, segments: int) -> np.ndarray:
    return (mix(hashes ^ np.uint64(0x9E3779B97F4A7C15)) % np.uint64(segments)).astype(np.int64)


def _cells(hashes: np.ndarray) -> list[np.ndarray]:
    """The counter of each hash in the first and in the second half of its segment."""
    mixed, mask = mix(hashes), np.uint64((1 << HALF_BITS) - 1)
    return [((mixed >> np.uint64(shift)) & mask).astype(np.int64) for shift in (0, HALF_BITS)]


def _crowds(hashes: np.ndarray, segment: np.ndarray, crowded: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The smaller count of each hash whose counters are both among the ``crowded``, or else 0."""
    if not len(crowded):
        return np.zeros(len(hashes), np.int64)
    least = np.full(len(hashes), np.iinfo(np.int64).max)
    for half, cell in enumerate(_cells(hashes)):
        code = ((2 * segment + half) << HALF_BITS) + cell
        at = np.minimum(np.searchsorted(crowded, code), len(crowded) - 1)
        least = np.minimum(least, np.where(crowded[at] == code, counts[at], 0))
    return least


def _most(hashes: np.ndarray, segment: np.ndarray, bits: np.ndarray, crowded: np.ndarray,
          counts: np.ndarray) -> np.ndarray:
    """Upper bounds of how often hashes occur: 1, the count of a crowd, or 2 for anything between."""
    found = np.ones(len(hashes), bool)
    for half, cell in enumerate(_cells(hashes)):
        code = ((2 * segment + half) << HALF_BITS) + cell
        found &= (bits[code >> 3] >> (7 - (code & 7)).astype(np.uint8)) & 1 == 1
    return np.maximum(np.where(found, 2, 1), _crowds(hashes, segment, crowded, counts))


def _sketch(hashes: list[np.ndarray], segments: int) -> pa.RecordBatch:
    gathered = np.concatenate(hashes)
    segment = _segments(gathered, segments)
    rows = []
    for half, cell in enumerate(_cells(gathered)):
        code, n = np.unique((segment << HALF_BITS) + cell, return_counts=True)
        own, first = np.unique(code >> HALF_BITS, return_index=True)
        n = np.minimum(n, 0xFFFF).astype(np.uint16)
        for number, begin, end in zip(own, first, np.append(first[1:], len(code)), strict=True):
            # Steps between counters are small: their upper halves, put together, compress to nothing.
            steps = np.diff(code[begin:end], prepend=number << HALF_BITS).astype(np.uint32)
            rows.append((int(number), half, steps.view(np.uint16).reshape(-1, 2).T.tobytes(), n[begin:end].tobytes()))
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in
         zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)],
        ["segment", "half", "cells", "counts"])


def _merged_sketches(rows: DataFrame, hashes_of, segments: int, crowded_above: int, heavy_above: int) -> DataFrame:
    """The halves of all segments that count anything, as ``MERGED``."""

    def sketch(batches):
        hashes, size = [], 0
        for batch in batches:
            for _, found in hashes_of(batch):
                hashes.append(found)
                size += len(found)
                if size >= MOST_HASHES:
                    yield _sketch(hashes, segments)
                    hashes, size = [], 0
        if size:
            yield _sketch(hashes, segments)

    def merge(batches):
        current, sums = None, np.zeros(1 << HALF_BITS, np.int64)

        def finished():
            full = np.flatnonzero(sums > min(crowded_above, heavy_above))
            return pa.RecordBatch.from_arrays(
                [pa.array([current[0]], pa.int32()), pa.array([current[1]], pa.int32()),
                 pa.array([np.packbits(sums >= 2).tobytes()], pa.binary()), pa.array([full.tobytes()], pa.binary()),
                 pa.array([sums[full].tobytes()], pa.binary()), pa.array([bool((sums[full] > heavy_above).any())])],
                ["segment", "half", "bits", "crowded", "counts", "heavy"])

        for batch in batches:
            for *key, cells, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key != current:
                    if current is not None:
                        yield finished()
                    current = key
                    sums[:] = 0
                low, high = np.frombuffer(cells, np.uint16).reshape(2, -1).astype(np.int64)
                sums[np.cumsum(low + (high << 16))] += np.frombuffer(counts, np.uint16)
        if current is not None:
            yield finished()

    return rows.select("text").mapInArrow(sketch, SKETCHES).repartition("segment", "half") \
        .sortWithinPartitions("segment", "half").mapInArrow(merge, MERGED)


def _crowd_table(rows, above: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the counters above a count, ascending, and their counts."""
    codes, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for row in sorted(rows, key=lambda r: (r.segment, r.half)):
        n = np.frombuffer(row.counts, np.int64)
        codes.append((np.frombuffer(row.crowded, np.int64) + ((2 * row.segment + row.half) << HALF_BITS))[n > above])
        counts.append(n[n > above])
    return np.concatenate(codes), np.concatenate(counts)


def estimated(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]],
              crowded_above: int = 1 << 40, broadcast_segments: int | None = None
              ) -> tuple[DataFrame, Callable[[pa.RecordBatch], Callable[[np.ndarray], np.ndarray]]]:
    """Estimate how often the hashes of ``rows`` occur in all of them.

    ``rows`` has ``place_id``, ``place_text`` and ``text``.  ``hashes_of`` gives, for the texts of a batch,
    pairs of row numbers and hashes.  Returned are the rows, with one more column where the sketch is too
    large to broadcast, and a function for use in tasks: for a batch of those rows, it gives another
    that turns hashes of the batch into upper bounds of their occurrences.  These are 1 for what surely
    occurs once, and near the truth above ``crowded_above``; between them, any number from 2 will do.  A
    sum beyond 65535 within one task is cut to that.
    """
    size = rows.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    segments = size // SEGMENT_TEXT + 1
    context = rows.sparkSession.sparkContext
    if segments <= (BROADCAST_SEGMENTS if broadcast_segments is None else broadcast_segments):
        found = _merged_sketches(rows, hashes_of, segments, crowded_above, 1 << 40).collect()
        bits = np.zeros(segments << (HALF_BITS - 2), np.uint8)
        width = 1 << (HALF_BITS - 3)
        for row in found:
            at = (2 * row.segment + row.half) * width
            bits[at:at + width] = np.frombuffer(row.bits, np.uint8)
        # Few bits are set, so they are sent compressed, and each task opens them once.
        shared = context.broadcast((zlib.compress(bits, 1), *_crowd_table(found, crowded_above)))
        opened = Made()

        def of_batch(batch):
            if "bits" not in opened:
                opened["bits"] = np.frombuffer(zlib.decompress(shared.value[0]), np.uint8)
            return lambda hashes: _most(hashes, _segments(hashes, segments), opened["bits"], *shared.value[1:])

        return rows, of_batch
    return _estimated_by_segment(rows, hashes_of, segments, crowded_above,
                                 heavy_above=max(1000, size // BYTES_PER_HASH // HEAVY_SHARE))


def _estimated_by_segment(rows, hashes_of, segments, crowded_above, heavy_above):
    merged = cut_lineage(_merged_sketches(rows, hashes_of, segments, crowded_above, heavy_above))
    # The share bounds how many counters can be heavy, whatever the corpus.
    heavy = rows.sparkSession.sparkContext.broadcast(
        _crowd_table(merged.where("heavy").select("segment", "half", "crowded", "counts").toLocalIterator(), heavy_above))

    def ask(batches):
        for batch in batches:
            for row, hashes in hashes_of(batch):
                segment = _segments(hashes, segments)
                rare = _crowds(hashes, segment, *heavy.value) == 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(segment[rare], pa.int32())]
                    + [batch.column(name).take(pa.array(row[rare])) for name in PLACE]
                    + [pa.array(hashes[rare].view(np.int64))], ["segment", *PLACE, "hash"])

    def answer(batches):
        current, halves = None, {}
        for batch in batches:
            segment = np.asarray(batch.column("segment"))
            cuts = np.flatnonzero(np.diff(segment)) + 1
            for begin, end in zip(np.append(0, cuts), np.append(cuts, len(segment)), strict=True):
                if begin == end:
                    continue
                if segment[begin] != current:
                    current, halves = segment[begin], {}
                part = batch.slice(begin, end - begin)
                asked = np.asarray(part.column("half").is_null())
                for row in part.filter(pa.array(~asked)).to_pylist():
                    halves[row["half"]] = [np.frombuffer(row["bits"], np.uint8), np.frombuffer(row["crowded"], np.int64)
                                           + (row["half"] << HALF_BITS), np.frombuffer(row["counts"], np.int64)]
                part = part.filter(pa.array(asked)).select([*PLACE, "hash"])
                if part.num_rows:
                    hashes = np.asarray(part.column("hash")).view(np.uint64)
                    table = [np.concatenate(arrays) for arrays in zip(halves[0], halves[1], strict=True)]
                    most = _most(hashes, np.zeros(len(hashes), np.int64), *table)
                    kept = pa.RecordBatch.from_arrays([*part.columns, pa.array(most)], [*PLACE, "hash", "most"])
                    yield kept.filter(pa.array(most > 1))

    place = "place_id long, place_text long, hash long"
    asked = rows.mapInArrow(ask, f"segment int, {place}")
    answers = merged.drop("heavy").unionByName(asked, allowMissingColumns=True).repartition("segment") \
        .sortWithinPartitions("segment", F.col("half").asc_nulls_last()).mapInArrow(answer, f"{place}, most long")
    lists = answers.groupBy(*PLACE).agg(F.collect_list(F.struct("hash", "most")).alias("estimates")) \
        .withColumnsRenamed({"place_id": "to_id", "place_text": "to_text"})
    told = rows.join(lists, rows.place_id.eqNullSafe(lists.to_id) & (rows.place_text == lists.to_text), "left") \
        .select(*rows.columns, "estimates")

    def of_batch(batch):
        pairs = batch.column("estimates").flatten()
        known, first = np.unique(np.asarray(pairs.field("hash")).view(np.uint64), return_index=True)
        most = np.asarray(pairs.field("most"))[first]

        def bounds(hashes):
            heaviest = np.maximum(1, _crowds(hashes, _segments(hashes, segments), *heavy.value))
            if not len(known):
                return heaviest
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            return np.maximum(heaviest, np.where(known[at] == hashes, most[at], 1))

        return bounds

    return told, of_batch


def later_copies(keys: list[np.ndarray], place: np.ndarray) -> np.ndarray:
    """Which entries have an equal key at a smaller place among the given ones."""
    if not len(place):
        return np.zeros(0, bool)
    order = np.lexsort([place, *keys])
    fresh = np.ones(len(order), bool)
    fresh[1:] = np.any([key[order[1:]] != key[order[:-1]] for key in keys], axis=0)
    heads = np.flatnonzero(fresh)
    first = np.repeat(place[order[heads]], np.diff(np.append(heads, len(order))))
    later = np.zeros(len(order), bool)
    later[order] = place[order] > first
    return later


def later_occurrence(keys: list[str], place: list[str]) -> F.Column:
    """A window expression: the row's key also occurs at a smaller place."""
    from pyspark.sql import Window

    return F.rank().over(Window.partitionBy(*keys).orderBy(*place)) > 1

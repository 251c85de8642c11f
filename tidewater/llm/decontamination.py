"""Benchmark items found in documents, word for word or nearly.

Texts are compared as lower-case words without punctuation, in shingles of five words.

1. Every item has a SimHash of its shingles.  Every run of as many shingles in a document, a window,
   gets one too, if it holds a shingle of some item; others have nothing in common with any.
2. Fingerprints are looked up in four tables, one for each block of 16 bits, that list each item
   under all values that differ from its own block in at most a fourth of the radius.  If two
   fingerprints are within the radius, one of their blocks is, so none is missed.
3. For what is found, the shingles themselves are compared, each weighed by its occurrences: the
   sum of the smaller counts over the sum of the larger ones.

A document with fewer words than an item is one window, as a whole.  There is only one of it, so if
enough of its shingles are known, it is compared with the items themselves.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.utf8 import Rolling, mix, text_chunks, word_bounds

SHINGLE = 5
#: Texts that are four fifths alike differ in 10 of 64 bits on average, and hardly ever in over 19.
RADIUS = 19
BLOCK_BITS = 16
MAYBE_BITS = 20
#: Items looked for in one pass over the documents; their tables take about 80 KB each.
ITEMS_PER_PASS = 512

#: What separates words: all ASCII but letters and digits.
NO_WORD = np.array([not chr(b).isalnum() and b < 0x80 for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

LEAKS = "array<struct<item_id: long, start: long, stop: long, similarity: double>>"


def _bit_sums(hashes: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set before each position."""
    sums = np.zeros((len(hashes) + 1, 64), np.int32)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64)
    np.cumsum(bits, axis=0, out=sums[1:])
    return sums


def _simhashes(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the runs of ``length`` hashes at ``starts``."""
    set_ = 2 * (sums[starts + length] - sums[starts]) > length
    return np.packbits(set_, axis=1, bitorder="little").view("<u8").ravel()


def _shingles(column: pa.Array, sizes: set[int]):
    """For each chunk: its first row, word bounds, and hashes of all runs of each of ``sizes`` words."""
    for first, data, offsets in text_chunks(column):
        starts, ends, bounds = word_bounds(data, offsets, NO_WORD)
        words = Rolling(Rolling(LOWER[data]).runs(starts, ends))
        yield first, (starts, ends, bounds, offsets), {size: words.windows(size) for size in sizes}


@dataclass
class ItemIndex:
    """Items by (words of a shingle, number of shingles)."""

    ids: list[int] = field(default_factory=list)
    counts: list[Counter] = field(default_factory=list)
    prints: dict[tuple[int, int], dict[int, int]] = field(default_factory=lambda: defaultdict(dict))
    tables: dict[tuple[int, int], list[tuple[np.ndarray, np.ndarray]]] = field(default_factory=dict)
    known: dict[int, np.ndarray] = field(default_factory=dict)
    #: Whether any known hash begins with these bits.
    maybe: dict[int, np.ndarray] = field(default_factory=dict)

    @staticmethod
    def build(ids: list[int], texts: list[str | None]) -> ItemIndex:
        index = ItemIndex()
        known = defaultdict(list)
        for first, (_, _, bounds, _), hashes in _shingles(pa.array(texts, pa.string()), set(range(1, SHINGLE + 1))):
            for row, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                if begin == end:
                    continue
                size = int(min(SHINGLE, end - begin))
                own = hashes[size][begin:end - size + 1]
                index.prints[size, len(own)][len(index.ids)] = int(_simhashes(_bit_sums(own), np.zeros(1, np.int64), len(own))[0])
                index.ids.append(ids[first + row])
                index.counts.append(Counter(own.tolist()))
                known[size].append(own)
        index.known = {size: np.unique(np.concatenate(own)) for size, own in known.items()}
        for size, own in index.known.items():
            index.maybe[size] = np.zeros(1 << MAYBE_BITS, bool)
            index.maybe[size][own >> np.uint64(64 - MAYBE_BITS)] = True
        near = np.array([sum(1 << b for b in bits) for n in range(RADIUS * BLOCK_BITS // 64 + 1)
                         for bits in combinations(range(BLOCK_BITS), n)])
        for shape, prints in index.prints.items():
            items, values = np.array(list(prints)), np.array(list(prints.values()), np.uint64)
            index.tables[shape] = []
            for block in range(64 // BLOCK_BITS):
                own = ((values >> np.uint64(BLOCK_BITS * block)) & np.uint64(0xFFFF)).astype(np.int64)
                keys, owner = (own[:, None] ^ near).ravel(), np.repeat(items, len(near))
                order = np.argsort(keys, kind="stable")
                index.tables[shape].append((keys[order].astype(np.uint16), owner[order].astype(np.int32)))
        return index

    def near(self, shape: tuple[int, int], prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a fingerprint's position and an item within the radius."""
        found = []
        for block, (keys, owner) in enumerate(self.tables[shape]):
            value = ((prints >> np.uint64(BLOCK_BITS * block)) & np.uint64(0xFFFF)).astype(np.uint16)
            low, high = np.searchsorted(keys, value), np.searchsorted(keys, value, side="right")
            size = high - low
            at = np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum())
            found.append(np.stack([np.repeat(np.arange(len(prints)), size), owner[at]]))
        window, item = np.unique(np.concatenate(found, axis=1), axis=1)
        own = np.zeros(len(self.ids), np.uint64)
        own[list(self.prints[shape])] = list(self.prints[shape].values())
        close = np.bitwise_count(prints[window] ^ own[item]) <= RADIUS
        return window[close], item[close]


def _short_leaks(bounds: np.ndarray, hashes: dict[int, np.ndarray], hits: dict[int, np.ndarray], index: ItemIndex,
                 similarity: float):
    """Row, item and similarity of texts that are like an item of more words.

    Shorter shingles are whole items, which no text of fewer words is like.
    """
    if SHINGLE not in hits or not hits[SHINGLE][-1]:
        return
    lengths = np.diff(bounds) - SHINGLE + 1
    rows = np.flatnonzero(lengths > 0)
    begin, length = bounds[rows], lengths[rows]
    held = hits[SHINGLE][begin + length] - hits[SHINGLE][begin]
    # The most that a text can be like an item with one shingle more, and so like any longer one.
    for row in rows[(held > 0) & (held / (2 * length + 1 - held) >= similarity)]:
        length = int(lengths[row])
        own = Counter(hashes[SHINGLE][bounds[row]:bounds[row] + length].tolist())
        for (size, count), prints in index.prints.items():
            if size == SHINGLE and length < count and length / count >= similarity:
                for item in prints:
                    common = sum((own & index.counts[item]).values())
                    if common and (alike := common / (length + count - common)) >= similarity:
                        yield int(row), item, alike


def _leaks(column: pa.Array, index: ItemIndex, similarity: float) -> list[list[dict]]:
    """The leaks of each row of a text column."""
    found: list[list[dict]] = [[] for _ in range(len(column))]
    for first, (starts, ends, bounds, offsets), hashes in _shingles(column, set(index.known)):
        # For each shingle size: the number of known shingles before each one, the starts of all
        # windows of the longest item that hold any, all shingles in those, and their bits.
        hits, zones, regions, sums = {}, {}, {}, {}
        for size, known in index.known.items():
            longest = max(count for own, count in index.tables if own == size)
            same = index.maybe[size][hashes[size] >> np.uint64(64 - MAYBE_BITS)]
            likely = np.flatnonzero(same)
            at = np.minimum(np.searchsorted(known, hashes[size][likely]), len(known) - 1)
            same[likely] = known[at] == hashes[size][likely]
            near = np.flatnonzero(same)[:, None] - np.arange(longest)
            hits[size] = np.concatenate([[0], np.cumsum(same)]) if near.size else np.zeros(1, np.int64)
            zones[size] = np.unique(near[near >= 0])
            edge = np.zeros(len(same) + 1, np.int64)
            edge[zones[size]] = 1
            np.add.at(edge, np.minimum(zones[size] + longest, len(same)), -1)
            regions[size] = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
            sums[size] = _bit_sums(hashes[size][regions[size]])
        best: dict[tuple[int, int], list[tuple[int, float, int]]] = defaultdict(list)
        for size, count in index.tables:
            held, grams = hits[size], hashes[size]
            if len(grams) < count or not held[-1]:
                continue
            # Windows with a known shingle, within one row.
            window = zones[size][zones[size] + count <= len(grams)]
            window = window[held[window + count] > held[window]]
            row = np.searchsorted(bounds, window, side="right") - 1
            inside = window + count + size - 1 <= bounds[row + 1]
            window, row = window[inside], row[inside]
            if not len(window):
                continue
            prints = _simhashes(sums[size], np.searchsorted(regions[size], window), count)
            for at, item in zip(*index.near((size, count), prints), strict=True):
                begin = int(window[at])
                own = Counter(grams[begin:begin + count].tolist())
                common = sum((own & index.counts[item]).values())
                alike = common / (2 * count - common)
                if alike >= similarity:
                    best[int(row[at]), int(item)].append((begin, alike, begin + count + size - 1))
        for row, item, alike in _short_leaks(bounds, hashes, hits, index, similarity):
            best[row, item].append((int(bounds[row]), alike, int(bounds[row + 1])))
        for (row, item), windows in best.items():
            # Of windows that overlap, the most similar one counts.
            kept: list[tuple[int, float, int]] = []
            for window in sorted(windows):
                if kept and window[0] < kept[-1][2]:
                    kept[-1] = max(kept[-1], window, key=lambda w: w[1])
                else:
                    kept.append(window)
            found[first + row] += [
                {"item_id": index.ids[item], "start": int(starts[begin] - offsets[row]),
                 "stop": int(ends[end - 1] - offsets[row]), "similarity": alike} for begin, alike, end in kept]
    return found


def find_leaks(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
               item_text_column: str = "text", similarity: float = 0.8) -> DataFrame:
    """Add ``leaks``: the benchmark items that a document holds, with their bytes in its text.

    Each leak has ``item_id``, ``start`` and ``stop`` (UTF-8 bytes) and ``similarity`` (from the given
    one to 1).  An item is compared with every run of as many words, or with the whole text if that has
    fewer.  A column ``leaks`` is replaced; all others pass through.  An item of fewer than five
    words is one shingle and only found word for word.  Items without a word, or null, are never
    found, and null or empty texts hold none.  Equal items are all reported.

    A benchmark is read to the driver in parts of 512 items; each part is looked for in all
    documents, in one pass.
    """
    documents = documents.drop("leaks")
    columns = documents.columns
    schema = T.StructType([*documents.schema.fields, T.StructField("leaks", T._parse_datatype_string(LEAKS))])
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64()),
                               ("similarity", pa.float64())]))

    def marked(frame, items):
        # Only its fields are broadcast: the class itself travels with the function below.
        fields = frame.sparkSession.sparkContext.broadcast(
            vars(ItemIndex.build([r[0] for r in items], [r[1] for r in items])))

        def look(batches):
            index = ItemIndex(**fields.value)
            for batch in batches:
                leaks = _leaks(batch.column(text_column), index, similarity)
                if "leaks" in batch.schema.names:
                    leaks = [a + b for a, b in zip(batch.column("leaks").to_pylist(), leaks, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(name) for name in columns] + [pa.array(leaks, kind)], [*columns, "leaks"])

        return frame.mapInArrow(look, schema)

    items, result = [], None
    rows = benchmark.select(F.col(item_column).cast("long"), item_text_column).where(F.col(item_text_column).isNotNull())
    for row in rows.toLocalIterator():
        items.append(row)
        if len(items) == ITEMS_PER_PASS:
            result, items = marked(documents if result is None else result, items), []
    return marked(documents if result is None else result, items) if items or result is None else result

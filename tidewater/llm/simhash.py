"""Near-duplicate documents by SimHash, linked through a Gray-order hierarchical index.

Distinct fingerprints, not documents, are compared.  Two that differ in at most ``distance`` bits
agree on ``distance`` fewer than all of any ``BLOCKS`` blocks of bits, so each fingerprint is dealt
out once for each choice of agreeing blocks, and linked ones meet.  With 8 blocks and 3 bits, what meets shares 40 bits, which bounds the largest group by the 2^24
values of the others.

Within a task, fingerprints are sorted by Gray rank, where neighbours share long bit patterns.
A node of the index holds the bits on which all fingerprints below it agree, without those that a
node above it holds already.  A search walks down all at once, adds up the differences on the way,
and leaves out every node whose sum exceeds the distance, with all that is below it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.utf8 import text_chunks, word_bounds

BITS = 64
BLOCKS = 8
FAN_OUT = 8
#: Fingerprints indexed together, and pairs of fingerprint and node compared at once.
INDEX_SIZE = 1 << 16
FRONTIER = 1 << 20
SEED = 42

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def simhash_rows(column: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of each row: the bits set in more than half of its shingles' hashes."""
    found = np.zeros(len(column), np.uint64)
    for first, data, offsets in text_chunks(column):
        starts, ends, bounds = word_bounds(data, offsets)
        # Words in a row, each followed by one space: a shingle is one slice of that.
        sizes = ends - starts + 1
        at = np.concatenate([[0], np.cumsum(sizes)])
        index = np.arange(at[-1]) + np.repeat(starts - at[:-1], sizes)
        joined = LOWER[np.append(data, np.uint8(0x20))[index]]
        joined[at[1:] - 1] = 0x20
        joined = joined.tobytes()
        words = np.diff(bounds)
        counts = np.where(words > 0, np.maximum(words - shingle + 1, 1), 0)
        row_of = np.repeat(np.arange(len(words)), counts)
        begin = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + bounds[row_of]
        end = np.minimum(begin + shingle, bounds[row_of + 1])
        digest = xxhash.xxh64_intdigest
        hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(
            at[begin].tolist(), (at[end] - 1).tolist(), strict=True)), np.uint64, len(begin))
        filled = np.flatnonzero(counts)
        if len(filled):
            heads = (np.cumsum(counts) - counts)[filled]
            for bit in range(BITS):
                ones = np.add.reduceat(((hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.int64), heads)
                found[first + filled] |= (2 * ones > counts[filled]).astype(np.uint64) << np.uint64(bit)
    return found


def fingerprints(documents: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """``id_column`` and ``simhash`` (a signed long with the fingerprint's 64 bits) of every row."""

    def hashed(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(simhash_rows(batch.column(1), shingle).view(np.int64))],
                ["id", "simhash"])

    return documents.select(F.col(id_column).cast("long").alias("id"), text_column) \
        .mapInArrow(hashed, "id long, simhash long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the order in which successive ones differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def index_levels(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """``(bits, mask)`` of the nodes of each level, leaves first; ``values`` are in Gray order.

    A node's mask has the bits that all values below it share but not all below its parent.
    """
    levels = [(values, np.full(len(values), ~np.uint64(0)))]
    while len(levels[-1][0]) > 1:
        bits, mask = levels[-1]
        heads = np.arange(0, len(bits), FAN_OUT)
        same = np.bitwise_and.reduceat(mask, heads)
        same &= ~(np.bitwise_or.reduceat(bits, heads) ^ np.bitwise_and.reduceat(bits, heads))
        levels.append((bits[heads], same))
    own = []
    for (bits, mask), above in zip(levels, [*levels[1:], None], strict=True):
        shared = np.repeat(above[1], FAN_OUT)[:len(mask)] if above else np.uint64(0)
        own.append((bits, mask & ~shared))
    return own


def near_pairs(values: np.ndarray, distance: int, agree: np.ndarray):
    """Arrays of index pairs ``i < j`` of ``values`` (in Gray order) within ``distance`` bits.

    ``agree`` masks the bits in which value ``i`` and its partner must not differ at all.
    """
    levels = index_levels(values)
    step = max(1, FRONTIER // FAN_OUT ** 2)
    work = [(len(levels) - 1, np.arange(begin, min(begin + step, len(values))), None, None)
            for begin in range(0, len(values), step)]
    while work:
        level, query, node, spent = work.pop()
        bits, mask = levels[level]
        if node is None:
            node, spent = np.zeros(len(query), np.int64), np.zeros(len(query), np.int64)
        differ = (values[query] ^ bits[node]) & mask[node]
        spent = spent + np.bitwise_count(differ)
        # Only partners after the query: the last value below the node is past it.
        last = (node + 1) * FAN_OUT ** level - 1
        near = (spent <= distance) & ((differ & agree[query]) == 0) & (last > query)
        query, node, spent = query[near], node[near], spent[near]
        if level == 0:
            yield query, node
            continue
        below = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        query, spent = np.repeat(query, FAN_OUT), np.repeat(spent, FAN_OUT)
        real = below < len(levels[level - 1][0])
        query, below, spent = query[real], below[real], spent[real]
        work += [(level - 1, query[a:a + FRONTIER], below[a:a + FRONTIER], spent[a:a + FRONTIER])
                 for a in range(0, len(query), FRONTIER)]


def spanning_links(size: int, pairs) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(i, root)`` that connect what the pairs connect, at most one for each ``i``."""
    root = np.arange(size)
    for a, b in pairs:
        while len(a):
            a, b = root[a], root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while np.any(root[root] != root):
                root = root[root]
    linked = np.flatnonzero(root != np.arange(size))
    return linked, root[linked]


def block_masks(distance: int) -> list[int]:
    """Bit masks of every choice of blocks on which near fingerprints may agree."""
    width = BITS // BLOCKS
    block = (1 << width) - 1
    return [sum(block << (width * b) for b in chosen) for chosen in combinations(range(BLOCKS), BLOCKS - distance)]


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a, b`` between fingerprints (column ``simhash``) that connect all within ``distance``."""
    masks = block_masks(distance)
    unsigned = np.array(masks, np.uint64)
    signed = unsigned.view(np.int64).tolist()
    choices = F.array(*[F.struct(F.lit(k).alias("choice"), F.col("simhash").bitwiseAND(F.lit(m)).alias("shared"))
                        for k, m in enumerate(signed)])

    def link(batches):
        held, size = [], 0
        for batch in batches:
            rows = np.stack([np.asarray(batch.column(k)).astype(np.int64) for k in range(3)])
            held.append(rows)
            size += rows.shape[1]
            if size >= INDEX_SIZE:
                rows = np.concatenate(held, axis=1)
                # The last group may go on in the next batch.
                tail = np.flatnonzero(np.any(rows[:2] != rows[:2, -1:], axis=0))
                done = tail[-1] + 1 if len(tail) else 0
                if done:
                    yield _linked(rows[:, :done])
                held, size = [rows[:, done:]], rows.shape[1] - done
        if size:
            yield _linked(np.concatenate(held, axis=1))

    def _linked(rows):
        choice, shared, value = rows[0], rows[1].view(np.uint64), rows[2].view(np.uint64)
        # Alone in its group, a fingerprint has no partner.
        new = np.any(np.diff(rows[:2], axis=1) != 0, axis=0)
        alone = np.append(True, new) & np.append(new, True)
        choice, value = choice[~alone], value[~alone]
        order = np.argsort(gray_rank(value), kind="stable")
        choice, value = choice[order], value[order]
        found = [(np.zeros(0, np.uint64), np.zeros(0, np.uint64))]
        for k in np.unique(choice):
            own = value[choice == k]
            a, b = spanning_links(len(own), near_pairs(own, distance, np.full(len(own), unsigned[k])))
            found.append((own[a], own[b]))
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return distinct.select(F.explode(choices).alias("at"), "simhash").select("at.*", "simhash") \
        .repartition("choice", "shared").sortWithinPartitions("choice", "shared") \
        .mapInArrow(link, "a long, b long")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 3, distance: int = 3) -> DataFrame:
    """``id``, ``simhash`` and ``component_id`` of every row of ``documents``.

    Texts are lower-cased (A to Z) and cut into words at spaces and the controls 9 to 13.  Each run
    of ``shingle`` words, repeats included, is hashed by XXH64 with seed 42; a shorter text is one
    shingle.  Rows whose fingerprints differ in at most ``distance`` bits (0 to 7) are linked, and
    ``component_id`` is the smallest id reachable.  Texts without words (null, empty, blank) have
    fingerprint 0 and are linked like any other.  A row without an id belongs to its component but
    never names it; a component of such rows alone has a null ``component_id``.
    """
    from tidewater.llm.components import cut_lineage

    hashed = cut_lineage(fingerprints(documents, id_column, text_column, shingle))
    distinct = hashed.groupBy("simhash").agg(F.min("id").alias("first_id"))
    roots = components(near_links(distinct, distance))
    joined = distinct.join(roots, distinct.simhash == roots.node, "left") \
        .select("simhash", "first_id", F.coalesce("root", "simhash").alias("root"))
    named = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return hashed.join(joined.join(named, "root").select("simhash", "component_id"), "simhash") \
        .select("id", "simhash", "component_id")

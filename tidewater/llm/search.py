"""Ranked lexical search: the best documents for each query, read from lists sorted by impact.

One pass over the documents keeps how often each holds the queries' terms, in a few bytes a term.  Every
task then turns its share of that index into lists of (document, impact), largest impact first, and reads
them from the top (No Random Access): each document's score lies between what has been read and that plus
what unread entries may still add.  Reading ends when no other document can reach the best ones and their
own bounds meet.  The tasks' best documents are merged by Spark.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import cut_lineage
from tidewater.llm.utf8 import CHUNK_BYTES, Rolling, chunks, text_bytes, word_bounds

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
GAP = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
LOWER = np.array([ord(chr(byte).lower()) if byte < 128 else byte for byte in range(256)], np.uint8)
#: Bytes of query text searched in one pass; they bound what is broadcast.
QUERY_BYTES = 1 << 24
#: Entries of each list in the first read; every further read doubles them.
FIRST_READ = 64


def split_long(data: np.ndarray, offsets: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Offsets of parts of at most about ``most`` bytes that end between terms, and the row of each part."""
    cuts, owners = [offsets[:-1]], [np.arange(len(offsets) - 1)]
    for row in np.flatnonzero(np.diff(offsets) > most):
        for at in range(offsets[row] + most, offsets[row + 1], most):
            gaps = np.flatnonzero(GAP[data[at:min(at + most, offsets[row + 1])]])
            cuts.append(at + gaps[:1])
            owners.append(np.full(len(gaps[:1]), row))
    cuts, owners = np.concatenate(cuts), np.concatenate(owners)
    order = np.lexsort((owners, cuts))
    return np.append(cuts[order], offsets[-1]), owners[order]


def term_hashes(column: pa.Array, most: int = CHUNK_BYTES):
    """``(rows, hashes)`` of all terms of a text column, in parts of bounded size."""
    data, offsets = text_bytes(column)
    bounds, owner = split_long(data, offsets, most)
    for first, last in chunks(bounds, most):
        part = LOWER[data[bounds[first]:bounds[last]]]
        starts, ends, edges = word_bounds(part, bounds[first:last + 1] - bounds[first], GAP)
        yield np.repeat(owner[first:last], np.diff(edges)), Rolling(part).runs(starts, ends)


def sums_by_code(codes: list[np.ndarray], numbers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in ascending order, and the sum of each one's numbers."""
    found, place = np.unique(np.concatenate([np.zeros(0, np.int64), *codes]), return_inverse=True)
    sums = np.zeros(len(found), np.int64)
    np.add.at(sums, place, np.concatenate([np.zeros(0, np.int64), *numbers]))
    return found, sums


def count_terms(column: pa.Array, vocabulary: np.ndarray):
    """Per row the number of terms; and row, place in ``vocabulary`` and count of each one that is in it."""
    sizes = np.zeros(len(column), np.int64)
    codes, counts = [], []
    for rows, hashes in term_hashes(column):
        sizes += np.bincount(rows, minlength=len(sizes))
        place = np.searchsorted(vocabulary, hashes)
        known = place < len(vocabulary)
        known[known] = vocabulary[place[known]] == hashes[known]
        found, times = np.unique(rows[known] * len(vocabulary) + place[known], return_counts=True)
        codes.append(found)
        counts.append(times)
    code, count = sums_by_code(codes, counts)
    return sizes, code // max(1, len(vocabulary)), code % max(1, len(vocabulary)), count


class Lists:
    """The documents that hold each term, by falling impact, for one share of the index."""

    def __init__(self, documents: np.ndarray, terms: np.ndarray, impacts: np.ndarray, size: int):
        order = np.lexsort((-impacts, terms))
        self.documents, self.impacts, self.size = documents[order], impacts[order], size
        self.edges = np.searchsorted(terms[order], np.arange(terms.max(initial=-1) + 2))

    def bounds(self, term: int) -> tuple[int, int]:
        return (self.edges[term], self.edges[term + 1]) if term + 1 < len(self.edges) else (0, 0)


def best_documents(lists: Lists, terms: np.ndarray, times: np.ndarray, most: int,
                   least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents whose score is above 0, at least ``least``, and among the ``most`` highest or equal to
    them; and their scores.

    ``times`` is how often the query holds each of its ``terms``.
    """
    at, ends = np.array([lists.bounds(term) for term in terms], np.int64).reshape(-1, 2).T.copy()
    lower = np.zeros(lists.size, np.int64)
    read = np.zeros((len(terms), lists.size), bool)
    unread = np.zeros(len(terms), np.int64)
    step = FIRST_READ
    while True:
        for k in range(len(terms)):
            stop = min(at[k] + step, ends[k])
            documents = lists.documents[at[k]:stop]
            lower[documents] += times[k] * lists.impacts[at[k]:stop]
            read[k, documents] = True
            at[k] = stop
            unread[k] = times[k] * lists.impacts[stop] if stop < ends[k] else 0
        if lists.size >= most:
            least = max(least, int(np.partition(lower, -most)[-most]))
        least = max(least, 1)
        # What a document may still gain: the next impact of every list in which it wasn't met.
        gain = unread.sum()
        if gain < least:
            close = np.flatnonzero(lower >= least - gain)
            upper = lower[close] + gain - unread @ read[:, close]
            close, upper = close[upper >= least], upper[upper >= least]
            if (upper == lower[close]).all():
                return close, lower[close]
        step *= 2


def search(documents: DataFrame, queries: DataFrame, most: int = 10, id_column: str = "doc_id",
           text_column: str = "text", query_id_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """The ``most`` documents with the highest scores for each query: ``query_id, rank, id, score``.

    A score sums, over the query's terms with repeats, the term's weight (rarer terms weigh more) times a
    share that grows with its occurrences in the document and shrinks with the document's length; see
    ``weight`` and ``impacts``.  All documents take part, with their whole text.  Ranks count from 1; equal
    scores are ordered by ascending id, and documents with score 0 are left out.

    Ids of documents are integers.  Null and empty texts, and queries without terms, find nothing and aren't
    found.  Repeated documents are ranked each; every row of ``queries`` is searched for itself, so a repeated
    query id has its ranks repeatedly.  Texts of any length are read in parts of 1 MB.  Other columns aren't read.

    Queries of up to 16 MB of text are searched together; more take several passes over the documents.
    Terms are told apart by 64-bit hashes.
    """
    queries = queries.select(F.col(query_id_column).alias("query_id"), F.col(query_text_column).alias("query"))
    size = queries.agg(F.sum(F.octet_length("query"))).first()[0] or 0
    passes = size // QUERY_BYTES + 1
    part = F.pmod(F.xxhash64("query_id", "query"), F.lit(passes))
    found = [search_once(documents, queries.where(part == number), most, id_column, text_column)
             for number in range(passes)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def weight(documents: int, holding: int) -> int:
    """The weight of a term that ``holding`` of all ``documents`` have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weights: np.ndarray, times: np.ndarray, sizes: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What terms add to a score: ``times`` is their count in a document of ``sizes`` terms."""
    length = 25 + 75 * sizes * documents // max(1, terms)
    return weights * (1_000_000_000 * times // (1000 * times + 8 * length))


def search_once(documents: DataFrame, queries: DataFrame, most: int, id_column: str, text_column: str) -> DataFrame:
    """``search`` for queries that fit into a broadcast."""
    spark = documents.sparkSession
    asked = queries.toArrow()
    texts = asked.column("query").combine_chunks()
    hashes = [(rows, found) for rows, found in term_hashes(texts if len(asked) else pa.array([], pa.string()))]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(found for _, found in hashes)]))
    width = max(1, len(vocabulary))
    codes, times = sums_by_code([rows * width + np.searchsorted(vocabulary, found) for rows, found in hashes],
                                [np.ones(len(rows), np.int64) for rows, _ in hashes])
    edges = np.searchsorted(codes // width, np.arange(len(asked) + 1))
    known = spark.sparkContext.broadcast(vocabulary)

    def index(batches):
        for batch in batches:
            sizes, rows, terms, counts = count_terms(batch.column(1), known.value)
            bounds = pa.array(np.searchsorted(rows, np.arange(len(sizes) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes), pa.ListArray.from_arrays(bounds, pa.array(terms.astype(np.int32))),
                pa.ListArray.from_arrays(bounds, pa.array(counts))], ["id", "size", "terms", "times"])

    indexed = cut_lineage(documents.select(F.col(id_column).cast("long").alias("id"), text_column)
                          .mapInArrow(index, "id long, size long, terms array<int>, times array<long>").where("size > 0"))
    total, length = indexed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = indexed.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()
    weights = np.zeros(width, np.int64)
    weights[np.asarray(holding.column("term"))] = [weight(total, n) for n in holding.column("n").to_pylist()]
    plan = spark.sparkContext.broadcast((edges, codes % width, times, weights))

    def rank(batches):
        edges, terms, times, weights = plan.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * (len(edges) - 1)
        for batch in batches:
            ids, sizes = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            held = np.asarray(batch.column(2).flatten())
            rows = np.repeat(np.arange(len(ids)), np.asarray(batch.column(2).value_lengths()))
            lists = Lists(rows, held, impacts(weights[held], np.asarray(batch.column(3).flatten()), sizes[rows], total, length),
                          len(ids))
            for query in range(len(best)):
                own = slice(edges[query], edges[query + 1])
                scores, found = best[query]
                rows, more = best_documents(lists, terms[own], times[own], most, int(scores[-1]) if len(scores) == most else 0)
                if len(rows):
                    scores, found = np.append(scores, more), np.append(found, ids[rows])
                    order = np.lexsort((found, -scores))[:most]
                    best[query] = scores[order], found[order]
        number = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(number.astype(np.int64)), *(pa.array(np.concatenate([np.zeros(0, np.int64), *(b[k] for b in best)]))
                                                  for k in (1, 0))], ["query", "id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = indexed.mapInArrow(rank, "query long, id long, score long") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    names = spark.createDataFrame(pa.table({"number": pa.array(np.arange(len(asked))), "query_id": asked.column("query_id")}))
    return ranked.join(names, ranked.query == names.number).select("query_id", "rank", "id", "score")

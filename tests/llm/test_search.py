"""Ranked search against a plain scan that scores every document; texts are made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from support import folder

from tidewater.llm import search as module
from tidewater.llm.search import search
from tidewater.sources.tables import documents, read_table

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {code: code + 32 for code in range(65, 91)}


def terms_of(text):
    return TERM.findall((text or "").translate(A_TO_Z))


def plain_search(docs, queries, most=10):
    counted = [(i, Counter(terms)) for i, terms in ((i, terms_of(text)) for i, text in docs) if terms]
    total, length = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(term for _, c in counted for term in c)
    found = set()
    for query, text in queries:
        scores = []
        for i, count in counted:
            size = sum(count.values())
            m = 100 - 75 + 75 * size * total // length
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * holding[t] + 1))) * (10**9 * count[t] // (1000 * count[t] + 8 * m))
                        for t in terms_of(text) if t in count)
            if score > 0:
                scores.append((-score, i))
        found |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:most])}
    return found


def check(spark, docs, queries, most=10):
    got = search(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                 spark.createDataFrame(queries, "item_id int, text string"), most).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_search(docs, queries, most)


def test_given_tables(spark):
    for name in ("sf0.001", "odd"):
        docs, items = documents(spark, folder(name)), read_table(spark, folder(name), "benchmark")
        got = {tuple(r) for r in search(docs, items).collect()}
        assert got == plain_search([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])


def test_odd_texts_ties_and_copies(spark, monkeypatch):
    monkeypatch.setattr(module, "FIRST_READ", 1)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(30)] + ["É", "é", "漢字", "x1y", "A", "a"]
    docs = [(i, " ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randrange(1, 40)))) for i in range(400)]
    docs += [(i, "w1 w2,w3\tw1") for i in range(500, 560)] + [(-1, "w1 w2,w3\tw1"), (1000, None), (1001, ""), (1002, " .,-"),
                                                              (1003, "w5 " * 5000), (1 << 60, "only here")]
    queries = [(1, "w1 w2 w3"), (2, "w1 w1 w1 W9!"), (3, None), (4, ""), (5, "unheard of"), (6, "only 漢字 É"), (7, "here"),
               (8, " ".join(words)), (9, "a A")]
    check(spark, docs, queries)
    check(spark, docs, queries, most=1)
    check(spark, docs[:5], queries)
    check(spark, [], queries)
    check(spark, docs, [])


def test_several_passes_and_long_texts(spark, monkeypatch):
    docs = [(i, f"t{i % 7} t{i % 5} " * (i + 1)) for i in range(30)]
    queries = [(i, f"t{i} t{i + 1}") for i in range(6)]
    monkeypatch.setattr(module, "QUERY_BYTES", 10)
    check(spark, docs, queries)


def test_texts_are_cut_between_terms():
    texts = ["", "ab cd " * 50, "", None, "x" * 300 + " y", "é" * 90 + " z", "short", ""]
    expected = [len(terms_of(text)) for text in texts]
    for most in (7, 64, 1 << 20):
        parts = [(rows, hashes) for rows, hashes in module.term_hashes(pa.array(texts), most)]
        rows = np.concatenate([rows for rows, _ in parts])
        assert np.bincount(rows, minlength=len(texts)).tolist() == expected
        assert len(np.unique(np.concatenate([hashes for _, hashes in parts]))) == 7


def test_reading_stops_early():
    rng = np.random.default_rng(1)
    size = 5000
    held = [(np.full(size, term), np.arange(size), np.sort(rng.integers(1, 100, size))[::-1]) for term in range(3)]
    terms, rows, impacts = (np.concatenate(parts) for parts in zip(*held, strict=True))
    impacts[rows == 3] = 1000
    lists = module.Lists(rows, terms, impacts, size)
    reads = []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            if isinstance(key, slice):
                reads.append(key.stop - key.start)
            return super().__getitem__(key)

    lists.documents = lists.documents.view(Watched)
    found, scores = module.best_documents(lists, np.arange(3), np.ones(3, np.int64), 1, 0)
    assert found.tolist() == [3] and scores.tolist() == [3000]
    assert sum(reads) <= 3 * module.FIRST_READ


def test_columns_of_other_names(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "y")], "query long, body string, score string")
    asked = spark.createDataFrame([("q", "a"), ("q", "a")], "id string, rank string")
    got = search(docs, asked, 10, "query", "body", "id", "rank").collect()
    assert sorted((r.query_id, r.rank, r.id) for r in got) == [("q", 1, 1)] * 2 + [("q", 2, 1)] * 2

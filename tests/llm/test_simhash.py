"""SimHash near-duplicates against a plain comparison of all pairs, on texts made up for the tests."""

import random

import numpy as np
import xxhash

from tidewater.llm.components import components
from tidewater.llm.simhash import gray_rank, near_duplicates, near_links


def plain_simhash(text, n=3):
    for blank in "\t\n\v\f\r":
        text = text.replace(blank, " ")
    words = ["".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in text.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(values, near):
    """Component of each key by repeated relabelling over all near pairs."""
    label = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if label[b] < label[a] and near(values[a], values[b]):
                    label[a], changed = label[b], True
    return label


def test_documents_match_all_pairs(spark):
    rng = random.Random(3)
    rows = []
    for i in range(80):
        if i % 4 and rows:
            words = rng.choice(rows)[1].split(" ")
            words[rng.randrange(len(words))] = "Edited"
            rows.append((i, " ".join(words)))
        else:
            rows.append((i, " ".join(f"W{rng.randrange(500)}é" for _ in range(rng.choice([1, 2, 60, 300])))))
    rows += [(200, None), (201, ""), (202, "\t\n"), (203, rows[0][1].upper())]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, simhash int")
    got = {r.id: r for r in near_duplicates(docs).collect()}
    prints = {i: plain_simhash(t or "") for i, t in rows}
    assert {i: r.simhash & (2**64 - 1) for i, r in got.items()} == prints
    labels = smallest_reachable(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert {i: r.component_id for i, r in got.items()} == labels
    assert len(set(labels.values())) < len(labels) - 10


def test_links_connect_all_near_fingerprints(spark):
    rng = random.Random(8)
    values = {0, 2**64 - 1}
    for _ in range(12):
        centre = rng.getrandbits(64)
        values |= {centre ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(6))}) for _ in range(25)}
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    links = near_links(spark.createDataFrame([(v,) for v in signed], "simhash long"), 3)
    assert all(((a ^ b) & (2**64 - 1)).bit_count() <= 30 for a, b in links.collect())
    roots = {r.node: r.root for r in components(links).collect()}
    expected = smallest_reachable({v: v for v in signed}, lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3)
    assert {v: roots.get(v, v) for v in signed} == expected


def test_gray_neighbours_differ_in_one_bit():
    codes = np.arange(1000, dtype=np.uint64)
    codes ^= codes >> np.uint64(1)
    assert list(gray_rank(codes)) == list(range(1000))


def test_empty_table_and_missing_ids(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (None, "q r s t")], "doc_id long, text string")
    got = sorted((r.id or 0, r.component_id or 0) for r in near_duplicates(docs).collect())
    assert got == [(0, 0), (0, 5), (5, 5)]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 400).selectExpr("id AS a", "id - 1 AS b")
    assert {(r.node, r.root) for r in components(chain).collect()} == {(i, 0) for i in range(400)}

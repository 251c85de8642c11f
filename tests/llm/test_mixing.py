"""The mix of sources against targets found by repeated resharing, on rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tidewater.llm.mixing import in_training_order, mix_sources, mixed_corpus, words_taken


def reshared(sizes, weights=(5, 2, 1), most=3):
    """Targets by giving out what is left by weight, again and again."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    capped, left = {}, float(sum(sizes.values()))
    while True:
        free = [s for s in names if s not in capped]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return capped | share
        for s in over:
            capped[s] = most * sizes[s]
            left -= capped[s]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sources = ["a"] * 60 + ["b", "c", "é", "Z", None] * 12 + ["tiny"]
    return [(i, "w \t" * (rng.choice([0, 1, 30, 400]) if s != "tiny" else 2), s) for i, s in enumerate(sources)] \
        + [(500, None, "a"), (None, "x y", "b"), (501, "lone", "blank"), (502, " ", "empty")]


def test_sources_reach_their_targets(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("x"))
    schedule, mixed = mix_sources(docs, block_words=64)
    got = words_taken(schedule, mixed).collect()
    assert len(got) == len(rows)
    size = {i: len((t or "").split()) for i, t, _ in rows}
    assert {r.id: r.size for r in got} == size
    totals = {}
    for i, _, s in rows:
        totals[s] = totals.get(s, 0) + size[i]
    targets = reshared(totals)
    for source, total in totals.items():
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {total}
        assert own[0].target == pytest.approx(targets[source])
        assert abs(sum(r.taken for r in own) - targets[source]) <= 1
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    schedule, mixed = mix_sources(docs.repartition(7), block_words=64)
    assert {(r.id, r.taken) for r in words_taken(schedule, mixed).collect()} == {(r.id, r.taken) for r in got}


def test_sources_alternate_evenly(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    schedule, _ = mix_sources(docs, block_words=16)
    slots = [r.source_no for r in schedule.where("slot >= 0").select("slot", "source_no").distinct()
             .orderBy("slot").collect()]
    for source in set(slots):
        share = slots.count(source) / len(slots)
        for end in range(50, len(slots), 50):
            assert abs(slots[:end].count(source) - share * end) < 5


def test_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert words_taken(*mix_sources(docs.limit(0))).count() == 0
    assert [r.taken for r in words_taken(*mix_sources(docs.where("doc_id = 502"))).collect()] == [0]


def test_corpus_in_training_order(spark):
    rows = [(i, " \t".join(f"w{i}.{k}" for k in range(n)), source) for i, (n, source) in enumerate(
        [(300, "a"), (1, "a"), (0, "a"), (40, "b"), (900, None), (7, "b")])] + [(None, "lone", "b"), (9, None, "a")]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, source string")
    schedule, mixed = mix_sources(docs, block_words=64)
    corpus = mixed_corpus(schedule, mixed, docs).withColumnRenamed("id", "doc_id")
    got = {r.doc_id: r for r in corpus.collect()}
    assert {i: r.text for i, r in got.items()} == {i: text for i, text, _ in rows} and corpus.count() == len(rows)
    assert {r.id: r.taken for r in words_taken(schedule, mixed).collect()} == {i: r.taken for i, r in got.items()}
    pieces = in_training_order(corpus).collect()
    assert [p.slot for p in pieces] == sorted(p.slot for p in pieces)
    for i, text, _ in rows:
        words, taken = (text or "").split(), [p for p in pieces if p.doc_id == i]
        assert sum(len(p.text.split()) for p in taken) == got[i].taken
        for p in taken:
            part = p.text.split(" ")
            assert part == words[p.first_word:p.first_word + len(part)]
    nothing = mixed_corpus(*mix_sources(docs.limit(0)), docs.limit(0)).withColumnRenamed("id", "doc_id")
    assert nothing.count() == in_training_order(nothing).count() == 0

"""Removal of repeated passages and strings against brute force, on rows made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest
from tidewater.llm.cutting import cut_spans
from tidewater.llm.substring_dedup import remove_repeated_passages, repeated_passages
from tidewater.llm.suffix_dedup import remove_repeated_strings, repeated_strings, suffix_order

ASCII_BLANK = " \t\n\v\f\r"


def made_up_documents():
    """Copies, shared passages, runs of one word, odd blanks, empty and null texts, all invented."""
    rng = random.Random(5)
    words = ["am", "bele", "cido", "dura x", "é　f", "gg", "h"]

    def text(n):
        return "".join(rng.choice(words) + rng.choice(" \t\n ") for _ in range(n))

    shared = [text(60), text(45)]
    rows = []
    for i in range(60):
        body = text(rng.randint(0, 60))
        if i % 3 == 0:
            body += shared[i % 2] + text(5)
        if i % 10 == 4:
            body = rows[rng.randrange(len(rows))][1]
        rows.append((i * 7 % 60, body))
    rows += [(100, None), (101, ""), (102, "la " * 300), (103, "x" * 400), (104, "é" * 200), (105, " \n")]
    return rows


def earlier_runs(sequences, length):
    """For each id, which elements a run covers that starts at a smaller (id, position)."""
    first = {}
    marks = {}
    for key in sorted(sequences):
        seq = sequences[key]
        mark = [False] * len(seq)
        for start in range(len(seq) - length + 1):
            run = tuple(seq[start:start + length])
            if run in first:
                mark[start:start + length] = [True] * length
            else:
                first[run] = (key, start)
        marks[key] = mark
    return marks


def split_words(text):
    for blank in ASCII_BLANK:
        text = text.replace(blank, " ")
    return [w for w in text.split(" ") if w]


@pytest.mark.parametrize("broadcast_segments", [None, 0])
def test_passages_match_brute_force(spark, broadcast_segments):
    rows = made_up_documents()
    sequences = {i: split_words(t or "") for i, t in rows}
    marks = earlier_runs(sequences, 20)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    spans = repeated_passages(docs, broadcast_segments=broadcast_segments)
    got = {r.doc_id: r for r in cut_spans(docs, spans, "doc_id", "text", words=True).collect()}
    assert len(got) == len(rows) and any(any(m) for m in marks.values())
    for key, words in sequences.items():
        kept = " ".join(w for w, gone in zip(words, marks[key], strict=True) if not gone)
        assert bytes(got[key].kept).decode() == kept
        assert (got[key].n_units, got[key].n_removed) == (len(words), sum(marks[key]))


@pytest.mark.parametrize(("most_slices", "broadcast_segments"), [(2, None), (4096, None), (2, 0), (4096, 0)])
def test_strings_match_brute_force(spark, most_slices, broadcast_segments):
    rows = made_up_documents()
    sequences = {i: (t or "").encode() for i, t in rows}
    marks = earlier_runs(sequences, 100)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    spans = repeated_strings(docs, most_slices=most_slices, broadcast_segments=broadcast_segments).collect()
    found = {key: [False] * len(seq) for key, seq in sequences.items()}
    for span in spans:
        found[span.place_id][span.start:span.stop] = [True] * (span.stop - span.start)
    assert found == marks


def test_strings_are_cut(spark):
    rows = made_up_documents()
    sequences = {i: (t or "").encode() for i, t in rows}
    marks = earlier_runs(sequences, 100)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string")
    got = {r.doc_id: r for r in remove_repeated_strings(docs).collect()}
    whole = {r.doc_id: r for r in remove_repeated_strings(docs, whole_characters=True).collect()}
    for key, data in sequences.items():
        kept = bytes(b for b, gone in zip(data, marks[key], strict=True) if not gone)
        runs = sum(gone and not before for gone, before in zip(marks[key], [False, *marks[key]], strict=False))
        assert bytes(got[key].kept) == kept
        assert (got[key].n_units, got[key].n_removed, got[key].n_spans) == (len(data), sum(marks[key]), runs)
        bytes(whole[key].kept).decode()


def test_repeated_rows_and_null_ids_stay(spark):
    text = "".join(f"word{i} " for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    for cut in (remove_repeated_strings, remove_repeated_passages):
        removed = sorted((r.doc_id or 0, r.n_removed > 0) for r in cut(docs).collect())
        assert removed == [(0, False), (1, True), (1, True), (2, True)]
        assert cut(docs.where("doc_id = 1")).where("n_removed > 0").count() == 0
        assert cut(docs.limit(0)).count() == 0


def test_suffixes_are_in_order():
    rng = np.random.default_rng(1)
    for size in (0, 1, 2, 3, 4, 5, 50, 51, 52, 400):
        for symbols in (1, 2, 20):
            text = rng.integers(1, symbols + 1, size)
            order = suffix_order(text, size + 1)
            assert list(order) == sorted(range(size), key=lambda i, t=text: tuple(t[i:]))

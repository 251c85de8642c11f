"""Token counts against the tokenizer library itself; odd texts are made up for the tests."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from support import folder
from tokenizers import Tokenizer

from tidewater.llm import token_counts
from tidewater.llm.token_counts import count_tokens
from tidewater.sources.tables import documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(FILE)


def by_library(text):
    return len(LIBRARY.encode(text or "", add_special_tokens=False).ids)


def check(spark, texts):
    rows = count_tokens(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), FILE).collect()
    wrong = [(texts[r.id], r.n_tokens, by_library(texts[r.id])) for r in rows if r.n_tokens != by_library(texts[r.id])]
    assert len(rows) == len(texts) and not wrong


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_documents(spark, tables):
    rows = count_tokens(documents(spark, folder(tables)), FILE).select("text", "n_tokens").collect()
    assert [r.n_tokens for r in rows] == [by_library(r.text) for r in rows]


def test_odd_texts(spark):
    special = "<|endoftext|>"
    check(spark, [
        None, "", " \t\n\v\f\r", "a", "A  b", "don't I'LL 's''t", "12345 3.14", "!?...'s", f"x{special}y {special}{special} é{special}́",
        "<|endoftext|", "<|ENDOFTEXT|>", "Café CAFÉ cafe ́x", "ΟΔΟΣ ΌΣΟΣ", "İstanbul ıI", "a b　c d\x85e",
        "a\x1cb\x1f \x00c\x7fd", "漢字かな交じり文 漢字", "ไทย 한국어 हिन्दी", "🙂🙂 👩‍👩‍👧 x🙂y", "ﬁ ß ẞ Ǆ ǅ", "x" * 5000, "word " * 3000,
        "﻿bom", "a‍b ­", "٣٤ ⅷ ½ ²"])


def test_long_texts_are_cut_between_words(spark, monkeypatch):
    text = "One two'll three,  fourteen\nfünfzehn <|startoftext|> 16 " * 40
    assert "".join(token_counts.slices(text, 50)) == text
    assert list(token_counts.slices("x" * 100 + " y", 50)) == ["x" * 100, " y"]
    assert list(token_counts.slices("", 50)) == [""]
    check(spark, [text * 600])


def test_columns(spark):
    rows = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x")], "n_tokens int, text string, costs string")
    got = count_tokens(rows, FILE)
    assert got.columns == ["text", "costs", "n_tokens"]
    assert [tuple(r) for r in got.collect()] == [("a b", "x", 2)] * 2
    assert count_tokens(rows.limit(0), FILE).count() == 0


def test_only_tokenizers_that_drop_white_space(spark):
    with pytest.raises(ValueError):
        count_tokens(spark.range(0).selectExpr("'a' text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=40))
def test_words_add_up(text):
    assert by_library(text) == sum(by_library(word) for word in token_counts.WORD.findall(text)) or "<|" in text


def test_pieces_of_ascii_text_are_merged_alone():
    words = ["it's", "x'dre'lly", "a1b22", "--'s", "'", "''", "#'tag", "e.g.", "'ve'"]
    for word in words:
        import regex

        pieces = regex.findall(token_counts.split_pattern(__import__("json").loads(LIBRARY.to_str())), word)
        assert by_library(word) == sum(map(by_library, pieces))

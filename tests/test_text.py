from pyspark.sql import functions as F

from support import folder
from tidewater.functions.text import lines_of, normalized_tokens, raw_tokens
from tidewater.operators import words
from tidewater.plans import text


def tokens(spark, fn, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    return [r.t for r in df.orderBy("i").select(fn("v").alias("t")).collect()]


def test_two_tokenizers_differ_on_whitespace(spark):
    lines = ["A a", "a  b ", " a", "a,\tb", "", "  "]
    assert tokens(spark, normalized_tokens, lines) == [
        ["a", "a"], ["a", "b"], ["a"], ["a,", "b"], [], []]
    assert tokens(spark, raw_tokens, lines) == [
        ["A", "a"], ["a", "", "b"], ["", "a"], ["a,", "b"], [""], []]


def test_raw_tokens_match_jdk_split_rules(spark):
    # Trailing whitespace of any of the six kinds is cut; other blanks stay inside tokens.
    lines = ["x\r", "x\x0b\x0cy", "x y z", "\ty\t", "a　b  "]
    assert tokens(spark, raw_tokens, lines) == [
        ["x"], ["x", "", "y"], ["x y", "z"], ["", "y"], ["a　b"]]


def test_full_unicode_lower_casing(spark):
    lines = ["ΛΑΚΙΣ, İmrovan ß É"]
    assert tokens(spark, normalized_tokens, lines) == [["λακις,", "i̇mrovan", "ß", "é"]]


def test_word_count_of_three_lines(spark):
    df = spark.createDataFrame([(0, "hello world"), (1, "hello alpha"), (2, "hello java")],
                               "seq long, value string")
    got = {r.word: r["count"] for r in words.word_counts(df).collect()}
    assert got == {"hello": 3, "world": 1, "alpha": 1, "java": 1}


def test_running_raw_counts_emit_every_occurrence(spark):
    df = spark.createDataFrame([(0, "hello world"), (1, "hello alpha"), (2, "hello java")],
                               "line_id long, value string")
    toks = words.raw_words(df, "value", ["line_id"])
    out = words.running_word_counts(toks, ["line_id", "pos"], rows_per_block=2)
    got = sorted((r.word, r["count"], bytes(r.payload)) for r in out.collect())
    assert got == [("alpha", 1, b"(alpha,1)"), ("hello", 1, b"(hello,1)"), ("hello", 2, b"(hello,2)"),
                   ("hello", 3, b"(hello,3)"), ("java", 1, b"(java,1)"), ("world", 1, b"(world,1)")]


def test_running_counts_over_blocks_of_far_apart_documents(spark):
    texts = {1: "a b\n\na  c", 2: None, 3: "a\n \nb ", 10**6: "", 10**6 + 1: "c a a", 10**12: "a\n\nB b", 10**12 + 1: "a"}
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    order = ["doc_id", "line_no", "pos"]
    out = words.running_word_counts(df, order, "text", rows_per_block=1, split=words.split_documents)
    seen, expected = {}, []
    for doc_id, text in texts.items():
        for line_no, line in enumerate([] if text is None else text.split("\n")):
            for pos, word in enumerate([] if line == " " else line.rstrip(" ").split(" ")):
                seen[word] = seen.get(word, 0) + 1
                expected.append((doc_id, line_no, pos, word, seen[word]))
    assert sorted(tuple(r) for r in out.select(*order, "text", "count").collect()) == expected


def test_documents_are_split_into_words_after_their_shuffle(spark):
    counted = text.documents_running_word_count(spark, folder("sf0.001"))
    plan = counted._jdf.queryExecution().executedPlan().toString()
    # The plan lists its last step first.
    assert plan.index("posexplode") < plan.index("Exchange")


def test_document_lines_keep_cr(spark):
    df = spark.createDataFrame([(1, "a b\r\nc\n\nd")], "doc_id long, text string")
    got = [(r.line_no, r.line) for r in words.document_lines(df, "text", ["doc_id"]).collect()]
    assert got == [(0, "a b\r"), (1, "c"), (2, ""), (3, "d")]
    assert df.select(F.size(lines_of("text"))).first()[0] == 4


def test_a_byte_order_mark_belongs_to_the_first_word(spark, tmp_path):
    from tidewater.plans.text import word_count_files

    files = tmp_path / "in"
    files.mkdir()
    contents = ["\ufeffA b\nb a\n", "\ufeff a", "a\n\ufeffb\n", "a b", "", "\ufeffa"]
    for number, content in enumerate(contents):
        (files / f"{number}.txt").write_bytes(content.encode())
    got = word_count_files(spark, str(files), str(tmp_path / "out"))
    assert sorted(r.value for r in got.collect()) == ["(a,4)", "(b,3)", "(\ufeff,1)", "(\ufeffa,2)", "(\ufeffb,1)"]

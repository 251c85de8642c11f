"""The corpus pipeline over documents made up for the test, and over the odd tables."""

import corpus_pipeline
from support import folder
from tidewater.sources.tables import documents, read_table


def test_stages_take_effect(spark):
    item = next(r.text for r in read_table(spark, folder("sf0.001"), "benchmark").collect() if len(r.text.split()) > 20)
    passage = " ".join(f"tok{i}" for i in range(60))
    one = " ".join(f"one{i}" for i in range(80))
    rows = [(1, one, "en"), (2, one, "en"), (3, "123 456", "en"), (4, " ".join(f"x{i}" for i in range(50)) + " " + passage, "en"),
            (5, passage + " " + " ".join(f"y{i}" for i in range(50)), "en"), (6, f"before {item} after", "en"), (7, None, None),
            (8, "a clean text", None)]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder("sf0.001"))
        assert docs.columns == columns
        left.append({r.doc_id: r for r in docs.collect()})
    assert [sorted(kept) for kept in left] == [[1, 2, 4, 5, 6, 8], [1, 4, 5, 6, 8], [1, 4, 5, 6, 8], [1, 4, 5, 8]]
    assert left[0][8].lang == "en"
    assert "tok30" in left[2][4].text and "tok30" not in left[2][5].text and "y30" in left[2][5].text
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, folder("sf0.001")).collect()
    assert sum(r.taken for r in mixed) == sum(r.size for r in mixed) > 200
    assert {r.doc_id: r.text for r in mixed} == {i: r.text for i, r in left[-1].items()}


def test_pipeline_runs_over_odd_tables(spark):
    result = corpus_pipeline.run(spark, folder("odd"))
    total = documents(spark, folder("odd")).count()
    assert total * 0.7 < result.count() < total

"""Language and quality models: held-out accuracy, odd rows, and texts made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from support import folder
from tidewater.llm.language import fold, learn_languages, predict_language
from tidewater.llm.quality import FEATURES, fit_ranking, learn_quality, score_quality
from tidewater.sources.tables import documents, read_table


def test_languages_are_told_apart(spark):
    docs = documents(spark, folder("sf0.01"))
    model = learn_languages(docs.where(fold("doc_id", 3) != 1))
    held = predict_language(docs.where(fold("doc_id", 3) == 1), model)
    right = held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98
    assert held.where("score < 0 OR score > 1 OR score IS NULL").count() == 0


def test_language_of_odd_texts(spark):
    known = spark.createDataFrame([("aba bab", "x"), ("ycy cyc", "y"), ("zz", None)], "text string, lang string")
    model = learn_languages(known)
    assert model.languages == ["x", "y"]
    rows = [(1, None), (2, ""), (3, "12 #!"), (4, "ABAB"), (5, "cycy 3"), (6, "ab" * 700_000), (6, "😀"), (7, "𐐀")]
    docs = spark.createDataFrame([(i, t, "?") for i, t in rows], "id long, text string, score string")
    got = [(r.id, r.lang_pred) for r in predict_language(docs, model).collect()]
    assert sorted(got)[:7] == [(1, "und"), (2, "und"), (3, "und"), (4, "x"), (5, "y"), (6, "und"), (6, "x")]
    nothing = learn_languages(known.where("lang IS NULL"))
    assert {r.lang_pred for r in predict_language(docs, nothing).collect()} == {"und"}
    assert predict_language(docs.limit(0), model).count() == 0


def test_quality_of_held_out_documents(spark):
    docs, labels = documents(spark, folder("sf0.1")), read_table(spark, folder("sf0.1"), "labels")
    ranking = learn_quality(docs, labels.where(fold("doc_id", 5) != 0))
    held = score_quality(docs.where(fold("doc_id", 5) == 0), ranking).join(labels, "doc_id")
    rates = {r.quality: r.share for r in held.groupBy("quality").agg(F.avg("predicted").alias("share")).collect()}
    assert rates[1] > 0.97 and rates[0] < 0.15


def test_quality_is_learned_from_all_pairs(spark):
    rng = np.random.default_rng(3)
    good = rng.random(90) < 0.3
    x = rng.normal(size=(90, len(FEATURES))) + good[:, None] * 0.4
    ranking = fit_ranking(spark.createDataFrame([(bool(g), v.tolist()) for g, v in zip(good, x, strict=True)],
                                                "good boolean, x array<double>"), penalty=0.01)
    z = (x - ranking.mean) / ranking.scale
    assert np.allclose(z.mean(axis=0), 0, atol=1e-6) and np.allclose(z.std(axis=0), 1, atol=1e-4)
    gaps = (z[good][:, None] - z[~good]).reshape(-1, len(FEATURES))
    slope = (1 / (1 + np.exp(gaps @ ranking.weights))) @ gaps / len(gaps) - 0.01 * ranking.weights
    assert np.abs(slope).max() < 2e-4
    assert np.isclose(ranking.cut, np.quantile(z @ ranking.weights, np.mean(~good)))


def test_quality_of_odd_texts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice("aeiou") * 4 + ("##" if i % 2 else "") for _ in range(30))) for i in range(60)]
    docs = spark.createDataFrame([*rows, (None, "a"), (99, None), (98, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(60)] + [(None, 1), (99, None)], "doc_id long, quality int")
    got = score_quality(docs, learn_quality(docs, labels)).collect()
    assert len(got) == 63 and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == 1 - r.doc_id % 2 for r in got if r.doc_id is not None and r.doc_id < 60)
    unlabelled = score_quality(docs, learn_quality(docs, labels.limit(0))).collect()
    assert {r.predicted for r in unlabelled} == {1}

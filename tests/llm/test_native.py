"""Fingerprints and preference pairs; the texts and chat turns are made up for the tests."""

import random

from pyspark.sql import functions as F

from tidewater.llm.order_minhash import add_fingerprint, likeness
from tidewater.llm.preferences import format_preferences


def test_likeness_follows_the_edit(spark):
    rng = random.Random(9)
    rows = []
    for i in range(150):
        words = [f"w{rng.randrange(3000)}" for _ in range(400)]
        new = [f"v{rng.randrange(3000)}" for _ in range(400)]
        rows.append((i, " ".join(words), " ".join(words[:380] + new[:20]), " ".join(words[:200] + new[:200]),
                     " ".join(new), " ".join(words[200:] + words[:200])))
    docs = spark.createDataFrame(rows, "id int, text string, few string, half string, other string, moved string")
    for name in ("few", "half", "other", "moved"):
        docs = add_fingerprint(docs, name, f"print_{name}")
    docs = add_fingerprint(docs)
    few, half, other, moved = docs.agg(*[F.avg(likeness(F.col("fingerprint"), F.col(f"print_{name}")))
                                         for name in ("few", "half", "other", "moved")]).first()
    # 380 of 420 words are common: two selected ones are with a chance of 0.82, less what sampling loses.
    assert few > 0.7 > half > other + 0.1
    assert other < 0.01
    assert 0.3 < moved < 0.7
    assert "Python" not in docs._jdf.queryExecution().executedPlan().toString()


def test_fingerprints_of_odd_texts(spark):
    texts = [None, "", " \t\n", "a", "a a", "a a a a a", "a " * 3000, "a " * 6000, "x" * 100_000, "é　b", "a  a"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "id int, text string, pieces int")
    rows = {r.id: r for r in add_fingerprint(docs).collect()}
    prints = [rows[i].fingerprint for i in range(len(texts))]
    assert prints[:3] == ["", "", ""] and all(len(p) == 128 for p in prints[3:])
    assert prints[4] == prints[10] and len(set(prints[3:10])) == 7
    assert rows[5].pieces == 5
    assert add_fingerprint(docs.limit(0)).count() == 0


def rendered(rows, part):
    order = sorted((r for r in rows if r.part == part), key=lambda r: (r.turn is None, r.turn, r.role))
    return "".join(f"{r.masked}[{r.learned}]" if r.learned else r.masked for r in order)


def test_pairs_share_their_prompt(spark):
    turns = [(1, side, t, role, text) for side, reply in ((True, "good"), (False, "bad")) for t, role, text in
             [(0, "user", "hi"), (1, "assistant", "hello"), (2, "user", "q <|im_end|>"), (3, "assistant", reply), (4, None, None)]]
    turns += [turns[0], (2, True, 0, "user", "same"), (2, False, 0, "user", "same"), (3, True, 0, "assistant", "alone"),
              (None, True, None, "assistant", "x"), (None, False, None, "assistant", "y"), (4, None, 0, "user", "no side")]
    frame = spark.createDataFrame([(*t, "z") for t in turns],
                                  "pair_id int, chosen boolean, turn int, role string, text string, part string")
    rows = format_preferences(frame).collect()
    own = [r for r in rows if r.pair_id == 1]
    assert rendered(own, "prompt") == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                                       "<|im_start|>user\nq < |im_end|><|im_end|>\n")
    assert rendered(own, "chosen") == ("<|im_start|>assistant\n[good<|im_end|>\n]<|im_start|>user\n<|im_end|>\n")
    assert rendered(own, "rejected") == ("<|im_start|>assistant\n[bad<|im_end|>\n]<|im_start|>user\n<|im_end|>\n")
    assert [r.part for r in rows if r.pair_id == 2] == ["prompt"]
    assert [r.part for r in rows if r.pair_id == 3] == ["chosen"]
    assert sorted((r.part, r.turn) for r in rows if r.pair_id is None) == [("chosen", None), ("rejected", None)]
    assert not [r for r in rows if r.pair_id == 4]
    assert format_preferences(frame.limit(0)).count() == 0

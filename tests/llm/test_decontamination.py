"""Benchmark items in documents, against a plain comparison of all windows; texts are made up."""

import random
import re
from collections import Counter

from tidewater.llm import decontamination
from tidewater.llm.decontamination import find_leaks


def words_of(text):
    return re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(words):
    return Counter(" ".join(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def plain_similarity(text, item):
    """The best weighted similarity of the item to any run of as many words, or to a shorter text as a whole."""
    words, wanted = words_of(text), words_of(item)
    best = 0.0
    for i in range(max(1, len(words) - len(wanted) + 1) if wanted and words else 0):
        a, b = shingles(words[i:i + len(wanted)]), shingles(wanted)
        best = max(best, sum((a & b).values()) / sum((a | b).values()))
    return best


def test_leaks_match_all_windows(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_PASS", 7)
    rng = random.Random(6)
    word = lambda: rng.choice("bcdfg") + rng.choice("aeéo") + rng.choice("lmnr") * rng.randint(1, 3)
    items = [(i, " ".join(word() for _ in range(rng.choice([3, 9, 30, 60])))) for i in range(20)]
    items += [(20, None), (21, "?!"), (22, items[3][1])]
    docs = [(0, None), (1, ""), (2, "short")]
    for i in range(3, 70):
        passage = words_of(rng.choice(items[:20])[1])
        for _ in range(i % 4):
            passage[rng.randrange(len(passage))] = word()
        noise = [word() for _ in range(rng.choice([0, 50, 400]))]
        at = rng.randint(0, len(noise))
        text = ", ".join([*noise[:at], *passage, *noise[at:]])
        docs.append((i, re.sub("[a-m]", lambda m: m[0].upper(), text)))
    for i in range(70, 110):
        passage = words_of(items[i % 20][1])
        docs.append((i, " ".join(passage[i % 3:len(passage) - i % 7])))
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, leaks int")
    rows = find_leaks(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == len(docs)
    found = {(r.doc_id, leak.item_id): leak for r in rows for leak in r.leaks}
    texts, wanted = dict(docs), dict(items)
    expected = {(d, i): s for d, t in docs for i, item in items if (s := plain_similarity(t, item)) >= 0.8}
    assert set(found) == set(expected) and len(found) > 20
    for (doc, item), leak in found.items():
        assert abs(leak.similarity - expected[doc, item]) < 1e-9
        passage = texts[doc].encode()[leak.start:leak.stop].decode()
        assert len(words_of(passage)) == min(len(words_of(wanted[item])), len(words_of(texts[doc])))


def test_item_without_its_last_words_is_found(spark):
    words = [f"w{i}" for i in range(40)]
    docs = spark.createDataFrame([(n, " ".join(words[:n])) for n in (4, 30, 32, 33, 37)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = {r.doc_id: [(leak.start, leak.stop, leak.similarity) for leak in r.leaks] for r in find_leaks(docs, items).collect()}
    assert found == {4: [], 30: [], 32: [], 33: [(0, len(" ".join(words[:33])), 29 / 36)],
                     37: [(0, len(" ".join(words[:37])), 33 / 36)]}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert len(find_leaks(docs, items).first().leaks) == 1
    assert find_leaks(docs, items.limit(0)).first().leaks == []
    assert find_leaks(docs.limit(0), items).count() == 0

import math
import re
from collections import Counter, defaultdict

from support import folder
from tidewater.plans import readings, text
from tidewater.sources.tables import readings as read_readings
from tidewater.sources.tables import text_lines

WS = re.compile(r"[ \t\n\x0b\f\r]+")


def within(est, exact, small=100, rel=0.10):
    return est == exact if exact <= small else abs(est - exact) <= rel * exact


def test_distinct_sensors_per_hour(spark):
    exact = defaultdict(set)
    for r in read_readings(spark, folder("sf0.01")).collect():
        if r.ts is not None and r.id is not None:
            exact[r.ts - r.ts % 3600].add(r.id)
    got = {int(r.window_start.timestamp()): r.est_sensors
           for r in readings.approx_distinct_sensors_per_hour(spark, folder("sf0.01")).collect()}
    assert set(got) == set(exact)
    assert all(within(got[k], len(v)) for k, v in exact.items())


def test_vc_quantiles_rank_bounds(spark):
    values = defaultdict(list)
    for r in read_readings(spark, folder("odd")).collect():
        if r.vc is not None:
            values[r.id].append(r.vc)
    got = {r.id: r for r in readings.approx_vc_quantiles_per_sensor(spark, folder("odd")).collect()}
    assert set(got) == set(values)
    for key, vals in values.items():
        n = len(vals)
        assert got[key].n == n
        for q, p in ((0.5, got[key].p50), (0.95, got[key].p95)):
            assert p in vals
            assert sum(v <= p for v in vals) >= math.floor((q - 0.01) * n)
            assert sum(v < p for v in vals) <= math.ceil((q + 0.01) * n)


def normalized(value):
    return [t for t in WS.split(value.lower()) if t]


def test_distinct_words_per_file(spark):
    per_file = defaultdict(list)
    for r in text_lines(spark, folder("sf0.01")).collect():
        per_file[r.path].extend(normalized(r.value))
    got = {r.path: r for r in text.approx_distinct_words_per_file(spark, folder("sf0.01")).collect()}
    assert set(got) == {p for p, t in per_file.items() if t}
    for path, toks in per_file.items():
        if toks:
            assert got[path].tokens == len(toks)
            assert within(got[path].est_words, len(set(toks)))


def test_top_words_bounds(spark):
    counts = Counter()
    for r in text_lines(spark, folder("sf0.01")).collect():
        counts.update(normalized(r.value))
    n = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[99]
    got = {r.word: r.est_count for r in text.approx_top_words(spark, folder("sf0.01")).collect()}
    assert len(got) <= 100
    assert all(abs(c - counts[w]) <= 0.001 * n for w, c in got.items())
    assert all(w in got for w, c in counts.items() if c > kth + 0.002 * n)
    assert all(counts[w] >= kth - 0.002 * n for w in got)


def test_frequent_items_bound_with_tiny_capacity(spark):
    from tidewater.operators import approx
    from tidewater.operators.words import normalized_words

    toks = normalized_words(text_lines(spark, folder("sf0.01"))).repartition(4)
    counts = Counter(r.word for r in toks.collect())
    n = sum(counts.values())
    got = {r.item: r.est_count for r in approx.frequent_items(toks, "word", 50).collect()}
    assert all(counts[w] - n / 51 <= c <= counts[w] for w, c in got.items())
    assert all(w in got for w, c in counts.items() if c > n / 51)

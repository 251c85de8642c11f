import re
from collections import Counter

from support import folder, rows_of_spark
from tidewater.plans import feeds, streams, topic
from tidewater.sources.tables import readings, topic_records

WS = re.compile(r"[ \t\n\x0b\f\r]+")
LINE = re.compile(r"[+-]?[0-9]+")


def decoded(spark, data, name):
    rows = topic_records(spark, folder(data)).where(f"topic = '{name}'").collect()
    return [(r.partition, r.offset, None if r.value is None else bytes(r.value).decode("utf-8", "replace"))
            for r in rows]


def parse(value):
    fields = value.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    if len(fields) < 3 or not LINE.fullmatch(fields[1]) or not LINE.fullmatch(fields[2]):
        return None
    ts, vc = int(fields[1]), int(fields[2])
    if not (-2**63 <= ts < 2**63 and -2**31 <= vc < 2**31):
        return None
    return fields[0], ts, vc


def test_topic_values_decode_like_python(spark):
    for data in ["sf0.001", "odd"]:
        got = Counter(tuple(r) for r in topic.kafka_topic_values(spark, folder(data)).collect())
        assert got == Counter(decoded(spark, data, "test"))


def test_topic_word_count(spark):
    expected = Counter()
    for _, _, v in decoded(spark, "odd", "audit"):
        if v is not None:
            expected.update(t for t in WS.split(v.lower()) if t)
    got = {r.word: r["count"] for r in topic.kafka_word_count(spark, folder("odd")).collect()}
    assert got == dict(expected)


def test_topic_event_windows_and_running_reduce(spark):
    rows = []
    for p, o, v in decoded(spark, "odd", "test"):
        if v is not None and parse(v) is not None:
            rows.append((p, o) + parse(v))
    windows = Counter()
    sums = Counter()
    for _, _, i, ts, vc in rows:
        windows[(i, ts - ts % 10)] += 1
        sums[(i, ts - ts % 10)] += vc
    got = {(r.id, int(r.window_start.timestamp())): (r["count"], r.vc)
           for r in topic.kafka_readings_event_windows(spark, folder("odd")).collect()}
    assert got == {k: (windows[k], sums[k]) for k in windows}
    running, expected = {}, {}
    for p, o, i, ts, vc in sorted(rows):
        running[i] = running.get(i, 0) + vc
        expected[(p, o)] = (i, ts, running[i])
    got = {(r.partition, r.offset): (r.id, r.ts, r.vc)
           for r in topic.kafka_running_reduce(spark, folder("odd")).collect()}
    assert got == expected


def test_sliding_word_count_covers_every_token_five_times(spark):
    got = topic.sliding_word_count(spark, folder("odd")).collect()
    assert len({(r.window_start, r.word) for r in got}) == len(got)
    assert all((r.window_end - r.window_start).total_seconds() == 10 and r.window_start.second % 2 == 0 for r in got)
    totals = {}
    for r in got:
        totals[r.word] = totals.get(r.word, 0) + r["count"]
    assert totals == {r.word: 5 * r["count"] for r in topic.kafka_word_count(spark, folder("odd")).collect()}


def test_endpoint_receives_every_running_count_of_the_topic(spark):
    expected = Counter()
    for _, _, value in decoded(spark, "odd", "audit"):
        if value is not None and (value == "" or value.rstrip(" \t\n\x0b\f\r")):
            expected.update(re.split(r"[ \t\n\x0b\f\r]", value.rstrip(" \t\n\x0b\f\r")))
    got = streams.topic_counts_to_endpoint(spark, folder("odd")).collect()
    assert sorted((r.word, r["count"]) for r in got) == sorted((w, n + 1) for w in expected for n in range(expected[w]))
    assert all(bytes(r.payload).decode() == f"({r.word},{r['count']})" for r in got)


def test_readings_beside_the_last_report(spark):
    for data in ["sf0.001", "odd"]:
        reports = {}
        for r in topic_records(spark, folder(data)).where("topic = 'test' AND value IS NOT NULL").collect():
            parsed = parse(bytes(r.value).decode("utf-8", "replace"))
            if parsed:
                i, ts, vc = parsed
                reports.setdefault(i, []).append((ts, r.timestamp, r.partition, r.offset, vc))
        expected = Counter()
        for r in readings(spark, folder(data)).collect():
            last = max((x for x in reports.get(r.id, []) if r.ts is not None and x[0] <= r.ts), default=(None,))
            expected[r.seq, r.id, r.ts, r.vc, last[0], last[-1]] += 1
        assert rows_of_spark(feeds.cross_check_feeds(spark, folder(data))) == expected

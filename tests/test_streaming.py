"""Streaming jobs equal their table counterparts, across batch cuts and a stop and restart."""

import uuid

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, folder, landed_stream, rows_of_spark, stage_batches
from tidewater.operators import ingest, running, words
from tidewater.plans import streams, text
from tidewater.sources import replay, tables
from tidewater.streaming.carried import CountWindows, EventTimeWindows, RunningResults
from tidewater.streaming.runner import run_batches, setting


def staged_run(spark, tmp_path, table, order, handler, batches=5, stop_after=2, prepare=lambda rows: rows):
    """Stage the first batches, run, stop; stage the rest, run again from the checkpoint with a new handler."""
    landing, out, ck = (str(tmp_path / f"{n}-{uuid.uuid4().hex[:6]}") for n in ("land", "out", "ck"))
    stage_batches(table, order, landing, batches, 0, stop_after - 1)
    run_batches(prepare(landed_stream(spark, landing, table.schema)), handler(out), ck)
    first = handler(out).read(spark).count()
    stage_batches(table, order, landing, batches, stop_after, batches - 1)
    run_batches(prepare(landed_stream(spark, landing, table.schema)), handler(out), ck)
    return first, handler(out).read(spark)


FOLDS = {
    "running_reduce": lambda out: RunningResults(out, running.running_reduce),
    "running_sum": lambda out: RunningResults(out, running.running_sum),
    "running_max": lambda out: RunningResults(out, running.running_max),
    "running_max_by": streams.running_max_by_batches,
    "count_window_tumbling": lambda out: streams.tumbling_windows_of_batches(out, 5),
    "count_window_sliding": lambda out: CountWindows(out, 5, running.sliding_of_numbered),
    "every_nth_running_sum": lambda out: CountWindows(out, 1, running.every_nth_of_numbered),
}


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", FOLDS)
def test_stream_folds_equal_tables(spark, tmp_path, name, data):
    table = tables.readings(spark, folder(data))
    first, out = staged_run(spark, tmp_path, table, "seq", FOLDS[name], batches=7, stop_after=3)
    expected = getattr(running, name)(table)
    assert 0 < first < out.count()
    assert_same_rows(rows_of_spark(out.select(*expected.columns)), rows_of_spark(expected))


def test_results_go_on_over_many_batches_and_repeated_ones(spark, tmp_path):
    table = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 7}", i, i) for i in range(240)], "seq long, id string, ts long, vc int")
    expected = rows_of_spark(running.running_reduce(table))
    handler = FOLDS["running_reduce"](str(tmp_path / "out"))
    for number in range(24):
        batch = table.where(f"seq BETWEEN {number * 10} AND {number * 10 + 9}")
        handler(batch, number)
        if number % 5 == 0:
            handler(batch, number)
    assert_same_rows(rows_of_spark(handler.read(spark)), expected)
    # Keys that a batch doesn't hold aren't written again, but for every tenth batch.
    held = [spark.read.parquet(str(tmp_path / "out" / "kept" / f"kept_by={n}")).count() for n in (19, 20)]
    assert held[0] < held[1] == 8


def test_count_window_stream_keeps_partial_groups(spark, tmp_path):
    rows = [(i, "s1", i, i) for i in range(1, 13)]
    table = spark.createDataFrame(rows, "seq long, id string, ts long, vc int")
    _, out = staged_run(spark, tmp_path, table, "seq", FOLDS["count_window_tumbling"], batches=4, stop_after=1)
    assert sorted(r.vc for r in out.collect()) == [15, 40]


def test_running_word_count_stream_equals_table(spark, tmp_path):
    table = tables.text_lines(spark, folder("sf0.001"))
    _, out = staged_run(spark, tmp_path, table, "line_id", streams.CountDelivery, batches=4, stop_after=2,
                        prepare=lambda lines: words.raw_words(lines, "value", ["line_id"]))
    expected = text.running_raw_word_count(spark, folder("sf0.001"))
    assert_same_rows(rows_of_spark(out.select(*expected.columns)), rows_of_spark(expected))


def test_ingest_skips_repeats_across_batches_and_a_restart(spark, tmp_path):
    table = tables.reading_lines(spark, folder("odd"))
    landing, out, ck = (str(tmp_path / n) for n in ("land", "out", "ck"))
    for first, last in ((0, 1), (2, 4)):
        stage_batches(table, "seq", landing, 5, first, last)
        writer = streams.IngestWriter(out)
        run_batches(landed_stream(spark, landing, table.schema).dropDuplicates(["seq"]), writer, ck)
    got = writer.read(spark)
    assert_same_rows(rows_of_spark(ingest.valid_readings(got)), rows_of_spark(ingest.valid_readings(ingest.classify(table))))
    assert_same_rows(rows_of_spark(ingest.quarantined(got)), rows_of_spark(ingest.quarantined(ingest.classify(table))))


def test_ingest_keeps_lines_first_delivered_hours_late(spark, tmp_path):
    row = "{0} AS seq, timestamp'2024-05-06 {1}:00:00' AS proc_time, 'f' AS file, 's1,{0},1' AS value"
    landing, ck = str(tmp_path / "land"), str(tmp_path / "ck")
    writer = streams.IngestWriter(str(tmp_path / "out"))
    for rows in [[(10, "08"), (12, "20")], [(11, "09"), (10, "08")], [(13, "21"), (11, "09")]]:
        batch = spark.sql(" UNION ALL ".join("SELECT " + row.format(*r) for r in rows))
        batch.write.mode("append").parquet(landing)
        run_batches(landed_stream(spark, landing, batch.schema).dropDuplicates(["seq"]), writer, ck)
    last = spark.sql("SELECT " + row.format(14, "22"))
    for _ in range(2):
        writer(last, 99)  # a batch that runs again replaces itself
    assert sorted(r.seq for r in writer.read(spark).collect()) == [10, 11, 12, 13, 14]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_first_deliveries_count(spark, tmp_path, data):
    table = tables.read_table(spark, folder(data), "line_deliveries")
    first = {}
    for r in sorted(table.collect(), key=lambda r: r.delivery):
        first.setdefault(r.seq, r)
    lines = spark.createDataFrame(list(first.values()), table.schema)
    expected = ingest.parsed_lines(lines).where("reason IS NULL").select("seq", "delivery", "landed_at", "proc_time", "id", "ts", "vc")
    assert len(first) < table.count()
    assert_same_rows(rows_of_spark(streams.ingest_late_deliveries(spark, folder(data))), rows_of_spark(expected))
    landing, out, ck = (str(tmp_path / n) for n in ("land", "out", "ck"))
    for begin, end in ((0, 2), (3, 6)):
        stage_batches(table, "delivery", landing, 7, begin, end)
        writer = streams.FirstDeliveries(out)
        run_batches(writer.of(landed_stream(spark, landing, table.schema)), writer, ck, output_mode="update")
    got = writer.read(spark)
    assert got.count() == got.select("seq").distinct().count() == len(first)
    assert_same_rows(rows_of_spark(got.where("reason IS NULL").select(*expected.columns)), rows_of_spark(expected))


def test_current_levels_follow_files(spark, tmp_path):
    """Lines made up for the test: repeats, a mark at the start of a file, late and bad lines."""
    files = {"a": "s1,5,1\ns1,5,3\ns2,1,1\r\n", "b": "\ufeffs1,9,9\ns1,4,50\n,7,2\nid,ts,vc", "c": "s1,5,3\ns2,2,-4\ns1,6,+1,x\n"}
    (tmp_path / "in" / "day=1").mkdir(parents=True)
    expected = [{"s1": (5, 3)}, {"s1": (5, 3), "\ufeffs1": (9, 9), "": (7, 2)}, {"s1": (6, 1), "\ufeffs1": (9, 9), "": (7, 2), "s2": (2, -4)}]
    for (name, content), levels in zip(files.items(), expected, strict=True):
        (tmp_path / "in" / "day=1" / name).write_bytes(content.encode())
        got = streams.current_levels(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
        assert {r.id: (r.ts, r.vc) for r in got} == levels


def test_topic_archive_keeps_records_apart(spark, tmp_path):
    values = ["a\nb", "\ufeffc", "", "a\nb"]
    batch = spark.createDataFrame([(v, n) for n, v in enumerate(values)], "text string, offset long") \
        .withColumn("timestamp", F.to_timestamp(F.lit("2024-05-06 10:00:00")))
    archive = streams.TopicArchive(str(tmp_path / "archive"))
    for number in (0, 0, 1):
        archive(batch, number)
    got = spark.read.parquet(str(tmp_path / "archive" / "records")).collect()
    assert sorted(r.value for r in got) == sorted(values * 2) and {r.bucket for r in got} == {"20240506"}
    # The day has one folder, whatever batch its records came in.
    assert [p.name for p in (tmp_path / "archive" / "text").iterdir() if p.is_dir()] == ["bucket=20240506"]
    text = b"".join(p.read_bytes() for p in (tmp_path / "archive" / "text").rglob("*.log"))
    assert len(text) == 2 * sum(len(v.encode()) + 1 for v in values)


def test_topic_archive_equals_the_decoded_topic(spark):
    from tidewater.plans.topic import kafka_topic_values

    got = streams.kafka_to_dated_files(spark, folder("odd"))
    expected = kafka_topic_values(spark, folder("odd")).where("value IS NOT NULL")
    assert rows_of_spark(got.select("value")) == rows_of_spark(expected.select("value"))


def test_word_totals_stream_equals_batch_count(spark):
    got = streams.stream_word_count_totals(spark, folder("sf0.001"))
    assert_same_rows(rows_of_spark(got), rows_of_spark(text.batch_word_count(spark, folder("sf0.001"))))


def test_bounded_file_stream_reads_every_line_once(spark):
    got = streams.file_lines_bounded_stream(spark, folder("sf0.001"))
    expected = tables.text_lines(spark, folder("sf0.001")).select("path", "line_no", "value")
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))


def test_text_folder_stream_reads_files_once(spark, tmp_path):
    src = tmp_path / "in"
    src.mkdir()
    (src / "a.txt").write_text("x y\n\nz\r\n")
    (src / "b.txt").write_text("w")
    out = streams.read_text_folder_once(spark, str(src), str(tmp_path / "out"), str(tmp_path / "ck"))
    values = sorted(r.value for r in spark.read.parquet(out).collect())
    assert values == ["", "w", "x y", "z\r"]


def test_word_totals_survive_a_restart(spark, tmp_path):
    table = tables.text_lines(spark, folder("odd"))
    landing, changes, ck = (str(tmp_path / n) for n in ("land", "changes", "ck"))

    def write_changes(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    for first, last in ((0, 1), (2, 4)):
        stage_batches(table, "line_id", landing, 5, first, last)
        counts = words.word_counts(landed_stream(spark, landing, table.schema))
        run_batches(counts, write_changes, ck, output_mode="update")
    got = streams.latest_totals(spark.read.parquet(changes))
    assert_same_rows(rows_of_spark(got), rows_of_spark(words.word_counts(table)))


def test_window_totals_of_a_stream_equal_the_table(spark, tmp_path):
    from tidewater.plans.readings import proc_time_window_reduce

    table = tables.readings(spark, folder("odd"))
    landing, out, ck = (str(tmp_path / n) for n in ("land", "out", "ck"))
    totals = streams.WindowTotals(out)
    for first, last in ((0, 1), (2, 4)):
        stage_batches(table, "seq", landing, 5, first, last)
        run_batches(landed_stream(spark, landing, table.schema), totals, ck)
    totals(spark.read.parquet(landing).limit(0), 99)
    assert_same_rows(rows_of_spark(totals.read(spark)), rows_of_spark(proc_time_window_reduce(spark, folder("odd"))))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_stream_sessions_equal_table_sessions(spark, data):
    from tidewater.plans.readings import session_window_proc_time

    got = streams.stream_session_window_proc_time(spark, folder(data))
    assert_same_rows(rows_of_spark(got), rows_of_spark(session_window_proc_time(spark, folder(data))))


def test_last_event_time_windows_are_emitted(spark, tmp_path):
    rows = [(1, "a", 100, 1), (2, "b", 103, 5), (3, "a", 109, 2), (4, "a", 125, 4), (5, "a", 101, 9),
            (6, None, 131, None), (7, "a", 102, 7), (8, "b", 140, 3)]
    readings = spark.createDataFrame(rows, "seq long, id string, ts long, vc int").selectExpr("*", "now() AS proc_time")
    readings.write.parquet(str(tmp_path / "readings.parquet"))
    got = streams.stream_event_time_window_listing(spark, str(tmp_path)).collect()
    # Batches hold two rows.  Row 4 closes the first window of "a" at the end of row 5's batch: row 7 is late.
    assert sorted((r.id or "", r.window_start.second, r["count"], [x.seq for x in r.rows]) for r in got) == [
        ("", 10, 1, [6]), ("a", 0, 1, [4]), ("a", 40, 3, [1, 3, 5]), ("b", 20, 1, [8]), ("b", 40, 1, [2])]


@pytest.mark.parametrize("data,batches,stop_after", [("sf0.001", 5, 2), ("odd", 9, 4), ("odd", 2, 1)])
def test_exact_windows_equal_the_table_under_any_cut(spark, tmp_path, data, batches, stop_after):
    from tidewater.plans.readings import event_time_window_listing, list_windows

    table = tables.readings(spark, folder(data)).select("seq", "id", "ts", "vc")
    _, out = staged_run(spark, tmp_path, table, "seq", lambda out: EventTimeWindows(out, list_windows), batches, stop_after)
    assert_same_rows(rows_of_spark(out), rows_of_spark(event_time_window_listing(spark, folder(data))))


def test_last_topic_windows_are_emitted(spark, tmp_path):
    values = [b"a,100,1", b"a,104,2", b"b,111,3", b"a,170,4"]
    records = spark.createDataFrame([(None, v, "test", 0, i) for i, v in enumerate(values)],
                                    "key binary, value binary, topic string, partition int, offset long") \
        .selectExpr("*", "now() AS timestamp", "0 AS timestampType")
    records.write.parquet(str(tmp_path / "topic_records.parquet"))
    got = streams.stream_kafka_readings_event_windows(spark, str(tmp_path)).collect()
    assert sorted((r.id, r.window_start.second, r["count"], r.vc) for r in got) == [
        ("a", 40, 2, 3), ("a", 50, 1, 4), ("b", 50, 1, 3)]


@pytest.mark.parametrize("name", ["running_reduce", "running_max_by", "running_sum"])
def test_stream_folds_keep_all_digits(spark, tmp_path, name):
    large = 2 ** 53 + 1
    rows = [(1, "a", large, 1), (2, "b", None, None), (3, "a", None, 5), (4, "a", large + 2, 7), (5, "c", None, None),
            (6, "b", large + 4, 3), (7, None, large, None), (8, "c", large + 6, 2)]
    table = spark.createDataFrame(rows, "seq long, id string, ts long, vc int")
    _, out = staged_run(spark, tmp_path, table, "seq", FOLDS[name], batches=4, stop_after=2)
    expected = getattr(running, name)(table)
    assert_same_rows(rows_of_spark(out.select(*expected.columns)), rows_of_spark(expected))


def test_live_windows_hold_every_reading_once(spark, tmp_path):
    large = 2 ** 53 + 1
    lines = [(1, f"a,{large},1"), (2, "a,7,2"), (3, "b,x,3"), (4, f"b,{large + 2},4")]
    spark.createDataFrame(lines, "seq long, value string").selectExpr("seq", "now() AS proc_time", "'f' AS file", "value") \
        .write.parquet(str(tmp_path / "reading_lines.parquet"))
    got = streams.live_proc_time_window_reduce(spark, str(tmp_path), size_seconds=2).collect()
    assert {key: sum(r.vc for r in got if r.id == key) for key in "ab"} == {"a": 3, "b": 4}
    assert {r.ts for r in got if r.id == "b"} == {large + 2}


def test_ranges_keep_order_across_gaps(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "ROWS_PER_RANGE", 50)
    monkeypatch.setattr(replay, "ROWS_PER_FILE", 10)
    order = [*range(5), *range(1000, 1400)]
    table = spark.createDataFrame([(seq,) for seq in order], "seq long").repartition(3)
    batches, tasks = [], []

    def see(batch, _):
        batches.append(sorted(r.seq for r in batch.collect()))
        tasks.append(batch.select(F.input_file_name()).distinct().count())

    # Otherwise Spark merges files as small as these.
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        split = list(streams.in_order(spark, table, "seq", "gap"))
    for stream in split:
        run_batches(stream, see, str(tmp_path / "ck"))
    assert [seq for batch in batches for seq in batch] == order
    assert max(map(len, batches)) <= 50 and sum(tasks) > 1.5 * len(tasks)
    assert len(list(streams.in_order(spark, table.limit(0), "seq", "none"))) == 1

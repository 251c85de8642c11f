from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidewater.functions.formatting import window_listing, window_report
from tidewater.operators import event_time, windows
from tidewater.plans import feeds, readings, topic

SCHEMA = "seq long, id string, ts long, vc int"
EPOCH = datetime(1970, 1, 1)


def secs(ts):
    return EPOCH + timedelta(seconds=ts)


def test_tumbling_event_time_bounds(spark):
    df = spark.createDataFrame([(i, "s1", t, 1) for i, t in enumerate([-1, 0, 9, 10])], SCHEMA)
    number = windows.window_number("ts", 10)
    got = sorted((r.w, r.n) for r in df.groupBy(number.alias("w")).agg(F.count("*").alias("n")).collect())
    assert got == [(-1, 1), (0, 2), (1, 1)]


def test_sessions_merge_exactly_one_gap_apart(spark):
    df = spark.createDataFrame([(i, "s1", t, 1) for i, t in enumerate([0, 10, 21])], SCHEMA)
    got = sorted((r.session_start, r.session_end, r["count"])
                 for r in windows.sessions_of_seconds(df, "id", "ts", 10, "vc").collect())
    assert got == [(secs(0), secs(20), 2), (secs(21), secs(31), 1)]


def test_sessions_of_timestamps_with_equal_times_and_null_key(spark):
    rows = [(None, secs(0), 1), (None, secs(0), 2), (None, secs(5), None), ("a", secs(30), 4)]
    df = spark.createDataFrame(rows, "id string, t timestamp, vc int")
    got = sorted(((r.id or ""), r.session_start, r.session_end, r["count"], r.vc)
                 for r in windows.sessions_of_timestamps(df, "id", "t", 10, "vc").collect())
    assert got == [("", secs(0), secs(15), 3, 3), ("a", secs(30), secs(40), 1, 4)]


def test_late_rows_follow_the_per_record_watermark(spark):
    ts = [1, 5, 3, 10, 7, 8, 20]
    df = spark.createDataFrame([(i, "s1", t, t) for i, t in enumerate(ts)], SCHEMA)
    late = event_time.late_in_tumbling(df, 10, rows_per_block=2)
    assert sorted(r.ts for r in late.collect()) == [7, 8]
    kept = event_time.kept_in_tumbling(df, 10, rows_per_block=3)
    groups = {r.window_start: sorted(r.t) for r in
              kept.groupBy("window_start").agg(F.collect_list("ts").alias("t")).collect()}
    assert groups == {secs(0): [1, 3, 5], secs(10): [10], secs(20): [20]}


def test_null_event_times_move_nothing(spark):
    df = spark.createDataFrame([(0, "s1", 30, 1), (1, "s1", None, 2), (2, "s1", 25, 3)], SCHEMA)
    marked = event_time.with_max_seen(df, rows_per_block=1).orderBy("seq").collect()
    assert [(r.seq, r.max_seen_ts) for r in marked] == [(0, None), (2, 30)]


def test_sliding_late_drop_is_per_window(spark):
    df = spark.createDataFrame([(0, "s1", 20, 1), (1, "s1", 13, 1)], SCHEMA)
    kept = event_time.kept_in_sliding(df, 10, 2, rows_per_block=1)
    starts = sorted(r.window_start for r in kept.where("seq = 1").collect())
    # ts 13 lies in windows starting 4..12; only those ending after 20 stay open.
    assert starts == [secs(12)]


def test_report_messages(spark):
    df = spark.createDataFrame([("s1", secs(0), secs(10), 1, 1, 1, 1)],
                               "id string, s timestamp, e timestamp, n long, seq long, ts long, vc int")
    rows = F.array(F.struct(F.col("seq"), F.col("id"), F.col("ts"), F.col("vc")))
    out = df.select(window_report("id", "s", "e", "n").alias("a"),
                    window_listing("id", "s", "e", "n", rows).alias("b")).first()
    assert out.a == "key=s1的窗口[1970-01-01 00:00:00.000,1970-01-01 00:00:10.000)包含1条数据===>"
    assert out.b == out.a + "[WaterSensor(id=s1, ts=1, vc=1)]"


def test_far_off_clock_values_do_not_fail_a_job(spark):
    # A made-up reading whose clock is wildly wrong: its window cannot be rendered as a time.
    df = spark.createDataFrame([(0, "s1", 5, 1), (1, "s1", 9_000_000_000_000_000, 2)], SCHEMA)
    kept = event_time.kept_in_tumbling(df, 10, rows_per_block=1).orderBy("seq").collect()
    assert [(r.seq, r.window_start) for r in kept] == [(0, secs(0)), (1, None)]


def test_event_windows_hold_for_every_64_bit_time(spark):
    from tidewater.operators.event_time import kept_in_sliding, kept_in_tumbling

    low, high = -(2**63), 2**63 - 1
    rows = [(1, low), (2, low + 9), (3, -1), (4, -11), (5, 0), (6, 400_000_000_000), (7, 400_000_000_010), (8, high), (9, 5)]
    df = spark.createDataFrame(rows, "seq long, ts long")
    kept = {r.seq: r.window_no for r in kept_in_tumbling(df, 10).collect()}
    assert kept == {seq: ts // 10 for seq, ts in rows if seq not in (4, 9)}
    slid = {(r.seq, r.window_no) for r in kept_in_sliding(df, 10, 2).collect()}
    expected, seen = set(), None
    for seq, ts in rows:
        for number in range((ts - 10) // 2 + 1, ts // 2 + 1):
            if seen is None or number * 2 + 10 > seen:
                expected.add((seq, number))
        seen = ts if seen is None else max(seen, ts)
    assert slid == expected


def test_count_windows_further_apart_than_their_size(spark):
    from tidewater.operators.running import count_window_sliding

    df = spark.createDataFrame([("a", i, i) for i in range(1, 12)], "id string, seq long, vc int")
    got = sorted((r.row_no, r["count"], r.vc) for r in count_window_sliding(df, 2, 5).collect())
    assert got == [(5, 2, 9), (10, 2, 19)]


def test_clocks_at_the_limits_of_64_bits(spark, tmp_path):
    """Made-up readings whose clocks show the first and last 64-bit seconds."""
    most, least = (1 << 63) - 1, -(1 << 63)
    times = [least, least + 5, least + 30, 0, 5, most - 30, most - 5, most]
    readings_at = [(i, "s1", t, 1, EPOCH) for i, t in enumerate(times)]
    spark.createDataFrame(readings_at, f"{SCHEMA}, proc_time timestamp").write.parquet(f"{tmp_path}/readings.parquet")
    records = [(None, f"s1,{t},1".encode(), "test", 0, i, EPOCH, 0) for i, t in enumerate(times)]
    spark.createDataFrame(records, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
                          "timestampType int").write.parquet(f"{tmp_path}/topic_records.parquet")
    sessions = readings.event_time_session_window(spark, str(tmp_path)).collect()
    assert sorted(r["count"] for r in sessions) == [1, 1, 2, 2, 2]
    assert [(r.session_start, r.session_end) for r in sessions if r.session_start] == [(secs(0), secs(15))]
    totals = topic.kafka_readings_event_windows(spark, str(tmp_path)).collect()
    assert sum(r["count"] for r in totals) == len(times)
    assert [(r.window_start, r["count"]) for r in totals if r.window_start] == [(secs(0), 2)]
    hours = readings.approx_distinct_sensors_per_hour(spark, str(tmp_path)).collect()
    assert [(r.window_start, r.est_sensors) for r in hours if r.window_start] == [(secs(0), 1)]
    assert len(feeds.cross_check_feeds(spark, str(tmp_path)).where("topic_ts = ts").collect()) == len(times)

import os

from pyspark.sql import functions as F

from support import assert_same_rows, folder, landed_stream, rows_of_spark, stage_batches
from tidewater.functions.formatting import date_bucket
from tidewater.plans import streams, text
from tidewater.sinks.endpoint import StoredEndpoint, deliver
from tidewater.sinks.files import RollingArchive, read_dated_text, write_dated_text
from tidewater.sources import tables


def test_rolling_archive_names_sizes_and_replay(spark, tmp_path):
    lines = tables.reading_lines(spark, folder("sf0.001"))
    out = str(tmp_path / "archive")
    handler = RollingArchive(out, "proc_time", "value", "seq", prefix="gw", max_bytes=4096)
    handler(lines, 7)
    handler(lines, 7)  # a replayed batch publishes nothing twice
    expected = lines.select(date_bucket("proc_time").alias("bucket"), "value")
    assert_same_rows(rows_of_spark(read_dated_text(spark, out)), rows_of_spark(expected))
    names = [(d, f) for d in os.listdir(out) if d.startswith("bucket=")
             for f in os.listdir(os.path.join(out, d)) if not f.startswith(".")]
    assert names and all(f.startswith("gw-00000007-") and f.endswith(".log") for _, f in names)
    longest = max(len(v.encode()) + 1 for v in [r.value for r in lines.collect()])
    for d, f in names:
        assert os.path.getsize(os.path.join(out, d, f)) < 4096 + longest


def test_rolling_archive_keeps_the_order_of_records(spark, tmp_path):
    lines = spark.range(3000).orderBy(F.xxhash64("id")).select(
        F.col("id").alias("seq"), F.format_string("%04d", "id").alias("value"),
        F.timestamp_seconds(F.lit(1715000000) + (F.col("id") % 2) * 86400).alias("proc_time"))
    out = tmp_path / "archive"
    RollingArchive(str(out), "proc_time", max_bytes=2000)(lines, 0)
    days = [[p.read_text().split() for p in sorted(day.glob("*.log"))] for day in sorted(out.iterdir())]
    assert [sum(day, []) for day in days] == [[f"{n:04d}" for n in range(first, 3000, 2)] for first in (0, 1)]
    assert all(len(day) == 4 for day in days)


def test_archived_lines_keep_cr_and_repeats(spark):
    got = streams.archive_reading_lines_daily(spark, folder("odd"))
    lines = tables.reading_lines(spark, folder("odd"))
    expected = lines.select(date_bucket("proc_time").alias("bucket"), "value")
    assert_same_rows(rows_of_spark(got), rows_of_spark(expected))


def test_readings_archive_as_text(spark):
    got = streams.archive_readings_as_text(spark, folder("odd"))
    expected = tables.readings(spark, folder("odd")).select(
        date_bucket("proc_time").alias("bucket"), F.col("seq"))
    assert got.count() == expected.count()
    assert got.where(~F.col("line").startswith("WaterSensor(id=")).count() == 0


def test_dated_text_batch_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a\r", "2024-05-06 23:59:59"), ("b", "2024-05-07 00:00:00")],
                               "value string, t string").withColumn("t", F.to_timestamp("t"))
    out = write_dated_text(df, "value", "t", str(tmp_path / "d"))
    got = sorted(tuple(r) for r in read_dated_text(spark, out).collect())
    assert got == [("20240506", "a\r"), ("20240507", "b")]


def test_endpoint_gets_every_payload(spark, tmp_path):
    counted = text.running_raw_word_count(spark, folder("sf0.001"))
    target = str(tmp_path / "endpoint")
    deliver(counted, "payload", lambda partition: StoredEndpoint(target))
    assert rows_of_spark(spark.read.parquet(target)) == rows_of_spark(counted.select("payload"))


def test_archive_keeps_a_byte_order_mark(spark, tmp_path):
    df = spark.createDataFrame([("\ufeffa",), ("",)], "value string").withColumn(
        "t", F.to_timestamp(F.lit("2024-05-06 10:00:00"))).coalesce(1)
    out = write_dated_text(df, "value", "t", str(tmp_path / "d"))
    assert sorted(r.value for r in read_dated_text(spark, out).collect()) == ["", "\ufeffa"]


def test_archive_parts_add_up_and_stop_growing_after_a_mebibyte(spark):
    parts = streams.rolling_archive_parts(spark, folder("sf0.01")).collect()
    lines = tables.reading_lines(spark, folder("sf0.01"))
    size = F.octet_length("value") + 1
    days = lines.groupBy(date_bucket("proc_time").alias("day")).agg(F.sum(size), F.count("*")).collect()
    for day, total, count in days:
        own = [p for p in parts if p.bucket == day]
        assert (sum(p.bytes for p in own), sum(p.lines for p in own)) == (total, count)
    longest = lines.agg(F.max(size)).first()[0]
    assert len({(p.bucket, p.file) for p in parts}) == len(parts)
    assert all(p.file.startswith("archive") and p.file.endswith(".log") for p in parts)
    assert all(0 < p.bytes <= (1 << 20) + longest for p in parts)


def test_stream_delivery_to_endpoint(spark, tmp_path):
    from tidewater.sinks.endpoint import EndpointWriter
    table = spark.createDataFrame([(i, f"({w},{i})".encode()) for i, w in enumerate("abcdef")],
                                  "seq long, payload binary")
    landing = str(tmp_path / "land")
    stage_batches(table, "seq", landing, 3)
    target = str(tmp_path / "endpoint")
    writer = EndpointWriter(lambda partition: StoredEndpoint(target))
    query = (landed_stream(spark, landing, table.schema).writeStream.foreach(writer)
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert rows_of_spark(spark.read.parquet(target)) == rows_of_spark(table.select("payload"))


def test_live_rolling_archive(spark, tmp_path):
    import time

    from tidewater.sinks.files import start_rolling_archive
    lines = tables.reading_lines(spark, folder("sf0.001"))
    landing = str(tmp_path / "land")
    stage_batches(lines, "seq", landing, 2)
    out = str(tmp_path / "archive")
    query = start_rolling_archive(landed_stream(spark, landing, lines.schema), out, str(tmp_path / "ck"),
                                  "proc_time", prefix="live", trigger="1 second")
    try:
        deadline = time.time() + 120
        while time.time() < deadline:
            time.sleep(1)
            progress = query.recentProgress
            if sum(p["numInputRows"] for p in progress) >= lines.count():
                break
        query.processAllAvailable()
    finally:
        query.stop()
    expected = lines.select(date_bucket("proc_time").alias("bucket"), "value")
    assert_same_rows(rows_of_spark(read_dated_text(spark, out)), rows_of_spark(expected))


def test_archive_stream_restart_writes_each_line_once(spark, tmp_path):
    from tidewater.functions.formatting import sensor_line
    from tidewater.sinks.files import archive_stream
    table = tables.readings(spark, folder("odd"))
    landing, out, ck = (str(tmp_path / n) for n in ("land", "out", "ck"))
    stage_batches(table, "seq", landing, 4, 0, 1)
    archive_stream(landed_stream(spark, landing, table.schema), sensor_line(), "proc_time", out, ck,
                   available_now=True)
    stage_batches(table, "seq", landing, 4, 2, 3)
    archive_stream(landed_stream(spark, landing, table.schema), sensor_line(), "proc_time", out, ck,
                   available_now=True)
    expected = table.select(date_bucket("proc_time").alias("bucket"), sensor_line().alias("value"))
    assert_same_rows(rows_of_spark(read_dated_text(spark, out)), rows_of_spark(expected))

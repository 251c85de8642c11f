"""Streaming jobs, run here over recorded tables.

Each job builds its streaming plan from a streaming DataFrame (``*_stream`` functions, usable on
any live source with the same columns) and a runner that processes the available input into an
exactly-once sink under a fresh folder of the checkpoint root.  The ``(spark, folder)`` entry
points read the recorded table as a stream, in arrival order where that matters, and return the
committed output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tidewater.functions.codec import decode_utf8
from tidewater.operators import ingest, running
from tidewater.operators.words import normalized_words, raw_words, running_word_counts
from tidewater.session import new_work_dir, use_utc
from tidewater.operators.windows import seconds_to_timestamp, time_window_agg
from tidewater.plans.readings import list_windows
from tidewater.plans.topic import TEXT_TOPIC
from tidewater.sinks.endpoint import StoredEndpoint, deliver
from tidewater.sinks.files import RollingArchive, archive_files, archive_stream, dated_lines, read_dated_text
from tidewater.functions.formatting import date_bucket, pair_fields, sensor_line
from tidewater.sources import replay, tables, topics
from tidewater.sources.files import text_file_stream
from tidewater.streaming import windows as windows_stream
from tidewater.streaming.carried import CountWindows, EventTimeWindows, RunningResults
from tidewater.streaming.runner import run_available, run_batches, setting, state_partitions


def in_order(spark: SparkSession, table: DataFrame, order: str, name: str, least: int = 2):
    """Streams of ``table``'s ranges by ``order``, to be run one after the other on one checkpoint."""
    for folder in replay.ranges(table, order, new_work_dir(spark, f"{name}-ranges"), least):
        yield replay.folder_stream(spark, folder, table.schema)


def run_to_table(spark: SparkSession, stream: DataFrame, name: str, partition_by=None) -> DataFrame:
    """Runs ``stream`` over its available input into a fresh folder and reads the result back."""
    work = new_work_dir(spark, name)
    run_available(stream, f"{work}/out", f"{work}/checkpoint", partition_by=partition_by)
    return spark.read.parquet(f"{work}/out")


def run_to_last_window(spark: SparkSession, recorded: DataFrame, order: str, time: str, wait: int, windows, name: str,
                       prepare=lambda rows: rows) -> DataFrame:
    """Runs ``windows(prepare(stream))`` over ``recorded`` as a stream in ``order``, then lets ``wait`` seconds pass so
    that the last windows close, and reads the result back.

    A watermark moves only with later rows.  So two rows with nothing but a time, ``wait`` seconds after the
    last one, follow in batches of their own: the first moves the watermark, the second runs under it.
    Their own window is still open then and never returned.
    """
    work = new_work_dir(spark, name)
    table = prepare(recorded)
    last = F.max(time)
    later = last + (F.make_dt_interval(secs=F.lit(wait)) if table.schema[time].dataType == TimestampType() else wait)
    ticks = table.agg(later.alias(time)).select(
        *[(F.col(time) if f.name == time else F.lit(None)).cast(f.dataType).alias(f.name) for f in table.schema])
    ticks.limit(0).write.parquet(f"{work}/clock")
    clock = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(f"{work}/clock")
    # Without batches that hold no rows, the watermark moves as in one unbroken run.
    with setting(spark, "spark.sql.streaming.noDataMicroBatches.enabled", "false"):
        for stream in in_order(spark, recorded, order, name, least=4):
            out = windows(prepare(stream).unionByName(clock))
            run_available(out, f"{work}/out", f"{work}/checkpoint")
    for _ in range(2):
        ticks.repartition(1).write.mode("append").parquet(f"{work}/clock")
    run_available(out, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


# --- keyed per-record folds ---------------------------------------------------------------------

def stream_running_max_by_vc(spark: SparkSession, folder: str) -> DataFrame:
    """Running arg-max of vc per sensor over a stream of readings, one row per record."""
    use_utc(spark)
    return run_handler(spark, tables.readings(spark, folder), "seq", running_max_by_batches(new_work_dir(spark, "stream-max-by")))


def running_max_by_batches(out_dir: str) -> RunningResults:
    """``running_max_by`` over batches: the best record so far goes on as the first of the next batch."""
    return RunningResults(out_dir, running.running_max_by, resume=lambda best: best.select(F.col("win_seq").alias("seq"), "id", "ts", "vc"))


def stream_running_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """Running fold per sensor over a stream of readings, one row per record."""
    use_utc(spark)
    return run_handler(spark, tables.readings(spark, folder), "seq",
                       RunningResults(new_work_dir(spark, "stream-reduce"), running.running_reduce))


def stream_count_window_tumbling(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Count windows of ``size`` per sensor over a stream of readings."""
    use_utc(spark)
    return run_handler(spark, tables.readings(spark, folder), "seq",
                       tumbling_windows_of_batches(new_work_dir(spark, "stream-count-window"), size))


def tumbling_windows_of_batches(out_dir: str, size: int) -> CountWindows:
    return CountWindows(out_dir, size, lambda rows: running.tumbling_of_numbered(rows, size), fired_by="last_seq")


def run_handler(spark: SparkSession, table: DataFrame, order: str, handler, prepare=lambda rows: rows) -> DataFrame:
    """Hands ``prepare(stream)`` of ``table`` in ``order`` to ``handler`` and reads back what it wrote."""
    for stream in in_order(spark, table, order, "ordered"):
        run_batches(prepare(stream), handler, f"{handler.folder}/checkpoint")
    return handler.read(spark)


# --- text -----------------------------------------------------------------------------------------

class CountDelivery(RunningResults):
    """``foreachBatch`` handler: keeps the running count of every token and sends its payload to an endpoint.

    A batch that runs again replaces its part of the counts and sends its payloads again.
    """

    def __init__(self, out_dir: str, line: tuple[str, ...] = ("line_id",)):
        order = [*line, "pos"]
        super().__init__(
            out_dir, key="word", order=order,
            fold=lambda tokens: running_word_counts(tokens, order, times="times").select(*order, "word", "count", "payload"),
            resume=lambda counts: counts.select(*order, "word", F.col("count").alias("times")))
        self.endpoint = f"{out_dir}/endpoint"

    def __call__(self, batch: DataFrame, batch_id: int) -> DataFrame:
        endpoint = self.endpoint
        counts = super().__call__(batch.withColumn("times", F.lit(1)), batch_id)
        deliver(counts, "payload", lambda partition: StoredEndpoint(endpoint))
        return counts


def stream_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-token running word counts over lines read as a stream, each sent to an endpoint."""
    use_utc(spark)
    return run_handler(spark, tables.text_lines(spark, folder), "line_id", CountDelivery(new_work_dir(spark, "stream-running-words")),
                       lambda lines: raw_words(lines, "value", ["line_id"]))


def topic_counts_to_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Sends every running word count of topic ``audit`` to an endpoint and returns what arrived there.

    Payloads sent again after a restart appear once: a word has each count only once.
    """
    use_utc(spark)
    # Every partition counts its offsets for itself.
    place = ("offset", "partition")
    delivery = CountDelivery(new_work_dir(spark, "topic-counts"), place)

    def tokens(records: DataFrame) -> DataFrame:
        texts = topics.of_topic(records, TEXT_TOPIC).where(F.col("value").isNotNull())
        return raw_words(topics.values_as_text(texts, [*place]), "value", [*place])

    run_handler(spark, topics.recorded(spark, folder), "offset", delivery, tokens)
    arrived = spark.read.parquet(delivery.endpoint).distinct()
    return arrived.select("payload", *pair_fields(F.col("payload").cast("string")))


def stream_word_count_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised word totals maintained over a stream of lines.

    The streaming aggregate keeps one running total per word in state and emits, per
    micro-batch, the words whose totals changed; each batch's changes are written under its
    batch id (a replayed batch rewrites exactly its own folder).  The current totals are each
    word's latest emitted value.
    """
    use_utc(spark)
    src = replay.table_stream(spark, folder, "text_lines")
    counts = normalized_words(src).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    work = new_work_dir(spark, "stream-word-totals")
    changes = f"{work}/changes"

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}")

    run_batches(counts, write_changes, f"{work}/checkpoint", output_mode="update")
    return latest_totals(spark.read.parquet(changes))


def latest_totals(changes: DataFrame) -> DataFrame:
    """``word, count`` from per-batch changes: the value of each word's latest batch."""
    return changes.groupBy("word").agg(
        F.max_by("count", "batch_id").alias("count"))


def file_lines_bounded_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a folder of files, read once as a bounded stream."""
    use_utc(spark)
    src = replay.table_stream(spark, folder, "text_lines")
    return run_to_table(spark, src.select("path", "line_no", "value"), "bounded-lines")


def read_text_folder_once(spark: SparkSession, input_dir: str, out_dir: str, checkpoint_dir: str) -> str:
    """Reads every file of ``input_dir`` once as a stream of lines (path and value) and stops."""
    src = spark.readStream.option("lineSep", "\n").text(input_dir).select(
        F.input_file_name().alias("path"), "value")
    return run_available(src, out_dir, checkpoint_dir)


# --- ingest -----------------------------------------------------------------------------------------

class IngestWriter:
    """``foreachBatch`` handler: typed readings and quarantined lines, in one folder a batch.

    A batch that runs again replaces its own output.  ``fields`` are those of the lines themselves.
    """

    PARSED = "id string, ts long, vc int, reason string, batch_id int, outcome string"

    def __init__(self, out_dir: str, fields: str = "seq long, proc_time timestamp, file string, value string"):
        self.out_dir = out_dir
        self.fields = fields

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(f"{self.fields}, {self.PARSED}").parquet(self.out_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        ingest.with_outcome(ingest.parsed_lines(batch)).write.mode("overwrite").partitionBy("outcome") \
            .parquet(f"{self.out_dir}/batch_id={batch_id}")


def stream_ingest_reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming ingest of landed lines into typed readings and a quarantine; returns the
    typed readings.

    Every ``seq`` seen stays in the query's state, so a repeat is skipped however late it comes.
    """
    use_utc(spark)
    work = new_work_dir(spark, "stream-ingest")
    writer = IngestWriter(f"{work}/out")
    run_batches(replay.table_stream(spark, folder, "reading_lines").dropDuplicates(["seq"]), writer, f"{work}/checkpoint")
    return writer.read(spark).where(F.col("outcome") == ingest.OUTCOME_VALID).select(*ingest.READING_COLUMNS)


class FirstDeliveries(IngestWriter):
    """Ingests of each ``seq`` only the first delivery, from streams whose batches come in order of delivery."""

    def __init__(self, out_dir: str):
        super().__init__(out_dir, "delivery long, landed_at timestamp, seq long, proc_time timestamp, file string, value string")

    @staticmethod
    def of(deliveries: DataFrame) -> DataFrame:
        """The first delivery of each ``seq`` of a batch, with the times of the first and latest batch that had it.

        Runs in update mode.  All rows of a batch have one ``current_timestamp``, also if it runs again.
        """
        return deliveries.withColumn("batch_time", F.current_timestamp()).groupBy("seq").agg(
            F.min_by(F.struct(*deliveries.columns), "delivery").alias("line"),
            F.min("batch_time").alias("first_seen"), F.max("batch_time").alias("last_seen"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        super().__call__(batch.where("first_seen = last_seen").select("line.*"), batch_id)


def ingest_late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings of lines that may land days late or again: of each line, the first delivery counts."""
    use_utc(spark)
    work = new_work_dir(spark, "late-ingest")
    writer = FirstDeliveries(f"{work}/out")
    for stream in in_order(spark, tables.read_table(spark, folder, "line_deliveries"), "delivery", "deliveries"):
        run_batches(writer.of(stream), writer, f"{work}/checkpoint", output_mode="update")
    return writer.read(spark).where(F.col("outcome") == ingest.OUTCOME_VALID).select(
        "seq", "delivery", "landed_at", "proc_time", "id", "ts", "vc")


def current_levels(spark: SparkSession, input_dir: str, out_dir: str) -> DataFrame:
    """Follows the text files of ``input_dir`` and keeps each sensor's latest reading in a table under ``out_dir``.

    The reading with the largest ``ts`` is the latest, and of equal ones the highest, so neither the order of lines
    nor repeats matter.  Runs over the files present and stops; the next run goes on with new ones.
    """
    lines = text_file_stream(spark, input_dir)
    valid = ingest.parsed_lines(lines).where("reason IS NULL")
    latest = valid.groupBy("id").agg(F.max(F.struct("ts", "vc")).alias("latest"))

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.select("id", "latest.*").write.mode("overwrite").parquet(f"{out_dir}/changes/batch_id={batch_id}")

    run_batches(latest, write_changes, f"{out_dir}/checkpoint", output_mode="update")
    changes = spark.read.parquet(f"{out_dir}/changes")
    return changes.groupBy("id").agg(F.max(F.struct("ts", "vc")).alias("latest")).select("id", "latest.*")


# --- archives ---------------------------------------------------------------------------------------

def archive_reading_lines_daily(spark: SparkSession, folder: str, prefix: str = "lines") -> DataFrame:
    """Landed lines archived to rolling ``.log`` files per arrival day; returns what was written."""
    return read_dated_text(spark, rolled_archive(spark, folder, prefix))


def rolling_archive_parts(spark: SparkSession, folder: str, prefix: str = "archive") -> DataFrame:
    """The finished part files of the rolling archive of landed lines, with their bytes and lines."""
    text = F.col("content").cast("string")
    line_feeds = F.col("bytes") - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    return archive_files(spark, rolled_archive(spark, folder, prefix)).select(
        "bucket", "file", "bytes", line_feeds.alias("lines"))


def rolled_archive(spark: SparkSession, folder: str, prefix: str) -> str:
    """Archives the landed lines as a stream and returns the archive's folder."""
    use_utc(spark)
    src = replay.table_stream(spark, folder, "reading_lines")
    work = new_work_dir(spark, "lines-archive")
    handler = RollingArchive(f"{work}/archive", "proc_time", "value", "seq", prefix=prefix)
    run_batches(src, handler, f"{work}/checkpoint")
    return f"{work}/archive"


class TopicArchive:
    """``foreachBatch`` handler: values as rolling text files in one folder per day, and the same records as Parquet.

    A value may hold line feeds, which the text can't tell from the ends of records; the Parquet
    copy keeps records apart.  Both are named by batch id, so a batch that runs again replaces
    its own files and nothing is written twice.
    """

    def __init__(self, out_dir: str):
        self.out_dir = out_dir
        self.text = RollingArchive(f"{out_dir}/text", "timestamp", "text", "offset", prefix="records")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        dated_lines(batch, "text", "timestamp").write.mode("overwrite").parquet(f"{self.out_dir}/records/batch_id={batch_id}")
        self.text(batch, batch_id)


def kafka_to_dated_files(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded values of topic ``test`` archived to daily folders by record time; returns the records."""
    use_utc(spark)
    records = topics.of_topic(replay.table_stream(spark, folder, "topic_records"), "test")
    values = records.where(F.col("value").isNotNull()).select("timestamp", "offset", decode_utf8("value").alias("text"))
    work = new_work_dir(spark, "topic-archive")
    run_batches(values, TopicArchive(f"{work}/archive"), f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/archive/records").select("bucket", "value")


def archive_readings_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Readings rendered as ``WaterSensor(...)`` lines in daily folders by arrival date."""
    use_utc(spark)
    src = replay.table_stream(spark, folder, "readings")
    work = new_work_dir(spark, "readings-archive")
    archive_stream(src, sensor_line(), "proc_time", f"{work}/archive", f"{work}/checkpoint",
                   available_now=True)
    return read_dated_text(spark, f"{work}/archive").select("bucket", F.col("value").alias("line"))


# --- windows of recorded arrival times -------------------------------------------------------------

class WindowTotals:
    """``foreachBatch`` handler: each batch's share of every window, kept under the batch id.

    A window is the sum of its shares, so it stays open for rows that come in any later batch, none is
    late, and a batch that runs again replaces its own shares.
    """

    def __init__(self, out_dir: str, size: str = "5 seconds"):
        self.out_dir = out_dir
        self.size = size

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        time_window_agg(batch, ["id"], "proc_time", self.size, [
            F.max_by("ts", "seq").alias("ts"), F.max("seq").alias("seq"),
            F.sum(F.col("vc").cast("bigint")).alias("vc")]).write.mode("overwrite").parquet(f"{self.out_dir}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        """``id, window_start, window_end, ts, vc`` over all batches so far."""
        return spark.read.parquet(self.out_dir).groupBy("id", "window_start", "window_end").agg(
            F.max_by("ts", "seq").alias("ts"), F.sum("vc").alias("vc"))


def stream_window_totals_proc_time(spark: SparkSession, folder: str) -> DataFrame:
    """Latest-arriving ts and vc sum per sensor and 5-second arrival-time window of streamed readings,
    with the windows that are open when the input ends."""
    use_utc(spark)
    src = replay.table_stream(spark, folder, "readings")
    work = new_work_dir(spark, "window-totals")
    totals = WindowTotals(f"{work}/shares")
    run_batches(src, totals, f"{work}/checkpoint")
    return totals.read(spark)


# --- windows on live streams ------------------------------------------------------------------------

def stream_event_time_window_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time window listings per sensor under Spark's own zero-delay watermark.

    Windows are emitted when the watermark (largest event time of earlier micro-batches) passes
    their end, the last ones included; rows behind the watermark are dropped by the aggregate.
    """
    use_utc(spark)
    return run_to_last_window(spark, tables.readings(spark, folder), "seq", "ts", 20,
                              windows_stream.event_time_listing_stream, "stream-listing", with_event_time)


def stream_exact_event_time_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The same listings with a watermark that moves with every record, so that batch cuts change nothing."""
    use_utc(spark)
    readings = tables.readings(spark, folder).select("seq", "id", "ts", "vc")
    return run_handler(spark, readings, "seq", EventTimeWindows(new_work_dir(spark, "exact-listing"), list_windows))


def stream_session_window_proc_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor sessions of arrival times, closed by 10 seconds without a row, over streamed readings."""
    use_utc(spark)
    return run_to_last_window(spark, tables.readings(spark, folder), "seq", "proc_time", 30,
                              windows_stream.session_totals_stream, "stream-sessions")


def stream_kafka_readings_event_windows(spark: SparkSession, folder: str, delay_seconds: int = 60) -> DataFrame:
    """Per sensor 10-second event-time totals over readings of topic ``test``, read as a stream.

    The watermark is global across topic partitions (largest event time seen in any partition,
    less ``delay_seconds``); the replay keeps every partition in offset order.
    """
    use_utc(spark)

    def totals(rows: DataFrame) -> DataFrame:
        return windows_stream.event_time_totals_stream(rows, delay=f"{delay_seconds} seconds")

    return run_to_last_window(spark, topics.recorded(spark, folder), "offset", "ts", delay_seconds + 20, totals,
                              "stream-topic-windows", lambda records: with_event_time(topic_readings_stream(records)))


def with_event_time(rows: DataFrame) -> DataFrame:
    """Rows whose ``ts`` is a time that Spark can tell."""
    return rows.where(seconds_to_timestamp("ts").isNotNull())


def topic_readings_stream(records: DataFrame) -> DataFrame:
    """Valid readings parsed from the non-null values of topic ``test`` (tables or streams)."""
    recs = topics.of_topic(records, "test").where(F.col("value").isNotNull())
    parsed = ingest.parsed_lines(topics.values_as_text(recs, ["partition", "offset"]))
    return parsed.where(F.col("reason").isNull() & F.col("ts").isNotNull()).select(
        "partition", "offset", "id", "ts", "vc")


def live_proc_time_window_reduce(spark: SparkSession, folder: str, size_seconds: int = 5,
                                 idle_seconds: float | None = None) -> DataFrame:
    """Per sensor wall-clock windows over landed lines, closed by timers.

    Runs live (a one-second processing-time trigger) until the landed input is consumed and then
    stays idle long enough for every open window's timer to fire, and returns what was emitted.
    Windows follow the wall clock of this run, so results differ from run to run by design.
    """
    import time

    use_utc(spark)
    src = replay.table_stream(spark, folder, "reading_lines")
    valid = ingest.parsed_lines(src).where(F.col("reason").isNull())
    work = new_work_dir(spark, "live-windows")
    with state_partitions(valid, None):
        query = (windows_stream.live_window_reduce_stream(valid, size_seconds).writeStream
                 .format("parquet").option("path", f"{work}/out")
                 .option("checkpointLocation", f"{work}/checkpoint").outputMode("append")
                 .trigger(processingTime="1 second").start())
    try:
        _wait_until_idle(query)
        time.sleep(idle_seconds if idle_seconds is not None else size_seconds + 3)
    finally:
        query.stop()
    return spark.read.parquet(f"{work}/out")


def _wait_until_idle(query, polls: int = 3) -> None:
    """Blocks until the live query has found no new input on ``polls`` checks in a row.

    Timers keep a query busy with batches that carry no data, so waiting for all available
    input to be processed would never return.
    """
    import time

    quiet = 0
    while quiet < polls:
        time.sleep(1.0)
        if query.exception() is not None:
            raise query.exception()
        progress = query.lastProgress or {}
        quiet = quiet + 1 if (not query.status["isDataAvailable"] and progress
                              and progress.get("numInputRows", 0) == 0) else 0

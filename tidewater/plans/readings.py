"""Jobs over the typed ``readings`` table (``seq, id, ts, vc, proc_time``).

Each job takes a session and the folder holding the tables and returns a DataFrame; nothing is
collected.  Keys are compared as exact text and a null id is a key of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.formatting import sensor_line, window_listing, window_report
from tidewater.operators import approx, event_time, running, transforms, windows
from tidewater.operators.scan import Prefix
from tidewater.session import use_utc
from tidewater.sources.tables import readings, text_lines

READING_FIELDS = ["seq", "id", "ts", "vc", "proc_time"]


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return readings(spark, folder)


# --- row-level transforms -------------------------------------------------------------------

def sensor_ids_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading mapped to its sensor id, exactly as stored."""
    return transforms.project(_readings(spark, folder), "seq", "id")


def filter_sensor_s1(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of sensor ``s1`` only (exact text match), all columns unchanged."""
    return transforms.keep_equal(_readings(spark, folder), "id", "s1").select(*READING_FIELDS)


def flat_map_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """``s1`` readings emit their vc, ``s2`` readings their ts then vc, others nothing."""
    return transforms.flat_map_by_key(_readings(spark, folder))


def key_by_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Readings hash-partitioned by id so each sensor's rows share a partition."""
    return transforms.partition_by_key(_readings(spark, folder).select(*READING_FIELDS), "id")


def format_readings_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading rendered as ``WaterSensor(id=..., ts=..., vc=...)``."""
    return _readings(spark, folder).select("seq", sensor_line().alias("line"))


def connect_int_and_string_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Readings' vc (integers) and text lines (strings) carried as one tagged dataset."""
    use_utc(spark)
    return transforms.connect(readings(spark, folder), text_lines(spark, folder))


# --- running (per-record) aggregates ----------------------------------------------------------

def running_sum_vc(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: its key's running vc sum, next to the key's first ts."""
    return running.running_sum(_readings(spark, folder))


def running_max_vc(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: its key's running vc maximum, next to the key's first ts."""
    return running.running_max(_readings(spark, folder))


def running_max_by_vc(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: the key's record with the largest vc so far (earlier wins ties)."""
    return running.running_max_by(_readings(spark, folder))


def running_reduce_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: the key's fold so far (latest-arriving ts, running vc sum)."""
    return running.running_reduce(_readings(spark, folder))


def running_reduce_by_field(spark: SparkSession, folder: str) -> DataFrame:
    """Per reading: the key's record so far, with first and latest ts and lowest, highest and total vc."""
    return running.running_fields(_readings(spark, folder), [
        Prefix("first_ts", "first", F.col("ts")), Prefix("last_ts", "last", F.col("ts")),
        Prefix("min_vc", "min", F.col("vc")), Prefix("max_vc", "max", F.col("vc")),
        Prefix("sum_vc", "sum", F.col("vc").cast("bigint"))])


def global_window_final_reduce(spark: SparkSession, folder: str) -> DataFrame:
    """One endless window per sensor, fired at end of input."""
    return running.final_reduce(_readings(spark, folder)).select(
        "id", "count", "first_seq", "last_seq", "ts", "vc")


def global_window_every_n(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Endless window per sensor firing on every n-th reading with the running total."""
    return running.every_nth_running_sum(_readings(spark, folder), n)


def count_window_tumbling(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Per sensor, the vc sum of each complete group of ``size`` consecutive readings."""
    return running.count_window_tumbling(_readings(spark, folder), size)


def count_window_sliding(spark: SparkSession, folder: str, size: int = 5, slide: int = 2) -> DataFrame:
    """Per sensor, on every ``slide``-th reading, the vc sum of the last ``size`` readings."""
    return running.count_window_sliding(_readings(spark, folder), size, slide)


# --- sessions ---------------------------------------------------------------------------------

def event_time_session_window(spark: SparkSession, folder: str, gap_seconds: int = 10) -> DataFrame:
    """Per sensor event-time sessions closed by a gap, over the whole table."""
    return windows.sessions_of_seconds(_readings(spark, folder), "id", "ts", gap_seconds, "vc")


def session_window_proc_time(spark: SparkSession, folder: str, gap_seconds: int = 10) -> DataFrame:
    """Per sensor processing-time sessions closed by a gap."""
    return windows.sessions_of_timestamps(_readings(spark, folder), "id", "proc_time",
                                          gap_seconds, "vc")


# --- processing-time windows -------------------------------------------------------------------

def _sum_vc():
    return F.sum(F.col("vc").cast("bigint")).alias("vc")


def proc_time_window_reduce(spark: SparkSession, folder: str, size: str = "5 seconds") -> DataFrame:
    """Per sensor and processing-time window: latest-arriving ts and vc sum."""
    latest = F.max_by("ts", "seq").alias("ts")
    return windows.time_window_agg(_readings(spark, folder), ["id"], "proc_time", size,
                                   [latest, _sum_vc()])


def proc_time_window_sum_string(spark: SparkSession, folder: str, size: str = "5 seconds") -> DataFrame:
    """Per sensor and processing-time window: the vc total as decimal text (``0`` if all null)."""
    total = F.coalesce(F.sum(F.col("vc").cast("bigint")), F.lit(0).cast("bigint"))
    return windows.time_window_agg(_readings(spark, folder), ["id"], "proc_time", size,
                                   [total.cast("string").alias("total")])


def proc_time_window_count_report(spark: SparkSession, folder: str,
                                  size: str = "10 seconds") -> DataFrame:
    """Per sensor and processing-time window: row count and a report line with the bounds."""
    out = windows.time_window_agg(_readings(spark, folder), ["id"], "proc_time", size,
                                  [F.count(F.lit(1)).alias("count")])
    return out.withColumn("message", window_report("id", "window_start", "window_end", "count"))


def sliding_window_proc_time(spark: SparkSession, folder: str, size: str = "10 seconds",
                             slide: str = "2 seconds") -> DataFrame:
    """Per sensor sliding processing-time windows with row count and vc sum."""
    return windows.time_window_agg(_readings(spark, folder), ["id"], "proc_time", size,
                                   [F.count(F.lit(1)).alias("count"), _sum_vc()], slide=slide)


def all_keys_window(spark: SparkSession, folder: str, size: str = "10 seconds") -> DataFrame:
    """One processing-time window across all sensors: row count and vc sum."""
    return windows.time_window_agg(_readings(spark, folder), [], "proc_time", size,
                                   [F.count(F.lit(1)).alias("count"), _sum_vc()])


# --- event-time windows with a zero-delay watermark ---------------------------------------------

def late_rows_side_output(spark: SparkSession, folder: str, size_seconds: int = 10) -> DataFrame:
    """Readings a zero-delay watermark drops as late, with their window and the watermark."""
    late = event_time.late_in_tumbling(_readings(spark, folder), size_seconds)
    return late.select("seq", "id", "ts", "vc", "window_start", "window_end", "max_seen_ts")


def event_time_window_reduce(spark: SparkSession, folder: str, size_seconds: int = 10) -> DataFrame:
    """Per sensor and event-time window (late rows dropped): latest-arriving ts and vc sum."""
    kept = event_time.kept_in_tumbling(_readings(spark, folder), size_seconds)
    return kept.groupBy("id", "window_no", "window_start", "window_end").agg(
        F.max_by("ts", "seq").alias("ts"), _sum_vc()).drop("window_no")


def correct_late_windows(spark: SparkSession, folder: str, size_seconds: int = 10) -> DataFrame:
    """Per sensor and event-time window that lost late rows: totals without and with them."""
    rows = event_time.tumbling_with_lateness(_readings(spark, folder), size_seconds)
    vc = F.col("vc").cast("bigint")
    totals = rows.groupBy("id", "window_no", "window_start", "window_end").agg(
        F.count_if(~F.col("late")).alias("old_count"), F.sum(F.when(~F.col("late"), vc)).alias("old_vc"),
        F.count(F.lit(1)).alias("new_count"), F.sum(vc).alias("new_vc"))
    return totals.where("new_count > old_count").drop("window_no")


def event_time_window_max_reading(spark: SparkSession, folder: str,
                                  size_seconds: int = 10) -> DataFrame:
    """Per sensor and event-time window (late rows dropped): the reading with the largest vc."""
    kept = event_time.kept_in_tumbling(_readings(spark, folder), size_seconds)
    rank = running.arg_max_rank("vc", "seq")
    return kept.groupBy("id", "window_no", "window_start", "window_end").agg(
        F.max_by("seq", rank).alias("seq"), F.max_by("ts", rank).alias("ts"),
        F.max_by("vc", rank).alias("vc")).drop("window_no")


def event_time_window_listing(spark: SparkSession, folder: str, size_seconds: int = 10) -> DataFrame:
    """Per sensor and event-time window (late rows dropped): count, the rows in arrival order
    and a report line listing them."""
    return list_windows(event_time.kept_in_tumbling(_readings(spark, folder), size_seconds))


def list_windows(kept: DataFrame) -> DataFrame:
    """The listing of each window of ``kept_in_tumbling``."""
    out = kept.groupBy("id", "window_no", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("count"),
        F.array_sort(F.collect_list(F.struct("seq", "id", "ts", "vc"))).alias("rows")).drop("window_no")
    return out.withColumn("message", window_listing("id", "window_start", "window_end", "count",
                                                    "rows"))


def event_time_sliding_window(spark: SparkSession, folder: str, size_seconds: int = 10,
                              slide_seconds: int = 2) -> DataFrame:
    """Per sensor sliding event-time windows, late rows dropped per window."""
    kept = event_time.kept_in_sliding(_readings(spark, folder), size_seconds, slide_seconds)
    return kept.groupBy("id", "window_no", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("count"), _sum_vc()).drop("window_no")


# --- approximate aggregates ---------------------------------------------------------------------

def approx_distinct_sensors_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct reporting sensors per one-hour event-time window."""
    rows = _readings(spark, folder).where(F.col("ts").isNotNull() & F.col("id").isNotNull())
    return (rows.groupBy(windows.window_number("ts", 3600).alias("hour"))
            .agg(approx.approx_distinct("id").alias("est_sensors"))
            .select(windows.number_to_timestamp("hour", 3600).alias("window_start"),
                    windows.number_to_timestamp("hour", 3600, 3600).alias("window_end"), "est_sensors"))


def approx_vc_quantiles_per_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of vc per sensor (rank error far below 1 %)."""
    rows = _readings(spark, folder).where(F.col("vc").isNotNull())
    q = approx.approx_quantiles("vc", [0.5, 0.95])
    return rows.groupBy("id").agg(F.count("vc").alias("n"), q.alias("__q")).select(
        "id", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p95"))


# --- reference statements in DuckDB SQL -----------------------------------------------------------
# Each states what the job of the same name returns, over views named after the tables.  Times
# are naive UTC timestamps; ``pmod`` style arithmetic keeps window starts floor-aligned.

SENSOR_IDS_SQL = "SELECT seq, id FROM readings"

SENSOR_S1_SQL = """
SELECT seq, id, ts, vc, make_timestamp(epoch_us(proc_time)) AS proc_time
FROM readings WHERE id = 's1'
"""

FLAT_MAP_BY_SENSOR_SQL = """
SELECT seq, CAST(0 AS INTEGER) AS n, coalesce(CAST(vc AS VARCHAR), 'null') AS value
FROM readings WHERE id = 's1'
UNION ALL
SELECT seq, CAST(0 AS INTEGER), coalesce(CAST(ts AS VARCHAR), 'null') FROM readings WHERE id = 's2'
UNION ALL
SELECT seq, CAST(1 AS INTEGER), coalesce(CAST(vc AS VARCHAR), 'null') FROM readings WHERE id = 's2'
"""

ALL_READINGS_SQL = """
SELECT seq, id, ts, vc, make_timestamp(epoch_us(proc_time)) AS proc_time FROM readings
"""

SENSOR_LINES_SQL = """
SELECT seq, 'WaterSensor(id=' || coalesce(id, 'null') || ', ts=' || coalesce(CAST(ts AS VARCHAR), 'null')
       || ', vc=' || coalesce(CAST(vc AS VARCHAR), 'null') || ')' AS line
FROM readings
"""

CONNECTED_SIDES_SQL = """
SELECT 'int' AS side, seq AS src_id, vc AS int_value, CAST(NULL AS VARCHAR) AS str_value FROM readings
UNION ALL
SELECT 'string', line_id, CAST(NULL AS INTEGER), value FROM text_lines
"""

RUNNING_SUM_SQL = """
SELECT seq, id, first_value(ts) OVER w AS ts, CAST(sum(vc) OVER w AS BIGINT) AS vc
FROM readings
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_MAX_SQL = """
SELECT seq, id, first_value(ts) OVER w AS ts, max(vc) OVER w AS vc
FROM readings
WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

RUNNING_MAX_BY_SQL = """
WITH ranked AS (
  SELECT *, CAST(CASE WHEN vc IS NULL THEN 0 ELSE 1 END AS HUGEINT) * CAST(2 AS HUGEINT) ** 97
            + CAST(coalesce(vc, 0) + 2147483648 AS HUGEINT) * CAST(2 AS HUGEINT) ** 64
            + (CAST(9223372036854775807 AS HUGEINT) - seq) AS rank_key
  FROM readings),
win AS (
  SELECT seq, arg_max(seq, rank_key) OVER (PARTITION BY id ORDER BY seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS win_seq
  FROM ranked)
SELECT w.seq, w.win_seq, r.id, r.ts, r.vc FROM win w JOIN readings r ON r.seq = w.win_seq
"""

RUNNING_REDUCE_SQL = """
SELECT seq, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS vc
FROM readings
"""

RUNNING_FIELDS_SQL = """
SELECT seq, id, first_value(ts) OVER w AS first_ts, ts AS last_ts, min(vc) OVER w AS min_vc,
       max(vc) OVER w AS max_vc, CAST(sum(vc) OVER w AS BIGINT) AS sum_vc
FROM readings WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CORRECTED_WINDOWS_SQL = """
WITH r AS (SELECT *, ts - ((ts % 10) + 10) % 10 AS ws, max(ts) OVER (ORDER BY seq
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM readings WHERE ts IS NOT NULL),
l AS (SELECT *, coalesce(ws + 10 <= seen, false) AS late FROM r)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       count(*) FILTER (NOT late) AS old_count, CAST(sum(vc) FILTER (NOT late) AS BIGINT) AS old_vc,
       count(*) AS new_count, CAST(sum(vc) AS BIGINT) AS new_vc
FROM l GROUP BY id, ws HAVING bool_or(late)
"""

FINAL_REDUCE_SQL = """
SELECT id, count(*) AS count, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_max_null(ts, seq) AS ts, CAST(sum(vc) AS BIGINT) AS vc
FROM readings GROUP BY id
"""

EVERY_NTH_SUM_SQL = """
WITH n AS (
  SELECT id, seq, row_number() OVER w AS row_no, CAST(sum(vc) OVER w AS BIGINT) AS vc
  FROM readings
  WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT id, CAST(row_no AS BIGINT) AS row_no, seq, vc FROM n WHERE row_no % 5 = 0
"""

COUNT_WINDOW_TUMBLING_SQL = """
WITH n AS (SELECT id, seq, vc, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn FROM readings)
SELECT id, CAST((rn - 1) // 5 AS BIGINT) AS window_no, min(seq) AS first_seq, max(seq) AS last_seq,
       CAST(sum(vc) AS BIGINT) AS vc
FROM n GROUP BY id, (rn - 1) // 5 HAVING count(*) = 5
"""

COUNT_WINDOW_SLIDING_SQL = """
WITH n AS (
  SELECT id, seq, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn,
         sum(vc) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS s
  FROM readings)
SELECT id, CAST(rn AS BIGINT) AS row_no, seq, CAST(least(rn, 5) AS BIGINT) AS count,
       CAST(s AS BIGINT) AS vc
FROM n WHERE rn % 2 = 0
"""

EVENT_TIME_SESSIONS_SQL = """
WITH g AS (
  SELECT id, ts, vc, seq,
         CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 10 THEN 1 ELSE 0 END AS brk
  FROM readings WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY ts, seq)),
s AS (
  SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY ts, seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp((max(ts) + 10) * 1000000) AS session_end,
       count(*) AS count, CAST(sum(vc) AS BIGINT) AS vc
FROM s GROUP BY id, sid
"""

PROC_TIME_SESSIONS_SQL = """
WITH t AS (SELECT id, vc, seq, epoch_us(proc_time) AS us FROM readings),
g AS (
  SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w > 10000000 THEN 1 ELSE 0 END AS brk
  FROM t WINDOW w AS (PARTITION BY id ORDER BY us, seq)),
s AS (
  SELECT *, sum(brk) OVER (PARTITION BY id ORDER BY us, seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT id, make_timestamp(min(us)) AS session_start, make_timestamp(max(us) + 10000000) AS session_end,
       count(*) AS count, CAST(sum(vc) AS BIGINT) AS vc
FROM s GROUP BY id, sid
"""

PROC_TIME_REDUCE_SQL = """
WITH t AS (SELECT *, epoch_us(proc_time) - epoch_us(proc_time) % 5000000 AS ws FROM readings)
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       arg_max_null(ts, seq) AS ts, CAST(sum(vc) AS BIGINT) AS vc
FROM t GROUP BY id, ws
"""

PROC_TIME_SUM_TEXT_SQL = """
WITH t AS (SELECT *, epoch_us(proc_time) - epoch_us(proc_time) % 5000000 AS ws FROM readings)
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       CAST(coalesce(sum(vc), 0) AS VARCHAR) AS total
FROM t GROUP BY id, ws
"""

PROC_TIME_COUNT_REPORT_SQL = """
WITH t AS (SELECT *, epoch_us(proc_time) - epoch_us(proc_time) % 10000000 AS ws FROM readings),
c AS (SELECT id, ws, count(*) AS count FROM t GROUP BY id, ws)
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end, count,
       'key=' || coalesce(id, 'null') || '的窗口[' || strftime(make_timestamp(ws), '%Y-%m-%d %H:%M:%S.%g')
       || ',' || strftime(make_timestamp(ws + 10000000), '%Y-%m-%d %H:%M:%S.%g') || ')包含'
       || CAST(count AS VARCHAR) || '条数据===>' AS message
FROM c
"""

PROC_TIME_SLIDING_SQL = """
WITH t AS (SELECT id, vc, epoch_us(proc_time) - epoch_us(proc_time) % 2000000 AS last_start FROM readings),
x AS (SELECT id, vc, last_start - 2000000 * unnest(range(5)) AS ws FROM t)
SELECT id, make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) AS count, CAST(sum(vc) AS BIGINT) AS vc
FROM x GROUP BY id, ws
"""

ALL_KEYS_WINDOW_SQL = """
WITH t AS (SELECT *, epoch_us(proc_time) - epoch_us(proc_time) % 10000000 AS ws FROM readings)
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 10000000) AS window_end,
       count(*) AS count, CAST(sum(vc) AS BIGINT) AS vc
FROM t GROUP BY ws
"""

# Rows with non-null ts, their 10-second window and the largest ts of all earlier rows.
LATE_MARKED_SQL = """
WITH t AS (
  SELECT seq, id, ts, vc,
         CAST(floor(ts / 10.0) * 10 AS BIGINT) AS ws,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ts
  FROM readings WHERE ts IS NOT NULL)
SELECT *, (max_seen_ts IS NOT NULL AND ws + 10 <= max_seen_ts) AS late FROM t
"""

LATE_ROWS_SQL = f"""
WITH m AS ({LATE_MARKED_SQL})
SELECT seq, id, ts, vc, make_timestamp(ws * 1000000) AS window_start,
       make_timestamp((ws + 10) * 1000000) AS window_end, max_seen_ts
FROM m WHERE late
"""

EVENT_TIME_REDUCE_SQL = f"""
WITH m AS ({LATE_MARKED_SQL})
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       arg_max_null(ts, seq) AS ts, CAST(sum(vc) AS BIGINT) AS vc
FROM m WHERE NOT late GROUP BY id, ws
"""

EVENT_TIME_MAX_READING_SQL = f"""
WITH m AS ({LATE_MARKED_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY id, ws ORDER BY vc DESC NULLS LAST, seq) AS rk
      FROM m WHERE NOT late)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       seq, ts, vc
FROM r WHERE rk = 1
"""

EVENT_TIME_LISTING_SQL = f"""
WITH m AS ({LATE_MARKED_SQL}),
g AS (
  SELECT id, ws, count(*) AS count,
         list({{'seq': seq, 'id': id, 'ts': ts, 'vc': vc}} ORDER BY seq) AS rows,
         string_agg('WaterSensor(id=' || coalesce(id, 'null') || ', ts=' || coalesce(CAST(ts AS VARCHAR), 'null')
                    || ', vc=' || coalesce(CAST(vc AS VARCHAR), 'null') || ')', ', ' ORDER BY seq) AS listing
  FROM m WHERE NOT late GROUP BY id, ws)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       count, rows,
       'key=' || coalesce(id, 'null') || '的窗口[' || strftime(make_timestamp(ws * 1000000), '%Y-%m-%d %H:%M:%S.%g')
       || ',' || strftime(make_timestamp((ws + 10) * 1000000), '%Y-%m-%d %H:%M:%S.%g') || ')包含'
       || CAST(count AS VARCHAR) || '条数据===>[' || listing || ']' AS message
FROM g
"""

EVENT_TIME_SLIDING_SQL = """
WITH t AS (
  SELECT seq, id, ts, vc, CAST(floor(ts / 2.0) * 2 AS BIGINT) AS last_start,
         max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ts
  FROM readings WHERE ts IS NOT NULL),
x AS (SELECT *, last_start - 2 * unnest(range(5)) AS ws FROM t)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       count(*) AS count, CAST(sum(vc) AS BIGINT) AS vc
FROM x WHERE max_seen_ts IS NULL OR ws + 10 > max_seen_ts
GROUP BY id, ws
"""

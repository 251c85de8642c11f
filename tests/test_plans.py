"""Physical plans: filters and columns reach the scan, and table jobs stay on the JVM."""

import pytest

from support import folder
from tidewater.operators.words import word_counts
from tidewater.plans import readings, text
from tidewater.sources.tables import text_lines


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_projection_reach_the_scan(spark):
    p = plan(readings.filter_sensor_s1(spark, folder("sf0.001")))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,s1)]" in p
    q = plan(readings.sensor_ids_map(spark, folder("sf0.001")))
    assert "ReadSchema: struct<seq:bigint,id:string>" in q


@pytest.mark.parametrize("job", [
    readings.running_sum_vc, readings.running_max_by_vc, readings.count_window_sliding,
    readings.event_time_window_listing, readings.event_time_session_window,
    text.documents_running_word_count, text.batch_word_count,
])
def test_table_jobs_run_no_python(spark, job):
    p = plan(job(spark, folder("sf0.001")))
    for marker in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas",
                   "MapInPandas"):
        assert marker not in p


def test_word_count_combines_before_the_shuffle(spark):
    df = word_counts(text_lines(spark, folder("sf0.001")))
    df.write.format("noop").mode("overwrite").save()
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in p


def test_a_single_hot_key_is_scanned_by_many_tasks(spark):
    """All rows share one key; with small blocks the local scan spreads them over partitions and
    only per-block summaries ever meet in one partition."""
    from pyspark.sql import functions as F

    from tidewater.operators import event_time, running

    df = spark.range(0, 4000, numPartitions=4).select(
        F.col("id").alias("seq"), F.lit("s1").alias("id"), (F.col("id") % 97).alias("ts"),
        F.lit(1).cast("int").alias("vc"))
    scanned = running.running_sum(df, rows_per_block=250).withColumn("pid", F.spark_partition_id())
    scanned.write.format("noop").mode("overwrite").save()
    p = scanned._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in p.splitlines() if "Exchange hashpartitioning" in line]
    assert any("__scan_block" in line for line in exchanges)
    late = event_time.with_max_seen(df, rows_per_block=250)
    late.write.format("noop").mode("overwrite").save()
    lines = [line.strip() for line in late._jdf.queryExecution().executedPlan().toString().splitlines()]
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "Aggregate" in lines[i + 1]
    assert running.running_sum(df, rows_per_block=250).agg(F.max("vc")).first()[0] == 4000

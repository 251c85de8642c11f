import os

import pytest

from support import assert_same_rows, folder, rows_of_duckdb, rows_of_spark
from tidewater.operators import running
from tidewater.plans import readings as plans
from tidewater.sources.tables import readings

SCHEMA = "seq long, id string, ts long, vc int"
FOUR = [(0, "s1", 1, 1), (1, "s1", 11, 11), (2, "s2", 2, 2), (3, "s3", 3, 3)]
TIES = [(0, "s1", 1, 5), (1, "s1", 2, 9), (2, "s1", 3, 9), (3, "s1", 0, 4)]


def ts_vc(df):
    return [(r.ts, r.vc) for r in df.orderBy("seq").collect()]


@pytest.mark.parametrize("block", [1 << 20, 1])
def test_four_readings(spark, block):
    df = spark.createDataFrame(FOUR, SCHEMA)
    assert ts_vc(running.running_sum(df, rows_per_block=block)) == [(1, 1), (1, 12), (2, 2), (3, 3)]
    assert ts_vc(running.running_max(df, rows_per_block=block)) == [(1, 1), (1, 11), (2, 2), (3, 3)]
    assert ts_vc(running.running_max_by(df, rows_per_block=block)) == [(1, 1), (11, 11), (2, 2), (3, 3)]
    assert ts_vc(running.running_reduce(df, rows_per_block=block)) == [(1, 1), (11, 12), (2, 2), (3, 3)]


@pytest.mark.parametrize("block", [1 << 20, 1, 3])
def test_ties_separate_the_four_aggregates(spark, block):
    df = spark.createDataFrame(TIES, SCHEMA)
    assert ts_vc(running.running_sum(df, rows_per_block=block)) == [(1, 5), (1, 14), (1, 23), (1, 27)]
    assert ts_vc(running.running_max(df, rows_per_block=block)) == [(1, 5), (1, 9), (1, 9), (1, 9)]
    assert ts_vc(running.running_max_by(df, rows_per_block=block)) == [(1, 5), (2, 9), (2, 9), (2, 9)]
    assert ts_vc(running.running_reduce(df, rows_per_block=block)) == [(1, 5), (2, 14), (3, 23), (0, 27)]


def test_nulls_in_running_aggregates(spark):
    # Null ids form one key; a null vc adds nothing; a key's first ts is kept even when null.
    rows = [(0, None, None, None), (1, None, 5, 3), (2, "a", 1, None), (3, "a", 2, 7),
            (4, None, 6, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert ts_vc(running.running_sum(df, rows_per_block=2)) == [
        (None, None), (None, 3), (1, None), (1, 7), (None, 3)]
    best = running.running_max_by(df, rows_per_block=2).orderBy("seq").collect()
    assert [(r.win_seq, r.vc) for r in best] == [(0, None), (1, 3), (2, None), (3, 7), (1, 3)]


def test_count_windows_of_twelve(spark):
    df = spark.createDataFrame([(i, "s1", i, i) for i in range(1, 13)], SCHEMA)
    tumbling = running.count_window_tumbling(df, 5, rows_per_block=4).orderBy("window_no").collect()
    assert [r.vc for r in tumbling] == [15, 40]
    sliding = running.count_window_sliding(df, 5, 2, rows_per_block=4).orderBy("row_no").collect()
    assert [r.vc for r in sliding] == [3, 10, 20, 30, 40, 50]
    assert [r["count"] for r in sliding] == [2, 4, 5, 5, 5, 5]


SCAN_CASES = [
    ("running_sum", plans.RUNNING_SUM_SQL),
    ("running_max", plans.RUNNING_MAX_SQL),
    ("running_max_by", plans.RUNNING_MAX_BY_SQL),
    ("running_reduce", plans.RUNNING_REDUCE_SQL),
    ("every_nth_running_sum", plans.EVERY_NTH_SUM_SQL),
    ("count_window_tumbling", plans.COUNT_WINDOW_TUMBLING_SQL),
    ("count_window_sliding", plans.COUNT_WINDOW_SLIDING_SQL),
]


@pytest.mark.parametrize("name,sql", SCAN_CASES)
def test_blocked_scan_equals_reference_on_odd_rows(spark, name, sql):
    """Many small blocks (hot keys split across them) give exactly the single-pass answer."""
    src = folder("odd")
    df = readings(spark, src)
    out = getattr(running, name)(df, rows_per_block=997)
    assert_same_rows(rows_of_spark(out), rows_of_duckdb(sql, src))

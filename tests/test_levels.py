"""A caller's own folds, aggregates and window functions against plain loops over all rows."""

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from statistics import median

import pytest
from support import folder

from tidewater.operators import custom, scan
from tidewater.operators.custom import Aggregate, fold_in_order, process_groups
from tidewater.plans import levels

SCHEMA = "seq long, id string, ts long, vc int, proc_time timestamp"
MOST, LEAST = (1 << 63) - 1, -(1 << 63)


def by_key(rows, *names):
    groups = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.seq):
        groups[tuple(getattr(r, n) for n in names)].append(r)
    return groups


def save(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/readings.parquet")
    return str(path)


@pytest.fixture(scope="module")
def made_up(spark, tmp_path_factory):
    """Readings with a hot sensor, ties, nulls and clocks at the limits of 64 bits."""
    rng = random.Random(5)
    start = datetime(2024, 5, 6, 22, tzinfo=UTC)
    rows = [(n, rng.choice(["a", "a", "a", "b", "", None]), rng.choice([None, rng.randrange(3000), rng.randrange(300)]),
             rng.choice([None, 5, rng.randrange(-40, 60), 2_147_483_647 if n % 97 == 0 else 7]), start + timedelta(seconds=n * 4))
            for n in range(3000)]
    rows += [(4000 + n, "far", ts, n, start) for n, ts in enumerate([MOST, LEAST, MOST - 5, LEAST + 10, 0, MOST - 16])]
    return save(spark, tmp_path_factory.mktemp("levels"), rows)


@pytest.fixture(params=["sf0.001", "odd", "made_up", "empty"])
def tables(request, spark, tmp_path):
    if request.param == "made_up":
        return request.getfixturevalue("made_up")
    return save(spark, tmp_path, []) if request.param == "empty" else folder(request.param)


@pytest.fixture(autouse=True)
def small_batches(monkeypatch):
    monkeypatch.setattr(custom, "ROWS_AT_ONCE", 7)


def same(got, expected):
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(set(got)) == len(expected) and set(got) == set(expected)


def test_notices(spark, tables):
    expected = []
    for rows in by_key(spark.read.parquet(f"{tables}/readings.parquet").where("vc IS NOT NULL").collect(), "id").values():
        last = None
        for r in rows:
            if last is None or abs(r.vc - last) >= 10:
                expected.append((r.seq, r.id, r.ts, r.vc, last))
                last = r.vc
    same(levels.level_change_notices(spark, tables), expected)


def test_largest_rises(spark, tables):
    expected = []
    for (i,), rows in by_key(spark.read.parquet(f"{tables}/readings.parquet").where("ts IS NOT NULL").collect(), "id").items():
        sessions = []
        for r in sorted(rows, key=lambda r: (r.ts, r.seq)):
            if not sessions or r.ts - sessions[-1][-1].ts > 10:
                sessions.append([])
            sessions[-1].append(r)
        for own in sessions:
            best = (None, None, None)
            for n, late in enumerate(own):
                for early in reversed(own[:n + 1]):
                    if None not in (late.vc, early.vc) and (best[0] is None or late.vc - early.vc > best[0]):
                        best = late.vc - early.vc, early.ts, late.ts
            expected.append((i, own[0].ts, own[-1].ts, len(own), *best))
    same(levels.largest_rise_per_session(spark, tables), expected)


def test_sessions_over_many_blocks(spark, made_up, monkeypatch):
    whole = levels.largest_rise_per_session(spark, made_up).collect()
    monkeypatch.setattr(scan, "DEFAULT_ROWS_PER_BLOCK", 20)
    monkeypatch.setattr(custom, "order_blocks", lambda df, column: scan.order_blocks(df, column, 20))
    assert sorted(map(str, levels.largest_rise_per_session(spark, made_up).collect())) == sorted(map(str, whole))


def test_outliers(spark, tables):
    expected = []
    rows = spark.read.parquet(f"{tables}/readings.parquet").where("vc IS NOT NULL").selectExpr("*", "to_date(proc_time) day").collect()
    for own in by_key(rows, "id", "day").values():
        usual = median(r.vc for r in own)
        spread = median(abs(r.vc - usual) for r in own)
        expected += [(r.seq, r.id, r.day, r.ts, r.vc, usual, spread) for r in own if abs(r.vc - usual) > 5 * spread]
    same(levels.outlier_readings_per_day(spark, tables), expected)


def test_highest_levels(spark, tables):
    rows = spark.read.parquet(f"{tables}/readings.parquet").where("vc IS NOT NULL").selectExpr("*", "to_date(proc_time) day").collect()
    expected = []
    for (i, day), own in by_key(rows, "id", "day").items():
        best = sorted(own, key=lambda r: (-r.vc, r.seq))[:3]
        expected.append((i, day, tuple(r.vc for r in best), tuple(r.seq for r in best)))
    got = levels.highest_levels_per_day(spark, tables).collect()
    assert sorted(map(str, expected)) == sorted(str((r.id, r.day, tuple(r.levels), tuple(r.seqs))) for r in got)


class Total(Aggregate):
    def start(self):
        return 0

    def add(self, state, row):
        return state + row.n

    def merge(self, earlier, later):
        return earlier + later

    def result(self, state):
        return (state,)


def test_folds_go_on_over_batches(spark):
    rows = spark.range(50_000, numPartitions=4).selectExpr("id % 2 k", "50000 - id at")

    def remainder(state, row):
        state = (state * 31 + row.at) % 1_000_003
        return state, (row.k, row.at, state) if row.at > 49_990 else None

    expected = []
    for k in (0, 1):
        state = 1
        for at in sorted(50_000 - i for i in range(50_000) if i % 2 == k):
            state = (state * 31 + at) % 1_000_003
            expected += [(k, at, state)] if at > 49_990 else []
    same(fold_in_order(rows, ["k"], ["at"], remainder, "k long, at long, state long", start=1), expected)


def test_a_pass_may_be_left_early(spark):
    rows = spark.range(100).selectExpr("id % 3 k", "id n")

    def first_and_all(key, rows, again):
        yield *key, next(rows).n, sum(1 for _ in again)

    same(process_groups(rows, ["k"], ["n"], first_and_all, "k long, first long, rows long", passes=2), [(0, 0, 34), (1, 1, 33), (2, 2, 33)])

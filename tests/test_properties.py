"""Generated inputs against plain-Python folds: running aggregates, count windows, late rows."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.operators import event_time, running, transforms

SCHEMA = "seq long, id string, ts long, vc int"

readings = st.lists(
    st.tuples(st.sampled_from(["s1", "s2", "S1", " s1", "", None]),
              st.one_of(st.none(), st.integers(-20, 60)),
              st.one_of(st.none(), st.integers(-5, 5), st.just(2_000_000_000))),
    min_size=1, max_size=40)

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    return spark.createDataFrame([(i * 3 + 7, k, t, v) for i, (k, t, v) in enumerate(rows)], SCHEMA)


def brute_reduce(rows):
    total, seen, out = defaultdict(int), defaultdict(bool), {}
    best = {}
    for i, (k, t, v) in enumerate(rows):
        seq = i * 3 + 7
        if v is not None:
            total[k] += v
            seen[k] = True
        rank = (v is not None, v if v is not None else 0, -seq)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, seq)
        out[seq] = (t, total[k] if seen[k] else None, best[k][1])
    return out


@SLOW
@given(rows=readings, block=st.integers(1, 9))
def test_running_fold_and_arg_max(spark, rows, block):
    df = frame(spark, rows)
    expected = brute_reduce(rows)
    got = {r.seq: (r.ts, r.vc) for r in running.running_reduce(df, rows_per_block=block).collect()}
    assert got == {s: (t, v) for s, (t, v, _) in expected.items()}
    wins = {r.seq: r.win_seq for r in running.running_max_by(df, rows_per_block=block).collect()}
    assert wins == {s: w for s, (_, _, w) in expected.items()}


@SLOW
@given(rows=readings, block=st.integers(1, 9))
def test_late_rows(spark, rows, block):
    df = frame(spark, rows)
    late, top = set(), None
    for i, (_, t, _) in enumerate(rows):
        if t is None:
            continue
        if top is not None and (t - t % 10) + 10 <= top:
            late.add(i * 3 + 7)
        top = t if top is None else max(top, t)
    got = {r.seq for r in event_time.late_in_tumbling(df, 10, rows_per_block=block).collect()}
    assert got == late


@SLOW
@given(rows=readings)
def test_partitioning_keeps_rows(spark, rows):
    df = frame(spark, rows)
    before = sorted(map(tuple, df.collect()), key=repr)
    assert sorted(map(tuple, transforms.partition_by_key(df, "id", 3).collect()), key=repr) == before
    assert sorted(map(tuple, transforms.spread_evenly(df, 3).collect()), key=repr) == before


@SLOW
@given(rows=readings, block=st.integers(1, 9))
def test_last_running_value_is_the_grouped_value(spark, rows, block):
    df = frame(spark, rows)
    last = {}
    for r in running.running_sum(df, rows_per_block=block).orderBy("seq").collect():
        last[r.id] = r.vc
    grouped = {r.id: r.vc for r in running.final_reduce(df).collect()}
    assert last == grouped

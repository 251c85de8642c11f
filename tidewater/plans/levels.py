"""Jobs on water levels whose rules are functions of their own: notices, peaks, rises and outliers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.custom import Aggregate, aggregate_groups, aggregate_sessions, fold_in_order, process_groups
from tidewater.session import use_utc
from tidewater.shipping import ship_by_value
from tidewater.sources.tables import readings

ship_by_value(__name__)


# --- a fold -----------------------------------------------------------------------------------------

def notice_of_change(least: int):
    """A fold step that reports a reading once its level is ``least`` or more away from the last one reported."""

    def step(reported, row):
        if reported is not None and abs(row.vc - reported) < least:
            return reported, None
        return row.vc, (row.seq, row.id, row.ts, row.vc, reported)

    return step


def level_change_notices(spark: SparkSession, folder: str, least: int = 10) -> DataFrame:
    """Readings whose level has moved by ``least`` or more since their sensor's last notice."""
    rows = readings(spark, folder).where("vc IS NOT NULL").select("seq", "id", "ts", "vc")
    return fold_in_order(rows, ["id"], ["seq"], notice_of_change(least), "seq long, id string, ts long, vc int, old_vc int")


# --- aggregates -------------------------------------------------------------------------------------

class HighestLevels(Aggregate):
    """The ``most`` highest levels with the reading of each; of equal ones, the earliest arrivals."""

    def __init__(self, most: int):
        self.most = most

    def start(self):
        return []

    def add(self, state, row):
        if len(state) == self.most and row.vc < -state[-1][0]:
            return state
        return self.merge(state, [(-row.vc, row.seq)])

    def merge(self, earlier, later):
        return sorted(earlier + later)[:self.most]

    def result(self, state):
        return [-level for level, _ in state], [seq for _, seq in state]


def highest_levels_per_day(spark: SparkSession, folder: str, most: int = 3) -> DataFrame:
    """Each sensor's ``most`` highest levels of a day (of arrival, UTC), highest first, and the readings that hold them."""
    use_utc(spark)
    rows = readings(spark, folder).where("vc IS NOT NULL").select("id", F.to_date("proc_time").alias("day"), "seq", "vc")
    return aggregate_groups(rows, ["id", "day"], HighestLevels(most), "levels array<int>, seqs array<long>")


class LargestRise(Aggregate):
    """By how much the level rose at most from one reading to the same or a later one, and from when to when.

    The accumulator holds the row count, the latest lowest and the first highest level with their places, and
    the largest rise.  Of equal rises, the one that ends first counts, then the one that begins last.
    """

    def start(self):
        return 0, None, None, None

    def add(self, state, row):
        place = row.ts, row.seq
        return self.merge(state, (1, None, None, None) if row.vc is None else (1, (row.vc, place), (row.vc, place), (0, place, place)))

    def merge(self, earlier, later):
        count = earlier[0] + later[0]
        if earlier[1] is None or later[1] is None:
            return count, *(earlier if later[1] is None else later)[1:]
        (low, since), (high, until) = earlier[1], later[2]
        rise = max(earlier[3], (high - low, since, until), later[3], key=self.preference)
        return count, later[1] if later[1][0] <= low else earlier[1], earlier[2] if earlier[2][0] >= high else later[2], rise

    @staticmethod
    def preference(rise):
        size, (since, begins), (until, ends) = rise
        return size, -until, -ends, since, begins

    def result(self, state):
        if state[3] is None:
            return state[0], None, None, None
        rise, (since, _), (until, _) = state[3]
        return state[0], rise, since, until


def largest_rise_per_session(spark: SparkSession, folder: str, gap_seconds: int = 10) -> DataFrame:
    """Per sensor and burst of reports, by how much the level rose at most, and from when to when."""
    rows = readings(spark, folder).select("id", "ts", "seq", "vc")
    return aggregate_sessions(rows, "id", "ts", "seq", gap_seconds, LargestRise(), "count long, rise long, from_ts long, to_ts long")


# --- a window function ------------------------------------------------------------------------------

def middle(counts: Counter) -> float:
    """The median of counted values."""
    total, passed, below = counts.total(), 0, None
    for value in sorted(counts):
        passed += counts[value]
        if below is None and 2 * passed >= total:
            below = value
        if 2 * passed > total:
            return (below + value) / 2


def far_off(times: float):
    """A window function for readings more than ``times`` the usual distance away from the median level."""

    def outliers(key, rows, again):
        levels = Counter(row.vc for row in rows)
        median = middle(levels)
        distances = Counter()
        for level, count in levels.items():
            distances[abs(level - median)] += count
        spread = middle(distances)
        for row in again:
            if abs(row.vc - median) > times * spread:
                yield row.seq, row.id, row.day, row.ts, row.vc, median, spread

    return outliers


def outlier_readings_per_day(spark: SparkSession, folder: str, times: float = 5) -> DataFrame:
    """Readings far off their sensor's median level of the day (of arrival, UTC), with that median and the median distance."""
    use_utc(spark)
    rows = readings(spark, folder).where("vc IS NOT NULL").select("id", F.to_date("proc_time").alias("day"), "seq", "ts", "vc")
    return process_groups(rows, ["id", "day"], [], far_off(times),
                          "seq long, id string, day date, ts long, vc int, median double, spread double", passes=2)

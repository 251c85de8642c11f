"""Ingest of landed ``id,ts,vc`` lines into a typed readings table with a quarantine.

Re-deliveries (rows with the same ``seq``) count once.  Every distinct line ends up in exactly
one of two outputs: a typed reading, or a quarantined line with the reason it failed, so that
returned plus quarantined rows equal the number of distinct ``seq``.  A bad line never fails the
job; ``parse_strict`` is the variant that does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.parsing import parse_reading

READING_COLUMNS = ["seq", "proc_time", "id", "ts", "vc"]
QUARANTINE_COLUMNS = ["seq", "proc_time", "file", "value", "reason"]

OUTCOME_VALID = "valid"
OUTCOME_QUARANTINED = "quarantined"


def dedup_deliveries(lines: DataFrame, key: str = "seq", whole_row_copies: bool = True) -> DataFrame:
    """One row per ``key``; rows sharing a key are copies of one delivery.

    When a repeated delivery repeats the whole row (as a re-sent landed line does), removing
    equal rows is the same thing and runs as a hash aggregate on all columns, combining copies
    before the shuffle; otherwise one arbitrary row per key is kept.
    """
    if whole_row_copies:
        return lines.distinct()
    return lines.dropDuplicates([key])


def parsed_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``id, ts, vc`` and ``reason`` (null for a good line) to every line."""
    p = parse_reading(value)
    return lines.withColumn("__p", p).select(
        "*", F.col("__p.id").alias("id"), F.col("__p.ts").alias("ts"), F.col("__p.vc").alias("vc"),
        F.col("__p.reason").alias("reason")).drop("__p")


def classify(lines: DataFrame, dedup: bool = True) -> DataFrame:
    """Every (deduplicated) line with its parse outcome: all of ``READING_COLUMNS`` and
    ``QUARANTINE_COLUMNS`` plus ``outcome`` (``valid`` or ``quarantined``).

    Good lines don't carry their text and file any further: their fields say it all.
    """
    # Parsing runs before deduplication, in the tasks that read the lines: copies parse alike,
    # and the CPU-heavy step never waits behind a shuffle whose output may be coalesced.
    parsed = parsed_lines(lines).withColumns(
        {name: F.when(F.col("reason").isNotNull(), F.col(name)) for name in ("file", "value")})
    parsed = dedup_deliveries(parsed) if dedup else parsed
    return with_outcome(parsed)


def with_outcome(parsed: DataFrame) -> DataFrame:
    """Adds ``outcome``: ``valid`` without a ``reason``, else ``quarantined``."""
    return parsed.withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit(OUTCOME_VALID))
        .otherwise(F.lit(OUTCOME_QUARANTINED)))


def valid_readings(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == OUTCOME_VALID).select(*READING_COLUMNS)


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("outcome") == OUTCOME_QUARANTINED).select(*QUARANTINE_COLUMNS)


def write_ingest(lines: DataFrame, out_dir: str, dedup: bool = True) -> str:
    """One pass over the lines writing both outputs as one Parquet dataset partitioned by
    ``outcome`` (``outcome=valid`` holds the typed readings, ``outcome=quarantined`` the rejects).

    Readers filtering on ``outcome`` read only their folder (partition pruning).
    """
    cols = ["seq", "proc_time", "file", "value", "id", "ts", "vc", "reason", "outcome"]
    classify(lines, dedup).select(*cols).write.mode("overwrite").partitionBy("outcome").parquet(out_dir)
    return out_dir


def parse_strict(lines: DataFrame, value: str = "value") -> DataFrame:
    """``seq, id, ts, vc`` for every line, repeats kept; the job fails on the first bad line with
    an error that shows the line.

    The check is a filter rather than a projected column, so it runs even when a consumer reads
    only some of the columns (a projection would be pruned away).
    """
    parsed = parsed_lines(lines.select("seq", value), value)
    message = F.concat(F.lit("bad reading line ("), F.col("reason"), F.lit("): '"),
                       F.coalesce(F.col(value), F.lit("null")), F.lit("'"))
    checked = parsed.where(F.when(F.col("reason").isNull(), F.lit(True))
                           .otherwise(F.raise_error(message).cast("boolean")))
    return checked.select("seq", "id", "ts", "vc")

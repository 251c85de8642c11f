"""Word counts: final counts (total, per group) and per-token running counts.

Final counts explode tokens and run a grouped count; Spark's partial aggregation combines
counts inside each task before the shuffle, so frequent words cost nothing extra.

Running counts ("the n-th occurrence of this word") are a prefix count per word in text order.
Blocks of consecutive rows are counted apart, each on top of what the blocks before it hold, so
that frequent words are counted by many tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.formatting import pair_line
from tidewater.functions.codec import encode_utf8
from tidewater.functions.text import lines_of, normalized_tokens, raw_tokens, trim_trailing_whitespace
from tidewater.operators.scan import DEFAULT_ROWS_PER_BLOCK, even_blocks, in_blocks

BLOCK = "__count_block"
TIMES = "__count_times"
OWN = "__count_own"


def normalized_words(df: DataFrame, text: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per normalised token: ``*keep, word``."""
    return df.select(*(keep or []), F.explode(normalized_tokens(text)).alias("word"))


def word_counts(df: DataFrame, text: str = "value", by: list[str] | None = None) -> DataFrame:
    """Final count of each normalised word (optionally per group): ``*by, word, count``."""
    by = by or []
    return normalized_words(df, text, by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def raw_words(df: DataFrame, text: str = "value", keep: list[str] | None = None) -> DataFrame:
    """One row per raw token: ``*keep, pos, word`` with ``pos`` 0-based within the line."""
    keep = keep or []
    trimmed = df.select(*keep, F.col(text).alias("__line"),
                        trim_trailing_whitespace(text).alias("__trimmed"))
    return trimmed.select(*keep, F.posexplode(raw_tokens("__line", F.col("__trimmed")))
                          .alias("pos", "word"))


def document_lines(df: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row per line of each text, cut at LF: ``*keep, line_no (0-based), line``."""
    return df.where(F.col(text).isNotNull()).select(
        *(keep or []), F.posexplode(lines_of(text)).alias("line_no", "line"))


def split_lines(df: DataFrame, line: str = "word") -> DataFrame:
    """Each line gives way to its raw tokens, with their place ``pos``; other columns stay."""
    return raw_words(df, line, [name for name in df.columns if name != line]).withColumnRenamed("word", line)


def split_documents(df: DataFrame, text: str = "word") -> DataFrame:
    """Each text gives way to the raw tokens of its lines, with their places ``line_no`` and ``pos``."""
    lines = document_lines(df, text, [name for name in df.columns if name != text])
    return split_lines(lines.withColumnRenamed("line", text), text)


def running_word_counts(rows: DataFrame, order: list[str], word: str = "word",
                        rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                        stats: DataFrame | None = None, times: str | None = None,
                        split: Callable[[DataFrame, str], DataFrame] = lambda tokens, word: tokens) -> DataFrame:
    """Adds ``count``: occurrences of the exact word at or before each token in ``order``, and
    ``payload``: UTF-8 bytes of ``(word,count)``.  A row counts once, or as often as ``times`` says.

    ``rows`` hold tokens in column ``word``, or texts that ``split`` (``split_lines`` or
    ``split_documents``) turns into tokens.  Texts are split after the shuffle, which then moves
    far less than it would for their tokens.

    Blocks are cut along the first order column, and each is counted by one task.  ``stats`` may
    name the (cheaper) table the tokens come from, with ``rows_per_block`` then counted in that
    table's rows.  A word's count in all earlier blocks comes to a block as one more row ahead of
    the others: that word alone, which any ``split`` leaves as it is, counted so many times.
    """
    edges = even_blocks(rows if stats is None else stats, order[0], rows_per_block)
    placed = in_blocks(rows, order[0], edges, BLOCK).withColumn(TIMES, (F.col(times) if times else F.lit(1)).cast("bigint"))
    totals = split(placed, word).groupBy(word, BLOCK).agg(F.sum(TIMES).alias(TIMES))
    earlier = Window.partitionBy(word).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(word, BLOCK, F.sum(TIMES).over(earlier).alias(TIMES)).where(F.col(TIMES).isNotNull())
    moved = placed.withColumn(OWN, F.lit(True)) \
        .unionByName(carried.withColumn(OWN, F.lit(False)), allowMissingColumns=True).repartitionById(len(edges) + 1, BLOCK)
    so_far = Window.partitionBy(BLOCK, word).orderBy(OWN, *order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = split(moved, word).withColumn("count", F.sum(TIMES).over(so_far)).where(F.col(OWN)).drop(BLOCK, TIMES, OWN)
    return out.withColumn("payload", encode_utf8(pair_line(word, "count")))

"""Mixing sources to target weights by a low-discrepancy schedule of equal blocks of words."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.components import cut_lineage
from tidewater.operators.scan import Prefix, prefix_aggregate

#: The fractional part of the golden ratio: its multiples modulo 1 fill every interval evenly.
GOLDEN = (math.sqrt(5) - 1) / 2
WORD = r"[^\x20\x09-\x0D]+"
#: Intervals of points by which slots find their source, and of places into which sources are cut.
POINT_BINS = 4096
PLACE_BINS = 4096
SLOTS_PER_BIN = 1 << 18


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """One row for each source: its number, size, and how many words the mix shall take of it.

    ``sizes`` has ``source`` and ``size``.  Sources in code point order, null last, weigh ``weights``,
    repeating, and share the size of all.  No target exceeds ``most_repeats`` times its source's size;
    what is cut off goes to the others by weight.  ``low`` and ``high`` are the shares of all targets
    before and up to the source.

    In the order of size over weight, a source is cut if it is below what the rest would get by
    weight once all before it are cut.  The largest such share holds for all that aren't cut.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    number = F.row_number().over(by_name) - 1
    cycle = F.array(*map(F.lit, weights))
    numbered = totals.withColumn("source_no", number) \
        .withColumn("weight", F.element_at(cycle, F.col("source_no") % len(weights) + 1)) \
        .withColumn("most", F.col("source_size") * most_repeats)
    by_room = everything.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = F.coalesce(F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum("weight").over(by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shared = numbered.withColumn("share", (F.sum("source_size").over(everything) - before) / rest) \
        .withColumn("share", F.max("share").over(everything)) \
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("share") * F.col("weight")))
    whole = F.sum("target").over(everything)
    up_to = F.sum("target").over(by_name.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return shared.withColumn("high", F.when(whole > 0, up_to / whole).otherwise(0.0)) \
        .withColumn("low", F.lag("high", 1, 0.0).over(by_name)) \
        .select("source", "source_no", "source_size", "target", "low", "high")


def source_slots(targets: DataFrame, count: int) -> DataFrame:
    """``slot, source_no, rank``: which source each slot of the schedule takes its next block from.

    Slot ``k`` belongs to the source in whose part of the unit interval ``k`` times the golden
    ratio falls.  Every source with a target also has one slot of its own at the start, so that
    none is left out.
    """
    spark = targets.sparkSession
    points = spark.range(count).select(F.col("id").alias("slot"), F.expr(f"pmod(id * {GOLDEN!r}D, 1D)").alias("point")) \
        .withColumn("bin", F.floor(F.col("point") * POINT_BINS))
    wanted = targets.where("target > 0")
    parts = wanted.select("source_no", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * POINT_BINS), F.least(F.floor(F.col("high") * POINT_BINS), F.lit(POINT_BINS - 1).cast("long")))
    ).alias("bin"))
    drawn = points.join(parts, "bin").where("low <= point AND point < high").select("slot", "source_no")
    slots = drawn.unionByName(wanted.select((F.col("source_no") - (1 << 31)).cast("long").alias("slot"), "source_no"))
    return prefix_aggregate(slots, ["source_no"], ["slot"], [Prefix("rank", "count", F.lit(1))],
                            block=F.floor(F.col("slot") / SLOTS_PER_BIN))


def mix_sources(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3,
                block_words: int = 2048) -> tuple[DataFrame, DataFrame]:
    """``(schedule, documents)`` of a mix of all documents.

    The schedule has one row for each run of a document's words in a slot: ``slot, source_no, id,
    place, first_word, words``; reading it by slot gives the training order.  The other table has
    ``id, place, size, source, source_size, target`` of every document (``place`` tells apart texts
    that share an id).

    Each source's documents are put in the order of a hash and laid end to end, again and again
    until the target is reached.  That line is cut into equal blocks, as many as the source has
    slots, of about ``block_words`` words (fewer in small corpora, where each source shall still
    have dozens).  The block of rank r goes to the source's slot of rank r.  So a source gives
    exactly its target, rounded down, no word is taken more than ``most_repeats`` times, and reruns
    agree.

    Rows alike in id, source and text are one document.  A null or blank text has size 0 and is
    never taken.  Null ids and sources are values like any other.  Other columns aren't read.
    """
    sized = cut_lineage(documents.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        F.xxhash64(id_column, text_column, source_column).alias("place"),
        F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long").alias("size")).distinct())
    targets = cut_lineage(source_targets(sized, weights, most_repeats))
    words, sources = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.count("*")).first()
    slots = source_slots(targets, max(-(-words // block_words), 64 * sources) if words else 0)
    blocks = slots.groupBy("source_no").agg(F.count("*").alias("blocks"))
    known = sized.join(F.broadcast(targets) if sources <= 10_000 else targets, sized.source.eqNullSafe(targets.source)) \
        .select("id", "place", "size", sized.source, "source_no", "source_size", "target")
    # Where each document begins in its source's line of words.
    laid = prefix_aggregate(known.where("size > 0").select("id", "place", "size", "source_no", "source_size", "target"),
                            ["source_no"], ["place", "id"], [Prefix("before", "sum", F.col("size"))],
                            block=F.floor(F.col("place") / (2.0 ** 64 / PLACE_BINS)), inclusive=False)
    rounds = laid.join(blocks, "source_no") \
        .withColumn("round", F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1)))) \
        .withColumn("first", F.coalesce("before", F.lit(0)) + F.col("round") * F.col("source_size")) \
        .withColumn("end", F.least(F.col("first") + F.col("size"), F.floor("target"))).where("first < end")
    # Block r covers the words from (r - 1) to r times the target over the number of blocks.
    per_word = F.col("blocks") / F.floor("target")
    runs = rounds.withColumn("rank", F.explode(F.sequence(
        F.greatest(F.floor(F.col("first") * per_word), F.lit(1).cast("long")),
        F.least(F.floor(F.col("end") * per_word) + 1, F.col("blocks"))))) \
        .withColumn("from", F.greatest("first", F.floor((F.col("rank") - 1) / per_word))) \
        .withColumn("to", F.least("end", F.when(F.col("rank") == F.col("blocks"), F.floor("target"))
                                  .otherwise(F.floor(F.col("rank") / per_word)))).where("from < to")
    schedule = runs.join(slots, ["source_no", "rank"]).select(
        "slot", "source_no", "id", "place", (F.col("from") - F.col("first")).alias("first_word"),
        (F.col("to") - F.col("from")).alias("words"))
    return schedule, known.drop("source_no")


def words_taken(schedule: DataFrame, documents: DataFrame) -> DataFrame:
    """``documents`` of a mix with ``taken``: how many words of each the schedule takes, repeats counted."""
    columns = documents.columns
    return documents.withColumn("taken", F.lit(0).cast("long")).unionByName(
        schedule.select("id", "place", F.col("words").alias("taken")), allowMissingColumns=True) \
        .groupBy("id", "place").agg(*[F.max(c).alias(c) for c in columns if c not in ("id", "place")],
                                    F.sum("taken").alias("taken"))


def mixed_corpus(schedule: DataFrame, mixed: DataFrame, documents: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Every document of a mix with its text and the places that the schedule gives to it.

    Adds to ``mixed``: ``taken``, the words that the schedule takes, repeats counted, ``text``, and
    ``runs``, which tells for each slot the first of the document's words that stand there and how
    many.  A document that is never taken has 0 and no runs.  ``runs`` grows only with the length of
    the document itself.  ``documents`` are those that were mixed.
    """
    runs = schedule.groupBy("id", "place").agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("slot", "first_word", "words"))).alias("runs"))
    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text_column, source_column).alias("place"),
                             F.col(text_column).alias("text")).dropDuplicates(["place", "id"])
    out = mixed
    for other in (runs, texts):
        keyed = other.withColumnsRenamed({"id": "other_id", "place": "other_place"})
        out = out.join(keyed, F.expr("place = other_place AND id <=> other_id"), "left").drop("other_id", "other_place")
    return out.withColumn("taken", F.coalesce("taken", F.lit(0).cast("long"))) \
        .withColumn("runs", F.coalesce("runs", F.array().cast(out.schema["runs"].dataType)))


def in_training_order(corpus: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``slot, <id_column>, first_word, text``: the text of a mixed corpus in the order to train on.

    Needs the columns ``text`` and ``runs`` of ``mixed_corpus``.  Words are separated by one space.
    Each document is cut into words once, however many slots it fills.
    """
    pieces = corpus.where(F.size("runs") > 0).select(id_column, "runs", F.expr(f"regexp_extract_all(text, r'{WORD}', 0)").alias("words")) \
        .select(id_column, F.explode(F.expr("""transform(runs, r -> struct(r.slot AS slot, r.first_word AS first_word,
            array_join(slice(words, cast(r.first_word AS int) + 1, cast(r.words AS int)), ' ') AS text))""")).alias("piece"))
    return pieces.select("piece.slot", id_column, "piece.first_word", "piece.text").orderBy("slot", id_column, "first_word")

"""Preference pairs of conversations, rendered for training: one prompt and two masked completions.

The result has a row for each turn, not for each pair, so a conversation of any length is spread
over tasks like any other rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
LAST = (1 << 63) - 1


def format_preferences(turns: DataFrame, pair_column: str = "pair_id", side_column: str = "chosen",
                       turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
                       learned_role: str = "assistant") -> DataFrame:
    """Split the turns of chosen and rejected conversations into a common prompt and completions.

    ``side_column`` is true for turns of the chosen conversation and false for the rejected one.  The
    turns before the first one in which the two differ are the prompt, which is given once.  Returns
    ``pair_id, part`` (``prompt``, ``chosen`` or ``rejected``), ``turn, role, masked, learned``.  A turn's
    text is ``masked`` followed by ``learned``; a loss counts ``learned`` only, which is empty but for
    the replies of ``learned_role`` in completions.  Reading a pair's ``prompt`` and one other part by
    turn gives the whole conversation.

    Copies of a turn count once; different texts with one turn number are all kept, by role and text.
    A turn without a number comes last.  A null role is rendered as ``user`` and a null text as empty.
    A conversation without a partner, like two equal ones, has no completion to compare: one without
    a partner is all completion, two equal ones are all prompt.  Rows without a side are left out.
    Markers inside a text are broken by a space.  Null pair ids form a pair.  Other columns aren't read.
    """
    said = turns.where(F.col(side_column).isNotNull()).select(
        F.col(pair_column).alias("pair_id"), F.coalesce(F.col(turn_column).cast("long"), F.lit(LAST)).alias("turn"),
        F.coalesce(role_column, F.lit("user")).alias("role"), F.coalesce(text_column, F.lit("")).alias("text"),
        F.col(side_column).alias("side"))
    # A turn that both conversations have becomes one row here, before anything else is shuffled.
    merged = said.groupBy("pair_id", "turn", "role", "text").agg(
        F.max("side").alias("in_chosen"), (~F.min("side")).alias("in_rejected"))
    first = merged.where("in_chosen <> in_rejected").groupBy(F.col("pair_id").alias("pair")).agg(F.min("turn").alias("differs"))
    joined = merged.join(first, F.col("pair_id").eqNullSafe(F.col("pair")), "left")
    prompt = F.col("differs").isNull() | (F.col("turn") < F.col("differs"))
    sides = F.filter(F.array(F.when(F.col("in_chosen"), F.lit("chosen")), F.when(F.col("in_rejected"), F.lit("rejected"))),
                     lambda side: side.isNotNull())
    parts = joined.withColumn("part", F.explode(F.when(prompt, F.array(F.lit("prompt"))).otherwise(sides)))
    content = F.concat(F.replace("text", F.lit("<|im_"), F.lit("< |im_")), F.lit(CLOSE + "\n"))
    head = F.concat(F.lit(OPEN), "role", F.lit("\n"))
    learned = (F.col("part") != "prompt") & (F.col("role") == learned_role)
    return parts.select("pair_id", "part", F.when(F.col("turn") != LAST, F.col("turn")).alias("turn"), "role",
                        F.when(learned, head).otherwise(F.concat(head, content)).alias("masked"),
                        F.when(learned, content).otherwise("").alias("learned"))

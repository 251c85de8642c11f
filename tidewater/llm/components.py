"""Connected components of a link table, found by Spark jobs of logarithmic number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and go on from there."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` of every node in ``links`` (``a, b``, any order); the root is the smallest reachable.

    Alternates two rounds of grouped minima until nothing changes: every node sends its larger
    neighbours to its smallest one, then its smaller ones.  Links are rewired, never multiplied, so
    the table doesn't outgrow its input.  Minima are taken before the shuffle, and the neighbours
    of a node are joined with its minimum rather than gathered, so no node's links must fit a task.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                     F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("link")) \
            .select("link.*").where("a <> b").distinct()
        links = cut_lineage(small)
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(links.select("b", "b").distinct())

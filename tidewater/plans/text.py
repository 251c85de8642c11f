"""Jobs over text: lines of text files (``text_lines``) and document collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.formatting import pair_fields, pair_line
from tidewater.operators import approx, words
from tidewater.session import new_work_dir, use_utc
from tidewater.sinks.endpoint import StoredEndpoint, deliver
from tidewater.sinks.files import write_lines
from tidewater.sources.files import BYTE_ORDER_MARK, marked_first_lines, read_lines
from tidewater.sources.tables import documents, text_lines

# Blocks of the running word counts, counted in source rows (documents or lines) so that the
# block boundaries come from a scan of the small source rather than of the exploded tokens.
DOCUMENTS_PER_BLOCK = 2048
LINES_PER_BLOCK = 1 << 16


def _text(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return text_lines(spark, folder)


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Final count of each normalised word over all lines, written as ``(word,count)`` lines.

    Returns the counts read back from the written files: the count follows a line's last comma.
    """
    out = f"{new_work_dir(spark, 'word-count')}/counts"
    write_lines(words.word_counts(_text(spark, folder)), pair_line("word", "count"), out)
    return spark.read.option("lineSep", "\n").text(out).select(*pair_fields("value"))


def word_count_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised word counts per source file."""
    return words.word_counts(_text(spark, folder), by=["path"])


def documents_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised word counts over the text of every document."""
    use_utc(spark)
    return words.word_counts(documents(spark, folder), text="text")


def documents_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw token of every document line with its word's running count."""
    use_utc(spark)
    docs = documents(spark, folder).select("doc_id", F.col("text").alias("word"))
    counted = words.running_word_counts(docs, ["doc_id", "line_no", "pos"],
                                        rows_per_block=DOCUMENTS_PER_BLOCK, split=words.split_documents)
    return counted.select("doc_id", F.col("line_no").cast("int").alias("line_no"),
                          F.col("pos").cast("int").alias("pos"), "word", "count")


def running_raw_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw token of every line (in line order) with its word's running count and its
    ``(word,count)`` payload bytes, which are also delivered to an endpoint."""
    lines = _text(spark, folder).select("line_id", F.col("value").alias("word"))
    counted = words.running_word_counts(lines, ["line_id", "pos"], rows_per_block=LINES_PER_BLOCK,
                                        split=words.split_lines)
    work = new_work_dir(spark, "running-word-count")
    counted.select("line_id", F.col("pos").cast("int").alias("pos"), "word", "count", "payload") \
        .write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    deliver(counts, "payload", lambda partition: StoredEndpoint(f"{work}/endpoint"))
    return counts


def approx_distinct_words_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: exact token count and estimated number of distinct normalised words."""
    toks = words.normalized_words(_text(spark, folder), keep=["path"])
    return toks.groupBy("path").agg(F.count(F.lit(1)).alias("tokens"),
                                    approx.approx_distinct("word").alias("est_words"))


def approx_top_words(spark: SparkSession, folder: str, k: int = 100, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent normalised words with estimated counts.

    Every task keeps a frequent-items sketch of ``tracked`` words and the sketches are merged; an
    estimate is off by at most 3.5 / ``tracked`` of all tokens.
    """
    toks = words.normalized_words(_text(spark, folder))
    top = toks.agg(F.call_function("approx_top_k", "word", F.lit(k), F.lit(tracked)).alias("top"))
    return top.select(F.inline("top")).select(F.col("item").alias("word"), F.col("count").alias("est_count"))


# --- reference statements in DuckDB SQL -----------------------------------------------------------
# DuckDB's lower() maps each character on its own, so the two context- or length-changing rules
# of full lower-casing are spelled out first: a word-final capital sigma becomes final sigma,
# and dotted capital I becomes i followed by a combining dot above.


def _normalized(text: str) -> str:
    return (f"lower(replace(regexp_replace({text}, '(\\pL)Σ([^\\pL]|$)', '\\1ς\\2', 'g'), "
            f"'İ', 'i' || chr(775)))")


def _words_sql(table: str, text: str, by: str = "") -> str:
    keep = f"{by}, " if by else ""
    return (f"WITH t AS (SELECT {keep}unnest(regexp_split_to_array({_normalized(text)}, "
            f"'[ \\t\\n\\x0B\\f\\r]+')) AS word FROM {table} WHERE {text} IS NOT NULL)\n"
            f"SELECT {keep}word, count(*) AS count FROM t WHERE word <> '' GROUP BY {keep}word")


def _raw_tokens(text: str) -> str:
    trimmed = f"regexp_replace({text}, '[ \\t\\n\\x0B\\f\\r]+$', '')"
    return (f"CASE WHEN {text} = '' THEN [''] WHEN {trimmed} = '' THEN CAST([] AS VARCHAR[]) "
            f"ELSE regexp_split_to_array({trimmed}, '[ \\t\\n\\x0B\\f\\r]') END")


WORD_COUNT_SQL = _words_sql("text_lines", "value")

WORD_COUNT_PER_FILE_SQL = _words_sql("text_lines", "value", "path")

DOCUMENT_WORD_COUNT_SQL = _words_sql("documents", "text")

RUNNING_RAW_WORD_COUNT_SQL = f"""
WITH l AS (SELECT line_id, {_raw_tokens('value')} AS toks FROM text_lines),
t AS (SELECT line_id, unnest(toks) AS word, CAST(unnest(range(len(toks))) AS INTEGER) AS pos FROM l),
c AS (SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count FROM t)
SELECT line_id, pos, word, count, encode('(' || word || ',' || CAST(count AS VARCHAR) || ')') AS payload
FROM c
"""

DOCUMENT_RUNNING_WORD_COUNT_SQL = f"""
WITH d AS (SELECT doc_id, string_split(text, chr(10)) AS ls FROM documents WHERE text IS NOT NULL),
l AS (SELECT doc_id, unnest(ls) AS line, CAST(unnest(range(len(ls))) AS INTEGER) AS line_no FROM d),
k AS (SELECT doc_id, line_no, {_raw_tokens('line')} AS toks FROM l),
t AS (SELECT doc_id, line_no, unnest(toks) AS word, CAST(unnest(range(len(toks))) AS INTEGER) AS pos FROM k)
SELECT doc_id, line_no, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY doc_id, line_no, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM t
"""


def word_count_files(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Counts normalised words over the lines of text files and writes ``(word,count)`` lines.

    Returns the written lines.  A byte-order mark at the start of a file is part of its first word.
    """
    counts = words.word_counts(read_lines(spark, input_path)).unionByName(marked_words(spark, input_path)) \
        .groupBy("word").agg(F.sum("count").alias("count")).where("count > 0")
    write_lines(counts, pair_line("word", "count"), output_path)
    return spark.read.option("lineSep", "\n").text(output_path)


def marked_words(spark: SparkSession, input_path: str) -> DataFrame:
    """``word, count``: what the first lines of files count for more or less with their byte-order marks."""
    first = marked_first_lines(spark, input_path)
    with_mark = words.word_counts(first.select(F.concat(F.lit(BYTE_ORDER_MARK), "value").alias("value")))
    return with_mark.unionByName(words.word_counts(first).withColumn("count", -F.col("count")))

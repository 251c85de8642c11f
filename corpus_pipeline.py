"""A training corpus from raw documents: five stages, each over all that the one before kept.

Every stage takes ``(spark, docs, folder)`` and returns a table that the next one reads.  All but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import find_leaks
from tidewater.llm.language import UNKNOWN, learn_languages, predict_language
from tidewater.llm.mixing import mix_sources, mixed_corpus
from tidewater.llm.simhash import near_duplicates
from tidewater.llm.suffix_dedup import remove_repeated_strings
from tidewater.session import new_work_dir
from tidewater.sources.tables import documents, read_table


def with_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in one of the corpus's languages; a missing ``lang`` is filled in.

    Dropped are texts without a letter.
    """
    predicted = predict_language(docs, learn_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    return predicted.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Rows that share an id stay or go together, and documents without an id stay.
    """
    later = near_duplicates(docs, shingle=3, distance=3).where("id > component_id").select("id")
    return docs.join(later, docs.doc_id == later.id, "left_anti")


def without_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without strings of 100 bytes that occur earlier; documents that keep no word go."""
    cut = remove_repeated_strings(docs, window=100, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        .where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return find_leaks(docs, read_table(spark, folder, "benchmark")).where(F.size("leaks") == 0).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The corpus: every document with its text and its places in a mix of sources with weights 5, 2 and 1.

    ``tidewater.llm.mixing.in_training_order`` reads it in the order to train on.
    """
    schedule, mixed = mix_sources(docs, weights=(5, 2, 1), most_repeats=3)
    return mixed_corpus(schedule, mixed, docs).select(
        F.col("id").alias("doc_id"), "source", "size", "source_size", "target", "taken", "text", "runs")


STAGES = [
    ("language", with_known_language),
    ("near duplicates", without_near_duplicates),
    ("repeated strings", without_repeated_strings),
    ("benchmark items", without_benchmark_items),
    ("mix of sources", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written as Parquet and read by the next."""
    docs = documents(spark, folder)
    out = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs

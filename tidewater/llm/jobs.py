"""The operators applied to whole tables of a folder, one job each: ``job(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import find_leaks
from tidewater.llm.html_text import extract_text
from tidewater.llm.language import fold, learn_languages, predict_language
from tidewater.llm.mixing import mix_sources, words_taken
from tidewater.llm.quality import learn_quality, score_quality
from tidewater.llm.search import search
from tidewater.llm.simhash import near_duplicates
from tidewater.llm.substring_dedup import remove_repeated_passages
from tidewater.llm.suffix_dedup import remove_repeated_strings
from tidewater.llm.token_counts import count_tokens
from tidewater.sources.tables import documents, read_table


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document in hexadecimal, and the smallest id among its near duplicates."""
    return near_duplicates(documents(spark, folder), shingle=3, distance=3).select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
        "component_id")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages of 20 words seen before, and a digest of the rest."""
    return remove_repeated_passages(documents(spark, folder), window=20).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document lie in strings of 100 bytes seen before, and a digest of the rest."""
    return remove_repeated_strings(documents(spark, folder), window=100).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those that name theirs."""
    docs = documents(spark, folder)
    held_out = fold("doc_id", 3) == 1
    model = learn_languages(docs.where(~held_out))
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, folder).select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    ranking = learn_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    return score_quality(docs, ranking, threshold=0.3).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with where it stands and how alike it is."""
    found = find_leaks(documents(spark, folder).select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, with weights 5, 2 and 1."""
    schedule, mixed = mix_sources(documents(spark, folder), weights=(5, 2, 1), most_repeats=3)
    return words_taken(schedule, mixed).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    return extract_text(read_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens.

    The tokenizer is by default ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = documents(spark, folder).select("doc_id", "text")
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(docs, file).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > 2048).alias("over_limit"))


def documents_like_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by their terms."""
    return search(documents(spark, folder), read_table(spark, folder, "benchmark"), most=10).select(
        F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")

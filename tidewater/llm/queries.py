"""The corpus operators applied to whole tables.

Each function takes a session and the folder that holds ``documents``, ``labels``,
``pages``, ``benchmark`` and ``embeddings`` as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.filter_audit import audit_filters, document_failures
from tidewater.llm.hamming_search import nearest_codes, sign_code
from tidewater.llm.importance_resampling import resample
from tidewater.llm.license_scan import find_licenses
from tidewater.llm.line_templates import drop_recurring_lines
from tidewater.llm.mixing import mix_sources
from tidewater.llm.packing import pack, token_pieces
from tidewater.llm.page_language import identify_languages
from tidewater.llm.quality_rules import RuleModel, fit_rules, text_statistics
from tidewater.llm.simhash import near_duplicates
from tidewater.llm.url_filter import judge_urls
from tidewater.llm.vector_forest import nearest_vectors
from tidewater.session import materialize

#: Hosts and paths that pages are judged by.
LISTED_URLS = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer that sequences are packed with; ``folder`` defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicates(spark, table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    rows, spans = mix_sources(spark, table(spark, tables_dir, "documents"))
    key = ["source_no", "at", "doc_id"]
    taken = spans.groupBy(*key).agg(F.sum("length").alias("taken"))
    # a document without words shares its place with the next one, so it gets none
    rows = rows.join(taken.withColumn("size_known", F.lit(True)), key, "left")
    return rows.select("doc_id", "size", "source_size", "target",
                       F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken"))


def nearest_sign_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest vectors by the signs of their components, for every twentieth vector."""
    codes = table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    found = nearest_codes(spark, codes, F.col("id") % 20 == 0, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "distance")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring and never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def quality_model(spark: SparkSession, statistics: DataFrame, tables_dir: str) -> RuleModel:
    """Quality rules learned from the labels that are not held out."""
    labels = table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    names = list(text_statistics(F.lit("")))
    return fit_rules(statistics.join(labels, "doc_id").select("label", *names), names)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality score by rules over its text's statistics."""
    docs = table(spark, tables_dir, "documents")
    statistics = materialize(spark, docs.select("doc_id", *[c.alias(n) for n, c in text_statistics(F.col("text")).items()]),
                             "statistics")
    model = quality_model(spark, statistics, tables_dir)
    score = model.score({name: F.col(name) for name in text_statistics(F.lit(""))})
    return statistics.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of token sequences of at most 4096 tokens."""
    return pack(spark, token_pieces(table(spark, tables_dir, "documents"), tokenizer_json(), 4096, end_id=1), 4096)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest vectors by Euclidean distance, for every hundredth vector."""
    vectors = table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_vectors(spark, vectors, F.col("id") % 100 == 0, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines whose template recurs across documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(spark, docs)


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page, learned from the documents' languages."""
    return identify_languages(spark, table(spark, tables_dir, "pages"), table(spark, tables_dir, "documents"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in the documents."""
    return find_licenses(spark, table(spark, tables_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document's words are like the benchmark's, and a tenth drawn by that."""
    return resample(spark, table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source in every order, and what it costs."""
    failures = document_failures(spark, table(spark, tables_dir, "documents"))
    return audit_filters(failures, table(spark, tables_dir, "labels"), "ABCDE")


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is blocked, and by which listed host and path."""
    listed = spark.createDataFrame(LISTED_URLS, "host string, path string, verdict string")
    return judge_urls(spark, table(spark, tables_dir, "pages"), listed).drop("url")

"""From raw documents to packed training sequences.

``run(spark, tables_dir)`` applies the stages in order.  Each stage takes the documents
that the one before kept; its result is written and read again, so a stage that fails can
be repeated by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.line_templates import drop_recurring_lines
from tidewater.llm.mixing import mixed_documents
from tidewater.llm.packing import pack, token_pieces
from tidewater.llm.quality_rules import score_text, text_statistics
from tidewater.llm.queries import held_out, quality_model, table, tokenizer_json
from tidewater.llm.simhash import drop_near_duplicates
from tidewater.session import materialize

#: About how many labelled texts the quality rules are learned from; their ids go to every task.
LABELLED_TEXTS = 50_000


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules accept.

    Of more than ``LABELLED_TEXTS`` labels, a share chosen by a hash of the id is learned from.
    """
    statistics = text_statistics(F.col("text"))
    labelled = table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id").distinct()
    share = min(1.0, LABELLED_TEXTS / max(labelled.count(), 1))
    labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1_000_000 * share))
    known = materialize(spark, docs.join(F.broadcast(labelled), "doc_id", "left_semi").select(
        "doc_id", *[c.alias(n) for n, c in statistics.items()]), "statistics")
    return docs.where(score_text(quality_model(spark, known, tables_dir), F.col("text")) >= 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without recurring lines.

    Texts that share more than four fifths of their words with one other text are copies: they
    lose the same lines, so that the next stage can compare and drop them as documents.
    """
    return drop_recurring_lines(spark, docs, copy_share=0.8).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return drop_near_duplicates(spark, docs, shingle_words=3, max_bits=3)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as their source's target share asks for."""
    return mixed_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and their places in training sequences."""
    return pack(spark, token_pieces(docs, tokenizer_json(), 4096, end_id=1, with_ids=True), 4096)


STAGES = [
    ("quality", keep_good),
    ("lines", drop_boilerplate),
    ("near_duplicates", drop_copies),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, tables_dir), name)
    return docs

"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is split into blocks.  Two fingerprints that differ in at most
``max_bits`` bits agree on all blocks but ``max_bits``, so joining on every choice
of the other blocks brings each close pair together; the Hamming distance is then
verified.  Copies share a fingerprint and are compared once.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewater.llm.common import connected_components
from tidewater.session import materialize

#: Blocks beyond the bits that may differ; a join key holds this many blocks.
SHARED_BLOCKS = 3
#: Fingerprints of one join key that are compared in one go; larger keys are cut into cells.
CELL = 4096


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text as a signed integer; 0 if it has no words.

    A-Z are lower-cased.  A text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), map(b" ".join, shingles)), dtype="<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Column of :func:`text_fingerprint`."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return hashed(text)


def close_links(codes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the same codes as all pairs within ``max_bits`` bits do.

    Each group of connected codes gets one link from every member to the first.
    """
    links, left = [], codes.astype(np.int64).view(np.uint64)  # bits of negative numbers are counted otherwise
    while len(left) > 1:
        first, left, frontier = left[0], left[1:], [left[0]]
        while frontier and len(left):
            near = np.bitwise_count(left ^ frontier.pop()) <= max_bits
            if near.any():
                found = left[near]
                frontier.extend(found)
                links.extend((int(x), int(first.view(np.int64))) for x in found.view(np.int64))
                left = left[~near]
    return links


def fingerprint_components(spark: SparkSession, codes: DataFrame, max_bits: int = 3) -> DataFrame:
    """Connect fingerprints that differ in at most ``max_bits`` bits.

    ``codes`` has one long column ``fingerprint`` without repeats.  Returns ``node``
    and ``component`` for every fingerprint that has a link.  A join key shared by
    many fingerprints, as the variants of one text share it, is cut into chunks and
    each pair of chunks is compared by itself.
    """
    blocks = max_bits + SHARED_BLOCKS
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(parts, SHARED_BLOCKS)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = codes.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("key"))
    shared = keyed.groupBy("key").count().where("count > 1")
    chunks = F.ceil(F.col("count") / CELL).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    cells = (keyed.join(shared, "key").withColumn("chunks", chunks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .groupBy("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
             .agg(F.collect_list("fingerprint").alias("codes")).where(F.size("codes") > 1))

    @F.pandas_udf("array<struct<a:long,b:long>>")
    def linked(lists: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in close_links(np.asarray(x), max_bits)] for x in lists])

    links = cells.select(F.explode(linked("codes")).alias("link")).select("link.a", "link.b")
    return connected_components(spark, links)


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest
    document id in the group, for every row of ``docs``.  Texts that are null, empty
    or blank have fingerprint 0 and are grouped like any other.  Repeated rows stay
    repeated; a row without an id joins its group but never names it.
    """
    rows = materialize(spark, docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
                       "fingerprints")
    codes = materialize(spark, rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "codes")
    groups = fingerprint_components(spark, codes.select("fingerprint"), max_bits)
    named = codes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return rows.join(named.join(names, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Keep one document of each near-duplicate group: the one that names it.

    All columns of ``docs`` are returned.  Rows repeated with the same id and text
    become one; rows without an id stay.
    """
    gone = near_duplicates(spark, docs, shingle_words, max_bits).where("doc_id <> component_id")
    return (docs.join(gone.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
            .dropDuplicates(["doc_id", "text"]))

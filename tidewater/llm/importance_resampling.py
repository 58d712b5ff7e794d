"""Documents drawn by how much their words look like those of a target collection.

Texts are described by hashed features: their runs of consecutive words, each counted in
the bucket of its CRC-32.  The CRC of many features is taken at once.  A byte's part in a
CRC depends only on its value and its distance from the end, so it is looked up in a table
and the parts of a feature are combined by exclusive or; a constant for the length completes
the sum.  Features longer than the table are folded block by block.

The documents whose buckets weigh most in the target score highest, and random noise on the
scores turns the highest ones into a draw without replacement.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import running_total
from tidewater.session import materialize

#: Bytes that the position table covers, and bytes that are looked up in one go.
REACH, AT_ONCE = 256, 1 << 22

BYTES = np.arange(256, dtype=np.uint32)
WORD_BYTES = (BYTES >= 0x80) | ((BYTES >= 0x30) & (BYTES <= 0x39)) | ((BYTES >= 0x61) & (BYTES <= 0x7A))
BYTE_CRC = np.array([zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)], np.uint32)


def one_further(part: np.ndarray) -> np.ndarray:
    """What parts of a CRC become when one more byte follows."""
    return (part >> np.uint32(8)) ^ BYTE_CRC[part & np.uint32(255)]


def position_tables() -> tuple[np.ndarray, np.ndarray]:
    """Parts of a CRC by distance from the end and byte, and of a whole block that is followed by another.

    The second table has one row for each of the four bytes of a CRC.
    """
    near = [BYTE_CRC]
    while len(near) < REACH:
        near.append(one_further(near[-1]))
    moved = np.stack([BYTES << np.uint32(8 * k) for k in range(4)])
    for _ in range(REACH):
        moved = one_further(moved)
    return np.stack(near).ravel(), moved


NEAR, MOVED = position_tables()
LENGTH_CRC = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], np.uint32)


def span_crcs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span of ``data``; spans hold a byte or more and may overlap."""
    blocks = -(-(ends - starts) // REACH)
    first = np.cumsum(blocks) - blocks
    # all blocks but a span's first are full
    block_ends = np.repeat(ends, blocks) - REACH * (np.repeat(first + blocks - 1, blocks) - np.arange(blocks.sum()))
    sizes = np.minimum(block_ends - np.repeat(starts, blocks), REACH)
    crcs, total, at = np.empty(len(sizes), np.uint32), np.cumsum(sizes), 0
    while at < len(sizes):
        stop = max(at + 1, int(np.searchsorted(total, total[at] + AT_ONCE)))
        size = sizes[at:stop]
        left = np.repeat(np.cumsum(size), size) - np.arange(1, size.sum() + 1)  # bytes that follow in the block
        parts = NEAR[left * 256 + data[np.repeat(block_ends[at:stop], size) - 1 - left]]
        crcs[at:stop] = np.bitwise_xor.reduceat(parts, np.cumsum(size) - size) ^ LENGTH_CRC[size]
        at = stop
    folded, step = crcs[first], 1
    longer = np.flatnonzero(blocks > 1)
    while len(longer):
        crc = folded[longer]
        crc = np.bitwise_xor.reduce([MOVED[k][(crc >> np.uint32(8 * k)) & np.uint32(255)] for k in range(4)])
        folded[longer] = crc ^ crcs[first[longer] + step]
        step += 1
        longer = longer[blocks[longer] > step]
    return folded


def text_features(texts: list[bytes | None], run_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text number of every feature, and the number of words of every text.

    Features are runs of 1 to ``run_words`` words, joined by one space.  A-Z are lower-cased.
    """
    texts = [t or b"" for t in texts]
    data = np.frombuffer((b"\n".join(texts) + b"\n").lower(), np.uint8)
    inside = WORD_BYTES[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    words = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    owner = np.repeat(np.arange(len(texts)), words)
    if run_words > 1:  # words with exactly one space after each
        after = ends
        inside = inside.copy()
        inside[after] = True
        data = data.copy()
        data[after] = 0x20
        data, lengths = data[inside], ends - starts
        ends = np.cumsum(lengths + 1) - 1
        starts = ends - lengths
    found, owners = [], []
    for n in range(1, run_words + 1):
        whole = owner[:max(len(owner) - n + 1, 0)] == owner[n - 1:]
        found.append(span_crcs(data, starts[:len(whole)][whole], ends[n - 1:][whole]) % buckets)
        owners.append(owner[:len(whole)][whole])
    return np.concatenate(found).astype(np.int64), np.concatenate(owners), words


def chunks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Slices of a batch with their texts, about ``AT_ONCE`` bytes each; a longer text is not cut."""
    texts = batch.column("text").cast(pa.large_binary())
    read = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)) // AT_ONCE
    cuts = [0, *np.flatnonzero(np.diff(read)) + 1, len(texts)]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield batch.slice(start, stop - start), texts.slice(start, stop - start).to_pylist()


def bucket_counts(texts: DataFrame, run_words: int, buckets: int) -> np.ndarray:
    """How many features of all texts lie in each bucket; every task adds up its own first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, part in chunks(batch):
                total += np.bincount(text_features(part, run_words, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20,
             run_words: int = 1, buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` % of the documents with ``least_words`` words or more, by their likeness to ``target``.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of ``docs``.  ``weight`` is
    the mean over a document's features of 1000 times the logarithm of how much more common
    their buckets are in the target; it is 0 for null, empty and wordless texts.  ``score`` adds
    noise that depends on ``seed`` and the id alone.  ``rank`` counts the drawn documents from 1,
    ties by id; it is null for the others.  Rows without an id take part and come last in ties.
    Only the count of each bucket reaches the driver.
    """
    have, want = bucket_counts(docs, run_words, buckets), bucket_counts(target, run_words, buckets)
    gains = np.floor(1000 * np.log((want + 1.0) * (have.sum() + buckets) / ((have + 1.0) * (want.sum() + buckets)))).astype(np.int64)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in chunks(batch):
                found, owner, words = text_features(texts, run_words, buckets)
                features = np.bincount(owner, minlength=len(texts))
                total = np.zeros(len(texts), np.int64)
                np.add.at(total, owner, gains[found])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))],
                    ["doc_id", "words", "n_features", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id long, words long, n_features long, weight long")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(key, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    weighed = materialize(spark, weighed.withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "weighed")
    enough = F.col("words") >= least_words
    drawn = weighed.where(enough).count() * percent // 100
    ranked = running_total(weighed.where(enough).withColumn("one", F.lit(1)), [], -F.col("score"),
                           [F.col("doc_id").asc_nulls_last()], "one", "before")
    rank = F.when(F.col("before") < drawn, F.col("before") + 1)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).union(
        weighed.where(~enough).select(*columns, F.lit(None).cast("long")))

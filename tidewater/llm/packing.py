"""Packing tokenized documents into fixed-length sequences by minimum bin slack.

Piece lengths are whole numbers up to the sequence length, so the corpus is
described by one count per length.  For each bin, subset sums over the lengths that
are left are found with bitsets and the fullest combination is taken out.  The same
combination is used for as many bins as the counts allow, so planning time depends on
the sequence length and not on the number of documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm.common import running_total, spread
from tidewater.session import materialize

#: Words whose token ids a worker remembers, and the longest such word.
CACHED_WORDS, CACHED_CHARS = 500_000, 40
#: Marks that the tokenizer always parts from the letters before them.
ENDINGS = ".,;:!?*$%&#|"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def word_encoder(tokenizer_json: str):
    """A function from a text to its token ids as little-endian unsigned 32-bit bytes.

    For tokenizers that drop white space, ignore case and part letters from punctuation: a
    text's ids are then its words' ids in a row.  A worker remembers common words, and
    their lower-case form without punctuation, from task to task.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    known: dict[str, bytes] = {"": b""}
    bare: dict[str, bytes] = {"": b""}

    def look_up(cache: dict[str, bytes], word: str, find) -> bytes:
        ids = cache.get(word)
        if ids is None:
            ids = find(word)
            if len(word) <= CACHED_CHARS:
                if len(cache) >= CACHED_WORDS:
                    cache.clear()
                cache[word] = ids
        return ids

    def tokenized(word: str) -> bytes:
        return np.asarray(tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def split(word: str) -> bytes:
        core = word.rstrip(ENDINGS)
        if not core.isalpha() or max(core) > "\xff":  # up to there, lower case is the same everywhere
            return tokenized(word)
        return look_up(bare, core.lower(), tokenized) + look_up(bare, word[len(core):], tokenized)

    def encode(text: str) -> bytes:
        get = known.get
        return b"".join([get(w) or look_up(known, w, split) for w in text.replace("\n", " ").split(" ")])
    return encode


def token_pieces(docs: DataFrame, tokenizer_json: str, sequence_length: int = 4096, end_id: int = 1,
                 with_ids: bool = False) -> DataFrame:
    """Tokenize documents and cut those longer than a sequence into pieces.

    ``tokenizer_json`` is the content of a tokenizer file whose model drops white
    space.  Every document ends with ``end_id``, so a null or empty text is one piece
    of length 1.  ``with_ids`` adds the ids themselves as ``ids`` (little-endian
    unsigned 32-bit integers).
    """
    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end = word_encoder(tokenizer_json), np.asarray([end_id], "<u4").tobytes()
        width = 4 * sequence_length
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = encode(text or "") + end
                for k, at in enumerate(range(0, len(ids), width)):
                    part = ids[at:at + width]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)) + ((part,) if with_ids else ()))
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids)
            yield out.assign(doc_id=pd.array([None if pd.isna(x) else int(x) for x in out["doc_id"]], "Int64"))

    # ids travel as text: an integer column with nulls would reach pandas as floats
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text").mapInPandas(
        pieces, PIECES + ", ids binary" * with_ids)


def fullest(room: int, counts: dict[int, int]) -> Counter:
    """The combination of available lengths with the largest sum that fits ``room``.

    Lengths are offered from the longest down and the search ends at a perfect fit.
    Bit ``s`` of the bitset says that some combination adds up to ``s``.
    """
    reach, fits, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((x for x in counts if 0 < x <= room), reverse=True):
        left, some = min(counts[length], room // length), 1
        while left and not reach >> room & 1:
            some = min(some, left)
            steps.append((length, some, reach))
            reach |= reach << (length * some) & fits
            left, some = left - some, some * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for length, some, before in reversed(steps):
        if not before >> total & 1:
            total -= length * some
            chosen[length] += some
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where each piece goes, by its length and rank among the pieces of that length.

    Each row (length, first rank, first bin, offset) holds for the ranks from there to
    the next row's: rank ``first + i`` lies in bin ``first bin + i``.  Rows are sorted.
    """
    counts, used, rows, bins = {k: v for k, v in counts.items() if v}, Counter(), [], 0
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        chosen = fullest(capacity - longest, rest) + Counter([longest])
        copies = min(counts[x] // n for x, n in chosen.items())
        offset = 0
        for length in sorted(chosen.elements(), reverse=True):
            rows.append((length, used[length], bins, offset))
            used[length] += copies
            offset += length
        for length, n in chosen.items():
            counts[length] -= n * copies
            if not counts[length]:
                del counts[length]
        bins += copies
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Each sequence is filled without gaps from 0.  Only the count of each length
    reaches the driver: ``capacity`` numbers at most.
    """
    pieces = materialize(spark, pieces, "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_bins(counts, capacity)
    starts = (plan[:, 0] << 48) + plan[:, 1]

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = np.searchsorted(starts, (length.to_numpy(np.int64) << 48) + rank.to_numpy(np.int64), "right") - 1
        return pd.DataFrame({"sequence_id": plan[row, 2] + rank.to_numpy(np.int64) - plan[row, 1],
                             "offset": plan[row, 3]})

    order = ["doc_id", "piece", "ids_crc32"]
    ranked = running_total(pieces.withColumn("__one", F.lit(1)), ["length"], spread(sum(counts.values()), *order),
                           order, "__one", "__rank")
    return ranked.withColumn("__at", place("length", "__rank")).select(*pieces.columns, "__at.*")

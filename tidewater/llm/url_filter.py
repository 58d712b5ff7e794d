"""Allow and block verdicts for URLs from a list of hosts and paths.

A listed entry names a host with its subdomains and the start of a path.  A URL is looked
up in canonical form: for each number of host labels and length of path that the list has,
the end of its host and the start of its path.  A blocked Bloom filter, in which one 64-bit
word answers for an entry, passes the look-ups that may be listed; those alone are joined
with the list, which removes the false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Entries that share one word of the filter, and the most words it has (8 MB).  A longer list
#: fills the words more, so more look-ups reach the join; the verdicts are the same.
ENTRIES_PER_WORD, MOST_WORDS = 4, 1 << 20


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-case host and the path of a URL; both empty if it is null or has no ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"

    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return ascii_lower(part(1)), part(2)


def filter_place(host: Column, path: Column, words: int) -> tuple[Column, Column]:
    """The word of the filter that answers for an entry, and the four bits it sets there."""
    code = F.xxhash64(host, path)
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(code, at).bitwiseAND(F.lit(63)).cast("int"))
            for at in (58, 52, 46, 40)]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])
    return F.pmod(code.bitwiseAND(F.lit((1 << 40) - 1)), F.lit(words)).cast("int"), mask


def bloom_filter(spark: SparkSession, entries: DataFrame, words: int) -> Column:
    """The filter of all pairs of ``listed_host`` and ``listed_path`` as one array of 64-bit words."""
    word, mask = filter_place(F.col("listed_host"), F.col("listed_path"), words)
    filled = entries.select(word.alias("id"), mask.alias("mask")).groupBy("id").agg(F.bit_or("mask").alias("mask"))
    whole = spark.range(words).join(filled, "id", "left").select("id", F.coalesce("mask", F.lit(0)).alias("mask"))
    return whole.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "mask"))), lambda w: w["mask"])).scalar()


def judge_urls(spark: SparkSession, pages: DataFrame, listed: DataFrame) -> DataFrame:
    """The listed entry that each page's URL fits, and its verdict.

    ``pages`` has ``page_id`` and ``url``; ``listed`` has ``host``, ``path`` and ``verdict``,
    in any number of rows.  An entry fits its host and all subdomains if the URL's path
    starts with the entry's.  The longest entry wins, of equally long ones the one with the
    longer host.  If an entry is listed with several verdicts, the one that sorts last
    counts, so that ``block`` beats ``allow``.

    Returns ``page_id, url, host, path, rule, verdict`` for every row of ``pages``.  A URL that
    fits no entry has a null rule and the verdict ``allow``, and so has one that is null or
    has no host, unless an entry names an empty host.  Entries with a null are left out.
    """
    key = ["listed_host", "listed_path"]
    entries = (listed.dropna(subset=["host", "path", "verdict"]).groupBy(ascii_lower(F.col("host")).alias(key[0]), F.col("path").alias(key[1]))
               .agg(F.max("verdict").alias("verdict")))
    labels = F.size(F.split("listed_host", r"\."))
    shapes = entries.groupBy(labels.alias("labels"), F.length("listed_path").alias("length")).agg(F.count("*").alias("n")).collect()
    words = min(MOST_WORDS, sum(s["n"] for s in shapes) // ENTRIES_PER_WORD + 1)

    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    shape = F.array(*[F.struct(F.lit(s["labels"]).alias("labels"), F.lit(s["length"]).alias("length")) for s in shapes])
    if not shapes:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    looked_up = (urls.select("host", "path", F.explode(shape).alias("shape"))
                 .where((F.size(F.split("host", r"\.")) >= F.col("shape.labels")) & (F.length("path") >= F.col("shape.length")))
                 .select("host", "path", F.call_function("substring_index", "host", F.lit("."), -F.col("shape.labels")).alias(key[0]),
                         F.substring("path", F.lit(1), F.col("shape.length")).alias(key[1])))
    word, mask = filter_place(F.col(key[0]), F.col(key[1]), words)
    possible = looked_up.where(F.get(bloom_filter(spark, entries, words), word).bitwiseAND(mask) == mask).distinct()
    rule = F.concat(*key)
    best = (possible.join(entries, key).groupBy("host", "path")
            .agg(F.max(F.struct(F.length(rule), F.length(key[0]), rule.alias("rule"), "verdict")).alias("best"))
            .select("host", "path", "best.rule", "best.verdict"))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "url", "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict"))

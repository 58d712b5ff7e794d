"""Language of web pages from their text, markup, address and host.

The text gives likelihoods from character trigrams.  What a page declares, the suffix of
its address and the host it lies on are further evidence; how much each tells is learned
from all pages by grouped sums of the text's verdicts.  A host's prior leans on that of
its parent domain, and that on all pages, the more the fewer pages it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import materialize

#: Trigrams are counted in this many hashed buckets.
BUCKETS = 1 << 16
#: Trigrams of a text say much the same again: it counts as this many at most.
TEXT_WEIGHT = 40
#: Pages that a parent's share counts for when a host or value is judged.
PRIOR_PAGES = 5.0


def trigrams(text: str) -> np.ndarray:
    """Hashed trigrams of a lower-case text, blanks around words included."""
    points = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le"), "<u4").astype(np.uint64)
    return ((points[:-2] * 1_000_003 + points[1:-1]) * 1_000_003 + points[2:]) * 0x9E3779B97F4A7C15 >> np.uint64(48)


def visible_text(html: Column) -> Column:
    """A page's text without scripts, styles, comments, tags and entities."""
    return F.regexp_replace(html, r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")


def letter_model(samples: DataFrame, max_rows: int = 20_000, seed: int = 3) -> tuple[list[str], np.ndarray]:
    """Languages and their trigrams' log probabilities from texts with a known ``lang``.

    About ``max_rows`` rows, chosen by a hash of the text, are read.
    """
    samples = samples.where("lang is not null and text is not null").select("lang", "text")
    share = min(1.0, max_rows / max(samples.count(), 1))
    chosen = samples.where(F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) < int(1_000_000 * share))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                found = np.bincount(np.concatenate([trigrams(t) for t in texts]).astype(np.int64), minlength=BUCKETS)
                buckets = np.flatnonzero(found)
                yield pd.DataFrame({"lang": lang, "bucket": buckets, "n": found[buckets]})

    rows = chosen.mapInPandas(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = rows.toPandas()  # a row per language and bucket at most
    langs = sorted(table["lang"].unique())
    counts = np.full((len(langs), BUCKETS), 0.5)
    counts[[langs.index(x) for x in table["lang"]], table["bucket"]] += table["n"]
    return langs, np.log(counts / counts.sum(1, keepdims=True))


def identify_languages(spark: SparkSession, pages: DataFrame, samples: DataFrame) -> DataFrame:
    """The likeliest language of every page and its posterior probability.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``samples`` has ``text`` and ``lang`` and
    names the languages.  Returns ``page_id``, ``lang``, ``probability``, ``declared`` (the
    markup's language, null if none) and ``host``.  A null or empty page is judged by its
    address alone, a null address by its page alone; equals go to the first language by
    name.  Repeated rows stay repeated.  Without samples ``lang`` is null.
    """
    langs, letters = letter_model(samples)
    if not langs:
        return pages.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"),
                            declared_language(F.col("html")).alias("declared"), host_of(F.col("url")).alias("host"))

    @F.pandas_udf("array<double>")
    def likelihoods(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> np.ndarray:
            found = trigrams(text or "")
            return letters[:, found].mean(1) * min(len(found), TEXT_WEIGHT) if len(found) else np.zeros(len(langs))
        return pd.Series([one(t) for t in texts])

    read = pages.select("page_id", declared_language(F.col("html")).alias("declared"), host_of(F.col("url")).alias("host"),
                        likelihoods(visible_text(F.col("html"))).alias("text"))
    read = read.withColumn("verdict", softmax(F.col("text")))
    read = materialize(spark, read.withColumn("suffix", F.substring_index("host", ".", -1))
                       .withColumn("domain", F.regexp_replace("host", r"^[^.]+\.(?=[^.]+\.)", ""))
                       .withColumn("mark", F.coalesce(F.substring_index("declared", "-", 1), F.lit(""))), "pages")

    numbers = range(len(langs))
    sums = [F.sum(F.col("verdict")[i]) for i in numbers]
    total = np.array(read.agg(*sums).first(), dtype=object)
    total = np.array([x or 0.0 for x in total]) + 1.0
    overall = total / total.sum()

    def totals(key: str) -> DataFrame:
        return read.groupBy(key).agg(F.array(*sums).alias(f"{key}_pages"))

    judged = read
    for key in ("host", "domain", "suffix", "mark"):
        judged = judged.join(totals(key), key)

    def others(key: str, i: int) -> Column:
        """Pages of language i with the same key, this one left out."""
        return F.greatest(F.col(f"{key}_pages")[i] - F.col("verdict")[i], F.lit(0.0))

    def share(key: str, i: int, parent: Column) -> Column:
        return (others(key, i) + PRIOR_PAGES * parent) / (sum(others(key, j) for j in numbers) + PRIOR_PAGES)

    def evidence(i: int) -> Column:
        base = F.lit(float(overall[i]))
        prior = share("host", i, share("domain", i, base))
        told = share("suffix", i, base) / base * share("mark", i, base) / base
        return F.col("text")[i] + F.log(prior) + F.log(told)

    judged = judged.withColumn("posterior", softmax(F.array(*[evidence(i) for i in numbers])))
    best = F.array_position("posterior", F.array_max("posterior")).cast("int")
    return judged.select("page_id", F.element_at(F.array(*map(F.lit, langs)), best).alias("lang"),
                         F.array_max("posterior").alias("probability"), "declared", "host")


def softmax(logs: Column) -> Column:
    """Probabilities from an array of log weights."""
    scaled = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(scaled, lambda x: x / F.aggregate(scaled, F.lit(0.0), lambda a, b: a + b))


def declared_language(html: Column) -> Column:
    """The language that the opening ``html`` tag declares, in lower case, or null."""
    return F.nullif(F.lower(F.regexp_extract(html, r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z-]+)", 1)), F.lit(""))


def host_of(url: Column) -> Column:
    """The host in an address, in lower case; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)), F.lit(""))

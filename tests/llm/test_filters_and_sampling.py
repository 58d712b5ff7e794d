"""URL lists, filter audits and importance resampling against brute force.

All URLs, texts and labels are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from tidewater.llm import filter_audit, importance_resampling, url_filter

DOCS = "doc_id long, text string, source string, words string, key string, first string"


def brute_verdict(url: str | None, listed: list) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), v, h + p) for h, p, v in listed
            if h is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, "allow", None))
    return host, path, best[3], best[2]


def test_urls_are_judged_as_by_trying_every_entry(spark):
    rng = random.Random(3)
    listed = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"),
              ("org", "", "block"), ("b.org", "/fr", "allow"), ("b.org", "/fr", "block"), (None, "/", "block"),
              ("com", "no slash", "block")]
    hosts = ["example.net", "a.example.net", "WWW.Example.NET", "xexample.net", "net", "b.org", "c.b.org", "x.com", "", "a..net",
             "example.net:80", "ÄB.org", ".", "d." * 300 + "net"]
    paths = ["", "/", "/en", "/en/", "/en/x1", "/fr/ance", "//en/", "/EN/", "/a\nb/", "/p" * 300]
    urls = [f"{rng.choice(['http', 'x://', ''])}://{h}{p}{e}" for h in hosts for p in paths for e in ("", "?q=/en/", "#a?b")]
    urls += [None, "", "no url", "://", "mailto:a@net"]
    rows = [(i if i % 7 else None, u, "x", "x", "x") for i, u in enumerate(urls + urls[:50])]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, rule string, keys string")
    got = url_filter.judge_urls(spark, pages, spark.createDataFrame(listed, "host string, path string, verdict string"))
    want = [(i, u, *brute_verdict(u, listed)) for i, u, *_ in rows]
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_url_list_may_be_empty_and_long(spark, monkeypatch):
    pages = spark.createDataFrame([(i, f"http://h{i}.net/{i}/x") for i in range(3000)], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in url_filter.judge_urls(spark, pages, none).collect()} == {"allow"}
    assert url_filter.judge_urls(spark, pages.limit(0), none).count() == 0
    listed = spark.createDataFrame([(f"h{i}.net", f"/{i}/", "block") for i in range(0, 3000, 2)],
                                   "host string, path string, verdict string")
    for words in (4, 1 << 20):  # an overfull filter only costs time
        monkeypatch.setattr(url_filter, "MOST_WORDS", words)
        found = {r.page_id for r in url_filter.judge_urls(spark, pages, listed).where("verdict = 'block'").collect()}
        assert found == set(range(0, 3000, 2))


def test_filter_misses_no_entry_and_passes_few_others(spark):
    words = 2000 // url_filter.ENTRIES_PER_WORD

    def entries(first: int, last: int):
        return spark.range(first, last).selectExpr("concat('h', id) AS listed_host", "'/' AS listed_path")
    word, mask = url_filter.filter_place(F.col("listed_host"), F.col("listed_path"), words)
    passed = F.get(url_filter.bloom_filter(spark, entries(0, 2000), words), word).bitwiseAND(mask) == mask
    assert entries(0, 2000).where(passed).count() == 2000
    assert entries(2000, 22_000).where(passed).count() < 1000


def brute_audit(docs: list, labels: dict) -> dict:
    """The audit by applying the filters one after the other."""
    out = {}
    parts = defaultdict(list)
    for i, text, source, *_ in docs:
        text = text or ""
        words = [w for w in re.split(r"[ \t-\r]+", text) if w]
        repeated = i is not None and any(j is not None and j < i and (t or "") == text for j, t, *_ in docs)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": repeated}
        parts[source or ""].append(({f for f, x in fails.items() if x}, labels.get(i, (0, 0))))
    for part, rows in parts.items():
        total = Counter()
        for order in permutations("ABCDE"):
            left = rows
            for k, f in enumerate(order):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                total[f] += len(gone)
                out[part, "".join(order), k + 1] = [
                    len(left), len(gone), sum(f in r[0] for r in rows) - len(gone), sum({f} == r[0] for r in rows),
                    sum(r[1][0] for r in gone), sum(r[1][1] for r in gone)]
        for (p, order, k), row in out.items():
            if p == part:
                row.append(total[order[k - 1]])
    return out


def test_filter_audit_matches_applying_the_filters(spark):
    rng = random.Random(5)
    pieces = ["one two three", "ONE TWO", "so much", "odd * mark", "ünïcode \U0001f600", "\x0b\x85"]
    texts = [" ".join(rng.choices(pieces, k=rng.choice([1, 5, 30]))) for _ in range(60)]
    texts += [" ".join(f"w{j}" for j in range(n)) for n in (49, 50, 5000)] + ["", None, " \t\n"] + texts[:20] + ["", None]
    docs = [(i if i != 7 else None, t, rng.choice(["a", "b", None, ""]), "x", "x", "x") for i, t in enumerate(texts)]
    docs += docs[:2]
    labels = {i: (int(rng.random() < .5), int(rng.random() < .3)) for i in range(0, len(docs), 2)}
    frame = spark.createDataFrame(docs, DOCS)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(1, None, None)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(filter_audit.document_failures(spark, frame), marks, "ABCDE").collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == brute_audit(docs, labels)
    assert len(got) == 600 * 3
    assert filter_audit.audit_filters(filter_audit.document_failures(spark, frame.limit(0)), marks, "ABCDE").count() == 0


def test_crcs_of_spans_match_the_standard_ones(monkeypatch):
    monkeypatch.setattr(importance_resampling, "AT_ONCE", 1000)
    data = np.random.default_rng(1).integers(0, 256, 20_000, dtype=np.uint8)
    starts = np.array([0, 5, 5, 300, 1000, 100, 7])
    ends = np.array([1, 9, 261, 812, 1257, 19_999, 263])
    assert list(importance_resampling.span_crcs(data, starts, ends)) == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


def brute_features(text: str | None, run_words: int) -> list[int]:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in range(1, run_words + 1) for i in range(len(words) - n + 1)]


def test_resampling_matches_a_plain_reading(spark, monkeypatch):
    monkeypatch.setattr(importance_resampling, "AT_ONCE", 3000)
    rng = random.Random(9)
    vocabulary = ["Apfel", "pear-tree", "ÄÖ", "x1", "\U0001f600", "..", "kiwi" * 200, "fig", "plum", "Ünder_score"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 19, 25, 60]))) for _ in range(300)] + [None, "", "...", "fig " * 20]
    docs = [(i if i != 9 else None, t, "a", "x", "x", "x") for i, t in enumerate(texts)] + [(5, texts[5], "a", "x", "x", "x")]
    target = ["apfel apfel fig x1 " * 9, None, ""]
    for run_words in (1, 2):
        got = importance_resampling.resample(spark, spark.createDataFrame(docs, DOCS),
                                             spark.createDataFrame([(t,) for t in target], "text string"), run_words=run_words).collect()
        have = Counter(f for _, t, *_ in docs for f in brute_features(t, run_words))
        want = Counter(f for t in target for f in brute_features(t, run_words))
        s, t = have.total(), want.total()
        rows = []
        for i, text, *_ in docs:
            found = brute_features(text, run_words)
            gains = [math.floor(1000 * math.log((want[f] + 1) * (s + 10_000) / ((have[f] + 1) * (t + 10_000)))) for f in found]
            h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
            weight = sum(gains) // len(gains) if gains else 0
            rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 4294967296))), len(brute_features(text, 1))))
        assert Counter(tuple(r)[:4] for r in got) == Counter(r[:4] for r in rows)
        able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
        drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
        assert [(r.doc_id, r["rank"]) for r in drawn] == [(r[0], n + 1) for n, r in enumerate(able[:len(able) // 10])]


def test_resampling_of_empty_tables(spark):
    docs, target = spark.createDataFrame([], DOCS), spark.createDataFrame([], "text string")
    assert importance_resampling.resample(spark, docs, target).count() == 0

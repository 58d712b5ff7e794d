"""Corpus operators against brute force, round trips and known answers.

All texts, conversations and pages are made up for the tests; the rows hold nulls, empty
and repeated texts, missing ids and a column whose name an operator also uses.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import chat, hamming_search, license_scan, line_templates, mixing, packing, page_language
from tidewater.llm import quality_rules, simhash, vector_forest

DOCS = "doc_id long, text string, source string, size string"
ODD = [(1, None, None, "x"), (2, "", "a", "x"), (3, " \n\t ", "a", "x"), (None, "no id here", "b", "x"),
       (4, "same row", "b", "x"), (4, "same row", "b", "x")]


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


def components(codes: dict, bits: int) -> dict:
    """Smallest member reachable over links of at most ``bits`` bits, by brute force."""
    found = {}
    for start in sorted(codes):
        if start in found:
            continue
        todo, found[start] = [start], start
        while todo:
            x = todo.pop()
            for y in codes:
                if y not in found and bin((codes[x] ^ codes[y]) & (2 ** 64 - 1)).count("1") <= bits:
                    found[y] = start
                    todo.append(y)
    return found


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL", 8)  # so that the group of variants is cut into cells
    rng = random.Random(1)
    base = words(rng, 300).split()
    texts = [words(rng, 40) for _ in range(30)] + [" ".join(base)] * 3
    for _ in range(40):
        variant = list(base)
        variant[rng.randrange(300)] = "changed"
        texts.append(" ".join(variant))
    rows = [(i + 10, t, "a", "x") for i, t in enumerate(texts)] + ODD
    got = simhash.near_duplicates(spark, spark.createDataFrame(rows, DOCS), 3, 3).collect()
    assert len(got) == len(rows)
    codes = {i: simhash.text_fingerprint(t) for i, t, *_ in rows if i is not None}
    want = components(codes, 3)
    assert {r["doc_id"]: r["component_id"] for r in got if r["doc_id"] is not None} == want
    kept = simhash.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS))
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(want.values()))


def test_links_count_the_sign_bit():
    codes = np.array([5, 5 ^ -2 ** 63, 5 ^ -2 ** 63 ^ 3, 5 ^ -2 ** 63 ^ 63], np.int64)
    assert len(simhash.close_links(codes, 3)) == 2


def test_conversations_read_back_as_they_were(spark):
    marks = ["</s>[INST] ok [/INST]", "<\\/s> <<SYS>> a\\<s>", "<|end|> %0A", "", None, "plain\ntext </s"]
    rng = random.Random(2)
    rows = [(c, t, ("system" if t == 0 and c % 2 else ["user", "assistant"][t % 2]),
             rng.choice([*marks, words(rng, rng.choice([5, 60, 400]))])) for c in range(6) for t in range(25)]
    rows += [(7, None, None, "who?"), (7, 1, "odd\nrole%0A", "x"), (7, 1, "odd\nrole%0A", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(spark, turns, budget=300, history=60)
    assert windows.groupBy("conv_id").count().agg(F.max("count")).first()[0] > 3
    got = {r["conv_id"]: r for r in chat.read_back(windows).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1], r[2] or "", r[3] or ""))
        said = "".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in own)
        loss = "".join(t or "" for _, _, r, t in own if r == "assistant")
        assert got[conv]["n_turns"] == len(own)
        assert got[conv]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert got[conv]["loss_sha256"] == hashlib.sha256(loss.encode()).hexdigest()
    assert chat.read_back(chat.format_conversations(spark, turns.limit(0))).count() == 0


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    rows = [(i, words(rng, rng.randint(1, 900)), f"s{min(i % 9, 3)}", "x") for i in range(200)] + ODD
    docs = spark.createDataFrame(rows, DOCS)
    sizes, spans = mixing.mix_sources(spark, docs, block_words=32)
    by_source = {r["source_no"]: r for r in sizes.groupBy("source_no").agg(
        F.sum("size").alias("size"), F.first("target").alias("target")).collect()}
    taken = {r["source_no"]: r["taken"] for r in spans.groupBy("source_no").agg(F.sum("length").alias("taken")).collect()}
    assert sum(r["target"] for r in by_source.values()) == pytest.approx(sum(r["size"] for r in by_source.values()))
    for number, r in by_source.items():
        assert r["target"] <= 3 * r["size"] + 1e-6
        assert abs(taken.get(number, 0) - r["target"]) <= 64
    assert spans.groupBy("source_no", "at", "doc_id", "start", "cycle").count().where("count > 1").isEmpty()
    mixed = mixing.mixed_documents(spark, docs, block_words=32)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.count_words(F.col("text")))).first()[0] == pytest.approx(sum(taken.values()), abs=8)


@pytest.mark.parametrize("size", [1, 2, 1650, 4095, 4096])
def test_blocks_are_permuted_without_runs(spark, size):
    place = mixing.permuted(F.col("id"), F.lit(size), F.lit(5))
    order = [r[0] for r in spark.range(size).orderBy("id").select(place).collect()]
    assert sorted(order) == list(range(size))
    neighbours = sum(abs(a - b) == 1 for a, b in zip(order, order[1:]))
    assert size < 3 or neighbours < 12  # about two are expected
    first = [x for x in order[:size // 2] if x < size // 2]
    assert size < 3 or abs(len(first) / (size / 4) - 1) < 0.15


def test_stages_keep_columns_of_any_name(spark):
    names = "doc_id text source at cycle source_no spans shard row gone hash id text_hash size target place dropped_lines".split()
    rng = random.Random(4)
    line = words(rng, 45)
    docs = spark.createDataFrame([(i, f"{line}\n{words(rng, 30)}", *["kept"] * (len(names) - 2)) for i in range(6)], names)
    mixed = mixing.mixed_documents(spark, docs, block_words=16)
    cut = line_templates.drop_recurring_lines(spark, docs)
    assert mixed.columns == cut.columns == names
    assert {r["at"] + r["gone"] + r["row"] for r in mixed.union(cut.withColumn("dropped_lines", F.lit("x"))).collect()} == {"kept" * 3}
    assert sorted(r["dropped_lines"] for r in cut.collect()) == [0, 1, 1, 1, 1, 1]


def test_windows_keep_their_budget(spark):
    rng = random.Random(6)
    turns = [(c, t, "system" if t == 0 and c % 2 else rng.choice(["user", "assistant"]), words(rng, rng.choice([5, 40, 120, 180])))
             for c in range(12) for t in range(30)]
    windows = chat.format_conversations(spark, spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"),
                                        budget=400, history=120)
    for r in windows.collect():
        said = [len(t.split("\n", 1)[1].split()) + chat.MARK_TOKENS for t in r["formatted"].split(chat.CLOSE) if t]
        new = r["formatted"][r["new_from"]:].count(chat.CLOSE)
        system = said[0] if r["formatted"].startswith("<s>system") else 0
        assert sum(said) <= 400 or (len(said) - bool(system and len(said) > new) == new and system > 100)


def test_codes_search_is_exact(spark):
    rng = np.random.default_rng(4)
    codes = rng.integers(-2 ** 63, 2 ** 63, 400)
    codes[100:160] = codes[7]  # copies
    codes[160:220] = codes[7] ^ (1 << rng.integers(0, 63, 60))
    rows = [(i, int(c)) for i, c in enumerate(codes)] + [(5, int(codes[5])), (None, 3), (999, None)]
    got = hamming_search.nearest_codes(spark, spark.createDataFrame(rows, "id long, code long"), F.col("id") % 20 == 0, 10)
    found: dict = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["distance"], r["id"]))
    for q in range(0, 400, 20):
        near = np.bitwise_count((codes ^ codes[q]).view(np.uint64)).astype(int)
        assert found[q] == sorted((int(d), i) for i, d in enumerate(near) if i != q)[:10]


@pytest.mark.parametrize("codes, distance", [(50_000, 18), (600_000, 15), (6_000_000, 13)])
def test_code_search_compares_few_codes(codes, distance):
    """The nearest of evenly spread codes are found by looking up and comparing a small share of the index."""
    edges = hamming_search.segment_edges(codes, 10)
    widths = np.diff(edges)
    assert sum(widths) == 64
    looked_up = [(w, math.comb(w, r)) for i, w in enumerate(widths.tolist()) for r in range(w + 1) if len(widths) * r + i <= distance]
    assert sum(n for _, n in looked_up) < 3_000
    assert sum(n * codes / 2 ** w for w, n in looked_up) < codes / 3


def test_forest_finds_the_nearest(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 16))
    vectors[50:90] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (700, None), (800, [0.0] * 16), (900, [float("nan")] * 16), (1000, [None] * 16), (1100, [1.0, 2.0]), (3, vectors[3].tolist())]
    got = vector_forest.nearest_vectors(spark, spark.createDataFrame(rows, "id long, vector array<double>"),
                                        F.col("id") % 100 == 0, 10, search_least=1200)
    found: dict = {}
    for r in got.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["id"])
    assert set(found) == set(range(0, 600, 100))
    hits = 0
    for q, ids in found.items():
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        hits += len({i for _, i in sorted((d, i) for i, d in enumerate(far) if i != q)[:10]} & set(ids))
    assert hits >= 54


def test_rules_learn_shouting(spark):
    rng = random.Random(6)
    rows = [(i, t.upper() if i % 3 == 0 else t, int(i % 3 != 0)) for i, t in enumerate(words(rng, 50) for _ in range(300))]
    docs = spark.createDataFrame([*rows, (900, None, 1), (901, "", None)], "doc_id long, text string, label int")
    stats = quality_rules.text_statistics(F.col("text"))
    model = quality_rules.fit_rules(docs.where("doc_id % 2 = 0").select("label", *[c.alias(n) for n, c in stats.items()]), list(stats))
    scored = docs.select("doc_id", "label", quality_rules.score_text(model, F.col("text")).alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert all((r["score"] >= 0.5) == bool(r["label"]) for r in scored if r["doc_id"] < 900 and r["doc_id"] % 2)


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rng = Tokenizer.from_file(str(path)), random.Random(7)
    odd = "Don't STOP!? Ünïcode naïve… İstanbul é \x1c <|endoftext|>x 12,5 don’t ǅ ΑΣ. " * 3
    texts = [words(rng, rng.randint(1, 80)) for _ in range(60)] + [odd, "x" * 500, None, "", "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = packing.pack(spark, packing.token_pieces(docs, path.read_text(), 64), 64).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want = [(k, at, len(ids[at:at + 64]), zlib.crc32(ids[at:at + 64].tobytes())) for k, at in enumerate(range(0, len(ids), 64))]
        assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in got if r["doc_id"] == i) == want
    ends: dict = {}
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 64 and len(ends) <= -(-sum(ends.values()) // 64) + 1


def test_pipeline_sequences_hold_their_tokens(spark):
    from tokenizers import Tokenizer
    tokenizer, rng = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))), random.Random(11)
    texts = [words(rng, rng.randint(1, 80)) for _ in range(20)]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")  # one is drawn twice
    sequences: dict = {}
    for r in sorted(corpus_pipeline.pack_sequences(spark, docs, "").collect(), key=lambda r: (r["sequence_id"], r["offset"])):
        sequences.setdefault(r["sequence_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    found = sorted(" ".join(map(str, part)) for ids in sequences.values() for part in np.split(ids, np.flatnonzero(np.array(ids) == 1) + 1) if len(part))
    assert found == sorted(" ".join(map(str, [*tokenizer.encode(t, add_special_tokens=False).ids, 1])) for t in [*texts, texts[0]])


def test_recurring_lines_go_and_others_stay(spark):
    rng = random.Random(8)
    passage = words(rng, 60)
    changed = passage.split()
    changed[20] = "other"
    own = [words(rng, 30) for _ in range(6)]
    rows = [(1, f"{own[0]}\n{passage}"), (2, f"{own[1]}\n{passage}\n{own[2]}"), (3, f"{' '.join(changed)}\n{own[3]}"),
            (4, f"{own[4]}\nPage 12 of 30"), (5, f"{own[5]}\nPage 13 of 30"), (6, None), (7, ""), (8, f"{own[0][:40]} end")]
    rows += [(100 + i, f"{i} {i * 7} {i + 0.5}") for i in range(20)]  # rows of figures are no template
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark, docs).collect()}
    assert got == dict(rows) | {2: f"{own[1]}\n{own[2]}", 3: own[3]}
    whole = line_templates.drop_recurring_lines(spark, docs, copy_share=0.5)
    assert {r["doc_id"]: r["text"] for r in whole.collect()}[3] == rows[2][1]  # mostly a copy: left for deduplication


def test_passages_of_short_lines_go(spark):
    rng = random.Random(14)
    parts, own = [words(rng, n) for n in (9, 2, 8, 7, 9, 9, 8, 1)], [words(rng, 15) for _ in range(6)]
    passage = "\n\n".join(parts)
    rows = [(1, f"{own[0]}\n{passage}\n{own[1]}"), (2, f"{own[2]}\n{passage}\n{own[3]}"),
            (3, f"{parts[5]}\n{own[4]}\n{parts[2]}\n{own[5]}\n{parts[0]}")]  # the same lines, but no passage
    got = line_templates.drop_recurring_lines(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"].split() for r in got} == {i: t.split() for i, t in rows} | {2: f"{own[2]} {own[3]}".split()}


def test_leaves_hold_several_templates(spark):
    rng = random.Random(15)
    lines = ["one two three " + words(rng, 27) for _ in range(4)]  # same length and first words
    changed = [line.rsplit(" ", 2)[0] + " other end" for line in lines]
    rows = [(1, "\n".join(lines)), (2, "\n".join(["kept", *changed]))]
    got = line_templates.drop_recurring_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in got.collect()} == {1: rows[0][1], 2: "kept"}


def test_busy_leaves_join_all_lines_that_agree(spark, monkeypatch):
    rng = random.Random(16)
    tokens = [f"{a}{b}" for a in "abcdefgh" for b in "abcdefgh"]
    lines = [["one", "two", "three", *rng.choices(tokens, k=rng.choice([20, 21]))] for _ in range(150)]
    for line in rng.choices(lines, k=150):
        changed = list(line)
        for place in rng.sample(range(3, len(line)), rng.randint(1, 8)):
            changed[place] = "other"
        lines.append(changed)
    lines += [lines[0][:4], ["one", "two", "three"]]
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    parsed = line_templates.parse_lines(docs, 3).cache()
    got = {r["template"]: r["joined"] for r in line_templates.joined_templates(spark, parsed, 3, 0.7).collect()}
    rows = parsed.select("template", "marks").distinct().collect()
    near = {(a["template"], b["template"]) for a in rows for b in rows if a != b and len(a["marks"]) == len(b["marks"]) > 6
            and sum(x != y for x, y in zip(a["marks"], b["marks"])) <= (len(a["marks"]) - 3) * 0.3 + 1e-9}
    assert len(near) > 100 and got.keys() == {a for a, _ in near}
    assert all(got[a] == got[b] for a, b in near)
    monkeypatch.setattr(line_templates, "LEAF_LINES", 10)
    dropped = {r["doc_id"] for r in line_templates.drop_recurring_lines(spark, docs).where("dropped_lines > 0").collect()}
    keys = {r["doc_id"]: r["template"] for r in parsed.collect()}
    first: dict = {}
    for i in sorted(keys):
        first.setdefault(got.get(keys[i], keys[i]), i)
    assert dropped == {i for i in keys if first[got.get(keys[i], keys[i])] != i}


def test_copies_lose_the_same_lines(spark):
    rng = random.Random(12)
    long, short = [words(rng, 25) for _ in range(3)], [words(rng, 4) for _ in range(10)]
    banner, own = words(rng, 30), [words(rng, 12) for _ in range(2)]
    copied = "\n".join([*long, *short])
    pieces = [words(rng, 40) for _ in range(3)]
    rows = [(0, f"{banner}\n{own[0]}"), (1, copied), (2, copied), (3, f"{banner}\n{copied}\n{own[1]}"),
            *[(10 + i, f"{p}\n{words(rng, 40)}") for i, p in enumerate(pieces)], (20, "\n".join([*pieces, "the end"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(spark, docs, copy_share=0.7).collect()}
    # 3 loses the banner but nothing of the copy; 20 is put together from others and copies none of them
    assert got == dict(rows) | {3: f"{copied}\n{own[1]}", 20: "the end"}


def test_page_languages(spark):
    rng = random.Random(9)
    alphabets = {"aa": "abcde", "zz": "vwxyz"}
    samples = [("".join(rng.choices(alphabets[x] + " ", k=300)), x) for x in alphabets for _ in range(20)] + [(None, "aa"), ("x", None)]
    pages = [(i, f"http://{x}.example.com/p", f"<html lang='{x}'><p>{''.join(rng.choices(alphabets[x] + ' ', k=200))}</p>")
             for i, x in enumerate(["aa", "zz"] * 20)] + [(90, "http://zz.example.com/q", None), (91, None, None), (92, "?", "")]
    got = page_language.identify_languages(spark, spark.createDataFrame(pages, "page_id long, url string, html string"),
                                           spark.createDataFrame(samples, "text string, lang string"))
    found = {r["page_id"]: r["lang"] for r in got.collect()}
    assert len(found) == len(pages) and found[90] == "zz"
    assert all(found[i] == ["aa", "zz"][i % 2] for i in range(40))


def test_license_notices(spark):
    rng = random.Random(10)
    rows = [(1, f"{words(rng, 333)} Licensed under the Apache License,\nVersion 2.0. {words(rng, 200)}"), (2, words(rng, 500)),
            (3, "(Released under the MIT license)"), (4, "licensed under nothing"), (5, None), (6, "")]
    got = license_scan.find_licenses(spark, spark.createDataFrame([*rows, rows[2]], "doc_id long, text string"))
    assert {(r["doc_id"], r["license"], r["first_word"]) for r in got.collect()} == {(1, "Apache-2.0", 333), (3, "MIT", 0)}
    assert got.count() == 2


def test_short_notices_and_license_versions(spark):
    rng = random.Random(13)
    notices = {"All-Rights-Reserved": "All rights reserved.", "CC0-1.0": "CC0 1.0 Universal"}
    for name, kind, version in [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("AGPL-3.0", "Affero ", "3")]:
        notices[name] = (f"under the terms of the GNU {kind}General Public License as published by the Free Software Foundation; "
                         f"either version {version} of the License, or (at your option) any later version.")
    notices["MPL-2.0"] = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    rows = [(i, f"{words(rng, 50)} {text} {words(rng, 50)}") for i, text in enumerate(notices.values())]
    rows.append((len(rows), "This work is licensed under the GNU General Public License, version 2."))
    got = license_scan.find_licenses(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == list(enumerate([*notices, "GPL-2.0"]))


def test_identifiers_titles_and_borrowed_sentences(spark):
    rng = random.Random(18)
    notices = {
        "MPL-1.1": 'subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at",
        "MIT": "MIT License\n\nCopyright (c) 2020",
        "BSD-3-Clause": "BSD 3-Clause License",
        "BSL-1.0": "Distributed under the Boost Software License, Version 1.0.",
        "EPL-2.0": "made available under the terms of the Eclipse Public License 2.0",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
    }
    found = [*notices.items(), *((name, f"// SPDX-License-Identifier: {name}") for name in license_scan.NOTICES
                                 if name not in ("BSD", "All-Rights-Reserved"))]
    rows = [(i, f"{words(rng, 40)}\n{text}\n{words(rng, 40)}") for i, (_, text) in enumerate(found)]
    got = license_scan.find_licenses(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(i, name) for i, (name, _) in enumerate(found)]

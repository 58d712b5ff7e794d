"""Finding license notices in texts with MinHash over overlapping windows.

Windows a little longer than a notice are cut from the words of a text; their MinHash
values retrieve the notices they may hold, and the share of a notice's word shingles that
the window contains decides.  With one value per band and BANDS bands, a window that holds
a notice to the required share meets it with a probability above 0.999.
"""

from __future__ import annotations

from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE, BANDS = 5, 16

#: Common notices by the identifier of their license.  The titles of full license texts are
#: among them, with the date where they have one.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "MIT License Copyright (c)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0", "Boost Software License - Version 1.0"],
    "EPL-1.0": ["under the terms of the Eclipse Public License v1.0", "Eclipse Public License - v 1.0"],
    "EPL-2.0": ["under the terms of the Eclipse Public License 2.0", "Eclipse Public License - v 2.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "ISC": [
        "Released under the ISC License",
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "MPL-1.1": ["subject to the Mozilla Public License Version 1.1", "Mozilla Public License Version 1.1"],
    "MPL-2.0": [
        "subject to the terms of the Mozilla Public License, v. 2.0",
        "Licensed under the Mozilla Public License 2.0",
        "Mozilla Public License Version 2.0",
    ],
    "CC0-1.0": [
        "CC0 1.0 Universal",
        "Licensed under CC0 1.0",
        "has waived all copyright and related or neighboring rights to",
    ],
    "All-Rights-Reserved": ["All rights reserved"],
}
NOTICES |= {name: [
    f"This work is licensed under the GNU {kind}General Public License, version {version}",
    f"under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, either "
    f"version {version} of the License",
    f"under the terms of the GNU {kind}General Public License version {version} as published by the Free Software Foundation",
    f"GNU {kind}General Public License Version {version}, {date}",
] for name, kind, version, date in [
    ("GPL-2.0", "", "2", "June 1991"),
    ("GPL-3.0", "", "3", "29 June 2007"),
    ("LGPL-2.0", "Library ", "2", "June 1991"),
    ("LGPL-2.1", "Lesser ", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser ", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero ", "3", "19 November 2007"),
]}
NOTICES |= {f"CC-{short}-4.0": [
    f"Licensed under CC {short} 4.0",
    f"licensed under a Creative Commons {full} 4.0 International License",
    f"Creative Commons {full} 4.0 International Public License",
] for short, full in [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]}
# source files name their license by its identifier
NOTICES = {name: texts if name in ("BSD", "All-Rights-Reserved") else [*texts, f"SPDX-License-Identifier: {name}"]
           for name, texts in NOTICES.items()}


def plain_words(text: Column) -> Column:
    """Lower-case letters and digits of a text as an array of words."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def shingles(words: Column, length: int | Column = SHINGLE) -> Column:
    """Hashes of all runs of ``length`` words; fewer words are one shingle."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, length)))


def runs(words: list[str]) -> set[tuple[str, ...]]:
    """A notice's distinct shingles as words."""
    return {tuple(words[i:i + SHINGLE]) for i in range(max(len(words) - SHINGLE + 1, 1))}


def needed_share(words: list[str], others: list[list[str]], share: float) -> float:
    """The share of a notice's shingles that tells it from the notices of other licenses.

    Versions of a license often differ in one word, so that most of a notice is in the next.
    """
    own = runs(words)
    common = max((len(own & runs(other)) for other in others), default=0)
    return max(share, min(common + 1, len(own)) / len(own)) if common >= share * len(own) else share


def band_values(hashes: Column) -> Column:
    """One row per band: its number and the least of the shingles' values in it."""
    def least(band: int) -> Column:
        return F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(band))))
    return F.posexplode(F.array(*map(least, range(BANDS)))).alias("band", "least")


def anchors(words: list[str], share: float) -> set[str]:
    """Words of which any text that holds ``share`` of a notice's shingles has at least one.

    Long words are rare ones, so they are taken first.
    """
    found = [set(run) for run in runs(words)]
    chosen: set[str] = set()
    for word in sorted(set(words), key=lambda w: (-len(w), w)):
        if sum(not run & chosen for run in found) < share * len(found):
            break
        chosen.add(word)
    return chosen


def find_licenses(spark: SparkSession, docs: DataFrame, notices: dict[str, list[str]] = NOTICES,
                  share: float = 0.8) -> DataFrame:
    """License notices in whole texts: one row per document and license found.

    Returns ``doc_id``, ``license``, ``contained`` (largest share of a notice's shingles
    found in one place) and ``first_word`` (where that license first appears, counted in
    plain words from 0).  Texts that are null, empty or without a notice give no row;
    repeated rows give one.  A notice under SHINGLE words is looked for as a whole, and one
    that resembles another license's has to match beyond what they have in common.
    ``notices`` is a short list and is sent to all tasks.
    """
    listed = spark.createDataFrame([(name, text) for name, texts in notices.items() for text in texts],
                                   "license string, notice string")
    listed = listed.select("license", "notice", plain_words(F.col("notice")).alias("notice_words"))
    rows = listed.collect()
    # a window class serves notices of nearly the same length
    classes = {r["notice"]: ceil(1.25 ** ceil(log(len(r["notice_words"]), 1.25))) for r in rows}
    rare = {width: sorted(set().union(*(anchors(r["notice_words"], share) for r in rows if classes[r["notice"]] == width)))
            for width in set(classes.values())}
    # notices under SHINGLE words have a class for each length
    lengths = {classes[r["notice"]]: min(len(r["notice_words"]), SHINGLE) for r in rows}
    known = spark.createDataFrame([(r["license"], r["notice"], r["notice_words"], classes[r["notice"]], needed_share(
        r["notice_words"], [x["notice_words"] for x in rows if x["license"] != r["license"]], share)) for r in rows],
        "license string, notice string, notice_words array<string>, width int, needed double")
    templates = known.withColumn("notice_shingles", F.array_distinct(
        shingles(F.col("notice_words"), F.least(F.size("notice_words"), F.lit(SHINGLE)))))
    bands = templates.select("license", "notice", "width", "needed", "notice_shingles", band_values(F.col("notice_shingles")))

    lower = F.lower("text")
    any_rare = F.lit(False)
    for word in sorted(set().union(*rare.values())):
        any_rare |= F.contains("lower", F.lit(word))
    words = (docs.select("doc_id", lower.alias("lower")).where(any_rare)
             .select("doc_id", plain_words(F.col("lower")).alias("words")))

    def windows(width: int) -> Column:
        """Windows of one class that hold one of its rare words."""
        step = max(1, width // 4)
        hits = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare[width]), i)), lambda i: i.isNotNull())
        # all window numbers whose words include a hit
        numbers = F.flatten(F.transform(hits, lambda i: F.sequence(
            F.greatest(F.ceil((i - width - step + 1) / step), F.lit(0)).cast("int"), F.floor(i / step).cast("int"))))
        return F.transform(F.array_distinct(numbers), lambda n: F.struct(
            F.lit(width).alias("width"), (n * step).alias("start"),
            F.slice("words", n * step + 1, width + step).alias("part")))

    cut = words.select("doc_id", F.explode(F.flatten(F.array(*[windows(w) for w in sorted(rare)]))).alias("w"))
    length = F.lit(SHINGLE)
    for width, words_in in lengths.items():
        if words_in < SHINGLE:
            length = F.when(F.col("w.width") == width, words_in).otherwise(length)
    hashed = cut.select("doc_id", "w.width", "w.start", shingles(F.col("w.part"), length).alias("hashes"))
    met = (hashed.select("*", band_values(F.col("hashes"))).join(F.broadcast(bands), ["width", "band", "least"])
           .withColumn("contained", F.size(F.array_intersect("notice_shingles", "hashes")) / F.size("notice_shingles"))
           .where(F.col("contained") >= F.col("needed")))
    first = F.array_position(F.transform("hashes", lambda h: F.array_contains("notice_shingles", h)), True) - 1
    return met.groupBy("doc_id", "license").agg(F.max("contained").alias("contained"),
                                                F.min(F.col("start") + first).alias("first_word"))


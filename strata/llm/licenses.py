"""Licences of files, from notices and licence texts in them and from licence files above them.

A file can name its licence in an SPDX tag, hold a licence's text or standard
header, or say it in one line. Texts, headers and lines are compared with
references by the cosine of TF-IDF term weights. A file without a notice of its
own takes over the licence of the nearest folder above it that holds a licence
file.
"""

from __future__ import annotations

import math
import pkgutil
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored

# Usual one-line notices and titles of common licences, by SPDX identifier.
NOTICES = {
    "AGPL-3.0": ("GNU Affero General Public License", "Licensed under the GNU Affero General Public License, version 3"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "BSD-3-Clause": ("Governed by a BSD-style license", "BSD 3-Clause License"),
    "CC-BY-4.0": ("Licensed under a Creative Commons Attribution 4.0 International License", "Creative Commons Attribution 4.0 International Public License"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    "CC0-1.0": ("Dedicated to the public domain under CC0 1.0 Universal", "CC0 1.0 Universal"),
    "GPL-1.0-or-later": ("GNU General Public License", "Licensed under the GNU General Public License"),
    "GPL-2.0": ("Licensed under the GNU General Public License, version 2", "GNU General Public License v2.0"),
    "GPL-3.0": ("Licensed under the GNU General Public License, version 3", "GNU General Public License v3.0"),
    "ISC": ("ISC License",),
    "LGPL-2.0-or-later": ("GNU Lesser General Public License", "Licensed under the GNU Lesser General Public License"),
    "LGPL-3.0": ("Licensed under the GNU Lesser General Public License, version 3",),
    "MIT": ("Released under the MIT License", "MIT License", "The MIT License (MIT)"),
    "MPL-2.0": ("Subject to the Mozilla Public License, version 2.0", "Mozilla Public License Version 2.0"),
}

_GNU = "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."

# Standard headers of source files and titles that span lines.
HEADERS = [
    ("AGPL-3.0", _GNU.format("Affero General Public License", "3")),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-2.0", _GNU.format("General Public License", "2")),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0", _GNU.format("General Public License", "3")),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0", _GNU.format("Lesser General Public License", "3")),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
]

# Licences whose full text lies in the folder licence_texts.
FULL_TEXTS = ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0")

LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
_TERM = "[a-z0-9]+"
# Every notice says one of these, and so does every licence text, also with any one word missing.
# A lone "mit" is also a German word.
_NAMING = (
    r"(?i)(?<![a-z0-9])(?:licen[cs]|public domain|cc0|cc by|(?:general|mozilla)[^a-z0-9]+public"
    r"|redistributions?[^a-z0-9]+(?:and|of|in)|permission[^a-z0-9]+(?:to|is|notice))"
)
_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
_TAG = rf"SPDX-License-Identifier:[ \t]*({_ID}(?: +(?:AND|OR|WITH) +{_ID})*)"


def reference_texts() -> list[tuple[str, str]]:
    """(licence, text) of every standard header and full licence text."""
    return HEADERS + [(name, pkgutil.get_data("strata.llm", f"licence_texts/{name}.txt").decode()) for name in FULL_TEXTS]


def _rank_text(number: str) -> Column:
    """1 for full licence texts, 2 for headers and titles, by their number in ``reference_texts``."""
    return F.when(F.col(number) < len(HEADERS), 2).otherwise(1)


def notice_weights(notices: list[tuple[str, str]]) -> tuple[list[dict[str, float]], dict[str, float], float]:
    """Unit TF-IDF vectors of (licence, text) pairs, the weight of each known term, and that of any other term.

    A term weighs more the fewer licences use it, as that tells them apart. How
    rare it is in the files does not: "mit" is a common German word, so "License"
    alone would come out as the MIT License. Terms that no notice has are
    ordinary words around it and weigh least.
    """
    counts = [Counter(re.findall(_TERM, text.lower())) for _, text in notices]
    found = Counter(term for term, _ in {(term, name) for (name, _), terms in zip(notices, counts) for term in terms})
    licences = len({name for name, _ in notices})
    weight = {term: math.log((1 + licences) / (1 + n)) + 1 for term, n in found.items()}
    vectors = []
    for terms in counts:
        norm = math.sqrt(sum((n * weight[t]) ** 2 for t, n in terms.items()))
        vectors.append({t: n * weight[t] / norm for t, n in terms.items()})
    return vectors, weight, 1.0


def marker_terms(vectors: list[dict[str, float]], weight: dict[str, float], threshold: float) -> list[str]:
    """Terms of which a line must hold one to reach ``threshold`` with any notice.

    By the Cauchy-Schwarz inequality, a line's cosine with a notice is at most
    the length of the notice's vector over the terms they share. So as many
    terms of each notice are taken as leave less than the threshold: those that
    fewest notices share first, and the longest of them, as ordinary text is
    least likely to hold these.
    """
    markers = set()
    for terms in vectors:
        left = 1.0
        for term in sorted(terms, key=lambda t: (-weight[t], -len(t), t)):
            if left < threshold**2:
                break
            markers.add(term)
            left -= terms[term] ** 2
    return sorted(markers)


def _find_lines(files: DataFrame, notices: dict[str, tuple[str, ...]], threshold: float) -> DataFrame:
    """(key, rank, minus, line, license) of each line that is tagged or like a one-line notice."""
    pairs = [(name, text) for name, texts in notices.items() for text in texts]
    if odd := [text for _, text in pairs if not re.search(_NAMING, text)]:
        raise ValueError(f"notices that do not name a licence: {odd}")
    vectors, weight, other = notice_weights(pairs)
    marker = rf"(?i)(?<![a-z0-9])({'|'.join(marker_terms(vectors, weight, threshold))})(?![a-z0-9])"
    lines = (
        files.select("key", F.xxhash64("text").alias("copy"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
        .where(F.col("content").rlike(_NAMING))
    )
    tag = F.regexp_extract("content", _TAG, 1)
    tagged = lines.where(tag != "").select("key", F.lit(0).alias("rank"), F.lit(-1.0).alias("minus"), "line", tag.alias("license"))
    terms = lines.where(F.col("content").rlike(marker)).select("key", "copy", "line", F.explode(F.regexp_extract_all(F.lower("content"), F.lit(f"({_TERM})"), F.lit(1))).alias("term"))
    counted = terms.groupBy("key", "copy", "line", "term").agg(F.count(F.lit(1)).alias("n"))
    known = F.broadcast(files.sparkSession.createDataFrame(list(weight.items()), "term string, weight double"))
    weighed = counted.join(known, "term", "left").withColumn("value", F.col("n") * F.coalesce("weight", F.lit(other)))
    # one column per notice: the reference notices are a short, fixed list
    shares = [F.create_map(*(F.lit(x) for item in v.items() for x in item)) for v in vectors]
    dots = [F.sum(F.col("value") * F.coalesce(share[F.col("term")], F.lit(0.0))).alias(f"dot{i}") for i, share in enumerate(shares)]
    scored = weighed.groupBy("key", "copy", "line").agg(F.sum(F.col("value") ** 2).alias("square"), *dots)
    best = F.array_min(F.array(*(F.struct((-F.col(f"dot{i}") / F.sqrt("square")).alias("minus"), F.lit(name).alias("license")) for i, (name, _) in enumerate(pairs))))
    like = scored.select("key", F.lit(3).alias("rank"), best["minus"].alias("minus"), "line", best["license"].alias("license"))
    return tagged.union(like.where(-F.col("minus") >= threshold))


def anchor_terms(texts: list[tuple[str, str]], weight: dict[str, float], count: int = 8) -> dict[str, list[tuple[int, int]]]:
    """Terms that place a text within a file: for each, (text number, position) of the texts it is an anchor of.

    A text's anchors stand in it once. Those that fewest licences use come
    first, then the longest, as ordinary text is least likely to hold them.
    """
    places: dict[str, list[tuple[int, int]]] = {}
    for number, (_, text) in enumerate(texts):
        words = re.findall(_TERM, text.lower())
        once = [t for t, n in Counter(words).items() if n == 1]
        for term in sorted(once, key=lambda t: (-weight[t], -len(t), t))[:count]:
            places.setdefault(term, []).append((number, words.index(term)))
    return places


def _find_texts(files: DataFrame, threshold: float) -> DataFrame:
    """(key, rank, minus, line, license) of each passage that is like a licence text or header.

    Every anchor term in a file says where a reference text would start if the
    term had its place in it. The passage from there, as long as the reference
    text, is compared with it. So a text is found however it is wrapped or
    commented, and with words changed, added or missing anywhere.
    """
    texts = reference_texts()
    vectors, weight, other = notice_weights(texts)
    anchors = F.create_map(*(
        c for term, places in anchor_terms(texts, weight).items()
        for c in (F.lit(term), F.array(*(F.struct(F.lit(number).alias("of"), F.lit(at).alias("at")) for number, at in places)))
    ))
    sizes = F.array(*(F.lit(len(re.findall(_TERM, text.lower()))) for _, text in texts))
    in_line = lambda content, line: F.transform(F.regexp_extract_all(content, F.lit(f"({_TERM})"), F.lit(1)), lambda t: F.struct(t.alias("term"), line.alias("line")))
    words = files.select("key", F.xxhash64("text").alias("copy"), F.flatten(F.transform(F.split(F.lower("text"), "\n"), in_line)).alias("words"))
    starts = F.transform("words", lambda w, i: F.transform(anchors[w["term"]], lambda a: F.struct(a["of"].alias("of"), F.greatest(i - a["at"], F.lit(0)).alias("start"))))
    placed = words.withColumn("starts", F.array_distinct(F.flatten(F.array_compact(starts)))).where(F.size("starts") > 0)
    cut = lambda s: F.struct(s["of"].alias("of"), s["start"].alias("start"), F.slice("words", s["start"] + 1, sizes[s["of"]]).alias("words"))
    passages = placed.select("key", "copy", F.explode(F.transform("starts", cut)).alias("cut")).select("key", "copy", "cut.*")
    terms = passages.select("key", "copy", "of", "start", F.col("words")[0]["line"].alias("line"), F.explode("words.term").alias("term"))
    counted = terms.groupBy("key", "copy", "of", "start", "line", "term").agg(F.count(F.lit(1)).alias("n"))
    spark = files.sparkSession
    known = F.broadcast(spark.createDataFrame(list(weight.items()), "term string, weight double"))
    shares = F.broadcast(spark.createDataFrame([(i, t, x) for i, v in enumerate(vectors) for t, x in v.items()], "of int, term string, share double"))
    value = F.col("n") * F.coalesce("weight", F.lit(other))
    scored = (
        counted.join(known, "term", "left").join(shares, ["of", "term"], "left").groupBy("key", "copy", "of", "start", "line")
        .agg((-F.sum(value * F.coalesce("share", F.lit(0.0))) / F.sqrt(F.sum(value**2))).alias("minus"))
    )
    names = F.array(*(F.lit(name) for name, _ in texts))
    return scored.where(-F.col("minus") >= threshold).select("key", _rank_text("of").alias("rank"), "minus", "line", names[F.col("of")].alias("license"))


def find_notices(files: DataFrame, key: str, text: str, notices: dict[str, tuple[str, ...]] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """(key, license, similarity, line) of the best notice in each text that has one.

    The whole text counts. An SPDX tag wins, with its expression as it stands,
    then a full licence text, then a header or title, then a line like one of ``notices``. Among
    equals the most similar wins, then the first line, then the alphabet. Rows
    that share a key share one result.
    """
    # stored, so that only one search reads all texts
    rows = stored(files.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").rlike(_NAMING)), "licence-words")
    found = _find_lines(rows, notices, threshold).union(_find_texts(rows, threshold))
    # rounded, so that the order of a sum does not decide between equal notices
    best = F.min(F.struct("rank", F.round("minus", 9).alias("minus"), "line", "license")).alias("best")
    return found.groupBy("key").agg(best).select(F.col("key").alias(key), "best.license", (-F.col("best.minus")).alias("similarity"), "best.line")


def _folder(path: Column) -> Column:
    """The folder of a path without its last part; the root folder is empty."""
    return F.regexp_replace(path, "(^|/)[^/]*$", "")


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text", notices: dict[str, tuple[str, ...]] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """(path, license, similarity, source) for every file.

    ``source`` is the file whose notice holds: the file itself, or the licence
    file of the nearest folder at or above it. Of several licence files in one
    folder the most similar notice holds, then the first name. Files that no
    notice reaches have nulls, and so have rows with a null path. Rows that
    repeat a path count as one file.
    """
    own = find_notices(files.where(F.col(path).isNotNull()).select(F.col(path).alias("path"), F.col(text).alias("text")), "path", "text", notices, threshold)
    named = own.where(F.col("path").rlike(LICENCE_FILE))
    folders = named.groupBy(_folder(F.col("path")).alias("folder")).agg(
        F.min(F.struct((-F.col("similarity")).alias("minus"), F.col("path").alias("source"), "license")).alias("from")
    )
    paths = files.select(F.col(path).alias("path"))
    # every folder is looked up once, however many files it holds
    places = paths.where("path is not null").select(_folder(F.col("path")).alias("place")).distinct()
    parts = F.split("place", "/")
    above = F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("folder")
    nearest = (
        places.select("place", above).join(folders, "folder")
        .groupBy("place").agg(F.max_by("from", F.char_length("folder")).alias("from"))
    )
    held = paths.join(own.select("path", "license", "similarity"), "path", "left").withColumn("place", _folder(F.col("path")))
    return held.join(nearest, "place", "left").select(
        F.col("path").alias(path),
        F.coalesce("license", "from.license").alias("license"),
        F.coalesce("similarity", -F.col("from.minus")).alias("similarity"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("from.source")).alias("source"),
    )

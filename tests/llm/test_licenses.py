"""Licence notices and inheritance on made-up files."""

import math
import re
import textwrap
from collections import Counter

from strata.llm.licenses import HEADERS, NOTICES, find_notices, notice_weights, reference_texts, scan_licenses


def test_notices_and_nearest_folder(spark):
    files = [
        ("a/LICENSE", "Some words\nReleased under the MIT License."),
        ("a/x.txt", "no notice here"),
        ("a/b/y.txt", "deep file"),
        ("a/b/COPYING.md", "# This work is licensed under the GNU General Public License, version 3."),
        ("a/b/z.txt", "text\n" * 5000 + "// Licensed under the Apache License, Version 2.0."),
        ("c/w.txt", "the license to under of version"),
        ("c/v.txt", None),
        ("root.txt", ""),
        (None, "Released under the MIT License."),
        ("a/x.txt", "no notice here"),
    ]
    got = [tuple(r) for r in scan_licenses(spark.createDataFrame(files, "path string, text string").selectExpr("*", "1 AS license", "2 AS source")).select("path", "license", "source").collect()]
    assert len(got) == len(files)
    assert dict((p, (l, s)) for p, l, s in got) == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/x.txt": ("MIT", "a/LICENSE"),
        "a/b/y.txt": ("GPL-3.0", "a/b/COPYING.md"),
        "a/b/COPYING.md": ("GPL-3.0", "a/b/COPYING.md"),
        "a/b/z.txt": ("Apache-2.0", "a/b/z.txt"),
        "c/w.txt": (None, None),
        "c/v.txt": (None, None),
        "root.txt": (None, None),
        None: (None, None),
    }


def test_similarity_is_the_cosine(spark):
    rows = find_notices(spark.createDataFrame([(1, "Released under the MIT License"), (2, "MIT License text")], "k int, text string"), "k", "text", threshold=0.3).collect()
    by_key = {r["k"]: r["similarity"] for r in rows}
    assert abs(by_key[1] - 1) < 1e-9 and 0.3 < by_key[2] < 1


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "path string, text string")).count() == 0


def test_texts_headers_titles_and_tags(spark):
    """Licence texts as they stand in files, wrapped and commented, after made-up words."""
    comment = lambda text, width: "\n".join(["int before;", *(f" * {line}" for line in textwrap.wrap(text, width)), "int main() {}"])
    cases = [(name, "Copyright (c) 2020 Some One\n\n" + text) for name, text in reference_texts()]
    cases += [(name, comment(text, 50)) for name, text in HEADERS]
    cases += [(name, text.upper()) for name, texts in NOTICES.items() for text in texts]
    cases += [("MIT", "# SPDX-License-Identifier: MIT"), ("Apache-2.0", "/* SPDX-License-Identifier: Apache-2.0 */"), ("MIT OR Zlib", "// SPDX-License-Identifier: MIT OR Zlib")]
    cases += [(None, "mit"), (None, "License"), (None, "Ein Text mit\nLicense"), (None, "Permission is hereby granted, free of charge, to any person who asks for cake")]
    files = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "k int, text string")
    got = {r["k"]: r for r in find_notices(files, "k", "text").collect()}
    assert [(got[i]["license"] if i in got else None, text[:60]) for i, (_, text) in enumerate(cases)] == [(name, text[:60]) for name, text in cases]
    assert got[len(reference_texts())]["line"] == 1


def test_full_text_is_inherited(spark):
    text = dict(reference_texts())["MIT"]
    files = spark.createDataFrame([("a/LICENSE", "Copyright Some One\n\n" + text), ("a/b/x.c", "int x;")], "path string, text string")
    assert {r["path"]: r["license"] for r in scan_licenses(files).collect()} == {"a/LICENSE": "MIT", "a/b/x.c": "MIT"}


def test_changed_texts_match_a_plain_comparison(spark):
    """Every reference text with one word left out, against the cosine with all of them."""
    texts = reference_texts()
    vectors, weight, other = notice_weights(texts)

    def best(text):
        terms = {t: n * weight.get(t, other) for t, n in Counter(re.findall("[a-z0-9]+", text.lower())).items()}
        norm = math.sqrt(sum(x * x for x in terms.values()))
        return max(sum(x * v.get(t, 0) for t, x in terms.items()) / norm for v in vectors)

    files = []
    for i, (name, text) in enumerate(texts):
        words = text.split()
        left_out = range(len(words)) if len(words) < 60 else [*range(12), len(words) // 2, len(words) - 1]
        files += [(f"{i}-{at}", name, " ".join(words[:at] + words[at + 1 :])) for at in left_out]
    found = {r["key"]: r for r in find_notices(spark.createDataFrame(files, "key string, name string, text string"), "key", "text").collect()}
    missed = [(key, text[:80]) for key, _, text in files if key not in found]
    assert missed == []
    # an identical text may stand in a second passage, so the similarity can only be higher
    low = [(key, found[key]["license"], found[key]["similarity"], best(text)) for key, _, text in files if found[key]["similarity"] < best(text) - 0.02]
    assert low == []
    wrong = [(key, name, found[key]["license"]) for key, name, text in files if len(text.split()) > 60 and found[key]["license"] != name]
    assert wrong == []

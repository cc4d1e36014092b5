"""SimHash groups against all-pairs comparison of fingerprints computed word by word."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from strata.llm.simhash import fingerprint_links, near_duplicates, text_fingerprint


def _fingerprint(text, n=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i : i + n]) for i in range(max(len(words) - n + 1, 1))]
    hashes = [xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(items, close):
    root = {x: x for x in items}
    find = lambda x: x if root[x] == x else find(root[x])
    for a, b in combinations(items, 2):
        if close(a, b):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
    return {x: find(x) for x in items}


def test_groups_match_all_pairs(spark):
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = " ".join(draw.choices(words, k=900))  # made-up text and copies with few words changed
    texts = [base, base.upper(), "", None, " \n", "one", "one two", "É one  two\tthree", base.replace("w17 ", "x "), base + " tail"]
    texts += [" ".join(draw.choices(words, k=60)) for _ in range(20)] + [base[: -draw.randrange(1, 60)] for _ in range(10)]
    docs = spark.createDataFrame(list(enumerate(texts, 5)), "doc_id long, text string").selectExpr("*", "1 AS component_id", "2 AS fingerprint")
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    prints = {i: _fingerprint(t) for i, t in enumerate(texts, 5)}
    assert {i: r["fingerprint"] % (1 << 64) for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == _groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)


@pytest.mark.parametrize("bits", [1, 2, 3])
def test_links_connect_what_is_in_range(spark, bits):
    draw = random.Random(bits)
    centres = [draw.getrandbits(63) for _ in range(4)]
    values = sorted({c ^ sum(1 << draw.randrange(63) for _ in range(draw.randrange(4))) for c in centres for _ in range(25)})
    links = fingerprint_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), bits).collect()
    near = {frozenset((a, b)) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= bits}
    found = {frozenset(r) for r in links}
    assert found <= near
    assert _groups(values, lambda a, b: frozenset((a, b)) in found) == _groups(values, lambda a, b: frozenset((a, b)) in near)


def test_empty_table_and_long_text(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    long = "a b c d " * 60_000
    assert text_fingerprint(long, 3) % (1 << 64) == _fingerprint(long)

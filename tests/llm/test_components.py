"""Connected components against a plain union-find on made-up graphs."""

import random

from strata.llm.components import connected_components


def _by_hand(links):
    root = {}
    find = lambda x: x if root.setdefault(x, x) == x else find(root[x])
    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in root}


def test_chain_star_and_random_links(spark):
    draw = random.Random(3)
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 160)]
    loose = [(draw.randrange(200, 300), draw.randrange(200, 300)) for _ in range(60)]
    links = chain + star + loose + [(7, 7), (1, 0), (0, 1)]
    got = connected_components(spark.createDataFrame(links, "x long, y long"))
    rows = [tuple(r) for r in got.collect()]
    want = {x: c for x, c in _by_hand([x for x in links if x[0] != x[1]]).items()}
    assert dict(rows) == want and len(rows) == len(want)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([(1, 1), (None, 2)], "x long, y long")).count() == 0

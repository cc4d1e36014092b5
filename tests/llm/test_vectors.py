"""Nearest neighbours and near-duplicate vectors against brute force."""

import numpy as np
import pytest

from strata.llm.nearest import nearest_neighbours
from strata.llm.similar_vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component_id int, score int"


def _rows(seed, n=300, dims=20, labels=3):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(12, dims))
    vectors = (centres[draw.integers(0, 12, n)] + draw.normal(scale=0.12, size=(n, dims))).astype(np.float32)
    vectors[50:60] = vectors[49]  # repeated vectors
    rows = [(i, v.tolist(), int(draw.integers(0, labels)), 0, 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * dims, [float("nan")] * dims, [float("inf")] + [1.0] * (dims - 1), [1.0] * (dims - 1) + [None]]
    rows += [(1000 + i, v, 1, 0, 0) for i, v in enumerate(odd)]
    return rows + [(1100, vectors[0].tolist(), None, 0, 0), (1101, [1.0, 2.0], 1, 0, 0), (1102, [2.0, 4.0], 1, 0, 0)]


def _usable(vector):
    return vector and None not in vector and np.isfinite(vector).all() and np.any(vector)


@pytest.mark.parametrize("blocks", [(1024, 8192), (4, 50)])
def test_neighbours_match_brute_force(spark, blocks):
    rows = _rows(1)
    got = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), "vec_id % 10 = 0", 10, query_block=blocks[0], candidate_block=blocks[1]).collect()
    good = {r[0]: np.array(r[1], np.float64) for r in rows if _usable(r[1])}
    want = {}
    for q in (i for i in good if i % 10 == 0):
        near = sorted((float(np.linalg.norm(v - good[q])), i) for i, v in good.items() if i != q and len(v) == len(good[q]))[:10]
        want.update({(q, rank): (i, d) for rank, (d, i) in enumerate(near, 1)})
    assert {(r["query_id"], r["rank"]): r["vec_id"] for r in got} == {k: i for k, (i, _) in want.items()}
    assert all(abs(r["score"] - want[r["query_id"], r["rank"]][1]) < 1e-9 for r in got)


@pytest.mark.parametrize("block", [4096, 20])
def test_similar_vectors_match_brute_force(spark, block):
    rows = _rows(2)
    got = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), 0.98, block=block).collect()}
    good = {r[0]: (r[2], np.array(r[1], np.float64)) for r in rows if _usable(r[1]) and r[2] is not None}
    links = {r[0]: set() for r in rows}
    for i, (a_label, a) in good.items():
        for j, (b_label, b) in good.items():
            if i < j and a_label == b_label and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                links[i].add(j), links[j].add(i)
    def reachable(i):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        return min(seen)
    assert sum(map(len, links.values())) > 50
    assert {i: (r["n_links"], r["component_id"], r["kept"]) for i, r in got.items()} == {i: (len(links[i]), reachable(i), reachable(i) == i) for i in links}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(none, "vec_id % 10 = 0").count() == 0
    assert near_duplicate_vectors(none).count() == 0

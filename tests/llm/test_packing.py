"""Packed sequences hold every byte once and waste little."""

import random

import numpy as np

from strata.llm.packing import best_fit, cut_text, pack_sequences, pack_token_ids


def test_every_byte_is_packed_once(spark):
    draw = random.Random(1)
    texts = [None, "", "é" * 700, "x" * 2000, "same", "same"] + ["ab c" * draw.randrange(1, 120) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS used", "3 AS `group`")
    rows = pack_sequences(docs, lengths=(128, 256, 512), group_bytes=20_000).collect()
    seen = {}
    for row in rows:
        data, at = row["text"].encode(), 0
        assert row["used"] == len(data) <= row["capacity"] and (row["capacity"] == 128 or row["used"] > row["capacity"] // 2)
        for doc, start, size in zip(row["doc_ids"], row["starts"], row["sizes"]):
            seen.setdefault(doc, {})[start] = data[at : at + size].decode()
            assert data[at + size : at + size + 1] == b"\n"
            at += size + 1
        assert at == len(data)
    assert {d: "".join(p[s] for s in sorted(p)) for d, p in seen.items()} == {i: t for i, t in enumerate(texts) if t}
    assert sum(r["used"] for r in rows) > 0.9 * sum(r["capacity"] for r in rows)
    assert len({r["sequence_id"] for r in rows}) == len(rows)


def test_every_token_is_packed_once(spark):
    draw = random.Random(2)
    lists = [None, [], [7], [7], [None, 3], list(range(1, 1000))] + [[draw.randrange(1, 99) for _ in range(draw.randrange(1, 300))] for _ in range(200)]
    encoded = spark.createDataFrame(list(enumerate(lists)), "doc_id long, ids array<int>").selectExpr("*", "1 AS start", "'x' AS tokens", "3 AS `group`")
    rows = pack_token_ids(encoded, separator=0, lengths=(128, 256, 512), group_tokens=5000).collect()
    seen = {}
    for row in rows:
        assert row["used"] == len(row["tokens"]) <= row["capacity"]
        at = 0
        for doc, start, size in zip(row["doc_ids"], row["starts"], row["sizes"]):
            seen.setdefault(doc, {})[start] = row["tokens"][at : at + size]
            assert row["tokens"][at + size] == 0
            at += size + 1
        assert at == row["used"]
    found = {d: [t for s in sorted(p) for t in p[s]] for d, p in seen.items()}
    assert found == {i: [t for t in ids if t is not None] for i, ids in enumerate(lists) if ids}
    assert sum(r["used"] for r in rows) > 0.9 * sum(r["capacity"] for r in rows)


def test_no_tokens(spark):
    assert pack_token_ids(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>"), separator=0).count() == 0


def test_pieces_take_the_fullest_room():
    bins, lengths = best_fit(np.array([60, 50, 40, 30, 10]), (64, 128), cost=lambda n: n + 1)
    assert all(np.bincount(bins, [60, 50, 40, 30, 10]) <= lengths)
    assert sum(lengths) == 256


def test_cut_text_keeps_characters():
    assert "".join(t for _, t in cut_text("aé東😀" * 50, 7)) == "aé東😀" * 50


def test_empty_table(spark):
    assert pack_sequences(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Shares, stability and numbering of rendezvous shards."""

from zlib import crc32

import pytest

from strata.llm.sharding import assign_shards, number_slots, rendezvous_shard


def test_a_new_shard_only_takes_rows(spark):
    texts = [None, "", "é", "x" * 50]
    docs = spark.range(6000).selectExpr("id AS doc_id", f"element_at(array({', '.join('NULL' if t is None else repr(t) for t in texts)}), int(id % 4) + 1) AS text", "'x' AS shard", "1 AS size")
    rows = assign_shards(docs, weights=[1.0, 1.0, 2.0]).collect()
    assert all(r["grown_shard"] in (r["shard"], 3) for r in rows)
    counts = [sum(r["shard"] == s for r in rows) for s in range(3)]
    assert all(abs(c / 6000 - share) < 0.03 for c, share in zip(counts, (0.25, 0.25, 0.5)))
    assert abs(sum(r["grown_shard"] == 3 for r in rows) / 6000 - 0.25) < 0.03
    for s, n in enumerate(counts):
        assert sorted(r["slot"] for r in rows if r["shard"] == s) == list(range(n))
    for r in rows:
        data = (texts[r["doc_id"] % 4] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 8, crc32(data))


def test_slots_over_many_blocks_with_repeated_and_null_keys(spark):
    keys = [(i // 3 if i % 50 else None,) for i in range(900)]
    placed = spark.createDataFrame(keys, "k long").withColumn("s", rendezvous_shard("k", [1.0, 0.0, 3.0]))
    rows = number_slots(placed, "s", "k", rows_per_block=40).collect()
    for s in (0, 2):
        own = sorted(r["slot"] for r in rows if r["s"] == s)
        assert own == list(range(len(own)))
    assert {r["s"] for r in rows} == {0, 2} and len(rows) == 900


def test_empty_table_and_bad_weights(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    with pytest.raises(ValueError):
        rendezvous_shard("k", [0.0])

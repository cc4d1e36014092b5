"""Near-duplicate texts by SimHash fingerprints.

A text's 64-bit fingerprint takes each bit by majority over the hashes of its
word shingles, so texts that share most shingles differ in few bits. Pairs
within ``max_bits`` are found by meeting in the middle: every distinct
fingerprint is sent to all values within half that distance, and two
fingerprints close enough always meet at one of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strata.llm.common import stored
from strata.llm.components import connected_components

HASH_SEED = 42
_STRIP = 1 << 16


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text as a signed 64-bit integer; 0 for a text without words.

    Words are runs of characters other than ASCII white space, with A-Z
    lower-cased; a text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[shingle_words - 1 :] if len(words) >= shingle_words else ends[-1:]
    ones, total = np.zeros(64, np.int64), len(last)
    for at in range(0, total, _STRIP):
        spans = zip(starts[at : at + _STRIP].tolist(), last[at : at + _STRIP].tolist())
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def simhash(text: str, shingle_words: int = 3) -> Column:
    """SimHash fingerprint (long) of a text column; null counts as empty."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprint(F.col(text))


def _bits_between(a: Column, b: Column) -> Column:
    return F.bit_count(a.bitwiseXOR(b))


def _ball(radius: int) -> Column:
    """Array of all masks with at most ``radius`` of 64 bits set."""
    masks = [sum(1 << i for i in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return F.array(*(F.lit(m - (1 << 64) if m >> 63 else m) for m in masks))


def fingerprint_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all fingerprints connected by steps of at most ``max_bits``.

    ``fingerprints`` has one column ``fingerprint`` of distinct values. Those
    that meet at a value are at most half the distance from it, so a meeting
    holds no more than the ball's size, however many texts are alike. Each is
    linked to the one nearest the meeting value: for any pair in range, some
    meeting lies midway, and both are in range of the nearest one there.
    """
    mask = F.explode(_ball((max_bits + 1) // 2))
    # a few fingerprints a task become very many rows, so they are spread before they grow
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (
        fingerprints.repartition(tasks).select("fingerprint", mask.alias("mask"))
        .groupBy(F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("meeting"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    nearest = F.array_min(
        F.transform("members", lambda x: F.named_struct(F.lit("bits"), _bits_between(x, F.col("meeting")), F.lit("fingerprint"), x))
    )["fingerprint"]
    return (
        met.select(nearest.alias("a"), F.explode("members").alias("b"))
        .where((F.col("a") != F.col("b")) & (_bits_between(F.col("a"), F.col("b")) <= max_bits))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id among the texts reachable by links of
    at most ``max_bits`` differing bits. Empty and null texts share fingerprint
    0 and are linked like any other; equal texts are always linked. Rows that
    repeat an id keep one output row each, and null ids never name a component
    unless it has no other id.
    """
    marked = stored(docs.select(F.col(id_column), simhash(text, shingle_words).alias("fingerprint")), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min(id_column).alias("first_id"))
    linked = connected_components(fingerprint_links(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(linked.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    named = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    component = grouped.join(named, "component").select("fingerprint", "component_id")
    return marked.join(component, "fingerprint").select(id_column, "fingerprint", "component_id")

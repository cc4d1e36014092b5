"""Dealing records into weighted shards by rendezvous hashing.

Every shard draws a pseudo-random score for every record key and the best score
wins. A record's shard depends on its key and the shard list alone, so a new
shard takes records from the others and moves none between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window


def rendezvous_shard(key: str, weights: list[float]) -> Column:
    """Shard number (0 to ``len(weights) - 1``) of a key column.

    A shard's share of the keys is proportional to its weight; weight 0 gets
    none. Null keys all go to one shard.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be positive")

    def score(shard: int, weight: float) -> Column:
        # 52 bits of the hash as a number strictly between 0 and 1
        drawn = (F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(shard)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        return F.struct((-F.log(drawn) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*(score(s, w) for s, w in enumerate(weights) if w > 0)))["shard"]


def number_slots(placed: DataFrame, shard: str, key: str, rows_per_block: int = 100_000) -> DataFrame:
    """Add ``slot``, numbering each shard's rows from 0 without gaps.

    Each shard is split into blocks by a hash of the key. Rows are numbered
    within their block and shifted by the sizes of the blocks before it, so no
    task holds a whole shard. The columns (shard, key) decide the numbering.
    """
    blocks = placed.count() // rows_per_block + 1
    tagged = placed.withColumn("_block", F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(blocks)))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = tagged.groupBy(shard, "_block").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(shard, "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(key)) - 1
    return (
        tagged.withColumn("_at", within)
        .join(starts, [shard, "_block"])
        .withColumn("slot", (F.col("_start") + F.col("_at")).cast("long"))
        .drop("_block", "_at", "_start")
    )


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", weights: list[float] | None = None) -> DataFrame:
    """(key, size, text_crc32, shard, slot, grown_shard) for every row.

    ``size`` is the text's length in UTF-8 bytes plus 8 for the key, and
    ``text_crc32`` its unsigned CRC-32 (null text: no bytes). ``grown_shard``
    is the shard after one more shard of average weight joins. Rows that repeat
    a key share a shard and take a slot each.
    """
    weights = weights or [1.0] * 24
    grown = [*weights, sum(weights) / len(weights)]
    content = F.coalesce(F.col(text).cast(T.BinaryType()), F.lit(b""))
    placed = docs.select(
        F.col(key),
        (F.octet_length(content).cast("long") + 8).alias("size"),
        F.crc32(content).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, grown).alias("grown_shard"),
    )
    return number_slots(placed, "shard", key)

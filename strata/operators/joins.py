"""Fact-to-dimension joins that stay balanced when one key is very hot.

``dimension_join`` counts the dimension first and broadcasts it only when its
row count is under a bound. Beyond the bound it is a shuffle join in which hot
keys are salted: the fact rows of a key that holds a large share of a sample are
spread over several parts, and only the dimension rows of such keys are repeated
for each part. The fact is read once for the join, whatever the number of hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def hot_keys(fact: DataFrame, key: str, share: float = 0.01, fraction: float = 0.01, max_keys: int = 100, seed: int = 17) -> list:
    """Keys holding at least ``share`` of a sample of the fact's non-null keys (at most ``max_keys``)."""
    sample = fact.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col("_n").desc()).limit(max_keys + 1).collect()
    total = sum(r["_n"] for r in top) if len(top) <= max_keys else None
    if total is None:
        total = sample.count()
    return [r[key] for r in top[:max_keys] if total and r["_n"] >= share * total]


def salted_join(fact: DataFrame, dim: DataFrame, key: str, dim_key: str, hot: list, how: str = "inner", parts: int = 64) -> DataFrame:
    """Join ``fact[key]`` to ``dim[dim_key]``, with the fact rows of ``hot`` keys dealt into ``parts``.

    Null keys match nothing and are dealt out too. Both keys are kept.
    """
    others = [c for c in fact.columns if c != key] or [key]
    spread = F.pmod(F.xxhash64(*others), F.lit(parts)).cast("int")
    is_hot = F.col(key).isin(hot) if hot else F.lit(False)
    left = fact.withColumn("_part", F.when(F.col(key).isNull() | is_hot, spread).otherwise(0))
    every = F.when(F.col(dim_key).isin(hot), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0))) if hot else F.array(F.lit(0))
    right = dim.withColumn("_dim_part", F.explode(every))
    return left.join(right, (left[key] == right[dim_key]) & (left["_part"] == right["_dim_part"]), how).drop("_part", "_dim_part")


def dimension_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    dim_key: str | None = None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join a fact to a dimension on ``key`` (``dim_key`` when named differently).

    With a shared key name the key appears once in the result, first; with
    different names both columns are kept. Hot keys are looked for in
    ``sample_from``, a table with the fact's keys that is cheaper to read, or in
    the fact itself.
    """
    if how not in ("inner", "left"):
        raise ValueError("dimension_join supports inner and left joins")
    same = dim_key in (None, key)
    if dim.count() <= max_broadcast_rows:
        return fact.join(F.broadcast(dim), key if same else fact[key] == dim[dim_key], how)
    hot = hot_keys(fact if sample_from is None else sample_from, key)
    if not same:
        return salted_join(fact, dim, key, dim_key, hot, how)
    joined = salted_join(fact, dim.withColumnRenamed(key, "_dim_key"), key, "_dim_key", hot, how)
    return joined.drop("_dim_key").select(key, *[c for c in joined.columns if c not in (key, "_dim_key")])

"""Exact nearest neighbours of a set of query vectors by blocked matrix products.

Queries and candidates are cut into blocks, and each pair of blocks is one task's
tile. A tile multiplies vectors rounded to 8-bit integers. The rounding error of
every vector is known, so the product bounds each true distance from below, and
only pairs whose bound beats the neighbours found so far are measured in double
precision. Results are therefore exact, not approximate.
"""

from __future__ import annotations

from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import usable_vector

_STRIP = 2048


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of an Arrow list column, all of one length, as a matrix of doubles."""
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, the step of each row, and the length of what rounding took away."""
    step = np.abs(vectors).max(axis=1) / 127
    codes = np.rint(vectors / step[:, None]).astype(np.int8)
    return codes, step, np.linalg.norm(vectors - codes * step[:, None], axis=1)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products of int8 rows: 1024 terms at a time stay exact in single precision."""
    parts = (a[:, i : i + 1024].astype(np.float32) @ b[:, i : i + 1024].astype(np.float32).T for i in range(0, a.shape[1], 1024))
    return sum(p.astype(np.float64) for p in parts)


def nearest_in_tile(query_ids: list, queries: np.ndarray, ids: list, candidates: np.ndarray, k: int) -> list[list[tuple[float, int]]]:
    """For each query a heap of its ``k`` nearest candidates as (-distance, -id); its own id is left out."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    codes, step, lost = quantise(queries)
    length = np.linalg.norm(codes * step[:, None], axis=1)
    for at in range(0, len(ids), _STRIP):
        block, names = candidates[at : at + _STRIP], ids[at : at + _STRIP]
        b_codes, b_step, b_lost = quantise(block)
        b_length = np.linalg.norm(b_codes * b_step[:, None], axis=1)
        squared = length[:, None] ** 2 + b_length**2 - 2 * _products(codes, b_codes) * step[:, None] * b_step
        rounded = np.sqrt(np.maximum(squared, 0))
        slack = lost[:, None] + b_lost + 1e-7 * (length[:, None] + b_length)
        reach = np.array([-h[0][0] if len(h) == k else np.inf for h in heaps])
        if len(names) > k:  # one more than k, as the query itself may be among them
            reach = np.minimum(reach, np.partition(rounded + slack, k, axis=1)[:, k])
        for i, near in enumerate(rounded - slack <= reach[:, None]):
            found = np.flatnonzero(near)
            exact = np.linalg.norm(block[found] - queries[i], axis=1)
            for j, distance in zip(found.tolist(), exact.tolist()):
                if names[j] != query_ids[i]:
                    (heappush if len(heaps[i]) < k else heappushpop)(heaps[i], (-distance, -names[j]))
    return heaps


def nearest_neighbours(
    vectors: DataFrame,
    is_query: str,
    k: int = 10,
    id_column: str = "vec_id",
    vector: str = "embedding",
    query_block: int = 1024,
    candidate_block: int = 8192,
) -> DataFrame:
    """(query_id, rank, id, score) of the ``k`` rows nearest to each query row.

    ``is_query`` is an SQL condition on the id that picks the queries; every
    other row is a candidate for each of them. ``score`` is the Euclidean
    distance in double precision, ties go to the smaller id, and a query with
    fewer candidates gets them all. Vectors that are null, empty, zero or not
    finite take no part, and only vectors of one length are compared. Ids are
    integers; rows with a null id are left out.
    """
    usable = vectors.where(usable_vector(vector) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"), F.size(vector).alias("dims"), F.expr(is_query).alias("asks")
    )
    total, asking = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    across, down = asking // query_block + 1, total // candidate_block + 1

    def place(own: int, other: int) -> list:
        every = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        return [F.pmod(F.xxhash64("id"), F.lit(own)).cast("int"), every]

    own, every = place(across, down)
    queries = usable.where("asks").select("id", "vector", "dims", own.alias("q"), every.alias("c"))
    own, every = place(down, across)
    candidates = usable.select("id", "vector", "dims", own.alias("c"), every.alias("q"))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        names = left["id"].to_pylist()
        heaps = nearest_in_tile(names, as_matrix(left["vector"]), right["id"].to_pylist(), as_matrix(right["vector"]), k) if left.num_rows and right.num_rows else []
        rows = [(q, -i, -d) for q, heap in zip(names, heaps) for d, i in heap]
        return pa.table(dict(zip(("query_id", "id", "score"), zip(*rows))) if rows else {"query_id": [], "id": [], "score": []}, schema=schema)

    schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])
    keys = ["dims", "q", "c"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(tile, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id")).cast(T.IntegerType())
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")

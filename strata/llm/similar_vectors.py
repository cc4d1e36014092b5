"""Near-duplicate vectors within a label, by cosine similarity.

Vectors are turned so that their leading coordinates carry most of the variance
(PCA). A tile of two blocks first multiplies the leading coordinates only. What
the rest can add is at most the product of the two remaining lengths, so most
pairs are ruled out early, and the others go on with further coordinates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored, usable_vector
from strata.llm.components import connected_components
from strata.llm.nearest import as_matrix

_STRIP = 128


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the axes of most variance first, over all unit vectors of ``vector``.

    Tasks add up their products first; the driver receives one matrix per length.
    """

    def products(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for dims in set(table["dims"].to_pylist()):
                unit = _unit(as_matrix(table.filter(pa.compute.equal(table["dims"], dims))["vector"]))
                sums[dims] = sums.get(dims, 0) + unit.T @ unit
        for dims, total in sums.items():
            yield pa.RecordBatch.from_pydict({"dims": pa.array([dims] * dims, pa.int32()), "row": pa.array(range(dims), pa.int32()), "sums": total.tolist()})

    cells = vectors.select("dims", "vector").mapInArrow(products, "dims int, row int, sums array<double>")
    total = cells.select("dims", "row", F.posexplode("sums").alias("at", "v")).groupBy("dims", "row", "at").agg(F.sum("v").alias("v")).toPandas()
    axes = {}
    for dims, part in total.groupby("dims"):
        matrix = np.zeros((dims, dims))
        matrix[part["row"], part["at"]] = part["v"]
        axes[int(dims)] = np.linalg.eigh(matrix)[1][:, ::-1]
    return axes


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def similar_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float, leading: int = 16):
    """Yield (rows of ``a``, rows of ``b``) with cosine of at least ``threshold``, a strip of ``a`` at a time."""
    a_unit, b_unit = _unit(a), _unit(b)
    a_turned, b_turned = a_unit @ axes, b_unit @ axes
    rest = lambda x, at: np.sqrt(np.maximum((x[..., at:] ** 2).sum(-1), 0))
    b_rest = {at: rest(b_turned, at) for at in range(leading, a.shape[1], leading)}
    for start in range(0, len(a), _STRIP):
        strip = a_turned[start : start + _STRIP]
        partial = strip[:, :leading] @ b_turned[:, :leading].T
        bound = partial + rest(strip, leading)[:, None] * b_rest.get(leading, np.zeros(len(b)))
        i, j = np.nonzero(bound >= threshold - 1e-9)
        partial = partial[i, j]
        for at in range(leading, a.shape[1], leading):
            partial = partial + np.einsum("ij,ij->i", strip[i, at : at + leading], b_turned[j, at : at + leading])
            left = rest(strip, at + leading)[i] * b_rest[at + leading][j] if at + leading in b_rest else 0
            near = partial + left >= threshold - 1e-9
            i, j, partial = i[near], j[near], partial[near]
        exact = np.einsum("ij,ij->i", a_unit[i + start], b_unit[j]) >= threshold
        yield i[exact] + start, j[exact]


def merge_links(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of linked nodes; ``root`` names each node's group by its smallest node."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.98, id_column: str = "vec_id", vector: str = "embedding", label: str = "label", block: int = 4096
) -> DataFrame:
    """(id, n_links, component_id, kept) for every row.

    Two rows are linked if their labels are equal and their cosine reaches
    ``threshold``. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks
    the row that bears it. Rows without label, and vectors that are null, empty,
    zero or not finite, link with nothing. Equal vectors are compared once, and
    a tile returns counts and a spanning forest, never its pairs.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector).alias("vector"), F.col(label).alias("label"), usable_vector(vector).alias("usable"))
    able = rows.where(F.col("usable") & F.col("label").isNotNull() & F.col("id").isNotNull())
    distinct = stored(
        able.groupBy("label", "vector").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")).withColumn("dims", F.size("vector")),
        "distinct-vectors",
    )
    axes = principal_axes(distinct)
    blocks = distinct.groupBy("label", "dims").agg((F.count(F.lit(1)) / block + 1).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("first_id"), F.col("blocks")).cast("int")
    placed = distinct.join(blocks, ["label", "dims"]).withColumn("own", own)
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"i": F.least("own", "other"), "j": F.greatest("own", "other")}
    )

    def tile(group: pa.Table) -> pa.Table:
        ids, copies, own = (group[c].to_numpy() for c in ("first_id", "copies", "own"))
        matrix, low = as_matrix(group["vector"]), np.flatnonzero(own == own.min())
        high = np.flatnonzero(own != own.min()) if group["i"][0].as_py() != group["j"][0].as_py() else low
        links, order = np.zeros(len(ids), np.int64), np.argsort(np.argsort(ids, kind="stable"))
        root, at = np.arange(len(ids)), np.argsort(ids, kind="stable")
        if group["i"][0].as_py() == group["j"][0].as_py() or own.min() != own.max():
            for a, b in similar_pairs(matrix[low], matrix[high], axes[matrix.shape[1]], threshold):
                a, b = low[a], high[b]
                a, b = a[a != b], b[a != b]
                np.add.at(links, a, copies[b])
                if high is not low:
                    np.add.at(links, b, copies[a])
                root = merge_links(root, order[a], order[b])
        return pa.table({"first_id": ids, "links": links, "linked_to": ids[at][root[order]]})

    found = stored(tiles.select("first_id", "copies", "vector", "own", "label", "dims", "i", "j").groupBy("label", "dims", "i", "j").applyInArrow(tile, "first_id long, links long, linked_to long"), "vector-links")
    components = connected_components(found.select("first_id", "linked_to").where("first_id <> linked_to"))
    groups = (
        found.groupBy("first_id").agg(F.sum("links").alias("links"))
        .join(distinct, "first_id")
        .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("label", "vector", (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component", "first_id").alias("component_id"))
    )
    return (
        able.join(groups, ["label", "vector"])
        .select("id", "links", "component_id")
        .union(rows.where(~F.col("usable") | F.col("label").isNull() | F.col("id").isNull()).select("id", F.lit(0).cast("long"), "id"))
        .select(F.col("id").alias(id_column), F.col("links").alias("n_links"), "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
    )

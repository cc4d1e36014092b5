"""Whitening of embeddings by shifted Cholesky QR.

Whitened vectors have variance one along every principal component and no
correlation between them. The centred vectors form a tall matrix, of which only
small products over all rows are ever needed: each pass turns the rows by the
triangular factor found so far and adds up their outer products in every task.
The first factor is shifted, so that it exists for nearly dependent dimensions
too; the next passes remove what the shift and rounding left. The factors
multiply to the R of a QR decomposition, whose singular value decomposition
gives the components to double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from strata.llm.common import stored

_LARGEST = float(1 << 40)


def _rows(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _by_length(batches):
    """(length, rows of that vector length) of every batch."""
    for batch in batches:
        for dims in batch["dims"].unique().to_pylist():
            yield dims, batch.filter(pa.compute.equal(batch["dims"], dims))


def add_products(points: DataFrame, turn) -> dict[int, np.ndarray]:
    """The sum of v v' over all rows, for each vector length; ``turn(length, points)`` gives the rows v.

    Every task adds up its rows first, so that one matrix per task is shuffled
    and one matrix per length reaches the driver.
    """

    def products(batches):
        sums: dict[int, np.ndarray] = {}
        for dims, rows in _by_length(batches):
            turned = turn(dims, _rows(rows["point"]))
            sums[dims] = sums.get(dims, 0) + turned.T @ turned
        for dims, total in ((d, t) for d, t in sums.items() if len(t)):
            yield pa.RecordBatch.from_pydict({"dims": pa.array([dims] * len(total), pa.int32()), "i": pa.array(range(len(total)), pa.int32()), "cells": total.tolist()})

    rows = points.mapInArrow(products, "dims int, i int, cells array<double>")
    cells = rows.select("dims", "i", F.posexplode("cells").alias("j", "v")).groupBy("dims", "i", "j").agg(F.sum("v").alias("v")).toPandas()
    found = {}
    for dims, part in cells.groupby("dims"):
        found[int(dims)] = np.zeros((part["i"].max() + 1,) * 2)
        found[int(dims)][part["i"], part["j"]] = part["v"]
    return found


def triangular_factor(products: np.ndarray, rows: int, shifted: bool) -> np.ndarray:
    """The upper triangular R with R'R equal to ``products``, up to a shift of the order of rounding errors."""
    size = len(products)
    unit = np.finfo(np.float64).eps / 2 * max(np.linalg.norm(products, 2), 1.0)
    shift = 11 * (rows * size + size * (size + 1)) * unit if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(products + shift * np.eye(size)).T
        except np.linalg.LinAlgError:  # dimensions that depend on others leave nothing to factor
            shift = max(2 * shift, size * unit)


def _solve_rows(points: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``points`` times the inverse of an upper triangular factor, column by column."""
    solved = np.empty_like(points)
    for j in range(factor.shape[0]):
        solved[:, j] = (points[:, j] - solved[:, :j] @ factor[:j, j]) / factor[j, j]
    return solved


def whiten(
    vectors: DataFrame, components: int = 8, id_column: str = "vec_id", vector: str = "embedding", scale: int = 1024, offset: int = 0, passes: int = 3
) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for every vector and leading component.

    Entries are first taken to whole numbers, ``floor(scale * entry) + offset``,
    so that sums and means are exact and do not depend on the order of rows.
    ``component`` counts from 1 by falling variance, ``n`` is the number of
    vectors fitted, ``deviation`` n² times the squared distance from the mean
    (null where a long cannot hold it), ``whitened`` the coordinate divided by
    its standard deviation, ``explained`` the component's share of the total
    variance, and ``identity_error`` how far the covariance of all whitened
    coordinates is from the identity at most.

    Vectors that are null, or hold an entry that is null, not finite or beyond
    2^40 in whole numbers, are left out. Vectors of each length are fitted on
    their own. Components without variance are left out, so equal vectors
    alone give no rows. Rows with repeated or null ids count like any other.
    """
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset)
    fits = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) * scale < _LARGEST, F.lit(False)))
    points = stored(
        vectors.where(F.col(vector).isNotNull() & fits & (F.size(vector) > 0)).select(F.col(id_column).alias("id"), F.size(vector).alias("dims"), whole.alias("point")),
        "whole-vectors",
    )

    totals = points.select("dims", F.posexplode("point").alias("j", "x")).groupBy("dims", "j").agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("s"))
    sums: dict[int, np.ndarray] = {}
    counts: dict[int, int] = {}
    for dims, part in totals.toPandas().groupby("dims"):
        sums[int(dims)] = part.sort_values("j")["s"].to_numpy(np.int64)
        counts[int(dims)] = int(part["n"].iloc[0])

    def centred(dims: int, rows: np.ndarray) -> np.ndarray:
        return (rows * counts[dims] - sums[dims]) / counts[dims]

    factors: dict[int, list[np.ndarray]] = {dims: [] for dims in sums}

    def orthogonal(dims: int, rows: np.ndarray) -> np.ndarray:
        rows = centred(dims, rows)
        for factor in factors[dims]:
            rows = _solve_rows(rows, factor)
        return rows

    for step in range(passes):
        for dims, products in add_products(points, orthogonal).items():
            factors[dims].append(triangular_factor(products, counts[dims], shifted=step == 0))

    axes, deviations, shares = {}, {}, {}
    for dims, found in factors.items():
        whole_factor = np.linalg.multi_dot([*found[::-1], np.eye(dims)])
        _, singular, turned = np.linalg.svd(whole_factor)
        variance = singular**2 / counts[dims]
        kept = int((variance[:components] > variance[0] * 1e-13).sum()) if variance[0] > 1e-9 else 0
        axes[dims], deviations[dims], shares[dims] = turned[:kept].T, np.sqrt(variance[:kept]), variance[:kept] / max(variance.sum(), 1e-300)

    def white(dims: int, rows: np.ndarray) -> np.ndarray:
        return centred(dims, rows) @ axes[dims] / deviations[dims]

    errors = {dims: float(np.abs(total / counts[dims] - np.eye(len(total))).max()) for dims, total in add_products(points, white).items()}
    id_type, kind = to_arrow_type(points.schema["id"].dataType), points.schema["id"].dataType.simpleString()

    def project(batches):
        for dims, batch in _by_length(batches):
            kept = len(shares[dims])
            if not kept:
                continue
            rows = _rows(batch["point"])
            apart = rows * counts[dims] - sums[dims]
            fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 9.2e18
            deviation = pa.array(np.where(fits, (apart * apart).sum(axis=1), 0), pa.int64(), mask=~fits)
            each = np.repeat(np.arange(len(rows)), kept)
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch["id"].take(pa.array(each)).cast(id_type),
                    "component": pa.array(np.tile(np.arange(1, kept + 1), len(rows)), pa.int32()),
                    "n": pa.array([counts[dims]] * len(each), pa.int64()),
                    "deviation": deviation.take(pa.array(each)),
                    "whitened": white(dims, rows).ravel(),
                    "explained": np.tile(shares[dims], len(rows)),
                    "identity_error": np.full(len(each), errors[dims]),
                }
            )

    schema = f"id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    return points.mapInArrow(project, schema).withColumnRenamed("id", id_column)

"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once under the session's shared folder and read it back.

    Later uses read the stored rows instead of computing them again, and a lost
    executor costs nothing but a new read.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def usable_vector(vector: str) -> Column:
    """True for a vector that has a direction: not null or empty, only finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))

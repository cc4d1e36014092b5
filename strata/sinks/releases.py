"""Releases: which stored version of each table readers get.

A table is never rewritten in place. Every publish writes new folders, and a
release then names the version of each table in one small file. That file
appears in one piece, so readers find either the earlier release or the whole
new one, and whoever reads an earlier version can finish. A write that fails
leaves no release behind. Earlier versions stay on disk, so a release can be
restored; removing old ones is left to the storage's own retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RELEASE_SCHEMA = "number long, release_id string, layer string, table_name string, version string"


def new_version() -> str:
    """A folder name that no other publish uses."""
    return f"v-{uuid.uuid4().hex[:16]}"


def release_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per release and table that it changed; no rows if nothing was released yet."""
    try:
        return spark.read.schema(RELEASE_SCHEMA).parquet(f"{root}/_releases")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RELEASE_SCHEMA)


def released_tables(spark: SparkSession, root: str, up_to: int | None = None) -> dict[tuple[str, str], tuple[str, str]]:
    """(release id, version) of each (layer, table) in the latest release, or in that of a given number."""
    log = release_log(spark, root)
    log = log if up_to is None else log.where(F.col("number") <= up_to)
    latest = log.groupBy("layer", "table_name").agg(F.max_by(F.struct("release_id", "version"), "number").alias("last"))
    return {(r["layer"], r["table_name"]): tuple(r["last"]) for r in latest.collect()}


def release_tables(spark: SparkSession, root: str, versions: dict[tuple[str, str], str], release_id: str) -> None:
    """Let readers get these versions from now on, all at once. One writer at a time may release."""
    number = (release_log(spark, root).agg(F.max("number")).first()[0] or 0) + 1
    rows = [(number, release_id, layer, name, version) for (layer, name), version in versions.items()]
    spark.createDataFrame(rows, RELEASE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/_releases")


def restore_release(spark: SparkSession, root: str, release_id: str) -> None:
    """Return all tables to what they were when a release was last made. Nothing is computed or copied."""
    number = release_log(spark, root).where(F.col("release_id") == release_id).agg(F.max("number")).first()[0]
    if number is None:
        raise ValueError(f"no release {release_id}")
    release_tables(spark, root, {table: version for table, (_, version) in released_tables(spark, root, number).items()}, release_id)

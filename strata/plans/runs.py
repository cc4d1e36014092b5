"""Layer jobs over a folder of stored raw tables.

Each function takes a session and the folder of raw tables, runs the layer
jobs into a fresh warehouse folder under the shared checkpoint location, and
returns what the job reports (table summaries, audit, quality or lineage
rows). ``root`` can name a warehouse of the caller's own instead.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.lineage import lineage_impact
from strata.plans.layers import (
    PROMOTED,
    Warehouse,
    build_silver,
    daily_run,
    layer_summary,
    read_operations,
    record_lineage,
    run_gold,
    stored_tables,
    traced_edges,
)
from strata.session import run_folder
from strata.sinks.writers import TEXT_FORMATS, in_parallel, overwrite_path
from strata.sources.tables import RAW_TABLES, read_raw_tables


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


def _warehouse(spark: SparkSession, label: str, root: str | None, primary: str, mirrors) -> Warehouse:
    return Warehouse(root or run_folder(spark, label), primary, mirrors)


def silver_layer(spark: SparkSession, source_dir: str, root: str | None = None, years=(2020, 2021, 2022), primary="parquet", mirrors=("orc",)) -> DataFrame:
    """Build and publish the six silver tables from the stored bronze tables."""
    wh = _warehouse(spark, "silver", root, primary, mirrors)
    bronze = read_raw_tables(spark, source_dir)
    written = wh.publish("silver", build_silver(bronze, years))
    return layer_summary(spark, written)


def silver_promote_dimensions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Copy customers, territory, returns and calendar into silver unchanged."""
    wh = _warehouse(spark, "silver-dims", root, "parquet", ("orc",))
    bronze = read_raw_tables(spark, source_dir, tuple(PROMOTED.values()))
    written = wh.publish("silver", {target: bronze[src] for target, src in PROMOTED.items()})
    return layer_summary(spark, written)


def gold_layer(spark: SparkSession, source_dir: str, root: str | None = None, primary="parquet", mirrors=("orc",)) -> DataFrame:
    """Publish silver, then compute and publish the four marts from it."""
    wh = _warehouse(spark, "gold", root, primary, mirrors)
    silver = wh.publish("silver", build_silver(read_raw_tables(spark, source_dir)))
    gold = run_gold(spark, wh, f"{wh.root}/_staging/gold", silver)
    return layer_summary(spark, gold).drop("column_count")


def layer_mirror_publish(spark: SparkSession, source_dir: str, root: str | None = None, primary="parquet", mirrors=("orc", "json")) -> DataFrame:
    """Write every raw table in the primary and mirror formats; report each copy read back."""
    wh = _warehouse(spark, "mirror", root, primary, mirrors)
    wh.publish("bronze", read_raw_tables(spark, source_dir))
    wh = wh.opened(spark)
    rows = []
    for name in RAW_TABLES:
        schema = wh.read(spark, "bronze", name).schema
        for fmt in (primary, *mirrors):
            reader = spark.read.format(fmt)
            if fmt in TEXT_FORMATS:
                # Text formats do not store types; read them with the primary's schema.
                reader = reader.schema(schema)
            copy = reader.load(wh.path(spark, "bronze", name, fmt))
            rows.append(copy.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(fmt).alias("format"),
                F.col("row_count").cast("bigint"),
                F.lit(len(copy.columns)).cast("int").alias("column_count"),
            ))
    return reduce(DataFrame.unionByName, rows)


def _layered(spark: SparkSession, source_dir: str, run_ts, root: str | None, duplicate_limit=0, null_limit=0) -> tuple[Warehouse, object]:
    wh = _warehouse(spark, "daily", root, "parquet", ("orc",))
    run_ts = run_ts or _now()
    daily_run(spark, stored_tables(source_dir), wh, run_ts, duplicate_limit=duplicate_limit, null_limit=null_limit)
    return wh, run_ts


def audit_execution_log(spark: SparkSession, source_dir: str, run_ts=None, root: str | None = None) -> DataFrame:
    """Run all layers over the stored tables and return this run's audit rows."""
    wh, run_ts = _layered(spark, source_dir, run_ts, root)
    return read_operations(spark, wh, "pipeline_execution_log", run_ts)


def data_quality_metrics(
    spark: SparkSession, source_dir: str, run_ts=None, root: str | None = None, duplicate_limit: int = 0, null_limit: int = 0
) -> DataFrame:
    """Run all layers over the stored tables and return this run's quality rows."""
    wh, run_ts = _layered(spark, source_dir, run_ts, root, duplicate_limit, null_limit)
    return read_operations(spark, wh, "data_quality_metrics", run_ts)


def table_lineage(spark: SparkSession, source_dir: str, run_ts=None, root: str | None = None) -> DataFrame:
    """Trace what silver and gold tables read, append the edges to the warehouse's log and return them.

    No layer is built: the marts are planned on silver tables without rows.
    """
    wh, run_ts = _warehouse(spark, "lineage", root, "parquet", ()), run_ts or _now()
    bronze = read_raw_tables(spark, source_dir)
    scratch = run_folder(spark, "silver-columns")

    def without_rows(item):
        name, df = item
        overwrite_path(spark.createDataFrame([], df.schema), f"{scratch}/{name}")
        return name, spark.read.parquet(f"{scratch}/{name}")

    record_lineage(spark, wh, run_ts, traced_edges(bronze, dict(in_parallel(without_rows, build_silver(bronze).items()))))
    return read_operations(spark, wh, "table_lineage", run_ts)


def lineage_impact_downstream(
    spark: SparkSession, source_dir: str, layer: str = "bronze", table: str = "product", max_depth=None, run_ts=None, root=None
) -> DataFrame:
    """Tables affected by a change to (layer, table), with their distance, from the traced lineage."""
    return lineage_impact(table_lineage(spark, source_dir, run_ts, root), layer, table, "downstream", max_depth)


def lineage_impact_upstream(
    spark: SparkSession, source_dir: str, layer: str = "gold", table: str = "returns_performance", max_depth=None, run_ts=None, root=None
) -> DataFrame:
    """Tables that (layer, table) depends on, with their distance, from the traced lineage."""
    return lineage_impact(table_lineage(spark, source_dir, run_ts, root), layer, table, "upstream", max_depth)


def bronze_batch_append(spark: SparkSession, source_dir: str, root: str | None = None, batches=("b1", "b1", "b2")) -> DataFrame:
    """Load every raw table as each batch in turn (a repeated id is a retry); report the history."""
    from strata.plans.layers import append_bronze_batch, read_bronze_history

    root = root or run_folder(spark, "bronze-history")
    tables = read_raw_tables(spark, source_dir)
    for batch_id in batches:
        append_bronze_batch(tables, root, batch_id)
    parts = [
        read_bronze_history(spark, root, name).groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "batch_id", F.col("row_count").cast("bigint"))
        for name in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def silver_sales_incremental(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Silver Sales from 2020 and 2021, then 2022 merged twice; returns the final table."""
    from strata.plans.layers import merge_sales_shard, read_merged, start_sales_state
    from strata.sources.tables import read_raw

    root = root or run_folder(spark, "sales-merge")
    state, silver = f"{root}/silver_sales_state", f"{root}/silver/parquet/Sales"
    start_sales_state(spark, [read_raw(spark, source_dir, "sales_2020"), read_raw(spark, source_dir, "sales_2021")], state, silver)
    new = read_raw(spark, source_dir, "sales_2022")
    merge_sales_shard(spark, state, silver, new, f"{root}/staging/merge1")
    merge_sales_shard(spark, state, silver, new, f"{root}/staging/merge2")
    return read_merged(spark, silver)

"""Column profiles that grow with the deliveries.

Each delivery is profiled from its own rows in one pass per table. Besides the
figures a profile keeps a sketch of every column's distinct values. Sketches of
several deliveries merge, so the distinct values so far are known without
reading earlier deliveries again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sinks.writers import append_batch, read_batch_history

# 2^14 registers: a standard error of 0.8 %.
SKETCH_BITS = 14


def column_sketches(name: str, df: DataFrame) -> DataFrame:
    """(table_name, column_name, column_position, row_count, null_count, sketch) of every column, from one aggregate over the table."""
    figures = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(i).alias("column_position"), F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col(f"`{c}`").isNull()).alias("null_count"), F.hll_sketch_agg(F.col(f"`{c}`").cast("string"), SKETCH_BITS).alias("sketch"),
        )
        for i, c in enumerate(df.columns, 1)
    ]
    return df.agg(F.array(*figures).alias("columns")).select(F.lit(name).alias("table_name"), F.inline("columns"))


def record_profiles(path: str, tables: dict[str, DataFrame], delivery_date: str) -> None:
    """Store the profile of one delivery; profiling it again replaces its own profile."""
    append_batch(reduce(DataFrame.unionAll, [column_sketches(n, df) for n, df in tables.items()]), path, delivery_date)


def profile_history(spark: SparkSession, path: str) -> DataFrame:
    """Every column's figures in each delivery, and its distinct values up to then.

    ``approx_distinct`` counts the distinct non-null values of the delivery and
    ``approx_distinct_so_far`` those of it and all earlier ones together.
    """
    stored = read_batch_history(spark, path).withColumn("delivery_date", F.to_date("batch_id")).drop("batch_id")
    earlier = stored.select("table_name", "column_name", F.col("delivery_date").alias("until"), F.col("sketch").alias("known"))
    keys = ["delivery_date", "table_name", "column_name"]
    return (
        stored.join(earlier, ["table_name", "column_name"]).where("until <= delivery_date").groupBy(*keys)
        .agg(
            F.first("row_count").alias("row_count"), F.first("null_count").alias("null_count"),
            F.hll_sketch_estimate(F.first("sketch")).alias("approx_distinct"), F.hll_sketch_estimate(F.hll_union_agg("known")).alias("approx_distinct_so_far"),
        )
    )

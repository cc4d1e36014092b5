"""Reading tables by path, by format, or through a session view.

The retail raw tables are stored one per ``<name>.parquet`` under a source
folder; ``read_raw`` reads one of them lazily, so Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The ten raw tables of the retail load, in load order.
RAW_TABLES = (
    "product",
    "product_subcategories",
    "product_categories",
    "territory",
    "calendar",
    "customers",
    "sales_2020",
    "sales_2021",
    "sales_2022",
    "product_returns",
)

SALES_YEARS = (2020, 2021, 2022)


def sales_table(year: int) -> str:
    return f"sales_{year}"


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_raw_tables(spark: SparkSession, source_dir: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    return {name: read_raw(spark, source_dir, name) for name in names}


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Current content of a table stored at a path in the given format."""
    return spark.read.format(fmt).load(path)


def view_sql_scan(df: DataFrame, view: str) -> DataFrame:
    """Register ``df`` as a session view and select all of it through SQL."""
    df.createOrReplaceTempView(view)
    return df.sparkSession.sql(f"SELECT * FROM `{view}`")

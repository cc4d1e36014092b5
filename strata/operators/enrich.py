"""Product lookup and line-level enrichment of the facts.

The lookup keeps every silver Product row, so a key with two rows pairs each
fact line with both (the marts count it twice). Line-level joins go through
``joins.dimension_join``: the dimension is broadcast only when its row count is
under a bound, and beyond it hot keys are salted. ``sample_from`` names a table
with the same keys, such as a raw sales file, in which to look for these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import line_revenue
from strata.operators.joins import dimension_join


def product_lookup(silver_product: DataFrame) -> DataFrame:
    """The columns the marts need: price as UnitPrice and the model as ProductName."""
    return silver_product.select(
        "ProductKey",
        "ProductSKU",
        F.col("ProductPrice").alias("UnitPrice"),
        F.col("ModelName").alias("ProductName"),
        "ProductCategory",
    )


def join_sales_product(sales: DataFrame, lookup: DataFrame, sample_from: DataFrame | None = None) -> DataFrame:
    """Inner join on ProductKey leaving one key column; unknown products drop."""
    return dimension_join(sales, lookup, "ProductKey", sample_from=sample_from)


def sales_enriched(sales: DataFrame, lookup: DataFrame, sample_from: DataFrame | None = None) -> DataFrame:
    """Each sales line with its lookup rows and the line's revenue."""
    sales_cols = sales.columns
    joined = join_sales_product(sales, lookup, sample_from)
    return joined.select(
        *sales_cols,
        "ProductSKU",
        "UnitPrice",
        "ProductName",
        "ProductCategory",
        line_revenue("OrderQuantity", "UnitPrice").alias("LineRevenue"),
    )


def join_sales_territory(lines: DataFrame, territory: DataFrame, sample_from: DataFrame | None = None) -> DataFrame:
    """Inner join on TerritoryKey = SalesTerritoryKey; repeated territory rows multiply."""
    return dimension_join(lines, territory, "TerritoryKey", dim_key="SalesTerritoryKey", sample_from=sample_from)


def sales_territory_enriched(enriched: DataFrame, territory: DataFrame, sample_from: DataFrame | None = None) -> DataFrame:
    t = territory.select("SalesTerritoryKey", "Region", "Country", "Continent")
    return join_sales_territory(enriched, t, sample_from).select(*enriched.columns, "SalesTerritoryKey", "Region", "Country", "Continent")


def returns_enriched(returns: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every return row with its lookup rows; unknown products drop."""
    cols = returns.columns
    return dimension_join(returns, lookup, "ProductKey").select(
        *cols, "ProductSKU", "UnitPrice", "ProductName", "ProductCategory"
    )

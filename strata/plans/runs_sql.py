"""SQL statements of the layer jobs' reports, for checking them in DuckDB.

Each constant is a complete query over views named after the raw tables; it
states what the job's report must hold (row and column counts per table,
quality figures) directly from the raw rows.
"""

from __future__ import annotations

from strata.plans.star_sql import (
    MONTHLY_FINANCE_PERFORMANCE_SQL,
    PRODUCT_PERFORMANCE_SQL,
    RETURNS_PERFORMANCE_SQL,
    SILVER_CTES,
    SILVER_SALES_SQL,
    TERRITORY_PERFORMANCE_SQL,
)

# Columns of the raw tables, in stored order.
RAW_COLUMNS = {
    "product": (
        "ProductKey", "ProductSubcategoryKey", "ProductSKU", "ProductName", "ModelName", "ProductDescription",
        "ProductColor", "ProductSize", "ProductStyle", "ProductCost", "ProductPrice",
    ),
    "product_subcategories": ("ProductSubcategoryKey", "SubcategoryName", "ProductCategoryKey"),
    "product_categories": ("ProductCategoryKey", "CategoryName"),
    "territory": ("SalesTerritoryKey", "Region", "Country", "Continent"),
    "calendar": ("CalendarDate",),
    "customers": (
        "CustomerKey", "Prefix", "FirstName", "LastName", "BirthDate", "MaritalStatus", "Gender", "EmailAddress",
        "AnnualIncome", "TotalChildren", "EducationLevel", "Occupation", "HomeOwner",
    ),
    "sales_2020": ("OrderDate", "StockDate", "OrderNumber", "ProductKey", "CustomerKey", "TerritoryKey", "OrderLineItem", "OrderQuantity"),
    "sales_2021": ("OrderQuantity", "OrderLineItem", "TerritoryKey", "CustomerKey", "ProductKey", "OrderNumber", "StockDate", "OrderDate"),
    "sales_2022": ("OrderDate", "StockDate", "OrderNumber", "ProductKey", "CustomerKey", "TerritoryKey", "OrderLineItem", "OrderQuantity"),
    "product_returns": ("ReturnDate", "TerritoryKey", "ProductKey", "ReturnQuantity"),
}

SILVER_COLUMNS = {
    "Product": (
        "ProductKey", "ProductSKU", "ProductName", "ModelName", "Color", "Size", "Style", "ProductCost",
        "ProductPrice", "ProductSubCategory", "ProductCategory",
    ),
    "Sales": RAW_COLUMNS["sales_2020"],
    "Customer": RAW_COLUMNS["customers"],
    "Territory": RAW_COLUMNS["territory"],
    "Returns": RAW_COLUMNS["product_returns"],
    "Calendar": RAW_COLUMNS["calendar"],
}
SILVER_SOURCES = {
    "Product": "silver_product",
    "Sales": "silver_sales",
    "Customer": "customers",
    "Territory": "territory",
    "Returns": "product_returns",
    "Calendar": "calendar",
}

GOLD_COLUMNS = {
    "product_performance": ("ProductKey", "ProductName", "ProductCategory", "total_revenue", "Units_Sold", "Total_Orders"),
    "territory_performance": ("Region", "Country", "Continent", "Regional_Revenue", "Regional_Units_Sold", "Order_Count"),
    "monthly_finance_performance": ("CalendarYear", "MonthName", "Monthly_Revenue", "Monthly_Orders"),
    "returns_performance": ("ProductCategory", "ProductName", "Units_Returned", "Return_Count"),
}
GOLD_SQL = {
    "product_performance": PRODUCT_PERFORMANCE_SQL,
    "territory_performance": TERRITORY_PERFORMANCE_SQL,
    "monthly_finance_performance": MONTHLY_FINANCE_PERFORMANCE_SQL,
    "returns_performance": RETURNS_PERFORMANCE_SQL,
}

_WITH = "WITH " + SILVER_CTES


def _counts(rows) -> str:
    return "\nUNION ALL\n".join(rows)


SILVER_LAYER_SQL = _WITH + _counts(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST({len(SILVER_COLUMNS[name])} AS INTEGER) AS column_count FROM {src}"
    for name, src in SILVER_SOURCES.items()
)

SILVER_PROMOTE_DIMENSIONS_SQL = _counts(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST({len(SILVER_COLUMNS[name])} AS INTEGER) AS column_count FROM {src}"
    for name, src in SILVER_SOURCES.items()
    if name not in ("Product", "Sales")
)

GOLD_LAYER_SQL = _counts(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({sql})" for name, sql in GOLD_SQL.items()
)

LAYER_MIRROR_PUBLISH_SQL = _counts(
    f"SELECT '{name}' AS table_name, '{fmt}' AS format, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST({len(cols)} AS INTEGER) AS column_count FROM {name}"
    for name, cols in RAW_COLUMNS.items()
    for fmt in ("parquet", "orc", "json")
)

BRONZE_BATCH_APPEND_SQL = _counts(
    f"SELECT '{name}' AS table_name, '{batch}' AS batch_id, CAST(COUNT(*) AS BIGINT) AS row_count FROM {name}"
    for name in RAW_COLUMNS
    for batch in ("b1", "b2")
)

SILVER_SALES_INCREMENTAL_SQL = SILVER_SALES_SQL


def _quality(layer: str, name: str, source: str, cols) -> str:
    nulls = " + ".join(f'CAST("{c}" IS NULL AS BIGINT)' for c in cols)
    return (
        f"SELECT '{layer}' AS layer, '{name}' AS table_name, q.n AS row_count, q.n - d.n AS duplicate_count, "
        f"d.n AS distinct_count, q.nulls AS null_count, "
        f"CASE WHEN q.n > 0 AND q.n - d.n <= 0 AND q.nulls <= 0 THEN 'PASS' ELSE 'FAIL' END AS quality_status "
        f"FROM (SELECT CAST(COUNT(*) AS BIGINT) AS n, CAST(COALESCE(SUM({nulls}), 0) AS BIGINT) AS nulls FROM {source}) q, "
        f"(SELECT CAST(COUNT(*) AS BIGINT) AS n FROM (SELECT DISTINCT * FROM {source})) d"
    )


DATA_QUALITY_METRICS_SQL = _WITH + _counts(
    [_quality("bronze", n, n, cols) for n, cols in RAW_COLUMNS.items()]
    + [_quality("silver", n, SILVER_SOURCES[n], SILVER_COLUMNS[n]) for n in SILVER_SOURCES]
    + [_quality("gold", n, f"({sql})", GOLD_COLUMNS[n]) for n, sql in GOLD_SQL.items()]
)


def _spark_type(col: str) -> str:
    return (
        f"CASE ANY_VALUE(typeof(\"{col}\")) WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' "
        f"WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double' END"
    )


COLUMN_PROFILE_SQL = _counts(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS column_position, "
    f"{_spark_type(c)} AS data_type, CAST(COUNT(*) AS BIGINT) AS row_count, "
    f"CAST(COUNT(*) - COUNT(\"{c}\") AS BIGINT) AS null_count, CAST(COUNT(DISTINCT \"{c}\") AS BIGINT) AS distinct_count "
    f"FROM {t}"
    for t, cols in RAW_COLUMNS.items()
    for i, c in enumerate(cols)
)


def _lineage_impact_sql(layer: str, table: str, downstream: bool) -> str:
    from strata.plans.layers import declared_edges

    values = ", ".join(f"('{a}', '{b}', '{c}', '{d}')" for a, b, c, d in declared_edges())
    src, dst = (("source", "target") if downstream else ("target", "source"))
    return f"""
WITH RECURSIVE edges(source_layer, source_table, target_layer, target_table) AS (VALUES {values}),
walk(layer, table_name, depth) AS (
    SELECT '{layer}', '{table}', 0
    UNION
    SELECT e.{dst}_layer, e.{dst}_table, w.depth + 1
    FROM walk w JOIN edges e ON e.{src}_layer = w.layer AND e.{src}_table = w.table_name
    WHERE w.depth < 100
)
SELECT layer, table_name, CAST(MIN(depth) AS INTEGER) AS depth FROM walk
WHERE NOT (layer = '{layer}' AND table_name = '{table}')
GROUP BY layer, table_name
"""


# Tables reached from bronze product, and tables gold returns_performance depends on.
LINEAGE_IMPACT_DOWNSTREAM_SQL = _lineage_impact_sql("bronze", "product", True)
LINEAGE_IMPACT_UPSTREAM_SQL = _lineage_impact_sql("gold", "returns_performance", False)

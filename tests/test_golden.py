"""Hand-sized tables with duplicates, reordered columns, misses at each product
hop, zero and null prices, a null order number, orphans and duplicate returns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import enrich, marts
from strata.operators.conform import silver_product, silver_sales

D = dt.date


@pytest.fixture(scope="module")
def star(spark):
    product = spark.createDataFrame(
        [
            (1, 10, "S1", "Road Red", "Road", "Red", "M", "U", 6.0, 10.0),
            (1, 10, "S1", "Road Red", "Road", "Red", "M", "U", 6.0, 10.0),
            (2, 10, "S2", "Road Blue", "Road", "Blue", "L", "U", 7.0, 20.0),
            (3, 99, "S3", "Cap", "Cap", None, None, None, 1.0, 5.0),
            (4, 11, "S4", "Sticker", "Sticker", None, None, None, 0.0, 0.0),
            (5, 10, "S5", "Proto", "Proto", None, None, None, 1.0, None),
        ],
        "ProductKey bigint, ProductSubcategoryKey int, ProductSKU string, ProductName string, ModelName string, "
        "ProductColor string, ProductSize string, ProductStyle string, ProductCost double, ProductPrice double",
    )
    subcats = spark.createDataFrame([(10, "Road Bikes", 1), (11, "Decals", 9)], "ProductSubcategoryKey int, SubcategoryName string, ProductCategoryKey int")
    cats = spark.createDataFrame([(1, "Bikes")], "ProductCategoryKey int, CategoryName string")
    s20 = spark.createDataFrame(
        [(D(2020, 1, 15), "SO1", 1, 1, 2), (D(2020, 1, 15), "SO1", 2, 1, 1), (D(2020, 4, 2), "SO2", 1, 2, 1), (D(2020, 4, 2), "SO2", 1, 2, 1)],
        "OrderDate date, OrderNumber string, ProductKey bigint, TerritoryKey int, OrderQuantity int",
    )
    s21 = spark.createDataFrame(
        [(1, 2, 1, "SO2", D(2020, 4, 2)), (4, 1, 3, None, D(2021, 2, 1)), (3, 1, 4, "SO4", D(2021, 2, 1))],
        "OrderQuantity int, TerritoryKey int, ProductKey bigint, OrderNumber string, OrderDate date",
    )
    s22 = spark.createDataFrame(
        [(D(2022, 3, 1), "SO5", 5, 2, "1"), (D(2022, 3, 1), "SO6", 77, 1, "1"), (D(2022, 12, 31), "SO7", 2, 9, "1")],
        "OrderDate date, OrderNumber string, ProductKey bigint, TerritoryKey int, OrderQuantity string",
    )
    territory = spark.createDataFrame(
        [(1, "Northwest", "United States", "North America"), (2, "France", "France", "Europe")],
        "SalesTerritoryKey int, Region string, Country string, Continent string",
    )
    returns = spark.createDataFrame([(1, 1), (1, 1), (2, 2), (2, None), (3, 1), (77, 1)], "ProductKey bigint, ReturnQuantity int")
    sp = silver_product(product, subcats, cats)
    ss = silver_sales([s20, s21, s22])
    return {"product": sp, "sales": ss, "lookup": enrich.product_lookup(sp), "territory": territory, "returns": returns}


def _rows(df):
    return sorted([tuple(r) for r in df.collect()], key=lambda r: tuple((x is None, x) for x in r))


def test_silver_counts(star):
    p, s = star["product"], star["sales"]
    assert p.count() == 5
    nulls = p.select([F.sum(F.col(c).isNull().cast("int")) for c in p.columns]).first()
    assert sum(nulls) == 13
    assert s.count() == 8
    assert enrich.sales_enriched(s, star["lookup"]).count() == 7


def test_product_performance(star):
    got = _rows(marts.product_performance(star["sales"], star["lookup"]))
    assert got == [(1, "Road", "Bikes", 30.0, 3, 2), (2, "Road", "Bikes", 40.0, 2, 2), (3, "Cap", None, 20.0, 4, 0)]


def test_territory_performance(star):
    got = _rows(marts.territory_performance(star["sales"], star["lookup"], star["territory"]))
    assert got == [("France", "France", "Europe", 10.0, 2, 2), ("Northwest", "United States", "North America", 60.0, 10, 3)]


def test_monthly_finance_in_order(star):
    got = [tuple(r) for r in marts.monthly_finance_performance(star["sales"], star["lookup"]).collect()]
    assert got == [
        (2020, "April", 10.0, 1),
        (2020, "January", 40.0, 2),
        (2021, "February", 20.0, 1),
        (2022, "December", 20.0, 1),
        (2022, "March", None, 1),
    ]


def test_returns_performance(star):
    got = _rows(marts.returns_performance(star["returns"], star["lookup"]))
    assert got == [("Bikes", "Road", 4, 3), (None, "Cap", 1, 1)]


def test_gold_marts_share_one_rollup(star):
    fine = marts.fine_sales_rollup(star["sales"])
    by_product = marts.product_performance_from(fine, star["lookup"])
    by_territory = marts.territory_performance_from(fine, star["lookup"], star["territory"])
    assert _rows(by_product) == _rows(marts.product_performance(star["sales"], star["lookup"]))
    assert _rows(by_territory) == _rows(marts.territory_performance(star["sales"], star["lookup"], star["territory"]))


def test_monthly_total_equals_line_revenue(star):
    monthly = marts.monthly_finance_performance(star["sales"], star["lookup"]).agg(F.sum("Monthly_Revenue")).first()[0]
    lines = enrich.sales_enriched(star["sales"], star["lookup"]).agg(F.sum("LineRevenue")).first()[0]
    assert monthly == pytest.approx(lines)


def test_mart_job_replaces_named_warehouse(spark, data_dir, tmp_path):
    import os

    from strata.plans import star as jobs

    folder = os.path.join(data_dir, "sf0.001")
    first = jobs.returns_performance(spark, folder, root=str(tmp_path)).count()
    again = jobs.returns_performance(spark, folder, root=str(tmp_path)).count()
    assert first == again == spark.read.parquet(f"{tmp_path}/gold/parquet/returns_performance").count()

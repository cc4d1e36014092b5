import pytest
from pyspark.errors import AnalysisException

from strata.operators.conform import evolve_union, insert_absent_rows, silver_sales, union_shards


def test_dedup_before_conversion(spark):
    a = spark.createDataFrame([("SO1", "2.1"), ("SO1", "2.9"), ("SO1", "2.1")], "OrderNumber string, OrderQuantity string")
    out = silver_sales([a]).collect()
    assert sorted(r.OrderQuantity for r in out) == [2, 2]


def test_union_by_name_and_missing_column(spark):
    a = spark.createDataFrame([(1, "x")], "k int, OrderQuantity string")
    b = spark.createDataFrame([(2, 5)], "OrderQuantity int, k int")
    out = union_shards([a, b])
    assert out.columns == ["k", "OrderQuantity"]
    assert sorted(map(tuple, out.collect())) == [(1, "x"), (5, "2")]
    with pytest.raises((ValueError, AnalysisException)):
        union_shards([a, spark.createDataFrame([(1,)], "k int")])


def test_evolve_union(spark):
    a = spark.createDataFrame([(1, 2, 3)], "k int, c int, OrderQuantity int")
    b = spark.createDataFrame([(4, "7")], "k int, OrderQuantity string")
    c = spark.createDataFrame([(5, 6, "9", "web")], "k int, c int, OrderQuantity string, SalesChannel string")
    out = evolve_union([a, b, c])
    assert out.columns == ["k", "c", "OrderQuantity", "SalesChannel"]
    assert sorted(map(tuple, out.collect())) == [(1, 2, "3", None), (4, None, "7", None), (5, 6, "9", "web")]


def test_insert_absent_rows_null_safe(spark):
    old = spark.createDataFrame([(1, None), (2, "a")], "k int, v string")
    new = spark.createDataFrame([(1, None), (3, None), (3, None)], "k int, v string")
    assert sorted(map(tuple, insert_absent_rows(old, new).collect())) == [(3, None)]


def test_text_among_keys_becomes_null(spark):
    """One file holds made-up bad keys, so all its keys come as text."""
    from strata.operators.conform import silver_sales

    columns = "OrderDate date, StockDate date, OrderNumber string, ProductKey {key}, CustomerKey bigint, TerritoryKey int, OrderLineItem int, OrderQuantity string"
    good = spark.createDataFrame([(None, None, "SO1", 5, 1, 1, 1, "2")], columns.format(key="bigint"))
    bad = spark.createDataFrame([(None, None, "SO1", "5", 1, 1, 1, "2"), (None, None, "SO2", "x", 1, 1, 1, "2")], columns.format(key="string"))
    assert sorted((r.OrderNumber, r.ProductKey) for r in silver_sales([good, bad]).collect()) == [("SO1", 5), ("SO2", None)]

"""Approximate reports stay within their stated error bounds."""

import math
import os

from pyspark.sql import functions as F

from strata.operators import analytics
from strata.plans.star import RawTables


def test_distinct_customers_within_five_percent(spark, data_dir):
    t = RawTables(spark, os.path.join(data_dir, "sf0.01"))
    sales = t.silver_sales()
    approx = {(r.CalendarYear, r.MonthNumber): r for r in analytics.approx_distinct_customers_monthly(sales).collect()}
    exact = sales.where(F.col("OrderDate").isNotNull()).groupBy(
        F.year("OrderDate").alias("y"), F.month("OrderDate").alias("m")
    ).agg(F.count_distinct("CustomerKey").alias("n"), F.count(F.lit(1)).alias("lines"))
    for r in exact.collect():
        a = approx[(r.y, r.m)]
        assert a.lines == r.lines
        assert abs(a.approx_customers - r.n) <= 0.05 * r.n


def test_quantiles_within_one_percent_rank(spark, data_dir):
    t = RawTables(spark, os.path.join(data_dir, "sf0.01"))
    sales, lookup, territory = t.silver_sales(), t.lookup(), t.raw("territory")
    got = {r.Region: r for r in analytics.approx_order_value_quantiles(sales, lookup, territory).collect()}
    orders = analytics.order_values(sales, lookup)
    terr = territory.select("SalesTerritoryKey", "Region")
    values = {}
    for r in orders.join(terr, orders["TerritoryKey"] == terr["SalesTerritoryKey"]).select("Region", "order_value").collect():
        values.setdefault(r.Region, []).append(r.order_value)
    for region, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[region].orders == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[region], col)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(rk - target) for rk in ranks) <= max(1, 0.01 * n)

"""Gold marts and the revenue reports built on the same enriched lines.

Every report here aggregates sales lines joined to product lookup rows. Rather
than joining every line, each job first pre-aggregates the lines by ProductKey
and its own grouping keys (partial aggregation collapses hot products before
the shuffle), then joins those few rows to the lookup. Sums are decomposable,
so the result equals the line-level join exactly: revenue is summed as exact
decimals and turned into double at the end.

Two lookup shapes are used:

* the full lookup, when a report groups by lookup attributes (model, category);
* ``lookup_by_key``, one row per ProductKey with the sum of its non-null prices
  and its row count, when a report groups by anything else. A line paired with
  every lookup row of its key contributes ``qty * price_total`` revenue and
  ``rows`` times its quantity and line count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import calendar_year, exact_price, line_revenue_exact, month_name, month_number
from strata.operators.joins import dimension_join


def sales_rollup(sales: DataFrame, keys=()) -> DataFrame:
    """Lines pre-aggregated per (ProductKey, *keys).

    qty: sum of non-null OrderQuantity (null if none); orders: lines with a
    non-null OrderNumber; lines: all lines.
    """
    return sales.groupBy("ProductKey", *keys).agg(
        F.sum("OrderQuantity").alias("qty"),
        F.count("OrderNumber").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
    )


def lookup_by_key(lookup: DataFrame) -> DataFrame:
    """One row per ProductKey: exact sum of non-null prices and lookup row count."""
    return lookup.groupBy("ProductKey").agg(
        F.sum(exact_price("UnitPrice")).alias("price_total"),
        F.count(F.lit(1)).alias("lookup_rows"),
    )


def priced_rollup(rollup: DataFrame, lookup: DataFrame, spread: bool = False) -> DataFrame:
    """Join a rollup to ``lookup_by_key`` and weight it by the lookup rows.

    ``spread`` is for a rollup that stays about as long as the sales, such as one
    per order or customer: hot products are then kept out of a single task.
    """
    keyed = lookup_by_key(lookup)
    j = dimension_join(rollup, keyed, "ProductKey") if spread else rollup.join(keyed, "ProductKey", "inner")
    return j.withColumns(
        {
            "revenue_exact": line_revenue_exact("qty", "price_total"),
            "qty": F.col("qty") * F.col("lookup_rows"),
            "orders": F.col("orders") * F.col("lookup_rows"),
            "lines": F.col("lines") * F.col("lookup_rows"),
        }
    ).drop("price_total", "lookup_rows")


def _revenue(col: str = "revenue_exact"):
    return F.sum(col).cast("double")


# ---- the four gold marts -------------------------------------------------


def product_performance_from(rollup: DataFrame, lookup: DataFrame) -> DataFrame:
    """Revenue, units and order lines per product, revenue > 0 only.

    ``rollup`` is ``sales_rollup`` at any grain that includes ProductKey.
    """
    j = rollup.join(lookup.select("ProductKey", "UnitPrice", "ProductName", "ProductCategory"), "ProductKey")
    return (
        j.groupBy("ProductKey", "ProductName", "ProductCategory")
        .agg(
            F.sum(line_revenue_exact("qty", "UnitPrice")).cast("double").alias("total_revenue"),
            F.sum("qty").alias("Units_Sold"),
            F.sum("orders").alias("Total_Orders"),
        )
        .where(F.col("total_revenue") > 0)
    )


def product_performance(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    return product_performance_from(sales_rollup(sales), lookup)


def territory_performance_from(rollup: DataFrame, lookup: DataFrame, territory: DataFrame) -> DataFrame:
    """Revenue, units and order lines per territory name (not key).

    ``rollup`` must carry TerritoryKey.
    """
    priced = priced_rollup(rollup, lookup)
    t = territory.select("SalesTerritoryKey", "Region", "Country", "Continent")
    j = priced.join(t, priced["TerritoryKey"] == t["SalesTerritoryKey"], "inner")
    return j.groupBy("Region", "Country", "Continent").agg(
        _revenue().alias("Regional_Revenue"),
        F.sum("qty").alias("Regional_Units_Sold"),
        F.sum("orders").alias("Order_Count"),
    )


def territory_performance(sales: DataFrame, lookup: DataFrame, territory: DataFrame) -> DataFrame:
    return territory_performance_from(sales_rollup(sales, ["TerritoryKey"]), lookup, territory)


def monthly_finance_from(rollup: DataFrame, lookup: DataFrame) -> DataFrame:
    """Revenue and order lines per (CalendarYear, MonthName), sorted by year then name.

    Months sort alphabetically (April before August), nulls first.
    """
    priced = priced_rollup(rollup, lookup)
    return (
        priced.groupBy("CalendarYear", "MonthName")
        .agg(_revenue().alias("Monthly_Revenue"), F.sum("orders").alias("Monthly_Orders"))
        .orderBy(F.col("CalendarYear").asc_nulls_first(), F.col("MonthName").asc_nulls_first())
    )


def monthly_finance_performance(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    dated = sales.withColumns({"CalendarYear": calendar_year("OrderDate"), "MonthName": month_name("OrderDate")})
    return monthly_finance_from(sales_rollup(dated, ["CalendarYear", "MonthName"]), lookup)


def returns_rollup(returns: DataFrame) -> DataFrame:
    """Units and return rows per product; repeats are separate returns."""
    return returns.groupBy("ProductKey").agg(
        F.sum("ReturnQuantity").alias("units"),
        F.count("ReturnQuantity").alias("rows"),
    )


def returns_performance_from(rollup: DataFrame, lookup: DataFrame) -> DataFrame:
    """Units returned and return rows per (category, model), from ``returns_rollup``."""
    j = rollup.join(lookup.select("ProductKey", "ProductName", "ProductCategory"), "ProductKey")
    return j.groupBy("ProductCategory", "ProductName").agg(
        F.sum("units").alias("Units_Returned"),
        F.sum("rows").alias("Return_Count"),
    )


def returns_performance(returns: DataFrame, lookup: DataFrame) -> DataFrame:
    return returns_performance_from(returns_rollup(returns), lookup)


def fine_sales_rollup(sales: DataFrame) -> DataFrame:
    """Sales pre-aggregated by product, territory, year and month name.

    Months are grouped by number and named afterwards, once for each group.
    """
    dated = sales.withColumns({"CalendarYear": calendar_year("OrderDate"), "month": month_number("OrderDate")})
    rollup = sales_rollup(dated, ["TerritoryKey", "CalendarYear", "month"])
    named = month_name(F.make_date(F.lit(2000), "month", F.lit(1))).alias("MonthName")
    return rollup.select("ProductKey", "TerritoryKey", "CalendarYear", named, "qty", "orders", "lines")


# ---- further revenue reports ----------------------------------------------


def return_rate(sales: DataFrame, returns: DataFrame, lookup: DataFrame) -> DataFrame:
    """Returned units over sold units per category; a null category matches itself."""
    cats = lookup.select("ProductKey", "ProductCategory")
    sold = (
        sales.groupBy("ProductKey").agg(F.sum("OrderQuantity").alias("q"))
        .join(cats, "ProductKey")
        .groupBy("ProductCategory").agg(F.sum("q").alias("Units_Sold"))
    )
    back = (
        returns.groupBy("ProductKey").agg(F.sum("ReturnQuantity").alias("q"))
        .join(cats, "ProductKey")
        .groupBy("ProductCategory").agg(F.sum("q").alias("Units_Returned"))
    )
    j = sold.alias("s").join(back.alias("r"), F.col("s.ProductCategory").eqNullSafe(F.col("r.ProductCategory")), "full")
    return j.select(
        F.coalesce(F.col("s.ProductCategory"), F.col("r.ProductCategory")).alias("ProductCategory"),
        F.col("Units_Sold"),
        F.col("Units_Returned"),
        F.try_divide(F.col("Units_Returned").cast("double"), F.col("Units_Sold").cast("double")).alias("Return_Rate"),
    ).withColumn(
        "Return_Rate", F.when(F.col("Units_Sold") != 0, F.col("Return_Rate"))
    )


def monthly_revenue(sales: DataFrame, lookup: DataFrame, keep_null_dates: bool = False) -> DataFrame:
    """Revenue (exact and double), order lines and lines per (CalendarYear, MonthNumber)."""
    dated = sales.withColumns({"CalendarYear": calendar_year("OrderDate"), "MonthNumber": month_number("OrderDate")})
    if not keep_null_dates:
        dated = dated.where(F.col("OrderDate").isNotNull())
    priced = priced_rollup(sales_rollup(dated, ["CalendarYear", "MonthNumber"]), lookup)
    return priced.groupBy("CalendarYear", "MonthNumber").agg(
        F.sum("revenue_exact").alias("revenue_exact"),
        F.sum("orders").alias("orders"),
        F.sum("lines").alias("lines"),
    )


def monthly_finance_calendar_order(sales: DataFrame, lookup: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every calendar month (plus months of lines outside it), in calendar order."""
    months = calendar.select(
        calendar_year("CalendarDate").alias("CalendarYear"), month_number("CalendarDate").alias("MonthNumber")
    ).distinct()
    m = monthly_revenue(sales, lookup, keep_null_dates=True)
    j = months.alias("c").join(
        m.alias("m"),
        F.col("c.CalendarYear").eqNullSafe(F.col("m.CalendarYear")) & F.col("c.MonthNumber").eqNullSafe(F.col("m.MonthNumber")),
        "full",
    )
    year = F.coalesce(F.col("c.CalendarYear"), F.col("m.CalendarYear"))
    month = F.coalesce(F.col("c.MonthNumber"), F.col("m.MonthNumber"))
    return j.select(
        year.alias("CalendarYear"),
        month.alias("MonthNumber"),
        month_name(F.make_date(year, month, F.lit(1))).alias("MonthName"),
        F.col("m.revenue_exact").cast("double").alias("Monthly_Revenue"),
        F.coalesce(F.col("m.orders"), F.lit(0)).cast("bigint").alias("Monthly_Orders"),
    ).orderBy(F.col("CalendarYear").asc_nulls_first(), F.col("MonthNumber").asc_nulls_first())


def fiscal_period_performance(sales: DataFrame, lookup: DataFrame, fiscal_calendar: DataFrame) -> DataFrame:
    """Revenue and order lines of every fiscal period, per trading day and a year earlier.

    A period's trading days are its days without a holiday; sales made on
    holidays stay in its revenue. ``prior_revenue`` is that of the same period
    one fiscal year before.
    """
    period = ["FiscalYear", "FiscalPeriod"]
    daily = priced_rollup(sales_rollup(sales, ["OrderDate"]), lookup).groupBy("OrderDate").agg(
        F.sum("revenue_exact").alias("revenue_exact"), F.sum("orders").alias("orders")
    )
    figures = fiscal_calendar.join(daily, fiscal_calendar["CalendarDate"] == daily["OrderDate"], "left").groupBy(*period).agg(
        _revenue().alias("revenue"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("order_lines"),
        F.count_if(F.col("HolidayName").isNull()).alias("trading_days"),
    )
    years = Window.partitionBy("FiscalPeriod").orderBy("FiscalYear")
    prior = F.when(F.lag("FiscalYear").over(years) == F.col("FiscalYear") - 1, F.lag("revenue").over(years))
    per_day = F.try_divide("revenue", "trading_days")
    return figures.select(*period, "revenue", "order_lines", "trading_days", per_day.alias("revenue_per_trading_day"), prior.alias("prior_revenue"))


def revenue_year_over_year(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Monthly revenue next to the same month a year earlier, with growth."""
    m = monthly_revenue(sales, lookup).select(
        "CalendarYear", "MonthNumber", F.col("revenue_exact").cast("double").alias("revenue")
    )
    prior = m.select(
        (F.col("CalendarYear") + 1).alias("CalendarYear"), "MonthNumber", F.col("revenue").alias("prior_revenue")
    )
    j = m.join(prior, ["CalendarYear", "MonthNumber"], "left")
    growth = F.when(
        F.col("prior_revenue").isNotNull() & (F.col("prior_revenue") != 0) & F.col("revenue").isNotNull(),
        F.col("revenue") / F.col("prior_revenue") - 1,
    )
    return j.select("CalendarYear", "MonthNumber", "revenue", "prior_revenue", growth.alias("growth"))


def cumulative_monthly_revenue(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Year-to-date revenue by month (one window partition per year: at most 12 rows)."""
    m = monthly_revenue(sales, lookup)
    w = Window.partitionBy("CalendarYear").orderBy("MonthNumber").rowsBetween(Window.unboundedPreceding, 0)
    return m.select(
        "CalendarYear",
        "MonthNumber",
        F.col("revenue_exact").cast("double").alias("revenue"),
        F.sum("revenue_exact").over(w).cast("double").alias("ytd_revenue"),
    )


def top_products_by_category(performance: DataFrame, k: int = 5) -> DataFrame:
    """The k highest-revenue products per category.

    A rank filter over a window lets Spark keep only the top k per group inside
    each task before the shuffle, so a large category never lands whole in one task.
    """
    w = Window.partitionBy("ProductCategory").orderBy(
        F.col("total_revenue").desc(), F.col("ProductKey").asc(), F.col("ProductName").asc()
    )
    return (
        performance.withColumn("revenue_rank", F.row_number().over(w))
        .where(F.col("revenue_rank") <= k)
        .select(
            "ProductCategory", F.col("revenue_rank").cast("int"), "ProductKey", "ProductName", "total_revenue"
        )
    )


def territory_revenue_rollup(sales: DataFrame, lookup: DataFrame, territory: DataFrame) -> DataFrame:
    """Revenue and units per region, country, continent and in total."""
    priced = priced_rollup(sales_rollup(sales, ["TerritoryKey"]), lookup)
    t = territory.select("SalesTerritoryKey", "Region", "Country", "Continent")
    j = priced.join(t, priced["TerritoryKey"] == t["SalesTerritoryKey"], "inner")
    g = j.rollup("Continent", "Country", "Region").agg(
        F.grouping_id().alias("gid"),
        _revenue().alias("revenue"),
        F.sum("qty").alias("units"),
    )
    level = (
        F.when(F.col("gid") == 0, "region")
        .when(F.col("gid") == 1, "country")
        .when(F.col("gid") == 3, "continent")
        .otherwise("total")
    )
    return g.select(level.alias("level"), "Continent", "Country", "Region", "revenue", "units")


def profit_after_returns(sales: DataFrame, returns: DataFrame, products: DataFrame, territory: DataFrame) -> DataFrame:
    """Gross profit per month, country and category, less the profit on units returned in that month.

    Sold and returned units are first added up by product, territory and month,
    so only these sums meet the catalog. Lines without a quantity, price or cost
    add nothing.
    """
    moved = lambda rows, day, sold, back: rows.select(
        "ProductKey", "TerritoryKey", F.trunc(day, "month").alias("month"), sold.cast("long").alias("sold"), back.cast("long").alias("returned")
    )
    nothing = F.lit(None)
    units = (
        moved(sales, "OrderDate", F.col("OrderQuantity"), nothing).union(moved(returns, "ReturnDate", nothing, F.col("ReturnQuantity")))
        .groupBy("ProductKey", "TerritoryKey", "month").agg(F.sum("sold").alias("sold"), F.sum("returned").alias("returned"))
    )
    margins = products.groupBy("ProductKey", "ProductCategory").agg(F.sum(exact_price("ProductPrice") - exact_price("ProductCost")).alias("margin"))
    places = territory.select(F.col("SalesTerritoryKey").alias("TerritoryKey"), "Country")
    profit = lambda moved_units: F.coalesce(F.sum(line_revenue_exact(moved_units, "margin")), F.lit(0))
    found = units.join(margins, "ProductKey").join(places, "TerritoryKey").groupBy("month", "Country", "ProductCategory").agg(
        profit("sold").alias("sales_profit"), profit("returned").alias("returned_profit")
    )
    return found.select(
        "month", "Country", "ProductCategory", F.col("sales_profit").cast("double"), F.col("returned_profit").cast("double"),
        (F.col("sales_profit") - F.col("returned_profit")).cast("double").alias("net_profit"),
    )


def returns_by_territory_month(returns: DataFrame, territory: DataFrame) -> DataFrame:
    """Return rows and units per territory key and return month, with the region name."""
    g = returns.groupBy(
        "TerritoryKey",
        calendar_year("ReturnDate").alias("CalendarYear"),
        month_number("ReturnDate").alias("MonthNumber"),
    ).agg(F.count(F.lit(1)).alias("return_rows"), F.sum("ReturnQuantity").alias("units_returned"))
    names = territory.select("SalesTerritoryKey", "Region").distinct()
    j = g.join(names, g["TerritoryKey"] == names["SalesTerritoryKey"], "left")
    return j.select("TerritoryKey", "CalendarYear", "MonthNumber", "Region", "return_rows", "units_returned")


def customer_segment_revenue(sales: DataFrame, lookup: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, buyers and lines per (EducationLevel, Occupation)."""
    per_customer = (
        priced_rollup(sales_rollup(sales, ["CustomerKey"]), lookup, spread=True)
        .groupBy("CustomerKey")
        .agg(F.sum("revenue_exact").alias("revenue_exact"), F.sum("lines").alias("lines"))
    )
    people = customers.select("CustomerKey", "EducationLevel", "Occupation").distinct()
    j = per_customer.join(people, "CustomerKey", "inner")
    return j.groupBy("EducationLevel", "Occupation").agg(
        _revenue().alias("revenue"),
        F.count("CustomerKey").alias("buyers"),
        F.sum("lines").alias("lines"),
    )


def daily_revenue(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Exact revenue and lines per OrderDate (null dates left out)."""
    dated = sales.where(F.col("OrderDate").isNotNull())
    priced = priced_rollup(sales_rollup(dated, ["OrderDate"]), lookup)
    return priced.groupBy("OrderDate").agg(
        F.sum("revenue_exact").alias("revenue_exact"), F.sum("lines").alias("lines")
    )


def stock_to_sale_days(sales: DataFrame, lookup: DataFrame, within: int = 30) -> DataFrame:
    """Days from stocking to sale per product category.

    Lines with both dates are first counted per (ProductKey, days), so the join
    to the lookup sees one row per product and distinct lead time.
    """
    days = F.datediff("OrderDate", "StockDate")
    dated = sales.where(F.col("OrderDate").isNotNull() & F.col("StockDate").isNotNull())
    r = dated.groupBy("ProductKey", days.alias("days")).agg(F.count(F.lit(1)).alias("n"))
    j = r.join(lookup.select("ProductKey", "ProductCategory"), "ProductKey")
    return j.groupBy("ProductCategory").agg(
        F.sum("n").cast("bigint").alias("lines"),
        (F.sum(F.col("n") * F.col("days")) / F.sum("n")).cast("double").alias("avg_days"),
        F.min("days").cast("int").alias("min_days"),
        F.max("days").cast("int").alias("max_days"),
        (F.sum(F.when(F.col("days") <= within, F.col("n")).otherwise(0)) / F.sum("n")).cast("double").alias(f"within_{within}_days_share"),
    )

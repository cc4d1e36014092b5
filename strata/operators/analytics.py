"""Customer, basket, anomaly and estimate reports over the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import line_revenue_exact
from strata.operators.joins import dimension_join
from strata.operators.marts import lookup_by_key, priced_rollup, sales_rollup
from strata.operators.ranking import smaller_counts
from strata.sinks.writers import in_parallel


def customer_rfm_scores(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Recency, frequency and monetary figures per customer with 1-5 scores.

    A score is ``1 + floor(5 * smaller / N)`` where ``smaller`` counts customers
    with a strictly smaller value; ranks come from ``count_smaller``, so no
    step puts all customers into one task.
    """
    lines = sales.where(F.col("CustomerKey").isNotNull() & F.col("OrderDate").isNotNull())
    keyed = lookup_by_key(lookup)
    j = dimension_join(lines.select("CustomerKey", "OrderDate", "OrderNumber", "ProductKey", "OrderQuantity"), keyed, "ProductKey")
    per_customer = j.groupBy("CustomerKey").agg(
        F.max("OrderDate").alias("last_order_date"),
        F.count_distinct("OrderNumber").alias("orders"),
        F.sum(line_revenue_exact("OrderQuantity", "price_total")).cast("double").alias("monetary"),
    ).checkpoint(eager=True)
    n = per_customer.count()
    scored = per_customer.withColumn("_m", F.coalesce(F.col("monetary"), F.lit(0.0)))
    # the three rank tables are independent; their jobs run side by side
    measures = [("last_order_date", "_r"), ("orders", "_f"), ("_m", "_mm")]
    tables = in_parallel(lambda m: smaller_counts(scored.select(m[0]), m[0], m[1]), measures)
    for (value, _), table in zip(measures, tables):
        scored = scored.join(table, scored[value].eqNullSafe(table[value]), "left").drop(table[value])

    def score(c):
        return (F.lit(1) + F.floor(F.lit(5) * F.col(c) / F.lit(max(n, 1)))).cast("int")

    return scored.select(
        "CustomerKey",
        "last_order_date",
        "orders",
        "monetary",
        score("_r").alias("recency_score"),
        score("_f").alias("frequency_score"),
        score("_mm").alias("monetary_score"),
    )


def product_pairs_bought_together(sales: DataFrame, min_orders: int = 5) -> DataFrame:
    """Product pairs found together in at least ``min_orders`` orders.

    A product in fewer orders than that cannot be in such a pair, so its lines
    are left out first. The pairs are then formed inside each order and counted.
    """
    lines = (
        sales.where(F.col("OrderNumber").isNotNull() & F.col("ProductKey").isNotNull())
        .select("OrderNumber", F.col("ProductKey").cast("bigint").alias("ProductKey"))
        .distinct()
    )
    orders = lines.select("OrderNumber").distinct().count()
    frequent = lines.groupBy("ProductKey").count().where(F.col("count") >= min_orders).select("ProductKey")
    baskets = lines.join(frequent, "ProductKey", "left_semi").groupBy("OrderNumber").agg(F.sort_array(F.collect_list("ProductKey")).alias("items"))
    firsts = baskets.select("items", F.posexplode("items").alias("at", "product_a"))
    later = F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("product_b")
    pairs = firsts.select("product_a", later).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    support = (F.col("orders_together") / F.lit(orders)).alias("support")
    return pairs.where(F.col("orders_together") >= min_orders).select("product_a", "product_b", "orders_together", support)


def daily_revenue_anomalies(daily: DataFrame, window_days: int = 28, min_days: int = 14, sigmas: float = 3.0) -> DataFrame:
    """Flag days whose revenue departs from the preceding ``window_days``.

    ``daily`` has one row per date (revenue_exact). The table is bounded by the
    calendar span, not by data volume, so an ordered range window over it is
    cheap whatever the size of the facts.
    """
    d = daily.select("OrderDate", F.coalesce(F.col("revenue_exact").cast("double"), F.lit(0.0)).alias("revenue"))
    day = F.unix_date("OrderDate")
    w = Window.orderBy(day).rangeBetween(-window_days, -1)
    stats = d.select(
        "OrderDate",
        "revenue",
        F.count("revenue").over(w).alias("_days"),
        F.avg("revenue").over(w).alias("_mean"),
        F.stddev_pop("revenue").over(w).alias("_std"),
    )
    enough = F.col("_days") >= min_days
    mean = F.when(enough, F.col("_mean"))
    std = F.when(enough, F.col("_std"))
    anomaly = F.coalesce((F.abs(F.col("revenue") - mean) > F.lit(sigmas) * std) & (std > 0), F.lit(False))
    return stats.select(
        "OrderDate", "revenue", mean.alias("baseline_mean"), std.alias("baseline_std"), anomaly.alias("is_anomaly")
    )


def approx_distinct_customers_monthly(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and estimated distinct customers per month (HyperLogLog++ sketches)."""
    dated = sales.where(F.col("OrderDate").isNotNull())
    return dated.groupBy(
        F.year("OrderDate").cast("int").alias("CalendarYear"), F.month("OrderDate").cast("int").alias("MonthNumber")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("CustomerKey", rsd).cast("bigint").alias("approx_customers"),
    )


def order_values(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Value of each order (OrderNumber, TerritoryKey); orders without a priced line drop."""
    lines = sales.where(F.col("OrderNumber").isNotNull())
    priced = priced_rollup(sales_rollup(lines, ["OrderNumber", "TerritoryKey"]), lookup, spread=True)
    return (
        priced.groupBy("OrderNumber", "TerritoryKey")
        .agg(F.sum("revenue_exact").cast("double").alias("order_value"))
        .where(F.col("order_value").isNotNull())
    )


def approx_order_value_quantiles(sales: DataFrame, lookup: DataFrame, territory: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per region (mergeable sketches)."""
    orders = order_values(sales, lookup)
    t = territory.select("SalesTerritoryKey", "Region")
    j = orders.join(t, orders["TerritoryKey"] == t["SalesTerritoryKey"], "inner")
    q = F.percentile_approx("order_value", [0.5, 0.9, 0.99], accuracy)
    return j.groupBy("Region").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "Region",
        "orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort still ordering k months later.

    Lines are first reduced to distinct (customer, month) activity, so a
    customer with many lines (the walk-in account) weighs once per month.
    """
    month = F.year("OrderDate") * 12 + F.month("OrderDate") - 1
    active = (
        sales.where(F.col("CustomerKey").isNotNull() & F.col("OrderDate").isNotNull())
        .select("CustomerKey", month.alias("_m"))
        .distinct()
    )
    first = active.groupBy("CustomerKey").agg(F.min("_m").alias("_cohort"))
    j = active.join(first, "CustomerKey")
    counts = j.groupBy("_cohort", (F.col("_m") - F.col("_cohort")).alias("month_offset")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = first.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_customers"))
    out = counts.join(sizes, "_cohort")
    return out.select(
        F.floor(F.col("_cohort") / 12).cast("int").alias("CohortYear"),
        (F.col("_cohort") % 12 + 1).cast("int").alias("CohortMonth"),
        F.col("month_offset").cast("int"),
        F.col("cohort_customers").cast("bigint"),
        F.col("active_customers").cast("bigint"),
        (F.col("active_customers") / F.col("cohort_customers")).cast("double").alias("retention"),
    )

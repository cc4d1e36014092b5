"""Star-schema jobs over a folder of raw tables.

Each function takes a session and the folder holding the raw tables
(``<name>.parquet``), builds silver in memory as a lazy plan and returns the
report as a DataFrame. Jobs whose result is a gold mart also publish it: they
replace the mart under a fresh run folder in the shared checkpoint location
and return the copy read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import analytics, enrich, marts, quality, recommend
from strata.operators.conform import evolve_union, silver_product, silver_sales, union_shards
from strata.session import run_folder, shared_dir
from strata.sinks.writers import overwrite_path
from strata.sources.tables import RAW_TABLES, SALES_YEARS, read_raw, sales_table

log = logging.getLogger(__name__)


class RawTables:
    """Lazy access to the raw tables of a folder and the silver tables built from them."""

    def __init__(self, spark: SparkSession, source_dir: str, years=SALES_YEARS):
        self.spark = spark
        self.source_dir = source_dir
        self.years = tuple(years)

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.source_dir, name)

    def shards(self) -> list[DataFrame]:
        return [self.raw(sales_table(y)) for y in self.years]

    def silver_product(self) -> DataFrame:
        return silver_product(self.raw("product"), self.raw("product_subcategories"), self.raw("product_categories"))

    def silver_sales(self) -> DataFrame:
        return silver_sales(self.shards())

    def lookup(self) -> DataFrame:
        return enrich.product_lookup(self.silver_product())


def _publish_table(spark: SparkSession, name: str, df: DataFrame, order_by=None, root: str | None = None, layer: str = "gold") -> DataFrame:
    """Replace the table of a layer under ``root`` (a fresh run folder when not
    given) and return the copy read back (re-sorted when order matters)."""
    path = f"{(root or run_folder(spark, name)).rstrip('/')}/{layer}/parquet/{name}"
    overwrite_path(df, path, "parquet")
    out = spark.read.parquet(path)
    return out.orderBy(*order_by) if order_by else out


# ---- silver -----------------------------------------------------------------


def silver_product_table(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Conformed product catalog: names of subcategory and category attached, distinct conformed rows; published as silver Product."""
    return _publish_table(spark, "Product", RawTables(spark, source_dir).silver_product(), root=root, layer="silver")


def silver_sales_table(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The yearly order-line files as one deduplicated Sales fact with integer quantities; published as silver Sales."""
    return _publish_table(spark, "Sales", RawTables(spark, source_dir).silver_sales(), root=root, layer="silver")


def union_shards_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bag union of the yearly files by column name, quantity as text; a missing column fails."""
    return union_shards(RawTables(spark, source_dir).shards())


def product_lookup_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product columns the marts need, with price as UnitPrice and the model as ProductName."""
    return RawTables(spark, source_dir).lookup()


# ---- enrichment ---------------------------------------------------------------


def sales_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales line with its product price, model, category and line revenue."""
    t = RawTables(spark, source_dir)
    return enrich.sales_enriched(t.silver_sales(), t.lookup(), sample_from=t.raw("sales_2022"))


def sales_territory_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enriched sales lines with their territory's region, country and continent."""
    t = RawTables(spark, source_dir)
    recent = t.raw("sales_2022")
    lines = enrich.sales_enriched(t.silver_sales(), t.lookup(), sample_from=recent)
    return enrich.sales_territory_enriched(lines, t.raw("territory"), sample_from=recent)


def returns_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every return event with its product price, model and category."""
    t = RawTables(spark, source_dir)
    return enrich.returns_enriched(t.raw("product_returns"), t.lookup())


# ---- gold marts ---------------------------------------------------------------


def product_performance(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Revenue, units and order lines per product, positive revenue only; published as a gold mart."""
    t = RawTables(spark, source_dir)
    return _publish_table(spark, "product_performance", marts.product_performance(t.silver_sales(), t.lookup()), root=root)


def territory_performance(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Revenue, units and order lines per territory name; published as a gold mart."""
    t = RawTables(spark, source_dir)
    mart = marts.territory_performance(t.silver_sales(), t.lookup(), t.raw("territory"))
    return _publish_table(spark, "territory_performance", mart, root=root)


def monthly_finance_performance(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Revenue and order lines per year and month name, in year then month-name order; published as a gold mart."""
    t = RawTables(spark, source_dir)
    mart = marts.monthly_finance_performance(t.silver_sales(), t.lookup())
    order = [F.col("CalendarYear").asc_nulls_first(), F.col("MonthName").asc_nulls_first()]
    return _publish_table(spark, "monthly_finance_performance", mart, order, root=root)


def returns_performance(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Units returned and return rows per category and model; published as a gold mart."""
    t = RawTables(spark, source_dir)
    return _publish_table(spark, "returns_performance", marts.returns_performance(t.raw("product_returns"), t.lookup()), root=root)


# ---- further reports ----------------------------------------------------------


def return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of sold units that came back, per product category."""
    t = RawTables(spark, source_dir)
    return marts.return_rate(t.silver_sales(), t.raw("product_returns"), t.lookup())


def profit_after_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly gross profit per country and category, less the profit on returned units."""
    t = RawTables(spark, source_dir)
    return marts.profit_after_returns(t.silver_sales(), t.raw("product_returns"), t.silver_product(), t.raw("territory"))


def monthly_finance_calendar_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and order lines for every calendar month, in calendar order, months without sales included."""
    t = RawTables(spark, source_dir)
    return marts.monthly_finance_calendar_order(t.silver_sales(), t.lookup(), t.raw("calendar"))


def fiscal_period_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and order lines per fiscal period, per trading day and beside the previous fiscal year."""
    t = RawTables(spark, source_dir)
    return marts.fiscal_period_performance(t.silver_sales(), t.lookup(), t.raw("fiscal_calendar"))


def revenue_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue beside the same month a year earlier, with growth."""
    t = RawTables(spark, source_dir)
    return marts.revenue_year_over_year(t.silver_sales(), t.lookup())


def cumulative_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-to-date revenue by month."""
    t = RawTables(spark, source_dir)
    return marts.cumulative_monthly_revenue(t.silver_sales(), t.lookup())


def top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest-revenue products of each category."""
    t = RawTables(spark, source_dir)
    return marts.top_products_by_category(marts.product_performance(t.silver_sales(), t.lookup()))


def territory_revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and units per region, country, continent and in total."""
    t = RawTables(spark, source_dir)
    return marts.territory_revenue_rollup(t.silver_sales(), t.lookup(), t.raw("territory"))


def returns_by_territory_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return rows and units per territory and return month, to follow return trends."""
    t = RawTables(spark, source_dir)
    return marts.returns_by_territory_month(t.raw("product_returns"), t.raw("territory"))


def customer_segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, buyers and lines per customer education level and occupation."""
    t = RawTables(spark, source_dir)
    return marts.customer_segment_revenue(t.silver_sales(), t.lookup(), t.raw("customers"))


def customer_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary figures per customer with 1-5 scores."""
    t = RawTables(spark, source_dir)
    return analytics.customer_rfm_scores(t.silver_sales(), t.lookup())


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for each customer that they have not bought; logs the quality on purchases kept out of learning."""
    t = RawTables(spark, source_dir)
    shared_dir(spark)
    purchases, segments = recommend.distinct_purchases(t.silver_sales(), t.raw("product"))
    for row in recommend.recommendation_quality(purchases, segments).collect():
        log.info("%s: %s of %s purchases kept out of learning are recommended", row["method"], row["found"], row["kept_out"])
    return recommend.recommend_products(purchases, segments)


def recommendation_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of purchases kept out of learning that the recommendations find, next to that of the most purchased products."""
    t = RawTables(spark, source_dir)
    shared_dir(spark)
    return recommend.recommendation_quality(*recommend.distinct_purchases(t.silver_sales(), t.raw("product")))


def product_pairs_bought_together(spark: SparkSession, source_dir: str, min_orders: int = 5) -> DataFrame:
    """Product pairs found together in at least ``min_orders`` orders, with their support."""
    return analytics.product_pairs_bought_together(RawTables(spark, source_dir).silver_sales(), min_orders)


def daily_revenue_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days whose revenue departs by more than three deviations from the preceding four weeks."""
    t = RawTables(spark, source_dir)
    return analytics.daily_revenue_anomalies(marts.daily_revenue(t.silver_sales(), t.lookup()))


def approx_distinct_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and estimated distinct customers per month."""
    return analytics.approx_distinct_customers_monthly(RawTables(spark, source_dir).silver_sales())


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order value per region."""
    t = RawTables(spark, source_dir)
    return analytics.approx_order_value_quantiles(t.silver_sales(), t.lookup(), t.raw("territory"))


# ---- data checks ----------------------------------------------------------------


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type, null count and exact distinct count of every column of the raw tables."""
    t = RawTables(spark, source_dir)
    return quality.column_profile({name: t.raw(name) for name in RAW_TABLES})


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column profile of the raw tables with estimated distinct counts, in one cheap pass."""
    t = RawTables(spark, source_dir)
    return quality.approx_column_profile({name: t.raw(name) for name in RAW_TABLES})


def duplicate_product_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product keys with several conformed rows, which multiply their sales in the marts."""
    t = RawTables(spark, source_dir)
    return quality.duplicate_product_keys(t.silver_product(), t.silver_sales())


def orphan_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows the marts' inner joins drop: null keys and keys missing from their dimension."""
    t = RawTables(spark, source_dir)
    return quality.orphan_fact_keys(
        t.silver_sales(), t.raw("product_returns"), t.raw("product"), t.raw("territory"), t.raw("customers")
    )


def shard_overlap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late rows in each yearly file: null dates, dates outside the file's year, rows also in another file."""
    t = RawTables(spark, source_dir)
    shards = {sales_table(y): t.raw(sales_table(y)) for y in t.years}
    return quality.shard_overlap_report(shards, {sales_table(y): y for y in t.years})


def quantity_text_parse(spark: SparkSession, source_dir: str, year: int = 2022) -> DataFrame:
    """Each distinct raw quantity text of a yearly file with its parsed integer and row count."""
    return quality.quantity_text_parse(RawTables(spark, source_dir).raw(sales_table(year)))


def sales_validation_quarantine(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rule failures per file; passing rows and quarantined rows (with reasons) are written.

    Rows are checked once and the checked table is written, so the counts and
    both outputs come from one evaluation.
    """
    t = RawTables(spark, source_dir)
    rows = None
    for y in t.years:
        shard = t.raw(sales_table(y)).withColumn("OrderQuantity", F.col("OrderQuantity").cast("string"))
        shard = shard.select(*[c for c in t.raw(sales_table(t.years[0])).columns]).withColumn(
            "table_name", F.lit(sales_table(y))
        )
        rows = shard if rows is None else rows.unionByName(shard)
    checked = quality.sales_rule_failures(rows, t.raw("product"), t.raw("territory"), t.raw("customers"))
    out_dir = out_dir or run_folder(spark, "sales_validation")
    overwrite_path(checked, f"{out_dir}/checked", "parquet", partition_by=["table_name"])
    stored = spark.read.parquet(f"{out_dir}/checked")
    overwrite_path(stored.where(F.size("reasons") == 0).drop("reasons"), f"{out_dir}/valid", "parquet")
    overwrite_path(stored.where(F.size("reasons") > 0), f"{out_dir}/quarantine", "parquet")
    return quality.rule_counts(stored, [sales_table(y) for y in t.years])


def schema_evolution_union(shards) -> DataFrame:
    """Union of drifted yearly files: missing columns read null, new columns appended."""
    return evolve_union(shards)


# ---- feed reports over the stored feed -------------------------------------------


def feed_late_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid feed messages published more than 72 hours after the end of their order date."""
    from strata.streaming.feed import late_messages

    return late_messages(RawTables(spark, source_dir).raw("sales_feed"))


def product_performance_with_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product performance over the yearly files and the distinct feed lines together."""
    from strata.streaming.feed import distinct_feed_lines

    t = RawTables(spark, source_dir)
    lines = t.silver_sales().unionByName(distinct_feed_lines(t.raw("sales_feed")))
    return marts.product_performance(lines, t.lookup())


# ---- models -------------------------------------------------------------------------


def monthly_revenue_forecast(spark: SparkSession, source_dir: str, horizon: int = 3) -> DataFrame:
    """Next months' revenue per product category from the monthly history."""
    from strata.operators.models import monthly_category_revenue
    from strata.operators.models import monthly_revenue_forecast as forecast

    t = RawTables(spark, source_dir)
    return forecast(monthly_category_revenue(t.silver_sales(), t.lookup()), horizon)


def return_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sold products scored by predicted return share."""
    from strata.operators.models import return_propensity_model as propensity
    from strata.session import shared_dir

    shared_dir(spark)
    t = RawTables(spark, source_dir)
    return propensity(t.silver_sales(), t.raw("product_returns"), t.silver_product())


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-order-month cohort of customers ordering again in later months."""
    return analytics.customer_cohort_retention(RawTables(spark, source_dir).silver_sales())


def feed_quarantine_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Malformed feed messages per reason and publish day, to watch the feed's health."""
    from strata.streaming.feed import quarantine_report

    return quarantine_report(RawTables(spark, source_dir).raw("sales_feed"))


def stock_to_sale_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from stocking to sale per product category: how long stock waits before it sells."""
    t = RawTables(spark, source_dir)
    return marts.stock_to_sale_days(t.silver_sales(), t.lookup())

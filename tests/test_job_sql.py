"""Each star-schema and feed job against its SQL statement run in DuckDB.

The Spark jobs pre-aggregate before joining; the SQL joins every line. Equal
results on the small tables and on the copy with nulls, repeated rows and
repeated keys show the pre-aggregated plans are exact.
"""

import glob
import math
import os

import duckdb
import pytest

from strata.plans import runs_sql, star, star_sql
from strata.streaming import feed_sql

CASES = {
    "silver_product": (star.silver_product_table, star_sql.SILVER_PRODUCT_SQL),
    "silver_sales": (star.silver_sales_table, star_sql.SILVER_SALES_SQL),
    "product_lookup": (star.product_lookup_table, star_sql.PRODUCT_LOOKUP_SQL),
    "union_shards_by_name": (star.union_shards_by_name, star_sql.UNION_SHARDS_SQL),
    "sales_enriched": (star.sales_enriched, star_sql.SALES_ENRICHED_SQL),
    "sales_territory_enriched": (star.sales_territory_enriched, star_sql.SALES_TERRITORY_ENRICHED_SQL),
    "returns_enriched": (star.returns_enriched, star_sql.RETURNS_ENRICHED_SQL),
    "product_performance": (star.product_performance, star_sql.PRODUCT_PERFORMANCE_SQL),
    "territory_performance": (star.territory_performance, star_sql.TERRITORY_PERFORMANCE_SQL),
    "monthly_finance_performance": (star.monthly_finance_performance, star_sql.MONTHLY_FINANCE_PERFORMANCE_SQL),
    "returns_performance": (star.returns_performance, star_sql.RETURNS_PERFORMANCE_SQL),
    "profit_after_returns": (star.profit_after_returns, star_sql.PROFIT_AFTER_RETURNS_SQL),
    "return_rate": (star.return_rate, star_sql.RETURN_RATE_SQL),
    "monthly_finance_calendar_order": (star.monthly_finance_calendar_order, star_sql.MONTHLY_FINANCE_CALENDAR_ORDER_SQL),
    "revenue_year_over_year": (star.revenue_year_over_year, star_sql.REVENUE_YEAR_OVER_YEAR_SQL),
    "cumulative_monthly_revenue": (star.cumulative_monthly_revenue, star_sql.CUMULATIVE_MONTHLY_REVENUE_SQL),
    "top_products_by_category": (star.top_products_by_category, star_sql.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "territory_revenue_rollup": (star.territory_revenue_rollup, star_sql.TERRITORY_REVENUE_ROLLUP_SQL),
    "returns_by_territory_month": (star.returns_by_territory_month, star_sql.RETURNS_BY_TERRITORY_MONTH_SQL),
    "customer_segment_revenue": (star.customer_segment_revenue, star_sql.CUSTOMER_SEGMENT_REVENUE_SQL),
    "customer_rfm_scores": (star.customer_rfm_scores, star_sql.CUSTOMER_RFM_SCORES_SQL),
    "product_pairs_bought_together": (star.product_pairs_bought_together, star_sql.PRODUCT_PAIRS_BOUGHT_TOGETHER_SQL),
    "daily_revenue_anomalies": (star.daily_revenue_anomalies, star_sql.DAILY_REVENUE_ANOMALIES_SQL),
    "duplicate_product_keys": (star.duplicate_product_keys, star_sql.DUPLICATE_PRODUCT_KEYS_SQL),
    "orphan_fact_keys": (star.orphan_fact_keys, star_sql.ORPHAN_FACT_KEYS_SQL),
    "shard_overlap_report": (star.shard_overlap_report, star_sql.SHARD_OVERLAP_REPORT_SQL),
    "quantity_text_parse": (star.quantity_text_parse, star_sql.QUANTITY_TEXT_PARSE_SQL),
    "sales_validation_quarantine": (star.sales_validation_quarantine, star_sql.SALES_VALIDATION_QUARANTINE_SQL),
    "feed_late_messages": (star.feed_late_messages, feed_sql.FEED_LATE_MESSAGES_SQL),
    "product_performance_with_feed": (star.product_performance_with_feed, feed_sql.PRODUCT_PERFORMANCE_WITH_FEED_SQL),
    "customer_cohort_retention": (star.customer_cohort_retention, star_sql.CUSTOMER_COHORT_RETENTION_SQL),
    "column_profile": (star.column_profile, runs_sql.COLUMN_PROFILE_SQL),
    "stock_to_sale_days": (star.stock_to_sale_days, star_sql.STOCK_TO_SALE_DAYS_SQL),
    "feed_quarantine_report": (star.feed_quarantine_report, feed_sql.FEED_QUARANTINE_REPORT_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    rows = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    job, sql = CASES[name]
    got = _sorted(job(spark, folder).collect())
    want = _sorted(_duck(folder).execute(sql).fetchall())
    assert got == want


def test_monthly_order_is_kept(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = [tuple(_norm(v) for v in r) for r in star.monthly_finance_performance(spark, folder).collect()]
    want = [tuple(_norm(v) for v in r) for r in _duck(folder).execute(star_sql.MONTHLY_FINANCE_PERFORMANCE_SQL).fetchall()]
    assert got == want

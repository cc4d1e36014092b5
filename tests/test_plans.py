"""Plan checks: built-in expressions only, no Cartesian products, pruned scans."""

import os

import pytest

from strata.plans import star


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize(
    "job",
    [
        star.territory_revenue_rollup,
        star.return_rate,
        star.sales_enriched,
        star.customer_segment_revenue,
        star.monthly_finance_calendar_order,
        star.approx_order_value_quantiles,
        star.orphan_fact_keys,
        star.duplicate_product_keys,
    ],
)
def test_no_python_udf_or_cartesian(spark, folder, job):
    plan = _plan(job(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_are_pruned(spark, folder):
    plan = _plan(star.territory_revenue_rollup(spark, folder))
    # the long product description is never read by the marts
    assert "ProductDescription" not in plan
    assert "ReadSchema" in plan


def test_marts_aggregate_partially_before_shuffle(spark, folder):
    plan = _plan(star.territory_revenue_rollup(spark, folder))
    assert "partial_sum" in plan


def test_top_k_limits_inside_tasks(spark, folder):
    plan = _plan(star.top_products_by_category(spark, folder))
    assert "WindowGroupLimit" in plan


def test_sales_dedup_hashes_on_every_column(spark, folder):
    plan = _plan(star.RawTables(spark, folder).silver_sales())
    # the dedup shuffle is keyed on all eight columns, so no single hot key fills a partition
    import re

    keys = [m.group(1) for m in re.finditer(r"hashpartitioning\(([^)]*?), \d+\)", plan)]
    assert keys and max(k.count(",") + 1 for k in keys) == 8


def test_marts_join_after_aggregating(spark, folder):
    from strata.operators import marts

    t = star.RawTables(spark, folder)
    plan = _plan(marts.product_performance(t.silver_sales(), t.lookup()))
    # the sales lines are summed (partially, before their shuffle) below the product join
    assert "partial_sum(OrderQuantity" in plan
    assert plan.index("Join") < plan.index("partial_sum(OrderQuantity")


def test_silver_tables_are_published(spark, data_dir, work):
    folder = os.path.join(data_dir, "sf0.001")
    for name, job in (("Product", star.silver_product_table), ("Sales", star.silver_sales_table)):
        returned = job(spark, folder, root=work)
        assert spark.read.parquet(f"{work}/silver/parquet/{name}").count() == returned.count() > 0

"""Merged deliveries give the same layers as a rebuild, whatever happens in between."""

import os

import pytest

from strata.plans import incremental
from strata.plans.layers import GOLD_INPUTS, Warehouse, build_gold, build_silver
from strata.sources.tables import read_raw, read_raw_tables


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


@pytest.fixture()
def days(spark, data_dir):
    """The tables of two days, and what the second day delivers."""
    folder = os.path.join(data_dir, "sf0.001")
    first = read_raw_tables(spark, folder)
    replaced = {"product": read_raw(spark, folder, "product_next"), "customers": read_raw(spark, folder, "customers_next")}
    orders = read_raw(spark, folder, "sales_2022_next")
    return first, first | replaced | {"sales_2022": first["sales_2022"].unionByName(orders)}, replaced, orders


def check(spark, wh, tables):
    silver = build_silver(tables)
    for name, mart in build_gold(silver).items():
        assert rows(wh.read(spark, "gold", name)) == rows(mart) == rows(spark.table(f"gold_{name}")), name
    for name in ("Product", "Customer", "Territory"):
        assert rows(wh.read(spark, "silver", name)) == rows(silver[name])
    assert rows(incremental.read_sales(spark, wh)) == rows(silver["Sales"]) == rows(spark.table("silver_Sales"))


def test_a_delivery_equals_a_rebuild(spark, work, days, monkeypatch):
    first, later, replaced, orders = days
    wh = Warehouse(work, mirrors=())
    incremental.start_merged_layers(spark, wh, first)
    check(spark, wh, first)

    def stop(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "release_tables", stop)
        with pytest.raises(OSError):
            incremental.merge_delivery(spark, wh, replaced, orders)
    check(spark, wh, first)
    for _ in range(2):
        assert set(incremental.merge_delivery(spark, wh, replaced, orders)) == set(GOLD_INPUTS)
        check(spark, wh, later)


def test_only_new_orders_are_read(spark, work, days, capsys):
    first, _, _, orders = days
    wh = Warehouse(work, mirrors=())
    incremental.start_merged_layers(spark, wh, first)
    incremental.merge_sales_shard(spark, f"{work}/merged/sales_state", f"{work}/merged/Sales", orders, f"{work}/staging")
    incremental.sales_figures(spark, wh).explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(merge" in plan and "> 0)" in plan


def test_what_cannot_be_merged(spark, work, days):
    first = days[0]
    wh = Warehouse(work, mirrors=())
    incremental.start_merged_layers(spark, wh, first)
    with pytest.raises(ValueError, match="already"):
        incremental.start_merged_layers(spark, wh, first)
    with pytest.raises(ValueError, match="sales_2022"):
        incremental.merge_delivery(spark, wh, {"sales_2022": first["sales_2022"]})

"""Jobs on a stored warehouse: submitted one by one, checks, raw history and erasure."""

import datetime as dt
import os

import pytest
from strata.plans.layers import (
    Warehouse,
    build_silver,
    kept_delivery,
    marts_as_of,
    run_gold,
    run_silver,
)
from strata.sources.tables import read_raw_tables

TS = dt.datetime(2023, 1, 2, 6)


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return read_raw_tables(spark, os.path.join(data_dir, "sf0.001"))


@pytest.fixture(scope="module")
def wh(spark, raw, tmp_path_factory):
    warehouse = Warehouse(str(tmp_path_factory.mktemp("stored")))
    warehouse.publish("bronze", raw)
    run_gold(spark, warehouse, f"{warehouse.root}/staging", run_silver(spark, warehouse))
    return warehouse


def _rows(df):
    return sorted(map(str, df.collect()))


def test_marts_as_of_an_earlier_batch(spark, raw, tmp_path):
    for batch, tables in (("1", raw), ("2", raw | {"sales_2022": raw["sales_2022"].limit(0)})):
        loaded = kept_delivery(lambda s, tables=tables: tables, str(tmp_path), batch)(spark)
        assert loaded["sales_2022"].count() == tables["sales_2022"].count()
    silver = build_silver(raw)
    want = run_gold(spark, Warehouse(f"{tmp_path}/wh", mirrors=()), f"{tmp_path}/staging", silver)
    got = marts_as_of(spark, str(tmp_path), "1")
    assert all(_rows(got[name]) == _rows(want[name]) for name in want)

"""The layered daily run over small CSV exports written by the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from strata.plans.layers import LayerFailed, Warehouse, csv_landing, daily_run, read_operations
from strata.sources.tables import RAW_TABLES

TS1 = dt.datetime(2023, 1, 1, 6)
TS2 = dt.datetime(2023, 1, 2, 6)


def _export(spark, source, landing, names):
    for name in names:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        pdf = df.toPandas()
        os.makedirs(landing, exist_ok=True)
        pdf.to_csv(os.path.join(landing, f"X_{name}.csv"), index=False, date_format="%Y-%m-%d")


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_run_rerun_and_failure(spark, source, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("wh"))
    landing = str(tmp_path_factory.mktemp("landing"))
    _export(spark, source, landing, RAW_TABLES)
    wh = Warehouse(root)
    first = {(r.layer, r.table_name): r.row_count for r in daily_run(spark, csv_landing(landing, "X_"), wh, TS1).collect()}
    assert len(first) == 20
    gold_before = sorted(map(tuple, wh.read(spark, "gold", "product_performance").collect()))
    again = {(r.layer, r.table_name): r.row_count for r in daily_run(spark, csv_landing(landing, "X_"), wh, TS1, resume=False).collect()}
    assert again == first
    audit = read_operations(spark, wh, "pipeline_execution_log", TS1)
    assert audit.count() == 20 and audit.where(F.col("status") != "SUCCESS").count() == 0
    mirror = sorted(map(tuple, wh.read(spark, "gold", "product_performance", "orc").collect()))
    assert mirror == gold_before

    partial = str(tmp_path_factory.mktemp("partial"))
    _export(spark, source, partial, [n for n in RAW_TABLES if n != "sales_2021"])
    with pytest.raises(LayerFailed):
        daily_run(spark, csv_landing(partial, "X_"), wh, TS2)
    rows = read_operations(spark, wh, "pipeline_execution_log", TS2).collect()
    failed = [(r.layer, r.table_name) for r in rows if r.status == "FAILED"]
    assert failed == [("silver", "Sales")]
    assert not any(r.layer == "gold" for r in rows)
    assert sorted(map(tuple, wh.read(spark, "gold", "product_performance").collect())) == gold_before
    assert read_operations(spark, wh, "table_lineage", TS1).count() == 19


def test_layers_run_one_at_a_time(spark, source, tmp_path_factory):
    from strata.plans.layers import run_gold, run_silver
    from strata.sources.tables import read_raw_tables

    wh = Warehouse(str(tmp_path_factory.mktemp("steps")))
    wh.publish("bronze", read_raw_tables(spark, source))
    silver = run_silver(spark, wh)
    assert set(silver) == {"Product", "Sales", "Customer", "Territory", "Returns", "Calendar"}
    gold = run_gold(spark, wh, f"{wh.root}/_staging/one")
    assert set(gold) == {"product_performance", "territory_performance", "monthly_finance_performance", "returns_performance"}
    assert gold["product_performance"].where("total_revenue <= 0").count() == 0


def test_bronze_collision_fails_the_run(spark, tmp_path_factory):
    landing = str(tmp_path_factory.mktemp("collide"))
    for name in ("X_a b.csv", "X_a_b.csv"):
        with open(os.path.join(landing, name), "w") as fh:
            fh.write("k\n1\n")
    wh = Warehouse(str(tmp_path_factory.mktemp("wh2")))
    with pytest.raises(LayerFailed):
        daily_run(spark, csv_landing(landing, "X_"), wh, TS1)
    rows = read_operations(spark, wh, "pipeline_execution_log", TS1).collect()
    assert [(r.layer, r.table_name, r.status) for r in rows] == [("bronze", "*", "FAILED")]


def test_a_stopped_merge_is_completed_by_a_retry(spark, work, monkeypatch):
    from strata.plans import layers

    columns = "OrderDate date, StockDate date, OrderNumber string, ProductKey bigint, CustomerKey bigint, TerritoryKey int, OrderLineItem int, OrderQuantity string"
    shard = lambda *orders: spark.createDataFrame([(None, None, o, 1, 1, 1, 1, "2") for o in orders], columns)
    state, silver = f"{work}/state", f"{work}/silver"
    layers.start_sales_state(spark, [shard("SO1")], state, silver)
    write = layers.overwrite_path

    def stop_before_state(df, path, *args, **options):
        if path.startswith(state):
            raise OSError("stopped")
        write(df, path, *args, **options)

    monkeypatch.setattr(layers, "overwrite_path", stop_before_state)
    with pytest.raises(OSError):
        layers.merge_sales_shard(spark, state, silver, shard("SO1", "SO2", "SO3"), f"{work}/staging1")
    monkeypatch.setattr(layers, "overwrite_path", write)
    assert layers.merge_sales_shard(spark, state, silver, shard("SO1", "SO2", "SO3"), f"{work}/staging2") == 2
    assert layers.merge_sales_shard(spark, state, silver, shard("SO2"), f"{work}/staging3") == 0
    assert sorted(r.OrderNumber for r in layers.read_merged(spark, silver).collect()) == ["SO1", "SO2", "SO3"]


def test_a_merge_reads_only_the_months_it_touches(spark, work):
    import glob

    from strata.operators.conform import silver_sales
    from strata.plans import layers

    columns = "OrderDate string, StockDate date, OrderNumber string, ProductKey bigint, CustomerKey bigint, TerritoryKey int, OrderLineItem int, OrderQuantity string"
    shard = lambda *orders: spark.createDataFrame([(day, None, o, 1, 1, 1, 1, n) for day, o, n in orders], columns)
    old = shard(("2021-01-30", "SO1", "2"), ("2021-02-01", "SO2", "2"), (None, "SO3", "2"), ("soon", "SO4", "2"), ("2021-03-01", "SO5", "1"))
    new = shard(("2021-02-01", "SO2", "2"), ("2021-02-01", "SO2", " 2"), ("2021-02-01", "SO2", " 2"), (None, "SO3", "2"), ("soon", "SO4", "3"), ("2021-04-01", "SO6", "1"))
    expected = sorted(map(str, silver_sales([old, new]).collect()))
    state, silver = f"{work}/state", f"{work}/silver"
    layers.start_sales_state(spark, [old], state, silver)
    # made-up damage: the files of March can no longer be read
    for file in glob.glob(f"{state}/merge=0/order_month=202103/*.parquet"):
        with open(file, "wb") as out:
            out.write(b"no parquet")
    for crc in glob.glob(f"{state}/merge=0/order_month=202103/.*.crc"):
        with open(crc, "wb") as out:
            out.write(b"")
    assert layers.merge_sales_shard(spark, state, silver, new, f"{work}/staging1") == 3
    assert layers.merge_sales_shard(spark, state, silver, new, f"{work}/staging2") == 0
    assert sorted(map(str, layers.read_merged(spark, silver).collect())) == expected


def test_runs_in_one_second_have_their_own_names():
    from datetime import datetime, timedelta, timezone

    from strata.plans.layers import _run_key

    first = datetime(2023, 1, 2, 6, 0, 0, 100, tzinfo=timezone.utc)
    assert _run_key(first) != _run_key(first + timedelta(microseconds=1))
    assert _run_key(first) == _run_key(first.astimezone(timezone(timedelta(hours=5))))


def test_a_failed_publish_leaves_every_earlier_copy_readable(spark, source, tmp_path):
    from strata.plans.layers import build_silver, run_gold
    from strata.sources.tables import read_raw_tables

    wh = Warehouse(str(tmp_path))
    silver = build_silver(read_raw_tables(spark, source))
    run_gold(spark, wh, f"{tmp_path}/staging1", silver)
    rows = lambda fmt: {n: sorted(map(str, wh.read(spark, "gold", n, fmt).collect())) for n in ("product_performance", "returns_performance")}
    before = rows("parquet"), rows("orc")

    def stop(name):
        raise OSError(f"stopped after {name}")

    with pytest.raises(OSError):
        run_gold(spark, wh, f"{tmp_path}/staging2", silver | {"Returns": silver["Returns"].limit(0)}, stop)
    with pytest.raises(Exception):  # the second format cannot be written
        Warehouse(str(tmp_path), mirrors=("no_such_format",)).publish("gold", {"product_performance": silver["Territory"]})
    assert (rows("parquet"), rows("orc")) == before


def test_releases_change_together_and_can_be_restored(spark, tmp_path):
    from strata.sinks.releases import release_tables

    wh = Warehouse(str(tmp_path), mirrors=())
    for release, count in (("monday", 1), ("tuesday", 2)):
        wh.write("silver", {n: spark.range(count) for n in ("a", "b")}, release)
        release_tables(spark, wh.root, {("silver", n): release for n in ("a", "b")}, release)
    opened = wh.opened(spark)
    wh.name_released(spark)
    assert spark.table("silver_a").count() == 2
    wh.restore(spark, "monday")
    assert [wh.read(spark, "silver", n).count() for n in ("a", "b")] == [1, 1] and spark.table("silver_a").count() == 1
    assert opened.read(spark, "silver", "b").count() == 2  # who opened the later release can finish
    with pytest.raises(ValueError):
        wh.restore(spark, "sunday")


def test_a_failed_bronze_write_logs_every_table(spark, tmp_path):
    tables = {"good": spark.range(3), "bad": spark.range(3).selectExpr("id", "raise_error('broken') AS x")}
    wh = Warehouse(str(tmp_path), mirrors=())
    with pytest.raises(LayerFailed):
        daily_run(spark, lambda s: tables, wh, TS1)
    rows = read_operations(spark, wh, "pipeline_execution_log", TS1).collect()
    assert {(r.layer, r.table_name, r.status) for r in rows} == {("bronze", "good", "FAILED"), ("bronze", "bad", "FAILED")}


def test_a_resumed_run_names_all_its_tables(spark, source, tmp_path):
    from strata.plans.layers import stored_tables

    wh = Warehouse(str(tmp_path), mirrors=())
    daily_run(spark, stored_tables(source), wh, TS1, layers=("bronze", "silver"))
    for name in [t.name for t in spark.catalog.listTables() if t.name.startswith("silver_")]:
        spark.sql(f"DROP VIEW {name}")
    daily_run(spark, stored_tables(source), wh, TS1)
    assert spark.table("silver_Sales").count() == wh.read(spark, "silver", "Sales").count() > 0

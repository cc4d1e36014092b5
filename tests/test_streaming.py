"""Feed parsing and the streaming jobs, with stops and restarts between file drops."""

import datetime as dt
import os
import time

import pytest

from strata.operators.enrich import product_lookup
from strata.streaming import feed as fd

UTC = dt.timezone.utc


def _ts(day, hour=0):
    return dt.datetime(2021, 3, day, hour, tzinfo=UTC)


# Made-up feed messages for the test: valid lines, a redelivery, a late
# delivery and malformed values (short, long, wrong separator, null, bad date).
MESSAGES = [
    (0, 1, _ts(1, 9), "SO1", "2021-03-01,2021-02-01,SO1,10,100,1,1,2"),
    (0, 2, _ts(2, 9), "SO1", "2021-03-01,2021-02-01,SO1,10,100,1,1,2"),
    (0, 3, _ts(1, 10), "SO1", "2021-03-01,2021-02-01,SO1,11,100,1,2,1"),
    (1, 1, _ts(9, 0), "SO2", "2021-03-02,,SO2,10,,2,1,3"),
    (1, 2, _ts(2, 1), "SO3", "2021-03-02,2021-02-01,SO3,10,101,2,1,1"),
    (1, 3, _ts(2, 2), "SO4", "2021-03-02,2021-02-01,SO"),
    (1, 4, _ts(2, 3), "SO5", "2021-03-02,2021-02-01,SO5,10,101,2,1,1,9"),
    (2, 1, _ts(2, 4), "SO6", "2021-03-02;2021-02-01;SO6;10;101;2;1;1"),
    (2, 2, _ts(2, 5), "SO7", None),
    (2, 3, _ts(2, 6), "SO8", "2021-02-30,2021-02-01,SO8,10,101,2,1,1"),
    (2, 4, _ts(3, 6), "SO3", "2021-03-02,2021-02-01,SO3,10,101,2,1,5"),
]


@pytest.fixture()
def messages(spark):
    return spark.createDataFrame(MESSAGES, fd.FEED_SCHEMA)


def test_parse_validity(messages):
    rows = {(r.feed_partition, r.feed_offset): r for r in fd.parse_messages(messages).collect()}
    valid = sorted(k for k, r in rows.items() if r._valid)
    assert valid == [(0, 1), (0, 2), (0, 3), (1, 1), (1, 2), (2, 4)]
    r = rows[(1, 1)]
    assert r.StockDate is None and r.CustomerKey is None and r.OrderQuantity == 3


def test_late_messages(messages):
    late = fd.late_messages(messages).collect()
    assert [(r.feed_partition, r.feed_offset) for r in late] == [(1, 1)]
    assert late[0].delay_hours == pytest.approx(7 * 24.0)


def test_first_deliveries(messages):
    got = {(r.message_key, r.message_value): r for r in fd.first_deliveries(fd.first_deliveries_agg(messages)).collect()}
    first = got[("SO1", "2021-03-01,2021-02-01,SO1,10,100,1,1,2")]
    assert (first.feed_partition, first.feed_offset, first.deliveries) == (0, 1, 2)
    assert ("SO7", None) not in got


def test_latest_lines(messages):
    got = {(r.OrderNumber, r.OrderLineItem): r for r in fd.latest_lines(fd.latest_lines_agg(messages)).collect()}
    assert got[("SO3", 1)].OrderQuantity == 5
    assert got[("SO1", 1)].updated_at.replace(tzinfo=None) == dt.datetime(2021, 3, 2, 9)


def _land(spark, rows, landing, name):
    spark.createDataFrame(rows, fd.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(landing, name))


def _stream(spark, landing):
    return spark.readStream.schema(fd.FEED_SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(landing)


def test_feed_ingest_exactly_once_across_restarts(spark, work):
    landing = os.path.join(work, "landing")
    halves = [MESSAGES[:5], MESSAGES[5:]]
    for i, rows in enumerate(halves):
        _land(spark, rows, landing, f"drop{i}")
        q = fd.start_feed_ingest(_stream(spark, landing), f"{work}/bronze", f"{work}/quarantine", f"{work}/ck")
        q.awaitTermination()
    # a restart with nothing new adds nothing
    fd.start_feed_ingest(_stream(spark, landing), f"{work}/bronze", f"{work}/quarantine", f"{work}/ck").awaitTermination()
    bronze = fd.read_batches(spark, f"{work}/bronze")
    quarantine = fd.read_batches(spark, f"{work}/quarantine")
    assert bronze.count() == 6 and quarantine.count() == 5
    assert bronze.select("feed_partition", "feed_offset").distinct().count() == 6


def test_update_streams_equal_batch(spark, work):
    landing = os.path.join(work, "landing")
    for i, rows in enumerate([MESSAGES[6:], MESSAGES[:6]]):
        _land(spark, rows, landing, f"drop{i}")
        fd.start_update_stream(fd.first_deliveries_agg(_stream(spark, landing)), f"{work}/dedup", f"{work}/ck1").awaitTermination()
        fd.start_update_stream(fd.latest_lines_agg(_stream(spark, landing)), f"{work}/upsert", f"{work}/ck2").awaitTermination()
    batch_dedup = fd.first_deliveries(fd.first_deliveries_agg(spark.createDataFrame(MESSAGES, fd.FEED_SCHEMA)))
    stream_dedup = fd.first_deliveries(fd.current_rows(spark, f"{work}/dedup", ["message_key", "message_value"]))
    assert sorted(map(tuple, stream_dedup.collect())) == sorted(map(tuple, batch_dedup.collect()))
    batch_up = fd.latest_lines(fd.latest_lines_agg(spark.createDataFrame(MESSAGES, fd.FEED_SCHEMA)))
    stream_up = fd.latest_lines(fd.current_rows(spark, f"{work}/upsert", ["OrderNumber", "OrderLineItem"]))
    assert sorted(map(tuple, stream_up.collect())) == sorted(map(tuple, batch_up.collect()))


def test_landing_files_each_once(spark, work):
    ddl = "a int, b string"
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for i in range(3):
        with open(os.path.join(landing, f"f{i}.csv"), "w") as fh:
            fh.write("a,b\n1,x\n1,x\n")
    fd.start_landing_ingest(spark, landing, ddl, f"{work}/bronze", f"{work}/ck").awaitTermination()
    with open(os.path.join(landing, "f0.csv"), "w") as fh:
        fh.write("a,b\n1,x\n1,x\n")
    with open(os.path.join(landing, "f3.csv"), "w") as fh:
        fh.write("a,b\n2,y\n")
    fd.start_landing_ingest(spark, landing, ddl, f"{work}/bronze", f"{work}/ck").awaitTermination()
    out = spark.read.parquet(f"{work}/bronze")
    assert out.count() == 7
    assert sorted(r[0] for r in out.groupBy("source_file").count().collect()) == ["f0.csv", "f1.csv", "f2.csv", "f3.csv"]


def test_territory_and_daily_feed_aggregates(spark, messages):
    product = spark.createDataFrame(
        [(10, "S", "P", "M", 2.5, "Bikes"), (10, "S", "P", "M", 2.5, "Bikes"), (11, "T", "Q", "N", 4.0, None)],
        "ProductKey bigint, ProductSKU string, ProductName string, ModelName string, ProductPrice double, ProductCategory string",
    )
    lookup = product_lookup(product)
    territory = spark.createDataFrame([(1, "R1", "C1", "K1"), (2, "R2", "C2", "K2")], "SalesTerritoryKey int, Region string, Country string, Continent string")
    lines = fd.parse_messages(messages).where("_valid").dropDuplicates(["message_key", "message_value"])
    terr = {r.Region: r for r in fd.territory_revenue(fd.territory_revenue_agg(lines, lookup, territory)).collect()}
    # SO1 line 1: 2 units x 2.5 on two lookup rows; line 2: 1 unit x 4.0
    assert terr["R1"].Feed_Revenue == pytest.approx(14.0) and terr["R1"].Feed_Units == 5 and terr["R1"].Feed_Lines == 3
    on_time = fd.on_time(fd.parse_messages(messages).where("_valid")).dropDuplicates(["message_key", "message_value"])
    daily = {str(r.OrderDate): r for r in fd.daily_revenue(fd.daily_revenue_agg(on_time, lookup)).collect()}
    # SO2 (published 7 days late) is left out of 2021-03-02
    assert daily["2021-03-02"].Daily_Lines == 4


def test_closed_days_leave_state(spark, work):
    product = spark.createDataFrame([(10, "S", "P", "M", 2.0, "Bikes")], "ProductKey bigint, ProductSKU string, ProductName string, ModelName string, ProductPrice double, ProductCategory string")
    lookup = product_lookup(product)
    # Made-up feed: one day in March, then orders ten days later, then a late redelivery.
    first = [(0, 1, _ts(1, 9), "SO1", "2021-03-01,,SO1,10,1,1,1,2"), (0, 2, _ts(1, 10), "SO1", "2021-03-01,,SO1,10,1,1,1,2")]
    later = [(0, 3, _ts(11, 9), "SO9", "2021-03-11,,SO9,10,1,1,1,1")]
    after = [(0, 4, _ts(12, 9), "SO10", "2021-03-12,,SO10,10,1,1,1,1"), (0, 5, _ts(12, 10), "SO1", "2021-03-01,,SO1,10,1,1,1,2")]
    landing = os.path.join(work, "landing")
    states = []
    for i, rows in enumerate([first, later, after]):
        _land(spark, rows, landing, f"drop{i}")
        q = fd.start_update_stream(fd.closing_daily_revenue_agg(_stream(spark, landing), lookup), f"{work}/daily", f"{work}/ck")
        q.awaitTermination()
        states.append(q.lastProgress["stateOperators"][-1]["numRowsTotal"] if q.lastProgress else None)
    out = {str(r.OrderDate): r for r in fd.daily_revenue(fd.current_rows(spark, f"{work}/daily", ["OrderDate"])).collect()}
    assert out["2021-03-01"].Daily_Revenue == pytest.approx(4.0) and out["2021-03-01"].Daily_Lines == 1
    assert set(out) == {"2021-03-01", "2021-03-11", "2021-03-12"}
    # once orders dated after March 1st's close have been seen, its day state is gone
    assert states[-1] is not None and states[-1] <= 2


def test_a_far_dated_order_costs_no_other_day(spark, work):
    product = spark.createDataFrame([(10, "S", "P", "M", 2.0, "Bikes")], "ProductKey bigint, ProductSKU string, ProductName string, ModelName string, ProductPrice double, ProductCategory string")
    # Made-up feed: an order dated 2031, then on-time orders of the next days.
    drops = [
        [(0, 1, _ts(1, 9), "SO1", "2021-03-01,,SO1,10,1,1,1,2"), (0, 2, _ts(1, 10), "SO2", "2031-01-01,,SO2,10,1,1,1,5")],
        [(0, 3, _ts(2, 9), "SO3", "2021-03-02,,SO3,10,1,1,1,1")],
        [(0, 4, _ts(3, 9), "SO4", "2021-03-03,,SO4,10,1,1,1,1"), (0, 5, _ts(3, 10), "SO2", "2031-01-01,,SO2,10,1,1,1,5")],
    ]
    landing = os.path.join(work, "landing")
    for i, rows in enumerate(drops):
        _land(spark, rows, landing, f"drop{i}")
        fd.start_update_stream(fd.closing_daily_revenue_agg(_stream(spark, landing), product_lookup(product)), f"{work}/daily", f"{work}/ck").awaitTermination()
    out = {str(r.OrderDate): (r.Daily_Revenue, r.Daily_Lines) for r in fd.daily_revenue(fd.current_rows(spark, f"{work}/daily", ["OrderDate"])).collect()}
    assert out == {"2021-03-01": (4.0, 1), "2021-03-02": (2.0, 1), "2021-03-03": (2.0, 1), "2031-01-01": (10.0, 1)}


def test_a_file_with_an_old_time_is_loaded(spark, work):
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for name, age in (("new.csv", 0), ("old.csv", 30 * 86400)):
        with open(os.path.join(landing, name), "w") as fh:
            fh.write("a\n1\n")
        os.utime(os.path.join(landing, name), (time.time() - age,) * 2)
        fd.start_landing_ingest(spark, landing, "a int", f"{work}/bronze", f"{work}/ck").awaitTermination()
    assert spark.read.parquet(f"{work}/bronze").count() == 2


def test_a_value_that_ends_in_a_line_break_is_malformed(spark):
    rows = [(0, 1, _ts(1, 9), "SO1", "2021-03-01,,SO1,10,1,1,1,2\n"), (0, 2, _ts(1, 9), "SO1", "2021-03-01,,SO1,10,1,1,1,2")]
    assert fd.feed_rows(spark.createDataFrame(rows, fd.FEED_SCHEMA)).count() == 1


def test_rows_and_quarantine_split_the_feed(messages):
    rows, bad = fd.feed_rows(messages), fd.feed_quarantine(messages)
    assert rows.count() + bad.count() == messages.count()
    keys = {(r.feed_partition, r.feed_offset) for r in rows.collect()}
    assert keys.isdisjoint((r.feed_partition, r.feed_offset) for r in bad.collect())


def test_each_message_is_split_and_parsed_once(messages):
    plan = fd.feed_rows(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(message_value") == 1 and plan.count("as date)") == 2

"""The current order-line table: corrections, cancellations and repeated batches."""

import datetime as dt
import os

import pytest

from strata.streaming import current, feed


def _at(hour):
    return dt.datetime(2021, 3, 1, hour, tzinfo=dt.timezone.utc)


def _order(offset, hour, number, line, product, quantity):
    return (0, offset, _at(hour), number, f"2021-03-01,,{number},{product},1,1,{line},{quantity}")


def _cancel(offset, value):
    return (1, offset, _at(1), (value or "").split(",")[0], value)


# Made-up batches of orders and cancellations: order SO10003 is cancelled before it
# arrives, line 2 of SO10001 after it did, and two cancellations are malformed.
BATCHES = [
    ([_order(1, 2, "SO10001", 1, 10, 2), _order(2, 2, "SO10001", 2, 11, 1)], [_cancel(1, "SO10003,"), _cancel(2, "SO10001;1")]),
    ([_order(3, 5, "SO10001", 1, 12, 7), _order(4, 4, "SO10003", 1, 10, 9)], [_cancel(3, "SO10001,2"), _cancel(4, None)]),
    ([_order(5, 3, "SO10001", 1, 10, 4), _order(6, 9, "SO10001", 2, 11, 8), _order(7, 9, "SO20000", 1, 10, 1)], []),
]


def _lines(spark, path):
    return {(r.OrderNumber, r.OrderLineItem): (r.ProductKey, r.OrderQuantity) for r in current.current_lines(spark, path).collect()}


@pytest.fixture()
def lookup(spark):
    rows = [(k, float(k), f"P{k}", "Bikes") for k in (10, 11, 12)]
    return spark.createDataFrame(rows, "ProductKey bigint, UnitPrice double, ProductName string, ProductCategory string")


def test_merge_keeps_latest_lines_and_repeats_change_nothing(spark, work, lookup):
    frame = lambda rows: spark.createDataFrame(rows, feed.FEED_SCHEMA)
    for i, (orders, cancels) in enumerate(BATCHES):
        for _ in range(2):
            current.merge_lines(frame(orders), frame(cancels), work, i, folders=4)
        if i == 0:
            assert _lines(spark, work) == {("SO10001", 1): (10, 2), ("SO10001", 2): (11, 1)}
    assert _lines(spark, work) == {("SO10001", 1): (12, 7), ("SO20000", 1): (10, 1)}
    mart = current.current_product_performance(spark, work, lookup).collect()
    assert {r.ProductKey: (r.total_revenue, r.Units_Sold, r.Total_Orders) for r in mart} == {12: (84.0, 7, 1), 10: (10.0, 1, 1)}
    # two copies of each folder at most, however many batches came
    assert len([d for d in os.listdir(f"{work}/lines") if d.startswith("copy=")]) <= 4


def test_cancellation_format(spark):
    values = ["SO1,2", "SO1,", "SO1", ",1", "SO1,+2", "SO1,2,3", "SO1,99999999999", "SO1;2", None]
    rows = spark.createDataFrame([_cancel(i, v) for i, v in enumerate(values)], feed.FEED_SCHEMA)
    valid = current.parse_cancellations(rows).where("_valid").orderBy("feed_offset").collect()
    assert [(r.OrderNumber, r.OrderLineItem) for r in valid] == [("SO1", 2), ("SO1", None)]


def test_live_products_over_restarts(spark, work, lookup):
    stream = lambda name: spark.readStream.schema(feed.FEED_SCHEMA).parquet(f"{work}/{name}")
    for orders, cancels in BATCHES:
        for name, rows in (("orders", orders), ("cancels", cancels)):
            spark.createDataFrame(rows, feed.FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/{name}")
        current.start_live_products(stream("orders"), stream("cancels"), lookup, f"{work}/out", f"{work}/ck", folders=4).awaitTermination()
    mart = spark.read.parquet(f"{work}/out/product_performance").collect()
    assert {r.ProductKey: r.Units_Sold for r in mart} == {12: 7, 10: 1}
    assert feed.read_batches(spark, f"{work}/out/quarantine").count() == 2


def test_each_day_is_written_once_when_it_closes(spark, work, lookup):
    def day(offset, d):
        return (0, offset, dt.datetime(2021, 3, d, 8, tzinfo=dt.timezone.utc), f"SO{offset}", f"2021-03-{d:02d},,SO{offset},10,1,1,1,1")

    def run(rows, name):
        rows.coalesce(1).write.parquet(f"{work}/stage-{name}")
        os.makedirs(f"{work}/in", exist_ok=True)
        part = next(f for f in os.listdir(f"{work}/stage-{name}") if f.endswith(".parquet"))
        os.link(f"{work}/stage-{name}/{part}", f"{work}/in/{name}.parquet")
        days = feed.closing_daily_revenue_agg(spark.readStream.schema(feed.FEED_SCHEMA).parquet(f"{work}/in"), lookup)
        feed.start_closed_groups(days, f"{work}/days", f"{work}/ck").awaitTermination()
        return sorted(r.OrderDate.day for r in feed.read_batches(spark, f"{work}/days", days.schema).collect())

    frame = lambda rows: spark.createDataFrame(rows, feed.FEED_SCHEMA)
    assert run(frame([day(1, 1), day(2, 2)]), "a") == []
    assert run(frame([day(3, 2), day(4, 7)]), "b") == [1, 2]
    assert run(feed.end_of_feed(spark), "c") == [1, 2, 7]

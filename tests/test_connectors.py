"""Table formats and sources that need connectors: exercised when installed, skipped otherwise."""

import pytest

from strata.plans.layers import Warehouse
from strata.sinks import publish_layer


def _has_format(spark, fmt, work):
    try:
        spark.range(1).write.format(fmt).mode("overwrite").save(f"{work}/probe-{fmt}")
        return True
    except Exception:
        return False


@pytest.mark.parametrize("fmt", ["delta", "iceberg"])
def test_publish_to_transactional_format(spark, work, fmt):
    if not _has_format(spark, fmt, work):
        pytest.skip(f"{fmt} connector not installed")
    df = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    out = publish_layer({"t": df}, work, "bronze", "parquet", (fmt,))
    assert out["t"].count() == 2
    assert Warehouse(work, "parquet", (fmt,)).read(spark, "bronze", "t", fmt).count() == 2


def test_kafka_source_available_or_skipped(spark):
    from strata.streaming.feed import MESSAGE_COLUMNS, kafka_feed

    try:
        stream = kafka_feed(spark, "localhost:9", "orders")
    except Exception:
        pytest.skip("kafka connector not installed")
    assert tuple(stream.columns) == MESSAGE_COLUMNS

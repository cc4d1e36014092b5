"""Skew-split dimension joins give the same rows as a plain join."""

import random

from strata.operators.joins import dimension_join, hot_keys


def _facts(spark):
    # made-up fact rows: key 214 on about a third of them, plus a null and an unknown key
    random.seed(5)
    rows = [(214 if random.random() < 0.35 else random.randint(1, 300), i) for i in range(20000)]
    rows += [(None, -1), (999, -2)]
    return spark.createDataFrame(rows, "k int, line int")


def test_hot_keys_found(spark):
    assert hot_keys(_facts(spark), "k", fraction=0.2)[0] == 214


def test_split_join_equals_plain_join(spark):
    fact = _facts(spark)
    dim = spark.createDataFrame([(k, f"n{k}") for k in range(1, 301)] + [(214, "again")], "k int, name string")
    plain_inner = sorted(map(tuple, fact.join(dim, "k", "inner").collect()), key=str)
    plain_left = sorted(map(tuple, fact.join(dim, "k", "left").collect()), key=str)
    for bound in (10, 10_000):
        assert sorted(map(tuple, dimension_join(fact, dim, "k", max_broadcast_rows=bound).collect()), key=str) == plain_inner
        assert sorted(map(tuple, dimension_join(fact, dim, "k", "left", max_broadcast_rows=bound).collect()), key=str) == plain_left


def test_differently_named_keys(spark):
    fact = _facts(spark)
    dim = spark.createDataFrame([(k, f"n{k}") for k in range(1, 301)], "dk int, name string")
    got = dimension_join(fact, dim, "k", dim_key="dk", max_broadcast_rows=10)
    assert got.columns == ["k", "line", "dk", "name"]
    assert got.count() == fact.join(dim, fact.k == dim.dk).count()


def test_hot_keys_are_spread_in_one_pass(spark, work):
    from pyspark.sql import functions as F

    _facts(spark).write.parquet(f"{work}/fact")
    fact = spark.read.parquet(f"{work}/fact")
    dim = spark.createDataFrame([(k, f"n{k}") for k in range(1, 301)], "k int, name string")
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        joined = dimension_join(fact, dim, "k", max_broadcast_rows=10)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1
        tasks = joined.where("k = 214").groupBy(F.spark_partition_id()).count().count()
        assert tasks == int(spark.conf.get("spark.sql.shuffle.partitions"))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)

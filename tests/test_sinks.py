"""Writers round-trip on Parquet and ORC; catalog writes match columns by name."""

import uuid

import pytest
from pyspark.sql import functions as F

from strata.sinks import (
    append_batch,
    create_if_absent,
    insert_overwrite_by_name,
    overwrite_path,
    publish_catalog_table,
    publish_layer,
    read_batch_history,
    replace_table,
)


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_overwrite_replaces_rows(spark, work, fmt):
    path = f"{work}/t"
    overwrite_path(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"), path, fmt)
    overwrite_path(spark.createDataFrame([(3, "c")], "k int, v string"), path, fmt)
    assert [tuple(r) for r in spark.read.format(fmt).load(path).collect()] == [(3, "c")]


def test_publish_layer_mirrors_equal_primary(spark, work):
    df = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    out = publish_layer({"t": df}, work, "bronze", "parquet", ("orc",))
    primary = sorted(map(tuple, out["t"].collect()), key=str)
    mirror = sorted(map(tuple, spark.read.orc(f"{work}/bronze/orc/t").collect()), key=str)
    assert primary == mirror == sorted([(1, None), (1, None), (2, "x")], key=str)


def test_text_mirrors_are_compressed(spark, work):
    df = spark.range(1000).selectExpr("id", "'the same words' AS v")
    publish_layer({"t": df}, work, "bronze", "parquet", ("json",))
    mirror = spark.read.schema("id bigint, v string").json(f"{work}/bronze/json/t")
    assert all(file.endswith(".json.gz") for file in mirror.inputFiles())
    assert mirror.exceptAll(df).count() == 0 and mirror.count() == 1000


def test_append_batch_retry_replaces_own_rows(spark, work):
    path = f"{work}/hist"
    df = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    for batch in ["b1", "b1", "b2"]:
        append_batch(df, path, batch)
    counts = {r.batch_id: r["count"] for r in spark.read.parquet(path).groupBy("batch_id").count().collect()}
    assert counts == {"b1": 3, "b2": 3}


def test_an_empty_retry_empties_its_batch_and_ids_stay_text(spark, work):
    path = f"{work}/hist"
    df = spark.createDataFrame([(1,), (2,)], "k int")
    for batch, rows in (("001", df), ("a/b =", df), ("b2", df), ("b2", df.limit(0))):
        append_batch(rows, path, batch)
    counts = {r.batch_id: r["count"] for r in read_batch_history(spark, path).groupBy("batch_id").count().collect()}
    assert counts == {"001": 2, "a/b =": 2}


@pytest.fixture()
def database(spark, work):
    db = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{work}/db'")
    yield db
    spark.sql(f"DROP DATABASE {db} CASCADE")


def test_catalog_create_insert_by_name_replace(spark, database):
    t = f"{database}.sales"
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    assert create_if_absent(first, t)
    assert not create_if_absent(spark.createDataFrame([(9, "z")], "k int, v string"), t)
    reordered = spark.createDataFrame([("b", 2), ("c", 3)], "v string, k int")
    insert_overwrite_by_name(reordered, t)
    assert sorted(map(tuple, spark.table(t).collect())) == [(2, "b"), (3, "c")]
    assert spark.table(t).columns == ["k", "v"]
    replace_table(spark.createDataFrame([(5, "e", True)], "k int, v string, w boolean"), t)
    assert spark.table(t).columns == ["k", "v", "w"]
    publish_catalog_table(spark.createDataFrame([(True, "f", 6)], "w boolean, v string, k int"), t)
    assert [tuple(r) for r in spark.table(t).collect()] == [(6, "f", True)]


def test_insert_by_name_rejects_missing_column(spark, database):
    t = f"{database}.x"
    create_if_absent(spark.createDataFrame([(1, "a")], "k int, v string"), t)
    with pytest.raises(ValueError):
        insert_overwrite_by_name(spark.createDataFrame([(1,)], "k int").withColumn("z", F.lit(1)), t)


def test_history_keeps_new_and_retyped_columns(spark, work):
    path = f"{work}/hist"
    append_batch(spark.createDataFrame([(1, 5, "a")], "k int, n int, old string"), path, "d1")
    append_batch(spark.createDataFrame([(2, "x", 1.5)], "k bigint, n string, new double"), path, "d 2")
    append_batch(spark.createDataFrame([(3, 7, "b")], "k int, n int, old string"), path, "d3")
    history = read_batch_history(spark, path)
    assert history.schema.simpleString() == "struct<k:bigint,n:string,new:double,old:string,batch_id:string>"
    assert sorted(map(tuple, history.collect())) == [(1, "5", None, "a", "d1"), (2, "x", 1.5, None, "d 2"), (3, "7", None, "b", "d3")]

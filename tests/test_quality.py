import random

from pyspark.sql import functions as F

from strata.operators.quality import (
    approx_column_profile,
    column_profile,
    key_coverage,
    quality_row,
    row_hashes,
    rule_counts,
    sales_rule_failures,
    shard_overlap_report,
)


def test_quality_counts_with_nulls(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, None), (1, 2)], "a int, b int")
    r = quality_row("bronze", "t", df).first()
    assert (r.row_count, r.distinct_count, r.duplicate_count, r.null_count, r.quality_status) == (4, 3, 1, 4, "FAIL")
    clean = quality_row("bronze", "t", spark.createDataFrame([(1, 2), (3, 4)], "a int, b int")).first()
    assert clean.quality_status == "PASS"
    limits = quality_row("bronze", "t", df, duplicate_limit=1, null_limit=4).first()
    assert limits.quality_status == "PASS"


def test_row_hashes_are_short_and_tell_nulls_apart(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", "a"), (None, None)], "a string, b string")
    hashes = df.select(*row_hashes(df))
    assert [kind for _, kind in hashes.dtypes] == ["bigint", "int"]
    assert all(hashes.select(c).distinct().count() == 4 for c in hashes.columns)


def test_quality_empty_table(spark):
    r = quality_row("bronze", "t", spark.createDataFrame([], "a int")).first()
    assert (r.row_count, r.distinct_count, r.duplicate_count, r.null_count, r.quality_status) == (0, 0, 0, 0, "FAIL")


def test_column_profile_exact_text(spark):
    df = spark.createDataFrame([("Wheels", 1), ("wheels ", 1), ("Wheels", None), (None, 2)], "s string, n int")
    rows = {r.column_name: r for r in column_profile({"t": df}).collect()}
    assert (rows["s"].distinct_count, rows["s"].null_count, rows["s"].row_count) == (2, 1, 4)
    assert (rows["n"].distinct_count, rows["n"].column_position, rows["n"].data_type) == (2, 2, "int")
    approx = {r.column_name: r for r in approx_column_profile({"t": df}).collect()}
    assert approx["s"].approx_distinct == 2


def test_key_coverage(spark):
    fact = spark.createDataFrame([(1,), (1,), (None,), (7,), (7,), (8,)], "k int")
    dim = spark.createDataFrame([(1,), (2,)], "k int")
    r = key_coverage(fact, "F", "k", dim).first()
    assert (r.total_rows, r.null_rows, r.unmatched_rows, r.unmatched_keys) == (6, 1, 3, 2)


def test_sales_rules(spark):
    # made-up raw sales rows: one clean, one failing most rules, one with a negative quantity
    rows = spark.createDataFrame(
        [("t", "SO1", "2020-01-01", 1, 1, 1, "2"), ("t", None, None, 9, None, 9, "x"), ("t", "SO2", "2020-01-02", 1, 1, 1, "-1")],
        "table_name string, OrderNumber string, OrderDate string, ProductKey bigint, TerritoryKey int, CustomerKey bigint, OrderQuantity string",
    )
    dims = spark.createDataFrame([(1,)], "k bigint")
    checked = sales_rule_failures(rows, dims.withColumnRenamed("k", "ProductKey"), dims.withColumnRenamed("k", "SalesTerritoryKey"), dims.withColumnRenamed("k", "CustomerKey"))
    counts = {r.rule: r.failing_rows for r in rule_counts(checked).collect()}
    assert counts == {
        "null_order_number": 1, "null_order_date": 1, "bad_quantity": 2, "unknown_product": 1,
        "unknown_territory": 1, "unknown_customer": 1, "passed": 1,
    }


def test_shard_overlap(spark):
    a = spark.createDataFrame([("2020-12-31", "SO1", "1"), ("2020-12-31", "SO1", "1"), ("2021-01-02", "SO2", "2")], "d string, n string, q string")
    a = a.select(F.to_date("d").alias("OrderDate"), F.col("n").alias("OrderNumber"), F.col("q").cast("int").alias("OrderQuantity"))
    b = spark.createDataFrame([("2020-12-31", "SO1", "1"), (None, "SO3", " 1")], "d string, n string, q string")
    b = b.select(F.to_date("d").alias("OrderDate"), F.col("n").alias("OrderNumber"), F.col("q").alias("OrderQuantity"))
    got = {r.table_name: tuple(r)[1:] for r in shard_overlap_report({"a": a, "b": b}, {"a": 2020, "b": 2021}).collect()}
    assert got["a"] == (3, 0, 1, 2)
    assert got["b"] == (2, 1, 1, 1)


def test_validation_outputs_add_up(spark, data_dir, tmp_path):
    import os

    from strata.plans import star

    folder = os.path.join(data_dir, "odd")
    out = str(tmp_path / "validation")
    counts = {(r.table_name, r.rule): r.failing_rows for r in star.sales_validation_quarantine(spark, folder, out).collect()}
    valid = spark.read.parquet(f"{out}/valid")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    total = sum(spark.read.parquet(f"{folder}/sales_{y}.parquet").count() for y in (2020, 2021, 2022))
    assert valid.count() + quarantine.count() == total
    assert valid.count() == sum(v for (t, rule), v in counts.items() if rule == "passed")
    assert quarantine.where(F.size("reasons") == 0).count() == 0


def test_empty_tables_keep_their_rows(spark):
    none = spark.createDataFrame([], "a int, b string")
    for profile in (column_profile, approx_column_profile):
        rows = profile({"t": none}).collect()
        assert [(r.column_name, r.data_type, r.row_count, r.null_count, r[-1]) for r in sorted(rows, key=lambda r: r.column_position)] == [("a", "int", 0, 0, 0), ("b", "string", 0, 0, 0)]
    checked = spark.createDataFrame([], "table_name string, reasons array<string>")
    counts = rule_counts(checked, ["sales_2020"]).collect()
    assert len(counts) == 7 and {(r.table_name, r.failing_rows) for r in counts} == {("sales_2020", 0)}


def test_distinct_rows_are_counted_without_shuffling_them(spark):
    # nulls in different places, text split differently and both zeros
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("ab", "c", 1.0), ("a", "bc", 1.0), (None, None, None), (None, None, None), ("", None, 0.0)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    got = quality_row("bronze", "t", df)
    r = got.first()
    assert r.distinct_count == df.distinct().count() == 6
    assert (r.row_count, r.duplicate_count, r.null_count) == (8, 2, 10)
    shuffled = [line for line in got._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffled and not any("x#" in line or "y#" in line for line in shuffled)

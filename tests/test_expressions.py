import pytest
from pyspark.sql import functions as F

from strata.functions import month_name, parse_iso_date, parse_quantity, parse_strict_int


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_quantity_cases(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        cases = [
            ("1", 1), (" 2", 2), ("2.0", 2), ("2.7", 2), ("-1", -1), ("-0.5", 0), ("+3", 3),
            ("3000000000", None), ("2147483647", 2147483647), ("", None), ("x", None), ("two", None),
            ("N/A", None), ("1e2", None), (None, None), (" 4 ", 4), ("1.", None),
        ]
        df = spark.createDataFrame([(c,) for c, _ in cases], "q string")
        got = [r[0] for r in df.select(parse_quantity("q")).collect()]
        assert got == [want for _, want in cases]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")


def test_parse_quantity_from_int(spark):
    df = spark.createDataFrame([(5,), (None,)], "q int")
    assert [r[0] for r in df.select(parse_quantity("q")).collect()] == [5, None]


def test_strict_int_and_date(spark):
    df = spark.createDataFrame([("12", "2020-02-29"), (" 1", "2020-02-30"), ("1.0", "1/2/2020"), ("99999999999", "")], "i string, d string")
    rows = df.select(parse_strict_int("i").alias("i"), parse_iso_date("d").alias("d")).collect()
    assert [r.i for r in rows] == [12, None, None, None]
    assert [str(r.d) if r.d else None for r in rows] == ["2020-02-29", None, None, None]


def test_month_name_is_full_english(spark):
    df = spark.createDataFrame([("2020-01-15",), ("2021-09-01",)], "d string").select(F.to_date("d").alias("d"))
    assert [r[0] for r in df.select(month_name("d")).collect()] == ["January", "September"]


def test_prices_keep_their_decimals(spark):
    from strata.functions import line_revenue

    for units in ("int", "bigint"):  # single lines, and units added up first
        row = spark.createDataFrame([(3, 0.0123456789), (7, 1234567.891)], f"q {units}, p double").select(line_revenue("q", "p")).collect()
        assert [r[0] for r in row] == [0.0370370367, 8641975.237]


def test_quantities_in_plain_digits_need_no_trimming(spark):
    # made-up quantities around the length that is read without trimming
    texts = ["0", "007", "999999999", "1000000000", "2147483647", "2147483648", " 5 ", "-3", "+4", "2.9", "5\n", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_quantity("t")).collect()
    assert [r[0] for r in rows] == [0, 7, 999999999, 1000000000, 2147483647, None, 5, -3, 4, 2, 5, None, None]

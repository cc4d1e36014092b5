"""Stored column profiles against exact counts."""

from strata.operators.profiles import profile_history, record_profiles


def test_profiles_merge_over_deliveries(spark, work):
    first = spark.range(3000).selectExpr("id AS k", "CAST(NULL AS string) AS empty", "if(id % 3 = 0, NULL, id % 7) AS few")
    later = spark.range(2000, 6000).selectExpr("id AS k", "'x' AS empty", "id % 11 AS few", "1.5 AS new")
    for day, df in (("2023-01-01", first), ("2023-01-02", later), ("2023-01-02", later)):
        record_profiles(f"{work}/p", {"t": df}, day)
    got = {(str(r.delivery_date), r.column_name): r for r in profile_history(spark, f"{work}/p").collect()}
    assert len(got) == 7 and {r.row_count for (day, _), r in got.items() if day == "2023-01-02"} == {4000}
    near = lambda estimate, exact: abs(estimate - exact) <= 0.05 * exact
    assert near(got["2023-01-01", "k"].approx_distinct, 3000) and near(got["2023-01-02", "k"].approx_distinct_so_far, 6000)
    assert got["2023-01-01", "empty"][3:] == (3000, 3000, 0, 0) and got["2023-01-02", "empty"].approx_distinct_so_far == 1
    assert (got["2023-01-01", "few"].null_count, got["2023-01-01", "few"].approx_distinct, got["2023-01-02", "few"].approx_distinct_so_far) == (1000, 7, 11)


def test_an_empty_table_has_a_profile(spark, work):
    record_profiles(f"{work}/p", {"t": spark.range(0)}, "2023-01-01")
    assert [tuple(r)[1:] for r in profile_history(spark, f"{work}/p").collect()] == [("t", "id", 0, 0, 0, 0)]

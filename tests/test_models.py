"""Models checked on held-out data."""

import math
import random

import pytest

from strata.operators.models import fit_return_model, monthly_revenue_forecast, product_return_counts, score_products


def test_forecast_recovers_trend_and_season(spark):
    # Made-up monthly history: trend plus a December peak, two categories.
    rows = []
    for cat, base in (("Bikes", 1000.0), ("Clothing", 200.0)):
        for i in range(36):
            year, month = 2020 + i // 12, i % 12 + 1
            rows.append((cat, year, month, base + 10.0 * i + (300.0 if month == 12 else 0.0)))
    history = spark.createDataFrame([r for r in rows if (r[1], r[2]) < (2022, 10)], "ProductCategory string, CalendarYear int, MonthNumber int, revenue double")
    held_out = {(r[0], r[1], r[2]): r[3] for r in rows if (r[1], r[2]) >= (2022, 10)}
    got = {(r.ProductCategory, r.CalendarYear, r.MonthNumber): r.forecast_revenue for r in monthly_revenue_forecast(history, horizon=3).collect()}
    assert set(got) == set(held_out)
    for key, want in held_out.items():
        assert got[key] == pytest.approx(want, rel=1e-6)
    # an exact trend-plus-season history backtests with no error
    mapes = {r.backtest_mape for r in monthly_revenue_forecast(history, horizon=3).collect()}
    assert all(m == pytest.approx(0.0, abs=1e-9) for m in mapes)


def test_forecast_of_a_short_history(spark):
    h = spark.createDataFrame([("A", 2022, 1, 1.0), ("A", 2022, 2, 2.0), ("B", 2022, 5, 7.0)], "ProductCategory string, CalendarYear int, MonthNumber int, revenue double")
    rows = monthly_revenue_forecast(h, horizon=3).collect()
    assert sorted((r.ProductCategory, r.MonthNumber) for r in rows) == [("A", 3), ("A", 4), ("A", 5), ("B", 6), ("B", 7), ("B", 8)]
    assert all(0 <= r.forecast_revenue < 50 for r in rows)


def test_returned_units_are_the_true_figure(spark):
    sales = spark.createDataFrame([(1, 2)], "ProductKey bigint, OrderQuantity int")
    returns = spark.createDataFrame([(1, 5)], "ProductKey bigint, ReturnQuantity int")
    columns = "ProductKey bigint, ModelName string, ProductCategory string, ProductSubCategory string, Color string, Size string, Style string, ProductPrice double, ProductCost double"
    product = spark.createDataFrame([(1, "M", "C", "S", "r", "L", "U", 2.0, 1.0)], columns)
    row = product_return_counts(sales, returns, product).first()
    assert (row.units_sold, row.units_returned) == (2, 5)


def test_return_model_beats_global_share_on_held_out_products(spark):
    # Made-up products: one category returns far more often than the others.
    random.seed(3)
    rows = []
    for key in range(400):
        cat = ["Bikes", "Clothing", "Accessories"][key % 3]
        rate = 0.20 if cat == "Clothing" else 0.02
        sold = random.randint(50, 400)
        back = sum(random.random() < rate for _ in range(sold))
        rows.append((key, f"M{key % 17}", cat, f"S{key % 5}", None, "M", "U", 10.0 + key % 7, 5.0, sold, back))
    schema = (
        "ProductKey bigint, ProductName string, ProductCategory string, ProductSubCategory string, Color string, "
        "Size string, Style string, price double, cost double, units_sold bigint, units_returned bigint"
    )
    counts = spark.createDataFrame(rows, schema)
    train, test = counts.where("ProductKey % 4 <> 0"), counts.where("ProductKey % 4 = 0")
    model = fit_return_model(train)
    scored = score_products(model, test).collect()
    overall = sum(r[10] for r in rows if r[0] % 4 != 0) / sum(r[9] for r in rows if r[0] % 4 != 0)
    model_err = sum(r.units_sold * (r.predicted_share - r.observed_share) ** 2 for r in scored)
    base_err = sum(r.units_sold * (overall - r.observed_share) ** 2 for r in scored)
    assert model_err < 0.5 * base_err
    clothing = [r.predicted_share for r in scored if r.ProductCategory == "Clothing"]
    others = [r.predicted_share for r in scored if r.ProductCategory != "Clothing"]
    assert min(clothing) > max(others)
    assert all(0.0 <= r.predicted_share <= 1.0 and not math.isnan(r.predicted_share) for r in scored)

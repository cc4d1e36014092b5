"""Forecasting and propensity models over the star schema.

* ``monthly_revenue_forecast``: per product category, a least-squares fit of
  monthly revenue on a linear trend plus month-of-year effects (of all fits
  equally good, as in a short history, the one with the smallest effects),
  extrapolated for the next months, with the error
  of the same fit on the last months held out (``backtest_mape``). Each category's
  history is one row per month, so the per-group fit in ``applyInPandas`` holds
  at most a few dozen rows whatever the size of the facts.
* ``return_propensity_model``: a binomial logistic regression (Spark ML) of
  "a sold unit comes back" on product attributes, trained on per-product unit
  counts as instance weights, scoring every sold product by predicted return
  share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.marts import sales_rollup

FORECAST_SCHEMA = (
    "ProductCategory string, CalendarYear int, MonthNumber int, forecast_revenue double, "
    "history_months int, backtest_mape double"
)


def monthly_category_revenue(sales: DataFrame, lookup: DataFrame) -> DataFrame:
    """Exact monthly revenue per product category (null dates left out)."""
    dated = sales.where(F.col("OrderDate").isNotNull()).withColumns(
        {"CalendarYear": F.year("OrderDate").cast("int"), "MonthNumber": F.month("OrderDate").cast("int")}
    )
    r = sales_rollup(dated, ["CalendarYear", "MonthNumber"])
    j = r.join(lookup.select("ProductKey", "UnitPrice", "ProductCategory"), "ProductKey")
    return j.groupBy("ProductCategory", "CalendarYear", "MonthNumber").agg(
        F.coalesce(F.sum(F.col("qty") * F.col("UnitPrice").cast("decimal(18,4)")).cast("double"), F.lit(0.0)).alias("revenue")
    )


def _design(t: np.ndarray, months: np.ndarray) -> np.ndarray:
    effects = [(months == m).astype(float) for m in range(2, 13)]
    return np.column_stack([np.ones_like(t, dtype=float), t.astype(float), *effects])


def _fit(full_t: np.ndarray, full_y: np.ndarray, future: np.ndarray) -> np.ndarray:
    """Least-squares trend and month effects, evaluated at ``future``."""
    start = full_t.min()
    coef, *_ = np.linalg.lstsq(_design(full_t - start, full_t % 12 + 1), full_y, rcond=None)
    return np.maximum(_design(future - start, future % 12 + 1) @ coef, 0.0)


def _fit_and_forecast(horizon: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        t = (pdf["CalendarYear"].to_numpy() * 12 + pdf["MonthNumber"].to_numpy() - 1).astype(int)
        y = pdf["revenue"].to_numpy(dtype=float)
        category = pdf["ProductCategory"].iloc[0]
        # Months without sales count as zero revenue inside the observed span.
        full_t = np.arange(t.min(), t.max() + 1)
        full_y = np.zeros(len(full_t))
        full_y[t - t.min()] = y
        future = np.arange(full_t.max() + 1, full_t.max() + 1 + horizon)
        pred = _fit(full_t, full_y, future)
        # Backtest: refit without the last ``horizon`` months and score them.
        mape = np.nan
        if len(full_t) > horizon:
            held = full_y[-horizon:]
            back = _fit(full_t[:-horizon], full_y[:-horizon], full_t[-horizon:])
            nonzero = held != 0
            if nonzero.any():
                mape = float(np.mean(np.abs(back[nonzero] - held[nonzero]) / np.abs(held[nonzero])))
        return pd.DataFrame(
            {
                "ProductCategory": category,
                "CalendarYear": (future // 12).astype("int32"),
                "MonthNumber": (future % 12 + 1).astype("int32"),
                "forecast_revenue": pred.astype(float),
                "history_months": np.int32(len(full_t)),
                "backtest_mape": mape,
            }
        )

    return run


def monthly_revenue_forecast(monthly: DataFrame, horizon: int = 3) -> DataFrame:
    """Revenue forecast for the ``horizon`` months after each category's history.

    ``monthly`` has ProductCategory, CalendarYear, MonthNumber and revenue; a
    null category is forecast as its own group. Every category gets a forecast,
    however short its history.
    """
    return monthly.groupBy("ProductCategory").applyInPandas(_fit_and_forecast(horizon), FORECAST_SCHEMA)


# ---- return propensity -------------------------------------------------------

CATEGORICAL = ("ProductCategory", "ProductSubCategory", "Color", "Size", "Style")


def product_return_counts(sales: DataFrame, returns: DataFrame, silver_product: DataFrame) -> DataFrame:
    """One row per sold product: attributes, units sold and units returned, which may exceed those sold."""
    sold = sales.where(F.col("OrderQuantity") > 0).groupBy("ProductKey").agg(F.sum("OrderQuantity").alias("units_sold"))
    back = returns.where(F.col("ReturnQuantity") > 0).groupBy("ProductKey").agg(F.sum("ReturnQuantity").alias("units_returned"))
    attrs = silver_product.groupBy("ProductKey").agg(
        F.max("ModelName").alias("ProductName"),
        *[F.max(c).alias(c) for c in CATEGORICAL],
        F.max("ProductPrice").alias("price"),
        F.max("ProductCost").alias("cost"),
    )
    j = sold.join(attrs, "ProductKey").join(back, "ProductKey", "left")
    return j.withColumn("units_returned", F.coalesce("units_returned", F.lit(0)))


def _weighted_rows(counts: DataFrame) -> DataFrame:
    """Each product as two weighted examples: returned units (label 1) and kept units (label 0)."""
    pos = counts.withColumn("label", F.lit(1.0)).withColumn("weight", F.col("units_returned").cast("double"))
    neg = counts.withColumn("label", F.lit(0.0)).withColumn("weight", F.greatest(F.col("units_sold") - F.col("units_returned"), F.lit(0)).cast("double"))
    return pos.unionByName(neg).where(F.col("weight") > 0)


def _pipeline():
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler

    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep", stringOrderType="alphabetAsc") for c in CATEGORICAL]
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL], handleInvalid="keep")
    imp = Imputer(inputCols=["price", "cost"], outputCols=["price_f", "cost_f"], strategy="median")
    logs = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + ["log_price", "log_cost"], outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01, elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[*idx, enc, imp, _log_prices(), logs, lr])


def _log_prices():
    """Pipeline stage adding log1p of the imputed price and cost (non-negative)."""
    from pyspark.ml.feature import SQLTransformer

    return SQLTransformer(
        statement="SELECT *, LN(1 + GREATEST(price_f, 0)) AS log_price, LN(1 + GREATEST(cost_f, 0)) AS log_cost FROM __THIS__"
    )


def fit_return_model(counts: DataFrame):
    """Fit the propensity pipeline on per-product counts."""
    return _pipeline().fit(_weighted_rows(counts))


def score_products(model, counts: DataFrame) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(counts.withColumn("label", F.lit(0.0)).withColumn("weight", F.lit(1.0)))
    return scored.select(
        "ProductKey",
        "ProductName",
        "ProductCategory",
        F.col("units_sold").cast("bigint"),
        F.col("units_returned").cast("bigint"),
        (F.col("units_returned") / F.col("units_sold")).cast("double").alias("observed_share"),
        vector_to_array("probability")[1].alias("predicted_share"),
    )


def return_propensity_model(sales: DataFrame, returns: DataFrame, silver_product: DataFrame) -> DataFrame:
    """Every sold product scored by predicted return share, by a model that has not seen the product.

    The products are dealt into two halves by a hash of their key, and each half
    is scored by the model of the other. So ``predicted_share`` next to
    ``observed_share`` shows the error to expect on new products.
    """
    counts = product_return_counts(sales, returns, silver_product).checkpoint(eager=True)
    half = F.pmod(F.xxhash64("ProductKey"), F.lit(2))
    first, second = counts.where(half == 0), counts.where(half == 1)
    return score_products(fit_return_model(second), first).unionByName(score_products(fit_return_model(first), second))

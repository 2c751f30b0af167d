"""Ordinary least squares of store-week sales on weather, prices, markdowns and holidays.

Fitted with MLlib's normal-equation solver: one distributed pass aggregates the
Gram matrix of the regressors (a fixed 7 x 7 size, whatever the number of
observations) and the driver solves it.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from shelfstat.models.observations import REGRESSORS, store_week_observations


def fit_sales_drivers(observations: DataFrame) -> list[tuple[str, float]]:
    """(term, coefficient) pairs of the OLS fit with an intercept, intercept first."""
    assembled = VectorAssembler(inputCols=REGRESSORS, outputCol="x").transform(observations)
    model = LinearRegression(
        featuresCol="x",
        labelCol="y",
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        standardization=False,
    ).fit(assembled)
    return [("intercept", float(model.intercept))] + [
        (name, float(c)) for name, c in zip(REGRESSORS, model.coefficients.toArray())
    ]


def sales_driver_regression(spark: SparkSession, current: DataFrame, features: DataFrame) -> DataFrame:
    """The fitted coefficients as a table: term, coefficient."""
    rows = fit_sales_drivers(store_week_observations(current, features))
    return spark.createDataFrame(rows, "term string, coefficient double")

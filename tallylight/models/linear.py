"""Fit a linear model with MLlib and convert it to a native column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def assemble_features(
    df: DataFrame, features: Sequence[str], *extra_cols: Column | str
) -> DataFrame:
    """Assemble the named columns into the `features` vector that MLlib expects, and select it with `extra_cols`."""
    return (
        VectorAssembler(inputCols=list(features), outputCol="features")
        .transform(df)
        .select("features", *extra_cols)
    )


def fit_linear(
    estimator: Estimator, train_df: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit `estimator` and return its linear predictor as a column, so that scoring is a codegen projection."""
    model = estimator.fit(
        assemble_features(train_df, features, label.cast("double").alias("label"))
    )
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(features, model.coefficients.toArray())
    )
    return sum(terms, F.lit(float(model.intercept)))

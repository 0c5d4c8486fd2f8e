"""Helpers to fit, save and apply MLlib linear models on a ``features`` vector column."""

from __future__ import annotations

import logging

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.files import Files
from cartwheel.workspace import materialize_with_metrics

# Marker file written when there is no training data, to distinguish that case from a mistyped path.
_UNTRAINED_MARKER = "_untrained"

log = logging.getLogger(__name__)


def feature_vector(*features: Column) -> Column:
    """Assemble the columns into a feature vector, replacing nulls with 0."""
    return array_to_vector(
        F.array(*(F.zeroifnull(feature.cast("double")) for feature in features))
    )


def _fit(estimator: Estimator, df: DataFrame, label: Column, path: str) -> None:
    labelled = df.select("features", label.cast("double").alias("label")).dropna(
        subset="label"
    )
    train_df, metrics = materialize_with_metrics(
        labelled, "examples", rows=F.count(F.lit(1))
    )
    if metrics["rows"]:
        estimator.fit(train_df).save(path)
    else:
        log.warning(
            "No row has a known outcome, so the model at %s stays untrained", path
        )
        Files(df.sparkSession, path).write_text(f"{path}/{_UNTRAINED_MARKER}", "")


def _is_untrained(df: DataFrame, path: str) -> bool:
    return Files(df.sparkSession, path).is_file(f"{path}/{_UNTRAINED_MARKER}")


def fit_logistic_regression(
    df: DataFrame, label: Column, path: str, reg_param: float = 1e-3
) -> None:
    """Fit and save a logistic regression for a boolean ``label``, skipping null labels."""
    _fit(LogisticRegression(regParam=reg_param, tol=1e-5), df, label, path)


def with_probability(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add the positive-class probability from the model at ``path``, or 0.5 if it is untrained."""
    if _is_untrained(df, path):
        return df.withColumn(output_col, F.lit(0.5))
    scored = LogisticRegressionModel.load(path).transform(df)
    return scored.select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def fit_ridge_regression(
    df: DataFrame, label: Column, path: str, reg_param: float = 1e-3
) -> None:
    """Fit and save a ridge regression for ``label``, skipping null labels.

    Features are not standardized, so regularization suppresses those with very low variance.
    """
    regression = LinearRegression(
        regParam=reg_param, solver="normal", standardization=False
    )
    _fit(regression, df, label, path)


def with_prediction(df: DataFrame, path: str, output_col: str) -> DataFrame:
    """Add the prediction from the model at ``path``, or null if it is untrained."""
    if _is_untrained(df, path):
        return df.withColumn(output_col, F.lit(None).cast("double"))
    return LinearRegressionModel.load(path).setPredictionCol(output_col).transform(df)

"""Train, save, apply and evaluate linear models.

The input is a DataFrame of examples with an ``is_test`` flag, a label column and a numeric feature array ``inputs``.
Test rows are never used for training.
"""

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    exp,
    floor,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from threadmill.plans.reports import log, publish_report
from threadmill.workspace import checkpoint

_REG_PARAM = 0.001
# Round fitted weights for reproducibility: digits beyond this precision depend on task completion order.
_WEIGHT_DECIMALS = 8
# Number of probability bins used to compute ROC AUC. Probabilities in the same bin count as ties.
_ROC_BINS = 100_000


def inputs(*features: Column) -> Column:
    """Assemble feature columns into the ``inputs`` array, replacing nulls with 0."""
    return array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    ).alias("inputs")


def _linear_score(model: LogisticRegressionModel | LinearRegressionModel) -> Column:
    """Build the linear predictor as a column expression, so executors need neither ML vectors nor the model."""
    intercept, *weights = np.round(
        [model.intercept, *model.coefficients.toArray()], _WEIGHT_DECIMALS
    ).tolist()
    return sum(
        (weight * col("inputs")[i] for i, weight in enumerate(weights)), lit(intercept)
    )


def apply_classifier(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Replace ``inputs`` with the model's ``probability``."""
    return examples.withColumn(
        "probability", 1 / (1 + exp(-_linear_score(model)))
    ).drop("inputs")


def apply_regressor(model: LinearRegressionModel, examples: DataFrame) -> DataFrame:
    """Replace ``inputs`` with the model's ``prediction``."""
    return examples.withColumn("prediction", _linear_score(model)).drop("inputs")


def _prepare_training_data(examples: DataFrame, label_col: str) -> DataFrame | None:
    train_df = examples.filter(~col("is_test"))
    if train_df.isEmpty():
        log.warning(
            "There are no rows to learn %s from, so every row gets the same estimate.",
            label_col,
        )
        return None
    return train_df.select(
        array_to_vector("inputs").alias("features"),
        col(label_col).cast("double").alias("label"),
    )


def evaluate_classifier(scored: DataFrame, label_col: str) -> DataFrame:
    """Return the row count, positive count and ROC AUC of the test set."""
    positives = col("positives")
    negatives = col("negatives")
    bins = (
        scored.filter("is_test")
        .groupBy("is_test", floor(col("probability") * _ROC_BINS).alias("step"))
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
        .withColumn(
            "beaten",
            F.sum(negatives).over(Window.partitionBy("is_test").orderBy("step"))
            - negatives / 2,
        )
    )
    auc = try_divide(
        F.sum(positives * col("beaten")),
        F.sum(positives).cast("double") * F.sum(negatives),
    )
    return bins.agg(
        F.sum(positives + negatives).alias("test_rows"),
        F.sum(positives).alias("positives"),
        auc.alias("auc"),
    )


def fit_and_score_classifier(
    examples: DataFrame, label_col: str, output_root: str
) -> DataFrame:
    """Fit a logistic regression and score all rows, saving the model and a quality report under ``output_root``."""
    examples = checkpoint(examples)
    train_df = _prepare_training_data(examples, label_col)
    if train_df is None:
        scored = examples.drop("inputs").withColumn("probability", lit(0.5))
    else:
        model = LogisticRegression(regParam=_REG_PARAM, tol=1e-5).fit(train_df)
        model.save(f"{output_root}/model")
        scored = apply_classifier(model, examples)
    publish_report(
        evaluate_classifier(scored, label_col), output_root, "quality", auc=F.max("auc")
    )
    return scored


def fit_and_score_regressor(
    examples: DataFrame, label_col: str, output_root: str
) -> DataFrame:
    """Fit a linear regression and score all rows, saving the model and an RMSE report under ``output_root``."""
    examples = checkpoint(examples)
    train_df = _prepare_training_data(examples, label_col)
    if train_df is None:
        scored = examples.drop("inputs").withColumn("prediction", lit(0.0))
    else:
        model = LinearRegression(regParam=_REG_PARAM, solver="normal").fit(train_df)
        model.save(f"{output_root}/model")
        scored = apply_regressor(model, examples)

    def when_test(value: Column) -> Column:
        return when(col("is_test"), value)

    actual = col(label_col)
    mean_shift = avg(when_test(actual)) - avg(when(~col("is_test"), actual))
    metrics = scored.agg(
        count_if("is_test").alias("test_rows"),
        sqrt(avg(when_test((actual - col("prediction")) ** 2))).alias("rmse"),
        sqrt(var_pop(when_test(actual)) + mean_shift**2).alias("rmse_of_training_mean"),
    )
    publish_report(metrics, output_root, "quality", rmse=F.max("rmse"))
    return scored

"""Model training and prediction on a time-based train/test split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchledger.runtime import checkpoint_and_aggregate

RIDGE_PENALTY = 1e-3
MAX_ITERATIONS = 20


def assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a `features` vector column. Nulls are imputed as 0 so that no rows are dropped."""
    imputed_exprs = (f"coalesce({feature}, 0D)" for feature in features)
    return df.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(imputed_exprs)})"))
    )


def fit_predict_ridge(
    examples: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    """Fit a ridge regression on the rows flagged `trains` and return the rows flagged `scored` with a `prediction`.

    Falls back to a constant prediction if there are fewer than two distinct training labels.
    """
    train_label = f"if(trains, {label_col}, NULL)"
    examples, label_stats = checkpoint_and_aggregate(
        examples,
        f"struct(coalesce(avg({train_label}), 0D) AS mean, stddev_pop({train_label}) AS spread)",
    )
    if not label_stats.spread:
        return examples.filter("scored").withColumn(
            "prediction", F.lit(label_stats.mean)
        )
    assembled = assemble_features(examples, features)
    model = LinearRegression(
        labelCol=label_col, regParam=RIDGE_PENALTY, solver="normal"
    ).fit(assembled.filter("trains"))
    return model.transform(assembled.filter("scored"))


def classify(
    examples: DataFrame, features: Sequence[str], label_col: str, n_classes: int
) -> DataFrame:
    """Fit a logistic regression and add the class probabilities as `chances`.

    Uses the same split as `fit_predict_ridge`. Labels must range from 0 to `n_classes - 1`.
    """
    count_exprs = ", ".join(
        f"count_if(trains AND {label_col} = {value})" for value in range(n_classes)
    )
    examples, class_counts = checkpoint_and_aggregate(examples, f"array({count_exprs})")
    if max(class_counts) == sum(class_counts):
        base_rates = [
            (count + 1) / (sum(class_counts) + n_classes) for count in class_counts
        ]
        return examples.filter("scored").withColumn("chances", F.lit(base_rates))
    assembled = assemble_features(examples, features)
    estimator = LogisticRegression(
        labelCol=label_col,
        family="multinomial",
        regParam=RIDGE_PENALTY,
        maxIter=MAX_ITERATIONS,
    )
    predictions = estimator.fit(assembled.filter("trains")).transform(
        assembled.filter("scored")
    )
    # Pad with zeros, since the model omits classes above the highest label seen in training.
    return predictions.withColumn(
        "chances", F.concat(vector_to_array("probability"), F.lit([0.0] * n_classes))
    )

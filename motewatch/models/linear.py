"""Linear models, fitted on the cluster and applied as plain column expressions."""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil, log

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_pop,
    exp,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

# Relative tolerance for detecting constant or collinear predictors.
_EPSILON = 1e-12

_EXAMPLES_PER_TASK = 20_000


class UntrainedModelWarning(UserWarning):
    """Training data was insufficient, so the model falls back to a default prediction."""


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature column."""

    intercept: float
    weights: Mapping[str, float]

    def value(self) -> Column:
        terms = [col(name) * weight for name, weight in self.weights.items()]
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.value()))


def fit_ridge(
    df: DataFrame, features: Sequence[str], target: str, penalty: float
) -> LinearModel:
    """Fit ridge regression in one pass. With too few rows, warn and fall back to predicting zero."""
    if (row_count := df.count()) <= len(features):
        _warn_untrained(f"only {row_count} examples of {target}")
        return LinearModel(0.0, {})
    return _fit(
        LinearRegression(regParam=penalty, solver="normal"), df, features, target
    )


def fit_logistic(
    df: DataFrame, features: Sequence[str], label: str, penalty: float
) -> LinearModel:
    """Fit logistic regression. If either class is missing, warn and use a smoothed base rate."""
    row_count, positive_count = df.agg(
        count("*"), count_if(col(label).cast("boolean"))
    ).first()
    if positive_count in (0, row_count):
        _warn_untrained(f"{positive_count} of {row_count} examples have {label}")
        return LinearModel(
            log((positive_count + 1) / (row_count - positive_count + 1)), {}
        )
    # Each optimiser iteration runs a job over all partitions, so coalesce to limit task overhead.
    coalesced = df.coalesce(ceil(row_count / _EXAMPLES_PER_TASK))
    return _fit(
        LogisticRegression(regParam=penalty, tol=1e-4), coalesced, features, label
    )


def fit_planes(
    df: DataFrame, keys: Sequence[str], y: str, a: str, b: str, *extra_aggs: Column
) -> DataFrame:
    """Fit the least-squares plane ``y = intercept + a_slope * a + b_slope * b`` for each group.

    The fit uses covariances, which support partial aggregation, so groups can be any size.
    Returns the keys, ``observations``, the aggregates in ``extra_aggs`` and ``fit``: a struct of
    the coefficients, ``rmse`` and R-squared (``explained``), or null if there is no unique
    solution.
    """
    pairs = {
        "aa": (a, a),
        "ab": (a, b),
        "bb": (b, b),
        "ay": (a, y),
        "by": (b, y),
        "yy": (y, y),
    }
    moments = struct(
        *[covar_pop(*pair).alias(name) for name, pair in pairs.items()],
        *[avg(column).alias(name) for name, column in zip("aby", (a, b, y))],
    )
    group_stats = df.groupBy(*keys).agg(
        count("*").alias("observations"), *extra_aggs, moments.alias("m")
    )

    m = col("m")
    determinant = m["aa"] * m["bb"] - m["ab"] * m["ab"]
    a_slope = try_divide(m["bb"] * m["ay"] - m["ab"] * m["by"], determinant)
    b_slope = try_divide(m["aa"] * m["by"] - m["ab"] * m["ay"], determinant)
    residual_variance = greatest(
        m["yy"] - a_slope * m["ay"] - b_slope * m["by"], lit(0.0)
    )
    fit = struct(
        (m["y"] - a_slope * m["a"] - b_slope * m["b"]).alias("intercept"),
        a_slope.alias(f"{a}_slope"),
        b_slope.alias(f"{b}_slope"),
        sqrt(residual_variance).alias("rmse"),
        (1 - try_divide(residual_variance, m["yy"])).alias("explained"),
    )
    has_unique_solution = determinant > _EPSILON * m["aa"] * m["bb"]
    for name in "ab":
        has_unique_solution &= sqrt(m[name * 2]) > _EPSILON * F.abs(m[name])
    return group_stats.withColumn("fit", when(has_unique_solution, fit)).drop("m")


def _warn_untrained(reason: str) -> None:
    hint = "check the time before which it learns"
    warnings.warn(
        f"a model was not trained: {reason}; {hint}", UntrainedModelWarning, 3
    )


def _fit(
    estimator: Estimator, df: DataFrame, features: Sequence[str], target: str
) -> LinearModel:
    examples = df.select(
        array_to_vector(array(*features)).alias("features"),
        col(target).cast("double").alias("label"),
    )
    model = estimator.fit(examples)
    return LinearModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )

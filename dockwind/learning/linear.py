"""Linear and logistic models fitted with MLlib, stored as tables and scored with expressions."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, exp, greatest, least, lit

from dockwind.errors import ConvergenceError
from dockwind.store import Store, Table
from dockwind.workspace import run_concurrently

WEIGHTS = Table("weights")
TEST_ERROR = Table("test_error")
# A small ridge penalty keeps the fit stable when features are constant or collinear.
REG_PARAM = 1e-4
MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    def score(self) -> Column:
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))

    def probability(self) -> Column:
        return 1 / (1 + exp(-self.score()))

    def save(self, store: Store, test_error: DataFrame) -> None:
        """Save the weights along with the model and baseline test errors."""
        weights = {"intercept": self.intercept, **self.weights}
        weights_df = create_parameter_table(
            store.spark, feature=list(weights), weight=list(weights.values())
        )
        run_concurrently(
            store.spark,
            lambda: store.replace(WEIGHTS, weights_df),
            lambda: store.replace(TEST_ERROR, test_error),
        )

    @classmethod
    def load(cls, store: Store) -> "LinearModel":
        weights = dict(store.read(WEIGHTS).collect())
        return cls(weights.pop("intercept"), weights)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def create_parameter_table(spark: SparkSession, **columns: list) -> DataFrame:
    """Create a small DataFrame of model parameters, coalesced so it is written as one file."""
    return spark.createDataFrame(pa.table(columns)).coalesce(1)


def fit_linear(
    examples: DataFrame, label: Column, features: Sequence[str]
) -> LinearModel:
    """Fit a least-squares regression. With no training examples, the model predicts 0."""
    train_df = _assemble_features(examples, label, features)
    _, mean, labels_vary = _describe_labels(train_df)
    if not labels_vary:
        return LinearModel(mean, {})
    model = LinearRegression(solver="normal", regParam=REG_PARAM).fit(train_df)
    return LinearModel(
        model.intercept, dict(zip(features, map(float, model.coefficients)))
    )


def fit_logistic(
    examples: DataFrame, label: Column, features: Sequence[str]
) -> LinearModel:
    """Fit a logistic regression, falling back to the smoothed base rate if a class is missing."""
    train_df = _assemble_features(examples, label, features)
    count, mean, labels_vary = _describe_labels(train_df)
    if not labels_vary:
        return LinearModel(math.log((count * mean + 1) / (count * (1 - mean) + 1)), {})
    model = LogisticRegression(
        regParam=REG_PARAM, maxIter=MAX_ITERATIONS, tol=1e-4
    ).fit(train_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"logistic regression did not settle in {MAX_ITERATIONS} iterations"
        )
    return LinearModel(
        model.intercept, dict(zip(features, map(float, model.coefficients)))
    )


def _assemble_features(
    examples: DataFrame, label: Column, features: Sequence[str]
) -> DataFrame:
    vector = array_to_vector(array(*features).cast("array<double>"))
    return examples.select(
        label.cast("double").alias("label"), vector.alias("features")
    )


def _describe_labels(train_df: DataFrame) -> tuple[int, float, bool | None]:
    agg_exprs = ("count(*)", "zeroifnull(avg(label))", "min(label) < max(label)")
    return train_df.selectExpr(*agg_exprs).first()

"""The linear sales model.

Squared error depends on the examples only through the sums of their pairwise products.
One aggregation computes those sums exactly. Scaling, every epoch of full-batch gradient descent
and the least-squares solution then follow from a 6x6 moment matrix, without rescanning the data.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tillcast.functions.calendar import CALENDAR_INPUTS
from tillcast.models import metrics
from tillcast.models.examples import calendar_examples, retrieved_examples, with_split
from tillcast.sources.tables import create_small_dataframe

LEARNING_RATE = 0.01
EPOCHS = 50

# The rows and columns of a moment matrix: the intercept, the features and the target.
_TERMS = ("1", *CALENDAR_INPUTS, "sales")
_LOSS_REPORT_EPOCHS = 10


@dataclass(frozen=True)
class Scaling:
    """Mean and population standard deviation of each term; constant terms use a scale of 1."""

    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(cls, moments: np.ndarray) -> "Scaling":
        means = moments[0] / moments[0, 0]
        variances = (moments.diagonal() / moments[0, 0] - means**2).astype(float)
        return cls(
            np.array([0, *means[1:]]), np.sqrt(np.where(variances > 0, variances, 1))
        )

    def standardized(self, term: str) -> Column:
        index = _TERMS.index(term)
        return (col(term) - float(self.means[index])) / float(self.deviations[index])

    def mean_products(self, moments: np.ndarray) -> np.ndarray:
        """Return the mean pairwise products of the standardized terms."""
        centring = np.identity(len(_TERMS), dtype=object)
        centring[:, 0] -= self.means
        centred = (centring @ moments @ centring.T / moments[0, 0]).astype(float)
        return centred / np.outer(self.deviations, self.deviations)

    def prediction(self, weights: np.ndarray) -> Column:
        """Return the prediction in sales units, given a bias and weights for standardized features."""
        bias, *slopes = weights.tolist()
        contributions = (
            self.standardized(name) * slope
            for name, slope in zip(CALENDAR_INPUTS, slopes)
        )
        return sum(contributions, lit(bias)) * float(self.deviations[-1]) + float(
            self.means[-1]
        )


def compute_moments_by_group(
    examples: DataFrame, group_key: Column
) -> dict[object, np.ndarray]:
    """Collect the exact sums of all pairwise term products per group; expects few groups."""
    partial_sums = examples.groupBy(group_key.alias("group"), *CALENDAR_INPUTS).agg(
        expr("cast(count(*) AS decimal(19)) AS power0"),
        expr("cast(sum(sales) AS decimal(19)) AS power1"),
        expr("sum(cast(bigint(sales) * sales AS decimal(19))) AS power2"),
    )

    def build_moment_sql(pair: tuple[str, str]) -> str:
        factors = [
            f"power{pair.count('sales')}",
            *(term for term in pair if term != "sales"),
        ]
        return f"sum({' * '.join(sorted(factors))})"

    sums = expr(f"array({', '.join(map(build_moment_sql, product(_TERMS, repeat=2)))})")
    return {
        name: np.array([Fraction(value) for value in values]).reshape(len(_TERMS), -1)
        for name, values in partial_sums.groupBy("group").agg(sums).collect()
    }


def run_gradient_descent(
    mean_products: np.ndarray, learning_rate: float, epochs: int
) -> Iterator[tuple[int, float, np.ndarray]]:
    """Yield the epoch, mean squared error and weights (bias first), starting from zero weights."""
    xtx = mean_products[:-1, :-1]
    xty = mean_products[:-1, -1]
    yty = mean_products[-1, -1]
    weights = np.zeros(len(xty))
    for epoch in range(epochs + 1):
        yield epoch, float(weights @ xtx @ weights - 2 * weights @ xty + yty), weights
        weights = weights - learning_rate * 2 * (xtx @ weights - xty)


def solve_least_squares(moments: np.ndarray) -> tuple[list[float] | None, float]:
    """Return the least-squares coefficients (None if not unique) and the minimum MSE.

    The normal equations are solved in rational arithmetic, so collinearity is detected exactly.
    """
    system, is_unique = moments.copy(), True
    for term in range(len(system) - 1):
        if system[term, term] == 0:
            is_unique = False
            continue
        pivot_row = system[term] / system[term, term]
        system -= np.outer(system[:, term], pivot_row)
        system[term] = pivot_row
    coefficients = [float(value) for value in system[:-1, -1]] if is_unique else None
    return coefficients, float(system[-1, -1] / moments[0, 0])


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete rows and scale the features and target to zero mean and unit variance.

    Gradient descent needs features on a similar scale. Scaling uses the population standard
    deviation, and a constant column becomes 0.
    """
    examples = calendar_examples(spark, data_dir)
    moments = _compute_global_moments(examples)
    # An empty input has nothing to scale, so the identity matrix is only a placeholder.
    scaling = Scaling.of(np.identity(len(_TERMS)) if moments is None else moments)
    scaled_columns = (
        scaling.standardized(term).alias(f"z_{term}") for term in _TERMS[1:]
    )
    return examples.select("id", "sales", *scaled_columns)


def train_linear_model(
    spark: SparkSession,
    data_dir: str,
    *,
    learning_rate: float = LEARNING_RATE,
    epochs: int = EPOCHS,
    feature_table: str | None = None,
) -> DataFrame:
    """Train the linear model by full-batch gradient descent and evaluate it on held-out rows.

    Predictions and errors are in sales units; the printed training loss is standardized.
    """
    examples = with_split(retrieved_examples(spark, data_dir, feature_table))
    moments = compute_moments_by_group(examples, col("split"))
    if "train" not in moments:
        raise ValueError("There are no examples to train on")
    scaling = Scaling.of(sum(moments.values()))
    steps = list(
        run_gradient_descent(
            scaling.mean_products(moments["train"]), learning_rate, epochs
        )
    )
    for epoch, loss, _ in steps[::_LOSS_REPORT_EPOCHS]:
        print(f"epoch={epoch} train_loss={loss:.6f}")

    _, _, weights = steps[-1]
    prediction = scaling.prediction(weights).alias("prediction")
    scored = examples.select("id", "split", "sales", prediction)
    mse, rmspe = (
        scored.filter("split = 'test'").agg(metrics.mse(), metrics.rmspe()).first()
    )
    metrics.print_rmspe(rmspe)
    return scored.withColumns(
        {"mse": metrics.constant(mse), "rmspe": metrics.constant(rmspe)}
    )


def linear_descent_trace(
    spark: SparkSession,
    data_dir: str,
    *,
    learning_rate: float = LEARNING_RATE,
    epochs: int = EPOCHS,
) -> DataFrame:
    """Run gradient descent on all examples and return the loss and weights after every epoch.

    Use it to check convergence for a learning rate. Epoch 0 is the zero initialization, and all
    values are in standardized units.
    """
    moments = _compute_global_moments(calendar_examples(spark, data_dir))
    rows = []
    if moments is not None:
        steps = run_gradient_descent(
            Scaling.of(moments).mean_products(moments), learning_rate, epochs
        )
        rows = [(epoch, loss, *weights[1:].tolist()) for epoch, loss, weights in steps]
    weight_columns = ", ".join(f"w_{name} double" for name in CALENDAR_INPUTS)
    return create_small_dataframe(
        spark, rows, f"epoch int, loss double, {weight_columns}"
    )


def linear_least_squares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact least-squares fit, which fifty epochs of gradient descent only approximate.

    Coefficients are in sales per unit of each feature. They are null if the features are
    collinear, as they are within a single month.
    """
    moments = _compute_global_moments(calendar_examples(spark, data_dir))
    rows = []
    if moments is not None:
        terms = ["intercept", *CALENDAR_INPUTS]
        coefficients, mse = solve_least_squares(moments)
        rows = [
            (term, coefficient, int(moments[0, 0]), mse)
            for term, coefficient in zip(terms, coefficients or [None] * len(terms))
        ]
    return create_small_dataframe(
        spark, rows, "term string, coefficient double, examples bigint, mse double"
    )


def _compute_global_moments(examples: DataFrame) -> np.ndarray | None:
    return compute_moments_by_group(examples, lit("all")).get("all")

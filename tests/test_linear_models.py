"""Check linear model training and holdout metrics against a NumPy reference implementation."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from tests.comparison import run_sql
from tests.helpers import add_table_file
from tillcast.models.linear import (
    linear_descent_trace,
    linear_least_squares,
    standardize_features,
    train_linear_model,
)
from tillcast.schemas import REPORTS

FEATURE_COLUMNS = ["day", "dayofweek", "dayofyear", "week"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_examples(data_dir) -> pd.DataFrame:
    return run_sql(
        data_dir,
        """SELECT id, sales::DOUBLE AS sales, day(date) AS day, dayofweek(date) + 1 AS dayofweek,
                  dayofyear(date) AS dayofyear, weekofyear(date) AS week
           FROM store_days WHERE date IS NOT NULL AND sales IS NOT NULL ORDER BY id""",
    ).to_pandas()


def standardized(values):
    return ((values - values.mean()) / values.std(ddof=0)).to_numpy()


def add_intercept(inputs):
    return np.column_stack([np.ones(len(inputs)), inputs])


def run_gradient_descent(inputs, target, learning_rate, epochs):
    weights = np.zeros(inputs.shape[1])
    for _ in range(epochs + 1):
        errors = inputs @ weights - target
        yield np.mean(errors**2), weights
        weights = weights - learning_rate * 2 * inputs.T @ errors / len(target)


def test_descent_trace(spark, data_dir):
    examples = load_examples(data_dir)
    inputs = add_intercept(standardized(examples[FEATURE_COLUMNS]))
    target = standardized(examples.sales)
    expected = [
        [epoch, loss, *weights[1:]]
        for epoch, (loss, weights) in enumerate(
            run_gradient_descent(inputs, target, 0.01, 50)
        )
    ]
    trace = linear_descent_trace(spark, data_dir).collect()
    np.testing.assert_allclose(trace, expected, atol=1e-12)


def test_training_matches_numpy_on_returned_split(spark, data_dir, capsys):
    result = train_linear_model(spark, data_dir, learning_rate=0.02, epochs=30)
    result = result.orderBy("id").toPandas()

    examples = load_examples(data_dir)
    train_mask = (result.split == "train").to_numpy()
    assert result.sales.tolist() == examples.sales.tolist()
    inputs = add_intercept(standardized(examples[FEATURE_COLUMNS]))
    target = standardized(examples.sales)
    *_, (_, weights) = run_gradient_descent(
        inputs[train_mask], target[train_mask], 0.02, 30
    )
    expected = inputs @ weights * examples.sales.std(ddof=0) + examples.sales.mean()
    np.testing.assert_allclose(result.prediction, expected, rtol=1e-9)
    errors = (examples.sales - expected)[~train_mask]
    sales = examples.sales[~train_mask]
    np.testing.assert_allclose(result.mse, np.mean(errors**2), rtol=1e-9)
    np.testing.assert_allclose(
        result.rmspe**2, np.mean((errors / (sales + 1e-6)) ** 2), rtol=1e-9
    )
    printed = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert printed == [
        *(f"epoch={n}" for n in (0, 10, 20, 30)),
        f"RMSPE={result.rmspe[0]:.3f}",
    ]


def test_least_squares(spark, data_dir):
    examples = load_examples(data_dir)
    coefficients, (sum_squared_errors,), *_ = np.linalg.lstsq(
        add_intercept(examples[FEATURE_COLUMNS]), examples.sales
    )

    result = linear_least_squares(spark, data_dir).toPandas()

    assert result.term.tolist() == ["intercept", *FEATURE_COLUMNS]
    assert set(result.examples) == {len(examples)}
    np.testing.assert_allclose(result.coefficient, coefficients, rtol=1e-8)
    np.testing.assert_allclose(
        result.mse, sum_squared_errors / len(examples), rtol=1e-9
    )


def test_collinear_features_return_null_coefficients_and_minimum_mse(spark, tmp_path):
    # In January, day of month equals day of year, so the two features are collinear.
    rows = [
        {"id": day, "date": date(2024, 1, day), "sales": 3 * day}
        for day in range(1, 30)
    ]
    result = linear_least_squares(spark, add_table_file(tmp_path, REPORTS, rows))
    assert {(row.coefficient, row.mse) for row in result.collect()} == {(None, 0)}


def test_constant_column_standardizes_to_zero(spark, tmp_path):
    rows = [
        {"id": n, "date": date(2024, 1, 1) + timedelta(weeks=n), "sales": 7}
        for n in range(3)
    ]
    result = standardize_features(spark, add_table_file(tmp_path, REPORTS, rows))
    assert {(row.z_dayofweek, row.z_sales) for row in result.collect()} == {(0, 0)}


@pytest.mark.parametrize(
    "job", [standardize_features, linear_descent_trace, linear_least_squares]
)
def test_result_is_empty_without_valid_examples(spark, tmp_path, job):
    assert (
        job(spark, add_table_file(tmp_path, REPORTS, [{"id": 1, "sales": 5}])).count()
        == 0
    )

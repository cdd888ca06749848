"""Test that boosted and forecasting models outperform their baselines on held-out data."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.comparison import run_sql
from tests.helpers import add_table_file
from tillcast.models.forecast import forecast_holdout_weeks
from tillcast.models.search import (
    Experiment,
    retrain_best_model,
)
from tillcast.schemas import PROFILES, REPORTS
from tillcast.sources.files import materialize

QUICK_SEARCH = Experiment("quick", max_depths=(3, 4), num_rounds=(2, 4))


def join_to_examples(predictions_df, data_dir) -> pd.DataFrame:
    """Full outer join predictions to the examples, so missing or extra rows appear as nulls."""
    rows = run_sql(
        data_dir,
        """SELECT result.*, date, dayofweek(date) AS weekday
           FROM result FULL JOIN (FROM store_days WHERE date IS NOT NULL AND sales IS NOT NULL)
           USING (id, sales)""",
        result=materialize(predictions_df).toArrow(),
    ).to_pandas()
    assert (
        rows.id.is_unique
        and rows.notna().all(axis=None)
        and np.isfinite(rows.prediction).all()
    )
    weekday_means = rows[rows.split == "train"].groupby("weekday").sales.mean()
    return rows.assign(baseline=rows.weekday.map(weekday_means))


def mse(rows, prediction):
    return np.mean((rows.sales - prediction) ** 2)


def mae(rows, prediction):
    return np.mean(np.abs(rows.sales - prediction))


def rmspe(rows):
    return np.sqrt(np.mean(((rows.sales - rows.prediction) / (rows.sales + 1e-6)) ** 2))


def test_trial_ranking_can_exclude_zero_sales_days(spark, sample_dir):
    experiment = replace(QUICK_SEARCH, max_trials=1, ignore_zero_sales=True)
    rows = join_to_examples(
        retrain_best_model(spark, sample_dir, experiment=experiment), sample_dir
    )
    nonzero_test_rows = rows[(rows.split == "test") & (rows.sales != 0)]
    np.testing.assert_allclose(rows.rmspe, rmspe(nonzero_test_rows), rtol=1e-9)


def test_sampled_hyperparameters_cover_search_space():
    samples = [Experiment().draw(trial) for trial in range(2000)]
    assert {params.max_depth for params in samples} == set(range(3, 11))
    assert {params.num_round for params in samples} == set(range(30, 101))
    assert all(0.01 <= params.learning_rate <= 0.3 for params in samples)


def test_forecasts_beat_weekday_baseline_without_data_leakage(
    spark, sample_dir, tmp_path
):
    first_day = date(2024, 11, 20)
    reports = run_sql(sample_dir, "FROM store_days").to_pylist()
    holdout_rows = [row for row in reports if row["date"] and row["date"] >= first_day]
    for row in holdout_rows:
        row.update(sales=1, customers=None)
    unseen_store_row = {"id": 2**62, "store": "unheard of", "date": first_day}
    add_table_file(tmp_path, REPORTS, [*reports, unseen_store_row])
    add_table_file(
        tmp_path, PROFILES, run_sql(sample_dir, "FROM store_profiles").to_pylist()
    )

    forecasts = forecast_holdout_weeks(spark, sample_dir).toArrow()
    masked_forecasts = (
        forecast_holdout_weeks(spark, str(tmp_path)).orderBy("id").toPandas()
    )

    rows = run_sql(
        sample_dir,
        f"""SELECT f.*, (SELECT avg(sales) FROM store_days r WHERE r.date < '{first_day}'
                         AND dayofweek(r.date) = dayofweek(f.date)) AS baseline
            FROM forecasts f ORDER BY id""",
        forecasts=forecasts,
    ).to_pandas()
    assert rows.id.tolist() == sorted(row["id"] for row in holdout_rows)
    assert mae(rows, rows.prediction) <= 0.6 * mae(rows, rows.baseline)
    np.testing.assert_allclose(
        rows.rmspe_nonzero, rmspe(rows[rows.sales != 0]), rtol=1e-9
    )
    np.testing.assert_allclose(
        masked_forecasts.prediction[:-1], rows.prediction, rtol=1e-6, atol=1e-3
    )
    assert np.isfinite(masked_forecasts.prediction).all()


def test_forecasts_are_finite_without_history(spark, awkward_dir):
    forecasts = forecast_holdout_weeks(
        spark, awkward_dir, first_day="1900-01-01"
    ).toPandas()
    assert len(forecasts) and np.isfinite(forecasts.prediction).all()

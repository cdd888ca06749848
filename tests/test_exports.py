"""End-to-end test of model retraining from CSV exports."""

import numpy as np
import pytest

from tests.comparison import assert_matches_sql
from tests.test_boosted_models import mse, rmspe
from tillcast.plans.exports import retrain_from_exports
from tillcast.plans.sql import EXAMPLES_WITH_EXPORTS
from tillcast.schemas import REPORT_FIELDS, names
from tillcast.sources.files import materialize


def test_retrain_from_exports_builds_examples_and_meets_baseline_thresholds(
    spark, sample_dir
):
    result_df = materialize(retrain_from_exports(spark, sample_dir))

    assert_matches_sql(
        result_df.select(*result_df.columns[:7]), sample_dir, EXAMPLES_WITH_EXPORTS
    )
    rows = result_df.selectExpr("*", "dayofweek(date) AS weekday").toPandas()
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]
    weekday_means = train.groupby("weekday").sales.mean()
    assert abs(len(test) / len(rows) - 0.2) <= 2 / len(rows) ** 0.5
    assert mse(train, train.prediction) < mse(train, train.weekday.map(weekday_means))
    assert mse(test, test.prediction) <= 1.2 * mse(
        test, test.weekday.map(weekday_means)
    )
    np.testing.assert_allclose(rows.rmspe, rmspe(test), rtol=1e-9)

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.comparison import assert_matches_sql, assert_same_rows
from tillcast.featurestore.definitions import FeatureService, FeatureView, OnDemandView
from tillcast.featurestore.latest_values import materialize_latest
from tillcast.featurestore.retrieval import get_historical_features
from tillcast.featurestore.sql import MATERIALIZED_LATEST, TYPED_FEATURE_VIEW
from tillcast.featurestore.store import FeatureStore
from tillcast.featurestore.training import retrieve_training_data
from tillcast.featurestore.views import (
    ADJUSTED_CONVERSION,
    STORE_CONVERSION,
    build_signal_view,
    build_store_catalog,
)
from tillcast.schemas import REQUESTS, SIGNALS
from tillcast.sources.tables import BatchTable, read_table, create_small_dataframe


def create_signals_df(spark, *pushes):
    """Build signals for one store from (push ID, hour) pairs, using the ID as both rates."""
    rows = [
        (
            push_id,
            "1",
            datetime(2024, 1, 1, hour),
            datetime(2024, 1, 2),
            float(push_id),
            float(push_id),
            1,
        )
        for push_id, hour in pushes
    ]
    return create_small_dataframe(spark, rows, SIGNALS.schema)


@pytest.fixture
def history(spark, tmp_path):
    return BatchTable(spark, str(tmp_path / "signals"), SIGNALS.schema).seed(
        create_signals_df(spark, (1, 5))
    )


@pytest.fixture
def store(spark, history, work_dir):
    store = FeatureStore(spark, work_dir)
    store.register(
        build_signal_view(history.path), ADJUSTED_CONVERSION, STORE_CONVERSION
    )
    return store


@pytest.mark.parametrize(
    ("wanted", "complaint"),
    [
        ("nightly", "Unknown feature service 'nightly'"),
        ("daily", "Unknown feature service 'daily'"),
        (["weekly:sales"], "Unknown feature view 'weekly'"),
        (["sales"], "Unknown feature view 'sales'"),
        (["daily:profit"], "no feature 'profit'"),
    ],
)
def test_unknown_names_are_rejected(wanted, complaint):
    with pytest.raises(LookupError, match=complaint):
        build_store_catalog("data").resolve(wanted)


def test_catalog_validates_definitions_on_add():
    catalog = build_store_catalog("data")
    with pytest.raises(LookupError):
        catalog.add(FeatureService("broken", ["daily:profit"]))
    with pytest.raises(LookupError):
        catalog.add(
            OnDemandView("chained", ["adjusted:conv_rate_plus_val1"], {"x": "1"})
        )
    with pytest.raises(ValueError, match="already defined"):
        catalog.add(replace(catalog.view("daily"), lifetime=timedelta(days=1)))


def test_view_matches_columns_case_insensitively_and_reports_missing_columns(spark):
    df = spark.sql("SELECT 1 AS ID, TIMESTAMP_NTZ '2024-01-01' AS seen, true AS PROMO")
    view = FeatureView(
        "flags", "unused", "id", "seen", timedelta(days=1), {"Promo": "string"}
    )

    assert view.conform(df).select("id", "Promo").collect() == [(1, "true")]
    with pytest.raises(ValueError, match="'flags' lacks the columns open, sales"):
        replace(view, fields={"open": "string", "sales": "float"}).conform(df)


def test_only_conflicting_features_are_prefixed_with_view_name(spark, sample_dir):
    requests = read_table(spark, sample_dir, REQUESTS)
    feature_refs = [
        "daily:id",
        "daily:SALES",
        "signals:event_timestamp",
        "adjusted:conv_rate_plus_val1",
    ]

    result = get_historical_features(
        build_store_catalog(sample_dir), requests, feature_refs, row_id="request_id"
    )

    added_columns = [
        "daily__id",
        "sales",
        "signals__event_timestamp",
        "conv_rate_plus_val1",
    ]
    assert result.columns == requests.columns + added_columns


def test_push_updates_history_and_latest_values_without_overwriting_newer_data(
    spark, store, history
):
    request = spark.sql(
        "SELECT 1 AS request_id, '1' AS store, 10 AS val_to_add, 20 AS val_to_add_2"
    )

    def lookup_features(features):
        return tuple(store.lookup(request, features, row_id="request_id").first()[4:])

    assert lookup_features(STORE_CONVERSION.name) == (None, None, None)
    store.materialize("signals", "2024-06-01")
    assert lookup_features(STORE_CONVERSION.name) == (1, 11, 21)
    store.push("signals", create_signals_df(spark, (2, 9), (2, 9)))
    store.push("signals", create_signals_df(spark, (2, 9), (3, 7)))

    assert (
        lookup_features(STORE_CONVERSION.name)
        == lookup_features(STORE_CONVERSION.features)
        == (2, 12, 22)
    )
    assert_same_rows(history.read(), create_signals_df(spark, (1, 5), (2, 9), (3, 7)))


def test_teardown_removes_only_resources_created_by_the_instance(
    spark, store, history, work_dir
):
    store.materialize("signals", "2024-06-01")
    other_store = FeatureStore(spark, work_dir)
    other_store.register(
        STORE_CONVERSION, replace(build_signal_view(history.path), name="copy")
    )
    other_store.materialize("copy", "2024-06-01")

    other_store.teardown()

    with pytest.raises(LookupError):
        FeatureStore(spark, work_dir).catalog.view("copy")
    assert FeatureStore(spark, work_dir).latest("signals").count() == 1
    store.teardown()
    assert not [path for path in Path(work_dir).rglob("*") if path.is_file()]
    assert history.read().count() == 1


def test_materialization_resumes_from_previous_run(spark, awkward_dir, work_dir):
    materialize_latest(
        spark, awkward_dir, ends=["2024-01-01", "2024-07-01"], work_dir=work_dir
    )

    latest = materialize_latest(
        spark,
        awkward_dir,
        ends=["2024-07-01", "2024-12-15", "2024-12-15"],
        work_dir=work_dir,
    )

    assert_matches_sql(latest, awkward_dir, MATERIALIZED_LATEST)


def test_retrieve_training_data_prints_preview(spark, sample_dir, capsys):
    retrieve_training_data(spark, sample_dir)
    assert "only showing top 5 rows" in capsys.readouterr().out


def test_retrieve_training_data_accepts_only_declared_features(spark, sample_dir):
    result = retrieve_training_data(
        spark,
        sample_dir,
        features=["reports:Assortment", "reports:prevhalfyear"],
        preview_rows=0,
    )

    expected = f"SELECT id, event_timestamp, assortment, prevhalfyear FROM ({TYPED_FEATURE_VIEW})"
    assert_matches_sql(result, sample_dir, expected)
    with pytest.raises(LookupError, match="no feature 'customers'"):
        retrieve_training_data(spark, sample_dir, features=["reports:customers"])

"""Tests for the wide feature table when the weather table is too large to broadcast."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import expr, input_file_name

from tests.helpers import add_table_file, session_settings
from tillcast.jobs import JOBS
from tillcast.schemas import PROFILES, REPORTS, WEATHER

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture
def chain(tmp_path) -> str:
    """Write input tables for four stores: relocated, unchanged, null state and no profile."""
    days = [*(date(2024, 1, 1) + timedelta(n) for n in range(12)), None]
    reports = [
        {
            "id": 100 * store + n,
            "store": str(store),
            "date": day,
            "sales": store * n,
            "event_timestamp": datetime(2024, 2, 1),
        }
        for store in range(1, 5)
        for n, day in enumerate(days)
    ]
    states = [("1", "BY"), ("1", "NW"), ("2", "BY"), ("3", None)]
    profiles = [
        {"load_id": n, "store": store, "storestate": state}
        for n, (store, state) in enumerate(states)
    ]
    readings = [
        {"state": state, "date": day, "maxtemperaturec": base_temp + station}
        for state, base_temp in (("BY", 2), ("NW", 6), (None, 30))
        for day in days[1:]
        for station in range(2)
    ]
    for table, rows in ((REPORTS, reports), (PROFILES, profiles), (WEATHER, readings)):
        add_table_file(tmp_path, table, rows)
    return str(tmp_path)


def test_typed_view_without_broadcast_is_unchanged_and_clustered_by_store(spark, chain):
    expected = JOBS["typed_feature_view"](spark, chain).orderBy("id").collect()
    with session_settings(spark, NO_BROADCAST_CONF):
        view = JOBS["typed_feature_view"](spark, chain)

    assert view.orderBy("id").collect() == expected
    max_temp_by_id = {row.id: row.weather_maxtemp for row in expected}
    assert [max_temp_by_id[n] for n in (100, 101, 112, 201, 301, 401)] == [
        None,
        6.5,
        None,
        2.5,
        None,
        None,
    ]
    # Each store has one file for January and one for its report with a null date.
    assert (
        view.select(expr("id DIV 100"), input_file_name()).distinct().count() == 4 * 2
    )

"""Check that task count scales with data volume so rows per task stay bounded."""

import re
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import add_table_file, session_settings
from tillcast.jobs import JOBS
from tillcast.schemas import ARCHIVE, PROFILES, REPORT_FILES, REPORTS, WEATHER
from tillcast.settings import MAX_TASK_ROWS
from tillcast.sources.tables import read_table

ROWS, TASK_ROWS = 6000, 400


@pytest.fixture
def few_partitions(spark):
    with session_settings(
        spark, {MAX_TASK_ROWS.key: TASK_ROWS, "spark.sql.shuffle.partitions": 2}
    ):
        yield


@pytest.fixture
def one_month(tmp_path) -> str:
    """Write input data for a single month so each task writes one file per feature table."""
    reports = [
        {
            "id": n,
            "store": str(n // 10),
            "date": date(2024, 1, 1) + timedelta(n % 10),
            "sales": n,
            "event_timestamp": datetime(2024, 2, 1),
        }
        for n in range(ROWS)
    ]
    for table, rows in ((REPORTS, reports), (PROFILES, []), (WEATHER, [])):
        add_table_file(tmp_path, table, rows)
    return str(tmp_path)


def assert_written_by_small_tasks(table_path: str, expected_rows: int = ROWS) -> None:
    row_counts = [
        pq.read_metadata(file).num_rows for file in Path(table_path).rglob("*.parquet")
    ]
    assert sum(row_counts) == expected_rows and max(row_counts) < 2 * TASK_ROWS


def test_typed_view_source_is_written_by_small_tasks(spark, few_partitions, one_month):
    source_file = JOBS["typed_feature_view"](spark, one_month).inputFiles()[0]
    assert_written_by_small_tasks(
        str(Path(source_file.removeprefix("file:")).parents[1])
    )

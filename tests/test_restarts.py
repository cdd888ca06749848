"""Check that restarted jobs neither lose nor duplicate data."""

import threading
import time
from datetime import datetime
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows
from tillcast.jobs import JOBS
from tillcast.schemas import (
    ARCHIVE,
    PROFILES,
    REPORTS,
    WEATHER,
)


def make_report_message(message_id, **fields):
    return {
        "message_id": message_id,
        "sent_at": datetime(2025, 1, 1),
        "store": "1",
        **fields,
    }


@pytest.mark.parametrize("name", ["upsert_records", "upsert_store_profiles"])
def test_upsert_is_idempotent(spark, awkward_dir, work_dir, name):
    first = JOBS[name](spark, awkward_dir, work_dir=work_dir)
    second = JOBS[name](spark, awkward_dir, work_dir=work_dir)

    assert_same_rows(second.drop("action"), first.drop("action"))
    assert {row.action for row in second.collect()} == {"kept", "unchanged"}

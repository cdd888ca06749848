"""Check features for a few reports against manually calculated values."""

from datetime import date

import pytest

from tests.helpers import add_table_file
from tillcast.features.promotions import promotion_cycles
from tillcast.schemas import PROFILES, REPORTS, WEATHER

COLUMNS = (
    "id",
    "date",
    "sales",
    "customers",
    "open",
    "promo",
    "schoolholiday",
    "stateholiday",
)
WEEK_REPORTS = [
    (1, date(2024, 3, 1), 100, 10, True, True, False, "0"),
    (2, date(2024, 3, 2), 300, 20, True, False, True, "0"),
    (3, date(2024, 3, 3), 0, 0, False, False, False, "t"),
    (4, date(2024, 3, 5), 200, 40, True, True, False, "0"),
    (5, date(2024, 3, 12), 400, 20, True, False, True, "0"),
]
PROFILE = {
    "load_id": 1,
    "store": "1",
    "storestate": "BY",
    "competitiondistance": 1270,
    "competitionopensincemonth": 2,
    "competitionopensinceyear": 2024,
}


def test_promotion_streaks_and_cycles(spark, tmp_path):
    promo_fields = {
        "promo2": True,
        "promo2sinceweek": 53,
        "promointerval": " FEB ,Sept,,x",
    }
    add_table_file(
        tmp_path,
        PROFILES,
        [{"load_id": 1, "store": "1", "promo2sinceyear": 2020, **promo_fields}],
    )
    add_table_file(
        tmp_path,
        PROFILES,
        [{"load_id": 2, "store": "2", "promo2sinceyear": 2021, **promo_fields}],
    )
    start = date(2020, 12, 28)
    cases = [
        ("1", date(2020, 12, 27), True, (1, start, None)),
        ("1", date(2020, 12, 28), True, (2, start, 0)),
        ("1", date(2020, 12, 28), False, (2, start, 0)),
        ("1", date(2020, 12, 30), True, (1, start, 2)),
        ("1", date(2021, 1, 31), None, (0, start, 34)),
        ("1", date(2021, 2, 1), False, (0, start, 0)),
        ("1", date(2022, 1, 1), False, (0, start, 122)),
        ("1", None, True, (None, None, None)),
        ("2", date(2022, 6, 1), True, (1, None, None)),
        ("3", date(2022, 6, 2), True, (1, None, None)),
    ]
    reports = [
        dict(zip(("store", "date", "promo"), case), id=n)
        for n, case in enumerate(cases)
    ]

    result = sorted(
        promotion_cycles(spark, add_table_file(tmp_path, REPORTS, reports)).collect()
    )

    assert [row[3:] for row in result] == [case[3] for case in cases]

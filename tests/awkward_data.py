"""Generate a small dataset of edge cases.

All data is synthetic, including the deliberately corrupted text and bytes.
Rows are skewed toward one store, and within it toward a single date. Each table is shuffled
across multiple files, so streaming reads see out-of-order data.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tests.helpers import add_table_file, payload
from tillcast import schemas

SKEWED_STORE = "17"
STORES = [SKEWED_STORE] * 6 + ["017", "17 ", "é", "A", "a"]
START_DATE = date(2023, 6, 1)
MICROSECOND = timedelta(microseconds=1)
# The first two timestamps fall in Berlin's DST gap and overlap; the rest are cutoffs.
EDGE_CASE_TIMESTAMPS = [
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 10, 27, 2, 30),
    datetime(2024, 1, 1),
    datetime(2024, 7, 1),
    datetime(2024, 12, 1),
    datetime(2024, 12, 15),
    datetime(2024, 12, 15, 12),
    datetime(2024, 12, 18),
]
EDGE_CASE_STRINGS = {
    "int": [
        *(" 12 ", "+7", "-0", "007", "2147483647", "-2147483648", "0" * 40 + "1"),
        *(
            "2147483648",
            "12.0",
            "1e3",
            "NULL",
            " ",
            "１２",
            "1 2",
            "12\n",
            "\t3",
            "+",
            "9" * 5000,
        ),
    ],
    "double": [
        *(".5", "5.", "-.25", " +1.50 "),
        *(".", "1.2.3", "NaN", "1e3", "0,25", "1d", "9" * 99 + "x"),
    ],
    "date": [
        *(" 2024-12-02 ", "2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"),
        *("2023-02-29", "0000-01-01", "2024-1-02", "2024-12-02x"),
        *("2024-12-02 10", "02.12.2024", " "),
    ],
    "boolean": ["TRUE", " Yes ", "oN", "F", "off", "tr", "2", " ", "t\n", "yeſ"],
    "string": [
        *(" ", "😀", "a,b", 'say "hi"', "x\ny", "x\ry", "#", "\\"),
        *("é" * 10, "z" * 11, "z" * 51),
    ],
}


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(7)
    reports = _generate_reports(rng)
    signals = _generate_signals(rng)
    tables = {
        schemas.REPORTS: reports,
        schemas.ARCHIVE: _generate_archive(rng, reports),
        schemas.PROFILES: _generate_profiles(rng),
        schemas.WEATHER: _generate_weather(rng),
        schemas.SIGNALS: signals,
        schemas.REQUESTS: _generate_requests(rng, reports, signals),
        schemas.WIRE_MESSAGES: _generate_wire_messages(rng),
        schemas.REPORT_FILES: _generate_file_lines(
            rng, schemas.REPORT_FIELDS, ["a.csv", "b c+%41.csv", "_d"]
        ),
        schemas.WEATHER_FILES: _generate_file_lines(
            rng,
            schemas.WEATHER_FIELDS,
            [
                "Bremen.csv",
                "Niedersachsen.csv",
                "Bayern.csv",
                "berlin.csv",
                "Brandenburg.csv",
            ],
        ),
        **{feed.capture: _generate_feed_messages(rng, feed) for feed in schemas.FEEDS},
    }
    for table, rows in tables.items():
        rng.shuffle(rows)
        for part in range(3):
            add_table_file(data_dir, table, rows[part::3])
    return str(data_dir)


def _maybe_null(rng, value, null_probability=0.08):
    return None if rng.random() < null_probability else value


def _random_date(rng, min_days=0, max_days=580):
    return START_DATE + timedelta(days=rng.randint(min_days, max_days))


def _start_of_day(day):
    return datetime.combine(day, datetime.min.time())


def _generate_reports(rng):
    keys = [
        (rng.choice(STORES), _maybe_null(rng, _random_date(rng), 0.02))
        for _ in range(1500)
    ]
    keys += [(SKEWED_STORE, date(2024, 3, 31))] * 700
    keys += [("steady", START_DATE + timedelta(days=day)) for day in range(380)]
    keys += [
        (SKEWED_STORE, date(1969, 12, 31)),
        ("once", date(2024, 12, 30)),
        ("undated", None),
    ]
    keys += [
        ("gaps", START_DATE + timedelta(days=day)) for day in (0, 1, 250, 251, 570)
    ]
    ids = [-5, 0, 2**62, *rng.sample(range(1, 10**6), len(keys) - 3)]
    rows = []
    for report_id, (store, day) in zip(ids, keys):
        arrival_time = _start_of_day(day or _random_date(rng)) + timedelta(
            hours=rng.choice([-5, 26, 48, 900])
        )
        sales = rng.choice([0, -40, *(rng.randint(1, 9000) for _ in range(12))])
        rows.append(
            {
                "id": report_id,
                "store": store,
                "dayofweek": _maybe_null(rng, rng.randint(0, 7)),
                "date": day,
                "sales": _maybe_null(rng, sales),
                "customers": (
                    300 if store == "steady" else _maybe_null(rng, rng.randint(0, 9))
                ),
                "open": _maybe_null(rng, rng.random() < 0.8),
                "promo": _maybe_null(rng, rng.random() < 0.4),
                "schoolholiday": _maybe_null(rng, rng.random() < 0.2),
                "stateholiday": rng.choice(["0", "0", "0", "t", "T", "a", "", None]),
                "event_timestamp": (
                    rng.choice(EDGE_CASE_TIMESTAMPS)
                    if rng.random() < 0.1
                    else arrival_time
                ),
            }
        )
    for row, boundary_value in zip(rows, (2**31 - 1, -(2**31), 2**31 - 1)):
        row.update(
            store="A",
            date=_random_date(rng, 0, 20),
            sales=boundary_value,
            customers=boundary_value,
        )
    return rows


def _generate_archive(rng, reports):
    overrides = [
        {},
        {},
        {"sales": None},
        {"store": "gone"},
        {"event_timestamp": EDGE_CASE_TIMESTAMPS[0]},
    ]
    rows = [{**row, **rng.choice(overrides)} for row in rng.sample(reports, 200)]
    return [
        *rows,
        {**reports[9], "id": 2**62 + 1},
        {**reports[9], "id": -9, "store": "closed"},
    ]


def _generate_profiles(rng):
    stores = [*STORES, *STORES[6:], None, "", "unused", "steady"]
    return [
        {
            "load_id": load_id,
            "store": store,
            "storetype": _maybe_null(rng, rng.choice("abcd")),
            "assortment": _maybe_null(rng, rng.choice("abc")),
            "competitiondistance": rng.choice([None, -1, 0, 1, 570, 20000]),
            "competitionopensincemonth": rng.choice([None, 0, 1, 6, 12, 12, 13]),
            "competitionopensinceyear": rng.choice([None, 17, 1000, 2020, 2024, 9999]),
            "promo2": _maybe_null(rng, rng.random() < 0.5),
            "promo2sinceweek": _maybe_null(rng, 14),
            "promo2sinceyear": _maybe_null(rng, 2021),
            "promointerval": rng.choice([None, "", " Jan,Apr ", "Mär,Jun"]),
            "storestate": rng.choice(["HB,NI", "HB,NI", "BY", "BY", "XX", None]),
        }
        for load_id, store in zip(rng.sample(range(-9, 900), len(stores)), stores)
    ]


def _generate_weather(rng):
    rows = [
        {
            "date": _maybe_null(rng, _random_date(rng), 0.01),
            "state": _maybe_null(rng, rng.choice(["HB,NI", "BY", "by"]), 0.01),
            "maxtemperaturec": _maybe_null(rng, rng.randint(-3, 3)),
            "meanhumidity": _maybe_null(rng, rng.randint(70, 71)),
            "precipitationmm": _maybe_null(
                rng, rng.choice([0.0, 0.0, 0.0, 0.0, 0.1, 7.25])
            ),
        }
        for _ in range(1800)
    ]
    return rows + rows[:50]


def _generate_signals(rng):
    rows = []
    for push_id in range(300):
        event_time = rng.choice(EDGE_CASE_TIMESTAMPS) + timedelta(
            hours=rng.choice([-24, -1, 0, 0, 24])
        )
        rows.append(
            {
                "push_id": push_id,
                "store": rng.choice(STORES),
                "event_timestamp": event_time,
                "created": event_time + timedelta(days=rng.choice([-9, 0, 0, 400])),
                "conv_rate": _maybe_null(rng, rng.random()),
                "acc_rate": _maybe_null(rng, rng.random()),
                "avg_daily_trips": _maybe_null(rng, rng.randint(0, 999)),
            }
        )
    return rows + rows[:60]


def _generate_requests(rng, reports, signals):
    ttls = [timedelta(0), timedelta(hours=24), timedelta(days=7000)]
    delays = [ttl + offset * MICROSECOND for ttl in ttls for offset in (-1, 0, 1)]
    rows = []
    for request_id in range(600):
        source_row = (
            reports[20]
            if request_id % 3 == 0
            else rng.choice([*signals[:9], *reports[:40]])
        )
        delay = timedelta(0) if request_id % 3 == 0 else rng.choice(delays)
        rows.append(
            {
                "request_id": request_id,
                "id": _maybe_null(rng, source_row.get("id", -1)),
                "store": _maybe_null(
                    rng, source_row["store"] if request_id % 17 else "nowhere", 0.2
                ),
                "event_timestamp": _maybe_null(
                    rng, source_row["event_timestamp"] + delay
                ),
                "val_to_add": _maybe_null(rng, rng.randint(-5, 5)),
                "val_to_add_2": _maybe_null(rng, 2**31 - 1),
            }
        )
    return rows


def _generate_text_values(rng, fields):
    """Generate string values for a message's fields, with one edge case on average."""
    values = {}
    for field in fields:
        defaults_by_type = {
            "int": str(rng.randint(0, 3)),
            "double": "1.5",
            "date": str(_random_date(rng, 570, 580)),
            "boolean": rng.choice("01"),
            "string": rng.choice(["t", "0"]),
        }
        choices_by_name = {
            "store": STORES,
            "state": ["HB,NI", "BY"],
            "storestate": ["HB,NI", "BY"],
        }
        values[field.name] = rng.choice(
            choices_by_name.get(field.name, [defaults_by_type[field.type]])
        )
        if rng.random() < 1 / len(fields):
            values[field.name] = rng.choice(
                [None, "", None, "", *EDGE_CASE_STRINGS[field.type]]
            )
    return values


def _generate_envelope(rng, index):
    return {
        "message_id": index * 3 if index % 50 else index * 10**12,
        "topic_partition": index % 2,
        "sent_at": rng.choice(EDGE_CASE_TIMESTAMPS)
        + rng.choice([-1, 0, 1]) * MICROSECOND,
    }


def _generate_feed_messages(rng, feed):
    messages = [_generate_text_values(rng, feed.fields) for _ in range(300)]
    for dtype, values in EDGE_CASE_STRINGS.items():
        if field := next((field for field in feed.fields if field.type == dtype), None):
            messages += [{"store": SKEWED_STORE, field.name: value} for value in values]
    errors = [None] * 20 + ["", "timed out"]
    return [
        {**_generate_envelope(rng, index), "error": rng.choice(errors), **message}
        for index, message in enumerate(messages)
    ]


def _generate_wire_messages(rng):
    valid_payloads = [
        payload(list(_generate_text_values(rng, schemas.REPORT_FIELDS).values()))
        for _ in range(60)
    ]
    header, eight_nulls = payload([]), bytes(8)
    payloads = [
        *valid_payloads,
        *(valid_payloads[0][:length] for length in range(len(valid_payloads[0]))),
        *(
            payload(["1", "x" * length] + [None] * 7)
            for length in (0, 63, 64, 8191, 8192, 70000)
        ),
        *(
            payload([raw] + [None] * 8)
            for raw in (b"\xff", b"\xc3", b"\xed\xa0\x80", b"\xc0\x80")
        ),
        *(payload([None] * 9, schema_id) for schema_id in (0, 1, 2, 2**32 - 1)),
        None,
        b"\x01" + valid_payloads[1][1:],
        valid_payloads[1] + b"trailing",
        header + b"\x04" + eight_nulls,
        header + b"\x02\x01" + eight_nulls,
        header + b"\x02\x82\x80\x00A" + eight_nulls,
        header + b"\x02\xfe" + b"\xff" * 8 + b"\x01" + eight_nulls,
        header + b"\x02" + b"\xff" * 30,
    ]
    keys = [None, b"", b"17", b"\xff", "é".encode()]
    return [
        {
            **_generate_envelope(rng, index),
            "message_key": rng.choice(keys),
            "payload": value,
        }
        for index, value in enumerate(payloads)
    ]


def _generate_file_lines(rng, fields, file_names):
    def format_csv_field(value):
        value = (value or "").replace("\n", "").replace("\r", "")
        needs_quotes = '"' in value or "," in value or rng.random() < 0.1
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    files = {}
    for name in file_names:
        columns = schemas.names(fields)[: len(fields) - len(files) % 3]
        rng.shuffle(columns)
        header = ",".join(
            [
                *(format_csv_field(column.title()) for column in columns),
                "note",
                columns[0],
            ]
        )
        lines = []
        for _ in range(40):
            values = _generate_text_values(rng, fields)
            lines.append(
                ",".join(
                    [
                        *(format_csv_field(values[name]) for name in columns),
                        "n",
                        "second",
                    ]
                )
            )
        prefix = lines[0].removesuffix("n,second")
        long_line = prefix + format_csv_field('a "long", note ' * 4000) + ",x"
        malformed_lines = [
            prefix + suffix
            for suffix in ('n"n,x', '"n"n,x', '"n,x', ' "n",x', "n", "n,x,y")
        ]
        files[name] = [
            header,
            *lines,
            lines[0],
            header,
            "",
            "  ",
            long_line,
            *malformed_lines,
        ]
    sample_lines = files[file_names[0]][:5]
    files |= {
        "Hessen.csv": ["", *sample_lines],
        "Hamburg.csv": ['"' + line for line in sample_lines],
    }
    files |= {"Sachsen.csv": sample_lines[:1], "Saarland.csv": [None, *sample_lines]}
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]

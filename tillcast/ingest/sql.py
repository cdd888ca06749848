"""DuckDB reference queries that tests use to verify the output of the ingest jobs."""

from collections.abc import Sequence

from tillcast.features.sql import CURRENT_PROFILES
from tillcast.schemas import (
    FEEDS,
    PROFILE_FEED,
    REPORT_FEED,
    REPORT_FIELDS,
    WEATHER_FEED,
    Feed,
    Field,
    names,
)


def _cast_field(field: Field) -> str:
    """Build SQL that casts a string field to its type, yielding null if empty or invalid."""
    trimmed = f"trim({field.name}, ' ')"
    if field.type == "string":
        length_check = f"length({field.name}) BETWEEN 1 AND {field.max_length}"
        return f"CASE WHEN {length_check} THEN {field.name} END"
    if field.type == "boolean":
        return f"""CASE WHEN lower({trimmed}) IN ('t', 'true', 'y', 'yes', 'on', '1') THEN true
                        WHEN lower({trimmed}) IN ('f', 'false', 'n', 'no', 'off', '0') THEN false
                   END"""
    format_check = {
        "int": f"{trimmed} SIMILAR TO '[+-]?[0-9]+'",
        "double": f"{trimmed} SIMILAR TO '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'",
        "date": f"{trimmed} SIMILAR TO '[0-9]{{4}}-[0-9][0-9]-[0-9][0-9]' AND {trimmed} >= '0001'",
    }[field.type]
    return f"CASE WHEN {format_check} THEN try_cast({trimmed} AS {field.type}) END"


def _is_valid_field(field: Field) -> str:
    is_valid_empty = "false" if field.required else f"coalesce({field.name}, '') = ''"
    return f"({is_valid_empty} OR {_cast_field(field)} IS NOT NULL)"


def build_typed_rows_query(
    source: str, fields: Sequence[Field], *passthrough: str
) -> str:
    """Build a query that casts an all-string source's valid rows, ``passthrough`` columns first."""
    select_list = ", ".join(
        [*passthrough, *(f"{_cast_field(field)} AS {field.name}" for field in fields)]
    )
    return f"(SELECT {select_list} FROM (FROM {source} WHERE {' AND '.join(map(_is_valid_field, fields))}))"


def _build_valid_messages_query(feed: Feed) -> str:
    readable = f"(FROM {feed.capture_name} WHERE error IS NULL)"
    return build_typed_rows_query(readable, feed.fields, "message_id", "sent_at")


REPORT_MESSAGES = _build_valid_messages_query(REPORT_FEED)
PROFILE_MESSAGES = _build_valid_messages_query(PROFILE_FEED)
WEATHER_MESSAGES = _build_valid_messages_query(WEATHER_FEED)

INGESTED_RECORDS = f"SELECT * EXCLUDE (sent_at) FROM {REPORT_MESSAGES}"
INGESTED_STORES = f"SELECT * EXCLUDE (sent_at) FROM {PROFILE_MESSAGES}"
INGESTED_WEATHER = f"SELECT * EXCLUDE (sent_at) FROM {WEATHER_MESSAGES}"

FEED_REJECTS = " UNION ALL ".join(
    [
        f"""SELECT '{feed.topic}' AS topic, message_id, 'error' AS field, 'read_error' AS reason,
                   error AS raw_value
            FROM {feed.capture_name} WHERE error IS NOT NULL"""
        for feed in FEEDS
    ]
    + [
        f"""SELECT '{feed.topic}', message_id, '{field.name}',
                   CASE WHEN coalesce({field.name}, '') = '' THEN 'missing'
                        WHEN '{field.type}' = 'string' THEN 'too_long'
                        ELSE 'bad_{field.type}' END,
                   {field.name}
            FROM {feed.capture_name} WHERE error IS NULL AND NOT {_is_valid_field(field)}"""
        for feed in FEEDS
        for field in feed.fields
    ]
)

ASSIGNED_RECORD_IDS = f"""
    SELECT message_id,
           row_number() OVER (ORDER BY message_id)
               + (SELECT coalesce(max(id), 0) FROM store_days) AS id,
           store, date
    FROM {REPORT_MESSAGES}
"""

LATEST_RECORDS = """
    SELECT *, count(*) OVER same AS versions FROM store_days
    WINDOW same AS (PARTITION BY store, date, CASE WHEN date IS NULL THEN id END)
    QUALIFY row_number() OVER (same ORDER BY event_timestamp DESC, id DESC) = 1
"""


def _build_upsert_query(
    target: str, messages: str, keys: Sequence[str], fields: Sequence[Field]
) -> str:
    columns, key_list = names(fields), ", ".join(keys)
    select_list = ", ".join(
        f"CASE WHEN c.message_id IS NULL THEN t.{name} ELSE c.{name} END AS {name}"
        for name in columns
    )
    is_unchanged = " AND ".join(
        f"t.{name} IS NOT DISTINCT FROM c.{name}" for name in columns
    )
    return f"""
        SELECT {select_list},
               CASE WHEN t.store IS NULL THEN 'inserted' WHEN c.store IS NULL THEN 'kept'
                    WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS action
        FROM {target} t FULL JOIN (
            FROM {messages} WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)}
            QUALIFY row_number()
                OVER (PARTITION BY {key_list} ORDER BY sent_at DESC, message_id DESC) = 1
        ) c USING ({key_list})
    """


UPSERTED_RECORDS = _build_upsert_query(
    f"(FROM ({LATEST_RECORDS}) WHERE date IS NOT NULL)",
    REPORT_MESSAGES,
    ["store", "date"],
    REPORT_FIELDS,
)
UPSERTED_STORE_PROFILES = _build_upsert_query(
    CURRENT_PROFILES, PROFILE_MESSAGES, ["store"], PROFILE_FEED.fields
)

ARCHIVED_RECORDS = """
    SELECT *, false AS added FROM archived_days
    UNION ALL
    SELECT *, true FROM store_days WHERE id NOT IN (SELECT id FROM archived_days)
"""

ARCHIVE_RECONCILIATION = """
    WITH same AS (FROM store_days INTERSECT FROM archived_days)
    SELECT coalesce(l.store, a.store) AS store, count(same.id) AS same_rows,
           count(*) FILTER (l.id = a.id AND same.id IS NULL) AS differing_rows,
           count(*) FILTER (a.id IS NULL) AS not_archived,
           count(*) FILTER (l.id IS NULL) AS only_archived,
           min(l.event_timestamp) FILTER (a.id IS NULL) AS first_not_archived
    FROM store_days l FULL JOIN archived_days a ON l.id = a.id LEFT JOIN same ON same.id = l.id
    GROUP BY 1
"""

STORE_CSV_LINES = f"""
    SELECT message_id, array_to_string([
               CASE WHEN regexp_matches(value, '[,"\\r\\n]')
                    THEN '"' || replace(value, '"', '""') || '"' ELSE coalesce(value, '') END
               FOR value IN [{", ".join(names(PROFILE_FEED.fields))}]
           ], ',') AS csv_line
    FROM store_feed WHERE error IS NULL
"""


def _build_csv_rows_query(table: str, columns: Sequence[str]) -> str:
    """Build a query that parses ``columns`` as strings from a table's well-formed CSV lines."""
    field_pattern = '("([^"]|"")*"|[^",]*)'
    select_list = ", ".join(
        f"d.fields[list_position([lower(name) FOR name IN h.fields], '{name}')] AS {name}"
        for name in columns
    )
    return f"""(
        WITH parsed AS (
            SELECT file_name, line_no, [
                       CASE WHEN text LIKE '"%' THEN replace(text[2:-2], '""', '"') ELSE text END
                       FOR text IN regexp_extract_all(line || ',', '{field_pattern},', 1)
                   ] AS fields
            FROM {table} WHERE line != '' AND line SIMILAR TO '{field_pattern}(,{field_pattern})*'
        )
        SELECT file_name, {select_list}
        FROM parsed d JOIN parsed h USING (file_name)
        WHERE h.line_no = 1 AND d.line_no > 1 AND len(d.fields) = len(h.fields)
    )"""


_REPORT_LINES = _build_csv_rows_query("record_files", names(REPORT_FIELDS))
_WEATHER_COLUMNS = names(WEATHER_FEED.fields)[:-1]

LOADED_RECORD_FILES = (
    f"FROM {build_typed_rows_query(_REPORT_LINES, REPORT_FIELDS, 'file_name')}"
)

PUBLISHED_RECORD_FILES = f"""
    SELECT file_name, 'Record' AS topic, NULL::VARCHAR AS message_key,
           '0000000001' || array_to_string([
               CASE WHEN value IS NULL THEN '00' ELSE '02' || array_to_string([
                   printf('%02X', (2 * strlen(value) >> shift) % 128
                                  + CASE WHEN 2 * strlen(value) >> shift > 127 THEN 128 ELSE 0 END)
                   FOR shift IN [0, 7, 14, 21, 28] IF shift = 0 OR 2 * strlen(value) >> shift > 0
               ], '') || hex(value) END
               FOR value IN [{", ".join(names(REPORT_FIELDS))}]
           ], '') AS payload_hex
    FROM {_REPORT_LINES}
"""

MERGED_WEATHER_FILES = f"""
    SELECT {", ".join(f"nullif({name}, '') AS {name}" for name in _WEATHER_COLUMNS)}, state
    FROM {_build_csv_rows_query("weather_files", _WEATHER_COLUMNS)}
    JOIN (VALUES
        ('BadenWuerttemberg', 'BW'), ('Bayern', 'BY'), ('Berlin', 'BE'), ('Bremen', 'HB,NI'),
        ('Hamburg', 'HH'), ('Hessen', 'HE'), ('Niedersachsen', 'HB,NI'),
        ('NordrheinWestfalen', 'NW'), ('RheinlandPfalz', 'RP'), ('Saarland', 'SL'),
        ('Sachsen', 'SN'), ('SachsenAnhalt', 'ST'), ('SchleswigHolstein', 'SH'),
        ('Thueringen', 'TH')
    ) states(name, state) ON file_name = name || '.csv'
"""

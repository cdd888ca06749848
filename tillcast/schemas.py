"""Schema definitions for all tables and topics.

Values remain strings until they are loaded, so each message type has a single field
list that defines both its all-string topic schema and its typed table schema.
All timestamps are ``timestamp_ntz``, which keeps results independent of time zones.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A typed table column and its constraints."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class Table:
    """A Parquet table in a data directory, with its schema as DDL."""

    name: str
    schema: str


@dataclass(frozen=True)
class Feed:
    """A topic of decoded messages and the name of its capture table.

    Its schemas are registered under ``subject``, which defaults to ``<topic>-value``.
    """

    topic: str
    capture_name: str
    fields: tuple[Field, ...]
    subject: str | None = None

    def named(self, topic: str, subject: str | None = None) -> "Feed":
        """Return a copy of this feed with the given topic and subject."""
        return replace(self, topic=topic, subject=subject)

    @property
    def capture(self) -> Table:
        return Table(
            self.capture_name,
            f"{ENVELOPE_SCHEMA}, error string, {text_ddl(self.fields)}",
        )


def names(fields: Iterable[Field]) -> list[str]:
    return [field.name for field in fields]


def typed_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in fields)


def text_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"{field.name} string" for field in fields)


# Fields of the three message types, in serialization order.
REPORT_FIELDS = (
    Field("store", "string", max_length=10, required=True),
    Field("dayofweek", "int"),
    Field("date", "date"),
    Field("sales", "int"),
    Field("customers", "int"),
    Field("open", "boolean"),
    Field("promo", "boolean"),
    Field("schoolholiday", "boolean"),
    Field("stateholiday", "string", max_length=1),
)
PROFILE_FIELDS = (
    Field("store", "string", max_length=10),
    Field("storetype", "string", max_length=1),
    Field("assortment", "string", max_length=1),
    Field("competitiondistance", "int"),
    Field("competitionopensincemonth", "int"),
    Field("competitionopensinceyear", "int"),
    Field("promo2", "boolean"),
    Field("promo2sinceweek", "int"),
    Field("promo2sinceyear", "int"),
    Field("promointerval", "string", max_length=50),
    Field("storestate", "string", max_length=5),
)
WEATHER_FIELDS = (
    Field("date", "date"),
    Field("maxtemperaturec", "int"),
    Field("meantemperaturec", "int"),
    Field("mintemperaturec", "int"),
    Field("dewpointc", "int"),
    Field("meandewpointc", "int"),
    Field("mindewpointc", "int"),
    Field("maxhumidity", "int"),
    Field("meanhumidity", "int"),
    Field("minhumidity", "int"),
    Field("maxsealevelpressurehpa", "int"),
    Field("meansealevelpressurehpa", "int"),
    Field("minsealevelpressurehpa", "int"),
    Field("maxvisibilitykm", "int"),
    Field("meanvisibilitykm", "int"),
    Field("minvisibilitykm", "int"),
    Field("maxwindspeedkmh", "int"),
    Field("meanwindspeedkmh", "int"),
    Field("maxgustspeedkmh", "int"),
    Field("precipitationmm", "double"),
    Field("cloudcover", "int"),
    Field("events", "string", max_length=50),
    Field("winddirdegrees", "int"),
    Field("state", "string", max_length=5),
)

ENVELOPE_SCHEMA = "message_id bigint, topic_partition int, sent_at timestamp_ntz"

REPORTS = Table(
    "store_days",
    f"id bigint, {typed_ddl(REPORT_FIELDS)}, event_timestamp timestamp_ntz",
)
ARCHIVE = Table("archived_days", REPORTS.schema)
PROFILES = Table("store_profiles", f"load_id bigint, {typed_ddl(PROFILE_FIELDS)}")
WEATHER = Table("weather_days", typed_ddl(WEATHER_FIELDS))
REQUESTS = Table(
    "feature_requests",
    "request_id bigint, id bigint, store string, event_timestamp timestamp_ntz, "
    "val_to_add int, val_to_add_2 int",
)
SIGNALS = Table(
    "store_signals",
    "push_id bigint, store string, event_timestamp timestamp_ntz, created timestamp_ntz, "
    "conv_rate double, acc_rate double, avg_daily_trips int",
)
WIRE_MESSAGES = Table(
    "wire_messages", f"{ENVELOPE_SCHEMA}, message_key binary, payload binary"
)
REPORT_FILES = Table("record_files", "file_name string, line_no bigint, line string")
WEATHER_FILES = Table("weather_files", REPORT_FILES.schema)

REPORT_FEED = Feed("Record", "record_feed", REPORT_FIELDS)
PROFILE_FEED = Feed("Store", "store_feed", PROFILE_FIELDS)
WEATHER_FEED = Feed("Weather", "weather_feed", WEATHER_FIELDS)
FEEDS = (REPORT_FEED, PROFILE_FEED, WEATHER_FEED)

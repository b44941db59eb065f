"""Fixed schemas for the four feeds exported by the shop's tracker.

An *event* is one page view, split across the browser and location feeds. A *click* is a
session of many events, described by the device and geo feeds.
"""

from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import DataFrame

ZERO_UUID = "00000000-0000-0000-0000-000000000000"

# A row's source snapshot and its position in that snapshot. The latest row per key in this order is the current one.
ARRIVAL_COLUMNS = ("load_id", "row_seq")


class FieldType(Enum):
    """The logical data type of a feed field."""

    TEXT = auto()
    UUID = auto()
    TIME = auto()
    FLAG = auto()

    @property
    def sql_type(self) -> str:
        return {FieldType.TIME: "timestamp_ntz", FieldType.FLAG: "boolean"}.get(
            self, "string"
        )

    @property
    def default(self) -> str:
        """The SQL literal used to fill missing values."""
        defaults = {
            FieldType.UUID: f"'{ZERO_UUID}'",
            FieldType.TIME: "TIMESTAMP_NTZ '1970-01-01'",
            FieldType.FLAG: "false",
        }
        return defaults.get(self, "''")


@dataclass(frozen=True, eq=False)
class Feed:
    """A feed's name and business columns. The first column is the record key."""

    name: str
    fields: dict[str, FieldType]

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {field_type.sql_type}" for name, field_type in self.fields.items()
        )

    @property
    def raw_schema(self) -> str:
        return f"{self.schema}, load_id bigint, row_seq bigint"

    @property
    def history_schema(self) -> str:
        return f"{self.raw_schema}, insert_time timestamp_ntz"

    def normalize(self, df: DataFrame) -> DataFrame:
        """Fill nulls with defaults and lowercase UUIDs so that equivalent records match in comparisons and joins."""
        return df.selectExpr(*[self._normalized(name) for name in df.columns])

    def _normalized(self, name: str) -> str:
        field_type = self.fields.get(name)
        if field_type is None:
            return f"`{name}`"
        value_expr = f"lower({name})" if field_type is FieldType.UUID else name
        return f"coalesce({value_expr}, {field_type.default}) AS {name}"


BROWSER = Feed(
    "browser_events",
    {
        "event_id": FieldType.UUID,
        "event_timestamp": FieldType.TIME,
        "event_type": FieldType.TEXT,
        "click_id": FieldType.UUID,
        "browser_name": FieldType.TEXT,
        "browser_user_agent": FieldType.TEXT,
        "browser_language": FieldType.TEXT,
    },
)

LOCATION = Feed(
    "location_events",
    {
        "event_id": FieldType.UUID,
        "page_url": FieldType.TEXT,
        "page_url_path": FieldType.TEXT,
        "referer_url": FieldType.TEXT,
        "referer_medium": FieldType.TEXT,
        "utm_medium": FieldType.TEXT,
        "utm_source": FieldType.TEXT,
        "utm_content": FieldType.TEXT,
        "utm_campaign": FieldType.TEXT,
    },
)

DEVICE = Feed(
    "device_events",
    {
        "click_id": FieldType.UUID,
        "os": FieldType.TEXT,
        "os_name": FieldType.TEXT,
        "os_timezone": FieldType.TEXT,
        "device_type": FieldType.TEXT,
        "device_is_mobile": FieldType.FLAG,
        "user_custom_id": FieldType.TEXT,
        "user_domain_id": FieldType.UUID,
    },
)

GEO = Feed(
    "geo_events",
    {
        "click_id": FieldType.UUID,
        "geo_latitude": FieldType.TEXT,
        "geo_longitude": FieldType.TEXT,
        "geo_country": FieldType.TEXT,
        "geo_timezone": FieldType.TEXT,
        "geo_region_name": FieldType.TEXT,
        "ip_address": FieldType.TEXT,
    },
)

FEEDS = (BROWSER, LOCATION, DEVICE, GEO)
FEED_NAMES = tuple(feed.name for feed in FEEDS)

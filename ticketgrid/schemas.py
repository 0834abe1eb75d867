"""Schemas for all input datasets and datasets passed between jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class DatasetSchema:
    """A named set of typed columns.

    Attributes:
        name: The dataset name used in data directories and error messages.
        columns: The Spark SQL type of each column, in order.
        optional: Columns that may be missing from the input.
        csv_headers: Mapping from column name to CSV header, where the two differ.
        free_text: Whether values may contain line breaks, resulting in multiline CSV records.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    csv_headers: Mapping[str, str] = field(default_factory=dict)
    free_text: bool = False

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in self.columns.items()
        )


def quoted(name: str) -> str:
    """Quote a column name so it can be selected even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


CELL_COLUMNS = {"rounded_lat": "double", "rounded_lon": "double"}
CELL_KEY = list(CELL_COLUMNS)
CELL_DATE_KEY = [*CELL_KEY, "date"]

# The fields of a ticket export file, in record order.
EXPORT_FIELDS = {
    "ticket_id": "bigint",
    "type": "string",
    "remark": "string",
    "photo": "string",
    "photo_after": "string",
    "coords": "string",
    "subdistrict": "string",
    "district": "string",
    "province": "string",
    "timestamp": "string",
}

TICKETS = DatasetSchema(
    "tickets",
    {**EXPORT_FIELDS, "received_at": "timestamp_ntz"},
    optional=("ticket_id", "remark", "photo", "photo_after", "received_at"),
    free_text=True,
)

TICKET_EXPORTS = DatasetSchema(
    "ticket_exports",
    {"export_id": "bigint", "file_name": "string", "csv_text": "string"},
)

STAGED_TICKETS = DatasetSchema(
    "staged_tickets",
    {
        "year": "int",
        "week": "int",
        "date": "date",
        "lat": "double",
        "long": "double",
        "subdistrict": "string",
        "district": "string",
        "province": "string",
        "type_array": "array<string>",
    },
    free_text=True,
)
TICKET_COLUMNS = list(STAGED_TICKETS.columns)

_CONTEXT_COLUMNS = {
    "holiday_this_week": "boolean",
    "avg_precipitation_7days": "double",
    "pm2_5": "double",
}
FEATURES = DatasetSchema(
    "features", {**STAGED_TICKETS.columns, **_CONTEXT_COLUMNS}, free_text=True
)
PANEL = DatasetSchema(
    "panel", {**CELL_COLUMNS, "date": "date", "n_tickets": "bigint", **_CONTEXT_COLUMNS}
)

ALLOWED_TAGS = DatasetSchema("allowed_tags", {"tag": "string"})
TAG_VOCABULARY = DatasetSchema("tag_vocabulary", {"tag": "string", "tag_index": "int"})

HOLIDAYS = DatasetSchema(
    "holidays",
    {"holiday_date": "date", "holiday_name": "string"},
    optional=("holiday_name",),
    free_text=True,
)

HOLIDAY_PAGES = DatasetSchema(
    "holiday_pages",
    {
        "page_id": "bigint",
        "place": "string",
        "year": "int",
        "status": "int",
        "body": "string",
    },
    free_text=True,
)

CELL_MESSAGES = DatasetSchema(
    "cell_messages",
    {"message_id": "bigint", "sent_at": "timestamp_ntz", "value": "string"},
)

_RESPONSE_COLUMNS = {
    "response_id": "bigint",
    "lat": "double",
    "lon": "double",
    "status": "int",
    "body": "string",
}
RAIN_RESPONSES = DatasetSchema("rain_responses", _RESPONSE_COLUMNS, free_text=True)
AIR_RESPONSES = DatasetSchema("air_responses", _RESPONSE_COLUMNS, free_text=True)

# The rain log's coordinates are swapped: lat holds the longitude and long holds the latitude.
RAIN_LOG = DatasetSchema(
    "rain_log",
    {
        "append_seq": "bigint",
        "date": "date",
        "lat": "double",
        "long": "double",
        **CELL_COLUMNS,
        "precipitation_mm": "double",
        "appended_at": "timestamp_ntz",
    },
    optional=("append_seq", *CELL_KEY, "appended_at"),
    csv_headers={"precipitation_mm": "Precipitation (mm)"},
)

AIR_LOG = DatasetSchema(
    "air_log",
    {
        "append_seq": "bigint",
        "date": "date",
        "pm2_5": "double",
        **CELL_COLUMNS,
        "appended_at": "timestamp_ntz",
    },
    optional=("append_seq", "appended_at"),
)

READING_CACHE = DatasetSchema("reading_cache", {"key": "string", "value": "double"})

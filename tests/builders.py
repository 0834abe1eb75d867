"""Test data builders. All tickets, locations, URLs and readings are synthetic."""

import json
import uuid
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketgrid import schemas
from ticketgrid.sources.services import RecordedService

ROAD = "ถนน"
FLOOD = "น้ำท่วม"
LIGHT = "แสงสว่าง"


def jan(day: int) -> date:
    """Return a date in January 2024. The 7th, 14th, 21st and 28th are Sundays."""
    return date(2024, 1, day)


def create_df(ddl: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return SparkSession.active().createDataFrame(table, schema)


def evaluate_expression(expression: Column, data_type: str, values: Sequence) -> list:
    """Evaluate an expression for each value of column ``x``, preserving input order."""
    df = create_df(f"at int, x {data_type}", enumerate(values)).repartition(1)
    return [result for _, result in sorted(df.select("at", expression).collect())]


def append_parquet_file(df: DataFrame, directory: Path) -> str:
    """Write the DataFrame to a new Parquet file in a directory and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    pq.write_table(df.toArrow(), directory / f"{uuid.uuid4().hex}.parquet")
    return str(directory)


def list_data_files(directory: Path | str) -> set[Path]:
    """Recursively list the Parquet and CSV files in a directory."""
    return {
        file
        for file in Path(directory).rglob("*")
        if file.suffix in (".parquet", ".csv")
    }


def raw_tickets(*overrides: dict) -> DataFrame:
    """Build one raw ticket per override, using defaults that pass every validation rule."""
    defaults = {
        "type": f"{{{ROAD}}}",
        "remark": "pothole",
        "photo": "https://photos.example.invalid/1.jpg",
        "coords": "100.501,13.749",
        "subdistrict": "S",
        "district": "D",
        "province": "P",
        "timestamp": "2024-01-10 07:10:48.233+00",
        "received_at": datetime(2024, 1, 10, 8),
    }
    rows = [
        {"ticket_id": i, **defaults, **override} for i, override in enumerate(overrides)
    ]
    return create_df(schemas.TICKETS.ddl, rows)


def tickets(*overrides: dict) -> DataFrame:
    """Build one staged ticket per override, defaulting to 10 January in cell (13.75, 100.5)."""
    defaults = {
        "year": 2024,
        "week": 2,
        "date": jan(10),
        "lat": 13.749,
        "long": 100.501,
        "subdistrict": "S",
        "district": "D",
        "province": "P",
        "type_array": [ROAD],
    }
    return create_df(
        schemas.STAGED_TICKETS.ddl, [{**defaults, **override} for override in overrides]
    )


def holidays(*days: date | None) -> DataFrame:
    """Build a holiday calendar with one row per given date."""
    return create_df(schemas.HOLIDAYS.ddl, [(day, "Feast") for day in days])


def reading_row(
    day: date,
    value: float | None,
    lat: float = 13.75,
    lon: float = 100.5,
    appended_at: datetime = datetime(2024, 2, 1),
) -> tuple:
    """Build an input row for `rain_log` or `air_log`, with latitude and longitude unswapped."""
    return day, value, lat, lon, appended_at


def rain_log(*readings: tuple, first_seq: int = 1) -> DataFrame:
    """Build a rain log from the readings in order, with latitude and longitude swapped."""
    rows = [
        (seq, day, lon, lat, round(lat, 2), round(lon, 2), value, appended_at)
        for seq, (day, value, lat, lon, appended_at) in enumerate(readings, first_seq)
    ]
    return create_df(schemas.RAIN_LOG.ddl, rows)


def air_log(*readings: tuple, first_seq: int = 1) -> DataFrame:
    """Build a PM2.5 log from the readings in order."""
    return create_df(
        schemas.AIR_LOG.ddl,
        [(seq, *row) for seq, row in enumerate(readings, first_seq)],
    )


def rain_response_body(daily_rainfall: object) -> str:
    """Build a rainfall API response body from a daily series."""
    return json.dumps(
        {
            "type": "Feature",
            "properties": {"parameter": {"PRECTOTCORR": daily_rainfall}},
        }
    )


def air_response_body(times: object, values: object) -> str:
    """Build a PM2.5 API response body from hourly timestamps and values."""
    return json.dumps({"latitude": 1.0, "hourly": {"time": times, "pm2_5": values}})


def responses(*overrides: dict | str | None) -> DataFrame:
    """Build responses for cell (13.75, 100.5) with sequential ids, from bodies or row overrides."""
    defaults = {"lat": 13.75, "lon": 100.5, "status": 200}
    rows = [
        {
            "response_id": i,
            **defaults,
            **(override if isinstance(override, dict) else {"body": override}),
        }
        for i, override in enumerate(overrides, 1)
    ]
    return create_df(schemas.RAIN_RESPONSES.ddl, rows)


def weather_service() -> RecordedService:
    """Stub the weather feeds: both succeed for (13.75, 100.5), only PM2.5 for (13.7, 100.0)."""
    rain_body = rain_response_body(
        {"20240109": 2.0, "20240110": 4.0, "20240111": -999.0}
    )
    air_body = air_response_body(
        ["2024-01-10T00:00", "2024-01-10T01:00", "2024-01-11T00:00"], [10, 20, None]
    )
    other_cell = {"lat": 13.7, "lon": 100.0}
    return RecordedService(
        {
            "rain": responses(
                rain_response_body({"20240101": 9.0}),
                rain_body,
                {**other_cell, "status": 500},
            ),
            "pm25": responses(
                air_body,
                {**other_cell, "body": air_response_body(["2024-01-10T05:00"], [7])},
            ),
        }
    )


def messages(*values: str | None, first_id: int = 1) -> DataFrame:
    """Build topic messages with sequential ids."""
    rows = [
        (i, datetime(2024, 2, 1), value) for i, value in enumerate(values, first_id)
    ]
    return create_df(schemas.CELL_MESSAGES.ddl, rows)


def pages(*overrides: dict) -> DataFrame:
    """Build one fetched calendar page per override, with sequential ids and a default place and year."""
    defaults = {"place": "town", "year": 2024, "status": 200}
    rows = [
        {"page_id": i, **defaults, **override}
        for i, override in enumerate(overrides, 1)
    ]
    return create_df(schemas.HOLIDAY_PAGES.ddl, rows)


def calendar_page(*entries: tuple[str, str]) -> str:
    """Build an HTML page whose table has a header and one row per (day, name) entry."""
    rows = [
        f"<tr><td>Mon</td><td>{day}</td><td>{name}</td><td></td></tr>"
        for day, name in entries
    ]
    return f"<html><table><tr><th>Day</th></tr>{''.join(rows)}</table></html>"

"""Builds a data folder of edge-case rows. All data, including the corrupted text, is synthetic."""

from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from tests import builders as make
from tests.builders import (
    FLOOD,
    LIGHT,
    ROAD,
    air_response_body,
    jan,
    rain_response_body,
    reading_row,
)
from ticketgrid import schemas

HEADER = ",".join(schemas.EXPORT_FIELDS)
EARLY = datetime(2023, 12, 31, 23, 59)
LATE = datetime(2025, 1, 1)
CHRISTMAS = date(2024, 12, 25)


def _raw_tickets() -> DataFrame:
    null_fields = dict.fromkeys(
        ["type", "remark", "coords", "subdistrict", "district", "province"]
    )
    return make.raw_tickets(
        {},
        {"ticket_id": 0},
        {"ticket_id": 0, "received_at": EARLY, "district": "old"},
        {"ticket_id": 100, "received_at": EARLY},
        {"ticket_id": 100, "type": "{}"},
        {"ticket_id": 101, "type": None},
        {"ticket_id": 101, "remark": 'two\r\nlines, "quoted" \\', "district": ""},
        null_fields,
        *[{"type": text} for text in [f"{{{ROAD},}}", f"{{{{{ROAD}}},{ROAD}}}"]],
        *[{"type": text} for text in ["", "{x,x}", "x,y"]],
        *[{"coords": text} for text in ["100.495, 13.745 ", "NaN,1", ","]],
        *[{"coords": text} for text in ["0,0", "13.7,100", "400,1"]],
        *[
            {"timestamp": text}
            for text in ["2024-02-30", "2022-09-01", "2566-01-01", "2024-1-5 x"]
        ],
        {"province": "https://photos.example.invalid/2.jpg", "type": "{x}"},
    )


def _clean_tickets() -> DataFrame:
    return make.tickets(
        *[{}] * 30,
        *[{"lat": 13.76, "long": 100.51, "type_array": [FLOOD, ROAD, FLOOD]}] * 31,
        {
            "lat": 13.745,
            "long": 100.495,
            "type_array": [ROAD, FLOOD],
            "district": " d ",
        },
        {"lat": None, "date": jan(14), "type_array": [LIGHT]},
        {"long": None, "subdistrict": 'a,"b"\nc'},
        {"type_array": [], "date": jan(11)},
        {"lat": -0.001, "long": 0.0, "date": jan(13)},
        {"lat": 0.001, "long": -0.0, "date": jan(13)},
        {"lat": -13.745, "long": 100.0, "date": jan(21)},
        {"date": CHRISTMAS},
        {"date": date(2024, 12, 1)},
    )


def _exports() -> DataFrame:
    record = (
        f'"{{{ROAD},{FLOOD}}}","a ""b""\r\n\nc\\",,,"100.5,13.75", S,D,P,2024-01-10'
    )
    lines = [HEADER, f"1,{record}", "", f"1,{record}", f"x,{record}", "2,short"]
    return make.create_df(
        schemas.TICKET_EXPORTS.ddl,
        [
            (1, "a.csv", f"{HEADER}\n9,{record}\n"),
            (2, "a.csv", "\ufeff" + "\r\n".join(lines)),
            (3, "b.csv", f"{HEADER}\n3,{record},extra\n-4,,,,,,,,,"),
            (4, "c.csv", HEADER),
            (5, "d.csv", ""),
        ],
    )


def tables() -> dict[str, DataFrame]:
    """Return all edge-case datasets, keyed by table name."""
    hours = [
        "2024-01-10T00:00",
        "2024-01-10T00:00",
        "2024-01-10T00:30",
        "2024-01-11T23:00",
    ]
    invalid_dates = {"20240230": 1, "x": None}
    failed_responses = [
        {"lat": 13.76, "lon": 100.51, **overrides}
        for overrides in [
            {"status": None},
            {"status": 429},
            {"body": "[1]"},
            {"body": "{} x"},
            {},
        ]
    ]
    return {
        "tickets": _raw_tickets(),
        "staged_tickets": _clean_tickets(),
        "ticket_exports": _exports(),
        "allowed_tags": make.create_df("tag string", [(ROAD,), (FLOOD,), (LIGHT,)]),
        "holidays": make.holidays(jan(14), jan(14), jan(15), None, CHRISTMAS),
        "rain_log": make.rain_log(
            reading_row(jan(2), 100.0, appended_at=EARLY),
            reading_row(jan(3), 0.01, 13.745, 100.495, EARLY),
            reading_row(jan(3), 0.28),
            reading_row(jan(10), None),
            reading_row(jan(13), 1.0, -0.001, 0.0, EARLY),
            reading_row(date(2024, 11, 30), 3.0, appended_at=LATE),
            reading_row(date(2020, 1, 1), 1.0, 5.0, 5.0),
        ),
        "air_log": make.air_log(
            reading_row(jan(10), 1.005, appended_at=EARLY),
            reading_row(jan(11), 5.0, appended_at=EARLY),
            reading_row(jan(11), None),
            reading_row(jan(13), 2.0, 0.0, 0.0, EARLY),
            reading_row(jan(21), 9.0, -13.72, 100.02, LATE),
            reading_row(CHRISTMAS, 8.0),
            reading_row(date(2024, 12, 1), 7.0, appended_at=LATE),
        ),
        "reading_cache": make.create_df(
            schemas.READING_CACHE.ddl,
            [
                ("pm25:13.75:100.5:2024-01-11", None),
                ("pm25:13.75:100.5:2024-01-10", None),
                ("rain:0.0:0.0:20240113", 1.0),
                ("rain:-1.5:2.0:20240230", 1.0),
                ("rain:1.5:2:20240105", 1.0),
                ("rain:1.5:2.0:2024-01-05", 1.0),
                ("pm25:1.5:2.0:2024-01-05\n", 1.0),
                ("", 0.0),
            ],
        ),
        "cell_messages": make.messages(
            *['{"lat": 13.745, "lon": 100.495}', '{"lon":100.5,"lat":13.75,"x":[]}'],
            *[
                '{"lat": 0, "lon": -0.001}',
                '{"lat": 13.76, "lon": 100.51}',
                '{"lat": 1, "lon": 1}',
            ],
            *[None, "", "null", '{"lat": "1", "lon": 1}', '{"lat": 1, "lon": 1} x'],
        ),
        "rain_responses": make.responses(
            rain_response_body({"20240102": 100, "20240103": 0, "20240110": 2.5}),
            rain_response_body(
                {"20240103": -999, "20240110": 0.29, "20240109": 0, **invalid_dates}
            ),
            {"lat": 0.0, "lon": 0.0, "body": rain_response_body({"TOTAL": 1})},
            {"lat": 1.0, "lon": 1.0, "body": rain_response_body({"20240110": "1"})},
            *failed_responses,
        ),
        "air_responses": make.responses(
            air_response_body(hours, [1, 2, 3, 4]),
            air_response_body(
                [*hours, None, "2024-01-10T24:00"], [0.01, None, 0.28, None, 9, 9]
            ),
            {"lat": 0.0, "lon": 0.0, "body": air_response_body(hours, [1])},
            {"lat": 1.0, "lon": 1.0, "body": air_response_body(hours[:1], [None])},
            *failed_responses,
        ),
        "holiday_pages": make.pages(
            {"body": make.calendar_page(("Jan 01", "Old"))},
            {
                "body": make.calendar_page(
                    ("fEB 29 (x)", " A <b>&amp;lt; </b>"), ("Feb 30", "")
                )
            },
            {
                "year": 2023,
                "status": 500,
                "body": make.calendar_page(("Jan 01", "Error")),
            },
            {"year": 2022, "body": "<p>Nothing yet</p>"},
            {"year": 2021, "status": None},
            {"year": 2026, "body": make.calendar_page(("Jan 01", "Later")).upper()},
        ),
    }


def write(folder: Path, *, empty: bool = False) -> str:
    """Write all tables to ``folder`` and return its path. If ``empty``, the tables have no rows."""
    for name, df in tables().items():
        make.append_parquet_file(
            df.limit(0) if empty else df, folder / f"{name}.parquet"
        )
    return str(folder)

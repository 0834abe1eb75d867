"""Test HTML table parsing and the holiday calendar. All pages are synthetic."""

import random
from datetime import date
from html.parser import HTMLParser

from tests.builders import calendar_page, jan, pages
from tests.compare import assert_same_rows
from ticketgrid.operators.holidays import extract_first_table_rows
from ticketgrid.plans.holidays import build_calendar
from ticketgrid.schemas import HOLIDAYS
from ticketgrid.sources.tables import read_table

CELL_FRAGMENTS = [
    *[
        "Day",
        "วัน",
        " ",
        "\n",
        "\u00a0",
        "<b>",
        "</b>",
        "<br/>",
        "<a title='a > b'>",
        "<track>",
    ],
    *[
        "&amp;",
        "&amp;lt;",
        "&lt;td&gt;",
        "&quot;",
        "&#39;",
        "&#x1F600;",
        "&nbsp;",
        "&eacute;",
    ],
    *["&#150;", "&apos;", "&bogus;", "& ", "<!-- <td>no</td> -->", '<img alt="</td>">'],
]


class ReferenceCellParser(HTMLParser):
    """Extract cell text from a single-table page using the standard library HTML parser."""

    def __init__(self, page: str) -> None:
        super().__init__()
        self.rows: list[list[str]] = []
        self.in_cell = False
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.rows.append([])
        elif tag == "td":
            self.rows[-1].append("")
            self.in_cell = True

    def handle_endtag(self, tag):
        self.in_cell &= tag != "td"

    def handle_data(self, data):
        if self.in_cell:
            self.rows[-1][-1] += data.strip()


def parse_table_rows(*bodies: str | None):
    df = extract_first_table_rows(pages(*[{"body": body} for body in bodies]))
    return df.select("row_no", "cells")


def test_parsed_cells_match_reference_parser():
    rng = random.Random(0)

    def generate_cell() -> str:
        tag = rng.choice(["td", "TD", "th"])
        return f'<{tag} class="c">{"".join(rng.choices(CELL_FRAGMENTS, k=rng.randrange(7)))}</{tag} >'

    rows = [
        f"<Tr>{''.join(generate_cell() for _ in range(rng.randrange(5)))}</tR>\n"
        for _ in range(600)
    ]
    page = f"<TABLE id=t><thead>{rows[0]}</thead><tbody>{''.join(rows[1:])}</tbody></TABLE>"
    assert_same_rows(parse_table_rows(page), enumerate(ReferenceCellParser(page).rows))


def test_parses_only_first_visible_table():
    render_table = "<table><tr><td>{}</td></tr></table>".format
    page = f"<!--{render_table(0)}--><script>'{render_table(0)}'</script>{render_table('1 < 2')}{render_table(3)}"
    assert_same_rows(
        parse_table_rows(page, None, "<p>No table</p>", "<table></table>"),
        [(0, ["1 < 2"])],
    )


def test_large_page_is_not_truncated():
    page = calendar_page(
        *[("Jan 01", "x")] * 5_000, ("Jan 02", "<i>a</i> &amp; " * 20_000)
    )
    last_row = parse_table_rows(page).filter("row_no = 5001").first()
    assert last_row.cells[2] == "a&" * 20_000


def test_calendar_uses_latest_pages_and_reports_failures(spark, tmp_path):
    valid_page = calendar_page(
        ("Jan 05", "A &amp; B"), ("Jan 05", "A &amp; B"), ("Feb 30", "")
    )
    pages_df = pages(
        {"body": calendar_page(("Jan 01", "superseded"))},
        {
            "body": valid_page.replace(
                "</table>", "<tr><td>a</td><td>Jan 09</td><td>c</td></tr></table>"
            )
        },
        {"year": 2023, "body": valid_page},
        {"year": 2023, "status": 503, "body": valid_page},
        {"year": 2022, "body": "<p>Not settled</p>"},
        {"year": 2021, "body": valid_page},
        {"place": "port", "body": calendar_page(("feb 29", "Leap"))},
    )
    result = build_calendar(
        spark, pages_df, f"{tmp_path}/days", f"{tmp_path}/failed", 2022, 2024
    )
    town_holidays = [("town", 2024, jan(5), "A & B")] * 2 + [("town", 2024, None, "")]
    assert_same_rows(
        result.rows, [*town_holidays, ("port", 2024, date(2024, 2, 29), "Leap")]
    )
    assert result.figures == {"failed_pages": 2}
    failed_df = spark.read.parquet(f"{tmp_path}/failed").select("year", "problem")
    assert_same_rows(failed_df, [(2023, "bad_status"), (2022, "no_table")])
    assert read_table(spark, f"{tmp_path}/days", HOLIDAYS).count() == 4

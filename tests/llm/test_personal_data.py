"""Tests anchor-based PII detection against reference regexes. All personal data is synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_long_text, values
from ticketgrid.llm.personal_data import BASE_KINDS, find_personal_data, redact, scan


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn_check(text: str) -> bool:
    weighted = (
        d * 2 - 9 * (d > 4) if i % 2 else d
        for i, d in enumerate(extract_digits(text)[::-1])
    )
    return sum(weighted) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda card: 13 <= len(extract_digits(card)) <= 19 and passes_luhn_check(card),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda phone: 9 <= len(extract_digits(phone)) <= 15,
    ),
}
FRAGMENTS = [*"@.+- ()x_é٣0\n", "a.b", "a@b.c", "1.2.", "255", "256.", "0042", "+1 555"]
FRAGMENTS.append("4111111111111111")


@settings(max_examples=3000)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_base_spans_equal_leftmost_regex_matches(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [span for span in scan(text) if span.kind in BASE_KINDS] == expected


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        (
            "write to jo [at] example [dot] org.",
            "masked_email",
            "jo [at] example [dot] org",
        ),
        ("from 2001:db8::8a2e:370:7334, twice", "ipv6", "2001:db8::8a2e:370:7334"),
        ("paid 12 4111 1111 1111 1111 0927 123", "inner_card", "4111 1111 1111 1111"),
        ("call +1 (988) 555-0100 20240105123", "inner_phone", "+1 (988) 555-0100"),
        ("see HTTPS://example.org/users/jo.", "url", "HTTPS://example.org/users/jo"),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 EUR",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("my Account no. 1234-5678, please", "account", "1234-5678"),
        ("Phone: (988) 555-0100.", "local_phone", "(988) 555-0100"),
        ("unter Tel. 030/5550100 erreichbar", "local_phone", "030/5550100"),
        ("lives at 221B Old Mill Road, alone", "address", "221B Old Mill Road"),
        ("to 9 Lane Street, Apt. 4B today", "address", "9 Lane Street, Apt. 4B"),
        ("AT 350 W. 5TH AVE. SINCE MAY", "address", "350 W. 5TH AVE."),
        (
            "wohnt in der Karl-Muster-Straße 12a, oben",
            "address",
            "Karl-Muster-Straße 12a",
        ),
        ("Post an Musterer Str. 7.", "address", "Musterer Str. 7"),
        ("habite 14 bis, rue de l'Étang depuis", "address", "14 bis, rue de l'Étang"),
        (
            "vive en Calle de los Ejemplos, 23 desde",
            "address",
            "Calle de los Ejemplos, 23",
        ),
    ],
)
def test_detects_extended_pii_kinds(text, kind, value):
    assert [(span.kind, text[span.start : span.end]) for span in scan(text)] == [
        (kind, value)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "at 12:30:45 see https://example.org/about and std::abc in CC BY-NC 4.0.",
        "IBAN GB00 WEST 1234 5698 7654 32, an account of 1999, a myaccount 12345678, 1.2.3.256",
        "Main Street is 12 km of road, the 3 best Road Movies, 2 Fast Drivers, 5 Wide road maps",
        "die Hauptstraße entlang, 3 rue barrée, la calle es 5, a hotel 12345678, phone 911",
        *[unit * 20_000 for unit in (" Road", "Calle ", "Astr. ", "tel ")],
        *[
            unit * 50_000
            for unit in ("a", "@", "a@", "9", "999.", "+", "+1", ":", "iban ", "0 ")
        ],
    ],
    ids=lambda text: text[:12],
)
def test_no_false_positives_on_near_matches_or_repeated_anchors(text):
    assert scan(text) == []


def test_adjacent_addresses_are_each_detected_once():
    text = "1 Elm Avenue or 2 Oak Avenue, 3 avenue Foch"
    addresses = [text[span.start : span.end] for span in scan(text)]
    assert addresses == ["1 Elm Avenue", "2 Oak Avenue", "3 avenue Foch"]


def test_span_offsets_use_code_points_in_long_text(spark):
    text = generate_long_text() + " \U0001f600 jo@example.org"
    spans = values(spark, [*EDGE_CASE_TEXTS, text], find_personal_data("text"))
    assert spans.pop() == [{"kind": "email", "start": len(text) - 14, "end": len(text)}]
    assert spans == [[]] * len(EDGE_CASE_TEXTS)
    assert values(spark, [], find_personal_data("text")) == []


def test_redact_merges_overlapping_spans_and_preserves_other_text(spark):
    pii_text = "jo@example.org, 10.0.0.1 4111111111111111, +44 20 7946 0000, ftp://jo:pw@10.0.0.2/x"
    redacted = values(spark, [*EDGE_CASE_TEXTS, pii_text], redact("text"))
    assert redacted == [*EDGE_CASE_TEXTS, "[EMAIL], [IP] [CARD], [PHONE], [URL]"]

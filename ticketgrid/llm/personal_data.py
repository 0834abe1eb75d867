"""Detect and redact personal data (PII) using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, URL schemes, street types
and identifier keywords. A parser expands each anchor to the value's boundaries and validates it.
Each parser either reads a bounded window or resumes after its previous candidate, valid or not.
Runtime is therefore linear in the text length, and text without anchors never reaches a parser.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketgrid.llm.kernels import apply_kernel, sanitize_text
from ticketgrid.llm.pieces import as_list

# Base kinds are recognised by format alone. The others need a keyword or additional checks.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    *("masked_email", "ipv6", "inner_card", "inner_phone", "local_phone"),
    *("url", "iban", "account", "address"),
)


class Span(NamedTuple):
    """A half-open text range ``[start, end)``, measured in code points."""

    kind: str
    start: int
    end: int


# A parser takes the text, the anchor's start and end, and the offset it has already scanned up to.
# It returns the updated scan offset and the detected spans.
Parser = Callable[[str, int, int, int], tuple[int, Iterable[Span]]]

_EMAIL_LOCAL_CHARACTERS = frozenset(string.ascii_letters + string.digits + "._%+-")
_HEX_DIGITS = frozenset(string.hexdigits)
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_MASKED_DOMAIN = re.compile(
    r" ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++", re.I | re.A
)
_DOTTED_NUMBER = re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?+")
_COLON_GROUPS = re.compile(r"[0-9A-Fa-f:]++(?:\.[0-9]++)*+")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_CARD_NUMBER = re.compile(
    r"(?<![0-9])(?=([0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9]))"
)
_INTERNATIONAL_PHONE = re.compile(r"\+(?:[0-9][ ().0-9-]*+)?+")
_INTERNATIONAL_PHONE_HEAD = re.compile(
    r"\+(?:[ ().-]{0,2}+[0-9]){10}[0-9]{0,5}+(?![0-9])"
)
_URL_REST = re.compile(r"""[^\s<>"']*+""")
_PERSONAL_URL = re.compile(
    r"^[^/?#@]++@|/(?:~|users?/|profiles?/)\w|[?&](?:e?mail|user(?:name|_?id)?|phone)=[^&]",
    re.I,
)
_AFTER_KEYWORD = r"(?![a-z])(?: ?(?:number|no\.?|id))?[ :#=]{1,4}+"
_IBAN = re.compile(
    _AFTER_KEYWORD + r"(?-i:([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))", re.I | re.A
)
_ACCOUNT = re.compile(
    _AFTER_KEYWORD + r"([a-z]{0,3}[0-9](?:-?[0-9]){5,19}+)(?!\w)", re.I | re.A
)
_LOCAL_PHONE = re.compile(
    r"\.?" + _AFTER_KEYWORD + r"(\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,14}+)(?!\w)",
    re.I | re.A,
)

# Street types in English, German, French and Spanish, grouped by their position in an address.
_STREET_TYPES_AFTER_NAME = (
    "Street",
    "St.",
    "Avenue",
    "Ave.",
    "Road",
    "Rd.",
    "Lane",
    "Drive",
    "Boulevard",
)
_STREET_TYPES_BEFORE_NUMBER = ("straße", "strasse", "str.", "gasse", "allee")
_STREET_TYPES_AFTER_NUMBER = ("rue", "avenue", "boulevard", "impasse")
_STREET_TYPES_BEFORE_NAME = ("calle", "avenida", "paseo")
# Maximum number of characters an address can extend on either side of its street type.
_ADDRESS_SEARCH_WINDOW = 80
_HOUSE_NUMBER = r"[1-9][0-9]{0,4}+[A-Za-z]?+"
_PROPER_NOUN = r"[A-ZÀ-ÖØ-Þ][^\W\d_]++(?:['’-][^\W\d_]++)*+"
_ORDINAL = r"[1-9][0-9]{0,2}(?i:st|nd|rd|th)"
_ROMANCE_STREET_NAME = rf"(?: (?:(?:de|del|des|du|la|las|le|los) ){{0,2}}(?:[dl]['’])?{_PROPER_NOUN}){{1,3}}"


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?i:{'|'.join(map(re.escape, words))})"


_ADDRESS_FORMATS = (
    rf"{_HOUSE_NUMBER}(?: (?:{_PROPER_NOUN}|{_ORDINAL}|[NSEW]\.?)){{1,3}} (?=[A-Z]){_regex_alternation(_STREET_TYPES_AFTER_NAME)}",
    rf"[A-ZÄÖÜ](?:[\w-]{{1,40}}|\w{{2,40}}er (?=[A-Z])){_regex_alternation(_STREET_TYPES_BEFORE_NUMBER)} {_HOUSE_NUMBER}",
    rf"{_HOUSE_NUMBER}(?: bis| ter)?,? {_regex_alternation(_STREET_TYPES_AFTER_NUMBER)}{_ROMANCE_STREET_NAME}",
    rf"{_regex_alternation(_STREET_TYPES_BEFORE_NAME)}{_ROMANCE_STREET_NAME},? {_HOUSE_NUMBER}",
)
_UNIT_NUMBER = r"(?:,? (?:Apt\.?|Flat|Suite|Unit) #?[0-9]{1,4}[A-Z]?)?"
_ADDRESS = re.compile(rf"(?<!\w)(?:{'|'.join(_ADDRESS_FORMATS)}){_UNIT_NUMBER}(?!\w)")


def _find_run_start(
    text: str, end: int, min_start: int, characters: frozenset[str]
) -> int:
    """Return the start of the run of `characters` ending at `end`, no earlier than `min_start`."""
    while end > min_start and text[end - 1] in characters:
        end -= 1
    return end


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_inside_word(text: str, at: int) -> bool:
    return text[max(at - 1, 0) : at].isalnum()


def _parse_email(
    text: str, at: int, after: int, scan_offset: int
) -> tuple[int, list[Span]]:
    start = _find_run_start(text, at, scan_offset, _EMAIL_LOCAL_CHARACTERS)
    domain = _DOMAIN.match(text, after)
    if start == at or not domain:
        return after, []
    return domain.end(), [Span("email", start, domain.end())]


def _parse_masked_email(
    text: str, at: int, after: int, scan_offset: int
) -> tuple[int, list[Span]]:
    local_part_end = at - text.endswith(" ", 0, at)
    start = _find_run_start(text, local_part_end, scan_offset, _EMAIL_LOCAL_CHARACTERS)
    domain = _MASKED_DOMAIN.match(text, after)
    if start == local_part_end or not domain:
        return after, []
    return domain.end(), [Span("masked_email", start, domain.end())]


def _parse_ipv4(
    text: str, at: int, after: int, scan_offset: int
) -> tuple[int, list[Span]]:
    end = _DOTTED_NUMBER.match(text, at).end()
    octets = [octet.lstrip("0") for octet in text[at:end].split(".")]
    is_valid = len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )
    return end, [Span("ip", at, end)] if is_valid else []


def _parse_ipv6(
    text: str, at: int, after: int, scan_offset: int
) -> tuple[int, list[Span]]:
    start = _find_run_start(text, at, scan_offset, _HEX_DIGITS)
    end = _COLON_GROUPS.match(text, at).end()
    n_groups = sum(map(bool, text[start:end].split(":")))
    # Two groups are more likely a scoped name or a slice in source code than an IPv6 address.
    if n_groups < 3 or _is_inside_word(text, start) or text[end : end + 1].isalnum():
        return end, []
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return end, []
    return end, [Span("ipv6", start, end)]


def _is_valid_card_number(value: str) -> bool:
    digits = _extract_digits(value)
    if not 13 <= len(digits) <= 19:
        return False
    luhn_doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (luhn_doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _parse_card(
    text: str, at: int, after: int, scan_offset: int
) -> tuple[int, list[Span]]:
    end = _DIGIT_GROUPS.match(text, at).end()
    if _is_valid_card_number(text[at:end]):
        return end, [Span("card", at, end)]
    # The match may include an adjacent number, such as the expiry date, so also search within it.
    candidates = _CARD_NUMBER.finditer(text, at, end)
    return end, [
        Span("inner_card", *match.span(1))
        for match in candidates
        if _is_valid_card_number(match[1])
    ]


def _parse_phone(
    text: str, at: int, after: int, scan_offset: int
) -> tuple[int, list[Span]]:
    number = _INTERNATIONAL_PHONE.match(text, at)[0].rstrip(" ().-")
    end = at + len(number)
    if 9 <= len(_extract_digits(number)) <= 15:
        return end, [Span("phone", at, end)]
    prefix_match = _INTERNATIONAL_PHONE_HEAD.match(text, at, end)
    return end, [Span("inner_phone", at, prefix_match.end())] if prefix_match else []


def _parse_url(
    text: str, at: int, after: int, scan_offset: int
) -> tuple[int, list[Span]]:
    """Match a URL that contains credentials or identifies a user in its path or query string."""
    remainder = _URL_REST.match(text, after)[0].rstrip(".,;:!?)]")
    end = after + len(remainder)
    return end, [Span("url", at, end)] if _PERSONAL_URL.search(remainder) else []


def _parse_iban(
    text: str, at: int, after: int, scan_offset: int
) -> tuple[int, list[Span]]:
    match = not _is_inside_word(text, at) and _IBAN.match(text, after)
    candidate = match[1] if match else ""
    # The match may include trailing capitals or digits; trim groups until the checksum passes.
    while len(compact := candidate.replace(" ", "")) >= 15:
        if (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        ):
            return after, [
                Span("iban", match.start(1), match.start(1) + len(candidate))
            ]
        candidate = candidate.rpartition(" ")[0]
    return after, []


def _account(
    text: str, at: int, after: int, scan_offset: int
) -> tuple[int, list[Span]]:
    match = not _is_inside_word(text, at) and _ACCOUNT.match(text, after)
    return after, [Span("account", *match.span(1))] if match else []


def _parse_local_phone(
    text: str, at: int, after: int, scan_offset: int
) -> tuple[int, list[Span]]:
    """Match a phone number with no country code, using a keyword to rule out other numbers."""
    match = not _is_inside_word(text, at) and _LOCAL_PHONE.match(text, after)
    return after, [Span("local_phone", *match.span(1))] if match else []


def _parse_address(
    text: str, at: int, after: int, scan_offset: int
) -> tuple[int, list[Span]]:
    """Match an address around a street type, requiring both a street name and a house number."""
    candidates = _ADDRESS.finditer(
        text,
        max(at - _ADDRESS_SEARCH_WINDOW, scan_offset),
        after + _ADDRESS_SEARCH_WINDOW,
    )
    for match in candidates:
        if match.start() <= at < match.end():
            return match.end(), [Span("address", *match.span())]
    return scan_offset, []


_ANCHORS: dict[Parser, Iterable[str]] = {
    _parse_email: ["@"],
    _parse_masked_email: ["[at]", "(at)"],
    _parse_ipv4: string.digits,
    _parse_ipv6: [":"],
    _parse_card: string.digits,
    _parse_phone: ["+"],
    _parse_local_phone: [
        "phone",
        "telephone",
        "telefon",
        "teléfono",
        "téléphone",
        "tel",
        "tél",
        "fax",
    ],
    _parse_url: ["http://", "https://", "ftp://", "ssh://"],
    _parse_iban: ["iban"],
    _account: ["account", "acct", "customer", "passport", "ssn"],
    _parse_address: [
        *[f" {word}" for word in _STREET_TYPES_AFTER_NAME],
        *[
            f"{word} "
            for word in (*_STREET_TYPES_BEFORE_NUMBER, *_STREET_TYPES_BEFORE_NAME)
        ],
        *[f" {word} " for word in _STREET_TYPES_AFTER_NUMBER],
    ],
}


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for parser, anchors in _ANCHORS.items():
        for anchor in {
            convert_case(a)
            for a in anchors
            for convert_case in (str.lower, str.upper, str.title)
        }:
            _, parsers = automaton.get(anchor, (0, ()))
            automaton.add_word(anchor, (len(anchor), (*parsers, parser)))
    automaton.make_automaton()
    return automaton


def scan(text: str) -> list[Span]:
    """Return the personal data spans in a text, sorted by `KINDS` order and then by position."""
    spans: list[Span] = []
    scan_offsets = dict.fromkeys(_ANCHORS, 0)
    for last_index, (length, parsers) in _build_automaton().iter(text):
        anchor_start = last_index + 1 - length
        for parser in parsers:
            if anchor_start >= scan_offsets[parser]:
                scan_offsets[parser], new_spans = parser(
                    text, anchor_start, last_index + 1, scan_offsets[parser]
                )
                spans += new_spans
    return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))


def _redact_text(text: str) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(
        scan(text), key=lambda span: (span.start, -span.end)
    ):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.rpartition('_')[2].upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def find_personal_data(text: Column | str) -> Column:
    """Return an array of the spans that `scan` detects in the full text.

    Null and empty texts yield an empty array. Spans of different kinds may overlap.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(map(scan, as_list(texts)), _SPANS_TYPE)

    return_type = "array<struct<kind: string, start: int, end: int>>"
    return apply_kernel(sanitize_text(text), lambda: kernel, return_type)


def redact(text: Column | str) -> Column:
    """Replace each personal data span with a placeholder such as ``[EMAIL]``, preserving nulls.

    Overlapping spans are merged and use the first span's placeholder.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and _redact_text(text) for text in as_list(texts)], pa.string()
        )

    return apply_kernel(F.make_valid_utf8(text), lambda: kernel, "string")

"""Regex-based parsing of flat HTML tables.

Tag case, attributes, comments, scripts and inline markup are handled. Nested tables are not.
Repeated groups use possessive quantifiers, which the JVM matches iteratively, so a long page cannot
overflow the stack.
"""

import html
import html.entities
import json

from pyspark.sql import Column
from pyspark.sql import functions as F

_REST_OF_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
_ANY_TAG = rf"<[A-Za-z/!?]{_REST_OF_TAG}"
_TEXT_AFTER_TAGS = rf"(?:{_ANY_TAG})*+((?:[^<]++|(?!{_ANY_TAG})<)*+)"
_NON_CONTENT_MARKUP = r"(?is)<(?:!--.*?-->|(script|style)\b.*?</\1\s*>)"
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x10000))))

# Lookup table for named entities and the numeric ones that HTML decodes as Windows-1252. Spark
# map lookups are linear scans, so the common entities come first.
_COMMON_ENTITIES = ["amp;", "lt;", "gt;", "quot;", "#39;", "nbsp;"]
_ENTITIES = {
    name: html.unescape(f"&{name}")
    for name in [
        *_COMMON_ENTITIES,
        *html.entities.html5,
        *[f"#{code};" for code in range(128, 160)],
    ]
}


def _element_pattern(tag_name: str, end_pattern: str) -> str:
    """Build a regex that captures an element's content up to the next tag matching `end_pattern`."""
    content = rf"(?:[^<]++|(?!<(?:{end_pattern})[\s/>])(?:{_ANY_TAG}|<))*+"
    return rf"(?i)<{tag_name}(?=[\s/>]){_REST_OF_TAG}({content})"


def extract_first_table(page: Column) -> Column:
    """Extract the markup of a page's first table, or an empty string if there is none."""
    content_markup = F.regexp_replace(page, _NON_CONTENT_MARKUP, "<!>")
    return F.regexp_extract(content_markup, _element_pattern("table", "/table"), 0)


def extract_table_rows(table: Column) -> Column:
    """Extract the inner HTML of each ``tr`` element, in document order."""
    return F.regexp_extract_all(table, F.lit(_element_pattern("tr", "/?tr")), 1)


def row_cells(row: Column) -> Column:
    """Extract the inner HTML of each ``td`` element in a row, skipping ``th`` elements."""
    return F.regexp_extract_all(row, F.lit(_element_pattern("td", "/?t[dh]")), 1)


def cell_text(markup: Column) -> Column:
    """Decode and trim each text node, then concatenate them without a separator."""
    between_tags = F.array_remove(
        F.regexp_extract_all(markup, F.lit(_TEXT_AFTER_TAGS), 1), ""
    )
    text_nodes = F.when(markup.contains("<"), between_tags).otherwise(F.array(markup))
    decoded_nodes = F.transform(
        text_nodes, lambda node: F.trim(decode_entities(node), F.lit(_WHITE_SPACE))
    )
    return F.array_join(decoded_nodes, "")


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities in a single pass, so ``&amp;lt;`` becomes ``&lt;``."""
    entity_map = F.from_json(F.lit(json.dumps(_ENTITIES)), "map<string, string>")

    def decode_token(token: Column) -> Column:
        character = F.coalesce(
            F.try_element_at(entity_map, token.substr(2, 40)),
            _decode_numeric_entity(token),
        )
        return F.coalesce(F.when(token.startswith("&"), character), token)

    tokens = F.regexp_extract_all(
        text, F.lit(r"&#\d+;?|&#[xX]\p{XDigit}+;?|&\w*;?|[^&]+"), 0
    )
    return F.when(
        text.contains("&"), F.array_join(F.transform(tokens, decode_token), "")
    ).otherwise(text)


def _decode_numeric_entity(entity: Column) -> Column:
    """Decode an entity like ``&#65;`` or ``&#x41;``, returning null for an invalid code point."""
    decimal = F.regexp_extract(entity, r"^&#0*(\d{1,7});?\z", 1)
    hexadecimal = F.regexp_extract(entity, r"^&#[xX]0*(\p{XDigit}{1,6});?\z", 1)
    code_point = F.coalesce(F.conv(decimal, 10, 10), F.conv(hexadecimal, 16, 10)).cast(
        "int"
    )
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    return F.when(
        is_valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    )

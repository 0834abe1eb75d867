"""Shared CSV grammar for parsing free text, regardless of file size or source.

A quote opens a quoted section only at the start of a field. Inside it, commas and line breaks are
literal and quotes are escaped by doubling. Any other quote is literal, as in ``5" pipe``, and so is
an unclosed quote. Records end in LF or CRLF, and blank lines are skipped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_QUOTED = rf'"{_QUOTED_TEXT}"'

_FILE_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n|\z))*+"
_RECORD = rf"(?!\r?\n|\r?\z){_FILE_FIELD}(?:,{_FILE_FIELD})*+"
_FIELD = rf"(?:{_QUOTED})?+[^,]*+"
_UNCLOSED_QUOTE = rf'(?:(?:{_QUOTED}|(?!"))[^,]*+,)*+"{_QUOTED_TEXT}\z'


def records(file_text: Column | str) -> Column:
    """Split a file into records, keeping the header and stripping the byte-order mark."""
    text = F.regexp_replace(file_text, "\\A\N{BYTE ORDER MARK}", "")
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def fields(record: Column | str, *, keep_empty_text: bool = False) -> Column:
    """Split a record into fields, with null for empty ones.

    Unlike ``from_csv``, this preserves field contents exactly. With `keep_empty_text`, a quoted
    empty field becomes an empty string instead of null.
    """
    null_values = [""] if keep_empty_text else ["", '""']

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
        return F.when(
            ~field.isin(null_values), F.when(is_quoted, unescaped).otherwise(field)
        )

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.transform(raw_fields, unquote)


def has_unescaped_quote(line: Column) -> Column:
    """Check for an unescaped quote. Only lines that have one can open or close a quoted section."""
    return F.replace(line, F.lit('""')).contains('"')


def ends_inside_quotes(line: Column, *, starts_quoted: bool) -> Column:
    """Check whether a line matching `has_unescaped_quote` ends inside a quoted section."""
    rest_of_field = rf'{_QUOTED_TEXT}"[^,]*+,' if starts_quoted else ""
    return line.rlike(rf"\A{rest_of_field}{_UNCLOSED_QUOTE}")

"""Strict JSON parsing on top of ``from_json``."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

# Randomize the envelope's field names so they cannot collide with input fields.
_ITEMS, _END, _ERROR = (f"_{secrets.token_hex(12)}" for _ in range(3))

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR,
}


def parse_object(text: Column, *fields: str) -> Column:
    """Parse exactly one JSON object into a struct of `fields`, returning null if invalid.

    Fields are declared like ``"lat: double"``. Missing fields are null and extra ones are ignored,
    but a type mismatch, such as a quoted number, invalidates the whole object.

    ``from_json`` stops at the end of the first object and would accept trailing content. To reject
    it, the text is wrapped in an envelope in which the very next value must be a sentinel.
    """
    item_schema = ", ".join([*fields, f"{_END}: boolean"])
    envelope = F.from_json(
        F.concat(F.lit(f'{{"{_ITEMS}":['), text, F.lit(f',{{"{_END}":true}}]}}')),
        f"{_ITEMS} array<struct<{item_schema}>>, {_ERROR} string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(parsed: Column) -> Column:
        items = parsed[_ITEMS]
        is_single_object = (F.size(items) == 2) & F.get(items, 1)[_END]
        return F.when(parsed[_ERROR].isNull() & is_single_object, F.get(items, 0))

    # Bind the envelope to a lambda argument so it is parsed once rather than once per reference.
    return F.get(F.transform(F.array(envelope), unwrap), 0)


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one well-formed JSON object, regardless of schema."""
    return parse_object(text).isNotNull()

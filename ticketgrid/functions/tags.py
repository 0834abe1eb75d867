"""Helpers for the three tag list formats: raw text ``{a,b}``, arrays and output text ``[a, b]``."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_braces(text: Column) -> Column:
    """Remove all curly braces, at any position in the text."""
    return F.replace(F.replace(text, F.lit("{")), F.lit("}"))


def split_tags(text: Column) -> Column:
    """Split a raw ``type`` value into tags, keeping order, duplicates, whitespace and empty tags."""
    return F.split(strip_braces(text), ",")


def distinct_tags(tags: Column) -> Column:
    """Deduplicate a tag array and drop nulls."""
    return F.array_compact(F.array_distinct(tags))


def parse_list_text(text: Column) -> Column:
    """Parse an array serialized as ``[a, b]``; ``[]`` is the empty array.

    The format is lossy: a null tag is read as the string "null", and tags containing ``, `` split.
    """
    inner_text = F.substr(text, F.lit(2), F.length(text) - 2)
    return F.when(text == "[]", F.array()).otherwise(F.split(inner_text, ", "))

"""Rounding, parsing and averaging of doubles with decimal semantics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"


def round_half_away(column: str, digits: int = 2) -> Column:
    """Round a double column by its decimal value, with ties away from zero: 13.745 becomes 13.75.

    The result matches Spark's ``round``, which converts via string and ``BigDecimal`` and would be
    the bottleneck in most scans here. Only near-ties need that slow path; for all other values,
    floating-point arithmetic gives the same double. Adding zero normalizes -0.0 to 0.0.
    """
    scaled = f"{column} * 1e{digits}D"
    use_fast_path = f"abs({scaled} - rint({scaled})) < 0.499D AND abs({scaled}) < 1e12D"
    rounded = f"rint({scaled}) / 1e{digits}D + 0D"
    return F.expr(f"if({use_fast_path}, {rounded}, round({column}, {digits}))")


def is_finite(value: Column) -> Column:
    """Check that a double is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def parse_decimal(text: Column) -> Column:
    """Parse an optionally space-padded decimal as a double; null if invalid or on overflow.

    A plain cast would also accept ``NaN``, ``Infinity``, ``1d`` and hexadecimal.
    """
    value = text.try_cast("double")
    # Overflow requires an exponent or hundreds of digits, so other strings are cast only once.
    may_overflow = (
        text.contains("e") | text.contains("E") | (F.octet_length(text) > 300)
    )
    is_in_range = ~may_overflow | is_finite(value)
    return F.when(text.rlike(rf"^ *{DECIMAL_NUMBER} *\z") & is_in_range, value)


def to_millionths(column: str) -> Column:
    """Scale a reading by 1e6 for summing, giving an integer value for up to six decimal places.

    Integer-valued doubles sum exactly in any order, so a mean on a decimal tie, such as 27.025,
    remains a tie and rounds deterministically. Readings with more decimals keep full precision.
    """
    scaled = f"{column} * 1e6D"
    return F.expr(f"if(rint({scaled}) / 1e6D = {column}, rint({scaled}), {scaled})")


def mean_of_millionths(total: Column, count: Column) -> Column:
    """Compute the unscaled mean from a sum of `to_millionths` values; null if the count is zero."""
    return F.try_divide(total, count * 1e6)


def exact_mean(column: str) -> Column:
    """Aggregate a column to the double nearest the decimal mean of its non-null readings."""
    return mean_of_millionths(F.sum(to_millionths(column)), F.count(column))

"""Validate raw tickets and report on the rejected ones.

A ticket must pass six rules, in this order:

``enough_values``  It has enough non-null values outside the photo columns.
``has_type``       Its ``type`` is neither null nor ``{}``.
``after_cutoff``   Its ``timestamp`` starts with a valid ``yyyy-MM-dd`` after the cutoff.
``has_place``      It has a subdistrict, a district and a province.
``no_link``        None of the six required columns is null or holds a link.
``known_tags``     All of its tags are in the vocabulary.

Text is never trimmed, case-folded or normalised, and no time zone is converted.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.config import DEFAULT_RULES, DEFAULT_TAGS, CleaningRules
from ticketgrid.functions.dates import iso_date
from ticketgrid.functions.numbers import parse_decimal
from ticketgrid.functions.tags import split_tags, strip_braces
from ticketgrid.operators.relational import with_optimization_barrier
from ticketgrid.operators.tags import Vocabulary, with_unknown_tags
from ticketgrid.schemas import TICKET_COLUMNS, quoted

RULE_NAMES = [
    "enough_values",
    "has_type",
    "after_cutoff",
    "has_place",
    "no_link",
    "known_tags",
]
PHOTO_COLUMNS = ["photo", "photo_after"]
PLACE_COLUMNS = ["subdistrict", "district", "province"]
REQUIRED_COLUMNS = ["type", "coords", *PLACE_COLUMNS, "timestamp"]
DERIVED_COLUMNS = ["date", "year", "week", "type_array", "lat", "long"]
NO_TAGS = "{}"


def with_coordinates(tickets: DataFrame) -> DataFrame:
    """Add ``lat`` and ``long``, null if unparseable. ``coords`` has the longitude first."""
    point = {
        "lat": parse_decimal(F.get("_pieces", 1)),
        "long": parse_decimal(F.get("_pieces", 0)),
    }
    return (
        tickets.withColumn("_pieces", F.split("coords", ","))
        .withColumns(point)
        .drop("_pieces")
    )


def get_validation_columns(tickets: DataFrame, rules: CleaningRules) -> list[str]:
    """Return the columns needed for validation, so that a scan can prune long text columns.

    The six required columns satisfy ``enough_values``, unless the rules require more than six.
    """
    return (
        REQUIRED_COLUMNS
        if rules.min_values <= len(REQUIRED_COLUMNS)
        else tickets.columns
    )


def validate(
    tickets: DataFrame,
    vocabulary: Vocabulary = DEFAULT_TAGS,
    rules: CleaningRules = DEFAULT_RULES,
    source_columns: list[str] | None = None,
) -> DataFrame:
    """Add the derived columns and ``failed_rule``, the first rule a ticket fails (null if valid).

    `source_columns` limits which columns count towards ``enough_values``. By default all are used.
    """
    checks = _build_rule_conditions(source_columns or tickets.columns, rules)
    failures = [F.when(~check.eqNullSafe(True), name) for name, check in checks.items()]
    return _with_derived_columns(tickets, vocabulary).withColumn(
        "failed_rule", F.coalesce(*failures)
    )


def clean_wide(
    tickets: DataFrame,
    vocabulary: Vocabulary = DEFAULT_TAGS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the valid tickets with all non-photo columns, followed by the derived columns."""
    checks = _build_rule_conditions(get_validation_columns(tickets, rules), rules)
    retained_columns = [
        c for c in tickets.columns if c not in PHOTO_COLUMNS + DERIVED_COLUMNS
    ]
    return (
        _with_derived_columns(tickets, vocabulary)
        .filter(reduce(operator.and_, checks.values()))
        .withColumn("type", strip_braces(F.col("type")))
        .select(*map(quoted, retained_columns), *DERIVED_COLUMNS)
    )


def clean(
    tickets: DataFrame,
    vocabulary: Vocabulary = DEFAULT_TAGS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the valid tickets with the nine enrichment input columns. One scan, no shuffle."""
    return clean_wide(tickets, vocabulary, rules).select(*TICKET_COLUMNS)


def rejected(
    tickets: DataFrame,
    vocabulary: Vocabulary = DEFAULT_TAGS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the invalid tickets with their id, raw required columns and ``failed_rule``."""
    columns = [
        column
        for column in ["ticket_id", *REQUIRED_COLUMNS]
        if column in tickets.columns
    ]
    validated = validate(tickets, vocabulary, rules)
    return validated.filter(F.col("failed_rule").isNotNull()).select(
        *columns, "failed_rule"
    )


def build_funnel(
    tickets: DataFrame,
    vocabulary: Vocabulary = DEFAULT_TAGS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Count the input tickets and those remaining after each rule, in a single scan."""
    failure_counts = validate(tickets, vocabulary, rules).groupBy("failed_rule").count()
    failed_step = F.array_position(F.lit(RULE_NAMES), F.col("failed_rule"))
    steps = []
    for step, stage in enumerate(["raw", *RULE_NAMES]):
        n_remaining = F.sum(F.when(failed_step <= step, 0).otherwise(F.col("count")))
        steps.append(
            F.struct(F.lit(step), F.lit(stage), F.coalesce(n_remaining, F.lit(0)))
        )
    totals = failure_counts.agg(F.array(*steps).alias("steps"))
    return totals.select(F.inline("steps").alias("step", "stage", "n_rows"))


def unknown_tags(
    tickets: DataFrame,
    vocabulary: Vocabulary = DEFAULT_TAGS,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Count tickets per unknown tag, and how many would pass if the tag were in the vocabulary."""
    validated = validate(tickets.filter(F.col("type") != NO_TAGS), vocabulary, rules)
    distinct_unknown_tags = F.array_distinct("unknown_tags")
    is_recoverable = (F.col("failed_rule") == "known_tags") & (
        F.size(distinct_unknown_tags) == 1
    )
    return (
        validated.filter(F.size("unknown_tags") > 0)
        .select(
            F.explode(distinct_unknown_tags).alias("tag"),
            is_recoverable.alias("recoverable"),
        )
        .groupBy("tag")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("recoverable").alias("n_recoverable"),
        )
    )


def audit_coordinates(tickets: DataFrame) -> DataFrame:
    """Count raw tickets by province and coordinate status.

    Cleaning does not reject invalid coordinates, and enrichment then drops those tickets silently.
    """
    lat, lon = F.abs("point.lat"), F.abs("point.long")
    status = (
        F.when(F.col("coords").isNull(), "missing")
        .when(lat.isNull() | lon.isNull(), "unreadable")
        .when((lat == 0) & (lon == 0), "zero")
        .when((lat <= 90) & (lon <= 180), "ok")
        .when((lon <= 90) & (lat <= 180), "swapped")
        .otherwise("out_of_range")
    )
    located = with_optimization_barrier(
        with_coordinates(tickets), "point", F.struct("lat", "long")
    )
    return located.groupBy("province", status.alias("verdict")).agg(
        F.count("*").alias("n_rows")
    )


def _with_derived_columns(tickets: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    dated = with_optimization_barrier(
        tickets, "date", iso_date(F.substring("timestamp", 1, 10))
    )
    tagged = with_optimization_barrier(dated, "type_array", split_tags(F.col("type")))
    located = with_coordinates(with_unknown_tags(tagged, vocabulary))
    return located.withColumns({"year": F.year("date"), "week": F.weekofyear("date")})


def _build_rule_conditions(
    source_columns: list[str], rules: CleaningRules
) -> dict[str, Column]:
    """Build each rule's pass condition, in the order of `RULE_NAMES`. Null counts as a failure."""
    non_null_count_sql = " + ".join(
        f"int({quoted(c)} IS NOT NULL)"
        for c in source_columns
        if c not in PHOTO_COLUMNS
    )
    prefix = F.lit(rules.link_prefix)
    return {
        "enough_values": F.expr(non_null_count_sql) >= rules.min_values,
        "has_type": F.col("type") != NO_TAGS,
        "after_cutoff": F.col("date") > F.lit(rules.cutoff),
        "has_place": F.expr(
            " AND ".join(f"{column} IS NOT NULL" for column in PLACE_COLUMNS)
        ),
        "no_link": reduce(
            operator.and_, [~F.startswith(c, prefix) for c in REQUIRED_COLUMNS]
        ),
        "known_tags": F.size("unknown_tags") == 0,
    }

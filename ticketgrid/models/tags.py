"""Predict a ticket's complaint types from its cell, holiday flag and weather."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.functions.tags import distinct_tags
from ticketgrid.models.inputs import is_held_out, with_bands
from ticketgrid.models.rates import RateModel
from ticketgrid.operators.cells import with_cell
from ticketgrid.operators.relational import with_row_index
from ticketgrid.operators.tags import Vocabulary
from ticketgrid.results import JobResult, finish_job
from ticketgrid.runtime import checkpoint
from ticketgrid.schemas import CELL_KEY, CELL_DATE_KEY
from ticketgrid.sources.tables import write_table

_FACTORS = {
    "rain": ["rain_band"],
    "air": ["air_band"],
    "holiday": ["holiday_this_week"],
    "cell": CELL_KEY,
}

# A product of multipliers can exceed 1, so probabilities are clipped to [epsilon, 1 - epsilon].
_PROBABILITY_EPSILON = 1e-4


def train(features: DataFrame, tags: Vocabulary, path: str) -> RateModel:
    """Fit and save one rate per tag: the fraction of feature rows that have the tag."""
    return RateModel.fit(
        _count_events_and_exposure(features, _save_targets(features, tags, path)),
        _FACTORS,
        path,
    )


def predict(features: DataFrame, path: str) -> DataFrame:
    """Return one row per feature row and ``tag``, with the saved model's ``probability``."""
    spark = features.sparkSession
    inputs = _cross_join_targets(
        with_bands(with_cell(features)), spark.read.parquet(f"{path}/tags")
    )
    scored = RateModel.load(spark, _FACTORS, path).score(inputs)
    return scored.select(
        *features.columns, F.col("target").alias("tag"), _clipped_probability()
    )


def train_and_evaluate(features: DataFrame, tags: Vocabulary, path: str) -> JobResult:
    """Fit on the training dates and predict each tag for the held-out cell-days.

    Reports the mean log loss over held-out tickets and tags, with the base rates as a baseline.
    """
    targets = _save_targets(features, tags, path)
    # Only held-out rows keep their date, so one pass aggregates both splits at the grain each needs.
    counts = _count_events_and_exposure(
        features, targets, F.when(is_held_out(), F.col("date")).alias("date")
    )
    model = RateModel.fit(counts.filter(F.isnull("date")), _FACTORS, path)
    scored = model.score(counts.filter(F.isnotnull("date")))

    def log_loss(probability: Column) -> Column:
        positives = F.col("events")
        negatives = F.col("exposure") - F.col("events")
        return -F.sum(
            positives * F.log(probability) + negatives * F.log(1 - probability)
        ) / F.sum("exposure")

    loss, baseline_loss = scored.agg(
        log_loss(_clipped_probability()), log_loss(F.col("base_rate"))
    ).first()
    predictions = scored.select(
        *CELL_DATE_KEY, F.col("target").alias("tag"), _clipped_probability()
    )
    return finish_job(
        "tag model", predictions, log_loss=loss, baseline_log_loss=baseline_loss
    )


def _save_targets(features: DataFrame, tags: Vocabulary, path: str) -> DataFrame:
    """Save each distinct tag as a ``target`` with a zero-based ``target_number``."""
    if not isinstance(tags, DataFrame):
        tag_col = F.explode(F.lit(list(tags)).cast("array<string>")).alias("tag")
        tags = features.sparkSession.range(1, numPartitions=1).select(tag_col)
    targets = tags.select(F.col("tag").alias("target")).dropna().distinct()
    return write_table(with_row_index(targets, "target_number"), f"{path}/tags")


def _cross_join_targets(df: DataFrame, targets: DataFrame) -> DataFrame:
    target_numbers = F.explode(F.sequence(F.lit(0), F.lit(max(targets.count() - 1, 0))))
    return df.withColumn("target_number", target_numbers).join(targets, "target_number")


def _count_events_and_exposure(
    features: DataFrame, targets: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Count all rows (``exposure``) and tagged rows (``events``) per tag and level combination.

    Only tags present on a row are aggregated. A null sentinel tag on each row gives the row count.
    """
    factor_cols = [column for columns in _FACTORS.values() for column in columns]
    tags_with_sentinel = F.array_append(
        distinct_tags(F.col("type_array")), F.lit(None).cast("string")
    )
    binned = with_bands(with_cell(features))
    exploded = binned.select(
        *factor_cols, *extra_keys, F.explode(tags_with_sentinel).alias("target")
    )
    group_keys = exploded.drop("target").columns
    tag_counts = (
        exploded.groupBy(*exploded.columns).count().join(targets, "target", "left")
    )
    map_entry = F.when(F.isnotnull("target_number"), F.struct("target_number", "count"))
    group_counts = tag_counts.groupBy(*group_keys).agg(
        F.sum(F.when(F.isnull("target"), F.col("count"))).alias("exposure"),
        F.map_from_entries(F.collect_list(map_entry)).alias("holding"),
    )
    events = F.zeroifnull(F.try_element_at("holding", F.col("target_number")))
    per_tag = _cross_join_targets(checkpoint(group_counts), targets)
    return per_tag.withColumn("events", events).drop("holding")


def _clipped_probability() -> Column:
    return F.least(
        F.greatest("rate", F.lit(_PROBABILITY_EPSILON)), F.lit(1 - _PROBABILITY_EPSILON)
    ).alias("probability")

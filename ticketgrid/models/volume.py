"""Predict a cell's daily complaint count from its history, the calendar and the weather."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketgrid.models.inputs import is_held_out, with_bands
from ticketgrid.models.rates import RateModel
from ticketgrid.operators.relational import with_optimization_barrier
from ticketgrid.results import JobResult, finish_job
from ticketgrid.runtime import checkpoint
from ticketgrid.schemas import CELL_KEY, CELL_DATE_KEY

_FACTORS = {
    "cell": CELL_KEY,
    "calendar": ["weekday", "holiday_this_week"],
    "rain": ["rain_band"],
    "air": ["air_band"],
}


def train(panel: DataFrame, path: str) -> RateModel:
    """Fit and save a daily ticket rate model from the cell-day panel."""
    counts = _prepare_inputs(panel).withColumns(
        {"events": F.col("n_tickets"), "exposure": F.lit(1)}
    )
    return RateModel.fit(counts, _FACTORS, path)


def predict(cell_days: DataFrame, path: str) -> DataFrame:
    """Add a saved model's ``predicted`` count to cell-days with holiday and weather features."""
    scored = RateModel.load(cell_days.sparkSession, _FACTORS, path).score(
        _prepare_inputs(cell_days)
    )
    return scored.select(*cell_days.columns, F.col("rate").alias("predicted"))


def train_and_evaluate(panel: DataFrame, path: str) -> JobResult:
    """Fit on the training dates and predict ticket counts for the held-out dates.

    Reports the held-out mean squared error, with the training mean as a baseline.
    """
    panel = checkpoint(panel)
    train_df = panel.filter(~is_held_out())
    scored = train(train_df, path).score(_prepare_inputs(panel.filter(is_held_out())))
    predictions = checkpoint(
        scored.select(*CELL_DATE_KEY, "n_tickets", F.col("rate").alias("predicted"))
    )
    with_baseline = predictions.withColumn(
        "mean", train_df.agg(F.avg("n_tickets")).scalar()
    )
    mse_exprs = [
        F.avg((F.col(column) - F.col("n_tickets")) ** 2)
        for column in ("predicted", "mean")
    ]
    mse, baseline_mse = with_baseline.agg(*mse_exprs).first()
    return finish_job(
        "volume model",
        predictions,
        squared_error=mse,
        baseline_squared_error=baseline_mse,
    )


def _prepare_inputs(cell_days: DataFrame) -> DataFrame:
    # A plain literal target would be constant-folded, leaving its join without a join key.
    return with_optimization_barrier(with_bands(cell_days), "target", F.lit("tickets"))

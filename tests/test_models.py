"""Test that both models beat their baselines on held-out dates, using recomputed metrics."""

import math
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    ROAD,
    air_log,
    create_df,
    holidays,
    jan,
    rain_log,
    reading_row,
    tickets,
)
from tests.compare import assert_same_rows
from ticketgrid.config import DEFAULT_TAGS
from ticketgrid.models import tags, volume
from ticketgrid.models.inputs import is_held_out
from ticketgrid.operators.cells import with_cell
from ticketgrid.operators.enrichment import build_cell_day_panel, enrich
from ticketgrid.queries import enrichment, inputs


def split(rows: list) -> tuple[list, list]:
    return [row for row in rows if row.date.day % 5], [
        row for row in rows if not row.date.day % 5
    ]


def alter_held_out_rows(df, column: str, value):
    altered_col = F.when(is_held_out(), F.lit(value)).otherwise(F.col(column))
    return df.withColumn(column, altered_col).repartition(3)


def test_tag_model_beats_frequency_baseline_without_leakage(spark, data_root, tmp_path):
    features_df = inputs.features(spark, str(data_root / "sf0.01")).checkpoint()
    result = tags.train_and_evaluate(features_df, DEFAULT_TAGS, f"{tmp_path}/model")
    predictions = {tuple(row[:4]): row.probability for row in result.rows.collect()}
    training, held_out = split(with_cell(features_df).collect())

    losses = []
    baseline_losses = []
    expected_keys = set()
    for tag in DEFAULT_TAGS:
        prior = (sum(tag in row.type_array for row in training) + 1) / (
            len(training) + 2
        )
        for row in held_out:
            key = row.rounded_lat, row.rounded_lon, row.date, tag
            expected_keys.add(key)
            for probability, loss_values in [
                (predictions[key], losses),
                (prior, baseline_losses),
            ]:
                loss_values.append(
                    -math.log(probability if tag in row.type_array else 1 - probability)
                )
    assert len(expected_keys) == result.rows.count()
    assert fmean(losses) < fmean(baseline_losses)
    expected = {"log_loss": fmean(losses), "baseline_log_loss": fmean(baseline_losses)}
    assert result.figures == pytest.approx(expected)

    altered_df = alter_held_out_rows(features_df, "type_array", [ROAD])
    retrained = tags.train_and_evaluate(altered_df, DEFAULT_TAGS, f"{tmp_path}/again")
    assert_same_rows(retrained.rows, result.rows)


def test_volume_model_beats_mean_baseline_without_leakage(spark, data_root, tmp_path):
    panel_df = enrichment.cell_day_panel(spark, str(data_root / "sf0.01"))
    result = volume.train_and_evaluate(panel_df, f"{tmp_path}/model")
    training, held_out = split(panel_df.collect())
    mean = fmean(row.n_tickets for row in training)
    predictions = result.rows.collect()
    mse = fmean((row.predicted - row.n_tickets) ** 2 for row in predictions)
    baseline_mse = fmean((mean - row.n_tickets) ** 2 for row in held_out)
    assert len(predictions) == len(held_out)
    assert mse <= 0.9 * baseline_mse
    expected = {"squared_error": mse, "baseline_squared_error": baseline_mse}
    assert result.figures == pytest.approx(expected)

    retrained = volume.train_and_evaluate(
        alter_held_out_rows(panel_df, "n_tickets", 99), f"{tmp_path}/again"
    )
    assert_same_rows(retrained.rows.drop("n_tickets"), result.rows.drop("n_tickets"))


@pytest.mark.parametrize("training_days", [[], [jan(9)]])
def test_saved_models_score_new_cells_and_missing_weather(tmp_path, training_days):
    def build_tables(days, lat: float):
        air_df = air_log(*[reading_row(day, None, lat) for day in days])
        return (
            tickets(*[{"date": day, "lat": lat} for day in days]),
            holidays(),
            rain_log(),
            air_df,
        )

    training_tables = build_tables(training_days, 1.0)
    scoring_tables = build_tables([jan(20)], 2.0)
    tags.train(enrich(*training_tables), [ROAD, "unseen"], f"{tmp_path}/tags")
    volume.train(build_cell_day_panel(*training_tables), f"{tmp_path}/volume")
    tag_predictions = tags.predict(
        enrich(*scoring_tables), f"{tmp_path}/tags"
    ).collect()
    (volume_prediction,) = volume.predict(
        build_cell_day_panel(*scoring_tables), f"{tmp_path}/volume"
    ).collect()
    assert len(tag_predictions) == 2 and all(
        0 < row.probability < 1 for row in tag_predictions
    )
    assert 0 <= volume_prediction.predicted < math.inf


def test_tag_model_supports_large_vocabulary(tmp_path):
    tag_names = [f"tag{i}" for i in range(1_500)]
    ticket_rows = [
        {"type_array": [tag_names[-1], tag, "unlisted"]} for tag in tag_names[:20]
    ]
    features_df = enrich(
        tickets(*ticket_rows),
        holidays(),
        rain_log(),
        air_log(reading_row(jan(10), 1.0)),
    )
    tags.train(features_df, create_df("tag string", zip(tag_names)), str(tmp_path))
    predictions_df = tags.predict(features_df.limit(1), str(tmp_path)).select(
        "tag", "probability"
    )
    priors = [2 / 22] * 20 + [1 / 22] * 1_479 + [21 / 22]
    assert_same_rows(predictions_df, zip(tag_names, priors))
